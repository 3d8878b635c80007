"""Spark's CSV reader over landed files whose headers differ.

Spark's reader applies one list of columns to all the files it reads. Here the
files are grouped by their header, which the landing manifest keeps, and each
group is one scan. Names are normalised and the groups are put together by
name. Large files are split between tasks; only files with line breaks inside
quoted fields, which the manifest marks, are read by one task each, as streams.

Every column is text and keeps its spaces. ``sources.landed_csv`` gives the
same rows for files that are held as text in a table.
"""

from __future__ import annotations

import csv
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.landing import READING_SCHEMA, land_files, read_manifest, zone_paths
from marquee.sources.tables import FILM_COLUMNS

log = logging.getLogger(__name__)


def read_csv(spark: SparkSession, paths: list[str] | str, columns: list[str], spans_lines: bool = False) -> DataFrame:
    """Spark's scan of CSV files that share one header, with ``columns`` as names."""
    reader = (
        spark.read.schema(", ".join(f"`{c.replace('`', '``')}` string" for c in columns))
        .option("header", True)
        .option("multiLine", spans_lines)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("recursiveFileLookup", True)
    )
    return reader.csv(paths)


def header_names(header: str) -> list[str]:
    """Normalised names of a header record: trimmed, lower-cased, spaces to ``_``."""
    (names,) = csv.reader([header.removeprefix("﻿")], strict=False) if header else ([],)
    return [n.strip(" ").lower().replace(" ", "_") for n in names]


def scan_landed(spark: SparkSession, landing_root: str, source: str, columns=()) -> DataFrame:
    """All rows of a source's landed copies, matched by column name.

    The result has ``columns`` first, NULL where a file lacks one, then every
    further column of any file. Files with two columns of one name are left out
    and logged. The driver holds each copy's path, as Spark's own file listing does.
    """
    entries = read_manifest(spark, zone_paths(landing_root, source)[1], READING_SCHEMA).where("encabezado is not null")
    path = F.col("landing_path")
    groups = entries.groupBy("encabezado", "multilinea").agg(F.sort_array(F.collect_list(path)).alias("paths")).collect()
    scans, names = [], list(columns)
    for group in sorted(groups, key=lambda g: (g["encabezado"], g["multilinea"])):
        found = header_names(group["encabezado"])
        if len(set(found)) < len(found):
            log.warning("%d %s files left out for repeated column names, among them %s", len(group["paths"]), source, group["paths"][0])
            continue
        named = [n or f"_{i}" for i, n in enumerate(found)]
        scans.append(read_csv(spark, group["paths"], named, group["multilinea"]))
        names += [n for n in found if n and n not in names]
    rows = spark.createDataFrame([], ", ".join(f"`{c.replace('`', '``')}` string" for c in names) or "title string")
    for scan in scans:
        known = [F.col(f"`{c}`") if c in scan.columns else F.lit(None).cast("string").alias(c) for c in names]
        rows = rows.unionByName(scan.select(*known))
    return rows


def landed_csv_scan(files: DataFrame, landing_root: str, columns=None) -> DataFrame:
    """Land film files that are held as text and scan the copies; ``columns`` default to the film columns."""
    columns = list(columns or FILM_COLUMNS)
    _, skipped = land_files(files, "films", landing_root)
    if skipped:
        return files.sparkSession.createDataFrame([], ", ".join(f"`{c}` string" for c in columns))
    return scan_landed(files.sparkSession, landing_root, "films", columns).select(*columns)
