"""Parsing whole landed CSV files held as text, with Spark expressions.

``landing_files.content`` holds a complete CSV file per row. Headers differ
between files (padding, snake_case, extra or missing columns), so columns
are matched per file by normalised header name, which Spark's CSV reader
cannot do (it applies one schema to all files). The parse here is plain
Spark SQL on each file's text:

* records end at LF or CRLF; a field starting with a double quote is
  quoted, may hold commas and line breaks, and ``""`` inside it is one
  quote; a leading byte-order mark is ignored; blank lines are skipped;
* the first record is the header; names are trimmed, lower-cased and
  spaces become ``_``; a file whose names repeat is rejected whole;
* each data record becomes one row with the wanted columns taken by name;
  a missing column, a missing trailing field or an empty unquoted field is
  NULL, and extra columns are dropped. Values keep spaces and case.

The regular expressions use possessive quantifiers, so matching is linear
in the file size; each file is parsed inside the task that reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.sources.tables import FILM_COLUMNS

# One CSV field: a quoted field (doubled quotes inside, anything after the
# closing quote up to the next separator kept as junk) or an unquoted one.
FIELD = r'(?:"(?:[^"]++|"")*+"[^,\n]*+|[^,\n]*+)'
# One record: fields separated by commas, ending at a line feed or the end.
RECORD = r"(" + FIELD + r"(?:," + FIELD + r")*+)(?:\n|\z)"
# Fields of one record (the record has no line end). Each field starts at
# the record's start or right after a comma; the lookbehind (rather than
# consuming the comma) keeps an empty first field from hiding the comma
# that follows it.
FIELD_IN_RECORD = r"(?<=^|,)(" + FIELD + r")"

REQUIRED_COLUMNS = {
    "films": [
        "title",
        "genre",
        "director",
        "release_year",
        "production_budget",
        "us_box_office",
        "global_box_office",
        "opening_day_sales",
    ],
    "ratings": ["title"],
}


def csv_records(content: Column) -> Column:
    """Array of non-blank records (raw text, CR of CRLF removed)."""
    text = F.regexp_replace(content, "^﻿", "")
    records = F.regexp_extract_all(text, F.lit(RECORD), 1)
    records = F.transform(records, lambda r: F.regexp_replace(r, "\r$", ""))
    return F.filter(records, lambda r: r != F.lit(""))


def _unquote(field: Column) -> Column:
    quoted = F.regexp_replace(F.regexp_extract(field, r'^"((?:[^"]++|"")*+)"', 1), '""', '"')
    return F.when(field.startswith('"'), quoted).when(field == "", F.lit(None)).otherwise(field)


def record_fields(record: Column) -> Column:
    """Array of field values of one record (quotes removed, '' as NULL)."""
    return F.transform(F.regexp_extract_all(record, F.lit(FIELD_IN_RECORD), 1), _unquote)


def normalised_names(header_record: Column) -> Column:
    """Header names trimmed, lower-cased, spaces to ``_``."""
    return F.transform(
        record_fields(header_record),
        lambda n: F.regexp_replace(F.lower(F.trim(F.coalesce(n, F.lit("")))), " ", "_"),
    )


def repeated_names(names: Column) -> Column:
    """Sorted distinct names that occur more than once."""
    return F.array_sort(F.array_distinct(F.filter(names, lambda n: F.size(F.filter(names, lambda m: m == n)) > 1)))


def parsed_files(files: DataFrame) -> DataFrame:
    """Per file: its records, header names and whether names collide."""
    records = csv_records(F.col("content"))
    with_records = files.withColumn("__records", records)
    names = F.when(F.size("__records") > 0, normalised_names(F.element_at("__records", 1)))
    out = with_records.withColumn("__names", names)
    return out.withColumn(
        "__collides", F.coalesce(F.size(F.array_distinct("__names")) < F.size("__names"), F.lit(False))
    )


def files_lacking(files: DataFrame, needed: dict[str, list[str]]) -> DataFrame:
    """Files whose header repeats a name or lacks a column that its source needs.

    ``needed`` lists columns per source. Files without any record are fine.
    """
    parsed = parsed_files(files)
    lacks = F.lit(False)
    for source, columns in needed.items():
        missing = F.size(F.array_except(F.array(*map(F.lit, columns)), "__names")) > 0
        lacks = lacks | ((F.col("source") == source) & missing)
    return parsed.where(F.col("__names").isNotNull() & (F.col("__collides") | lacks)).select(*files.columns)


def read_landed_rows(files: DataFrame, columns=FILM_COLUMNS, keep=("file_id",), others: str | None = None) -> DataFrame:
    """One row per data record of each non-colliding file, as text columns.

    ``files`` has ``content`` and the ``keep`` columns. Columns are taken by
    normalised header name; a column the file lacks is NULL. ``others`` names a
    column for the values of all further columns, as (name, value) pairs in
    order of name, without missing values.
    """
    parsed = parsed_files(files.select(*keep, "content")).where(~F.col("__collides"))
    data = parsed.select(
        *keep,
        "__names",
        F.explode(F.slice("__records", 2, F.greatest(F.size("__records") - 1, F.lit(0)))).alias("__record"),
    )
    data = data.withColumn("__fields", record_fields(F.col("__record")))
    values = []
    for c in columns:
        pos = F.array_position("__names", F.lit(c)).cast("int")
        values.append(F.when(pos > 0, F.try_element_at("__fields", pos)).cast("string").alias(c))
    if others:
        pairs = F.transform("__names", lambda name, i: F.struct(name.alias("name"), F.get("__fields", i).alias("value")))
        further = F.filter(pairs, lambda p: ~p["name"].isin(*columns) & (p["value"] != ""))
        values.append(F.array_sort(further).alias(others))
    return data.select(*keep, *values)


def read_landed_films(landing_files: DataFrame) -> DataFrame:
    """The twelve film columns of every landed film file, as text."""
    films = landing_files.where(F.col("source") == "films")
    return read_landed_rows(films, FILM_COLUMNS, keep=("file_id",))


def validate_landed_headers(landing_files: DataFrame) -> DataFrame:
    """Per file: 'collision', 'missing' or 'ok', with the problem names."""
    parsed = parsed_files(landing_files.select("file_id", "source", "content"))
    names = F.coalesce(F.col("__names"), F.array().cast("array<string>"))
    required = F.when(F.col("source") == "films", F.array(*[F.lit(c) for c in REQUIRED_COLUMNS["films"]])).otherwise(
        F.array(*[F.lit(c) for c in REQUIRED_COLUMNS["ratings"]])
    )
    missing = F.array_sort(F.array_distinct(F.array_except(required, names)))
    collisions = repeated_names(names)
    status = (
        F.when(F.size(collisions) > 0, F.lit("collision"))
        .when(F.size(missing) > 0, F.lit("missing"))
        .otherwise(F.lit("ok"))
    )
    problems = (
        F.when(F.size(collisions) > 0, collisions)
        .when(F.size(missing) > 0, missing)
        .otherwise(F.array().cast("array<string>"))
    )
    return parsed.select("file_id", "source", status.alias("status"), problems.alias("problem_columns"))
