"""The landing zone: unchanged copies of landed files plus a manifest.

Every source file is copied into the landing zone byte for byte, one folder per
file (``<root>/<source>/files/file_id=<id>/``), and described by one JSON
manifest object: source, file name, copy location, ingestion time (UTC),
approximate row count and format. Copies are streamed, so a file may have any
size. What the manifest says about a file's content is found on the way: each
file is read once. Files come either as paths or, from a table of landed files,
as text.

The manifest also keeps what a reader of the copies must know: the header line,
and whether a quoted field holds a line break, as such a file cannot be split
between tasks.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampType

from marquee.sources.storage import complete_path, locate

log = logging.getLogger(__name__)

# Manifest labels of the two sources: source name and description.
SOURCE_LABELS = {
    "films": ("kaggle_movies", "Dataset sintetico de peliculas con info financiera y ratings"),
    "ratings": ("imdb_csv", "Dataset IMDb trabajado en el curso (exportado de MongoDB)"),
}

MANIFEST_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("fuente", StringType()),
        StructField("archivo", StringType()),
        StructField("landing_path", StringType()),
        StructField("fecha_ingesta", TimestampType()),
        StructField("filas_aprox", LongType()),
        StructField("formato", StringType()),
        StructField("descripcion", StringType()),
    ]
)

READING_SCHEMA = StructType([*MANIFEST_SCHEMA, StructField("encabezado", StringType()), StructField("multilinea", BooleanType())])
"""The manifest with each file's header, and whether its records may span lines."""

CHUNK_BYTES = 1 << 23
"""Files are copied in pieces of this size."""

HEADER_BYTES = 1 << 20
"""A file's header must end within this many bytes."""

_FIELD = rb'(?:"(?:[^"]++|"")*+"[^,\n]*+|[^,\n]*+)'
# A first record that is not blank; quoted names may hold line breaks.
_HEADER = re.compile(rb"(?:\xef\xbb\xbf)?(?:\r?\n)*+(" + _FIELD + rb"(?:," + _FIELD + rb")*+)(?:\n|\Z)")
# A quoted field that goes on after a line's end, or a line end that is no line
# feed. It may find more than that, which costs time and no rows.
_SPANS_LINES = re.compile(rb'(?:^|,)"(?:[^"\n]++|"")*+\n|\r(?!\n)', re.M)


def csv_files(spark: SparkSession, path: str, source: str) -> DataFrame:
    """The files below ``path`` as files to land, without reading them.

    Columns: file_id (from the file's path), source, file_name and path. The
    names come from Spark's own listing, which the driver holds; its readers
    would leave out empty files.
    """
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).inputFiles()
    files = spark.createDataFrame([(unquote(f),) for f in found], "path string")
    return files.select(
        F.shiftrightunsigned(F.xxhash64("path"), 1).alias("file_id"),
        F.lit(source).alias("source"),
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        "path",
    )


def line_count(content) -> F.Column:
    """Lines of a text: line feeds, plus one for a last unterminated line."""
    c = F.col(content) if isinstance(content, str) else content
    feeds = F.length(c) - F.length(F.regexp_replace(c, "\n", ""))
    unterminated = F.when((F.length(c) > 0) & ~c.endswith("\n"), 1).otherwise(0)
    return (feeds + unterminated).cast("long")


def zone_paths(landing_root: str, source: str) -> tuple[str, str]:
    """Folders of a source's landed copies and of its manifest."""
    base = f"{landing_root.rstrip('/')}/{source}"
    return f"{base}/files", f"{base}/manifest"


class FileFacts(NamedTuple):
    """What is found out about a file while it is copied."""

    lines: int
    header: str | None
    spans_lines: bool


def header_of(start: bytes, whole: bool = True) -> str | None:
    """The first record that is not blank, without its line end; None if there is none.

    ``start`` are the file's first bytes, ``whole`` tells that there are no more.
    """
    found = _HEADER.match(start)
    if not found:
        return None
    if not whole and found.end() == len(start):
        raise ValueError(f"a header is longer than {HEADER_BYTES} bytes")
    return found[1].removesuffix(b"\r").decode("utf-8", "replace") or None


def copy_stream(chunks: Iterable[bytes], out) -> FileFacts:
    """Write ``chunks`` to ``out`` and describe the CSV file that they form."""
    feeds, start, size, spans, last, last_line = 0, b"", 0, False, b"", b""
    for chunk in chunks:
        out.write(chunk)
        feeds += chunk.count(b"\n")
        size += len(chunk)
        if len(start) < HEADER_BYTES:
            start += chunk[: HEADER_BYTES - len(start)]
        if not spans:
            lines = last_line + chunk
            end = lines.rfind(b"\n") + 1
            spans = _SPANS_LINES.search(lines, 0, end) is not None or len(lines) - end > 8 * CHUNK_BYTES
            last_line = lines[end:]
        last = chunk[-1:] or last
    unterminated = size > 0 and last != b"\n"
    return FileFacts(feeds + unterminated, header_of(start, size <= HEADER_BYTES), spans or b"\r" in last_line[:-1])


def _chunks(path: str) -> Iterator[bytes]:
    system, place = locate(path)
    with system.open_input_stream(place, compression=None) as source:
        while chunk := source.read(CHUNK_BYTES):
            yield chunk


def copy_files(files: DataFrame, folder: str) -> DataFrame:
    """Copies each file to ``folder``/file_id=<id>/ and returns what is known about it then.

    ``files`` has file_id, file_name and either ``path`` or ``content``. The
    copies are made when the result is computed; a repeated task writes them anew.
    """
    folder = complete_path(files.sparkSession, folder)
    source = "path" if "path" in files.columns else "content"

    def copy(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i in range(batch.num_rows):
                file_id, value = batch.column("file_id")[i].as_py(), batch.column(source)[i]
                system, place = locate(f"{folder}/file_id={file_id}")
                system.create_dir(place, recursive=True)
                chunks = _chunks(value.as_py()) if source == "path" else [bytes(value.as_buffer() or b"")]
                with system.open_output_stream(f"{place}/part-0.txt", compression=None) as out:
                    found.append(copy_stream(chunks, out))
            facts = [pa.array(x, t) for x, t in zip(zip(*found), (pa.int64(), pa.string(), pa.bool_()))]
            if found:
                yield pa.RecordBatch.from_arrays([batch.column("file_id"), batch.column("file_name"), *facts], names)

    names = ["file_id", "file_name", "lines", "header", "spans_lines"]
    schema = "file_id long, file_name string, lines long, header string, spans_lines boolean"
    rows = files.select(F.col("file_id").cast("long").alias("file_id"), "file_name", source)
    if source == "path":  # a listing is one small partition
        rows = rows.repartition(files.sparkSession.sparkContext.defaultParallelism * 4, "file_id")
    return rows.mapInArrow(copy, schema)


def land_copies(files: DataFrame, source: str, files_folder: str, manifest_folder: str, mode: str = "overwrite") -> None:
    """Copy the files of one source and write their manifest entries, in one pass."""
    fuente, descripcion = SOURCE_LABELS[source]
    entries = copy_files(files, files_folder).select(
        "file_id",
        F.lit(fuente).alias("fuente"),
        F.col("file_name").alias("archivo"),
        F.concat(F.lit(f"{files_folder}/file_id="), F.col("file_id").cast("string")).alias("landing_path"),
        F.current_timestamp().alias("fecha_ingesta"),
        F.greatest(F.col("lines") - 1, F.lit(0)).alias("filas_aprox"),
        F.lit("csv").alias("formato"),
        F.lit(descripcion).alias("descripcion"),
        F.col("header").alias("encabezado"),
        F.col("spans_lines").alias("multilinea"),
    )
    entries.write.mode(mode).json(manifest_folder)


def land_files(landing_files: DataFrame, source: str, landing_root: str):
    """Replace the landed copies and the manifest of one source.

    Returns ``(manifest, skipped)``. With no file of the source nothing is
    written, earlier landing output stays in place and ``skipped`` is True.
    """
    spark = landing_files.sparkSession
    files = landing_files.where(F.col("source") == source)
    files_folder, manifest_folder = zone_paths(landing_root, source)
    if files.select("file_id").isEmpty():
        log.warning("no %s files to land; skipping this source", source)
        return spark.createDataFrame([], MANIFEST_SCHEMA), True
    spark.createDataFrame([], "value string").write.mode("overwrite").text(files_folder)
    land_copies(files, source, files_folder, manifest_folder)
    return read_manifest(spark, manifest_folder), False


def read_manifest(spark, manifest_folder: str, schema: StructType = MANIFEST_SCHEMA) -> DataFrame:
    """Manifest entries written under a folder."""
    return spark.read.schema(schema).json(manifest_folder)


def file_headers(files: DataFrame) -> DataFrame:
    """file_name, source and header of files given by ``path``, of which only the start is read."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            headers = []
            for path in batch.column("path").to_pylist():
                system, place = locate(path)
                with system.open_input_stream(place, compression=None) as source:
                    start = source.read(HEADER_BYTES)
                    headers.append(header_of(start, whole=not source.read(1)))
            yield pa.RecordBatch.from_arrays([batch.column("file_name"), batch.column("source"), pa.array(headers, pa.string())], names)

    names = ["file_name", "source", "header"]
    rows = files.select("file_name", "source", "path").repartition(files.sparkSession.sparkContext.defaultParallelism * 4, "path")
    return rows.mapInArrow(read, "file_name string, source string, header string")
