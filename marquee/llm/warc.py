"""WARC archives in seekable Zstandard bundles.

Tasks write the records of their rows into bundle files: several records per
independent Zstandard frame, and a seek table in a skippable frame at the
file's end, as the public seekable format lays it out. An index row per
record holds its file, its frame and its place in the decompressed frame, so
one record is read by decompressing one frame. Any Zstandard tool can
decompress a whole bundle.

Equal payloads are stored once: the record with the largest id is the
response, the others are revisits that refer to it.

Defined results: null html is an empty payload; rows that share the largest
id and the payload are all responses, and so are rows without any id.
Bundles get new names in every attempt of a task and only those of finished
tasks are in the index, so lost executors leave no wrong entries.
"""

from __future__ import annotations

import base64
import struct
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm import bitfilter
from marquee.session import checkpoint_root
from marquee.sources.storage import complete_path, locate

FRAME_BYTES = 1 << 18
"""A frame is closed once its records reach this size."""

BUNDLE_BYTES = 1 << 26
"""A bundle file is closed once its compressed frames reach this size."""

MOST_BLOCKS = 1 << 18
"""Length limit, in 64-bit blocks, of the filter that keeps single payloads out of the shuffle."""

SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1

INDEX_SCHEMA = "page_id long, file string, frame int, frame_start long, frame_bytes long, start long, length long"

RECORD_SCHEMA = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"
)


def record(page: dict) -> bytes:
    """One WARC record; a revisit has no payload, only what identifies it."""
    payload = b"" if page["record_type"] == "revisit" else page["payload"]
    address = " ".join((page["url"] or "").split())
    headers = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _urn(page["page_id"]),
        "WARC-Target-URI": address,
        "WARC-Payload-Digest": f"sha1:{page['payload_digest']}",
        "X-Payload-Length": page["payload_bytes"],
        "Content-Type": "text/html",
        "Content-Length": len(payload),
    }
    if page["record_type"] == "revisit":
        headers["WARC-Refers-To"] = _urn(page["refers_to"])
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + payload + b"\r\n\r\n"


def _urn(page_id: int | None) -> str:
    return "<urn:page:unknown>" if page_id is None else f"<urn:page:{page_id}>"


def _id(urn: str | None) -> int | None:
    found = (urn or "").strip("<>").rpartition(":")[2]
    return None if found in ("", "unknown") else int(found)


def parse_records(data: bytes) -> Iterator[dict]:
    """The records of a decompressed frame."""
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        lines = data[at : body - 4].decode().split("\r\n")[1:]
        headers = dict(line.split(": ", 1) for line in lines)
        length = int(headers["Content-Length"])
        yield {
            "page_id": _id(headers["WARC-Record-ID"]),
            "payload_bytes": int(headers["X-Payload-Length"]),
            "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
            "record_type": headers["WARC-Type"],
            "refers_to": _id(headers.get("WARC-Refers-To")),
            "url": headers["WARC-Target-URI"],
            "payload": data[body : body + length],
        }
        at = body + length + 4


class BundleWriter:
    """Writes one bundle; ``add`` returns where the record will be found."""

    def __init__(self, folder: str, level: int = 3) -> None:
        self.file = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.warc.zst"
        system, path = locate(self.file)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self.out = system.open_output_stream(path, compression=None)
        self.compressor = zstandard.ZstdCompressor(level=level)
        self.frames: list[tuple[int, int]] = []
        self.written = self.pending_bytes = 0
        self.pending: list[tuple[int | None, bytes]] = []

    def add(self, page_id: int | None, data: bytes) -> list[tuple]:
        """Index rows that became final with this record."""
        self.pending.append((page_id, data))
        self.pending_bytes += len(data)
        return self.flush() if self.pending_bytes >= FRAME_BYTES else []

    def flush(self) -> list[tuple]:
        if not self.pending:
            return []
        frame = self.compressor.compress(b"".join(data for _, data in self.pending))
        self.out.write(frame)
        index, start = [], 0
        for page_id, data in self.pending:
            index.append((page_id, self.file, len(self.frames), self.written, len(frame), start, len(data)))
            start += len(data)
        self.frames.append((len(frame), self.pending_bytes))
        self.written += len(frame)
        self.pending, self.pending_bytes = [], 0
        return index

    def close(self) -> list[tuple]:
        index = self.flush()
        entries = b"".join(struct.pack("<II", *frame) for frame in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(entries) + len(footer)) + entries + footer)
        self.out.close()
        return index


def seek_table(file: str) -> list[tuple[int, int]]:
    """Start and compressed size of every frame of a bundle, from its footer."""
    system, path = locate(file)
    with system.open_input_file(path) as f:
        size = f.size()
        n, _, magic = struct.unpack("<IBI", f.read_at(9, size - 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{file} has no seek table")
        sizes = struct.unpack(f"<{2 * n}I", f.read_at(8 * n, size - 9 - 8 * n))[::2]
    starts = [0]
    for s in sizes:
        starts.append(starts[-1] + s)
    return list(zip(starts, sizes))


def read_frame(file: str, start: int, size: int) -> bytes:
    system, path = locate(file)
    with system.open_input_file(path) as f:
        return zstandard.ZstdDecompressor().decompress(f.read_at(size, start))


def read_record(entry: dict) -> dict:
    """The record that an index row points at, from its frame alone."""
    frame = read_frame(entry["file"], entry["frame_start"], entry["frame_bytes"])
    return next(parse_records(frame[entry["start"] : entry["start"] + entry["length"]]))


def _plan_records(pages: DataFrame, smallest_revisit: int) -> DataFrame:
    """Each page with its payload, its digest and which record it becomes."""
    checkpoint_root(pages.sparkSession)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1"))
    groups = hashed.groupBy("sha1").agg(F.max("page_id").alias("last"), F.count("*").alias("n")).where("n > 1")
    groups = groups.checkpoint()  # the join can then split the pages of a very large group over tasks
    blocks = min(MOST_BLOCKS, 1 << max(10, (groups.count() // 4).bit_length()))
    repeated = bitfilter.may_contain(bitfilter.build(groups, "sha1", blocks), F.col("sha1"), blocks)
    tested = hashed.withColumn("repeated", repeated)
    joined = tested.where("repeated").join(groups, "sha1", "left").select("page_id", "url", "payload", "sha1", "last")
    single = tested.where("not repeated").select("page_id", "url", "payload", "sha1", F.lit(None).cast("long").alias("last"))
    size = F.octet_length("payload").cast("long")
    again = (size >= smallest_revisit) & (~F.col("page_id").eqNullSafe(F.col("last"))) & F.col("last").isNotNull()
    return joined.unionByName(single).select(
        "page_id",
        "url",
        F.when(again, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
        F.unhex("sha1").alias("sha1"),
        size.alias("payload_bytes"),
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.when(again, F.col("last")).alias("refers_to"),
    )


def write_archives(pages: DataFrame, folder: str, smallest_revisit: int = 0) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) below ``folder``.

    ``folder`` must be on storage that all executors share. Returns the index
    as written to ``folder``/index. Payloads of fewer than
    ``smallest_revisit`` bytes are never stored as revisits.
    """
    schema = pa.schema(
        [("page_id", pa.int64()), ("file", pa.string()), ("frame", pa.int32())]
        + [(c, pa.int64()) for c in ("frame_start", "frame_bytes", "start", "length")]
    )

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None

        def index(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)

        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                page = batch.slice(i, 1).to_pylist()[0]
                page["payload_digest"] = base64.b32encode(page["sha1"]).decode()
                bundle = bundle or BundleWriter(f"{folder.rstrip('/')}/bundles")
                rows += bundle.add(page["page_id"], record(page))
                if bundle.written >= BUNDLE_BYTES:
                    rows += bundle.close()
                    bundle = None
            yield index(rows)
        if bundle:
            yield index(bundle.close())

    folder = complete_path(pages.sparkSession, folder)
    path = f"{folder.rstrip('/')}/index"
    _plan_records(pages, smallest_revisit).mapInArrow(write, INDEX_SCHEMA).write.parquet(path)
    return pages.sparkSession.read.parquet(path)


def read_archives(index: DataFrame) -> DataFrame:
    """All records of the bundles that ``index`` names, read frame by frame.

    Columns: page_id, payload_bytes, payload_digest, record_type, refers_to,
    url and payload (empty for revisits).
    """
    names = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(c.split()[0], types[c.split()[1]]) for c in RECORD_SCHEMA.split(", ")])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column("file").to_pylist():
                for start, size in seek_table(file):
                    found = list(parse_records(read_frame(file, start, size)))
                    yield pa.RecordBatch.from_pylist([{n: r[n] for n in names} for r in found], schema=schema)

    files = index.select("file").distinct().checkpoint()
    return files.repartition(max(1, files.count())).mapInArrow(read, RECORD_SCHEMA)  # a task for each bundle
