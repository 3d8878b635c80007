"""Benchmark passages in training documents, found by a prefix-filtered join.

A benchmark item is cut into windows of consecutive words. A window can only
occur in a document that holds all of its five-word shingles, so it is enough
to look for one, the shingle that is rarest in all documents: the window's
prefix. Documents are scanned for prefixes; each hit joins its windows, must
leave room for the window around it, and is compared word by word.

Items, windows and hits stay distributed. Tasks only hold a bit table of fixed
size that tells which shingles may matter.

Defined results: null texts have no words; an item of fewer words than a
window is one window; items without words match nothing; rows that share a
doc_id are judged together and each get the result; an item without an id
counts in n_hit and not among the items. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm import words
from marquee.session import checkpoint_root

WINDOW_WORDS = 10
SHINGLE_WORDS = 5

_TABLE_BITS = 24  # 2 MB


def _shingles(w: words.Words, sizes: Iterable[int]) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of words of the given sizes."""
    found = [(at, h + np.uint64(size)) for size in sizes for at, h in [words.windows(w, size)]]
    return np.concatenate([at for at, _ in found]), np.concatenate([h for _, h in found])


def _lower_words(w: words.Words, first: int, last: int) -> list[str]:
    return [w.data[a:b].tobytes().lower().decode() for a, b in zip(w.start[first:last], w.end[first:last])]


def item_windows(items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """item_id, window (its words joined by a space), size, and for each shingle its place and hash."""
    schema = "item_id string, window string, size int, place int, shingle long"

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            w, rows = words.split(batch.column("text"), words.ALPHANUMERIC), []
            for i, item in enumerate(batch.column("item_id").to_pylist()):
                first, last = int(w.first[i]), int(w.first[i + 1])
                length = min(size, last - first)
                n = min(SHINGLE_WORDS, length)
                for at in range(first, last - length + 1) if length else ():
                    window = " ".join(_lower_words(w, at, at + length))
                    start = np.arange(at, at + length - n + 1)
                    hashes = words.hash_spans(w.hash, start, start + n) + np.uint64(n)
                    rows += [(item, window, length, place, h) for place, h in enumerate(hashes.view(np.int64).tolist())]
            types = (pa.string(), pa.string(), pa.int32(), pa.int32(), pa.int64())
            columns = list(zip(*rows)) or [()] * 5
            names = ["item_id", "window", "size", "place", "shingle"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return items.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(cut, schema)


def _bit_table(shingles: DataFrame) -> np.ndarray:
    """Which leading bits of hashes occur; 64 bits per row, so its size has a bound."""
    lead = F.shiftrightunsigned("shingle", 64 - _TABLE_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), lead.bitwiseAND(F.lit(63)).cast("int"))
    rows = shingles.select(F.shiftright(lead, 6).alias("at"), bit.alias("bit")).groupBy("at").agg(F.bit_or("bit").alias("bits"))
    found = rows.toArrow()
    table = np.zeros(1 << (_TABLE_BITS - 6), dtype=np.int64)
    table[found.column("at").to_numpy()] = found.column("bits").to_numpy()
    return table.view(np.uint64)


def _in_table(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    lead = hashes >> np.uint64(64 - _TABLE_BITS)
    return (table[(lead >> np.uint64(6)).astype(np.int64)] >> (lead & np.uint64(63))) & np.uint64(1) == 1


def shingle_counts(docs: DataFrame, table: np.ndarray, sizes: list[int]) -> DataFrame:
    """How often each shingle that may belong to an item occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            _, hashes = _shingles(words.split(batch.column("text"), words.ALPHANUMERIC), sizes)
            found, n = np.unique(hashes[_in_table(shared.value, hashes)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n, pa.int64())], ["shingle", "n"])

    return docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))


def _scan(docs: DataFrame, table: np.ndarray, sizes: list[int], window: int) -> DataFrame:
    """A row per document with its number of words, and one per possible prefix with the words around it."""
    shared = docs.sparkSession.sparkContext.broadcast(table)
    names = ["doc_id", "n_words", "at", "shingle", "around_from", "around"]

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            w = words.split(batch.column("text"), words.ALPHANUMERIC)
            at, hashes = _shingles(w, sizes)
            hit = _in_table(shared.value, hashes)
            at, hashes = at[hit], hashes[hit]
            doc = words.text_of(w, at)
            low, high = np.maximum(w.first[doc], at - window), np.minimum(w.first[doc + 1], at + window)
            none = [None] * batch.num_rows
            counts = np.diff(w.first)
            columns = [
                pa.concat_arrays([batch.column("doc_id"), batch.column("doc_id").take(pa.array(doc))]),
                pa.array(np.concatenate([counts, counts[doc]]), pa.int64()),
                pa.array(none + (at - w.first[doc]).tolist(), pa.int32()),
                pa.array(none + hashes.view(np.int64).tolist(), pa.int64()),
                pa.array(none + (low - w.first[doc]).tolist(), pa.int32()),
                pa.array(none + [_lower_words(w, a, b) for a, b in zip(low.tolist(), high.tolist())], pa.list_(pa.string())),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, n_words long, at int, shingle long, around_from int, around array<string>"
    return docs.select("doc_id", "text").mapInArrow(scan, schema)


def _covered(matches: DataFrame) -> DataFrame:
    """n_hit per document: words inside the union of its matches (start, size)."""
    before = Window.partitionBy("doc_id").orderBy("start", "size").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("size")
    seen = F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0)))
    new = matches.select("doc_id", F.greatest(end - seen, F.lit(0)).alias("new"))
    return new.groupBy("doc_id").agg(F.sum("new").alias("n_hit"))


def _digest(ids: Column) -> Column:
    return F.sha2(F.array_join(F.array_sort(ids), ","), 256)


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): what of ``items`` (item_id, text) it holds.

    Returns doc_id, n_words, n_hit (words inside an occurrence of a window),
    n_items, items_sha256 (of the sorted, comma-joined item ids), items and
    contaminated.
    """
    checkpoint_root(docs.sparkSession)
    cut = item_windows(items, window).checkpoint()
    sizes = sorted(min(SHINGLE_WORDS, r["size"]) for r in cut.select("size").distinct().collect())
    sizes = sorted(set(sizes)) or [SHINGLE_WORDS]
    counts = shingle_counts(docs, _bit_table(cut), sizes)
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "place", "shingle")).alias("rarest")
    prefixes = (
        cut.select("window", "size", "place", "shingle").distinct().join(counts, "shingle", "left")
        .groupBy("window", "size").agg(rarest)
        .where("rarest.n > 0")
        .select("window", "size", "rarest.place", "rarest.shingle")
        .checkpoint()
    )
    scanned = _scan(docs, _bit_table(prefixes), sizes, window).checkpoint()
    start = F.col("at") - F.col("place")
    inside = F.slice("around", F.greatest(start - F.col("around_from") + 1, F.lit(1)), F.col("size"))
    matches = (
        scanned.where("at is not null").join(prefixes, "shingle")
        .where((start >= 0) & (start + F.col("size") <= F.col("n_words")))
        .where(F.array_join(inside, " ") == F.col("window"))
        .select("doc_id", start.alias("start"), "size", "window")
        .distinct()
        .checkpoint()
    )
    found = matches.select("doc_id", "window").distinct().join(cut.select("item_id", "window").distinct(), "window")
    listed = found.groupBy("doc_id").agg(F.collect_set("item_id").alias("items"))
    results = _covered(matches).join(listed.withColumnRenamed("doc_id", "listed_id"), F.col("doc_id").eqNullSafe(F.col("listed_id")))
    rows = scanned.where("at is null").select(F.col("doc_id").alias("id"), "n_words")
    no_items = F.array().cast("array<string>")
    return rows.join(results, F.col("id").eqNullSafe(F.col("doc_id")), "left").select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(F.coalesce("items", no_items)).cast("long").alias("n_items"),
        _digest(F.coalesce("items", no_items)).alias("items_sha256"),
        F.coalesce("items", no_items).alias("items"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the documents that hold a passage of ``items``."""
    found = find_contamination(docs, items, window).where("contaminated").select(F.col("doc_id").alias("found_id")).distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["found_id"]), "left_anti")
