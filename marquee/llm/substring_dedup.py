"""Passages that repeat across documents, found by difference-cover anchors.

A passage is a window of ``WINDOW_WORDS`` words. Short runs of words are
hashed only where their position modulo ``PERIOD`` lies in a difference cover:
whatever the shift between two equal passages, some covered position falls on
the same word of both, so they share an anchor. Documents exchange those
anchors, about a third of their positions. Only around anchors that another
document has too are whole windows hashed and compared, and of equal windows
the first in (doc_id, position) order stays. Repeats within one document need
no exchange.

All exchanges aggregate inside each task first, and a document sends every
anchor and window once, so a passage that very many documents hold costs one
row per document.

Defined results: words are runs of anything but ASCII white space; null texts
have none; a null doc_id comes before all others; rows that share a doc_id
count as copies of one document, of which repeats are found against the other
documents and within each row. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm import words
from marquee.session import written

WINDOW_WORDS = 20

PERIOD, COVER = 13, (0, 1, 3, 9)
"""Every difference modulo 13 is one between two members of the cover."""


def _anchors(w: words.Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every anchor."""
    at, hashes = words.windows(w, size - PERIOD + 1)
    covered = np.isin((at - w.first[words.text_of(w, at)]) % PERIOD, COVER)
    return at[covered], hashes[covered]


def _once_per_text(w: words.Words, at: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first occurrence of each hash in each text, and for every occurrence which one that is."""
    text = words.text_of(w, at)
    order = np.lexsort((at, hashes, text))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1])
    which = np.empty(len(order), dtype=np.int64)
    which[order] = np.cumsum(new) - 1
    return order[new], which


def _mapped(docs: DataFrame, task: Callable, schema: str) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            yield task(batch, words.split(batch.column("text"), words.SPACED))

    return docs.mapInArrow(run, schema)


def _batch(**columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    arrays = [c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()]
    return pa.RecordBatch.from_arrays(arrays, list(columns))


def _lists(texts: int, owner: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(texts + 1)), pa.int32()), pa.array(values))


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row number and value of every entry of a list column; null lists have none."""
    rows = column.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(column)), rows), column.flatten().to_numpy()


def repeated_windows(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """doc_id and starts: first words of windows that an earlier document has too.

    A window that a document repeats is listed once, at its first place there.
    """

    def send_anchors(batch: pa.RecordBatch, w: words.Words) -> pa.RecordBatch:
        at, hashes = _anchors(w, size)
        once, _ = _once_per_text(w, at, hashes)
        text = words.text_of(w, at[once])
        place = (at[once] - w.first[text]).astype(np.int32)
        return _batch(anchor=hashes[once].view(np.int64), doc=batch.column("doc_id").take(pa.array(text)), place=place)

    def send_windows(batch: pa.RecordBatch, w: words.Words) -> pa.RecordBatch:
        owner, place = _flat(batch.column("places"))
        at, hashes = _anchors(w, size)
        # every place of a repeated anchor counts, not only the first that was sent
        once, which = _once_per_text(w, at, hashes)
        shared = np.isin(at[once], w.first[owner] + place)[which]
        near = np.zeros(len(w.hash) + 1, dtype=np.int64)  # windows that hold a shared anchor within their first period
        np.add.at(near, np.maximum(at[shared] - PERIOD + 1, w.first[words.text_of(w, at[shared])]), 1)
        np.add.at(near, at[shared] + 1, -1)
        start, hashes = words.windows(w, size)
        kept = np.cumsum(near)[start] > 0
        start, hashes = start[kept], hashes[kept]
        once, _ = _once_per_text(w, start, hashes)
        text = words.text_of(w, start[once])
        place = (start[once] - w.first[text]).astype(np.int32)
        return _batch(window=hashes[once].view(np.int64), doc=batch.column("doc_id").take(pa.array(text)), place=place)

    anchors = _mapped(docs, send_anchors, "anchor long, doc long, place int")
    shared = anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    shared = written(shared, "anchors")  # the join can then split the rows of a very common anchor over tasks
    places = anchors.join(shared.hint("shuffle_hash"), "anchor").groupBy("doc").agg(F.collect_set("place").alias("places"))
    places = written(places, "shared-anchors")
    near = docs.join(places, F.col("doc_id").eqNullSafe(F.col("doc"))).select("doc_id", "text", "places")
    windows = written(_mapped(near, send_windows, "window long, doc long, place int"), "shared-windows")
    first = windows.groupBy("window").agg(
        F.min("doc").alias("first"), F.bool_or(F.col("doc").isNull()).alias("unnamed"), F.count("*").alias("n")
    )
    first = written(first.where("n > 1").drop("n"), "first-windows")
    later = windows.join(first.hint("shuffle_hash"), "window").where("doc is not null and (unnamed or doc > first)")
    starts = later.groupBy("doc").agg(F.collect_set("place").alias("starts"))
    return written(starts.withColumnRenamed("doc", "repeat_id"), "repeated-windows")


def remove_repeats(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): what stays without repeated passages.

    Returns doc_id, n_words, n_removed, kept_sha256 and kept, the words that
    stay joined by single spaces.
    """
    docs = docs.select("doc_id", "text")

    def cut(batch: pa.RecordBatch, w: words.Words) -> pa.RecordBatch:
        owner, place = _flat(batch.column("starts"))
        start, hashes = words.windows(w, size)
        once, which = _once_per_text(w, start, hashes)
        repeated = np.isin(start[once], w.first[owner] + place)[which]
        own = np.ones(len(start), dtype=bool)
        own[once] = False
        covered = np.zeros(len(w.hash) + 1, dtype=np.int64)
        np.add.at(covered, start[repeated | own], 1)
        np.add.at(covered, start[repeated | own] + size, -1)
        stays = np.cumsum(covered)[:-1] == 0
        kept = []
        for i, text in enumerate(batch.column("text").to_pylist()):
            parts, mask = (text or "").encode().split(), stays[w.first[i] : w.first[i + 1]]
            kept.append(b" ".join(parts if mask.all() else [p for p, stay in zip(parts, mask.tolist()) if stay]))
        removed = np.concatenate([[0], np.cumsum(~stays)])
        return _batch(
            doc_id=batch.column("doc_id"),
            n_words=np.diff(w.first).astype(np.int64),
            n_removed=np.diff(removed[w.first]).astype(np.int64),
            kept_sha256=pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
            kept=pa.array(kept, pa.binary()).cast(pa.string()),
        )

    starts = repeated_windows(docs, size)
    marked = docs.join(starts, F.col("doc_id").eqNullSafe(F.col("repeat_id")), "left").select("doc_id", "text", "starts")
    return _mapped(marked, cut, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string")
