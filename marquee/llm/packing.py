"""Documents packed into training sequences of a fixed length.

Only the number of documents of each length matters to the plan, so it is made
from a histogram with at most one entry per length, however many documents
there are. First a dominance reduction after Martello and Toth fixes
combinations that some best packing must contain; best-fit in order of
decreasing length packs what remains. The plan is a short list of patterns
with how often each is used; every document then finds its place from its
length and its rank among the documents of that length.

Defined results: null text is an empty document, which still has its end
token; documents longer than a sequence are cut into full pieces and a rest;
repeated rows are packed once per row.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm import words
from marquee.llm.tokens import TokenCache
from marquee.session import checkpoint_root

RANK_GROUPS = 256
"""Documents of one length are numbered in this many separate groups."""


class Pattern(NamedTuple):
    """``times`` sequences that each hold ``count`` documents per listed length."""

    times: int
    items: tuple[tuple[int, int], ...]  # (length, count)


class _Lengths:
    """How many documents of each length are left, with ordered look-ups."""

    def __init__(self, counts: dict[int, int]) -> None:
        self.left = {length: n for length, n in counts.items() if n > 0}
        self.order = sorted(self.left)

    def take(self, length: int, n: int) -> None:
        self.left[length] -= n
        if not self.left[length]:
            del self.left[length]
            self.order.remove(length)

    def largest(self, most: int, without: tuple[int, ...] = ()) -> int:
        """The largest length up to ``most`` that is left besides ``without``; 0 if none."""
        for i in range(bisect_right(self.order, most) - 1, -1, -1):
            if self.left[self.order[i]] > without.count(self.order[i]):
                return self.order[i]
        return 0

    def smallest(self, n: int, without: int) -> list[int]:
        """The ``n`` shortest documents left besides one of length ``without``."""
        found: list[int] = []
        for length in self.order:
            found += [length] * min(n - len(found), self.left[length] - (length == without))
            if len(found) == n:
                break
        return found


def _dominant(lengths: _Lengths, item: int, capacity: int) -> tuple[int, ...] | None:
    """Documents that go best with ``item``: no other choice allows fewer sequences.

    One set dominates another if each document of the other can be matched,
    alone or with further ones, to a document of the set at least as long.
    """
    space = capacity - item
    first = lengths.largest(space, (item,))
    if not first:
        return ()
    short = lengths.smallest(3, item)
    if first == space or len(short) < 2 or short[0] + short[1] > space:
        return (first,)
    if len(short) == 3 and sum(short) <= space:
        return None  # three more would fit, which this test does not cover
    pairs = []
    for a in reversed(lengths.order[: bisect_right(lengths.order, space)]):
        b = lengths.largest(min(a, space - a), (item, a))
        if b:
            pairs.append((a + b, b))
    if not pairs or first >= max(s for s, _ in pairs):
        return (first,)
    second = lengths.largest(space - first, (item, first))
    return (first, second) if second and second >= max(b for _, b in pairs) else None


def reduce_dominated(lengths: _Lengths, capacity: int) -> list[Pattern]:
    """Fix every combination that dominates its alternatives, longest first."""
    fixed = []
    for item in reversed(list(lengths.order)):
        while item in lengths.left:
            others = _dominant(lengths, item, capacity)
            if others is None:
                break
            content = [(length, (item, *others).count(length)) for length in sorted({item, *others}, reverse=True)]
            # What is left only gets longer or rarer, so the choice stays dominant while it can be repeated.
            times = min(lengths.left[length] // n for length, n in content)
            fixed.append(Pattern(times, tuple(content)))
            for length, n in content:
                lengths.take(length, times * n)
    return fixed


def best_fit(lengths: _Lengths, capacity: int) -> list[Pattern]:
    """Longest documents first, each into the fullest sequence that has room."""
    rooms: list[int] = []
    open_: dict[int, list[Pattern]] = {}

    def put_back(room: int, pattern: Pattern) -> None:
        if room not in open_:
            insort(rooms, room)
            open_[room] = []
        open_[room].append(pattern)

    for length in reversed(lengths.order):
        left = lengths.left[length]
        while left:
            i = bisect_right(rooms, length - 1)
            if i < len(rooms):
                room = rooms[i]
                used = open_[room].pop()
                if not open_[room]:
                    del open_[room], rooms[i]
            else:
                room, used = capacity, Pattern(left, ())
            each = min(room // length, left)
            times = min(used.times, left // each)
            put_back(room - each * length, Pattern(times, (*used.items, (length, each))))
            left -= times * each
            if used.times > times and used.items:
                put_back(room, Pattern(used.times - times, used.items))
    return [p for patterns in open_.values() for p in patterns]


def plan(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns that hold every document, in few sequences of ``capacity``."""
    lengths = _Lengths(counts)
    return [*reduce_dominated(lengths, capacity), *best_fit(lengths, capacity)]


class Places(NamedTuple):
    """Where documents go: entries by (length, first rank), as aligned arrays."""

    key: np.ndarray  # length << 48 | first rank
    sequence: np.ndarray
    count: np.ndarray
    offset: np.ndarray


def places(patterns: list[Pattern]) -> Places:
    rows, ranks, sequence = [], {}, 0
    for times, items in patterns:
        offset = 0
        for length, count in items:
            rank = ranks.get(length, 0)
            rows.append(((length << 48) | rank, sequence, count, offset))
            ranks[length] = rank + times * count
            offset += length * count
        sequence += times
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)
    return Places(*table.T)


def document_pieces(docs: DataFrame, definition: str, capacity: int, end_token: int) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of every piece of every document.

    ``definition`` is the JSON text of a tokenizer; ``end_token`` closes each
    document. Token ids are checksummed as little-endian 32-bit integers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    names = ("doc_id", "piece", "start", "length", "ids_crc32")
    end = np.array([end_token], dtype="<u4")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = TokenCache(shared.value)
        for batch in words.slices(batches, size=4 * words.SLICE_BYTES):
            ids, first = cache.encode(batch.column("text"))
            rows = []
            for i, doc in enumerate(batch.column("doc_id").to_pylist()):
                own = np.concatenate([ids[first[i] : first[i + 1]], end])
                for piece, at in enumerate(range(0, len(own), capacity)):
                    part = own[at : at + capacity]
                    rows.append((doc, piece, at, len(part), zlib.crc32(part)))
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, definition: str, capacity: int = 4096, end_token: int = 1) -> DataFrame:
    """The pieces of every document with their sequence_id and offset there."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    pieces = document_pieces(docs, definition, capacity, end_token)
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_GROUPS)).cast("int")).checkpoint()
    counts = pieces.groupBy("length", "part").count()
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    found = spark.sparkContext.broadcast(places(plan(totals, capacity)))

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    ranked = pieces.withColumn("n", F.row_number().over(within)).join(starts, ["length", "part"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        table = found.value
        at = np.searchsorted(table.key, (length << 48) | rank, side="right") - 1
        nth = rank - (table.key[at] & ((1 << 48) - 1))
        return pd.DataFrame(
            {
                "sequence_id": table.sequence[at] + nth // table.count[at],
                "offset": table.offset[at] + nth % table.count[at] * length,
            }
        )

    placed = ranked.withColumn("place", place("length", F.col("before") + F.col("n") - 1))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
