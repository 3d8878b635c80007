"""Near-duplicate documents by consistent weighted sampling.

A document is its five-word shingles, weighted by how often they occur in it
and how rare they are in all documents, so text that many documents share
counts little. Improved consistent weighted sampling draws shingles such that
two documents draw the same one with the probability of their weighted
Jaccard similarity. Documents that agree on all draws of some band are
compared by their true similarity; links above the threshold join documents
into classes.

Document frequencies are counted in a table of fixed size, where rare shingles
share cells. Of texts that are mostly copies of one another only the first
few count, or a large group would make its own text look common and its edits
weighty. A few draws of every document find those that
may have a partner at all. They get many more draws in nested bands: buckets
of agreement on four, then on eight draws. In each bucket every document is
first compared with the most central one, which joins most groups at once.
Long buckets are then sorted by the further draws of a band, so that the most
similar documents stand together, and cut into runs of bounded length, within which
all documents are compared. This is repeated band by band, each time in another
order, while it joins classes. At last any two documents that share a bucket and are
still in different classes are held against each other: a bucket is dealt into
blocks of bounded size, and every two blocks make a run. So no pair is left out, no
task holds a whole bucket, and the work that grows with the square of a bucket is
that between its remaining classes. Documents of a run are compared by their draws
and then in full, and only the links found leave the task.

Defined results: words are runs of anything but ASCII white space; a text of
fewer than five words is one shingle; texts with the same words are one class
whatever their length, texts without words included; null counts as empty; a
class is named by its smallest doc_id. Other columns are ignored.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm import words
from marquee.operators.components import edge_components
from marquee.session import checkpoint_root, written

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_DRAWS = 5, 2
"""First search: at a similarity of 0.8, 99.4% of pairs meet in at least one band."""

COPY_BANDS, COPY_DRAWS = 8, 4
"""Search for copies before weights are known: 98% of pairs at a similarity of 0.8 meet in a band."""

FINE_BANDS, FINE_DRAWS = 16, (4, 8)
"""Second search, among documents that met another: bands, and draws of a coarse and a fine bucket."""

MARGIN = 0.12
"""Pairs whose draws agree this much less often than the similarity asked for are not compared in full."""

RUN = 512
"""Documents of a run or block of a long bucket."""

BOTH = 2
"""Side of a row that is compared with all others of its run."""

CELLS = 1 << 16
"""Cells that count in how many documents shingles occur."""

_ID_BITS = 44  # of a shingle's hash; the rest of a sort key is the text number


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of texts: text number, shingle and count; and a hash of each text's words."""
    w = words.split(texts, words.SPACED)
    sizes = np.diff(w.first)
    at, found = words.windows(w, SHINGLE_WORDS)
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE_WORDS))
    found = np.concatenate([found, words.hash_spans(w.hash, w.first[short], w.first[short + 1])])
    text = np.concatenate([words.text_of(w, at), short]).astype(np.uint64)
    keys, counts = np.unique(text << np.uint64(_ID_BITS) | found >> np.uint64(64 - _ID_BITS), return_counts=True)
    whole = words.hash_spans(w.hash, w.first[:-1], w.first[1:])
    return (keys >> np.uint64(_ID_BITS)).astype(np.int64), keys & np.uint64((1 << _ID_BITS) - 1), counts, whole


def _cell(shingle: np.ndarray) -> np.ndarray:
    return (shingle % np.uint64(CELLS)).astype(np.int64)


def _copy_keys(text: np.ndarray, shingle: np.ndarray, n_texts: int) -> np.ndarray:
    """Keys of each text's bands of unweighted minimum hashes."""
    first = np.flatnonzero(np.diff(text, prepend=-1))
    least = np.zeros((n_texts, COPY_BANDS * COPY_DRAWS), dtype=np.uint64)
    for k in range(least.shape[1] if len(first) else 0):
        factor = np.uint64((2 * k + 3) * 0x9E3779B97F4A7C15 % 2**64 | 1)
        least[text[first], k] = np.minimum.reduceat(shingle * factor, first)
    return band_keys(least, COPY_BANDS, COPY_DRAWS, COPY_DRAWS)


def _counted(docs: DataFrame) -> DataFrame:
    """Cells of the shingles (column cells) of every text that is no copy, or near copy, of one counted before."""

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            text, shingle, _, whole = shingles(batch.column("text"))
            ends = 2 * np.searchsorted(text, np.arange(batch.num_rows + 1))
            data = [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(_cell(shingle).astype(np.uint16))]
            cells = pa.Array.from_buffers(pa.binary(), batch.num_rows, data)
            keys = _long_lists(_copy_keys(text, shingle, batch.num_rows))
            yield pa.RecordBatch.from_arrays([pa.array(whole.view(np.int64)), keys, cells], ["whole", "keys", "cells"])

    described = docs.select("text").mapInArrow(describe, "whole long, keys array<long>, cells binary")
    described = described.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    firsts = described.groupBy("whole").agg(F.min("row").alias("row")).select("row")
    buckets = written(described.select("row", "keys").join(firsts, "row").select("row", F.explode("keys").alias("key")), "buckets")
    heads = written(buckets.groupBy("key").agg(F.min("row").alias("head"), F.count("*").alias("n")).where("n > 1"), "heads")
    copies = buckets.join(heads, "key").where("row <> head").select("row").distinct()
    counted = firsts.join(copies, "row", "left_anti")
    return described.select("row", "cells").join(counted, "row", "left_semi").select("cells")


def rarity(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of each cell, with groups of copies counted about once."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(CELLS, dtype=np.int64), 0
        for batch in batches:
            found = np.frombuffer(b"".join(batch.column("cells").to_pylist()), dtype=np.uint16)
            total += np.bincount(found, minlength=CELLS)
            n += batch.num_rows
        yield from _blocks(total, n)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        n = 0
        for batch in batches:
            for row in batch.to_pylist():
                sums[row["block"]] = sums.get(row["block"], 0) + np.frombuffer(row["counts"], dtype=np.int64)
                n += row["n"]
        for block, total in sums.items():
            yield _block(block, total, n)
            n = 0

    schema = "block int, counts binary, n long"
    parts = _counted(docs).mapInArrow(count, schema).repartition("block").mapInArrow(add, schema)
    found = sorted(parts.collect(), key=lambda r: r["block"])
    n = sum(r["n"] for r in found)
    totals = np.concatenate([np.frombuffer(r["counts"], dtype=np.int64) for r in found]) if found else np.zeros(CELLS)
    return np.log((n + 1) / (np.minimum(totals, n) + 0.5)).astype(np.float32)


_BLOCKS = 64


def _block(block: int, counts: np.ndarray, n: int) -> pa.RecordBatch:
    columns = [pa.array([block], pa.int32()), pa.array([counts.tobytes()], pa.binary()), pa.array([n], pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["block", "counts", "n"])


def _blocks(counts: np.ndarray, n: int) -> Iterator[pa.RecordBatch]:
    for i, part in enumerate(np.split(counts, _BLOCKS)):
        yield _block(i, part, n if i == 0 else 0)


def draws(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_texts: int, n_draws: int) -> np.ndarray:
    """Consistent weighted samples: one number per text (that has shingles) and draw.

    After Ioffe: for every shingle, r and c are Gamma(2, 1) and b is uniform,
    all taken from its hash; the drawn shingle has the smallest
    c / exp(r * (floor(ln(weight) / r + b) - b + 1)).
    """
    first = np.flatnonzero(np.diff(text, prepend=-1))
    owner = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(text))))
    log_weight = np.log(weight).astype(np.float32)
    result = np.zeros((n_texts, n_draws), dtype=np.uint64)
    for k in range(n_draws):
        bits = words.mix(shingle + np.uint64((k + 1) * 0x9E3779B97F4A7C15 % 2**64))
        r = _GAMMA[(bits & np.uint64(4095)).astype(np.int64)]
        b = ((bits >> np.uint64(12)) & np.uint64(4095)).astype(np.float32) / np.float32(4096)
        u = ((bits >> np.uint64(24)) & np.uint64(0xFFFFF)).astype(np.float32) + np.float32(0.5)
        u *= (bits >> np.uint64(44)).astype(np.float32) + np.float32(0.5)
        c = np.log(np.float32(40 * np.log(2)) - np.log(u) + np.float32(1e-7))
        step = np.floor(log_weight / r + b)
        value = c - r * (step - b + 1)
        least = np.minimum.reduceat(value, first) if len(first) else value
        hit = np.flatnonzero(value == least[owner])
        hit = hit[np.unique(owner[hit], return_index=True)[1]]
        result[text[hit], k] = words.mix(shingle[hit] * np.uint64(0x9E3779B97F4A7C15) + step[hit].astype(np.int64).astype(np.uint64))
    return result


def _gamma_quantiles(n: int) -> np.ndarray:
    """Quantiles of the Gamma(2, 1) distribution, 1 - exp(-x) * (1 + x)."""
    x = np.linspace(0, 40, 400_001)
    return np.interp((np.arange(n) + 0.5) / n, 1 - np.exp(-x) * (1 + x), x).astype(np.float32)


_GAMMA = _gamma_quantiles(4096)


def band_keys(drawn: np.ndarray, bands: int, width: int, used: int) -> np.ndarray:
    """A key per text and band, from the first ``used`` of each band's ``width`` draws."""
    start = width * np.arange(len(drawn) * bands)
    keys = words.hash_spans(drawn.reshape(-1), start, start + used).reshape(len(drawn), bands)
    return keys + np.arange(bands, dtype=np.uint64) * np.uint64(2 * used + 1)


def _draw(texts: pa.Array, idf: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Draws of each text, which texts have shingles, and a hash of each text's words."""
    text, shingle, count, whole = shingles(texts)
    drawn = draws(text, shingle, count * idf[_cell(shingle)], len(texts), n)
    return drawn, np.bincount(text, minlength=len(texts)) > 0, whole


def similarities(a: pa.Array, b: pa.Array, idf: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of aligned texts."""
    (ta, sa, ca, _), (tb, sb, cb, _) = shingles(a), shingles(b)
    key = np.concatenate([x.astype(np.uint64) << np.uint64(_ID_BITS) | s for x, s in ((ta, sa), (tb, sb))])
    weight = np.concatenate([ca * idf[_cell(sa)], cb * idf[_cell(sb)]]).astype(np.float64)
    order = np.argsort(key, kind="stable")
    key, weight = key[order], weight[order]
    text = (key >> np.uint64(_ID_BITS)).astype(np.int64)
    both = np.flatnonzero(key[1:] == key[:-1])
    shared = np.bincount(text[both], np.minimum(weight[both], weight[both + 1]), minlength=len(a))
    total = np.bincount(text, weight, minlength=len(a)) - shared
    return np.divide(shared, total, out=np.zeros(len(a)), where=total > 0)


def _long_lists(values: np.ndarray) -> pa.Array:
    """A 2-D array as an Arrow column of lists of 64-bit integers."""
    flat = pa.array(np.ascontiguousarray(values).reshape(-1).view(np.int64))
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), flat)


def _met(keyed: DataFrame) -> DataFrame:
    """doc_id of each document that shares a bucket with another one."""
    buckets = keyed.select("doc_id", F.explode("keys").alias("key"))
    shared = buckets.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    shared = written(shared.select("key"), "shared")  # the join can then split the rows of a very large bucket over tasks
    return buckets.join(shared, "key").select("doc_id").distinct()


def _leaders(keyed: DataFrame) -> DataFrame:
    """Pairs (a, b), a > b, of each document and the most central one of each of its buckets.

    The more documents share a document's buckets, the more central it is: an
    original shares more draws with its copies than they do with one another.
    """
    buckets = keyed.select("doc_id", F.explode("keys").alias("key"))
    sizes = written(buckets.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "sizes")
    shared = written(buckets.join(sizes, "key"), "shared")
    central = written(shared.groupBy("doc_id").agg(F.sum("n").alias("central")), "central")
    ranked = shared.join(central, "doc_id").select("key", F.struct("central", (-F.col("doc_id")).alias("minus")).alias("rank"))
    leaders = written(ranked.groupBy("key").agg((-F.max("rank")["minus"]).alias("leader")), "leaders")
    pairs = shared.join(leaders, "key").where("doc_id <> leader")
    return pairs.select(F.greatest("doc_id", "leader").alias("a"), F.least("doc_id", "leader").alias("b")).distinct()


def _runs(batches: Iterable[pa.RecordBatch], longest: int) -> Iterator[pa.RecordBatch]:
    """Rows sorted by ``key`` in pieces that hold whole runs of up to ``longest`` rows; column run numbers them."""
    held: pa.Table | None = None
    for last, batch in _with_last(batches):
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held.select(rows.column_names), rows])
        key = rows.column("key").to_numpy()
        first = np.flatnonzero(np.diff(key, prepend=key[:1] - 1))  # of each bucket
        at = np.arange(len(key)) - np.repeat(first, np.diff(np.append(first, len(key))))
        run = np.cumsum(at % longest == 0) - 1
        starts = np.append(np.flatnonzero(at % longest == 0), len(run))
        end = len(run) if last else int(starts[-2]) if len(run) else 0
        held, start = rows.slice(end), 0
        while start < end:  # a few runs at a time, as each may have many pairs
            stop = int(starts[max(np.searchsorted(starts, start + 2 * RUN, side="right") - 1, np.searchsorted(starts, start) + 1)])
            stop = min(stop, end)
            yield rows.slice(start, stop - start).append_column("run", pa.array(run[start:stop])).combine_chunks().to_batches()[0]
            start = stop


def _with_last(items: Iterable) -> Iterator[tuple[bool, object]]:
    """Each item after whether it is the last one."""
    waiting = []
    for item in items:
        if waiting:
            yield False, waiting.pop()
        waiting.append(item)
    if waiting:
        yield True, waiting.pop()


def _agreeing(rows: pa.RecordBatch, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of rows of one run but different classes that agree on ``least`` of their draws, and on how many.

    With a column side, only pairs from different sides or from ``BOTH`` count. With
    a column keys, only pairs whose first shared bucket is that of the run, at ``place``.
    """
    run, label = (rows.column(c).to_numpy() for c in ("run", "class_id"))
    marks = np.frombuffer(b"".join(rows.column("marks").to_pylist()), dtype=np.uint8).reshape(len(run), -1)
    side = rows.column("side").to_numpy() if "side" in rows.schema.names else np.full(len(run), BOTH)
    keys = rows.column("keys").flatten().to_numpy().reshape(len(run), -1) if "keys" in rows.schema.names else None
    place = rows.column("place").to_numpy() if keys is not None else None
    found: list[tuple] = []
    at, step = np.arange(len(run)), 1
    while len(at := at[at + step < len(run)]):
        at = at[run[at] == run[at + step]]
        x = at[(label[at] != label[at + step]) & ((side[at] != side[at + step]) | (side[at] == BOTH))]
        for part in (x[i : i + 8192] for i in range(0, len(x), 8192)):
            same = (marks[part] == marks[part + step]).view(np.uint8)
            share = np.add.reduce(same, axis=1, dtype=np.uint8) / marks.shape[1]  # there are fewer than 256 draws
            near = np.flatnonzero(share >= least)
            if keys is not None:
                first = (keys[part[near]] == keys[part[near] + step]).argmax(axis=1)
                near = near[first == place[part[near]]]
            found.append((part[near], part[near] + step, share[near]))
        step += 1
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))


def _similar_pairs(texts: pa.Array, x: np.ndarray, y: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of pairs of ``texts``, some of them in many pairs."""
    found = [np.zeros(0)]
    sizes = pa.compute.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(sizes[x] + sizes[y]) // words.SLICE_BYTES
    for part in np.split(np.arange(len(x)), np.flatnonzero(np.diff(piece)) + 1):
        found.append(similarities(texts.take(pa.array(x[part])), texts.take(pa.array(y[part])), idf))
    return np.concatenate(found)


def _links_within(rows: pa.RecordBatch, least: float, similarity: float, idf: np.ndarray) -> pa.RecordBatch:
    """Links that join all classes of each run that have a near-duplicate pair.

    The pairs that agree most are compared first; pairs whose classes have been
    joined meanwhile are left out.
    """
    x, y, share = _agreeing(rows, least)
    doc, run = rows.column("doc_id").to_numpy(), rows.column("run").to_numpy()
    # Classes of different runs count as different here.
    _, label = np.unique(np.stack([run, rows.column("class_id").to_numpy()]), axis=1, return_inverse=True)
    label = label.reshape(-1)
    order = np.argsort(-share, kind="stable")
    x, y = x[order], y[order]
    links, tried = [], 1
    while len(x):
        low, high = np.minimum(label[x], label[y]), np.maximum(label[x], label[y])
        by_pair = np.lexsort([np.arange(len(x)), high, low])
        new = np.diff(low[by_pair], prepend=-1).astype(bool) | np.diff(high[by_pair], prepend=-1).astype(bool)
        place = np.arange(len(x)) - np.maximum.accumulate(np.where(new, np.arange(len(x)), 0))
        now = np.zeros(len(x), dtype=bool)
        now[by_pair[place < tried]] = True  # the first few of each two classes
        true = _similar_pairs(rows.column("text"), x[now], y[now], idf)
        for a, b, s in zip(x[now], y[now], true):
            if s >= similarity and label[a] != label[b]:
                label[label == label[b]] = label[a]
                links.append((max(doc[a], doc[b]), min(doc[a], doc[b]), s))
        left = ~now & (label[x] != label[y])
        x, y, tried = x[left], y[left], tried * 4
    a, b, s = zip(*links) if links else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(s, pa.float64())], ["a", "b", "similarity"])


def _buckets(marked: DataFrame, classes: DataFrame, *columns: F.Column) -> tuple[DataFrame, DataFrame]:
    """Documents by bucket (column key), with their class; and the size of each bucket that holds several classes."""
    labelled = marked.join(classes, "doc_id", "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))
    buckets = labelled.select("doc_id", "class_id", "marks", *columns)
    sizes = buckets.groupBy("key").agg(F.count("*").alias("n"), F.min("class_id").alias("x"), F.max("class_id").alias("y"))
    return buckets, sizes.where("x < y").select("key", "n")


def _sorted_runs(marked: DataFrame, classes: DataFrame, band: int, run: int) -> DataFrame | None:
    """Members of the long buckets of a band, the most similar ones side by side; None if there are no such buckets."""
    further = F.col("keys")[FINE_BANDS + (band + 1) % FINE_BANDS].alias("further")
    buckets, mixed = _buckets(marked, classes, further, F.col("keys")[band].alias("key"))
    long = written(mixed.where(F.col("n") > run).select("key"), "long")
    if long.isEmpty():
        return None
    return buckets.join(long, "key")


def _all_runs(marked: DataFrame, classes: DataFrame, run: int) -> DataFrame:
    """Members of all buckets in runs (column key) such that any two of one bucket but different classes share a run.

    A long bucket is dealt into blocks of about ``run`` documents, and every two
    blocks make a run. Classes that fill a block have blocks of their own, which
    need not be held against each other.
    """
    coarse = F.posexplode(F.slice("keys", 1, FINE_BANDS)).alias("place", "key")  # each fine bucket lies within a coarse one
    buckets, mixed = _buckets(marked, classes, coarse)
    mixed = written(mixed, "mixed")
    short = buckets.join(mixed.where(F.col("n") <= run).select("key"), "key").withColumn("side", F.lit(BOTH))
    long = mixed.where(F.col("n") > run).select("key")
    if long.isEmpty():
        return short
    long = buckets.join(long, "key")
    large = F.col("n") >= run
    part = F.struct(large.alias("large"), F.when(large, F.col("class_id")).otherwise(0).alias("own")).alias("part")
    parts = written(long.groupBy("key", "class_id").agg(F.count("*").alias("n")).select("key", "class_id", "n", part), "parts")
    sizes = written(parts.groupBy("key", "part").agg(F.ceil(F.sum("n") / run).alias("blocks")), "sizes")
    block = F.struct("part", F.pmod(F.xxhash64("doc_id"), "blocks").alias("piece")).alias("block")
    members = long.join(parts.drop("n").join(sizes, ["key", "part"]), ["key", "class_id"]).select(*buckets.columns, block)

    pieces = sizes.select("key", "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("piece"))
    blocks = pieces.select("key", F.struct("part", "piece").alias("x"))
    apart = ~F.col("x.part.large") | (F.col("x.part") != F.col("y.part"))
    pairs = blocks.join(blocks.withColumnRenamed("x", "y"), "key").where("x <= y").where(apart)
    pairs = written(pairs.withColumn("run", F.monotonically_increasing_id()), "pairs")
    sides = F.when(F.col("x") == F.col("y"), F.array("x")).otherwise(F.array("x", "y"))
    ends = pairs.select("key", "run", F.size(sides).alias("sides"), F.posexplode(sides).alias("side", "block"))
    ends = ends.withColumn("side", F.when(F.col("sides") == 1, BOTH).otherwise(F.col("side"))).drop("sides")
    held = members.join(ends, ["key", "block"]).drop("key", "block").withColumnRenamed("run", "key")
    return short.unionByName(held)


def _links_in_runs(members: DataFrame, order: list[str], texts: DataFrame, longest: int, similarity: float, idf: np.ndarray) -> DataFrame:
    """Links (a, b, similarity) that join the classes of each run that have a near-duplicate pair.

    Buckets are sorted by ``order`` and cut into runs of up to ``longest`` documents; without an order each is one run.
    """
    shared = members.sparkSession.sparkContext.broadcast(idf)
    least = similarity - MARGIN

    def promising(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _runs(batches, longest):
            x, y, _ = _agreeing(rows, least)
            yield rows.drop_columns(["run"]).take(pa.array(np.union1d(x, y)))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _runs(batches, longest):
            yield _links_within(rows, least, similarity, shared.value)

    def in_runs(rows: DataFrame) -> DataFrame:
        dealt = rows.repartitionByRange("key", *order) if order else rows.repartition("key")
        return dealt.sortWithinPartitions("key", *order)

    near = written(in_runs(members).mapInArrow(promising, members.schema), "alike")
    rows = in_runs(near.join(texts, "doc_id"))
    return written(rows.mapInArrow(compare, "a long, b long, similarity double").distinct(), "links")


def near_duplicate_links(docs: DataFrame, idf: np.ndarray, similarity: float = SIMILARITY, run: int = RUN) -> DataFrame:
    """Links (a, b, similarity) that connect every near-duplicate among texts with different words.

    Longer buckets than ``run`` documents are compared in parts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(idf)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            drawn, any_, whole = _draw(batch.column("text"), shared.value, BANDS * BAND_DRAWS)
            keys = _long_lists(band_keys(drawn, BANDS, BAND_DRAWS, BAND_DRAWS))
            columns = [batch.column("doc_id"), pa.array(whole.view(np.int64)), keys]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "whole", "keys"]).filter(pa.array(any_))

    def search_more(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coarse, fine = FINE_DRAWS
        for batch in words.slices(batches):
            drawn = _draw(batch.column("text"), shared.value, FINE_BANDS * fine)[0]
            keys = np.hstack([band_keys(drawn, FINE_BANDS, fine, used) for used in (coarse, fine)])
            marks = pa.array([row.tobytes() for row in drawn.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _long_lists(keys), marks], ["doc_id", "keys", "marks"])

    def alike(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint8) for c in ("x", "y"))
            share = (x == y).reshape(batch.num_rows, -1).mean(axis=1)
            yield batch.select(["a", "b"]).filter(pa.array(share >= similarity - MARGIN))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "x"):
            found = similarities(batch.column("x"), batch.column("y"), shared.value)
            columns = [batch.column("a"), batch.column("b"), pa.array(found)]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "similarity"]).filter(pa.array(found >= similarity))

    docs = docs.where("doc_id is not null").select("doc_id", "text")
    searched = docs.mapInArrow(search, "doc_id long, whole long, keys array<long>").checkpoint()
    firsts = searched.groupBy("whole").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    suspects = written(docs.join(_met(searched.join(firsts, "doc_id")), "doc_id"), "suspects")

    marked = suspects.mapInArrow(search_more, "doc_id long, keys array<long>, marks binary").checkpoint()
    marks = marked.select("doc_id", "marks")

    def links(pairs: DataFrame) -> DataFrame:
        texts = pairs.select("a", "b").join(suspects.toDF("a", "x"), "a").join(suspects.toDF("b", "y"), "b")
        return written(texts.select("a", "b", "x", "y").mapInArrow(compare, "a long, b long, similarity double"), "links")

    led = _leaders(marked).join(marks.toDF("a", "x"), "a").join(marks.toDF("b", "y"), "b")
    led = written(led.mapInArrow(alike, "a long, b long"), "led")
    found = links(led)
    def known_classes() -> DataFrame:
        return written(edge_components(found.select("a", "b")).toDF("doc_id", "class_id"), "classes")

    classes = known_classes()
    for band in range(FINE_BANDS):
        members = _sorted_runs(marked, classes, band, run)
        more = members and _links_in_runs(members, ["further", "doc_id"], suspects, run, similarity, idf)
        if not more or more.isEmpty():
            break
        found = found.unionByName(more).checkpoint()
        classes = known_classes()
    keyed = suspects.join(marked.select("doc_id", F.slice("keys", 1, FINE_BANDS).alias("keys")), "doc_id")
    return found.unionByName(_links_in_runs(_all_runs(marked, classes, run), [], keyed, sys.maxsize, similarity, idf))


def _row_key() -> F.Column:
    """Tells rows apart that share a doc_id but not their text."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)


def _classes(docs: DataFrame, similarity: float) -> DataFrame:
    """row_key, doc_id, group, class_id and n_links of every row of ``docs``.

    ``group`` tells classes apart whose smallest doc_id is the same.
    """
    checkpoint_root(docs.sparkSession)

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            w = words.split(batch.column("text"), words.SPACED)
            whole = words.hash_spans(w.hash, w.first[:-1], w.first[1:])
            columns = [batch.column("row_key"), batch.column("doc_id"), pa.array(whole.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["row_key", "doc_id", "whole"])

    keyed = docs.where("doc_id is not null").select(_row_key().alias("doc_id"), "text")
    links = near_duplicate_links(keyed, rarity(docs), similarity).checkpoint()
    known = docs.select(_row_key().alias("row_key"), "doc_id", "text")
    known = known.mapInArrow(identify, "row_key long, doc_id long, whole long").checkpoint()
    named = F.when(F.col("doc_id").isNotNull(), F.col("row_key"))
    groups = known.groupBy("whole").agg(F.min(named).alias("first"), F.min("doc_id").alias("lowest"))
    ends = links.select(F.explode(F.array("a", "b")).alias("first")).groupBy("first").agg(F.count("*").alias("n_links"))
    classes = edge_components(links.select("a", "b")).toDF("first", "component")
    groups = written(groups.join(classes, "first", "left").join(ends, "first", "left"), "groups")
    lowest = groups.where("component is not null").groupBy("component").agg(F.min("lowest").alias("class_id"))
    found = known.join(groups.join(lowest, "component", "left"), "whole")
    return found.select(
        "row_key",
        "doc_id",
        F.coalesce("component", "first").alias("group"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "lowest")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id and class_id of every row of ``docs`` (doc_id, text), and n_links.

    ``n_links`` counts the links between different texts found for the row's
    text; rows without an id have no class.
    """
    return _classes(docs, similarity).drop("row_key", "group")


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row of each class, one with the smallest doc_id; rows without an id stay."""
    known = written(_classes(docs, similarity).where("doc_id is not null"), "known")
    rows = known.groupBy("group", "row_key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"))
    stays = rows.groupBy("group").agg(F.min(F.struct("doc_id", "row_key"))["row_key"].alias("row_key"))
    extra = rows.join(stays, "row_key", "left_anti").select("row_key")
    repeated = written(rows.where("n > 1").join(stays, "row_key", "left_semi").select("row_key"), "repeated")
    left = docs.join(extra, _row_key() == extra["row_key"], "left_anti")
    if repeated.isEmpty():
        return left
    once = left.join(repeated, _row_key() == repeated["row_key"], "left_semi").dropDuplicates(["doc_id", "text"])
    return left.join(repeated, _row_key() == repeated["row_key"], "left_anti").unionByName(once)
