"""Hard negatives: rows of other labels that score close to an anchor's positives.

Vectors are rotated and encoded by the signs of their components, one bit each.
The alignment of a vector with its code is stored, so the code can be scaled and
subtracted; what is left is rotated and encoded anew, ``CODES`` times in all. Products with
an anchor are estimated from the codes by counting bits, and by Cauchy-Schwarz
the true product lies no further away than the remaining length allows. A row
whose interval cannot reach the results is left out; every other one is scored
in whole numbers, so the results are exact.

Anchors and rows meet in blocks of bounded size: first for each anchor's best
rows of its own label, its positives, then for the best rows of other labels
whose scores lie in the window below each positive.

Defined results: components become ``floor(scale * x)`` and scores are their
integer inner products; a row without an id, label or vector, or with a
component that is null or not finite, takes no part; of rows that share an id
one takes part; shorter vectors count as filled up with zeros; equal scores are
ordered by id. Scores must fit 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.ranking import top_k_per_group
from marquee.session import written

CODES = 6
"""One-bit codes per vector; each leaves about 0.6 of the length that the one before left."""

ANCHOR_BITS = 7
"""Bits per component of a rotated anchor, each held against the codes on its own."""

ROW_BLOCK, ANCHOR_BLOCK = 16_384, 512
"""About this many rows and anchors meet in one block."""

CHUNK = 2_048
"""Rows of a block that are estimated at a time."""

TILE = 256
"""Rows whose bits are counted at a time, few enough for a processor's cache."""

_CODED = "vec_id long, label long, vector binary, codes binary, scales binary, length double, rest double"


@cache
def rotations(size: int) -> np.ndarray:
    """A random orthogonal matrix for each code, the same in every process."""
    q, r = np.linalg.qr(np.random.Generator(np.random.PCG64(5)).standard_normal((CODES, size, size)))
    return q * np.sign(np.diagonal(r, axis1=1, axis2=2))[:, None, :]


def _packed(bits: np.ndarray) -> np.ndarray:
    """The last axis, a multiple of 64 bits, as 64-bit words."""
    return np.ascontiguousarray(np.packbits(bits, axis=-1)).view(np.uint64)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One-bit codes of each vector, the scale of each code, and the length that they leave."""
    rest, codes, scales = vectors.astype(np.float64), [], []
    for turn in rotations(vectors.shape[1]):
        turned = rest @ turn
        signs, scale = turned > 0, np.abs(turned).mean(axis=1)  # the alignment with the code, per component
        rest = (turned - scale[:, None] * np.where(signs, 1.0, -1.0)) @ turn.T
        codes.append(_packed(signs))
        scales.append(scale)
    return np.stack(codes, axis=1), np.stack(scales, axis=1), np.linalg.norm(rest, axis=1)


class Block:
    """Encoded rows of one block."""

    def __init__(self, rows: pd.DataFrame) -> None:
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.vectors, self.codes, self.scales = (
            np.frombuffer(b"".join(rows[c]), dtype=t).reshape(len(rows), *shape)
            for c, t, shape in (("vector", np.int64, [-1]), ("codes", np.uint64, [CODES, -1]), ("scales", np.float64, [CODES]))
        )
        self.length, self.rest = rows["length"].to_numpy(), rows["rest"].to_numpy()


def _hits(planes: list[np.ndarray], codes: np.ndarray) -> np.ndarray:
    """Sum of each anchor's levels where a code has a bit; ``planes`` are the levels' bits, highest first."""
    hits = np.zeros((len(planes[0]), len(codes)), dtype=np.int32)
    for plane in planes:
        hits <<= 1
        for word in range(codes.shape[1]):
            hits += np.bitwise_count(plane[:, word, None] & codes[:, word])
    return hits


def intervals(anchors: Block, rows: Block, part: slice) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the products of every anchor with some rows, without their vectors."""
    size = anchors.vectors.shape[1]
    codes, scales = rows.codes[part], rows.scales[part]
    estimate = np.zeros((len(anchors.ids), len(codes)))
    slack = rows.rest[part] * anchors.length[:, None]
    for k, turn in enumerate(rotations(size)):
        turned = anchors.vectors @ turn
        reach = np.maximum(np.abs(turned).max(axis=1, initial=0), 1e-9)[:, None]
        step = 2 * reach / (2**ANCHOR_BITS - 1)
        levels = np.rint((turned + reach) / step).astype(np.int64)
        missed = np.linalg.norm(turned - (levels * step - reach), axis=1)[:, None]
        planes = [_packed((levels >> b & 1).astype(bool)) for b in reversed(range(ANCHOR_BITS))]
        ones = np.bitwise_count(codes[:, k]).sum(axis=1, dtype=np.int64)
        for at in range(0, len(codes), TILE):
            tile = slice(at, at + TILE)
            product = 2 * step * _hits(planes, codes[tile, k]) - step * levels.sum(axis=1)[:, None] - reach * (2 * ones[tile] - size)
            estimate[:, tile] += scales[tile, k] * product
        slack += scales[:, k] * (np.sqrt(size) * missed)
    slack += 1e-9 * rows.length[part] * anchors.length[:, None] + 1e-6  # rounding
    return estimate - slack, estimate + slack


def _kth_largest(values: np.ndarray, k: int) -> np.ndarray:
    if values.shape[1] < k:
        return np.full((len(values), 1), -np.inf)
    return np.partition(values, values.shape[1] - k, axis=1)[:, [values.shape[1] - k]]


def _scored(anchors: Block, rows: Block, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of anchors ``a`` with rows ``b``."""
    parts = range(0, len(a), 1 << 15)
    found = [np.einsum("ij,ij->i", anchors.vectors[a[i : i + (1 << 15)]], rows.vectors[b[i : i + (1 << 15)]]) for i in parts]
    return np.concatenate(found) if found else np.zeros(0, dtype=np.int64)


def _best(found: list[pd.DataFrame], keys: list[str], k: int) -> pd.DataFrame:
    rows = pd.concat(found, ignore_index=True).sort_values([*keys, "score", "vec_id"], ascending=[True] * len(keys) + [False, True])
    return rows[rows.groupby(keys).cumcount() < k]


def _chunks(rows: Block) -> Iterator[slice]:
    for start in range(0, len(rows.ids), CHUNK):
        yield slice(start, start + CHUNK)


def _positives(anchors: Block, rows: Block, k: int) -> pd.DataFrame:
    """The ``k`` best other rows of each anchor's own label within a block."""
    found = [pd.DataFrame({"anchor_id": [], "vec_id": [], "score": []}, dtype="int64")]
    for part in _chunks(rows):
        low, high = intervals(anchors, rows, part)
        fits = (anchors.labels[:, None] == rows.labels[part]) & (anchors.ids[:, None] != rows.ids[part])
        enough = _kth_largest(np.where(fits, low, -np.inf), k)
        a, b = np.nonzero(fits & (high >= enough))
        score = _scored(anchors, rows, a, b + part.start)
        found.append(_best([pd.DataFrame({"anchor_id": anchors.ids[a], "vec_id": rows.ids[part][b], "score": score})], ["anchor_id"], k))
    return _best(found, ["anchor_id"], k)


def _negatives(anchors: Block, rows: Block, windows: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best rows of other labels in each window (lowest, highest score) of each anchor, within a block."""
    found = [pd.DataFrame({"anchor_id": [], "place": [], "vec_id": [], "score": []}, dtype="int64")]
    for part in _chunks(rows):
        low, high = intervals(anchors, rows, part)
        differs = anchors.labels[:, None] != rows.labels[part]
        for place in range(windows.shape[1]):
            least, most = windows[:, place, :1], windows[:, place, 1:]
            inside = differs & (low >= least) & (high <= most)
            enough = np.maximum(_kth_largest(np.where(inside, low, -np.inf), k), least)
            a, b = np.nonzero(differs & (high >= enough) & (low <= most))
            score = _scored(anchors, rows, a, b + part.start)
            fits = (score >= least[a, 0]) & (score <= most[a, 0])
            ids = {"anchor_id": anchors.ids[a], "place": place, "vec_id": rows.ids[part][b], "score": score}
            found.append(_best([pd.DataFrame(ids)[fits]], ["anchor_id", "place"], k))
    return _best(found, ["anchor_id", "place"], k)


def encode_rows(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Every row of ``vectors`` (vec_id, label, embedding) that takes part, with its codes."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is larger than infinity
    known = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    row = F.struct(F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    once = known.groupBy("vec_id").agg(F.min(row).alias("row")).select("vec_id", "row.*")
    longest = known.agg(F.max(F.size("embedding"))).first()[0] or 0
    size = max(64, -(-longest // 64) * 64)

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            ends = column.offsets.to_numpy() - column.offsets[0].as_py()
            whole = np.zeros((batch.num_rows, size), dtype=np.int64)
            row = np.repeat(np.arange(batch.num_rows), np.diff(ends))
            whole[row, np.arange(len(row)) - ends[row]] = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False))
            codes, scales, rest = encode(whole)
            packed = [pa.array([x.tobytes() for x in values], pa.binary()) for values in (whole, codes, scales)]
            numbers = [pa.array(np.linalg.norm(whole, axis=1)), pa.array(rest)]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), *packed, *numbers], names)

    names = [c.split()[0] for c in _CODED.split(", ")]
    return once.mapInArrow(describe, _CODED)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``vectors`` has vec_id, label and embedding; rows where ``is_anchor`` (on
    vec_id) holds are the anchors. Each of an anchor's best ``positives`` rows of
    its label gets up to ``negatives`` rows of other labels that score between
    ``window`` percent of the positive.
    """
    coded = written(encode_rows(vectors, scale), "codes")
    anchors = coded.where(is_anchor).toDF(*coded.columns)  # columns of its own, for grouping it together with the rows
    row_blocks, anchor_blocks = -(-coded.count() // ROW_BLOCK) or 1, -(-anchors.count() // ANCHOR_BLOCK) or 1

    def numbers(n: int) -> Column:
        return F.explode(F.array(*map(F.lit, range(n)))) if n < 2 else F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    own = F.pmod(F.hash("vec_id"), F.lit(row_blocks)).alias("x")
    rows = coded.select("*", own).select("*", numbers(anchor_blocks).alias("y")).groupBy("x", "y")

    def met(anchors: DataFrame):
        own = F.pmod(F.hash("vec_id"), F.lit(anchor_blocks)).alias("y")
        return anchors.select("*", own).select("*", numbers(row_blocks).alias("x")).groupBy("x", "y").cogroup(rows)

    def positives_of(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        return _positives(Block(a), Block(b), positives) if len(a) and len(b) else pd.DataFrame(columns=["anchor_id", "vec_id", "score"])

    def negatives_of(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        names = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]
        if not len(a) or not len(b):
            return pd.DataFrame(columns=names)
        scores, ids = (np.zeros((len(a), positives), dtype=np.int64) for _ in range(2))
        windows = np.zeros((len(a), positives, 2))
        windows[:, :, 0] = np.inf  # no such positive
        for i, known in enumerate(a["positives"]):
            for j, p in enumerate(known):
                ids[i, j], scores[i, j] = p["vec_id"], p["score"]
                windows[i, j] = -(-window[0] * p["score"] // 100), window[1] * p["score"] // 100
        found = _negatives(Block(a), Block(b), windows, negatives)
        at = pd.Index(a["vec_id"]).get_indexer(found["anchor_id"]), found["place"]
        return found.assign(positive_id=ids[at], positive_score=scores[at])[names]

    best = [F.col("score").desc(), F.col("vec_id")]
    near = met(anchors).applyInPandas(positives_of, "anchor_id long, vec_id long, score long").checkpoint()
    near = top_k_per_group(near, ["anchor_id"], best, positives)
    lists = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    schema = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
    found = met(anchors.join(lists, "vec_id")).applyInPandas(negatives_of, schema).checkpoint()
    found = top_k_per_group(found, ["anchor_id", "positive_id"], best, negatives)
    return found.select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
