"""How much the word use of each source differs from that of the others.

Terms are numbered per language. A source's counts are the leaves of a binary
tree over these numbers, and equal subtrees are one node, whichever source they
belong to: most sources lack most terms, so large parts of their trees are the
same few nodes. Two trees are walked down together. Each pair of nodes that
occurs is followed once, along with how often it occurs, and in the end each
pair of counts is priced once.

The numbers are cut into blocks and the sources into groups, so one task holds
the trees of two groups of sources over one block of terms, whatever the size
of the vocabulary. Prices are whole numbers: a term's share of its source is
``p = 1 + floor(SCALE * (count + 1) / (all counts + vocabulary))``, and a share
``p`` costs ``floor((p - q) ** 2 / q)`` against another share ``q``.

Defined results: null text, language and source count as empty; a language
without a frequent term has no terms to report and its sources differ by 0; an
empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm import words
from marquee.operators.ranking import global_positions, top_k_per_group
from marquee.session import written

NO_LETTERS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
"""What stands between terms: terms are runs of ASCII letters and non-ASCII characters."""

SCALE = 1_000_000_000
MIN_DOCS = 3
TOP_TERMS = 200

LEVELS = 11
"""Levels of a tree below its root; 2 ** LEVELS terms form a block."""

SOURCES = 64
"""About this many sources form a group."""

SLICE_BYTES = 1 << 23
"""Terms are counted in runs of texts of about this size."""

BEYOND = -1
"""Count of the places behind the last term of a vocabulary."""


def _term_counts(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Occurrences of each term and number of its texts, per language and source."""
    found = pc.split_pattern_regex(batch.column("text").cast(pa.large_string()), NO_LETTERS)
    spelled = pc.list_flatten(found).dictionary_encode()
    lowered = pc.ascii_lower(spelled.dictionary).dictionary_encode()
    term = lowered.indices.to_numpy()[spelled.indices.to_numpy()]
    text = pc.list_parent_indices(found).to_numpy().astype(np.int64)
    n = max(1, len(lowered.dictionary))
    pairs, times = np.unique(text * n + term, return_counts=True)
    groups = pd.MultiIndex.from_arrays([batch.column(c).to_pylist() for c in ("lang", "source")])
    group, names = groups.factorize()
    cells, cell = np.unique(group[pairs // n].astype(np.int64) * n + pairs % n, return_inverse=True)
    owner = cells // n
    counted = pa.RecordBatch.from_arrays(
        [
            *(pa.array(names.get_level_values(i).to_numpy(dtype=object)[owner], pa.string()) for i in range(2)),
            lowered.dictionary.take(pa.array(cells % n)).cast(pa.string()),
            pa.array(np.bincount(cell, times, minlength=len(cells)).astype(np.int64)),
            pa.array(np.bincount(cell, minlength=len(cells)).astype(np.int64)),
        ],
        ["lang", "source", "term", "n", "docs"],
    )
    return counted.filter(pc.not_equal(counted.column("term"), ""))


def count_terms(docs: DataFrame) -> DataFrame:
    """n (occurrences) and docs (texts) of every lang, source and term of ``docs``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, size=SLICE_BYTES):
            yield _term_counts(batch)

    counted = docs.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


class Forest(NamedTuple):
    """Trees that share equal subtrees. ``children[k]`` are the two nodes below each node of level k."""

    children: list[np.ndarray]
    counts: np.ndarray  # of each leaf node
    roots: np.ndarray  # of each tree


def plant(counts: np.ndarray) -> Forest:
    """The trees over the rows of a table of counts, 2 ** n wide."""
    leaves, nodes = np.unique(counts, return_inverse=True)
    nodes, children = nodes.reshape(counts.shape), []
    while nodes.shape[1] > 1:
        both = nodes[:, ::2].astype(np.int64) << 32 | nodes[:, 1::2]
        shared, above = np.unique(both, return_inverse=True)
        children.append(np.stack([shared >> 32, shared & 0xFFFFFFFF], axis=1))
        nodes = above.reshape(both.shape)
    return Forest(children[::-1], leaves, nodes[:, 0])


def shared_pairs(forest: Forest, tree: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every pair of counts that ``tree`` and one of ``others`` have at the same place.

    Returns the position in ``others``, both counts and how often they meet.
    """
    other = np.arange(len(others))
    a, b, times = np.full(len(others), forest.roots[tree]), forest.roots[others], np.ones(len(others), dtype=np.int64)
    for below in forest.children:
        other, times = np.tile(other, 2), np.tile(times, 2)
        a, b = below[a].T.reshape(-1), below[b].T.reshape(-1)
        size = int(max(a.max(initial=0), b.max(initial=0))) + 1
        pairs, at = np.unique((other * size + a) * size + b, return_inverse=True)
        times = np.bincount(at, times, minlength=len(pairs)).astype(np.int64)
        other, a, b = pairs // (size * size), pairs // size % size, pairs % size
    return other, forest.counts[a], forest.counts[b], times


def occurring(forest: Forest, tree: int, other: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places where ``tree`` has a count above 0, with its count and that of ``other``."""
    filled = forest.counts > 0
    has_counts = [filled]
    for below in forest.children[::-1]:
        filled = filled[below].any(axis=1)
        has_counts.append(filled)
    place = np.zeros(1, dtype=np.int64)
    a, b = forest.roots[[tree]], forest.roots[[other]]
    for below, filled in zip(forest.children, has_counts[-2::-1]):
        place = np.concatenate([2 * place, 2 * place + 1])
        a, b = below[a].T.reshape(-1), below[b].T.reshape(-1)
        there = filled[a]
        place, a, b = place[there], a[there], b[there]
    return place, forest.counts[a], forest.counts[b]


def share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Smoothed share of a term in parts of SCALE; ``total`` includes the size of the vocabulary."""
    if np.max(total, initial=0) >= 2**33:  # the product may not fit 64 bits
        count = count.astype(object)
    return (1 + SCALE * (count + 1) // np.maximum(total, 1)).astype(np.int64)


def price(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


_FOUND = "lang string, source string, item string, term_id long, value long"


def _compare(key: tuple, rows: pd.DataFrame, levels: int) -> pd.DataFrame:
    """Prices between the sources of two groups over one block of terms.

    Where both are the same group, also the terms that each source uses more
    than its language does; the language is the row without a source.
    """
    lang, block, low, high = key
    width = 1 << levels
    rows = rows.sort_values("source", na_position="last", ignore_index=True)
    counts = np.zeros((len(rows), width), dtype=np.int64)
    for i, (ids, times) in enumerate(zip(rows["ids"], rows["counts"])):
        counts[i, np.asarray(ids, dtype=np.int64) - block * width] = times
    counts[:, max(0, rows["terms"].iloc[0] - block * width) :] = BEYOND
    forest, total, part = plant(counts), rows["total"].to_numpy(dtype=np.int64), rows["part"].to_numpy()
    named = rows["source"].notna().to_numpy()
    found = [pd.DataFrame({"source": [], "item": [], "term_id": [], "value": []})]
    for i in np.flatnonzero(named & (part == low)):
        others = np.flatnonzero(named & (part == high) & ((part != low) | (np.arange(len(rows)) > i)))
        other, a, b, times = shared_pairs(forest, i, others)
        real = a != BEYOND
        other, times = other[real], times[real]
        p, q = share(a[real], total[[i]]), share(b[real], total[others[other]])
        names, own = rows["source"].to_numpy()[others], rows["source"][i]
        for source, item, x, y in ((own, names, p, q), (names, own, q, p)):
            value = np.zeros(len(others), dtype=np.int64)
            np.add.at(value, other, times * price(x, y))
            found.append(pd.DataFrame({"source": source, "item": item, "term_id": None, "value": value}, index=range(len(others))))
        if low == high:
            place, a, b = occurring(forest, i, len(rows) - 1)
            p, q = share(a, total[[i]]), share(b, total[[-1]])
            terms = pd.DataFrame({"source": own, "item": None, "term_id": place + block * width, "value": price(p, q)})[p > q]
            found.append(terms.sort_values(["value", "term_id"], ascending=[False, True]).head(TOP_TERMS))
    result = pd.concat(found, ignore_index=True).assign(lang=lang)
    return result[["lang", "source", "item", "term_id", "value"]].astype({"term_id": "Int64", "value": "int64"})


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, levels: int = LEVELS, group: int = SOURCES) -> DataFrame:
    """lang, source, part, item, value and rank for ``docs`` (text, lang, source).

    Part ``pair`` has the divergence of each source from every other one of its
    language; part ``term`` has the TOP_TERMS terms that set a source most apart
    from its language. The vocabulary is all terms in ``min_docs`` texts of a
    language. Ranks start at 1 with the largest value, equal ones by item.
    A task holds two groups of about ``group`` sources over 2 ** ``levels`` terms.
    """

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return _compare(key, rows, levels)

    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = written(count_terms(docs), "terms")
    frequent = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
    frequent = frequent.where(F.col("docs") >= min_docs).select("lang", "term", "n")
    numbered = global_positions(frequent, [F.col("lang"), F.col("term")])
    firsts = numbered.groupBy("lang").agg(F.min("position").alias("first"), F.count("*").alias("terms"), F.sum("n").alias("all"))
    firsts = firsts.checkpoint()
    terms = numbered.join(firsts, "lang").select("lang", "term", (F.col("position") - F.col("first")).alias("term_id"), "n")
    terms = written(terms, "vocabulary")

    block = F.shiftright("term_id", levels).alias("block")
    leaf = F.collect_list(F.struct("term_id", "n")).alias("leaves")
    kept = counts.select("lang", "source", "term", "n").join(terms.select("lang", "term", "term_id"), ["lang", "term"])
    leaves = kept.groupBy("lang", "source", block).agg(leaf, F.sum("n").alias("n")).checkpoint()
    totals = leaves.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sources = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
    sizes = sources.groupBy("lang").agg(F.ceil(F.count("*") / group).cast("int").alias("parts"))
    sizes = sizes.join(firsts, "lang", "left").select("lang", "parts", F.coalesce("terms", F.lit(0)).alias("terms"), "all")
    blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.shiftright(F.greatest(F.col("terms") - 1, F.lit(0)), levels))).alias("block")

    each = sources.join(sizes, "lang").select(
        "lang",
        "source",
        (F.coalesce("n", F.lit(0)) + F.col("terms")).alias("total"),
        "terms",
        F.pmod(F.hash("source"), "parts").alias("part"),
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"),
        "parts",
    )
    each = each.select("*", blocks).join(leaves.drop("n"), ["lang", "source", "block"], "left")
    whole = sizes.select(
        "lang",
        F.lit(None).cast("string").alias("source"),
        (F.coalesce("all", F.lit(0)) + F.col("terms")).alias("total"),
        "terms",
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        "parts",
    )
    whole = whole.select("*", F.col("part").alias("other"), blocks).join(terms.groupBy("lang", block).agg(leaf), ["lang", "block"], "left")
    cells = each.unionByName(whole).select(
        "lang",
        "block",
        F.least("part", "other").alias("low"),
        F.greatest("part", "other").alias("high"),
        "source",
        "part",
        "total",
        "terms",
        F.coalesce("leaves.term_id", F.array().cast("array<long>")).alias("ids"),
        F.coalesce("leaves.n", F.array().cast("array<long>")).alias("counts"),
    )
    found = cells.groupBy("lang", "block", "low", "high").applyInPandas(compare, _FOUND).checkpoint()
    largest = F.col("value").desc()
    pairs = found.where("item is not null").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    best = top_k_per_group(found.where("item is null").drop("item"), ["lang", "source"], [largest, F.col("term_id")], TOP_TERMS)
    best = best.join(terms.select("lang", "term_id", F.col("term").alias("item")), ["lang", "term_id"])
    order = Window.partitionBy("lang", "source").orderBy(largest, F.col("item"))
    pairs = pairs.withColumn("rank", F.row_number().over(order))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).unionByName(best.withColumn("part", F.lit("term")).select(columns))
