"""Hard negatives, shards and source divergence against brute force, on small rows made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marquee.llm import divergence, hard_negatives, sharding

VECTORS = "vec_id long, label int, embedding array<float>, score string"


def mined(rows, scale=256, positives=5, negatives=10):
    """Every score of every anchor, in plain Python."""
    known = {
        i: (label, [math.floor(scale * float(np.float32(x))) for x in v])
        for i, label, v in rows
        if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)
    }
    found = set()
    for anchor, (own, v) in known.items():
        if anchor % 10:
            continue
        scores = [(-sum(a * b for a, b in zip(v, w)), i, label) for i, (label, w) in known.items() if i != anchor]
        for p, positive, label in sorted(s for s in scores if s[2] == own)[:positives]:
            fits = [(n, i) for n, i, label in sorted(scores) if label != own and -30 * p <= -100 * n <= -90 * p]
            found |= {(anchor, positive, r + 1, i, -p, -n) for r, (n, i) in enumerate(fits[:negatives])}
    return found


@pytest.mark.parametrize("size", [3, 64, 70])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 100)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 20)
    rng = np.random.default_rng(size)
    centre = rng.normal(size=size)
    rows = [(i, int(rng.integers(3)), [float(x) for x in np.float32(centre * (i % 4) / 3 + rng.normal(size=size))]) for i in range(400)]
    rows += [(i, 1, rows[5][2]) for i in range(400, 440)]  # equal vectors score the same
    rows += [(500, None, rows[0][2]), (510, 1, None), (520, 1, [float("nan")] * size), (530, 2, [None] * size), (540, 2, [float("inf")])]
    rows += [(550, 2, []), (560, 1, [1.0]), (None, 1, rows[0][2])]
    table = spark.createDataFrame([(*r, "x") for r in [*rows, rows[10]]], VECTORS)
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == mined(rows)
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).isEmpty()


def test_intervals_hold_the_product_and_leave_most_rows_out():
    rng = np.random.default_rng(2)
    whole = rng.integers(-100, 100, (600, 64))
    codes, scales, rest = hard_negatives.encode(whole)
    rows = pd.DataFrame({"vec_id": range(600), "label": 0, "length": np.linalg.norm(whole, axis=1), "rest": rest})
    for name, values in (("vector", whole), ("codes", codes), ("scales", scales)):
        rows[name] = [v.tobytes() for v in values]
    anchors = hard_negatives.Block(rows[:50])
    low, high = hard_negatives.intervals(anchors, hard_negatives.Block(rows), slice(0, 600))
    product = whole[:50] @ whole.T
    assert (low <= product).all() and (product <= high).all()
    tenth = np.partition(low, -10, axis=1)[:, [-10]]
    assert (high >= tenth).mean() < 0.2


def test_shards_match_the_mixture(spark):
    sources = ["a"] * 700 + ["b"] * 200 + ["c"] * 100 + [None] * 50 + ["rare"]
    rows = [(i % 1000, s, "x", f"text {i % 1000}") for i, s in enumerate(sources)]
    table = spark.createDataFrame(rows, "doc_id long, source string, slot string, text string")
    got = sharding.interleave(table, 7).collect()
    assert sorted((r.doc_id, r.text) for r in got) == sorted((r[0], r[3]) for r in rows)
    shards = defaultdict(list)
    for r in got:
        shards[r.shard].append(r)
    assert sorted(shards) == list(range(7))
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    for shard in shards.values():
        assert sorted(r.slot for r in shard) == list(range(len(shard)))
        counts = Counter(r.source for r in shard)
        for source, n in Counter(sources).items():
            assert abs(counts[source] - n / 7) <= 2
    again = sharding.interleave(table.repartition(5), 7).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, got))
    assert sharding.interleave(table.limit(0)).isEmpty()
    assert {r.shard for r in sharding.interleave(table.limit(1)).collect()} == {0}


def test_written_shards_hold_their_rows(spark, tmp_path):
    table = spark.range(100).select("id", (F.col("id") % 3).cast("string").alias("source"))
    placed = sharding.interleave(table, 4)
    sharding.write_shards(placed, str(tmp_path / "shards"))
    got = spark.read.parquet(str(tmp_path / "shards"))
    assert {tuple(r) for r in got.select(placed.columns).collect()} == {tuple(r) for r in placed.collect()}


def compared(docs, scale=10**9):
    """The divergence report in plain Python."""
    groups, used, langs = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups[lang or "", source or ""].update(terms)
        langs[lang or ""].update(terms)
        used[lang or ""].update(set(terms))
    found = set()
    for lang in langs:
        kept = [t for t, n in used[lang].items() if n >= 3]
        shares = {}
        for name, counts in [(s, c) for (of, s), c in groups.items() if of == lang] + [(None, langs[lang])]:
            total = sum(counts[t] for t in kept) + len(kept)
            shares[name] = {t: 1 + scale * (counts[t] + 1) // total for t in kept}
        cost = lambda p, q: (p - q) ** 2 // q
        for s in shares.keys() - {None}:
            pairs = [(-sum(cost(shares[s][t], shares[o][t]) for t in kept), o.encode()) for o in shares if o not in (s, None)]
            terms = [
                (-cost(shares[s][t], shares[None][t]), t.encode())
                for t in kept
                if groups[lang, s][t] > 0 and shares[s][t] > shares[None][t]
            ]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:200])):
                found |= {(lang, s, part, item.decode(), -value, r + 1) for r, (value, item) in enumerate(items)}
    return found


def test_divergence_equals_brute_force(spark):
    rng = random.Random(5)
    vocabulary = [f"{a}{b}" for a in "abcdefghijkl" for b in "mnopqrstuvwx"] + ["Été", "ÉTÉ", "don't", "x1y"]
    docs = []
    for i in range(300):
        words = rng.choices(vocabulary[: rng.choice([5, 60, 148])], k=rng.choice([0, 3, 40]))
        docs.append((rng.choice([" ", "\n", "-"]).join(words).title(), rng.choice(["en", "de", None, ""]), rng.choice(["s1", "s2", "S3", "é", None, "s5", "s6"])))
    docs += [(None, "en", "empty"), ("", "fr", "a"), ("once only", "fr", "b"), ("word word", "it", "alone")]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "text string, lang string, source string, value long, term string")
    got = divergence.source_divergence(table, levels=5, group=3).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == compared(docs)
    assert divergence.source_divergence(table.limit(0)).isEmpty()


def test_terms_are_counted_in_slices_of_a_table():
    texts = ["One two", "TWO two three", None, "ÉTÉ Été", "One's"]
    whole = pa.RecordBatch.from_pydict({"lang": ["en"] * 5, "source": ["s"] * 5, "text": texts})
    for i, j in ((1, 2), (1, 5), (4, 5)):
        got = {(r["term"], r["n"], r["docs"]) for r in divergence._term_counts(whole.slice(i, j - i)).to_pylist()}
        found = [re.findall(r"[^\W\d_]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts[i:j]]
        n, docs = Counter(t for f in found for t in f), Counter(t for f in found for t in set(f))
        assert got == {(t, n[t], docs[t]) for t in n}


def test_equal_subtrees_are_one_node():
    counts = np.zeros((50, 64), dtype=np.int64)
    counts[7, 3] = 2
    forest = divergence.plant(counts)
    assert sum(map(len, forest.children)) == 2 * 6  # per level one node without counts and one with the 2
    other, a, b, times = divergence.shared_pairs(forest, 7, np.array([0, 1]))
    assert sorted(zip(other.tolist(), a.tolist(), b.tolist(), times.tolist())) == [(0, 0, 0, 63), (0, 2, 0, 1), (1, 0, 0, 63), (1, 2, 0, 1)]


def test_shares_of_very_large_counts_are_exact():
    count, total = 5 * 10**11, 7 * 10**11
    assert divergence.share(np.array([count]), np.array([total])).tolist() == [1 + 10**9 * (count + 1) // total]
