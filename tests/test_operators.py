"""Distributed operators against brute-force computations on small data."""

import datetime as dt
import math
import random
import statistics

from pyspark.sql import functions as F

from marquee.operators.components import connected_components
from marquee.operators.latest import latest_per_key
from marquee.operators.quantiles import approx_quantiles, exact_median
from marquee.operators.ranking import global_positions, top_k_per_group
from marquee.operators.sequence import previous_in_sequence


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b or abs(a - b) <= 1e-12 * max(1.0, abs(a), abs(b))


def test_exact_median_matches_brute_force(spark):
    rng = random.Random(3)
    rows = []
    groups = {"hot": 5000, "ties": 900, "one": 1, "two": 2, "odd": 777}
    for g, n in groups.items():
        for _ in range(n):
            if g == "ties":
                v = float(rng.choice([1, 2, 2, 3]))
            else:
                v = rng.choice([rng.gauss(0, 10 ** rng.randint(-6, 9)), -0.0, 0.0, 1e-310, -1e300, float("inf")])
            rows.append((g, v))
    rows += [("nulls", None), ("hot", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    for g in groups:
        values = sorted(v for gg, v in rows if gg == g and v is not None)
        assert _close(got[g], statistics.median(values)), g
    assert "nulls" not in got


def test_approx_quantiles_rank_error(spark):
    rng = random.Random(5)
    values = [rng.random() * 1000 for _ in range(20000)]
    df = spark.createDataFrame([("g", v) for v in values], "g string, v double")
    svals = sorted(values)
    n = len(svals)
    for r in approx_quantiles(df, ["g"], "v", [0.1, 0.5, 0.9]).collect():
        pos = svals.index(r.value) + 1
        assert abs(pos - r.quantile * n) <= 0.01 * n


def test_latest_per_key_order(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [
        ("a", t, t, 5.0, "x"),
        ("a", t + dt.timedelta(hours=1), t, 1.0, "late"),  # newer landing, same report time
        ("a", t, t - dt.timedelta(days=1), 99.0, "old"),
        ("b", t, t, 2.0, "b2"),
        ("b", t, t, 2.0, "a2"),  # tie on all ordering fields: text breaks it
    ]
    df = spark.createDataFrame(rows, "k string, landed_at timestamp_ntz, reported_at timestamp_ntz, v double, name string")
    order = [("reported_at", "desc"), ("landed_at", "desc"), ("v", "desc"), ("name", "asc")]
    got = {r.k: r.name for r in latest_per_key(df, ["k"], order).collect()}
    assert got == {"a": "late", "b": "a2"}


def test_previous_in_sequence_crosses_buckets(spark):
    base = dt.datetime(2024, 1, 1)
    rng = random.Random(9)
    rows = []
    for key in ["hot", "cold"]:
        times = sorted({base + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 20)) for _ in range(300 if key == "hot" else 5)})
        rows += [(key, ts, float(i)) for i, ts in enumerate(times)]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, v double")
    got = {(r.k, r.ts): (r.previous_ts, r.previous_value) for r in previous_in_sequence(df, ["k"], "ts", "v").collect()}
    for key in ["hot", "cold"]:
        seq = sorted((ts, v) for k, ts, v in rows if k == key)
        prev = (None, None)
        for ts, v in seq:
            assert got[(key, ts)] == prev
            prev = (ts, v)


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    links = [(i, f"b{rng.randint(0, 60)}") for i in range(200) for _ in range(rng.randint(1, 2))]
    df = spark.createDataFrame(links, "record_id long, block string")
    got = {r.record_id: r.component for r in connected_components(df).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_block = {}
    for rec, blk in links:
        by_block.setdefault(blk, []).append(rec)
    for recs in by_block.values():
        for r in recs[1:]:
            parent[find(r)] = find(recs[0])
    members = {}
    for rec, _ in links:
        members.setdefault(find(rec), set()).add(rec)
    for group in members.values():
        assert {got[r] for r in group} == {min(group)}


def test_global_positions_and_top_k_per_group(spark):
    rows = [(f"d{i:03d}", float(i % 17)) for i in range(300)]
    df = spark.createDataFrame(rows, "name string, score double").repartition(7)
    got = [(r.position, r.name) for r in global_positions(df, [F.col("score").desc(), F.col("name")]).orderBy("position").collect()]
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == [(i + 1, r[0]) for i, r in enumerate(want)]
    top = top_k_per_group(df.withColumn("g", F.col("score") % 3), ["g"], [F.col("score").desc(), F.col("name")], 4)
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert top.count() == 12
