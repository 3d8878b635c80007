"""Exact and approximate quantiles per group, without one-task groups.

Spark's exact ``percentile``/``median`` aggregates keep every value of a
group in memory in one task. A genre can hold a third of all rows, so the
exact median here is a distributed rank selection instead:

* per group, the wanted 1-based ranks ``k`` (two middle ranks for a median);
* each rank is tracked as a value range ``[lo, hi]`` holding ``cnt`` values
  of the group, ``base`` of the group's values lying below ``lo``;
* while a range holds more than one distinct value, its values are counted
  per bucket of a monotone bucket function (first the sign and binary
  exponent, then 65,536 equal slices of the range); a running count over the
  buckets finds the one that holds rank ``k``. The smallest and the largest
  value of a range never share a slice, so every round shrinks every range,
  by about 2^16.

Every round is one scan with a map-side combined aggregate, the per-round
range table is tiny and checkpointed, and no task ever holds the values of a
group. Value order is Spark's: NULLs are ignored, NaN sorts above +Infinity
and -0.0 equals 0.0.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import checkpoint_root, has_shuffles

SLICES = 65536


def _join(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Join on keys with NULL equal to NULL, keeping the left key columns."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"__r_{k}"]) for k in keys]) if keys else F.lit(True)
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def _exponent_bucket(v: Column) -> Column:
    """Monotone coarse bucket: sign and binary exponent, specials apart."""
    mag = F.floor(F.log2(F.abs(v)))
    return (
        F.when(F.isnan(v), F.lit(9000))
        .when(v == F.lit(float("inf")), F.lit(8000))
        .when(v == F.lit(float("-inf")), F.lit(-8000))
        .when(v == 0, F.lit(0))
        .when(v > 0, F.lit(4000) + mag)
        .otherwise(F.lit(-4000) - mag)
        .cast("long")
    )


def _slice_bucket(v: Column, lo: Column, hi: Column) -> Column:
    """Monotone fine bucket: which of ``SLICES`` equal slices of [lo, hi]."""
    return F.floor((v - lo) / (hi - lo) * F.lit(float(SLICES))).cast("long")


def select_ranks(values: DataFrame, keys, value: str, targets: DataFrame) -> DataFrame:
    """Exact k-th smallest ``value`` per group for each target rank ``k``.

    ``values`` holds the key columns and ``value`` (NULLs are ignored);
    ``targets`` holds the key columns and ``k`` (1-based, at most the
    group's non-NULL count). Returns keys, ``k`` and ``value``.
    """
    spark = values.sparkSession
    checkpoint_root(spark)
    keys = list(keys)
    vals = values.select(*keys, F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    bounds = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("cnt"), F.min("v").alias("lo"), F.max("v").alias("hi")
    )
    state = _join(targets.select(*keys, "k"), bounds, keys).withColumn("base", F.lit(0).cast("long")).checkpoint()
    is_open = F.col("lo") != F.col("hi")
    rounds = 0
    while not state.where(is_open).isEmpty():
        rounds += 1
        open_ranges = state.where(is_open)
        settled = state.where(~is_open)
        ranges = open_ranges.select(*keys, "lo", "hi").distinct()
        inside = _join(vals, ranges, keys).where(F.col("v").between(F.col("lo"), F.col("hi")))
        bucket = _exponent_bucket(F.col("v")) if rounds == 1 else _slice_bucket(F.col("v"), F.col("lo"), F.col("hi"))
        rkeys = [*keys, "lo", "hi"]
        hist = inside.withColumn("b", bucket).groupBy(*rkeys, "b").agg(
            F.count(F.lit(1)).alias("bcnt"), F.min("v").alias("blo"), F.max("v").alias("bhi")
        )
        running = Window.partitionBy(*rkeys).orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        hist = hist.withColumn("cum", F.sum("bcnt").over(running))
        step = _join(open_ranges, hist, rkeys)
        below = F.col("base") + F.col("cum") - F.col("bcnt")
        step = step.where((below < F.col("k")) & (F.col("k") <= F.col("base") + F.col("cum"))).select(
            *keys,
            "k",
            F.col("bcnt").alias("cnt"),
            F.col("blo").alias("lo"),
            F.col("bhi").alias("hi"),
            below.alias("base"),
        )
        state = settled.select(*keys, "k", "cnt", "lo", "hi", "base").unionByName(step).checkpoint()
    return state.select(*keys, "k", F.col("lo").alias("value"))


def exact_median(df: DataFrame, keys, value: str) -> DataFrame:
    """Exact median of ``value`` per group: the middle value, or the mean of
    the two middle values for an even count. Groups whose values are all
    NULL get no row. Returns keys and ``median``.
    """
    keys = list(keys)
    df = df.select(*keys, value)
    if has_shuffles(df):
        # The selection scans its input a few times: materialise the narrow
        # projection once rather than re-running upstream shuffles.
        checkpoint_root(df.sparkSession)
        df = df.checkpoint()
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    targets = counts.select(
        *keys,
        F.explode(F.array_distinct(F.array(((F.col("n") + 1) / 2).cast("long"), (F.col("n") / 2).cast("long") + 1))).alias("k"),
    )
    ranked = select_ranks(df, keys, value, targets)
    lower = ranked.groupBy(*keys).agg(F.min_by("value", "k").alias("a"), F.max_by("value", "k").alias("b"))
    return lower.select(
        *keys, F.when(F.col("a") == F.col("b"), F.col("a")).otherwise((F.col("a") + F.col("b")) / 2).alias("median")
    )


def approx_quantiles(df: DataFrame, keys, value: str, probs, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group with Spark's mergeable sketch.

    Each result is one of the group's values whose rank is within
    ``n / accuracy`` of ``p * n``; memory per group is bounded by the
    accuracy, not the group size. Returns keys, ``quantile``, ``value``.
    """
    probs = [float(p) for p in probs]
    agg = df.groupBy(*keys).agg(F.percentile_approx(value, probs, accuracy).alias("vs"))
    return agg.select(
        *keys,
        F.posexplode("vs").alias("i", "value"),
    ).select(*keys, F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("quantile"), "value")
