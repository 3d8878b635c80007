"""Ordering operators: top-k overall, top-k per group, global positions.

* ``top_k``: ``orderBy(...).limit(k)``, planned as a per-partition top-k
  followed by one small merge (``TakeOrderedAndProject``); no full sort.
* ``top_k_per_group``: ``row_number`` over a window with a ``<= k`` filter.
  Spark plans a partial ``WindowGroupLimit`` before the shuffle, so each
  map task ships at most k rows per group and a hot group costs no more
  than a cold one.
* ``global_positions``: gap-free positions over a total order without a
  one-partition window: a range-partitioned sort, per-partition counts,
  and offsets from the (tiny) table of partition counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import checkpoint_root


def top_k(df: DataFrame, order, k: int) -> DataFrame:
    """The first ``k`` rows under ``order`` (a list of sort columns)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, keys, order, k: int, rank_col: str = "rank") -> DataFrame:
    """Per group, the first ``k`` rows under ``order``, numbered 1..k."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def global_positions(df: DataFrame, order: list[Column], position_col: str = "position") -> DataFrame:
    """Number all rows 1, 2, ... under a total ``order``, without gaps.

    The order must be total (include a unique tie-breaker). The sorted,
    tagged rows are checkpointed so that the partition tags used for the
    offsets are the ones the rows keep.
    """
    checkpoint_root(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__id", F.monotonically_increasing_id())
        .checkpoint()
    )
    sizes = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"), F.min("__id").alias("__first"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    # One row per partition: a bounded table, safe to broadcast.
    joined = tagged.join(F.broadcast(offsets.select("__part", "__first", "__offset")), "__part")
    pos = F.col("__offset") + (F.col("__id") - F.col("__first")) + 1
    return joined.withColumn(position_col, pos.cast("long")).drop("__part", "__id", "__first", "__offset")
