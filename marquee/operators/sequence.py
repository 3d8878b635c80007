"""Previous-row lookups over long per-key sequences, split by time bucket.

``lag`` over a window partitioned by film sends all reports of a film to
one task, and one blockbuster holds a tenth of the feed. Here each key's
sequence is cut into time buckets (days by default): ``lag`` runs within
(key, bucket), and the first row of each bucket takes the last row of the
key's previous non-empty bucket from a small per-(key, bucket) summary.
A window over that summary sees at most one row per bucket of a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_in_sequence(
    df: DataFrame,
    keys,
    ts: str,
    value: str,
    bucket: Column | None = None,
    prev_ts: str = "previous_ts",
    prev_value: str = "previous_value",
) -> DataFrame:
    """Adds the previous row's ``ts`` and ``value`` within each key.

    ``(keys, ts)`` must be unique in ``df``. ``bucket`` must be a monotone
    function of ``ts`` (default: its date).
    """
    keys = list(keys)
    bucket = F.to_date(F.col(ts)) if bucket is None else bucket
    rows = df.withColumn("__bucket", bucket)
    within = Window.partitionBy(*keys, "__bucket").orderBy(ts)
    rows = rows.withColumn("__lag_ts", F.lag(ts).over(within)).withColumn("__lag_v", F.lag(value).over(within))
    last = rows.groupBy(*keys, "__bucket").agg(F.max(F.struct(F.col(ts).alias("t"), F.col(value).alias("v"))).alias("__last"))
    chain = Window.partitionBy(*keys).orderBy("__bucket")
    carry = last.withColumn("__carry", F.lag("__last").over(chain)).select(*keys, "__bucket", "__carry")
    joined = rows.join(carry, [*keys, "__bucket"], "left")
    first_in_bucket = F.col("__lag_ts").isNull()
    return joined.select(
        *df.columns,
        F.when(first_in_bucket, F.col("__carry.t")).otherwise(F.col("__lag_ts")).alias(prev_ts),
        F.when(first_in_bucket, F.col("__carry.v")).otherwise(F.col("__lag_v")).alias(prev_value),
    )
