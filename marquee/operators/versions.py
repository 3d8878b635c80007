"""Validity periods: which row led each key, from when until when.

Rows arrive over time and the leading row of a key is the first one under an
ordering among those that have arrived. A window over all arrivals of a key
would put a hot key into one task. Instead rows are reduced to the best one
per key and arrival time, the running minimum is taken within (key, day), and
the best of all earlier days comes from a summary with one row per key and day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from marquee.operators.latest import ordered_row
from marquee.operators.sequence import previous_in_sequence
from marquee.session import written


def version_periods(df: DataFrame, keys, at: str, order, values) -> DataFrame:
    """Every version of each key's leading row, with ``valid_from`` and ``valid_to``.

    ``at`` is the time a row arrived. A version is a longest period in which
    the ``values`` of the leading row stay the same (NULL equals NULL); values
    that return later begin another one. ``valid_to`` is the start of the
    key's next version, NULL for its last. ``order`` is as in
    ``latest_per_key`` and must decide between rows with different values.
    Rows with a NULL key or arrival time take no part.
    """
    keys, values = list(keys), list(values)
    df = df.na.drop(subset=[*keys, at])
    held = _held_by_order(df, order)
    best = ordered_row(df, order, [v for v in values if v not in held])
    arrivals = df.groupBy(*keys, at).agg(F.min(best).alias("best"))
    arrivals = written(arrivals.withColumn("day", F.to_date(at)), "arrivals")

    before_day = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = arrivals.groupBy(*keys, "day").agg(F.min("best").alias("of_day"))
    days = days.select(*keys, "day", F.min("of_day").over(before_day).alias("of_earlier_days"))

    same_day = Window.partitionBy(*keys, "day").orderBy(at)
    led = (
        arrivals.withColumn("earlier_today", F.min("best").over(same_day.rowsBetween(Window.unboundedPreceding, -1)))
        .join(days, [*keys, "day"])
        .withColumn("before", F.least("of_earlier_days", "earlier_today"))
        .withColumn("now", F.least("before", "best"))
    )

    def values_of(row: str) -> list[Column]:
        return [(held[v](row) if v in held else F.col(f"{row}.{v}")).alias(v) for v in values]

    same = F.struct(*values_of("now")).eqNullSafe(F.struct(*values_of("before")))
    starts = led.where(F.col("before").isNull() | ~same).select(
        *keys, F.col(at).alias("valid_from"), *values_of("now")
    )
    return _until_next(written(starts, "versions"), keys, values)


def _held_by_order(df: DataFrame, order) -> dict[str, Callable[[str], Column]]:
    """How to read columns from the ordering fields of ``ordered_row``, so that rows need not hold them twice."""
    held = {}
    for i, (name, direction) in enumerate(order):
        if direction == "asc":
            held[name] = lambda row, i=i: F.col(f"{row}.__o{i}")
        elif isinstance(df.schema[name].dataType, DoubleType):
            held[name] = lambda row, i=i: -F.col(f"{row}.__o{i}")
    return held


def _until_next(starts: DataFrame, keys: list, values: list) -> DataFrame:
    """Adds ``valid_to``: the row before in reversed time is the next version."""
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', valid_from)")
    backwards = starts.withColumn("back", -micros)
    day = F.floor(F.col("back") / F.lit(86_400_000_000))
    chained = previous_in_sequence(backwards, keys, "back", "valid_from", bucket=day, prev_value="valid_to")
    return chained.select(*keys, "valid_from", "valid_to", *values)


def as_of(versions: DataFrame, when) -> DataFrame:
    """The versions valid at ``when`` (a zone-less time): at most one row per key."""
    moment = F.lit(str(when)).cast("timestamp_ntz")
    return versions.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
