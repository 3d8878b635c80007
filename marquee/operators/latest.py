"""Latest-row selection per key, as a map-side combined aggregate.

Picking "the latest report per film" with a window would send every report
of a film to one task, and one blockbuster holds a tenth of all reports.
Instead the winning row is the minimum of a struct whose leading fields
encode the ordering (descending fields negated), taken with a plain
``groupBy().agg(min(...))``: each map task reduces its rows to one per key
before the shuffle, so a hot key costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, LongType, TimestampNTZType, TimestampType


def _descending(df: DataFrame, name: str) -> Column:
    """A column that sorts ascending in the reverse order of ``name``."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, TimestampNTZType):
        micros = F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{name}`)")
        return -micros
    if isinstance(dtype, TimestampType):
        return -F.unix_micros(F.col(name))
    if isinstance(dtype, (DoubleType, FloatType)):
        return -F.col(name).cast("double")
    if isinstance(dtype, (LongType, IntegerType)):
        return -F.col(name).cast("long")
    raise TypeError(f"cannot order {name} ({dtype}) descending inside a struct")


def ordered_row(df: DataFrame, order, columns) -> Column:
    """The ``columns`` of a row in a struct that sorts by ``order``, so that its minimum is the first row."""
    ordering = []
    for i, (name, direction) in enumerate(order):
        expr = _descending(df, name) if direction == "desc" else F.col(name)
        ordering.append(expr.alias(f"__o{i}"))
    return F.struct(*ordering, *[F.col(c) for c in columns])


def latest_per_key(df: DataFrame, keys, order) -> DataFrame:
    """One row per key: the first row under ``order``.

    ``order`` is a list of ``(column, "asc" | "desc")``; ascending text is
    compared by code point, NULLs sort first. Descending fields must be
    numeric or timestamps. The returned rows keep all columns of ``df``.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.min(ordered_row(df, order, rest)).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in rest])
