"""Lenient number parsing for text columns of the landed feeds.

A value is a number when, after trimming spaces, it is an optionally signed
decimal with an optional exponent (``12``, ``-3.5``, ``.5``, ``1e3``,
``2015.0``) or ``NaN``. Anything else (``$5``, ``N/A``, ``6,8``, ``87%``,
``Infinity``) is not. The parse never raises, whatever the session's ANSI
setting, because the cast only runs on text the pattern accepted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optionally signed decimal with optional fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _sql(c: Column | str) -> str:
    return f"`{c}`" if isinstance(c, str) else None


def _number_sql(ref: str) -> str:
    return (
        f"CASE WHEN trim({ref}) RLIKE r'{DECIMAL_PATTERN}' OR lower(trim({ref})) = 'nan' "
        f"THEN try_cast(trim({ref}) AS DOUBLE) END"
    )


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(c: Column | str) -> Column:
    """True when the text is a number under the rule above; NULL stays NULL."""
    t = F.trim(_col(c))
    return t.rlike(DECIMAL_PATTERN) | (F.lower(t) == F.lit("nan"))


def parse_number(c: Column | str) -> Column:
    """Text to double: numbers parse, ``NaN`` is NaN, everything else NULL.

    For a column name the expression is one SQL expression (one round trip
    to build); for a Column it is composed from functions.
    """
    if isinstance(c, str):
        return F.expr(_number_sql(_sql(c)))
    t = F.trim(c)
    return F.when(t.rlike(DECIMAL_PATTERN) | (F.lower(t) == F.lit("nan")), t.try_cast("double"))


def money_amount(c: Column | str) -> Column:
    """Money text to double; non-numbers, NULL and NaN become 0.0."""
    if isinstance(c, str):
        return F.expr(f"coalesce(nanvl({_number_sql(_sql(c))}, CAST(NULL AS DOUBLE)), 0.0D)")
    return F.coalesce(F.nanvl(parse_number(c), F.lit(None).cast("double")), F.lit(0.0))


def rating_value(c: Column | str) -> Column:
    """Rating text to double; non-numbers are NULL, NaN is kept."""
    return parse_number(c)


def year_value(c: Column | str) -> Column:
    """Year text to int, truncating toward zero (``2015.7`` gives 2015).

    NULL when the text is not a number, is NaN or falls outside int range
    (``try_cast`` from double to int returns NULL for those).
    """
    if isinstance(c, str):
        return F.expr(f"try_cast({_number_sql(_sql(c))} AS INT)")
    return parse_number(c).try_cast("int")
