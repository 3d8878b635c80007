"""Derived measures and labels of the curated KPIs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Southern-hemisphere seasons by release month (Uruguay): summer, autumn,
# winter, spring; months with no date fall in 'sin_fecha'.
SEASON_MONTHS = {
    "verano_uy": (12, 1, 2),
    "otono": (3, 4, 5),
    "invierno": (6, 7, 8),
    "primavera": (9, 10, 11),
}
NO_SEASON = "sin_fecha"

# Opening-day share of US revenue: lower bounds (inclusive) of each class,
# highest first; below the last bound a film has a sustained run.
OPENING_BOUNDS = (
    (0.15, "explota_y_cae"),
    (0.08, "arranque_normal"),
)
SUSTAINED = "traccion_sostenida"
OPENING_CLASSES = ("explota_y_cae", "arranque_normal", "traccion_sostenida")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decade_label(year: Column | str) -> Column:
    """``1999`` -> ``'1990s'``; the remainder truncates toward zero."""
    y = _col(year)
    return F.concat((y - y % 10).cast("string"), F.lit("s"))


def roi(revenue: Column | str, budget: Column | str) -> Column:
    """Return on investment as a fraction; NULL unless the budget is > 0."""
    r, b = _col(revenue), _col(budget)
    return F.when(b > 0, (r - b) / b)


def season_label(month: Column | str, seasons: dict | None = None) -> Column:
    """Season name for a month number, ``'sin_fecha'`` when there is none."""
    m = _col(month)
    expr = None
    for name, months in (seasons or SEASON_MONTHS).items():
        cond = m.isin(*months)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(NO_SEASON))


def opening_ratio(opening: Column | str, us_revenue: Column | str) -> Column:
    """Opening-day sales over US revenue; NULL when revenue is 0."""
    return F.try_divide(_col(opening), _col(us_revenue))


def opening_class(ratio: Column | str, bounds=OPENING_BOUNDS, otherwise: str = SUSTAINED) -> Column:
    """Class of an opening ratio; bounds are inclusive and tried in order."""
    r = _col(ratio)
    expr = None
    for bound, name in bounds:
        cond = r >= F.lit(bound)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(otherwise))


def weighted_score(mean_revenue: Column | str, films: Column | str) -> Column:
    """Mean revenue weighted by ln(1 + film count); one film weighs ln 2."""
    return _col(mean_revenue) * F.log1p(_col(films).cast("double"))
