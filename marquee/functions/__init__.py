"""Column expressions shared by the cleaning steps and the KPIs.

All are built from Spark's own expressions, so they stay inside whole-stage
code generation; the one exception is Unicode normalisation in
``text.title_key``, which Spark has no built-in for.
"""

from marquee.functions.numbers import (
    is_number_text,
    money_amount,
    parse_number,
    rating_value,
    year_value,
)
from marquee.functions.dates import release_date_parts, release_month
from marquee.functions.labels import (
    OPENING_BOUNDS,
    SEASON_MONTHS,
    decade_label,
    opening_class,
    opening_ratio,
    roi,
    season_label,
    weighted_score,
)
from marquee.functions.text import blank_to_null, nfc, title_key

__all__ = [
    "is_number_text",
    "money_amount",
    "parse_number",
    "rating_value",
    "year_value",
    "release_date_parts",
    "release_month",
    "OPENING_BOUNDS",
    "SEASON_MONTHS",
    "decade_label",
    "opening_class",
    "opening_ratio",
    "roi",
    "season_label",
    "weighted_score",
    "blank_to_null",
    "nfc",
    "title_key",
]
