"""Sources and sinks: landed tables, landed CSV files, the landing zone."""

from marquee.sources.tables import (
    FILM_COLUMNS,
    MONEY_COLUMNS,
    RATING_COLUMNS,
    RATINGS_COLUMNS,
    read_film_feed,
    read_landing_files,
    read_rating_feed,
    read_source,
)

__all__ = [
    "FILM_COLUMNS",
    "MONEY_COLUMNS",
    "RATING_COLUMNS",
    "RATINGS_COLUMNS",
    "read_film_feed",
    "read_landing_files",
    "read_rating_feed",
    "read_source",
]
