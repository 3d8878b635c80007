"""Reference SQL (DuckDB dialect) for the film reports.

The ``sql/`` folder beside this module states what each report returns in
plain SQL over the landed tables ``film_feed``, ``rating_feed`` and
``landing_files``. Shared building blocks (``clean_films``,
``clean_ratings``, ``typed_film_rows``, ``latest_film_figures``,
``dated_films``, ``opening_classes``) are supplied to every statement as
common table expressions. The test suite runs the statements in DuckDB and
compares them with the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

# Building blocks, in dependency order.
BLOCKS = ["clean_films", "clean_ratings", "typed_film_rows", "latest_film_figures", "dated_films", "opening_classes"]

# Reports whose result is a building block as a whole.
WHOLE_BLOCK = {
    "clean_films": "clean_films",
    "stream_clean_films": "clean_films",
    "incremental_clean_films": "clean_films",
    "clean_ratings": "clean_ratings",
    "latest_film_figures": "latest_film_figures",
    "upsert_film_table": "latest_film_figures",
    "stream_film_upsert": "latest_film_figures",
}
# Reports that return what another report returns.
SAME_AS = {
    "roi_report": "genre_roi",
    "season_report": "top_films",
    "opening_report": "film_opening",
    "stream_opening_classes": "genre_opening",
}
BODIES = [
    "film_revenue",
    "genre_roi",
    "genre_decade_roi",
    "season_sales",
    "season_sales_by_year",
    "season_sales_latest",
    "top_films",
    "top_films_per_season",
    "top_films_latest",
    "director_ranking",
    "director_ranking_latest",
    "director_positions",
    "top_directors_per_genre",
    "film_opening",
    "film_opening_latest",
    "genre_opening",
    "genre_opening_wide",
    "opening_class_by_year",
    "negative_amounts",
    "year_date_mismatch",
    "distinct_films_per_genre",
    "genre_roi_latest",
    "genre_legs_latest",
    "clean_films_audit",
    "films_with_ratings",
    "rating_coverage_by_genre",
    "unmatched_ratings",
    "latest_ratings",
    "title_spelling_variants",
    "duplicate_report",
    "film_figures_history",
    "report_revenue_deltas",
    "out_of_order_reports",
    "feed_column_profile",
    "landing_windows",
    "stream_genre_totals",
    "kpi_reconciliation",
]


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _with_blocks(body: str) -> str:
    ctes = ",\n".join(f"{b} AS (\n{_read(b)}\n)" for b in BLOCKS)
    return f"WITH {ctes}\n{body}"


def reference_sql(name: str) -> str:
    """A complete DuckDB statement for the report ``name``."""
    if name in WHOLE_BLOCK:
        return _with_blocks(f"SELECT * FROM {WHOLE_BLOCK[name]}")
    target = SAME_AS.get(name, name)
    if target not in BODIES:
        raise KeyError(name)
    return _with_blocks(_read(target))


def reference_names() -> list[str]:
    """Names of the reports that have a reference statement."""
    return sorted(set(WHOLE_BLOCK) | set(SAME_AS) | set(BODIES))
