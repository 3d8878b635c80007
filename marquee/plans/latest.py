"""One current row per film (and per rated title): the latest figures.

A film is ``(title_key, release_year)``. Box-office figures are cumulative
and restated over time, and files land out of order, so KPIs over every
report double count restated films. These views keep, per film, the row
with the latest ``reported_at`` (then the later ``landed_at``, the larger
global revenue, then title, genre and director by code point); a late row
never beats a row reported after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import title_key
from marquee.operators.cleaning import typed_film_rows, typed_rating_rows
from marquee.operators.latest import latest_per_key
from marquee.operators.quantiles import exact_median
from marquee.operators.ranking import top_k
from marquee.plans import kpis
from marquee.session import checkpoint_root
from marquee.sources.tables import FILM_COLUMNS

LATEST_ORDER = [
    ("reported_at", "desc"),
    ("landed_at", "desc"),
    ("global_box_office", "desc"),
    ("title", "asc"),
    ("genre", "asc"),
    ("director", "asc"),
]
LATEST_COLUMNS = ["title_key", "release_year"] + [c for c in FILM_COLUMNS if c != "release_year"] + [
    "reported_at",
    "landed_at",
]


LATEST_SCHEMA = (
    "title_key string, release_year int, title string, genre string, director string, release_date string, "
    "production_budget double, us_box_office double, global_box_office double, opening_day_sales double, "
    "first_week_us_sales double, imdb_rating double, rotten_tomatoes_score double, "
    "reported_at timestamp_ntz, landed_at timestamp_ntz"
)


def latest_film_figures(feed: DataFrame) -> DataFrame:
    """One row per film with its most recently reported figures.

    Two aggregates with the same total order: first per raw title and year
    (combined map-side, so the many reports of a film collapse early), then,
    once the title key is computed for those few rows, per title key and
    year. The best row of a film is the best of its spellings' best rows,
    and the Python normalisation runs once per spelling, not per report.
    """
    rows = typed_film_rows(feed, keep=("reported_at", "landed_at"))
    value_columns = [c for c in LATEST_COLUMNS if c not in ("title_key", "release_year", "title")]
    per_spelling = latest_per_key(rows.select("title", "release_year", *value_columns), ["title", "release_year"], LATEST_ORDER)
    keyed = per_spelling.withColumn("title_key", title_key("title")).select(*LATEST_COLUMNS)
    return latest_per_key(keyed, ["title_key", "release_year"], LATEST_ORDER).select(*LATEST_COLUMNS)


def genre_roi_latest(latest: DataFrame) -> DataFrame:
    """Genre ROI counting each film once, from its latest figures."""
    out = kpis.roi_summary(kpis.with_roi(latest), ["genre"], count_name="films")
    return out.select("genre", "films", "roi_promedio", "roi_mediana", "revenue_total")


def director_ranking_latest(latest: DataFrame) -> DataFrame:
    """Director ranking counting each film once, from its latest figures."""
    rows = latest.select("director", "global_box_office", "imdb_rating")
    return kpis.director_ranking(rows).select(
        "director", "peliculas", "revenue_promedio", "revenue_total", "rating_promedio", "score_ponderado"
    )


def season_sales_latest(latest: DataFrame) -> DataFrame:
    """Season revenue counting each film once."""
    seasons = kpis.with_season(latest)
    return seasons.groupBy("temporada").agg(
        F.count(F.lit(1)).alias("films"),
        F.sum("global_box_office").alias("revenue_total"),
        F.avg("global_box_office").alias("revenue_promedio"),
    )


def film_opening_latest(latest: DataFrame) -> DataFrame:
    """Opening class per film from its latest figures."""
    return kpis.with_opening(latest).select(
        "title_key",
        "release_year",
        "title",
        "genre",
        "opening_day_sales",
        "us_box_office",
        "ratio_arranque",
        "tipo_arranque",
    )


def top_films_latest(latest: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` highest-grossing films, each listed once, with positions."""
    order = [F.col("global_box_office").desc(), F.col("title_key"), F.col("release_year")]
    best = top_k(latest.select("title_key", "release_year", "title", "genre", "global_box_office"), order, k)
    # At most k rows: a one-partition window over them is bounded.
    numbered = best.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    return numbered.select("position", "title_key", "release_year", "title", "genre", "global_box_office")


def _genre_films(films: DataFrame) -> DataFrame:
    """Distinct (genre, title key, year), keyed after reducing to spellings."""
    spellings = films.select("genre", "title", "release_year").distinct()
    return spellings.select("genre", "release_year", title_key("title").alias("title_key"))


def distinct_films_per_genre(films: DataFrame) -> DataFrame:
    """Clean rows and distinct films (title key, year) per genre."""
    rows = films.groupBy("genre").agg(F.count(F.lit(1)).alias("rows"))
    distinct = _genre_films(films).groupBy("genre").agg(F.count_distinct("title_key", "release_year").alias("films"))
    return rows.join(distinct, "genre").select("genre", "rows", "films")


def distinct_films_per_genre_approx(films: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Clean rows and a HyperLogLog++ estimate of distinct films per genre."""
    rows = films.groupBy("genre").agg(F.count(F.lit(1)).alias("rows"))
    approx = _genre_films(films).groupBy("genre").agg(
        F.approx_count_distinct(F.struct("title_key", "release_year"), rsd).alias("films_approx")
    )
    return rows.join(approx, "genre").select("genre", "rows", "films_approx")


def latest_ratings(feed: DataFrame) -> DataFrame:
    """One rating per (title key, year), the latest landed export winning.

    Ties on landed_at go to the larger rating (NULL and NaN lowest), then
    category ascending with NULL first. A NULL year is a key of its own.
    """
    rows = typed_rating_rows(feed, keep=("landed_at",))
    rank_rating = F.when(F.col("rating").isNull() | F.isnan("rating"), F.lit(float("inf"))).otherwise(-F.col("rating"))
    rows = rows.withColumn("__rating_order", rank_rating)
    order = [("landed_at", "desc"), ("__rating_order", "asc"), ("category", "asc")]
    # First per spelling, so that the title key is computed on few rows.
    spelled = latest_per_key(rows.select("title", "year", "__rating_order", "landed_at", "rating", "category"), ["title", "year"], order)
    keyed = spelled.select(title_key("title").alias("title_key"), "year", "__rating_order", "landed_at", "title", "rating", "category")
    best = latest_per_key(keyed, ["title_key", "year"], order)
    return best.select("title_key", "year", "title", "rating", "category", "landed_at")


def genre_legs_latest(latest: DataFrame) -> DataFrame:
    """Per genre, how long films keep selling after their first week.

    ``legs`` of a film is its US gross over its first-week US gross (latest
    figures, films with both positive); a film that only sold in its first
    week has legs 1. Per genre: films, mean legs and exact median legs.
    """
    rows = latest.where((F.col("first_week_us_sales") > 0) & (F.col("us_box_office") > 0)).select(
        "genre", (F.col("us_box_office") / F.col("first_week_us_sales")).alias("legs")
    )
    checkpoint_root(latest.sparkSession)
    rows = rows.checkpoint()  # the median reads them several times
    stats = rows.groupBy("genre").agg(F.count(F.lit(1)).alias("films"), F.avg("legs").alias("legs_promedio"))
    medians = exact_median(rows, ["genre"], "legs").withColumnRenamed("median", "legs_mediana")
    return stats.join(medians, "genre", "left").select("genre", "films", "legs_promedio", "legs_mediana")
