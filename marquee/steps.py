"""Each pipeline step on its own, as a report over the landed tables.

The jobs compose these steps; running one alone shows what it does to the
whole feed (for inspection, debugging and tests). Each function takes the
session and the folder of landed tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marquee.functions import (
    decade_label,
    opening_class,
    opening_ratio,
    release_month,
    roi,
    season_label,
    weighted_score,
)
from marquee.operators import cleaning
from marquee.operators.quantiles import exact_median
from marquee.operators.ranking import top_k as first_k
from marquee.plans import kpis
from marquee.plans.jobs import write_table
from marquee.session import scratch_path
from marquee.sources import landed_csv
from marquee.sources.csv_files import landed_csv_scan
from marquee.sources.landing import MANIFEST_SCHEMA, land_files, line_count
from marquee.sources.tables import FILM_COLUMNS, MONEY_COLUMNS, RATING_COLUMNS, read_film_feed, read_landing_files, read_rating_feed


def _blank_free_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_film_feed(spark, root).select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in FILM_COLUMNS])


def _films(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_films(read_film_feed(spark, root))


# Sources and sinks -------------------------------------------------------------


def land_source(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot both sources' files into a fresh landing zone; one row per copy."""
    landing = scratch_path(spark, "landing")
    files = read_landing_files(spark, root)
    manifests = [land_files(files, source, landing)[0] for source in ("films", "ratings")]
    both = manifests[0].unionByName(manifests[1])
    return both.select("file_id", "archivo", "landing_path")


def csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every landed film file through Spark's CSV reader, the twelve film columns as text.

    Files are landed, grouped by their header line (a handful of spellings),
    and each group is read with its own header; names are normalised and the
    film columns taken by name, so the result matches the landed-file parser.
    """
    landing = scratch_path(spark, "landing")
    films = read_landing_files(spark, root).where(F.col("source") == "films")
    return landed_csv_scan(films, landing)


def optional_source(spark: SparkSession, root: str) -> DataFrame:
    """The ratings rows when the ratings source exists, else no rows."""
    ratings = read_rating_feed(spark, root)
    if ratings is None:
        return spark.createDataFrame([], "title string, rating string, year string, category string")
    return ratings.select("title", "rating", "year", "category")


def source_line_count(spark: SparkSession, root: str) -> DataFrame:
    """Lines per landed file and the approximate data rows (lines less the header)."""
    files = read_landing_files(spark, root)
    lines = line_count("content")
    return files.select("file_id", "source", "file_name", lines.alias("lines"), F.greatest(lines - 1, F.lit(0)).alias("rows"))


def ingest_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Manifest entries of both sources after landing them."""
    landing = scratch_path(spark, "landing")
    files = read_landing_files(spark, root)
    out = spark.createDataFrame([], MANIFEST_SCHEMA)
    for source in ("films", "ratings"):
        out = out.unionByName(land_files(files, source, landing)[0])
    return out


def parquet_sink(spark: SparkSession, root: str) -> DataFrame:
    """The clean film table written as Parquet and read back."""
    path = scratch_path(spark, "raw_films")
    write_table(_films(spark, root), path)
    return spark.read.parquet(path)


# Projections, filters and casts ---------------------------------------------------


def normalize_headers(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file, each header name as written and as normalised.

    ``collides`` marks files whose normalised names repeat (they are left
    out of the parsed rows).
    """
    parsed = landed_csv.parsed_files(read_landing_files(spark, root).select("file_id", "source", "content"))
    raw = landed_csv.record_fields(F.element_at("__records", 1))
    pairs = parsed.where(F.size("__records") > 0).select(
        "file_id", "source", "__collides", F.posexplode(F.arrays_zip(raw.alias("raw"), F.col("__names").alias("name")))
    )
    return pairs.select(
        "file_id",
        "source",
        (F.col("pos") + 1).alias("position"),
        F.col("col.raw").alias("header_name"),
        F.col("col.name").alias("normalised_name"),
        F.col("__collides").alias("collides"),
    )


def require_fields(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows that have a title and a genre."""
    return cleaning.require_fields(_blank_free_feed(spark, root), ["title", "genre"])


def money_to_double(spark: SparkSession, root: str) -> DataFrame:
    """The five money columns of every feed row as doubles (missing as 0.0)."""
    return cleaning.type_money(_blank_free_feed(spark, root).select("title", *MONEY_COLUMNS))


def ratings_to_double(spark: SparkSession, root: str) -> DataFrame:
    """The two rating columns of every feed row as doubles (missing as NULL)."""
    return cleaning.type_ratings(_blank_free_feed(spark, root).select("title", *RATING_COLUMNS))


def year_to_int(spark: SparkSession, root: str) -> DataFrame:
    """Every feed row's release year as written and as an int (NULL if unreadable)."""
    rows = _blank_free_feed(spark, root).select("title", F.col("release_year").alias("release_year_text"), "release_year")
    return cleaning.type_year(rows, "release_year", drop_invalid=False)


def if_present(spark: SparkSession, root: str) -> DataFrame:
    """Season sales with and without the release-date column.

    The season step runs only when the column exists; without it every film
    falls in 'sin_fecha'.
    """
    films = _films(spark, root)
    with_date = kpis.season_sales(films).withColumn("has_release_date", F.lit(True))
    without = kpis.season_sales(films.drop("release_date")).withColumn("has_release_date", F.lit(False))
    return with_date.unionByName(without)


def positive_filter(spark: SparkSession, root: str) -> DataFrame:
    """Clean films where both opening and US revenue are positive."""
    films = _films(spark, root)
    return films.where((F.col("opening_day_sales") > 0) & (F.col("us_box_office") > 0))


def project(spark: SparkSession, root: str) -> DataFrame:
    """The per-film revenue projection with its derived ROI column."""
    return kpis.film_revenue(_films(spark, root))


# Aggregations -------------------------------------------------------------------


def dedup_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct feed rows over the twelve film columns (NULL equal to NULL)."""
    return cleaning.dedup_rows(_blank_free_feed(spark, root))


def row_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows read and rows written by the film cleaning, counted during the write."""
    read_obs = Observation()
    feed = read_film_feed(spark, root).observe(read_obs, F.count(F.lit(1)).alias("rows"))
    written = write_table(cleaning.clean_films(feed), scratch_path(spark, "raw_films"))
    return spark.createDataFrame([(int(read_obs.get["rows"]), written)], "rows_read long, rows_written long")


def group_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per genre: films, total and mean global revenue."""
    return kpis.revenue_summary(_films(spark, root), "genre").select("genre", "peliculas", "revenue_total", "revenue_promedio")


def group_median(spark: SparkSession, root: str) -> DataFrame:
    """Per genre: exact median global revenue."""
    return exact_median(_films(spark, root).select("genre", "global_box_office"), ["genre"], "global_box_office")


def group_counts(spark: SparkSession, root: str) -> DataFrame:
    """Films per genre and release decade, in long form."""
    return _films(spark, root).groupBy("genre", "release_decade").agg(F.count("title").alias("peliculas"))


def optional_measures(spark: SparkSession, root: str) -> DataFrame:
    """The director ranking over films with an ROI column, so its mean appears too."""
    return kpis.director_ranking(_films(spark, root).withColumn("roi", roi("global_box_office", "production_budget")))


# Sorts and limits -----------------------------------------------------------------


def sort_desc(spark: SparkSession, root: str) -> DataFrame:
    """Clean films by global revenue, highest first, ties by title, genre, year."""
    return _films(spark, root).orderBy(*kpis.top_film_order())


def sort_keys(spark: SparkSession, root: str) -> DataFrame:
    """Genre and opening-class counts ordered by genre, then class."""
    return kpis.genre_opening(kpis.with_opening(_films(spark, root))).orderBy("genre", "tipo_arranque")


def top_k(spark: SparkSession, root: str) -> DataFrame:
    """The five genres with the highest mean ROI (the ROI report's preview)."""
    genres = kpis.genre_roi(kpis.with_roi(_films(spark, root)))
    return first_k(genres, [F.col("roi_promedio").desc(), F.col("genre")], 5)


# Scalar functions ---------------------------------------------------------------


def decade_label_step(spark: SparkSession, root: str) -> DataFrame:
    """Each clean film's release decade label ('1999' -> '1990s')."""
    films = _films(spark, root)
    return films.select("title", "release_year", decade_label("release_year").alias("release_decade"))


def roi_step(spark: SparkSession, root: str) -> DataFrame:
    """Each clean film's return on investment (NULL without a positive budget)."""
    films = _films(spark, root)
    return films.select("title", "global_box_office", "production_budget", roi("global_box_office", "production_budget").alias("roi"))


def release_month_step(spark: SparkSession, root: str) -> DataFrame:
    """Each clean film's release month read from its release date text."""
    films = _films(spark, root)
    return films.select("title", "release_date", release_month("release_date").alias("release_month"))


def season_label_step(spark: SparkSession, root: str) -> DataFrame:
    """Each clean film's southern-hemisphere season from its release month."""
    films = _films(spark, root).withColumn("release_month", release_month("release_date"))
    return films.select("title", "release_date", "release_month", season_label("release_month").alias("temporada"))


def weighted_score_step(spark: SparkSession, root: str) -> DataFrame:
    """Each director's mean revenue weighted by ln(1 + films)."""
    ranking = kpis.director_ranking(_films(spark, root))
    return ranking.select("director", "peliculas", "revenue_promedio", weighted_score("revenue_promedio", "peliculas").alias("score_ponderado"))


def opening_ratio_step(spark: SparkSession, root: str) -> DataFrame:
    """Each clean film's opening-day share of US revenue."""
    films = _films(spark, root)
    return films.select("title", "opening_day_sales", "us_box_office", opening_ratio("opening_day_sales", "us_box_office").alias("ratio_arranque"))


def opening_class_step(spark: SparkSession, root: str) -> DataFrame:
    """Each opening ratio's class under the inclusive bounds."""
    films = _films(spark, root).where((F.col("opening_day_sales") > 0) & (F.col("us_box_office") > 0))
    rated = films.withColumn("ratio_arranque", opening_ratio("opening_day_sales", "us_box_office"))
    return rated.select("title", "ratio_arranque", opening_class("ratio_arranque").alias("tipo_arranque"))
