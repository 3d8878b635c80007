"""Runnable reports over a folder of landed source tables.

Each function takes a SparkSession and the folder holding the landed
Parquet tables (``film_feed``, ``rating_feed``, ``landing_files``) and
returns the report as a DataFrame. Jobs that must write (landing, refresh,
incremental and streaming jobs) write under a fresh folder below the
session's shared checkpoint root and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import cleaning
from marquee.operators.quantiles import approx_quantiles
from marquee.plans import classifier, forecast, history, identity, jobs, latest, quality, ratings
from marquee.plans.lake import Lake, current_lake, restore
from marquee.session import scratch_path
from marquee.sources import landed_csv
from marquee.sources.landing import land_files
from marquee.sources.tables import (
    read_film_feed,
    read_landing_files,
    read_rating_feed,
    read_rating_feed_or_empty,
    table_path,
)
from marquee.streaming import feeds


def _films(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_films(read_film_feed(spark, root))


def _ratings(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_ratings(read_rating_feed_or_empty(spark, root))


def _latest(spark: SparkSession, root: str) -> DataFrame:
    return latest.latest_film_figures(read_film_feed(spark, root))


def _scratch_lake(spark: SparkSession) -> Lake:
    return Lake(scratch_path(spark, "lake"))


def _curated(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Run the KPI job into a fresh lake and return the table it wrote."""
    lake = _scratch_lake(spark)
    jobs.write_curated(_films(spark, root), lake, name)
    return jobs.read_curated(spark, lake, name)


# Cleaning -------------------------------------------------------------------


def clean_films(spark: SparkSession, root: str) -> DataFrame:
    """The cleaning job into a fresh raw zone; returns the written table."""
    lake = _scratch_lake(spark)
    jobs.clean_films_job(spark, read_film_feed(spark, root), lake)
    return spark.read.parquet(lake.raw_films)


def clean_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The ratings cleaning job; no rows (and nothing written) without ratings."""
    lake = _scratch_lake(spark)
    if jobs.clean_ratings_job(spark, read_rating_feed(spark, root), lake) is None:
        return _ratings(spark, root)
    return spark.read.parquet(lake.raw_ratings)


def clean_films_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows left after each film cleaning stage (read, deduplicated, title and genre present, valid year)."""
    return cleaning.film_cleaning_audit(read_film_feed(spark, root))


def quarantine_film_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every film row the cleaning removes, with its reason, as written to the quarantine table."""
    lake = _scratch_lake(spark)
    jobs.quarantine_job(spark, read_film_feed(spark, root), None, lake)
    return spark.read.parquet(lake.quarantine("films"))


def quarantine_rating_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every ratings row the ratings cleaning removes, with its reason, as written."""
    ratings = read_rating_feed(spark, root)
    if ratings is None:
        return cleaning.quarantine_rating_rows(read_rating_feed_or_empty(spark, root))
    lake = _scratch_lake(spark)
    jobs.write_table(cleaning.quarantine_rating_rows(ratings), lake.quarantine("ratings"))
    return spark.read.parquet(lake.quarantine("ratings"))


# Curated KPIs ---------------------------------------------------------------


def film_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and ROI per clean row with a positive budget, as written to the curated zone."""
    return _curated(spark, root, "film_revenue")


def genre_roi(spark: SparkSession, root: str) -> DataFrame:
    """Per genre: mean and exact median ROI, films and revenue, as written to the curated zone."""
    return _curated(spark, root, "genre_roi")


def season_sales(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per southern-hemisphere release season, as written to the curated zone."""
    return _curated(spark, root, "season_sales")


def top_films(spark: SparkSession, root: str) -> DataFrame:
    """The 100 highest-grossing clean rows, as written to the curated zone."""
    return _curated(spark, root, "top_films")


def director_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Directors by mean revenue weighted by ln(1 + films), as written to the curated zone."""
    return _curated(spark, root, "director_ranking")


def film_opening(spark: SparkSession, root: str) -> DataFrame:
    """Opening-day share of US revenue per clean row with its class, as written."""
    return _curated(spark, root, "film_opening")


def genre_opening(spark: SparkSession, root: str) -> DataFrame:
    """Film rows per genre and opening class, as written to the curated zone."""
    return _curated(spark, root, "genre_opening")


def kpi_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Row-count cross-checks between the curated tables and the clean table, all as written."""
    feed = read_film_feed(spark, root)
    lake = _scratch_lake(spark)
    jobs.clean_films_job(spark, feed, lake)
    films = spark.read.parquet(lake.raw_films)
    for report in (jobs.roi_report, jobs.season_report, jobs.director_report, jobs.opening_report):
        report(films, lake)
    return quality.kpi_reconciliation(
        films=films,
        revenue=jobs.read_curated(spark, lake, "film_revenue"),
        genre_roi=jobs.read_curated(spark, lake, "genre_roi"),
        seasons=jobs.read_curated(spark, lake, "season_sales"),
        opening=jobs.read_curated(spark, lake, "film_opening"),
        genre_opening=jobs.read_curated(spark, lake, "genre_opening"),
        audit=cleaning.film_cleaning_audit(feed),
        directors=jobs.read_curated(spark, lake, "director_ranking"),
    )


# Latest figures ---------------------------------------------------------------


def latest_film_figures(spark: SparkSession, root: str) -> DataFrame:
    """One row per film (title key, year) with its most recently reported figures."""
    return _latest(spark, root)


def genre_roi_latest(spark: SparkSession, root: str) -> DataFrame:
    """Genre ROI counting each film once, by its latest figures."""
    return latest.genre_roi_latest(_latest(spark, root))


def director_ranking_latest(spark: SparkSession, root: str) -> DataFrame:
    """Director ranking counting each film once, by its latest figures."""
    return latest.director_ranking_latest(_latest(spark, root))


def season_sales_latest(spark: SparkSession, root: str) -> DataFrame:
    """Season revenue counting each film once, by its latest figures."""
    return latest.season_sales_latest(_latest(spark, root))


def film_opening_latest(spark: SparkSession, root: str) -> DataFrame:
    """Opening class per film from its latest figures."""
    return latest.film_opening_latest(_latest(spark, root))


def top_films_latest(spark: SparkSession, root: str) -> DataFrame:
    """The 100 highest-grossing films, each listed once, numbered."""
    return latest.top_films_latest(_latest(spark, root))


def genre_legs_latest(spark: SparkSession, root: str) -> DataFrame:
    """Per genre, how many times its first-week US gross films end up selling (latest figures)."""
    return latest.genre_legs_latest(_latest(spark, root))


def distinct_films_per_genre(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows and distinct films per genre, exposing restated and repeated reports."""
    return latest.distinct_films_per_genre(_films(spark, root))


def distinct_films_per_genre_approx(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows and an approximate distinct-film count per genre."""
    return latest.distinct_films_per_genre_approx(_films(spark, root))


def revenue_deciles_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Approximate deciles of global revenue per genre."""
    probs = [i / 10 for i in range(1, 10)]
    return approx_quantiles(_films(spark, root), ["genre"], "global_box_office", probs)


# Ratings ----------------------------------------------------------------------


def latest_ratings(spark: SparkSession, root: str) -> DataFrame:
    """One current rating per title key and year, the latest landed export winning."""
    return latest.latest_ratings(read_rating_feed_or_empty(spark, root))


def films_with_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Every clean film row with the count and mean of its matching ratings."""
    return ratings.films_with_ratings(_films(spark, root), _ratings(spark, root))


def rating_coverage_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Share of clean film rows per genre that the ratings source covers."""
    return ratings.rating_coverage_by_genre(ratings.films_with_ratings(_films(spark, root), _ratings(spark, root)))


def unmatched_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Clean ratings rows that match no clean film row."""
    return ratings.unmatched_ratings(_ratings(spark, root), _films(spark, root))


# Feed history and quality -------------------------------------------------------


def film_figures_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each film's current figures with the period it was valid."""
    return history.film_figures_history(read_film_feed(spark, root))


def report_revenue_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Global revenue gained between successive reports of each film."""
    return history.report_revenue_deltas(read_film_feed(spark, root))


def out_of_order_reports(spark: SparkSession, root: str) -> DataFrame:
    """Reports that landed after a newer report of the same film had landed."""
    return history.out_of_order_reports(read_film_feed(spark, root))


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file, its rows and how many repeat another line of the file."""
    return history.duplicate_report(read_film_feed(spark, root))


def title_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Title keys written several ways (case, padding, Unicode form) in the feed."""
    return quality.title_spelling_variants(read_film_feed(spark, root))


def feed_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing, empty, distinct and non-numeric values of every raw film column."""
    return quality.feed_column_profile(read_film_feed(spark, root))


# Landing and landed files -------------------------------------------------------


def land_films(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot the film files into a fresh landing zone; returns the manifest entries."""
    manifest, _ = land_files(read_landing_files(spark, root), "films", scratch_path(spark, "landing"))
    return manifest


def land_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot the ratings files into a fresh landing zone; no rows when there are none."""
    manifest, _ = land_files(read_landing_files(spark, root), "ratings", scratch_path(spark, "landing"))
    return manifest


def read_landed_films(spark: SparkSession, root: str) -> DataFrame:
    """The twelve film columns of every landed film file, matched by header name."""
    return landed_csv.read_landed_films(read_landing_files(spark, root))


def validate_landed_headers(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: header collisions or missing required columns, else ok."""
    return landed_csv.validate_landed_headers(read_landing_files(spark, root))


def clean_landed_films(spark: SparkSession, root: str) -> DataFrame:
    """Cleaning of the landed files' rows, written to a fresh raw zone."""
    rows = landed_csv.read_landed_films(read_landing_files(spark, root)).drop("file_id")
    lake = _scratch_lake(spark)
    jobs.clean_films_job(spark, rows, lake)
    return spark.read.parquet(lake.raw_films)


def clean_landed_films_with_extras(spark: SparkSession, root: str) -> DataFrame:
    """Cleaning of the landed files' rows that keeps what further columns say, as written."""
    films = read_landing_files(spark, root).where("source = 'films'")
    lake = _scratch_lake(spark)
    jobs.clean_films_job(spark, landed_csv.read_landed_rows(films, others="other_columns"), lake, ["other_columns"])
    return spark.read.parquet(lake.raw_films)


# Jobs that write the lake ----------------------------------------------------------


def refresh_zones(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh into a fresh lake; one row per output with the rows written."""
    return jobs.refresh_zones(spark, root, scratch_path(spark, "lake"))


def refresh_from_csv(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh from the landed CSV files' own text into a fresh lake."""
    return jobs.refresh_from_files(spark, read_landing_files(spark, root), scratch_path(spark, "lake"))


def curated_refresh_history(spark: SparkSession, root: str) -> DataFrame:
    """Refresh once per year of landings, as of the year's end; rows written per run and output."""
    tables = [read_landing_files(spark, root), read_film_feed(spark, root), read_rating_feed_or_empty(spark, root)]
    years = [t.select(F.year("landed_at").alias("year")).distinct() for t in tables]
    first_films = tables[0].where("source = 'films'").agg(F.year(F.min("landed_at"))).first()[0]
    lake, runs = scratch_path(spark, "lake"), scratch_path(spark, "refresh_history")
    for (year,) in years[0].union(years[1]).union(years[2]).distinct().orderBy("year").collect():
        if first_films is not None and year >= first_films:  # a refresh needs film files
            end = F.lit(f"{year + 1}-01-01").cast("timestamp_ntz")
            jobs.refresh_recorded(spark, *[t.where(F.col("landed_at") < end) for t in tables], lake, runs, year)
    return jobs.read_refresh_history(spark, runs)


def restore_refresh(spark: SparkSession, root: str, spoiled_from: str = "2026-01-01") -> DataFrame:
    """Genre returns after going back to the refresh before a bad export.

    The first refresh sees the rows landed before ``spoiled_from``, the second
    all of them; then the first is restored.
    """
    feed, lake = read_film_feed(spark, root), scratch_path(spark, "lake")
    before = jobs.refresh_films(spark, feed.where(F.col("landed_at") < F.lit(spoiled_from).cast("timestamp_ntz")), lake)
    jobs.refresh_films(spark, feed, lake)
    restore(spark, lake, before)
    return jobs.read_curated(spark, current_lake(spark, lake), "genre_roi")


def _clean_lake(spark: SparkSession, root: str) -> tuple[Lake, DataFrame]:
    lake = Lake(scratch_path(spark, "lake"))
    jobs.clean_films_job(spark, read_film_feed(spark, root), lake)
    return lake, spark.read.parquet(lake.raw_films)


def roi_report(spark: SparkSession, root: str) -> DataFrame:
    """The ROI job: writes the per-film and per-genre tables, returns the genre table."""
    lake, films = _clean_lake(spark, root)
    jobs.roi_report(films, lake)
    return jobs.read_curated(spark, lake, "genre_roi")


def season_report(spark: SparkSession, root: str) -> DataFrame:
    """The season job: writes season sales and the top 100 films, returns the top films."""
    lake, films = _clean_lake(spark, root)
    jobs.season_report(films, lake)
    return jobs.read_curated(spark, lake, "top_films")


def opening_report(spark: SparkSession, root: str) -> DataFrame:
    """The opening job: writes per-film classes and genre counts, returns the per-film table."""
    lake, films = _clean_lake(spark, root)
    jobs.opening_report(films, lake)
    return jobs.read_curated(spark, lake, "film_opening")


def incremental_clean_films(spark: SparkSession, root: str, runs: int = 3) -> DataFrame:
    """Loads the whole feed in ``runs`` landing-time slices, then reads back."""
    feed = read_film_feed(spark, root)
    table = scratch_path(spark, "incremental_films")
    first, last = feed.agg(F.min("landed_at"), F.max("landed_at")).collect()[0]
    if first is not None:
        for i in range(1, runs + 1):
            cut = last if i == runs else first + (last - first) * i / runs
            jobs.incremental_clean_films(spark, feed, table, up_to=cut)
    return jobs.read_incremental_table(spark, table)


def upsert_film_table(spark: SparkSession, root: str, merges: int = 4) -> DataFrame:
    """Merges the feed's files in landing order (in ``merges`` groups); returns the stored table."""
    table = scratch_path(spark, "current_films")
    jobs.upsert_film_files(spark, read_film_feed(spark, root), table, merges=merges)
    return jobs.read_upsert_table(spark, table)


# Streaming jobs, run over everything landed so far ---------------------------------


def _feed_stream(spark: SparkSession, root: str):
    return feeds.table_stream(spark, table_path(root, "film_feed"), feeds.FILM_FEED_SCHEMA)


def stream_clean_films(spark: SparkSession, root: str) -> DataFrame:
    """The film cleaning run as a stream over the landed feed; returns the raw table."""
    work = scratch_path(spark, "stream_clean_films")
    feeds.run_available(feeds.clean_films_stream(_feed_stream(spark, root), f"{work}/table", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/table").select(*cleaning.CLEAN_FILM_COLUMNS)


def stream_quarantine_film_rows(spark: SparkSession, root: str) -> DataFrame:
    """The film rows that cleaning removes, with reasons, as a stream of the feed quarantines them."""
    work = scratch_path(spark, "stream_quarantine")
    feeds.run_available(feeds.quarantine_stream(_feed_stream(spark, root), f"{work}/table", f"{work}/checkpoint"))
    return feeds.read_quarantine(spark, f"{work}/table")


def stream_genre_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running rows, revenue and budget per genre kept by a stream of the feed."""
    work = scratch_path(spark, "stream_genre_totals")
    feeds.run_available(feeds.genre_totals_stream(_feed_stream(spark, root), f"{work}/result", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/result")


def stream_opening_classes(spark: SparkSession, root: str) -> DataFrame:
    """Running film rows per genre and opening class kept by a stream of the feed."""
    work = scratch_path(spark, "stream_opening_classes")
    feeds.run_available(feeds.opening_classes_stream(_feed_stream(spark, root), f"{work}/result", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/result")


def stream_film_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The current-film table kept by merging each micro-batch of the feed."""
    work = scratch_path(spark, "stream_film_upsert")
    feeds.run_available(feeds.film_upsert_stream(_feed_stream(spark, root), f"{work}/table", f"{work}/checkpoint"))
    return feeds.read_upserted(spark, f"{work}/table")


def landing_windows(spark: SparkSession, root: str) -> DataFrame:
    """Feed volume, late rows and files per six-hour landing window, from a stream."""
    work = scratch_path(spark, "landing_windows")
    feeds.run_available(feeds.landing_windows_stream(_feed_stream(spark, root), f"{work}/partials", f"{work}/checkpoint"))
    return feeds.read_landing_windows(spark, f"{work}/partials")


def watermarked_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily reported revenue per genre, each day closed after a lateness allowance."""
    work = scratch_path(spark, "daily_revenue")
    feeds.run_available(feeds.daily_revenue_stream(_feed_stream(spark, root), f"{work}/table", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/table")


def stream_land_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed files copied and recorded once each by a stream; returns the manifests."""
    work = scratch_path(spark, "stream_land_files")
    files = feeds.table_stream(spark, table_path(root, "landing_files"), feeds.LANDING_FILES_SCHEMA)
    feeds.run_available(feeds.land_files_stream(files, f"{work}/landing", f"{work}/checkpoint"))
    return feeds.read_stream_manifests(spark, f"{work}/landing")


# Modelling and identity --------------------------------------------------------


def sustained_run_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Opening class predicted from pre-release fields for every film, with held-out accuracy."""
    return classifier.sustained_run_predictions(_latest(spark, root))


def film_identity_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Report signatures grouped into films across title variants, year errors and missing directors."""
    return identity.film_identity(read_film_feed(spark, root), read_rating_feed(spark, root))


def ratings_by_film_identity(spark: SparkSession, root: str) -> DataFrame:
    """Ratings with the film they rate, found despite title variants and wrong years."""
    return identity.ratings_by_film(identity.film_identity(read_film_feed(spark, root)), _ratings(spark, root))


def us_gross_forecast(spark: SparkSession, root: str) -> DataFrame:
    """US gross of recent films as forecast from their first week."""
    return forecast.us_gross_forecast(_latest(spark, root))
