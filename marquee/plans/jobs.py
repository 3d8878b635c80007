"""Jobs that write the lake: raw tables, curated KPIs, incremental loads.

A full refresh writes every table anew and publishes them together as its last
step (see ``plans.lake``), so a run that fails or is stopped changes nothing.
Row counts are taken with ``observe`` during the writes, never with an
extra scan.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from marquee.functions.numbers import rating_value
from marquee.operators import cleaning
from marquee.operators.latest import latest_per_key
from marquee.plans import kpis
from marquee.plans.lake import CURATED_PATHS, Lake, new_refresh, publish
from marquee.plans.latest import LATEST_COLUMNS, LATEST_ORDER, latest_film_figures
from marquee.session import path_exists
from marquee.sources.csv_files import header_names, scan_landed
from marquee.sources.landed_csv import files_lacking, read_landed_rows
from marquee.sources.landing import csv_files, file_headers, land_files
from marquee.sources.tables import (
    FILM_COLUMNS,
    RATINGS_COLUMNS,
    read_film_feed,
    read_landing_files,
    read_rating_feed,
)

log = logging.getLogger(__name__)

REVENUE_TIES = [c for c in kpis.FILM_REVENUE_COLUMNS if c != "global_box_office"]
OPENING_TIES = [c for c in kpis.FILM_OPENING_COLUMNS if c != "ratio_arranque"]
# Sort order each curated table is written in (readers must not rely on it).
# Further columns break ties, so that rows with one frequent value spread over files.
CURATED_ORDER = {
    "film_revenue": [("global_box_office", "desc"), *((c, "asc") for c in REVENUE_TIES)],
    "genre_roi": [("roi_promedio", "desc"), ("genre", "asc")],
    "season_sales": [("revenue_total", "desc"), ("temporada", "asc")],
    "top_films": [("global_box_office", "desc"), ("title", "asc"), ("genre", "asc"), ("release_year", "asc")],
    "director_ranking": [("score_ponderado", "desc"), ("director", "asc")],
    "film_opening": [("ratio_arranque", "desc"), *((c, "asc") for c in OPENING_TIES)],
    "genre_opening": [("genre", "asc"), ("tipo_arranque", "asc")],
}


def write_table(df: DataFrame, path: str, order=None, mode: str = "overwrite") -> int:
    """Write a Parquet table (replacing it) and return the rows written.

    ``order`` is a list of ``(column, "asc" | "desc")`` the table is written
    in. The count comes from an ``observe`` on the rows as written, so it
    costs no extra pass; it sits above the sort, because below it the
    sort's sampling pass would be counted too.
    """
    if order:
        df = df.orderBy(*[F.col(c).desc() if d == "desc" else F.col(c).asc() for c, d in order])
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(path)
    return int(obs.get["rows"])


def clean_films_job(spark: SparkSession, feed: DataFrame, lake: Lake, further=()) -> int:
    """Write the clean film table to the raw zone; log rows read and written.

    Of the ``further`` columns, which are kept, ``roi`` becomes a number.
    """
    read_obs = Observation()
    observed = feed.observe(read_obs, F.count(F.lit(1)).alias("rows"))
    films = cleaning.if_present(cleaning.clean_films(observed, further), "roi", lambda f: f.withColumn("roi", rating_value("roi")))
    written = write_table(films, lake.raw_films)
    log.info("clean films: %d rows read, %d rows written", read_obs.get["rows"], written)
    return written


def clean_ratings_job(spark: SparkSession, feed: DataFrame | None, lake: Lake) -> int | None:
    """Write the clean ratings table; None (nothing written) without input."""
    if feed is None:
        log.warning("no ratings; the ratings table is left as it is")
        return None
    return write_table(cleaning.clean_ratings(feed), lake.raw_ratings)


def quarantine_job(spark: SparkSession, feed: DataFrame, rating_feed: DataFrame | None, lake: Lake) -> dict[str, int]:
    """Write the film rows (and ratings rows) that cleaning removes, with reasons."""
    out = {"quarantine_film_rows": write_table(cleaning.quarantine_film_rows(feed), lake.quarantine("films"))}
    if rating_feed is not None:
        out["quarantine_rating_rows"] = write_table(cleaning.quarantine_rating_rows(rating_feed), lake.quarantine("ratings"))
    return out


def write_curated(films: DataFrame, lake: Lake, name: str) -> int:
    """Write one curated KPI table from the clean film table."""
    builders = {
        "film_revenue": lambda: kpis.film_revenue(films),
        "genre_roi": lambda: kpis.genre_roi(kpis.with_roi(films)),
        "season_sales": lambda: kpis.season_sales(films),
        "top_films": lambda: kpis.top_films(films),
        "director_ranking": lambda: kpis.director_ranking(films),
        "film_opening": lambda: kpis.film_opening(films),
        "genre_opening": lambda: kpis.genre_opening(kpis.with_opening(films)),
    }
    return write_table(builders[name](), lake.curated(name), CURATED_ORDER[name])


def roi_report(films: DataFrame, lake: Lake) -> dict[str, int]:
    """Write the per-film revenue table and, from it, the per-genre ROI table."""
    rows = write_curated(films, lake, "film_revenue")
    genres = kpis.genre_roi(read_curated(films.sparkSession, lake, "film_revenue"))
    return {"film_revenue": rows, "genre_roi": write_table(genres, lake.curated("genre_roi"), CURATED_ORDER["genre_roi"])}


def season_report(films: DataFrame, lake: Lake) -> dict[str, int]:
    """Write the season sales table and the overall top films."""
    return {
        "season_sales": write_table(kpis.season_sales(films), lake.curated("season_sales"), CURATED_ORDER["season_sales"]),
        "top_films": write_table(kpis.top_films(films), lake.curated("top_films"), CURATED_ORDER["top_films"]),
    }


def director_report(films: DataFrame, lake: Lake) -> dict[str, int]:
    """Write the director ranking."""
    return {
        "director_ranking": write_table(
            kpis.director_ranking(films), lake.curated("director_ranking"), CURATED_ORDER["director_ranking"]
        )
    }


def opening_report(films: DataFrame, lake: Lake) -> dict[str, int]:
    """Write per-film opening classes and counts per genre and class."""
    opening = kpis.with_opening(films)
    return {
        "film_opening": write_table(opening.select(*kpis.FILM_OPENING_COLUMNS), lake.curated("film_opening"), CURATED_ORDER["film_opening"]),
        "genre_opening": write_table(kpis.genre_opening(opening), lake.curated("genre_opening"), CURATED_ORDER["genre_opening"]),
    }


def read_curated(spark: SparkSession, lake: Lake, name: str) -> DataFrame:
    """A curated KPI table of a lake."""
    return spark.read.parquet(lake.curated(name))


REFRESH_SCHEMA = StructType(
    [StructField("output", StringType()), StructField("rows", LongType()), StructField("skipped", BooleanType())]
)


def refresh_zones(spark: SparkSession, source_root: str, lake_root: str, parallel_jobs: int = 4) -> DataFrame:
    """Full refresh: landing, raw tables, then the seven curated KPIs.

    The film source is read once (by the clean film job); every KPI reads
    the written raw film table. Independent outputs are written by
    concurrent Spark jobs submitted from ``parallel_jobs`` driver threads:
    first the two landings and the two raw tables, then the four KPI
    reports. A missing film source fails the run; a missing ratings source
    is reported as skipped. Returns one row per output with the rows
    written.
    """
    _check_outside(lake_root, source_root)
    ratings = _unless_empty(read_rating_feed(spark, source_root))
    sources = (read_landing_files(spark, source_root), read_film_feed(spark, source_root), ratings)
    return _refresh(spark, *sources, lake_root, parallel_jobs)


def _unless_empty(df: DataFrame | None) -> DataFrame | None:
    return None if df is None or df.isEmpty() else df


def refresh_recorded(
    spark: SparkSession, landing: DataFrame, feed: DataFrame, rating_feed: DataFrame | None, lake_root: str, history: str, run_year: int
) -> None:
    """A full refresh whose row counts are added to the table ``history``.

    Only a finished run is recorded, in a partition of its own, so that
    repeating a run records it once and leaves earlier runs alone. Logs a
    warning for each output with fewer rows than in the run before.
    """
    counts = _refresh(spark, landing, feed, _unless_empty(rating_feed), lake_root, parallel_jobs=4)
    counts.select("output", "rows").coalesce(1).write.mode("overwrite").parquet(f"{history}/run_year={run_year}")
    for row in read_refresh_history(spark, history).where((F.col("run_year") == run_year) & F.col("shrunk")).collect():
        log.warning("%s shrank from %d to %d rows", row["output"], row["previous_rows"], row["rows"])


def read_refresh_history(spark: SparkSession, history: str) -> DataFrame:
    """Rows written per run and output, beside those of the run before."""
    runs = spark.read.schema("output string, rows long, run_year int").parquet(history)
    before = F.lag("rows").over(Window.partitionBy("output").orderBy("run_year"))
    shrunk = F.coalesce(F.col("rows") < F.col("previous_rows"), F.lit(False))
    return runs.select("run_year", "output", "rows", before.alias("previous_rows")).withColumn("shrunk", shrunk)


def refresh_from_files(spark: SparkSession, landing: DataFrame, lake_root: str, parallel_jobs: int = 4) -> DataFrame:
    """Full refresh from the text of landed CSV files alone.

    Columns that a file lacks are NULL. Files with two columns of one name are
    landed but not read, and logged. Returns what :func:`refresh_zones` returns.
    """
    left_out = files_lacking(landing, {})
    count = left_out.count()
    if count:
        names = [r["file_name"] for r in left_out.select("file_name").limit(5).collect()]
        log.warning("%d files left out for repeated column names, among them %s", count, ", ".join(names))
    rated = landing.where("source = 'ratings'")
    feed = read_landed_rows(landing.where("source = 'films'"), FILM_COLUMNS)
    ratings = None if rated.isEmpty() else read_landed_rows(rated, RATINGS_COLUMNS)
    return _refresh(spark, landing, feed, ratings, lake_root, parallel_jobs)


def refresh_from_csv(
    spark: SparkSession, films_path: str, lake_root: str, ratings_path: str | None = None, parallel_jobs: int = 4
) -> DataFrame:
    """Full refresh from folders of CSV files: landing, raw tables, curated KPIs.

    Headers may differ between files: columns are matched by name and absent
    ones are NULL. Further columns are kept in the clean film table, as text but
    for ``roi``, and rows that differ in them are no copies. Film files need a
    title, a genre and a release year; a file without them, or with two columns
    of one name, fails the run before anything is written. Large files are read
    by many tasks. Returns what :func:`refresh_zones` returns.
    """
    landing = csv_files(spark, films_path, "films")
    _check_outside(lake_root, films_path)
    if ratings_path:
        _check_outside(lake_root, ratings_path)
        landing = landing.unionByName(csv_files(spark, ratings_path, "ratings"))
    headers = file_headers(landing).where("header is not null").groupBy("source", "header").agg(F.min("file_name").alias("file_name"))
    needed = {"films": {"title", "genre", "release_year"}, "ratings": {"title"}}
    unusable = []
    for row in headers.toLocalIterator():
        names = header_names(row["header"])
        if len(set(names)) < len(names) or not needed[row["source"]] <= set(names):
            unusable.append(row["file_name"])
    if unusable:
        raise ValueError(f"files with missing or repeated columns, among them {', '.join(sorted(unusable)[:5])}")

    def films(lake: Lake) -> DataFrame:
        return scan_landed(spark, lake.landing, "films", FILM_COLUMNS)

    def ratings(lake: Lake) -> DataFrame:
        return scan_landed(spark, lake.landing, "ratings", RATINGS_COLUMNS)

    return _refresh(spark, landing, films, ratings if ratings_path else None, lake_root, parallel_jobs)


def _check_outside(lake_root: str, source_root: str) -> None:
    if f"{lake_root.rstrip('/')}/".startswith(f"{source_root.rstrip('/')}/"):
        raise ValueError("the lake root must not lie inside the source folder")


def _refresh(
    spark: SparkSession,
    landing: DataFrame,
    feed: DataFrame | Callable[[Lake], DataFrame],
    rating_feed: DataFrame | Callable[[Lake], DataFrame] | None,
    lake_root: str,
    parallel_jobs: int,
) -> DataFrame:
    """Write all tables of a refresh, then publish them.

    Feeds are given as tables, or as functions that read what was landed.
    """
    if landing.where("source = 'films'").select("source").isEmpty():
        raise FileNotFoundError("no landed film files; a refresh needs them")
    refresh, lake = new_refresh(lake_root)

    def land(source: str) -> tuple[int, bool]:
        manifest, skipped = land_files(landing, source, lake.landing)
        return (0 if skipped else manifest.count()), skipped

    with ThreadPoolExecutor(max_workers=max(2, parallel_jobs)) as pool:
        films_landed = pool.submit(land, "films")
        ratings_landed = pool.submit(land, "ratings")

        def clean_films() -> int:
            if isinstance(feed, DataFrame):
                return clean_films_job(spark, feed, lake)
            films_landed.result()
            rows = feed(lake)
            return clean_films_job(spark, rows, lake, [F.col(f"`{c}`") for c in rows.columns if c not in cleaning.CLEAN_FILM_COLUMNS])

        def clean_ratings() -> int | None:
            if rating_feed is None or isinstance(rating_feed, DataFrame):
                return clean_ratings_job(spark, rating_feed, lake)
            return clean_ratings_job(spark, None if ratings_landed.result()[1] else rating_feed(lake), lake)

        films_cleaned, ratings_cleaned = pool.submit(clean_films), pool.submit(clean_ratings)
        results: list[tuple[str, int, bool]] = [
            ("manifest_films", *films_landed.result()),
            ("manifest_ratings", *ratings_landed.result()),
            ("clean_films", films_cleaned.result(), False),
        ]
        rated = ratings_cleaned.result()
        results.append(("clean_ratings", rated or 0, rated is None))
        counts = _write_reports(spark, lake, pool)
    publish(spark, lake_root, refresh, with_ratings=rated is not None)
    results.extend((name, counts[name], False) for name in CURATED_PATHS)
    return spark.createDataFrame(results, REFRESH_SCHEMA)


def _write_reports(spark: SparkSession, lake: Lake, pool: ThreadPoolExecutor) -> dict[str, int]:
    """All seven curated tables from the written film table; rows per table."""
    films = spark.read.parquet(lake.raw_films)
    reports = [pool.submit(r, films, lake) for r in (roi_report, season_report, director_report, opening_report)]
    return {name: rows for report in reports for name, rows in report.result().items()}


def refresh_films(spark: SparkSession, feed: DataFrame, lake_root: str, parallel_jobs: int = 4) -> str:
    """Write and publish the clean film table and the seven curated tables; the refresh's name."""
    refresh, lake = new_refresh(lake_root)
    clean_films_job(spark, feed, lake)
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        _write_reports(spark, lake, pool)
    publish(spark, lake_root, refresh, with_ratings=False)
    return refresh


# Incremental cleaning ---------------------------------------------------------

RAW_KEY_COLUMNS = [f"raw_{c}" for c in FILM_COLUMNS]


def _commits(spark: SparkSession, table: str) -> DataFrame | None:
    if not path_exists(spark, f"{table}/_commits"):
        return None
    return spark.read.json(f"{table}/_commits")


def last_commit(spark: SparkSession, table: str):
    """``(run, high_water_mark)`` of the last committed run, or ``(0, None)``."""
    commits = _commits(spark, table)
    if commits is None:
        return 0, None
    last = commits.orderBy(F.col("run").desc()).limit(1).collect()
    if not last:
        return 0, None
    return int(last[0]["run"]), last[0]["high_water_mark"]


def incremental_clean_films(spark: SparkSession, feed: DataFrame, table: str, up_to=None) -> int:
    """Clean film rows landed since the last committed run; append them.

    Rows landed after the committed high-water mark and at or before
    ``up_to`` (default: everything) are cleaned; rows equal in the twelve
    film columns to a row kept by an earlier run (or earlier in this run)
    are dropped. Data goes to ``run=<n>`` partitions of the table, a
    sidecar ``_seen`` table keeps the raw film values already kept, and the
    run is committed by writing ``_commits/<n>.json`` last. A run stopped
    before its commit is simply redone: its partitions are overwritten.
    Returns the rows appended.
    """
    run, mark = last_commit(spark, table)
    run += 1
    rows = feed
    if mark is not None:
        rows = rows.where(F.col("landed_at") > F.lit(mark).cast("timestamp_ntz"))
    if up_to is not None:
        # Compare as zone-less text-cast values: no session time zone applies.
        bound = up_to.isoformat(sep=" ") if hasattr(up_to, "isoformat") else str(up_to)
        rows = rows.where(F.col("landed_at") <= F.lit(bound).cast("timestamp_ntz"))
    new_mark = rows.agg(F.max("landed_at")).collect()[0][0]
    if new_mark is None:
        return 0
    raw = cleaning.blanks_to_null(rows.select(*FILM_COLUMNS), FILM_COLUMNS).distinct()
    if run > 1:
        seen = spark.read.parquet(f"{table}/_seen").where(F.col("run") < run).select(*FILM_COLUMNS)
        cond = [raw[c].eqNullSafe(seen[c]) for c in FILM_COLUMNS]
        raw = raw.join(seen, cond, "left_anti")
    raw.write.mode("overwrite").parquet(f"{table}/_seen/run={run}")
    fresh = spark.read.schema(raw.schema).parquet(f"{table}/_seen/run={run}")
    cleaned = cleaning.add_release_decade(cleaning.typed_film_steps(fresh)).select(*cleaning.CLEAN_FILM_COLUMNS)
    written = write_table(cleaned, f"{table}/run={run}")
    commit = spark.createDataFrame([(new_mark.isoformat(sep=" "), written)], "high_water_mark string, rows long")
    commit.coalesce(1).write.mode("overwrite").json(f"{table}/_commits/run={run}")
    return written


def read_incremental_table(spark: SparkSession, table: str) -> DataFrame:
    """The committed rows of an incrementally loaded film table."""
    run, _ = last_commit(spark, table)
    if run == 0:
        return spark.createDataFrame([], cleaning.CLEAN_FILM_SCHEMA)
    return spark.read.parquet(table).where(F.col("run") <= run).select(*cleaning.CLEAN_FILM_COLUMNS)


# Keyed upsert -------------------------------------------------------------------


def merge_latest(current: DataFrame | None, rows: DataFrame) -> DataFrame:
    """The current-film table after merging the latest rows of new reports.

    ``rows`` has the current-film columns (for example
    ``latest_film_figures`` of a batch of landed reports).

    The stored row of a key is replaced only by a row that wins under the
    latest-figures ordering, so merging is idempotent and order-free: a
    late row never overwrites newer figures.
    """
    incoming = rows.select(*LATEST_COLUMNS)
    combined = incoming if current is None else current.select(*LATEST_COLUMNS).unionByName(incoming)
    return latest_per_key(combined, ["title_key", "release_year"], LATEST_ORDER).select(*LATEST_COLUMNS)


def _landing_micros(column: str = "landed_at"):
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{column}`)")


def _landing_time(micros: int):
    """A constant to compare ``landed_at`` itself with, so the scan can filter by it."""
    return F.lit(str(datetime(1970, 1, 1) + timedelta(microseconds=micros))).cast("timestamp_ntz")


def upsert_film_files(spark: SparkSession, feed: DataFrame, table: str, merges: int = 1) -> int:
    """Merge landed film files, in landing order, into a keyed film table.

    The table is stored as versions ``v=<n>``; each merge writes a new
    version from the previous one plus the merged files' latest rows, then
    records the merged file names in ``_merged/v=<n>``. Files already
    recorded are skipped (an anti-join, never a list on the driver), so
    replaying a file changes nothing, and a stopped run resumes from the
    first unmerged file. Pending files are merged in ``merges`` groups cut
    at landing-time quantiles (all lines of a file share one landing time,
    so a file is never split); because the merge is order-free the result
    equals merging one file at a time. Returns the last version number.
    """
    version, merged = _upsert_state(spark, table)
    pending = feed if merged is None else feed.join(merged, "source_file", "left_anti")
    probs = [i / merges for i in range(1, merges)]
    summary = pending.agg(
        F.count(F.lit(1)).alias("n"),
        F.max(_landing_micros()).alias("last"),
        *([F.percentile_approx(_landing_micros(), probs, 10000).alias("cuts")] if probs else []),
    ).first()
    if not summary["n"]:
        return version
    cuts = sorted(set((summary["cuts"] if probs else []) + [summary["last"]]))
    lower = None
    for cut in cuts:
        window = F.col("landed_at") <= _landing_time(cut)
        if lower is not None:
            window = window & (F.col("landed_at") > _landing_time(lower))
        batch = pending.where(window)
        current = spark.read.parquet(f"{table}/v={version}") if version > 0 else None
        merged_table = merge_latest(current, latest_film_figures(batch))
        version += 1
        merged_table.write.mode("overwrite").parquet(f"{table}/v={version}")
        batch.select("source_file").distinct().write.mode("overwrite").parquet(f"{table}/_merged/v={version}")
        lower = cut
    return version


def _upsert_state(spark: SparkSession, table: str):
    if not path_exists(spark, f"{table}/_merged"):
        return 0, None
    merged = spark.read.parquet(f"{table}/_merged")
    version = merged.agg(F.max("v")).collect()[0][0] or 0
    return int(version), merged.select("source_file")


def read_upsert_table(spark: SparkSession, table: str) -> DataFrame:
    """The latest version of a keyed current-film table."""
    version, _ = _upsert_state(spark, table)
    return spark.read.parquet(f"{table}/v={version}").select(*LATEST_COLUMNS)
