"""Streaming jobs: many small batches and restarts give the batch result."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marquee import queries
from marquee.operators.cleaning import blanks_to_null, clean_films, quarantine_film_rows
from marquee.plans.history import landing_window_counts
from marquee.plans.latest import latest_film_figures
from marquee.sources.landing import land_files
from marquee.sources.tables import FILM_COLUMNS
from marquee.streaming import feeds
from tests.conftest import assert_same_rows
from tests.helpers import LANDING_DDL, T0, feed_df, feed_rows, film


def _land(feed, folder, parts, which):
    """Writes some of ``parts`` landing slices of the feed, one Parquet file each."""
    times = sorted({r.landed_at for r in feed.select("landed_at").distinct().collect()})
    # Slices are joined on the zone-less landing time, so no session time
    # zone takes part in matching them.
    slices = feed.sparkSession.createDataFrame([(t, i % parts) for i, t in enumerate(times)], "landed_at timestamp_ntz, slice int")
    tagged = feed.join(slices, "landed_at").select(*feed.columns, "slice")
    for i in which:
        tagged.where(F.col("slice") == i).drop("slice").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def _landed_folder(spark, feed, parts):
    folder = tempfile.mkdtemp(prefix="run-")
    _land(feed, folder, parts, range(parts))
    return folder


def _run_with_restart(spark, feed, start, read):
    """What ``read`` gives after a first run and after a second one that finds more files."""
    folder = tempfile.mkdtemp(prefix="run-")
    _land(feed, folder, 3, [0])
    feeds.run_available(start(_stream_feed(spark, folder)))
    first = read().collect()
    _land(feed, folder, 3, [1, 2])
    feeds.run_available(start(_stream_feed(spark, folder)))
    return first, read().collect()


def _stream_feed(spark, folder):
    return (
        spark.readStream.schema(feeds.FILM_FEED_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def _feed(spark):
    rows = []
    for day in range(6):
        landed = T0 + dt.timedelta(days=day)
        rows += feed_rows(
            [film(f"F{day % 3}", world=str(100 + day)), film("Same"), film("Same"), film(f"G{day}", year="x" if day == 2 else "2020")],
            f"f{day}.csv",
            landed,
            landed - dt.timedelta(days=day % 2 * 10),
        )
    return feed_df(spark, rows)


def test_clean_films_stream_with_restart(spark):
    feed, work = _feed(spark), tempfile.mkdtemp(prefix="run-")
    first, last = _run_with_restart(
        spark,
        feed,
        lambda stream: feeds.clean_films_stream(stream, f"{work}/table", f"{work}/checkpoint"),
        lambda: spark.read.parquet(f"{work}/table"),
    )
    assert 0 < len(first) < len(last)
    assert_same_rows(last, clean_films(feed).collect())


def test_quarantine_stream_with_restart(spark):
    feed, work = _feed(spark), tempfile.mkdtemp(prefix="run-")
    first, last = _run_with_restart(
        spark,
        feed,
        lambda stream: feeds.quarantine_stream(stream, f"{work}/table", f"{work}/checkpoint"),
        lambda: feeds.read_quarantine(spark, f"{work}/table"),
    )
    assert 0 < len(first) < len(last)
    assert len(last) + clean_films(feed).count() == feed.count()
    # Which of several copies stays is open, and with it their files.
    want = quarantine_film_rows(feed).select(*FILM_COLUMNS, "reason").collect()
    assert_same_rows([(*r[:12], r.reason) for r in last], want)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_quarantine_stream_of_the_whole_feed(spark, request, which):
    root = request.getfixturevalue(which)
    got = queries.stream_quarantine_film_rows(spark, root).select(*FILM_COLUMNS, "reason").collect()
    want = blanks_to_null(queries.quarantine_film_rows(spark, root), FILM_COLUMNS).select(*FILM_COLUMNS, "reason")
    assert_same_rows(got, want.collect())


def test_many_copies_of_one_row_are_all_quarantined(spark):
    row = feed_rows([film("Same")])[0]
    counted = feed_df(spark, [row]).selectExpr(
        *FILM_COLUMNS, *feeds.ORIGIN, "X'01' AS fingerprint", "CAST(NULL AS boolean) AS unseen", "23L AS copies"
    )
    assert feeds._rejected(counted, step=10).count() == 23


def test_upsert_stream_equals_latest(spark):
    feed, work = _feed(spark), tempfile.mkdtemp(prefix="run-")
    first, last = _run_with_restart(
        spark,
        feed,
        lambda stream: feeds.film_upsert_stream(stream, f"{work}/t", f"{work}/cp"),
        lambda: feeds.read_upserted(spark, f"{work}/t"),
    )
    assert 0 < len(first) < len(last)
    assert_same_rows(last, latest_film_figures(feed).collect())


def test_landing_windows_stream_equals_batch(spark):
    feed = _feed(spark)
    folder = _landed_folder(spark, feed, 3)
    work = tempfile.mkdtemp(prefix="run-")
    feeds.run_available(feeds.landing_windows_stream(_stream_feed(spark, folder), f"{work}/p", f"{work}/cp"))
    assert_same_rows(feeds.read_landing_windows(spark, f"{work}/p").collect(), landing_window_counts(feed).collect())


def test_land_files_stream_records_each_file_once(spark):
    files = [(i, "films" if i % 2 else "ratings", f"f{i}.csv", T0, f"Title\nrow {i}\n") for i in range(1, 7)]
    folder = tempfile.mkdtemp(prefix="run-")
    for i in range(3):
        spark.createDataFrame(files[2 * i : 2 * i + 2], LANDING_DDL).coalesce(1).write.parquet(os.path.join(folder, f"p{i}"))
    work = tempfile.mkdtemp(prefix="run-")

    def stream():
        reader = spark.readStream.schema(feeds.LANDING_FILES_SCHEMA).option("maxFilesPerTrigger", 1)
        return reader.option("recursiveFileLookup", "true").parquet(folder)

    feeds.run_available(feeds.land_files_stream(stream(), f"{work}/landing", f"{work}/cp", trigger={"once": True}))
    feeds.run_available(feeds.land_files_stream(stream(), f"{work}/landing", f"{work}/cp"))
    got = feeds.read_stream_manifests(spark, f"{work}/landing")
    assert sorted(r.file_id for r in got.collect()) == list(range(1, 7))
    batch_root = tempfile.mkdtemp(prefix="run-")
    all_files = spark.createDataFrame(files, LANDING_DDL)
    want = land_files(all_files, "films", batch_root)[0].unionByName(land_files(all_files, "ratings", batch_root)[0])
    cols = ["file_id", "fuente", "archivo", "filas_aprox", "formato", "descripcion"]
    assert_same_rows(got.select(*cols).collect(), want.select(*cols).collect())


def test_daily_revenue_stream_closes_days(spark):
    feed = _feed(spark)
    folder = _landed_folder(spark, feed, 3)
    work = tempfile.mkdtemp(prefix="run-")
    feeds.run_available(feeds.daily_revenue_stream(_stream_feed(spark, folder), f"{work}/t", f"{work}/cp", "1 day"))
    out = spark.read.parquet(f"{work}/t")
    assert set(out.columns) == {"report_date", "genre", "reports", "revenue_reported"}
    assert out.count() >= 1


def test_daily_revenue_days_do_not_depend_on_session_zone(spark):
    feed = _feed(spark)
    results = []
    for zone in ("UTC", "America/Montevideo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            folder = _landed_folder(spark, feed, 2)
            work = tempfile.mkdtemp(prefix="run-")
            feeds.run_available(feeds.daily_revenue_stream(_stream_feed(spark, folder), f"{work}/t", f"{work}/cp", "1 day"))
            results.append(sorted(tuple(r) for r in spark.read.parquet(f"{work}/t").collect()))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1]
    days = {r[0] for r in results[0]}
    assert min(days) >= (T0 - dt.timedelta(days=10)).date()
