"""Jobs that write: landing, full refresh, incremental loads, upserts."""

import datetime as dt
import glob
import io
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marquee import queries
from marquee.operators.cleaning import clean_films
from marquee.plans import jobs
from marquee.plans.lake import current_lake, published_refreshes, restore
from marquee.plans.latest import latest_film_figures
from marquee.sources.csv_files import scan_landed
from marquee.sources.landing import READING_SCHEMA, copy_stream, csv_files, land_files, read_manifest
from tests.conftest import assert_same_rows
from tests.helpers import LANDING_DDL, T0, feed_df, feed_rows, film


def fresh_dir():
    return tempfile.mkdtemp(prefix="run-")


def test_land_files_exact_copies_and_manifest(spark):
    files = [
        (1, "films", "a.csv", T0, "Title\r\nx\r\n"),
        (2, "films", "b.csv", T0, "Title\nno final break"),
        (3, "films", "c.csv", T0, "Title\n\n\"q\nq\"\n"),
        (4, "ratings", "r.csv", T0, "Title,Rating\nA,5\n"),
    ]
    df = spark.createDataFrame(files, LANDING_DDL)
    root = fresh_dir()
    manifest, skipped = land_files(df, "films", root)
    assert not skipped
    rows = {r.file_id: r for r in manifest.collect()}
    assert {r.filas_aprox for r in rows.values()} == {1, 1, 3}
    assert rows[1].fuente == "kaggle_movies" and rows[1].archivo == "a.csv" and rows[1].formato == "csv"
    for file_id, _, _, _, content in files[:3]:
        (copy,) = glob.glob(os.path.join(rows[file_id].landing_path, "*.txt"))
        with open(copy, encoding="utf-8", newline="") as fh:
            assert fh.read() == content
    manifest_files = glob.glob(os.path.join(root, "films", "manifest", "*.json"))
    assert manifest_files


def test_land_ratings_skips_without_files(spark):
    df = spark.createDataFrame([(1, "films", "a.csv", T0, "Title\nx\n")], LANDING_DDL)
    root = fresh_dir()
    manifest, skipped = land_files(df, "ratings", root)
    assert skipped and manifest.count() == 0
    assert not os.path.exists(os.path.join(root, "ratings"))


def _small_feed(spark):
    later = T0 + dt.timedelta(days=3)
    rows = feed_rows([film("A", world="300"), film("A", world="300"), film("B", budget="N/A")], "f1.csv", T0, T0)
    rows += feed_rows([film("A", world="500"), film("C", year="TBD"), film(" a ", world="900")], "f2.csv", later, later)
    rows += feed_rows([film("A", world="100")], "f3.csv", later + dt.timedelta(days=1), T0 - dt.timedelta(days=5))
    return feed_df(spark, rows)


def test_incremental_runs_equal_full_clean(spark):
    feed = _small_feed(spark)
    table = os.path.join(fresh_dir(), "films")
    for cut in [T0, T0 + dt.timedelta(days=3), None]:
        jobs.incremental_clean_films(spark, feed, table, up_to=cut)
    # A rerun with nothing new appends nothing.
    assert jobs.incremental_clean_films(spark, feed, table) == 0
    assert_same_rows(jobs.read_incremental_table(spark, table).collect(), clean_films(feed).collect())


def test_incremental_run_stopped_before_commit_is_redone(spark):
    feed = _small_feed(spark)
    table = os.path.join(fresh_dir(), "films")
    jobs.incremental_clean_films(spark, feed, table, up_to=T0)
    # Simulate a run that wrote data but stopped before committing.
    jobs.write_table(clean_films(feed), f"{table}/run=2")
    jobs.incremental_clean_films(spark, feed, table)
    assert_same_rows(jobs.read_incremental_table(spark, table).collect(), clean_films(feed).collect())


def test_upsert_equals_latest_and_replay_is_harmless(spark):
    feed = _small_feed(spark)
    table = os.path.join(fresh_dir(), "current")
    jobs.upsert_film_files(spark, feed, table, merges=3)
    want = latest_film_figures(feed).collect()
    assert_same_rows(jobs.read_upsert_table(spark, table).collect(), want)
    before = jobs._upsert_state(spark, table)[0]
    assert jobs.upsert_film_files(spark, feed, table, merges=3) == before
    late = feed.where(F.col("source_file") == "f3.csv")
    got = {r.title_key: r.global_box_office for r in jobs.read_upsert_table(spark, table).collect()}
    assert got["a"] == 900.0  # the late f3 report never overwrites newer figures
    assert late.count() == 1


def test_refresh_zones_counts_match_queries(spark, sf0001):
    lake = fresh_dir()
    result = {r.output: (r.rows, r.skipped) for r in jobs.refresh_zones(spark, sf0001, lake).collect()}
    expected = {
        "clean_films": queries.clean_films(spark, sf0001).count(),
        "clean_ratings": queries.clean_ratings(spark, sf0001).count(),
        "film_revenue": queries.film_revenue(spark, sf0001).count(),
        "genre_roi": queries.genre_roi(spark, sf0001).count(),
        "season_sales": queries.season_sales(spark, sf0001).count(),
        "top_films": queries.top_films(spark, sf0001).count(),
        "director_ranking": queries.director_ranking(spark, sf0001).count(),
        "film_opening": queries.film_opening(spark, sf0001).count(),
        "genre_opening": queries.genre_opening(spark, sf0001).count(),
        "manifest_films": queries.land_films(spark, sf0001).count(),
        "manifest_ratings": queries.land_ratings(spark, sf0001).count(),
    }
    assert {k: v[0] for k, v in result.items()} == expected
    assert not any(s for s, in [(v[1],) for v in result.values()])
    # KPI tables are read back from the raw zone, sorted as written.
    top = spark.read.parquet(current_lake(spark, lake).curated("top_films"))
    assert top.count() == 100
    # A second run replaces every output.
    again = {r.output: r.rows for r in jobs.refresh_zones(spark, sf0001, lake).collect()}
    assert again == {k: v[0] for k, v in result.items()}
    assert spark.read.parquet(current_lake(spark, lake).raw_films).count() == expected["clean_films"]


def test_refresh_rejects_lake_inside_source(spark, sf0001):
    with pytest.raises(ValueError):
        jobs.refresh_zones(spark, sf0001, os.path.join(sf0001, "lake"))


def test_incremental_cut_does_not_depend_on_session_zone(spark):
    feed = _small_feed(spark)
    table = os.path.join(fresh_dir(), "films")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert jobs.incremental_clean_films(spark, feed, table, up_to=T0) == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    jobs.incremental_clean_films(spark, feed, table)
    assert_same_rows(jobs.read_incremental_table(spark, table).collect(), clean_films(feed).collect())


def test_refresh_from_a_folder_of_csv_files(spark):
    # Made-up files: one lacks optional columns, one has an extra column and a quoted comma.
    source, lake = fresh_dir(), fresh_dir()
    files = {
        "a.csv": "Title,Genre,Release Year,Global Box Office,Production Budget\nOne,Drama,2001,300,100\nTwo,Drama,x,5,1\n",
        "b.csv": 'title,genre,director,release_year,global_box_office,distributor\r\n"Three, Four",Comedy,Ann,2010,50,Z\r\n',
    }
    for name, text in files.items():
        with open(os.path.join(source, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    result = {r.output: (r.rows, r.skipped) for r in jobs.refresh_from_csv(spark, source, lake).collect()}
    assert result["manifest_films"] == (2, False) and result["clean_films"] == (2, False)
    assert result["clean_ratings"] == (0, True)
    assert set(jobs.CURATED_PATHS) <= set(result)
    films = {r.title: r for r in spark.read.parquet(current_lake(spark, lake).raw_films).collect()}
    assert films["One"].global_box_office == 300.0 and films["One"].director is None
    assert films["Three, Four"].director == "Ann" and films["Three, Four"].imdb_rating is None
    (roi,) = jobs.read_curated(spark, current_lake(spark, lake), "genre_roi").collect()
    assert (roi.genre, roi.peliculas) == ("Drama", 1)


def test_csv_files_without_a_needed_column_fail(spark):
    source, lake = fresh_dir(), fresh_dir()
    with open(os.path.join(source, "bad.csv"), "w", encoding="utf-8") as f:
        f.write("Title,Title,Genre,Release Year\nOne,One,Drama,2001\n")
    with pytest.raises(ValueError, match="bad.csv"):
        jobs.refresh_from_csv(spark, source, lake)
    assert not os.listdir(lake)


def _write_files(folder, files):
    for name, content in files.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(content)


def test_refresh_keeps_further_columns_and_a_files_own_roi(spark):
    # Made-up exports: one with its own figures for the return, one with an odd column name.
    source, lake = fresh_dir(), fresh_dir()
    header = b"Title,Genre,Director,Release Year,Global Box Office,Production Budget"
    _write_files(source, {
        "a.csv": header + b", ROI \nOne,Drama,Ann,2001,300,100,0.5\nTwo,Drama,Ann,2002,300,100,n/a\nOne,Drama,Ann,2001,300,100,1.5\n",
        "b.csv": header + b",U.S. Distributor\nThree,Drama,Ann,2003,50,100,Z\n",
        "empty.csv": b"",
    })
    result = {r.output: r.rows for r in jobs.refresh_from_csv(spark, source, lake).collect()}
    assert (result["manifest_films"], result["clean_films"]) == (3, 4)
    films = spark.read.parquet(current_lake(spark, lake).raw_films)
    got = {(r["title"], r["roi"], r["u.s._distributor"]) for r in films.collect()}
    assert got == {("One", 0.5, None), ("One", 1.5, None), ("Two", None, None), ("Three", None, "Z")}
    (ann,) = jobs.read_curated(spark, current_lake(spark, lake), "director_ranking").collect()
    assert (ann.peliculas, ann.roi_promedio) == (4, 1.0)


def test_large_csv_file_is_read_by_several_tasks(spark):
    source, lake = fresh_dir(), fresh_dir()
    lines = [f"Film {i},Drama,{1950 + i % 70},{i},{'x' * 50}" for i in range(40_000)]
    _write_files(source, {"large.csv": ("Title,Genre,Release Year,Global Box Office,Notes\r\n" + "\r\n".join(lines)).encode()})
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500000")
    try:
        assert {r.output: r.rows for r in jobs.refresh_from_csv(spark, source, lake).collect()}["clean_films"] == len(lines)
        scan = scan_landed(spark, current_lake(spark, lake).landing, "films")
        assert scan.select(F.spark_partition_id()).distinct().count() >= 5
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert scan.where("title = 'Film 39999' and notes = repeat('x', 50)").count() == 1


def test_copies_are_equal_byte_for_byte(spark):
    # Made-up contents: no text at all, invalid UTF-8, line breaks cut by a chunk's end.
    source, lake = fresh_dir(), fresh_dir()
    files = {"a.csv": b"", "b c+%20.csv": bytes(range(256)) * 3, "c.csv": b'T,G\n"x\ny",1\n', "d.csv": b"T,G\r\na,b\r\n", "e.csv": b"\n\nT"}
    _write_files(source, files)
    land_files(csv_files(spark, source, "films"), "films", lake)
    entries = {r.archivo: r for r in read_manifest(spark, f"{lake}/films/manifest", READING_SCHEMA).collect()}
    assert set(entries) == set(files)
    for name, content in files.items():
        with open(f"{entries[name].landing_path}/part-0.txt", "rb") as f:
            assert f.read() == content
        lines = content.count(b"\n") + (content[-1:] not in (b"", b"\n"))
        assert entries[name].filas_aprox == max(0, lines - 1)
    assert [entries[f"{n}.csv"].encabezado for n in "acde"] == [None, "T,G", "T,G", "T"]
    assert [entries[f"{n}.csv"].multilinea for n in "acde"] == [False, True, False, False]


@pytest.mark.parametrize("size", [1, 3, 7, 100])
def test_facts_do_not_depend_on_chunks(size):
    cases = {
        b'a,"b\nc"\n1\n': True,
        b'a,"b ""q"", c"\n"x",2\n': False,
        b"a\rb\n": True,
        b"a\r\nb\r\n": False,
        b'5" x,7\n"a",""\n': False,
        b'x\n"open': False,
    }
    for text, spans in cases.items():
        out = io.BytesIO()
        facts = copy_stream([text[i : i + size] for i in range(0, len(text), size)], out)
        assert out.getvalue() == text
        assert facts.lines == text.count(b"\n") + (text[-1:] != b"\n")
        assert facts.spans_lines == spans


def test_failed_refresh_leaves_the_published_tables(spark, monkeypatch):
    lake = fresh_dir()
    feed = _small_feed(spark)
    first = jobs.refresh_films(spark, feed.where("source_file = 'f1.csv'"), lake)
    before = jobs.read_curated(spark, current_lake(spark, lake), "film_revenue").collect()

    def fails(*_):
        raise OSError("made up: the storage went away")

    monkeypatch.setattr(jobs, "season_report", fails)
    with pytest.raises(OSError):
        jobs.refresh_films(spark, feed, lake)
    monkeypatch.undo()
    assert jobs.read_curated(spark, current_lake(spark, lake), "film_revenue").collect() == before
    second = jobs.refresh_films(spark, feed, lake)
    assert len(jobs.read_curated(spark, current_lake(spark, lake), "film_revenue").collect()) > len(before)
    for _ in range(2):  # the second time changes nothing
        restore(spark, lake, first)
        assert jobs.read_curated(spark, current_lake(spark, lake), "film_revenue").collect() == before
    restore(spark, lake, second)
    assert [r.refresh for r in published_refreshes(spark, lake).orderBy("n").collect()] == [first, second, first, second]
    with pytest.raises(ValueError):
        restore(spark, lake, "unknown")


def test_refresh_without_ratings_keeps_the_former_ones(spark):
    lake = fresh_dir()
    files = [(1, "films", "a.csv", T0, "Title,Genre,Release Year\nA,B,2000\n"), (2, "ratings", "r.csv", T0, "Title,Rating\nA,5\n")]
    landing = spark.createDataFrame(files, LANDING_DDL)
    jobs.refresh_from_files(spark, landing, lake)
    jobs.refresh_from_files(spark, landing.where("file_id = 1"), lake)
    assert spark.read.parquet(current_lake(spark, lake).raw_ratings).count() == 1
    with pytest.raises(FileNotFoundError):
        jobs.refresh_from_files(spark, landing.where("file_id = 2"), lake)
    assert published_refreshes(spark, lake).count() == 2 and len(os.listdir(f"{lake}/refreshes")) == 2


def test_upsert_cuts_reach_the_scan(spark, sf0001):
    feed = spark.read.parquet(os.path.join(sf0001, "film_feed.parquet"))
    plan = feed.where(F.col("landed_at") <= jobs._landing_time(1_720_000_000_000_001))._jdf.queryExecution().toString()
    assert "LessThanOrEqual(landed_at,2024-07-03T09:46:40.000001)" in plan
