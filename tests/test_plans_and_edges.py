"""Plan shape of the KPIs and edge decisions of the cleaning and refresh."""

import os
import tempfile

import pytest

from marquee.operators.cleaning import clean_films, normalize_headers
from marquee.plans import jobs
from marquee.session import has_shuffles
from marquee.sources.landing import land_files
from tests.conftest import assert_same_rows
from tests.helpers import LANDING_DDL, T0, edge_feed, feed_df, feed_rows, film


def _executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_is_the_same_with_ansi_off(spark):
    want = clean_films(edge_feed(spark)).collect()
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        got = clean_films(edge_feed(spark)).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert_same_rows(got, want)


def test_header_collision_is_an_error(spark):
    df = spark.createDataFrame([(1, 2)], "`A B` int, `a_b` int")
    with pytest.raises(ValueError):
        normalize_headers(df)
    assert normalize_headers(spark.createDataFrame([(1,)], "` Release Year ` int")).columns == ["release_year"]


def test_has_shuffles(spark):
    feed = feed_df(spark, feed_rows([film("A")]))
    assert has_shuffles(clean_films(feed))
    assert not has_shuffles(feed.select("title"))


def _source_folder(spark, with_ratings: bool, with_films: bool = True):
    root = tempfile.mkdtemp(prefix="run-")
    if with_films:
        feed_df(spark, feed_rows([film("A"), film("B", genre="Comedy")])).write.parquet(f"{root}/film_feed.parquet")
    files = [(1, "films", "a.csv", T0, "Title,Genre\nA,Drama\n")]
    if with_ratings:
        files.append((2, "ratings", "r.csv", T0, "Title,Rating\nA,5\n"))
        spark.createDataFrame([("r.csv", T0, "A", "5", "2020", "feature")],
                              "source_file string, landed_at timestamp_ntz, title string, rating string, year string, category string").write.parquet(f"{root}/rating_feed.parquet")
    spark.createDataFrame(files, LANDING_DDL).write.parquet(f"{root}/landing_files.parquet")
    return root


def test_refresh_without_ratings_source_skips_them(spark):
    root = _source_folder(spark, with_ratings=False)
    out = {r.output: (r.rows, r.skipped) for r in jobs.refresh_zones(spark, root, tempfile.mkdtemp(prefix="run-")).collect()}
    assert out["manifest_ratings"] == (0, True)
    assert out["clean_ratings"] == (0, True)
    assert out["clean_films"] == (2, False)
    assert not any(skipped for name, (_, skipped) in out.items() if "ratings" not in name)


def test_refresh_without_film_source_fails(spark):
    root = _source_folder(spark, with_ratings=True, with_films=False)
    with pytest.raises(Exception):
        jobs.refresh_zones(spark, root, tempfile.mkdtemp(prefix="run-"))


def test_landing_twice_replaces_the_snapshot(spark):
    root = tempfile.mkdtemp(prefix="run-")
    first = spark.createDataFrame([(1, "films", "a.csv", T0, "x\n"), (2, "films", "b.csv", T0, "y\n")], LANDING_DDL)
    land_files(first, "films", root)
    second = spark.createDataFrame([(3, "films", "c.csv", T0, "z\n")], LANDING_DDL)
    manifest, _ = land_files(second, "films", root)
    assert [r.file_id for r in manifest.collect()] == [3]
    folders = [f for f in os.listdir(os.path.join(root, "films", "files")) if f.startswith("file_id=")]
    assert folders == ["file_id=3"]


def test_ratings_reports_without_ratings_source(spark):
    from marquee import queries

    root = _source_folder(spark, with_ratings=False)
    assert queries.clean_ratings(spark, root).count() == 0
    assert queries.latest_ratings(spark, root).count() == 0
    rows = queries.films_with_ratings(spark, root).collect()
    assert len(rows) == 2 and all(r.ratings_count == 0 and r.rating_mean is None for r in rows)


def test_quarantine_finds_the_kept_copies_without_full_rows(spark):
    from marquee.operators.cleaning import quarantine_film_rows
    from tests.helpers import feed_df, feed_rows, film

    found = quarantine_film_rows(feed_df(spark, feed_rows([film("Alpha"), film("Alpha"), film("")])))
    assert sorted(r.reason for r in found.collect()) == ["duplicate", "missing_title"]
    assert "min(struct(title" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_quarantine_reasons_match_brute_force(spark):
    from collections import Counter

    from marquee.operators.cleaning import quarantine_film_rows

    # Made-up feed rows: exact copies, copies differing only as '' versus
    # NULL, and rows failing each later rule.
    values = [
        film("A"), film("A"), film("A", director=""), film("A", director=None),
        film(None), film(""), film("B", genre=""), film("C", year="TBD"), film("C", year="TBD"),
        film("D"),
    ]
    feed = feed_df(spark, feed_rows(values[:5], "f1.csv") + feed_rows(values[5:], "f2.csv") + feed_rows([film("A")], "f3.csv"))
    got = Counter(r.reason for r in quarantine_film_rows(feed).collect())
    # Groups after blanks become NULL: A (3 rows), A with no director (2),
    # no title (2), B no genre (1), C bad year (2), D (1), A again from f3.
    assert got == Counter({"duplicate": 5, "missing_title": 1, "missing_genre": 1, "bad_year": 1})
    assert sum(got.values()) + clean_films(feed).count() == feed.count()
