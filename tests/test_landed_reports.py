"""Reports over landed files' further columns, refresh history, forecasts and rated films, on made-up rows."""

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marquee import queries
from marquee.operators.cleaning import clean_films, clean_ratings
from marquee.plans import forecast, identity, jobs
from marquee.plans.latest import latest_film_figures
from marquee.sources.landed_csv import read_landed_rows
from tests.helpers import EDGE_CSV, LANDING_DDL, RATING_DDL, T0, feed_df, feed_rows, film

DISTRIBUTED = """Title,Genre,Release Year,US Box Office,Opening Day Sales, Distributor ,Country
Alpha,Drama,2020,100,40,Zed,
Alpha,Drama,2020,100,40,Zed,
Alpha,Drama,2020,100,40,"Yes, Ltd",UY,beyond the header
Beta,Drama,2020,100,5,Zed,UY
Gamma,Drama,2020,100,20,"",
"""


def _landing(spark, *texts, source="films"):
    return spark.createDataFrame([(i, source, f"f{i}.csv", T0, t) for i, t in enumerate(texts)], LANDING_DDL)


def test_refresh_from_file_texts(spark):
    collides = "Title,title,Genre\nX,Y,Drama\n"
    lake = tempfile.mkdtemp(prefix="run-")
    landing = _landing(spark, EDGE_CSV, collides, DISTRIBUTED)
    for _ in range(2):  # a repeated run replaces what the first one wrote
        got = {r.output: (r.rows, r.skipped) for r in jobs.refresh_from_files(spark, landing, lake).collect()}
        assert got["manifest_films"] == (3, False)
        assert got["manifest_ratings"] == got["clean_ratings"] == (0, True)
        assert got["clean_films"] == (clean_films(read_landed_rows(landing)).count(), False)
    with_empty_ratings = landing.union(_landing(spark, "Title,Rating\n", source="ratings"))
    got = {r.output: (r.rows, r.skipped) for r in jobs.refresh_from_files(spark, with_empty_ratings, lake).collect()}
    assert got["clean_ratings"] == (0, False)


def test_refresh_history_records_each_run_once_and_finds_shrunk_outputs(spark):
    landing, folder = _landing(spark, EDGE_CSV), tempfile.mkdtemp(prefix="run-")
    many, few = (feed_df(spark, feed_rows([film(f"F{i}") for i in range(n)])) for n in (3, 2))
    for year, feed in ((2024, many), (2025, few), (2025, few)):
        jobs.refresh_recorded(spark, landing, feed, None, f"{folder}/lake", f"{folder}/runs", year)
    runs = jobs.read_refresh_history(spark, f"{folder}/runs").where("output = 'clean_films'").orderBy("run_year")
    assert [tuple(r) for r in runs.collect()] == [(2024, "clean_films", 3, None, False), (2025, "clean_films", 2, 3, True)]


def test_forecast_learns_how_long_films_sell(spark):
    def sold(i, year):  # the less of the week is sold on the first day, the longer a film sells
        week, share = 1000 * (i + 1), (i % 7 + 1) / 10
        return film(f"F{i}", year=str(year), us=str(week * 0.9 / share), week=str(week), opening=str(week * share), budget=str(i % 3))

    rows = [sold(i, 2015 if i % 2 else 2024) for i in range(80)] + [film("Unsold", year="2024", week="0")]
    latest = latest_film_figures(feed_df(spark, feed_rows(rows)))
    out = forecast.us_gross_forecast(latest)
    assert out.count() == 40
    error, of_median = forecast.forecast_errors(out, latest.where("release_year < 2024"))
    assert error < 0.1 < of_median / 2
    alone = forecast.us_gross_forecast(latest.where("release_year = 2024")).collect()
    assert all(math.isclose(r.us_forecast, r.first_week_us_sales) for r in alone)


def test_ratings_find_films_by_title_variants_and_wrong_years(spark):
    feed = feed_df(spark, feed_rows([film("Amélie"), film("Up", director="A"), film("Up", director="B", year="1999"), film("Solo", year="2018")]))
    rows = [("AMÉLIE ", "8", "2020"), ("Amelie", "6", "2020"), ("Solo", "5", "2017"), ("Up", "7", "2001"), ("Other", "1", "2020"), ("Solo", "x", None)]
    ratings = clean_ratings(spark.createDataFrame([("r.csv", T0, *r, None) for r in rows], RATING_DDL))
    films = identity.film_identity(feed)
    ids = {r.title: r.film_id for r in films.where(F.col("title") != "Up").collect()}
    got = {(r.title, r.year): (r.film_id, r.matched_by, r.rating_mean) for r in identity.ratings_by_film(films, ratings).collect()}
    assert got == {
        ("AMÉLIE ", 2020): (ids["Amélie"], "title_and_year", 8.0),
        ("Amelie", 2020): (ids["Amélie"], "loose_title_and_year", 6.0),
        ("Solo", 2017): (ids["Solo"], "title_alone", 5.0),
        ("Solo", None): (ids["Solo"], "title_alone", None),
        ("Up", 2001): (None, None, 7.0),
        ("Other", 2020): (None, None, 1.0),
    }
