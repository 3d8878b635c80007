"""Reports without one exact answer, checked by their laws and bounds."""

import csv
import io
import random

import duckdb
import pytest

from marquee import queries
from marquee.operators.cleaning import clean_films
from marquee.plans.classifier import sustained_run_predictions
from marquee.plans.identity import film_identity
from marquee.sources.tables import FILM_COLUMNS
from tests.helpers import feed_df, feed_rows, film


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quarantine_plus_clean_is_the_feed(spark, request, which):
    root = request.getfixturevalue(which)
    feed_rows_n = spark.read.parquet(f"{root}/film_feed.parquet").count()
    q = queries.quarantine_film_rows(spark, root)
    assert q.count() + queries.clean_films(spark, root).count() == feed_rows_n
    assert {r.reason for r in q.select("reason").distinct().collect()} <= {"duplicate", "missing_title", "missing_genre", "bad_year"}
    ratings_n = spark.read.parquet(f"{root}/rating_feed.parquet").count()
    assert queries.quarantine_rating_rows(spark, root).count() + queries.clean_ratings(spark, root).count() == ratings_n


def _positions_ok(values, value, target, n, tol):
    """Whether some position of ``value`` in sorted ``values`` is near ``target``."""
    lo = sum(1 for v in values if v < value) + 1
    hi = sum(1 for v in values if v <= value)
    return lo <= hi and (lo - tol <= target <= hi + tol)


def test_revenue_deciles_within_bounds(spark, sf001):
    films = queries.clean_films(spark, sf001).select("genre", "global_box_office").collect()
    by_genre = {}
    for r in films:
        by_genre.setdefault(r.genre, []).append(r.global_box_office)
    out = queries.revenue_deciles_by_genre(spark, sf001).collect()
    assert len(out) == 9 * len(by_genre)
    last = {}
    for r in sorted(out, key=lambda r: (r.genre, r.quantile)):
        values = sorted(by_genre[r.genre])
        n = len(values)
        # Positions start at 1, so small groups get at least one rank of slack.
        assert _positions_ok(values, r.value, r.quantile * n, n, max(0.01 * n, 1.0))
        assert r.value >= last.get(r.genre, float("-inf"))
        last[r.genre] = r.value


def test_distinct_films_approx_within_bounds(spark, sf001):
    exact = {r.genre: r for r in queries.distinct_films_per_genre(spark, sf001).collect()}
    for r in queries.distinct_films_per_genre_approx(spark, sf001).collect():
        e = exact[r.genre]
        assert r.rows == e.rows
        tol = 0.05 if e.films >= 1000 else 0.10
        assert abs(r.films_approx - e.films) <= tol * e.films


def test_read_landed_films_matches_python_csv(spark, sf001):
    rows = duckdb.sql(f"SELECT file_id, source, content FROM '{sf001}/landing_files.parquet'").fetchall()
    want = []
    for file_id, source, content in rows:
        if source != "films":
            continue
        text = content[1:] if content.startswith("﻿") else content
        records = [r for r in csv.reader(io.StringIO(text, newline="")) if r and r != [""]]
        names = [n.strip().lower().replace(" ", "_") for n in records[0]] if records else []
        if len(set(names)) < len(names):
            continue
        for rec in records[1:]:
            vals = [rec[names.index(c)] if c in names and names.index(c) < len(rec) else None for c in FILM_COLUMNS]
            want.append((file_id, *[None if v == "" else v for v in vals]))
    got = [tuple(r) for r in queries.read_landed_films(spark, sf001).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    cleaned = queries.clean_landed_films(spark, sf001)
    assert cleaned.columns == clean_films(spark.read.parquet(f"{sf001}/film_feed.parquet")).columns
    assert cleaned.count() > 0


def test_classifier_learns_a_planted_signal(spark):
    # Made-up films whose opening class follows their genre.
    rng = random.Random(1)
    rows = []
    for i in range(900):
        genre, opening = rng.choice([("Action", "30"), ("Drama", "10"), ("Horror", "2")])
        rows.append(film(f"Film {i}", genre=genre, us="100", opening=opening, budget=str(rng.randint(1, 9) * 1000000)))
    latest = queries.latest.latest_film_figures(feed_df(spark, feed_rows(rows)))
    out = sustained_run_predictions(latest)
    first = out.first()
    assert first.held_out_accuracy >= 0.9 > first.baseline_accuracy
    assert out.count() == 900
    assert set(out.columns) >= {"split", "actual_class", "predicted_class", "keep_in_theatres"}


def test_film_identity_links_variants(spark):
    # Made-up reports: spelling variants, a wrong year, a missing director.
    rows = [
        film("The Bridge", director="Ann", year="2020"),
        film("the bridge ", director=None, year="2020"),
        film("The Bridgé", director="Ann", year="2020"),
        film("The Bridge", director="Ann", year="2021"),
        film("Other", director="Bob", year="2020"),
        film("Other", director="Cy", year="1990"),
    ]
    out = film_identity(feed_df(spark, feed_rows(rows)))
    films = {}
    for r in out.collect():
        films.setdefault(r.film_id, set()).add((r.title_key, r.release_year, r.director))
    groups = sorted(sorted(map(str, g)) for g in films.values())
    assert len(groups) == 3
    bridge = [g for g in films.values() if ("the bridge", 2021, "Ann") in g][0]
    assert ("the bridge", 2020, None) in bridge and ("the bridgé", 2020, "Ann") in bridge


def _python_on_every_row(node):
    """Whether a Python step of a logical plan has no aggregate below it."""
    children = [node.children().apply(i) for i in range(node.children().size())]
    if "EvalPython" in node.nodeName() and not _has_aggregate(node):
        return True
    return any(_python_on_every_row(c) for c in children)


def _has_aggregate(node):
    children = [node.children().apply(i) for i in range(node.children().size())]
    return node.nodeName() in ("Aggregate", "Distinct") or any(_has_aggregate(c) for c in children)


@pytest.mark.parametrize(
    "report",
    [
        queries.latest_film_figures,
        queries.latest_ratings,
        queries.films_with_ratings,
        queries.rating_coverage_by_genre,
        queries.unmatched_ratings,
        queries.out_of_order_reports,
        queries.film_identity_resolution,
    ],
)
def test_title_keys_are_computed_on_distinct_spellings(spark, sf0001, report):
    assert not _python_on_every_row(report(spark, sf0001)._jdf.queryExecution().optimizedPlan())
