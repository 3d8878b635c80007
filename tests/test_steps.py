"""Each pipeline step run alone, against values worked out in plain Python."""

import statistics
from collections import Counter, defaultdict

import pytest

from marquee import queries, steps
from tests.conftest import same_value
from tests.helpers import LANDING_DDL, T0


@pytest.fixture(scope="module")
def films(spark, sf0001):
    return queries.clean_films(spark, sf0001).collect()


def _by(rows, *keys):
    groups = defaultdict(list)
    for r in rows:
        groups[tuple(r[k] for k in keys)].append(r)
    return groups


def test_csv_scan_equals_landed_file_parser(spark, sf001):
    scanned = Counter(tuple(r)[:12] for r in steps.csv_scan(spark, sf001).collect())
    parsed = Counter(tuple(r)[1:] for r in queries.read_landed_films(spark, sf001).collect())
    assert scanned == parsed


def test_csv_scan_takes_first_record_as_header_and_rejects_repeated_names(spark, tmp_path):
    from marquee.sources.csv_files import landed_csv_scan

    texts = ["\n\nTitle,Genre\nAlpha,Drama\n", "Title,Title,Genre\nBeta,Gamma,Drama\n"]
    files = spark.createDataFrame([(i, "films", f"{i}.csv", T0, t) for i, t in enumerate(texts)], LANDING_DDL)
    rows = landed_csv_scan(files, f"file://{tmp_path}", ["title", "genre"]).collect()
    assert [(r.title, r.genre) for r in rows] == [("Alpha", "Drama")]


def test_row_audit_counts_match(spark, sf0001, films):
    (row,) = steps.row_audit(spark, sf0001).collect()
    assert row.rows_read == spark.read.parquet(f"{sf0001}/film_feed.parquet").count()
    assert row.rows_written == len(films)


def test_group_totals_counts_and_median(spark, sf0001, films):
    genres = _by(films, "genre")
    totals = {r.genre: r for r in steps.group_totals(spark, sf0001).collect()}
    medians = {r.genre: r.median for r in steps.group_median(spark, sf0001).collect()}
    assert totals.keys() == medians.keys() == {g for (g,) in genres}
    for (genre,), rows in genres.items():
        revenue = [r.global_box_office for r in rows]
        assert totals[genre].peliculas == len(rows)
        assert same_value(totals[genre].revenue_total, sum(revenue))
        assert same_value(totals[genre].revenue_promedio, statistics.mean(revenue))
        assert medians[genre] == statistics.median(revenue)
    counts = {(r.genre, r.release_decade): r.peliculas for r in steps.group_counts(spark, sf0001).collect()}
    assert counts == {k: len(v) for k, v in _by(films, "genre", "release_decade").items()}


def test_optional_measures_keep_every_director(spark, sf0001, films):
    directed = _by([r for r in films if r.director is not None and r.global_box_office > 0], "director")
    got = {r.director: r for r in steps.optional_measures(spark, sf0001).collect()}
    assert {d: r.peliculas for d, r in got.items()} == {d: len(v) for (d,), v in directed.items()}
    for (director,), rows in directed.items():
        rois = [(r.global_box_office - r.production_budget) / r.production_budget for r in rows if r.production_budget > 0]
        assert same_value(got[director].roi_promedio, statistics.mean(rois) if rois else None)


def test_sorted_steps_are_in_order(spark, sf0001):
    revenue = [r.global_box_office for r in steps.sort_desc(spark, sf0001).collect()]
    assert revenue == sorted(revenue, reverse=True)
    keys = [(r.genre, r.tipo_arranque) for r in steps.sort_keys(spark, sf0001).collect()]
    assert keys == sorted(keys)


def test_top_k_equals_the_best_genres(spark, sf0001):
    genres = sorted(queries.genre_roi(spark, sf0001).collect(), key=lambda r: (-r.roi_promedio, r.genre))
    top = steps.top_k(spark, sf0001).collect()
    assert [(r.genre, r.roi_mediana) for r in top] == [(r.genre, r.roi_mediana) for r in genres[:5]]


def test_empty_landed_file_has_an_empty_copy(spark, tmp_path):
    from marquee.sources.landing import land_files

    files = spark.createDataFrame([(1, "films", "a.csv", T0, ""), (2, "films", "b.csv", T0, "Title\nx\n")], LANDING_DDL)
    land_files(files, "films", str(tmp_path))
    copies = {p.parent.name: p.read_text() for p in (tmp_path / "films/files").glob("file_id=*/part-*")}
    assert copies == {"file_id=1": "", "file_id=2": "Title\nx\n"}
