"""Film figures over time: versions, their periods, and the table as of a past time."""

import datetime as dt
import random

from marquee.operators import versions
from marquee.operators.versions import as_of
from marquee.plans.history import FIGURES, FIGURES_ORDER, film_figures_history
from marquee.plans.latest import latest_film_figures
from tests.conftest import assert_same_rows
from tests.helpers import T0, feed_df, feed_rows, film


def _landed(day, hours, world, reported_day, title="Alpha", **values):
    return feed_rows(
        [film(title, world=str(world), **values)],
        landed_at=T0 + dt.timedelta(days=day, hours=hours),
        reported_at=T0 + dt.timedelta(days=reported_day),
    )


def day(days, hours=0):
    return T0 + dt.timedelta(days=days, hours=hours)


def test_late_reports_and_repeats_begin_no_version(spark):
    rows = (
        _landed(1, 0, 100, 1)
        + _landed(1, 5, 100, 2)  # a repeat with a newer report time
        + _landed(2, 0, 50, 0)  # lands late and does not win
        + _landed(3, 0, 200, 3, title=" ALPHA")
        + _landed(9, 0, 100, 4)  # values that return
        + _landed(9, 1, 300, 5)
        + _landed(4, 0, 70, 1, title="Beta", director=None)
    )
    got = film_figures_history(feed_df(spark, rows)).collect()
    alpha = sorted((r.valid_from, r.valid_to, r.title, r.global_box_office) for r in got if r.title_key == "alpha" and r.valid_to)
    assert alpha == [
        (day(1), day(3), "Alpha", 100.0),
        (day(3), day(9), " ALPHA", 200.0),
        (day(9), day(9, 1), "Alpha", 100.0),
    ]
    last = {r.title_key: (r.valid_from, r.global_box_office) for r in got if r.valid_to is None}
    assert last == {"alpha": (day(9, 1), 300.0), "beta": (day(4), 70.0)}


def test_table_as_of_a_past_time_is_what_had_landed_by_then(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(600):
        landed = rng.randint(1, 40)
        title = "Hot" if rng.random() < 0.4 else f"F{rng.randint(0, 9)}"
        rows += _landed(landed, rng.randint(0, 23), rng.randint(1, 4), landed - rng.randint(0, 9), title=title)
    feed = feed_df(spark, rows)
    history = film_figures_history(feed).cache()
    for when in (T0, T0 + dt.timedelta(days=12, hours=7), T0 + dt.timedelta(days=99)):
        want = latest_film_figures(feed.where(feed.landed_at <= when)).select("title_key", *FIGURES)
        assert_same_rows(as_of(history, when).select("title_key", *FIGURES).collect(), want.collect())


def test_no_rows_have_no_versions(spark):
    assert film_figures_history(feed_df(spark, [])).count() == 0


def test_rows_hold_no_figure_twice(spark, monkeypatch):
    tables = {}
    monkeypatch.setattr(versions, "written", lambda df, name: tables.setdefault(name, df))
    film_figures_history(feed_df(spark, _landed(1, 0, 100, 1)))
    assert len(tables["arrivals"].schema["best"].dataType) == len(FIGURES_ORDER)
