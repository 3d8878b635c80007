"""The edge file end to end: landed text -> clean table -> seven KPIs."""

import math

import pytest

from marquee.operators.cleaning import clean_films
from tests.helpers import edge_feed


@pytest.fixture(scope="module")
def films(spark):
    return clean_films(edge_feed(spark)).cache()


def test_clean_keeps_seven_rows(films):
    rows = films.collect()
    assert len(rows) == 7
    zetas = sorted(r.production_budget for r in rows if r.title == "Zeta")
    assert zetas == [0.0, 0.0]  # dedup runs before the zero fill
    alpha = [r for r in rows if r.title == "Alpha"][0]
    assert alpha.release_decade == "1990s" and alpha.release_year == 1999
    gamma = [r for r in rows if r.title == "Gamma"][0]
    assert gamma.rotten_tomatoes_score is None and gamma.imdb_rating == 7.0
