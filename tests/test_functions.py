"""Column expressions: number, year and date reading, labels, title keys."""

import math

import pytest

from marquee.functions import (
    decade_label,
    is_number_text,
    money_amount,
    opening_class,
    rating_value,
    release_month,
    season_label,
    title_key,
    year_value,
)


def one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


NUMBER_CASES = [
    ("12", 12.0), (" 12 ", 12.0), ("-3.5", -3.5), ("+4", 4.0), (".5", 0.5), ("5.", 5.0), ("1e3", 1000.0),
    ("2015.0", 2015.0), ("NaN", "nan"), ("nan", "nan"), ("$5", None), ("N/A", None), ("6,8", None),
    ("87%", None), ("Infinity", None), ("1d", None), ("0x10", None), ("", None), (None, None), (" ", None),
]


def test_rating_value(spark):
    df = one_column(spark, [v for v, _ in NUMBER_CASES])
    got = [r[0] for r in df.select(rating_value("v")).collect()]
    for (text, want), value in zip(NUMBER_CASES, got):
        if want == "nan":
            assert value is not None and math.isnan(value), text
        else:
            assert value == want, text


def test_money_amount_fills_zero(spark):
    df = one_column(spark, [v for v, _ in NUMBER_CASES])
    got = [r[0] for r in df.select(money_amount("v")).collect()]
    for (text, want), value in zip(NUMBER_CASES, got):
        expected = 0.0 if want in (None, "nan") else want
        assert value == expected, text


def test_is_number_text(spark):
    df = one_column(spark, ["NaN", "12", "$5", None])
    assert [r[0] for r in df.select(is_number_text("v")).collect()] == [True, True, False, None]


def test_year_value_truncates(spark):
    cases = [("1999", 1999), ("1999.7", 1999), ("-1999.7", -1999), (" 2015", 2015), ("2015.0", 2015),
             ("1e3", 1000), ("unknown", None), ("NaN", None), ("3e10", None), ("TBD", None)]
    df = one_column(spark, [c for c, _ in cases])
    assert [r[0] for r in df.select(year_value("v")).collect()] == [w for _, w in cases]


def test_release_month(spark):
    cases = [("2015-07-04", 7), ("2015-7-4", 7), ("2015", 1), ("2015-11", 11), (" 2015-02-28 ", 2),
             ("2015-03-04T10:00:00", 3), ("2015-03-04 10:00", 3), ("2021-02-30", None), ("27/06/2025", None),
             ("TBD", None), ("2015-13-01", None), ("2015-03-04x", None), (None, None), ("20150", None)]
    df = one_column(spark, [c for c, _ in cases])
    assert [r[0] for r in df.select(release_month("v")).collect()] == [w for _, w in cases]


def test_season_and_decade_labels(spark):
    df = spark.createDataFrame([(m,) for m in [12, 1, 2, 3, 5, 6, 8, 9, 11, None]], "m int")
    got = [r[0] for r in df.select(season_label("m")).collect()]
    assert got == ["verano_uy"] * 3 + ["otono"] * 2 + ["invierno"] * 2 + ["primavera"] * 2 + ["sin_fecha"]
    years = spark.createDataFrame([(1999,), (2000,), (5,), (-5,)], "y int")
    assert [r[0] for r in years.select(decade_label("y")).collect()] == ["1990s", "2000s", "0s", "0s"]


@pytest.mark.parametrize("ratio,label", [(0.15, "explota_y_cae"), (1.49, "explota_y_cae"), (0.08, "arranque_normal"),
                                         (0.149999, "arranque_normal"), (0.0799, "traccion_sostenida")])
def test_opening_class_bounds_inclusive(spark, ratio, label):
    df = spark.createDataFrame([(ratio,)], "r double")
    assert df.select(opening_class("r")).first()[0] == label


def test_title_key_groups_spellings(spark):
    decomposed = "Mun\u0303oz"  # made-up title in decomposed (NFD) form
    df = one_column(spark, ["Muñoz", decomposed, "  MUÑOZ ", "Plain Title", None])
    got = [r[0] for r in df.select(title_key("v")).collect()]
    assert got == ["muñoz", "muñoz", "muñoz", "plain title", None]
