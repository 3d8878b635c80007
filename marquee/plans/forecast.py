"""Forecast of a film's US gross from its first week.

A linear regression learns, from films of past years, how many times its
first-week sales a film ends up selling (on a log scale): films that take much
of the week on the opening day fade sooner. Only what is known after the first
week is used: first-week and opening-day sales and the budget.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import written

log = logging.getLogger(__name__)

FEATURES = ["log_week", "log_opening_share", "no_opening", "log_budget", "no_budget"]


def _features(films: DataFrame) -> DataFrame:
    week, opening, budget = F.col("first_week_us_sales"), F.col("opening_day_sales"), F.col("production_budget")
    return films.withColumns(
        {
            "log_week": F.log(week),
            "log_opening_share": F.when(opening > 0, F.log(opening / week)).otherwise(0.0),
            "no_opening": (opening <= 0).cast("double"),
            "log_budget": F.when(budget > 0, F.log(budget)).otherwise(0.0),
            "no_budget": (budget <= 0).cast("double"),
            "log_legs": F.log(F.col("us_box_office") / week),
        }
    )


def us_gross_forecast(latest: DataFrame, from_year: int = 2024) -> DataFrame:
    """Forecast US gross of every film released from ``from_year`` on.

    Earlier films are learned from. Films need first-week and US sales. Without
    any earlier film, the forecast is the first week itself. The accuracy is
    logged beside that of forecasting the median gross of earlier films.
    """
    sold = latest.where((F.col("first_week_us_sales") > 0) & (F.col("us_box_office") > 0))
    films = written(_features(sold), "forecast_films")
    past, new = films.where(F.col("release_year") < from_year), films.where(F.col("release_year") >= from_year)
    if past.isEmpty():
        scored = new.withColumn("prediction", F.lit(0.0))
    else:
        model = LinearRegression(labelCol="log_legs", regParam=0.001)
        scored = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), model]).fit(past).transform(new)
    forecast = F.col("first_week_us_sales") * F.exp("prediction")
    out = scored.select("title_key", "release_year", "first_week_us_sales", "us_box_office", forecast.alias("us_forecast"))
    log.info("median log error %s; of the median forecast %s", *forecast_errors(out, past))
    return out


def forecast_errors(forecasts: DataFrame, past: DataFrame) -> tuple[float | None, float | None]:
    """Median absolute log error of the forecasts, and of the median gross of ``past`` films in their place."""
    usual = past.agg(F.percentile_approx("us_box_office", 0.5)).first()[0]
    errors = [F.abs(F.log(f / F.col("us_box_office"))) for f in (F.col("us_forecast"), F.lit(usual).cast("double"))]
    return tuple(forecasts.agg(*[F.percentile_approx(e, 0.5) for e in errors]).first())
