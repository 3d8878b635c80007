"""Joining the ratings source to the film table.

A ratings row matches a film row when their title keys (NFC, trimmed,
lower-cased) are equal and its year equals the film's release year; NULL
years never match. Ratings are first reduced to one row per (title key,
year) with the count and mean of valid ratings, so the join with the large
film table is many-to-one: it never multiplies film rows, and the ratings
side is small enough for Spark's adaptive execution to broadcast it when
its measured size allows (otherwise a shuffle join with skew splitting).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import title_key


def rating_summary(ratings: DataFrame) -> DataFrame:
    """Per (title key, year): matching rows and mean of valid ratings."""
    valid = F.when(~F.isnan("rating"), F.col("rating"))
    spelled = ratings.where(F.col("year").isNotNull()).groupBy("title", F.col("year").alias("release_year"))
    spelled = spelled.agg(F.count(F.lit(1)).alias("rows"), F.count(valid).alias("valid"), F.sum(valid).alias("total"))
    return spelled.withColumn("title_key", title_key("title")).groupBy("title_key", "release_year").agg(
        F.sum("rows").alias("ratings_count"), F.try_divide(F.sum("total"), F.sum("valid")).alias("rating_mean")
    )


def films_with_ratings(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every clean film row with its ratings count and mean rating."""
    spellings = films.select("title", "release_year").distinct().withColumn("title_key", title_key("title"))
    rated = spellings.join(rating_summary(ratings), ["title_key", "release_year"]).drop("title_key")
    return films.join(rated, ["title", "release_year"], "left").select(
        "title",
        "genre",
        "release_year",
        "global_box_office",
        "imdb_rating",
        F.coalesce(F.col("ratings_count"), F.lit(0)).cast("long").alias("ratings_count"),
        "rating_mean",
    )


def rating_coverage_by_genre(with_ratings: DataFrame) -> DataFrame:
    """Share of clean film rows per genre that have a matching rating."""
    out = with_ratings.groupBy("genre").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("ratings_count") > 0).alias("rated_rows")
    )
    return out.withColumn("coverage", F.col("rated_rows") / F.col("rows"))


def unmatched_ratings(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Clean ratings rows that match no clean film row (NULL years never do)."""
    # Keys are computed on distinct (title, year) pairs, not on every row.
    spellings = films.select("title", F.col("release_year").alias("year")).distinct()
    film_keys = spellings.select(title_key("title").alias("title_key"), "year").distinct()
    rated = ratings.select("title", "year").distinct().withColumn("title_key", title_key("title"))
    matched = rated.join(film_keys, ["title_key", "year"], "left_semi").select("title", "year")
    return ratings.join(matched, ["title", "year"], "left_anti").select("title", "rating", "year", "category")
