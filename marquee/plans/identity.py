"""Film identity resolution: which raw reports describe the same film.

A report is identified by its signature (title key, release year,
director). Signatures are linked when they share a block:

* the same title key and release year (missing directors do not split);
* the same loose title (accents, punctuation and spacing removed) and
  release year (spelling variants beyond case, padding and Unicode form);
* the same title key and director (a wrong release year on some reports).

Placeholder titles (``NA``, ``unknown`` and the like) and titles without a
letter or digit say nothing about the film, so those reports are not linked.

Links are followed to closure with connected components; every signature
gets the id of its film (the smallest signature id in its component), and
ratings rows whose title key and year equal a signature's are counted on
that film. Reports are first reduced to distinct signatures with a
map-side combined aggregate, so a heavily reported film is a handful of
signatures, not millions of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import fold_title, title_key
from marquee.operators.cleaning import typed_film_rows, typed_rating_rows
from marquee.operators.components import connected_components
from marquee.session import written


PLACEHOLDER_TITLES = ("", "na", "nan", "tbd", "unknown", "null", "none")
"""Loose titles that stand for a missing title."""


def report_signatures(feed: DataFrame) -> DataFrame:
    """Distinct (title key, year, director) of typed reports, with counts."""
    rows = typed_film_rows(feed, keep=())
    spelled = rows.groupBy("title", "release_year", "director").agg(F.count(F.lit(1)).alias("reports"))
    keyed = spelled.withColumn("title_key", title_key("title"))
    sigs = keyed.groupBy("title_key", "release_year", "director").agg(
        F.sum("reports").alias("reports"), F.min("title").alias("title")
    )
    sigs = sigs.withColumn("loose_title", fold_title("title"))
    return sigs.withColumn(
        "signature_id",
        F.xxhash64("title_key", "release_year", F.coalesce("director", F.lit("\u0000"))),
    )


def film_identity(feed: DataFrame, ratings_feed: DataFrame | None = None) -> DataFrame:
    """One row per report signature with the film it belongs to."""
    sigs = report_signatures(feed).checkpoint()
    blocks = [
        F.concat_ws("\u0001", F.lit("k"), "title_key", F.col("release_year").cast("string")),
        F.concat_ws("\u0001", F.lit("l"), "loose_title", F.col("release_year").cast("string")),
        F.when(F.col("director").isNotNull(), F.concat_ws("\u0001", F.lit("d"), "title_key", "director")),
    ]
    named = ~F.coalesce("loose_title", F.lit("")).isin(*PLACEHOLDER_TITLES)
    own = F.array(F.concat(F.lit("s"), F.col("signature_id").cast("string")))
    memberships = sigs.select("signature_id", F.explode(F.when(named, F.array(*blocks)).otherwise(own)).alias("block")).where(F.col("block").isNotNull())
    components = connected_components(memberships, "signature_id", "block")
    films = sigs.join(components, "signature_id")
    film_sizes = films.groupBy("component").agg(
        F.count(F.lit(1)).alias("signatures"), F.sum("reports").alias("film_reports")
    )
    out = films.join(film_sizes, "component")
    if ratings_feed is not None:
        ratings = typed_rating_rows(ratings_feed, keep=()).where(F.col("year").isNotNull())
        spelled = ratings.groupBy("title", F.col("year").alias("release_year")).agg(F.count(F.lit(1)).alias("ratings"))
        keyed = spelled.withColumn("title_key", title_key("title"))
        rated = keyed.groupBy("title_key", "release_year").agg(F.sum("ratings").alias("ratings"))
        per_sig = out.select("component", "title_key", "release_year").distinct().join(
            rated, ["title_key", "release_year"]
        )
        film_ratings = per_sig.groupBy("component").agg(F.sum("ratings").alias("film_ratings"))
        out = out.join(film_ratings, "component", "left")
    else:
        out = out.withColumn("film_ratings", F.lit(None).cast("long"))
    return out.select(
        F.col("component").alias("film_id"),
        "signature_id",
        "title_key",
        "release_year",
        "director",
        "title",
        "reports",
        "signatures",
        "film_reports",
        F.coalesce("film_ratings", F.lit(0)).cast("long").alias("film_ratings"),
    )


def ratings_by_film(identity: DataFrame, ratings: DataFrame) -> DataFrame:
    """Clean ratings per (title, year) as written, with the film they rate.

    ``identity`` is the result of :func:`film_identity`. The film is found by
    title key and year, else by loose title and year, else by the title key
    alone if only one film has it; ``matched_by`` says which, and both are NULL
    for ratings of unknown films. Gives the number of ratings and the mean of
    the valid ones.
    """
    valid = F.when(~F.isnan("rating"), F.col("rating"))
    spelled = ratings.groupBy("title", "year").agg(F.count("*").alias("ratings"), F.avg(valid).alias("rating_mean"))
    rated = spelled.withColumns({"title_key": title_key("title"), "loose_title": fold_title("title")})

    films = identity.select("film_id", "title_key", F.col("release_year").alias("year"), fold_title("title").alias("loose_title"))
    films = written(films.where(~F.col("loose_title").isin(*PLACEHOLDER_TITLES)).distinct(), "film_titles")
    ways = {"title_and_year": ["title_key", "year"], "loose_title_and_year": ["loose_title", "year"], "title_alone": ["title_key"]}
    for way, keys in ways.items():
        known = films.groupBy(*keys).agg(F.min("film_id").alias(way), F.max("film_id").alias("last"))
        rated = rated.join(known.where(F.col(way) == F.col("last")).drop("last"), keys, "left")
    matched_by = F.coalesce(*[F.when(F.col(way).isNotNull(), F.lit(way)) for way in ways])
    return rated.select("title", "year", F.coalesce(*ways).alias("film_id"), matched_by.alias("matched_by"), "ratings", "rating_mean")
