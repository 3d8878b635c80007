"""Data-quality views of the raw film feed and cross-checks of the KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.numbers import is_number_text
from marquee.functions.text import title_key
from marquee.sources.tables import FILM_COLUMNS, MONEY_COLUMNS, RATING_COLUMNS

NUMERIC_TEXT_COLUMNS = set(MONEY_COLUMNS + RATING_COLUMNS + ["release_year"])


def feed_column_profile(feed: DataFrame) -> DataFrame:
    """Per film column: NULLs, empty strings, distinct values, non-numbers.

    Null, empty and non-number counts come from one global aggregate.
    Distinct counts are exact: the column values are stacked into
    (column, value) rows and grouped, so the distinct sets are spread over
    the cluster rather than held per column in one task.
    """
    counts = []
    for c in FILM_COLUMNS:
        counts.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        counts.append(F.count_if(F.col(c) == "").alias(f"{c}__empties"))
        if c in NUMERIC_TEXT_COLUMNS:
            bad = F.col(c).isNotNull() & (F.col(c) != "") & ~is_number_text(c)
            counts.append(F.count_if(bad).alias(f"{c}__non_numeric"))
    totals = feed.select(*FILM_COLUMNS).agg(*counts)
    rows = []
    for c in FILM_COLUMNS:
        non_numeric = F.col(f"{c}__non_numeric") if c in NUMERIC_TEXT_COLUMNS else F.lit(None).cast("long")
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__nulls").alias("nulls"),
                F.col(f"{c}__empties").alias("empties"),
                non_numeric.alias("non_numeric"),
            )
        )
    profile = totals.select(F.explode(F.array(*rows)).alias("p")).select("p.*")
    stacked = feed.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in FILM_COLUMNS])).alias("cv")
    ).select("cv.*")
    distinct = (
        stacked.where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("distinct_values"))
    )
    out = profile.join(distinct, "column_name", "left").select(
        "column_name",
        "nulls",
        "empties",
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
        "non_numeric",
    )
    return out


def title_spelling_variants(feed: DataFrame) -> DataFrame:
    """Title keys written more than one way in the feed (byte-exact)."""
    titled = feed.select("title").where(F.col("title").isNotNull() & (F.col("title") != ""))
    spellings = titled.groupBy("title").agg(F.count(F.lit(1)).alias("n"))
    keyed = spellings.withColumn("title_key", title_key("title"))
    out = keyed.groupBy("title_key").agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("rows"))
    return out.where(F.col("spellings") > 1)


def kpi_reconciliation(
    films: DataFrame,
    revenue: DataFrame,
    genre_roi: DataFrame,
    seasons: DataFrame,
    opening: DataFrame,
    genre_opening: DataFrame,
    audit: DataFrame,
    directors: DataFrame,
) -> DataFrame:
    """Row-count checks between curated tables and the clean table.

    Each side is a one-row aggregate tagged with its check and side; the
    tagged rows are unioned and folded per check, all in one job.
    """
    director_rows = films.where(F.col("director").isNotNull() & (F.col("global_box_office") > 0))
    rows = F.count(F.lit(1))
    sides = {
        "season_total": (seasons.agg(F.sum("peliculas")), films.agg(rows)),
        "genre_roi_total": (genre_roi.agg(F.sum("peliculas")), revenue.agg(rows)),
        "genre_opening_total": (genre_opening.agg(F.sum("peliculas")), opening.agg(rows)),
        "audit_final": (audit.where(F.col("stage") == "year_valid").agg(F.sum("rows")), films.agg(rows)),
        "director_total": (directors.agg(F.sum("peliculas")), director_rows.agg(rows)),
    }
    tagged = None
    for name, (left, right) in sides.items():
        for side, df in (("left", left), ("right", right)):
            part = df.toDF("n").select(F.lit(name).alias("check"), F.lit(side).alias("side"), F.col("n").cast("long"))
            tagged = part if tagged is None else tagged.unionByName(part)
    out = tagged.groupBy("check").agg(
        F.coalesce(F.sum(F.when(F.col("side") == "left", F.col("n"))), F.lit(0)).cast("long").alias("left_count"),
        F.coalesce(F.sum(F.when(F.col("side") == "right", F.col("n"))), F.lit(0)).cast("long").alias("right_count"),
    )
    return out.withColumn("ok", F.col("left_count") == F.col("right_count"))
