"""Readers for the landed source tables.

The landed feeds are Parquet tables under one source folder:
``film_feed`` (one row per landed film CSV line), ``rating_feed`` (one row
per ratings export line) and ``landing_files`` (whole landed files). All
film values are text exactly as landed. Readers select only the columns a
job needs so that Parquet scans prune the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

# The twelve film columns of a landed film line, in source order.
FILM_COLUMNS = [
    "title",
    "genre",
    "director",
    "release_year",
    "release_date",
    "production_budget",
    "us_box_office",
    "global_box_office",
    "opening_day_sales",
    "first_week_us_sales",
    "imdb_rating",
    "rotten_tomatoes_score",
]
# Money columns: cleaned to doubles with missing values as 0.0.
MONEY_COLUMNS = [
    "production_budget",
    "us_box_office",
    "global_box_office",
    "opening_day_sales",
    "first_week_us_sales",
]
# Audience and critic ratings: cleaned to doubles, missing stays NULL.
RATING_COLUMNS = ["imdb_rating", "rotten_tomatoes_score"]
# Columns of a ratings export line.
RATINGS_COLUMNS = ["title", "rating", "year", "category"]


def table_path(root: str, name: str) -> str:
    """Path of a landed table in a source folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str, columns=None) -> DataFrame:
    """A landed table, optionally only some columns."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def read_film_feed(spark: SparkSession, root: str, columns=None) -> DataFrame:
    """The landed film feed; by default all fifteen columns."""
    return read_source(spark, root, "film_feed", columns)


def read_rating_feed(spark: SparkSession, root: str, columns=None, required: bool = False):
    """The optional ratings feed, or None when it is absent and not required."""
    try:
        return read_source(spark, root, "rating_feed", columns)
    except AnalysisException as err:
        if required or "PATH_NOT_FOUND" not in str(err):
            raise
        return None


RATING_FEED_SCHEMA = (
    "source_file string, landed_at timestamp_ntz, title string, rating string, year string, category string"
)


def read_rating_feed_or_empty(spark: SparkSession, root: str) -> DataFrame:
    """The ratings feed, or an empty one with its schema when it is absent."""
    feed = read_rating_feed(spark, root)
    return feed if feed is not None else spark.createDataFrame([], RATING_FEED_SCHEMA)


def read_landing_files(spark: SparkSession, root: str, columns=None) -> DataFrame:
    """Whole landed files: file_id, source, file_name, landed_at, content."""
    return read_source(spark, root, "landing_files", columns)
