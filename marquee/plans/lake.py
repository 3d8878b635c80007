"""The lake's folders, and which refresh its readers see.

Each full refresh writes all its tables into a folder of its own. They become
the lake's current tables together, when the last step of the refresh adds an
entry to the list of published refreshes. A refresh stopped before that leaves
the former tables as they are. Older refreshes stay readable and can be put back
by publishing them again; remove their folders when they are no longer needed.

Layout under a lake root (any Hadoop-compatible path)::

    published/n=<n>/                    one entry per publication, the last one counts
    refreshes/<refresh>/
        landing/films, landing/ratings      unchanged copies + JSON manifests
        raw/movies/kaggle                   clean film table
        raw/movies/imdb                     clean ratings table
        curated/kpi_roi/...                 the seven KPI tables
        curated/kpi_temporada/...
        curated/kpi_directores/...
        curated/kpi_arranque/...
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import path_exists

CURATED_PATHS = {
    "film_revenue": "kpi_roi/revenue_por_pelicula",
    "genre_roi": "kpi_roi/roi_por_genero",
    "season_sales": "kpi_temporada/ventas_por_temporada",
    "top_films": "kpi_temporada/top_peliculas",
    "director_ranking": "kpi_directores/ranking_directores",
    "film_opening": "kpi_arranque/arranque_por_pelicula",
    "genre_opening": "kpi_arranque/arranque_por_genero",
}

PUBLISHED_SCHEMA = "n int, refresh string, ratings string, published_at timestamp"


@dataclass(frozen=True)
class Lake:
    """Paths of the three zones under one root, for example that of a refresh.

    ``ratings_root`` holds the ratings if a former refresh wrote them.
    """

    root: str
    ratings_root: str | None = None

    @property
    def landing(self) -> str:
        return f"{self.root.rstrip('/')}/landing"

    @property
    def raw_films(self) -> str:
        return f"{self.root.rstrip('/')}/raw/movies/kaggle"

    @property
    def raw_ratings(self) -> str:
        return f"{(self.ratings_root or self.root).rstrip('/')}/raw/movies/imdb"

    def curated(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/curated/{CURATED_PATHS[name]}"

    def quarantine(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/quarantine/{name}"


def _refresh_root(lake_root: str, refresh: str) -> str:
    return f"{lake_root.rstrip('/')}/refreshes/{refresh}"


def new_refresh(lake_root: str) -> tuple[str, Lake]:
    """Name and folders of a refresh to write; nobody reads them before it is published."""
    name = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    return name, Lake(_refresh_root(lake_root, name))


def published_refreshes(spark: SparkSession, lake_root: str) -> DataFrame:
    """n, refresh, ratings (the refresh that wrote them, if any) and time of every publication."""
    path = f"{lake_root.rstrip('/')}/published"
    if not path_exists(spark, path):
        return spark.createDataFrame([], PUBLISHED_SCHEMA)
    return spark.read.schema(PUBLISHED_SCHEMA).json(path)


def _last(published: DataFrame):
    return published.orderBy(F.col("n").desc()).first()


def publish(spark: SparkSession, lake_root: str, refresh: str, with_ratings: bool = True) -> None:
    """Make a finished refresh the one that readers see, in one step.

    Without ratings of its own it keeps those that were current. Of two
    publications at the same time one fails.
    """
    last = _last(published_refreshes(spark, lake_root))
    ratings = refresh if with_ratings else last and last["ratings"]
    _add_entry(spark, lake_root, last["n"] + 1 if last else 1, refresh, ratings)


def _add_entry(spark: SparkSession, lake_root: str, n: int, refresh: str, ratings: str | None) -> None:
    entry = spark.createDataFrame([(refresh, ratings)], "refresh string, ratings string").withColumn("published_at", F.current_timestamp())
    # One row is one file, which appears as a whole when the write is committed.
    entry.coalesce(1).write.mode("error").json(f"{lake_root.rstrip('/')}/published/n={n}")


def restore(spark: SparkSession, lake_root: str, refresh: str) -> None:
    """Put all tables of the lake back to those of an earlier published refresh."""
    published = published_refreshes(spark, lake_root)
    entry, last = _last(published.where(F.col("refresh") == refresh)), _last(published)
    if entry is None:
        raise ValueError(f"{refresh} was never published")
    if (entry["refresh"], entry["ratings"]) != (last["refresh"], last["ratings"]):
        _add_entry(spark, lake_root, last["n"] + 1, refresh, entry["ratings"])


def current_lake(spark: SparkSession, lake_root: str) -> Lake:
    """The tables of the refresh published last."""
    last = _last(published_refreshes(spark, lake_root))
    if last is None:
        raise FileNotFoundError(f"no refresh was published in {lake_root}")
    lake = Lake(_refresh_root(lake_root, last["refresh"]))
    return replace(lake, ratings_root=_refresh_root(lake_root, last["ratings"])) if last["ratings"] else lake
