"""Streaming reports over a table stored as one file and as a folder of part files."""

from collections import Counter

import pytest

from marquee import queries
from tests.helpers import LANDING_DDL, T0

STREAMS = [
    "stream_clean_films", "stream_genre_totals", "stream_opening_classes", "stream_film_upsert", "landing_windows",
    "watermarked_daily_revenue", "stream_land_files",
]


@pytest.fixture(scope="module")
def folder_tables(spark, sf0001, tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    for name in ("film_feed", "landing_files"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(5).write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_reads_both_layouts(spark, sf0001, folder_tables, name):
    run = getattr(queries, name)
    ignored = {"landing_path", "fecha_ingesta"}

    def rows(root):
        df = run(spark, root)
        kept = [c for c in df.columns if c not in ignored]
        return Counter(tuple(round(v, 3) if isinstance(v, float) else v for v in r) for r in df.select(*kept).collect())

    one_file, parts = rows(sf0001), rows(folder_tables)
    assert one_file and one_file == parts


def test_refresh_without_film_files_fails(spark, sf0001, tmp_path):
    from marquee.plans import jobs

    for name in ("film_feed", "rating_feed"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(50).write.parquet(f"{tmp_path}/in/{name}.parquet")
    ratings = spark.createDataFrame([(1, "ratings", "r.csv", T0, "Title\nx\n")], LANDING_DDL)
    ratings.write.parquet(f"{tmp_path}/in/landing_files.parquet")
    with pytest.raises(FileNotFoundError):
        jobs.refresh_zones(spark, f"{tmp_path}/in", f"{tmp_path}/lake")
