"""Shards that each match the whole table's mixture of sources.

Rows are shuffled within their source by a seeded hash and ranked there. The
fractional rank, (rank + 0.5) / rows of the source, spreads every source evenly
over 0 to 1. Sorted by it, the sources interleave in proportion to their sizes,
so equal cuts of that order have the same mixture and row counts at most one
apart. Both rankings are range-partitioned sorts, so no source and no shard has
to fit into one task.

Defined results: a null source is a source of its own; repeated rows are placed
one by one; an empty table gives an empty result; columns of the input named
``shard`` or ``slot`` are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.ranking import global_positions

SHARDS = 16


def _draws(df: DataFrame, seed: int) -> list[Column]:
    """128 bits that shuffle the rows; only equal rows share them."""
    return [F.xxhash64(F.lit(seed + i), *df.columns) for i in range(2)]


def interleave(rows: DataFrame, shards: int = SHARDS, source: str = "source", seed: int = 17) -> DataFrame:
    """``rows`` with the shard (from 0) of each and its slot there (from 0, gapless).

    All columns travel through two sorts; pass only those that are needed.
    """
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    first, second = _draws(rows.select(*columns), seed)
    named = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))
    drawn = rows.select(F.struct(*columns).alias("row"), named.alias("stratum"), first.alias("x"), second.alias("y"))
    ranked = global_positions(drawn, [F.col("stratum"), F.col("x"), F.col("y")], "place")
    strata = ranked.groupBy("stratum").agg(F.min("place").alias("first"), F.count("*").alias("n")).checkpoint()
    total = strata.agg(F.sum("n")).scalar()
    spread = ranked.join(strata, "stratum").select("row", "stratum", "x", "y", ((F.col("place") - F.col("first") + 0.5) / F.col("n")).alias("at"))
    placed = global_positions(spread, [F.col("at"), F.col("stratum"), F.col("x"), F.col("y")], "place")
    placed = placed.withColumn("place", F.col("place") - 1).withColumn("total", total)
    placed = placed.withColumn("shard", F.expr(f"place * {shards} div total"))
    start = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return placed.select("row.*", F.col("shard").cast("int").alias("shard"), (F.col("place") - start).alias("slot"))


def write_shards(rows: DataFrame, folder: str) -> None:
    """Write interleaved ``rows`` to ``folder``/shard=N, each shard's files in the order of its slots."""
    ordered = rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(folder)
