"""Connected components of a graph by alternating star contractions.

Each round re-hangs every node's neighbours onto the smallest node next to
it, first the larger ones, then the smaller ones. That roughly squares the
reach of every label, so even a long chain needs few rounds. A round is two
aggregations and joins over the edges; adaptive execution splits the joins
where one node has very many neighbours. Edges are written to a table between
rounds, which frees the shuffle files of the round before, and the loop ends
when a round changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import written


def _rehang(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or not larger) neighbours to its smallest neighbour."""
    if larger:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    linked = both.join(smallest, "a")
    if larger:
        found = linked.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        found = linked.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(
            smallest.select("a", F.col("root").alias("b"))
        )
    return found.where("a <> b").distinct()


def edge_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of the edges (a, b)."""
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    current = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current = written(current, "edges")
    before = None
    while True:
        current = written(_rehang(_rehang(current, larger=True), larger=False), "edges")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = current.groupBy("a").agg(F.min("b").alias("component"))
    return nodes.join(roots, F.col("node") == F.col("a"), "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def connected_components(memberships: DataFrame, record: str = "record_id", block: str = "block") -> DataFrame:
    """Component label (smallest record id) for every record.

    ``memberships`` has one row per (record, block) link; records that share a
    block are connected. Record ids must be comparable (for example longs).
    Returns ``record`` and ``component``. A block links its records to its
    smallest one, so no record pairs are listed.
    """
    first = memberships.groupBy(block).agg(F.min(record).alias("b"))
    edges = memberships.join(first, block).select(F.col(record).alias("a"), "b")
    return edge_components(edges).withColumnRenamed("node", record)
