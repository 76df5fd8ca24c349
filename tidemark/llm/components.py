"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.tables import cut_lineage


def _least(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with `m`, the least of a and all its neighbours in these edges."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    return edges.join(least, "a").select("a", "b", F.least("a", "m").alias("m"))


def components(edges: DataFrame) -> DataFrame:
    """Node and `component`, the least node reachable from it, for every node with an edge.

    Reads integer columns a and b. Rounds alternate between linking each node's
    greater neighbours and its lesser ones to the least it knows, until every node
    is linked to the least of its component alone. A node's neighbours are never
    gathered in one place.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    edges = cut_lineage(edges.distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        greater = _least(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lesser = _least(greater)
        edges = cut_lineage(lesser.select(F.col("b").alias("a"), F.col("m").alias("b"))
                            .unionByName(lesser.select("a", F.col("m").alias("b"))).where("a <> b").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
