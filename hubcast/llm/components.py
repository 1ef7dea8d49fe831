"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubcast.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for every node of the edges (``a``, ``b``).

    Alternates two steps: each node hands its larger neighbours, then its smaller
    ones, to the smallest neighbour.  The edges turn into stars in a number of rounds that
    grows with the logarithm of the nodes; no step joins neighbours with each other.
    """
    edges = cut_lineage(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        edges = both.where("b > a").join(lowest, "a").select(F.col("low").alias("a"), "b").where("a < b").distinct()
        lowest = edges.groupBy("b").agg(F.min("a").alias("low"))
        edges = (edges.join(lowest, "b").select(F.col("low").alias("x"), F.explode(F.array("a", "b")).alias("y")).where("x < y")
                 .select(F.col("x").alias("a"), F.col("y").alias("b")).distinct())
        edges = cut_lineage(edges)
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).union(edges.select("a", "a").distinct())
