"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked node with the smallest node it can reach: (node, root), roots included.

    ``links`` has columns a and b (any ordered type).  Every step points a node's
    neighbours at the smallest one among them, first the larger neighbours, then
    the smaller ones, so long chains shrink geometrically.  No neighbour list is
    ever gathered: a node's minimum is an aggregate that is joined back.
    """
    def pointed(edges: DataFrame, larger: bool) -> DataFrame:
        """Links from each node's larger (or not larger) neighbours to the smallest node around it."""
        both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a"))) if larger else edges
        least = staged(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least")), "components-least")
        joined = both.join(least, "a")
        if larger:
            moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
                least.select("a", F.col("least").alias("b")))
        return moved.where("a != b").distinct()

    edges = staged(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "components-links")
    before = None
    while True:
        edges = staged(pointed(pointed(edges, larger=True), larger=False), "components-links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
