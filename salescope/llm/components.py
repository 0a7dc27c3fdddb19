"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.session import materialize


def _nearest_smallest(edges: DataFrame, own: str, other: str) -> DataFrame:
    """Each edge with the smallest node that its ``own`` end knows, itself included."""
    least = edges.groupBy(F.col(own).alias("hub")).agg(F.min(other).alias("least"))
    return edges.join(least, edges[own] == F.col("hub")).select(own, other, F.least("hub", "least").alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (columns ``a`` and ``b``); a component is named by its smallest node.

    Edges are turned towards smaller nodes, by turns from a node's greater and
    from its smaller neighbours, until every component is a star. That takes a
    number of rounds that grows with the logarithm of the graph, and no round
    makes more edges than there are. Every round is written to the shared folder.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        far = _nearest_smallest(both, "a", "b").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        near = _nearest_smallest(far.distinct(), "a", "b")
        turned = near.select("b", "least").where("b <> least").union(near.select("a", "least")).toDF("a", "b")
        edges = materialize(turned.distinct(), "components")
        # The sum of hashes tells whether a round changed anything.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    tops = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(tops)
