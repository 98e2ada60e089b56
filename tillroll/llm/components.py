"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _least_neighbour(edges: DataFrame) -> DataFrame:
    # Stored first, so that the join below can split the edges of a hub.
    return edges.groupBy("a").agg(F.min("b").alias("least")).checkpoint()


def _to_least(edges: DataFrame) -> DataFrame:
    """Link each node's greater neighbours to its least one."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both.join(_least_neighbour(both), "a").where("b > a")
    return near.select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()


def _to_root(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of them. Edges lead from greater to smaller."""
    least = _least_neighbour(edges)
    near = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return near.union(least.withColumnRenamed("least", "b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of the undirected edges ``a, b`` to the least node of its component.

    Returns ``node, component`` for every node but the components' least ones;
    edges that are null or join a node to itself count as none. The number of
    passes grows with the logarithm of the longest path, and each pass is
    stored in the shared checkpoint folder.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, seen = edges.checkpoint(), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        edges, seen = _to_root(_to_least(edges)).checkpoint(), state
