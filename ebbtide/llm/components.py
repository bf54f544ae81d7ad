"""Connected components of a graph held as an edge table.

Alternates large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014): each replaces edges by edges to the
smallest neighbour until every component is a star around its smallest node.
Only grouped minima and joins are used, so a node with very many neighbours
is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of node and neighbours."""
    both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    return (both.filter("other > node").join(least, "node")
            .select(F.col("other").alias("high"), F.col("least").alias("low")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    linked = edges.join(least, "high").filter("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return linked.union(least.toDF("high", "low"))


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that has an edge; ``edges`` has the
    columns high and low with high > low. The component is its smallest node."""
    current, before = stored(edges.select("high", "low").distinct(), "edges"), None
    while True:
        # The edge set is settled when a round leaves its size and content hash alike.
        state = current.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        current = stored(_small_star(_large_star(current)).distinct(), "edges")
    members = current.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return members.union(members.select(F.col("component"), F.col("component"))).distinct()
