"""Connected components of a table of links, each named by its smallest member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.texts import stored


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node that has a link.

    Alternates two steps until neither changes the links.  In the first, each
    node hands the smallest of its neighbours to the larger ones; in the second,
    to the smaller ones.  Both keep the components and lead to stars around
    their smallest nodes, in a number of steps that grows with the logarithm of
    the longest path.  Each step aggregates before it joins, so a node with very
    many links is never gathered in one task.  The tables of a step are merged
    where they lie (``merge``), because Spark would send small ones to all tasks
    through the driver, which keeps them for every step.
    """
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).where("node != to").distinct()
    edges, before = stored(edges, "links"), None
    while (state := _digest(edges)) != before:
        before = state
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        edges = _link_to_smallest(both, F.col("to") > F.col("node"))
        edges = stored(_link_to_smallest(edges, F.lit(True)), "links")
    return edges.select("node", F.col("to").alias("component")).union(edges.select("to", "to").distinct())


def _link_to_smallest(edges: DataFrame, moved) -> DataFrame:
    """Link each neighbour for which ``moved`` holds, and the node itself, to the smallest of node and neighbours."""
    smallest = edges.groupBy("node").agg(F.min("to").alias("least")).withColumn("least", F.least("node", "least"))
    linked = edges.where(moved).join(smallest.hint("merge"), "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
    return linked.union(smallest.select("node", "least")).where("node != to").distinct()


def _digest(edges: DataFrame) -> tuple:
    """Count and checksum of the links: equal if a step changed nothing."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first())
