"""Connected components of a graph too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.frames import checkpointed, join_counted


def _only_stars(links: DataFrame) -> bool:
    """Whether every node hangs below one other at most, and nothing hangs below it then."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("above"), F.lit(0).alias("below")).union(
        links.select("b", F.lit(0), F.lit(1)))
    counts = ends.groupBy("node").agg(F.sum("above").alias("above"), F.max("below").alias("below"))
    return counts.where("above > 1 or above = 1 and below = 1").isEmpty()


def _least_neighbours(links: DataFrame) -> DataFrame:
    """(a, least, links) for every node: its least neighbour and how many it has."""
    return checkpointed(links.groupBy("a").agg(F.min("b").alias("least"), F.count(F.lit(1)).alias("links")))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its least node.

    Each round hangs every node's larger neighbours, then its smaller ones, below the least node
    it knows, until only stars are left. The rounds grow with the logarithm of the graph's size.
    Nodes with very many neighbours are joined without a shuffle, so their links stay dealt out.
    Edges from a node to itself give a component of one.
    """
    alone = edges.where("a = b").select(F.col("a").alias("node"))
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while not _only_stars(links := checkpointed(links)):
        both = links.union(links.select("b", "a"))
        least = _least_neighbours(both)
        links = checkpointed(join_counted(both.where("b > a"), least, ["a"], "links")
                             .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        least = _least_neighbours(links)
        links = (join_counted(links, least, ["a"], "links").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .where("a != b").union(least.select("a", "least")).distinct())
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    rest = alone.union(links.select("b")).distinct().join(links.select(F.col("a").alias("node")), "node", "left_anti")
    return stars.union(rest.select("node", F.col("node").alias("component")))
