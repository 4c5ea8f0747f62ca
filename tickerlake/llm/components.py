"""Connected components by alternating large-star and small-star steps.

Each step is a grouped minimum and a join, so a node with very many neighbours
is pre-aggregated and its join is split; no neighbour list is ever built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node each node can reach: columns ``node`` and ``component``.

    ``edges`` are undirected and may repeat; loops and edges with a null end
    are ignored. Only nodes of an edge are returned, so no edges give an empty
    table. Other columns are ignored.
    """
    links = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
    links = links.where(edges[a].isNotNull() & edges[b].isNotNull() & (F.col("node") != F.col("to")))
    links = links.distinct().checkpoint()
    before, mark = None, _fingerprint(links)
    while mark != before:
        links = _small_star(_large_star(links)).checkpoint()
        before, mark = mark, _fingerprint(links)
    roots = links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return links.select("node", F.col("to").alias("component")).unionByName(roots)


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and hash sum: equal before and after a step once nothing moves."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(20,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Every larger neighbour of a node moves to the node's smallest neighbour."""
    both = links.union(links.select("to", "node"))
    least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
    larger = links.select(F.col("to").alias("node"), F.col("node").alias("larger"))
    return larger.join(least, "node").select(F.col("larger").alias("node"), F.col("least").alias("to")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """A node and its smaller neighbours move to the smallest of them."""
    least = links.groupBy("node").agg(F.min("to").alias("least"))
    moved = links.join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
    own = least.select("node", F.col("least").alias("to"))
    return moved.where("node != to").union(own).distinct()
