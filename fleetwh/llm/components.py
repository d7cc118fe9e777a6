"""Distributed union-find over an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwh.llm.tables import settle


def _hang_on_least_neighbour(edges: DataFrame) -> DataFrame:
    """Re-attach the larger end of every edge to the least neighbour of its smaller end."""
    both = edges.union(edges.select("low", "high"))
    least = both.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("least"))
    return edges.join(least, "low").select("high", F.least("low", "least").alias("low")).distinct()


def _gather_under_least(edges: DataFrame) -> DataFrame:
    """Attach every node and its smaller neighbours to the least of those neighbours."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", F.col("least").alias("low"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label nodes of an undirected graph with the smallest node id they reach.

    ``edges`` has two long columns; self-loops, repeated and reversed edges and
    rows with a null end are harmless. Returns ``node, component`` for every
    node that is not itself the smallest of its component; callers fall back to
    the node's own id. An empty edge table gives an empty result.

    The two re-hanging steps alternate until nothing changes, which takes a
    logarithmic number of rounds also on long chains. A node with very many
    neighbours is only aggregated (combined before the shuffle) and joined to a
    single row, so Spark can split it.
    """
    a, b = edges.columns[:2]
    forest = settle(
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct()
    )
    seen = None
    while True:
        mark = forest.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if mark == seen or mark[0] == 0:
            return forest.select(F.col("high").alias("node"), F.col("low").alias("component"))
        seen = mark
        forest = settle(_gather_under_least(_hang_on_least_neighbour(forest)))
