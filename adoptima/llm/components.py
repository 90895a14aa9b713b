"""Connected components of a graph that is too large for one machine.

Each round replaces the edges by stars around smaller neighbours: first every
node's larger neighbours are tied to its smallest neighbour, then the smaller
ones. Components keep their connectivity, paths shrink geometrically, and the
end state is one star per component whose centre is its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adoptima.llm.staging import staged


def _both_ways(edges: DataFrame) -> DataFrame:
    turned = edges.select(F.col("high").alias("low"), F.col("low").alias("high"))
    return edges.union(turned).toDF("node", "peer")


def _larger_to_smallest(edges: DataFrame) -> DataFrame:
    """Tie every node's larger neighbours to the smallest of the node and its neighbours."""
    pairs = _both_ways(edges)
    least = pairs.groupBy("node").agg(F.least("node", F.min("peer")).alias("least"))
    return (
        pairs.filter("peer > node").join(least, "node")
        .select(F.col("least").alias("low"), F.col("peer").alias("high"))
        .filter("low != high").distinct()
    )


def _smaller_to_smallest(edges: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    tied = edges.join(least, "high")
    return (
        tied.select(F.col("least").alias("low"), F.col("low").alias("high"))
        .union(tied.select(F.col("least").alias("low"), "high"))
        .filter("low != high").distinct()
    )


def _summary(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum, to see whether a round changed anything."""
    row = edges.agg(
        F.count("*").alias("n"),
        F.sum(F.xxhash64("low", "high").cast("decimal(38,0)")).alias("checksum"),
    ).first()
    return row["n"], row["checksum"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label nodes by component.

    ``edges`` has two comparable columns, ``low`` and ``high``, with
    ``low < high``. Returns ``node`` and ``component``, the smallest node that
    can be reached from it, for every node but those that are a component's
    smallest themselves.
    """
    edges = staged(edges.distinct(), "components")
    before = _summary(edges)
    while before[0]:
        edges = staged(_smaller_to_smallest(_larger_to_smallest(edges)), "components")
        after = _summary(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
