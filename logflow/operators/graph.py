"""Connected components by alternating star contractions.

Every round hangs each node's larger neighbours, then each node's smaller
neighbours, onto the smallest one it knows. Paths halve instead of shrinking
by one hop, so even long chains end after a few rounds, at which point every
node points straight at the smallest node of its component. A round is a
grouped minimum and a join per contraction, and is cut off from its lineage
by a reliable checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.session import checkpoint_root


def _hang(pairs: DataFrame, onto: DataFrame) -> DataFrame:
    """Replace the second node of each pair (node, other) by the node's target."""
    return pairs.join(onto, "node").select(F.col("other").alias("node"), F.col("target").alias("other"))


def smallest_reachable(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component): each linked node with the smallest node it can reach.

    Links have no direction. Links from a node to itself and links with a
    null end are ignored, so a node without any other link has no row.
    """
    checkpoint_root(links.sparkSession)
    a, b = F.col(left), F.col(right)
    pairs = (links.where(a != b)
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
             .distinct().checkpoint())
    seen = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen:
            return pairs.select("node", F.col("other").alias("component")).union(
                pairs.select("other", "other").distinct())
        seen = state
        # Larger neighbours of a node hang onto the smallest of it and its neighbours.
        both = pairs.union(pairs.select("other", "node"))
        lowest = both.groupBy("node").agg(F.min("other").alias("low")).select(
            "node", F.least("node", "low").alias("target"))
        large = _hang(both.where("other > node"), lowest).distinct()
        # A node and its smaller neighbours hang onto the smallest of them.
        lowest = large.groupBy("node").agg(F.min("other").alias("target"))
        small = _hang(large, lowest).where("node > other").union(lowest.select("node", "target"))
        pairs = small.distinct().checkpoint()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(left, cluster): the smallest left value of each left node's component.

    The edges are bipartite. Both sides may hold equal values, so a prefix
    tells them apart and sorts every left node before every right one.
    """
    members = smallest_reachable(
        edges.select(F.concat(F.lit("0"), F.col(left)).alias("l"),
                     F.concat(F.lit("1"), F.col(right)).alias("r")), "l", "r")
    return members.where(F.col("node").startswith("0")).select(
        F.expr("substring(node, 2)").alias(left), F.expr("substring(component, 2)").alias("cluster"))
