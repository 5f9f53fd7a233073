"""Connected components of large, skewed graphs with DataFrames.

Every edge points from a node to a smaller one.  A round first moves the far
end of each edge to the smallest neighbour of its near end, then ties all
smaller neighbours of a node to the smallest of them.  Whole groups merge at
once, so long chains settle in a logarithmic number of rounds, and the edges
end as stars around each component's smallest node.  Both steps are
min-aggregates, combined before the shuffle, joined back to the edges; a node
with very many edges is an ordinary skewed join.  Each round's edges are
checkpointed to the session's checkpoint folder, so a lost executor costs one
round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root


def star_edges(memberships: DataFrame, member: str, group: str) -> DataFrame:
    """Edges linking every member of a group to the group's smallest member.

    A group of ``n`` members gives ``n - 1`` edges rather than ``n^2`` pairs,
    so a group shared by a huge number of members stays linear.
    """
    pairs = memberships.select(member, group).where(F.col(group).isNotNull()).distinct()
    hubs = pairs.groupBy(group).agg(F.min(member).alias("_hub"))
    return (
        pairs.join(hubs, group)
        .where(F.col(member) != F.col("_hub"))
        .select(F.col(member).alias("src"), F.col("_hub").alias("dst"))
        .distinct()
    )


def component_labels(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for the nodes of the undirected ``(src, dst)`` edges that are not their component's smallest.

    ``component`` is the smallest node id that can be reached.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.where("src != dst").select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
    links = links.distinct().checkpoint()
    state = _state(links)
    while state[0]:
        links = _tie_smaller(_lower(links)).checkpoint()
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _lower(links: DataFrame) -> DataFrame:
    """Each edge's smaller end moves on to that node's smallest neighbour."""
    arcs = links.select(F.col("b").alias("at"), F.col("a").alias("to")).unionByName(
        links.select(F.col("a").alias("at"), F.col("b").alias("to"))
    )
    best = arcs.groupBy("at").agg(F.min("to").alias("best")).where("best < at")
    return links.join(best.withColumnRenamed("at", "b"), "b", "left").select("a", F.coalesce("best", "b").alias("b")).distinct()


def _tie_smaller(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours point to the smallest of these."""
    best = links.groupBy("a").agg(F.min("b").alias("best"))
    moved = links.join(best, "a").where("b != best").select(F.col("b").alias("a"), F.col("best").alias("b"))
    return moved.unionByName(best.withColumnRenamed("best", "b")).distinct()


def _state(links: DataFrame) -> tuple:
    """A checksum by which two rounds' edges are compared."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node", label: str = "component") -> DataFrame:
    """``(node, component)`` where ``component`` is the smallest node id of its connected component.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst``
    (undirected).  Nodes without edges are their own component.
    """
    labels = component_labels(edges).select(F.col("node").alias(node), F.col("component").alias("_label"))
    found = nodes.select(node).distinct().join(labels, node, "left")
    return found.select(node, F.coalesce("_label", node).alias(label))
