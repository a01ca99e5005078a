"""Distributed connected components for large graphs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.llm.runtime import skew_join_aggregate, stored


def _orient_edge(src: Column, dst: Column) -> tuple[Column, Column]:
    return F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return `(id, component)` for each node of the edges `(a, b)`, using the smallest reachable id.

    Edges are directed from the larger id to the smaller. Each iteration applies pointer jumping:
    a node's edge to its smallest parent is redirected to its grandparent, and its other edges are
    moved up to connect its parents, until every component is a star. Path lengths halve with each
    iteration. No adjacency lists are collected, so node degree is unbounded. Self-loops are ignored.
    """
    node, parent = F.col("node"), F.col("parent")
    edges = stored(
        edges_df.where("a != b")
        .select(*_orient_edge(F.col("a"), F.col("b")))
        .distinct()
    )
    while True:
        min_parents = edges.groupBy("node").agg(F.min("parent").alias("best"))
        grandparents = min_parents.select(
            node.alias("parent"), F.col("best").alias("above")
        )
        source = F.when(parent == F.col("best"), node).otherwise(F.col("best"))
        target = F.coalesce("above", "parent")
        edges = stored(
            skew_join_aggregate(
                skew_join_aggregate(edges, min_parents, "node"),
                grandparents,
                "parent",
                "left",
            )
            .where(source != target)
            .groupBy(*_orient_edge(source, target))
            .agg(F.max((source != node) | (target != parent)).alias("moved"))
        )
        if edges.where("moved").isEmpty():
            break
    leaves = edges.select(node.alias("id"), parent.alias("component"))
    return leaves.union(
        edges.select(parent.alias("id"), parent.alias("component")).distinct()
    )
