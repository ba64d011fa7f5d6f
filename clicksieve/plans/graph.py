"""Iterative graph algorithms. Each iteration is materialized to shared storage to truncate lineage."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.plans.skew import skew_join
from clicksieve.plans.workspace import materialize, materialize_and_count


def _with_min_parent(edges: DataFrame, join_key: str) -> DataFrame:
    """Add ``lowest``: the minimum parent of each edge's ``node`` or ``parent``, or null if it has none."""
    min_parents = edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("parent").alias("lowest")
    )
    return skew_join(edges, min_parents, [join_key], "left")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with the root (minimum node) of its connected component as ``parent``.

    Edges must point from a ``node`` to a smaller ``parent``. This alternates the large-star and small-star
    steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
    edges never grows, and path lengths halve with each iteration.
    """
    node = F.col("node")
    parent = F.col("parent")
    min_parent = F.col("lowest")
    while True:
        large_star = _with_min_parent(edges, "parent").select(
            "node",
            F.coalesce(min_parent, parent).alias("parent"),
            min_parent.isNotNull().alias("moved"),
        )
        small_star = (
            _with_min_parent(large_star, "node")
            .groupBy(
                F.when(parent == min_parent, node).otherwise(parent).alias("node"),
                min_parent.alias("parent"),
            )
            .agg(F.bool_or(F.col("moved") | (parent != min_parent)).alias("moved"))
        )
        materialized, num_changed = materialize_and_count(small_star, F.col("moved"))
        edges = materialized.drop("moved")
        if not num_changed:
            return edges


def find_bipartite_core(edges: DataFrame, min_degrees: Mapping[str, int]) -> DataFrame:
    """Return the edges of the maximal subgraph in which every node meets the minimum degree for its column.

    Edges must be distinct. Low-degree nodes are pruned until none remain. Degrees are computed up
    front, and each iteration materializes only the edges removed since, which are soon few enough
    for Spark to broadcast. The full edge table is rewritten only when over a quarter has been removed.
    """
    edges, num_edges = materialize_and_count(edges)
    while True:
        degrees = {
            side: materialize(edges.groupBy(side).agg(F.count("*").alias("degree")))
            for side in min_degrees
        }
        removed_edges = edges.limit(0)
        num_removed = 0
        stable_sides = 0
        for side, min_degree in cycle(min_degrees.items()):
            node_counts = degrees[side].join(
                removed_edges.groupBy(side).count(), side, "left"
            )
            low_degree_nodes = node_counts.filter(
                F.col("degree") - F.zeroifnull("count") < min_degree
            ).select(side)
            incident_edges = skew_join(edges, low_degree_nodes, [side], "left_semi")
            removed_edges, count = materialize_and_count(
                incident_edges.unionByName(removed_edges).distinct()
            )
            num_removed, stable_sides = count, (
                stable_sides + 1 if count == num_removed else 1
            )
            if stable_sides == len(min_degrees) or 4 * num_removed > num_edges:
                break
        edges = edges.join(removed_edges, list(min_degrees), "left_anti").select(
            edges.columns
        )
        if stable_sides == len(min_degrees):
            return edges
        edges, num_edges = materialize_and_count(edges)
