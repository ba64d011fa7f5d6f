"""Connected components. Each task contracts its edges into a forest, and Spark merges the forests."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.plans.graph import find_connected_components
from clicksieve.plans.skew import skew_join
from clicksieve.plans.workspace import materialize, materialize_and_count

EDGE_SCHEMA = "node bigint, parent bigint"

# A task contracts this many edges at a time, which uses about 100 MB of memory.
EDGES_PER_TASK = 1_000_000


class UnionFind:
    """Union-find over ``range(size)``. ``root`` maps each element to the smallest element in its set."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, first: np.ndarray, second: np.ndarray) -> None:
        while True:
            first = self.root[first]
            second = self.root[second]
            roots_differ = first != second
            if not roots_differ.any():
                return
            first = first[roots_differ]
            second = second[roots_differ]
            np.minimum.at(
                self.root, np.maximum(first, second), np.minimum(first, second)
            )
            while not np.array_equal(grandparents := self.root[self.root], self.root):
                self.root = grandparents

    def edges(self, nodes: np.ndarray) -> pa.RecordBatch:
        """Return an edge from each non-root node to its root, preserving connectivity with fewer edges than nodes."""
        is_non_root = nodes != nodes[self.root]
        return pa.record_batch(
            {"node": nodes[is_non_root], "parent": nodes[self.root[is_non_root]]}
        )


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_star_edges(edge_buffer: list[np.ndarray]) -> pa.RecordBatch:
        nodes, endpoints = np.unique(
            np.hstack(edge_buffer).ravel(), return_inverse=True
        )
        forest = UnionFind(len(nodes))
        forest.link(*endpoints.reshape(2, -1))
        return forest.edges(nodes)

    edge_buffer, n_edges = [], 0
    for batch in batches:
        edge_buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        n_edges += batch.num_rows
        if n_edges >= EDGES_PER_TASK:
            yield build_star_edges(edge_buffer)
            edge_buffer, n_edges = [], 0
    if edge_buffer:
        yield build_star_edges(edge_buffer)


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``least_id`` in each node's connected component.

    ``edges`` holds undirected (``node``, ``parent``) pairs. ``nodes`` is read twice, so it should be materialized.
    """
    edges, n_edges = materialize_and_count(edges.select("node", "parent"))
    if not n_edges:
        return nodes.withColumn("component_id", F.col("least_id"))
    star_edges = materialize(
        edges.coalesce(-(-n_edges // EDGES_PER_TASK)).mapInArrow(_contract, EDGE_SCHEMA)
    )
    nodes_with_roots = nodes.join(
        find_connected_components(star_edges), "node", "left"
    ).withColumn("parent", F.coalesce("parent", "node"))
    component_ids = nodes_with_roots.groupBy("parent").agg(
        F.min("least_id").alias("component_id")
    )
    return skew_join(nodes_with_roots, component_ids, ["parent"]).drop("parent")
