"""A distributed cover tree index.

The top level is the *anchor tree*, a small tree over sampled *anchors*. Each vector is assigned to
its nearest anchor, whose covering radius is computed over all its vectors. Neighbouring anchors
share a *block* of bounded size, and a skewed anchor is split across several blocks. Each block has
its own tree, stored as one row per node. Traversing the anchor tree determines which block pairs
are compared in a task. The sample affects only pruning efficiency, never the results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.llm.batches import from_byte_buffer, to_byte_buffer, sizes_to_offsets
from clicksieve.llm.cover_tree import (
    CoverTree,
    NodePairs,
    build_tree,
    find_nearest_centres,
    squared_norms,
)
from clicksieve.llm.expressions import long_array
from clicksieve.llm.training import bounded_sample, hash_to_unit_interval
from clicksieve.plans.workspace import materialize, materialize_with_metrics

_TREE_STRUCTURE_FIELDS = ("first_child", "n_children", "first_leaf", "n_leaves")
_NODE_SCHEMA = ", ".join(
    [
        "position bigint",
        "radius double",
        *(f"{name} bigint" for name in _TREE_STRUCTURE_FIELDS),
    ]
)
_ANCHORS_PER_BLOCK = 32


@dataclass(frozen=True)
class IndexSize:
    """Size limits for blocks and the anchor sample. A task holds two blocks at a time."""

    min_block_rows: int = 8192
    max_block_bytes: int = 64 << 20
    max_anchors: int = 2048

    def block_rows(self, n_rows: int, width: int, n_cores: int) -> int:
        """Return the target number of rows per block.

        A block is replicated for every pair it belongs to, so blocks are as large as possible while
        still giving each core a few pairs.
        """
        target_rows = int(n_rows / (6 * n_cores) ** 0.5)
        return max(
            1,
            min(
                self.max_block_bytes // (8 * width),
                max(self.min_block_rows, target_rows),
            ),
        )


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and all its components are finite numbers."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), F.lit(False)
    )


@dataclass(frozen=True)
class VectorSpace:
    """Converts vectors to points. Vectors are stored and shuffled as raw bytes, and converted on use."""

    width: int
    component_type: str
    to_points: Callable[[np.ndarray], np.ndarray]

    def packed(self, vectors: pa.Array) -> pa.Array:
        """Serialize each vector to bytes, zero-padded to the common width."""
        matrix = np.zeros((len(vectors), self.width), self.component_type)
        is_present = (
            np.arange(self.width) < pc.list_value_length(vectors).to_numpy()[:, None]
        )
        matrix[is_present] = pc.list_flatten(vectors).to_numpy()
        offsets = np.arange(len(matrix) + 1) * self.width * matrix.itemsize
        return from_byte_buffer(matrix.view(np.uint8).ravel(), offsets).cast(
            pa.binary()
        )

    def points(self, packed: pa.Array) -> np.ndarray:
        return self.to_points(
            to_byte_buffer(packed)[0]
            .view(self.component_type)
            .reshape(-1, self.width)
            .astype(float)
        )

    def grow_tree(self, rows: pa.Table) -> pa.Table:
        """Build a cover tree and return one row per node, including the columns of the row at its centre."""
        tree, centre_indices = build_tree(self.points(rows["point"].combine_chunks()))
        nodes = rows.take(centre_indices).append_column(
            "position", pa.array(np.arange(len(centre_indices)))
        )
        for name in ("radius", *_TREE_STRUCTURE_FIELDS):
            nodes = nodes.append_column(name, pa.array(getattr(tree, name)))
        return nodes

    def read_tree(self, nodes: pa.Table) -> tuple[CoverTree, pa.Table]:
        """Deserialize the output of ``grow_tree``, returning the tree and its rows in node order."""
        nodes = nodes.sort_by("position")
        tree_fields = {
            name: nodes[name].to_numpy() for name in ("radius", *_TREE_STRUCTURE_FIELDS)
        }
        return (
            CoverTree(self.points(nodes["point"].combine_chunks()), **tree_fields),
            nodes,
        )


def assign_to_anchors(
    df: DataFrame, to_points: Callable[[np.ndarray], np.ndarray], size: IndexSize
) -> tuple[VectorSpace, CoverTree, DataFrame]:
    """Sample anchors and assign each row's ``vector`` to the nearest one.

    Returns the vector space defined by ``to_points``, the anchor tree and the materialized rows. In those
    rows, ``vector`` is replaced by a unique ``node``, a ``point``, an ``anchor`` and the ``distance`` to it.
    """
    numbered_df = df.withColumn("node", F.monotonically_increasing_id())
    materialized_df, metrics = materialize_with_metrics(
        numbered_df, count=F.count("*"), width=F.max(F.size("vector"))
    )
    n_rows = metrics["count"]
    is_float32 = dict(df.dtypes)["vector"] == "array<float>"
    space = VectorSpace(
        metrics["width"] or 1, "float32" if is_float32 else "float64", to_points
    )
    sample_size = min(
        size.max_anchors, 1 + n_rows * _ANCHORS_PER_BLOCK // size.min_block_rows
    )
    sample = bounded_sample(
        materialized_df, hash_to_unit_interval("node") * n_rows, sample_size
    )["vector"]
    anchor_tree, _ = build_tree(
        space.points(space.packed(sample if len(sample) else pa.array([[1.0]])))
    )
    anchors = anchor_tree.centre[anchor_tree.leaves()]

    @F.arrow_udf("point binary, anchor bigint, distance double")
    def find_nearest_anchor(vectors: pa.Array) -> pa.Array:
        packed = space.packed(vectors)
        points = space.points(packed)
        anchor_idx = find_nearest_centres(points, anchors)
        distance = np.sqrt(squared_norms(points - anchors[anchor_idx]))
        return pa.StructArray.from_arrays(
            [packed, anchor_idx, distance], ["point", "anchor", "distance"]
        )

    assigned_df = (
        materialized_df.withColumn("place", find_nearest_anchor("vector"))
        .select(*materialized_df.columns, "place.*")
        .drop("vector")
    )
    return space, anchor_tree, materialize(assigned_df)


def aggregate_by_anchor(
    df: DataFrame, anchor_tree: CoverTree, *aggregates: Column
) -> list[np.ndarray]:
    """Collect each aggregate as an array indexed by anchor, with zero for anchors that have no rows."""
    anchor_idx, *columns = (
        column.to_numpy()
        for column in df.groupBy("anchor").agg(*aggregates).toArrow().columns
    )
    arrays = [np.zeros(anchor_tree.n_leaves[0], column.dtype) for column in columns]
    for array, column in zip(arrays, columns):
        array[anchor_idx] = column
    return arrays


class Blocks:
    """Partitions rows into blocks. ``crown`` is the anchor tree with its radii expanded to cover those rows."""

    def __init__(self, df: DataFrame, anchor_tree: CoverTree, size: IndexSize):
        self.counts, radii = aggregate_by_anchor(
            df, anchor_tree, F.count("*"), F.max("distance")
        )
        self.crown = anchor_tree.widened(radii)
        total_rows = max(1, int(self.counts.sum()))
        max_block_rows = size.block_rows(
            total_rows,
            anchor_tree.centre.shape[1],
            df.sparkSession.sparkContext.defaultParallelism,
        )
        self._block_rows = ceil(total_rows / ceil(total_rows / max_block_rows))
        self._starts = np.minimum(sizes_to_offsets(self.counts)[:-1], total_rows - 1)

    def block(self) -> Column:
        """Return a row's block id, chosen by hash from the blocks that its anchor spans."""
        anchor = F.col("anchor").cast("int")
        start = F.get(long_array(self._starts), anchor)
        count = F.get(long_array(self.counts), anchor)
        return F.floor(
            (start + F.floor(hash_to_unit_interval("node", "anchor") * count))
            / self._block_rows
        )

    def spans(self, leaves: np.ndarray) -> np.ndarray:
        """Return the first and last block id for each of the given anchor tree leaves."""
        anchors = self.crown.first_leaf[leaves]
        starts = self._starts[anchors]
        return (
            np.column_stack([starts, starts + self.counts[anchors] - 1])
            // self._block_rows
        )


def block_pairs(
    spark: SparkSession, left: Blocks, right: Blocks, anchor_pairs: Iterable[NodePairs]
) -> DataFrame:
    """Return the distinct ``left_block``, ``right_block`` pairs for the anchor pairs that remain after pruning."""
    spans = [np.zeros((0, 4), np.int64)]
    for a, b, _ in anchor_pairs:
        both_nonempty = (left.counts[left.crown.first_leaf[a]] > 0) & (
            right.counts[right.crown.first_leaf[b]] > 0
        )
        spans.append(
            np.hstack([left.spans(a[both_nonempty]), right.spans(b[both_nonempty])])
        )
    column_names = ["first_left", "last_left", "first_right", "last_right"]
    distinct_spans = (
        pa.table(list(np.vstack(spans).T), column_names)
        .group_by(column_names)
        .aggregate([])
    )
    return (
        spark.createDataFrame(distinct_spans)
        .withColumn("left_block", F.explode(F.sequence("first_left", "last_left")))
        .select(
            "left_block",
            F.explode(F.sequence("first_right", "last_right")).alias("right_block"),
        )
        .distinct()
    )


def build_block_trees(
    df: DataFrame,
    space: VectorSpace,
    blocks: Blocks,
    *payload_columns: str,
    needed: Callable[[pa.Table], pa.Table] = lambda block: block,
) -> DataFrame:
    """Build a tree per ``block`` over the rows selected by ``needed``, and materialize it for reuse across tasks."""
    blocked_df = df.select(blocks.block().alias("block"), "point", *payload_columns)
    schema = f"{blocked_df.schema.toDDL()}, {_NODE_SCHEMA}"
    return materialize(
        blocked_df.groupBy("block").applyInArrow(
            lambda block: space.grow_tree(needed(block)), schema
        )
    )


def replicate_to_block_pairs(
    trees_df: DataFrame, pairs_df: DataFrame, join_key: str
) -> DataFrame:
    """Replicate each tree's rows for every block pair whose ``join_key`` column matches its block."""
    return trees_df.withColumnRenamed("block", join_key).join(pairs_df, join_key)


def cogroup_block_pairs(
    left_df: DataFrame,
    right_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup both sides by block pair and apply ``func`` to each pair's left and right rows."""

    def group_by_block_pair(df: DataFrame):
        # Both sides may share lineage. Re-alias the columns to avoid ambiguous self-join references.
        return df.toDF(*df.columns).groupBy("left_block", "right_block")

    return (
        group_by_block_pair(left_df)
        .cogroup(group_by_block_pair(right_df))
        .applyInArrow(func, schema)
    )
