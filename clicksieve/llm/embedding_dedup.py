"""Near-duplicate detection for embeddings: find all pairs at or above a cosine threshold with dual cover trees.

For unit vectors, a cosine threshold is equivalent to a distance threshold. A node pair is pruned,
along with its descendants, if the centres are farther apart than that distance plus both covering radii.
If they are closer than that distance minus both radii, all descendant pairs match and are counted in bulk.
The result is exact. Pruning efficiency depends on the data: clustered vectors prune well, while
uniformly distributed high-dimensional vectors require comparing most pairs, at least by their projections.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.llm.batches import enumerate_members
from clicksieve.llm.components import UnionFind, with_component_ids
from clicksieve.llm.cover_tree import (
    CoverTree,
    NodePairs,
    BatchFilter,
    squared_norms,
    traverse_dual_tree,
)
from clicksieve.llm.vector_index import (
    Blocks,
    IndexSize,
    VectorSpace,
    block_pairs,
    build_block_trees,
    assign_to_anchors,
    is_finite,
    cogroup_block_pairs,
    replicate_to_block_pairs,
)
from clicksieve.plans.skew import skew_join
from clicksieve.plans.workspace import materialize

# Safety margin on every bound, so that rounding error never prunes a matching node pair.
_TOLERANCE = 1e-6


def _to_unit_length(vectors: np.ndarray) -> np.ndarray:
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors, -exponents)
    return scaled / np.sqrt(squared_norms(scaled))[:, None]


def _may_contain_match(
    cosines: np.ndarray, radii: np.ndarray | float, min_cosine: float
) -> np.ndarray:
    """Check whether two balls may contain a match, given the cosine of their centres and the sum of their radii."""
    return cosines >= 1 - 0.5 * (np.sqrt(2 - 2 * min_cosine) + _TOLERANCE + radii) ** 2


def _all_pairs_match(
    cosines: np.ndarray, radii: np.ndarray | float, min_cosine: float
) -> np.ndarray:
    """Check whether every vector in one ball is guaranteed to match every vector in the other."""
    max_distance = np.sqrt(2 - 2 * min_cosine) - _TOLERANCE - radii
    return cosines >= np.where(max_distance > 0, 1 - 0.5 * max_distance**2, np.inf)


def build_projection_filter(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> BatchFilter:
    """Build a filter that prunes node batches by covering radius, using a cheap upper bound on their cosines.

    Each centre is projected to its leading components plus the norm of the rest, in single precision.
    By the Cauchy-Schwarz inequality, the dot product of two projections is at least that of their centres.
    """
    n_leading = 3 * left.centre.shape[1] // 8
    rounding_error = (n_leading + 3) * float(np.finfo(np.float32).eps)

    def project(centres: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [centres[:, :n_leading], np.sqrt(squared_norms(centres[:, n_leading:]))]
        ).astype(np.float32)

    def can_prune(a: np.ndarray, b: np.ndarray) -> bool:
        radii = left.radius[a].max() + right.radius[b].max()
        # Projections rarely have a negative dot product, so the check is not worth running for radii this large.
        if _may_contain_match(0.0, radii, min_cosine):
            return False
        return not _may_contain_match(
            float((left_proj[a] @ right_proj[b].T).max()) + rounding_error,
            radii,
            min_cosine,
        )

    left_proj = project(left.centre)
    right_proj = project(right.centre)
    return can_prune


def find_candidate_leaf_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[NodePairs]:
    """Yield the leaf pairs whose balls may contain unit vectors with a similarity of at least ``min_cosine``."""

    def may_match(a: np.ndarray, b: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        return _may_contain_match(cosines, left.radii(a) + right.radii(b), min_cosine)

    return traverse_dual_tree(left, right, may_match)


class _TreePair:
    """The cover trees of a block pair within one task. Nodes are indexed consecutively, left tree first."""

    def __init__(self, space: VectorSpace, left: pa.Table, right: pa.Table):
        self._alone = left["left_block"][0] == left["right_block"][0]
        self.trees, self._rows = zip(
            *map(space.read_tree, [left] if self._alone else [left, right])
        )
        self.roots = [0] if self._alone else [0, left.num_rows]

    def column(self, name: str) -> pa.Array:
        return pa.concat_arrays([table[name].combine_chunks() for table in self._rows])

    def links(
        self, min_cosine: float, take_whole: Callable[..., None] | None = None
    ) -> Iterator[NodePairs]:
        """Yield each matching leaf pair once, except those under node pairs handled in bulk by ``take_whole``.

        The callback receives left nodes, right nodes and a mask of the pairs whose descendants all match.
        """
        left = self.trees[0]
        right = self.trees[-1]
        right_offset = self.roots[-1]

        def should_visit(
            a: np.ndarray, b: np.ndarray, cosines: np.ndarray
        ) -> np.ndarray:
            radii = left.radii(a) + right.radii(b)
            is_candidate = _may_contain_match(cosines, radii, min_cosine)
            if self._alone:
                is_candidate &= left.first_leaf[a] <= left.first_leaf[b]
            if take_whole and (cosines >= min_cosine).any():
                all_match = (
                    is_candidate
                    & (a != b + right_offset)
                    & _all_pairs_match(cosines, radii, min_cosine)
                )
                take_whole(a, b + right_offset, all_match)
                is_candidate &= ~all_match
            return is_candidate

        for a, b, cosines in traverse_dual_tree(
            left, right, should_visit, build_projection_filter(left, right, min_cosine)
        ):
            is_match = (cosines >= min_cosine) & (a != b + right_offset)
            yield a[is_match], b[is_match] + right_offset, cosines[is_match]


class _LinkAccumulator:
    """Tracks match counts and components for a tree pair. A node match covers all row pairs across both subtrees."""

    def __init__(self, tree_pair: _TreePair):
        self._meeting = tree_pair
        copies = tree_pair.column("copies").to_numpy()
        row_counts = (
            tree.over_leaves(np.add, copies[root + tree.leaves()])
            for tree, root in zip(tree_pair.trees, tree_pair.roots)
        )
        self._rows_below = np.concatenate(list(row_counts))
        self._forest = UnionFind(len(copies))
        self._links = np.zeros(len(copies), np.int64)

    def add_pairs(self, a: np.ndarray, b: np.ndarray) -> None:
        np.add.at(self._links, a, self._rows_below[b])
        np.add.at(self._links, b, self._rows_below[a])
        self._forest.link(a, b)

    def add_marked(self, a: np.ndarray, b: np.ndarray, mask: np.ndarray) -> None:
        """Add the pairs selected by ``mask``. Dense masks are summed by row and column to avoid enumerating pairs."""
        if np.count_nonzero(mask) <= a.size + b.size:
            coords = np.unravel_index(np.flatnonzero(mask), mask.shape)
            self.add_pairs(a.take(coords[0]), b.take(coords[-1]))
            return
        a, b = a.ravel(), b.ravel()
        self._links[a] += np.einsum("ij,j->i", mask, self._rows_below[b])
        self._links[b] += np.einsum("ij,i->j", mask, self._rows_below[a])
        while (
            unmerged := mask & (self._forest.root[a, None] != self._forest.root[b])
        ).any():
            rows = unmerged.any(axis=1)
            columns = unmerged.any(axis=0)
            self._forest.link(a[rows], b[unmerged.argmax(axis=1)[rows]])
            self._forest.link(a[unmerged.argmax(axis=0)[columns]], b[columns])

    def by_vector(self) -> pa.Table:
        """Propagate matches to the leaves and return each matched ``node`` with its ``parent`` and ``links`` count."""
        for tree, root in zip(self._meeting.trees, self._meeting.roots):
            frontier = np.zeros(1, np.int64)
            while len(frontier := frontier[tree.n_leaves[frontier] > 1]):
                parent_idx, child_offset = enumerate_members(tree.n_children[frontier])
                parents = root + frontier[parent_idx]
                frontier = tree.first_child[frontier[parent_idx]] + child_offset
                parent_counts = self._links[parents]
                self._links[root + frontier] += parent_counts
                self._forest.link(
                    parents[parent_counts > 0], root + frontier[parent_counts > 0]
                )
        nodes = self._meeting.column("node").to_numpy()
        is_leaf = self._meeting.column("n_leaves").to_numpy() == 1
        table = pa.table(
            {"node": nodes, "parent": nodes[self._forest.root], "links": self._links}
        )
        return table.filter(is_leaf & (self._links > 0))


def _is_valid_vector(vector: Column) -> Column:
    return is_finite(vector) & F.exists(vector, lambda x: x != 0)


def _vector_hash_columns() -> dict[str, Column]:
    """Build a 128-bit hash key for joining rows to their distinct vectors without shuffling the vectors."""
    return {
        name: F.xxhash64(F.lit(name), "vector")
        for name in ("digest_high", "digest_low")
    }


def _traverse_distinct_vectors(
    df: DataFrame,
    min_cosine: float,
    size: IndexSize,
    process_pair: Callable[[_TreePair], pa.Table],
    schema: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct vectors and the output of ``process_pair`` for each block pair that may contain a match."""
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must lie between -1 and 1")
    distinct_vectors = (
        df.filter(_is_valid_vector(F.col("vector")))
        .groupBy("vector")
        .agg(F.min("id").alias("least_id"), F.count("*").alias("copies"))
        .withColumns(_vector_hash_columns())
    )
    space, anchor_tree, distinct_vectors = assign_to_anchors(
        distinct_vectors, _to_unit_length, size
    )
    blocks = Blocks(distinct_vectors, anchor_tree, size)
    pairs = block_pairs(
        df.sparkSession,
        blocks,
        blocks,
        find_candidate_leaf_pairs(blocks.crown, blocks.crown, min_cosine),
    )
    pairs = pairs.filter(F.col("left_block") <= F.col("right_block"))
    trees = build_block_trees(
        distinct_vectors, space, blocks, "node", "least_id", "copies"
    )
    cross_block_pairs = pairs.filter(F.col("left_block") != F.col("right_block"))
    sides = replicate_to_block_pairs(
        trees, pairs, "left_block"
    ), replicate_to_block_pairs(trees, cross_block_pairs, "right_block")
    return distinct_vectors, cogroup_block_pairs(
        *sides, lambda left, right: process_pair(_TreePair(space, left, right)), schema
    )


def find_similar_pairs(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    size: IndexSize = IndexSize(),
) -> DataFrame:
    """Return all matching pairs of distinct vectors as ``first_id`` <= ``second_id`` with their ``cosine``.

    Identical vectors are deduplicated to their smallest id. Edge cases are handled as in ``near_duplicates``,
    which is the better choice when large clusters of near duplicates would produce too many pairs.
    """

    def list_matches(tree_pair: _TreePair) -> pa.Table:
        empty = np.zeros(0, np.int64)
        a, b, cosines = map(
            np.concatenate,
            zip((empty, empty, np.zeros(0)), *tree_pair.links(min_cosine)),
        )
        ids = tree_pair.column("least_id")
        return pa.table({"a": ids.take(a), "b": ids.take(b), "cosine": cosines})

    df = vectors.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.col(vector_column).alias("vector"),
    )
    _, matches = _traverse_distinct_vectors(
        df, min_cosine, size, list_matches, "a bigint, b bigint, cosine double"
    )
    ids = F.array_sort(F.array("a", "b"))
    return matches.select(ids[0].alias("first_id"), ids[1].alias("second_id"), "cosine")


def near_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    size: IndexSize = IndexSize(),
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` (its component's minimum id) and ``kept`` (it has that id).

    Cosine similarity is computed in double precision, and ``min_cosine`` is inclusive. Identical vectors are
    indexed once, and near duplicates are counted in bulk. Tasks emit one row per matched vector, not per pair.

    Null, empty and zero vectors never match, nor do vectors with a null or non-finite component.
    Shorter vectors are zero-padded. Duplicate rows match each other and are all returned. A row with
    a null id matches normally, but never supplies a ``component_id`` and is never kept. Other columns
    are ignored, and empty input produces empty output.
    """

    def count_matches(tree_pair: _TreePair) -> pa.Table:
        accumulator = _LinkAccumulator(tree_pair)
        for a, b, _ in tree_pair.links(min_cosine, take_whole=accumulator.add_marked):
            accumulator.add_pairs(a, b)
        return accumulator.by_vector()

    df = vectors.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.col(vector_column).alias("vector"),
    )
    distinct_vectors, matches = _traverse_distinct_vectors(
        df, min_cosine, size, count_matches, "node bigint, parent bigint, links bigint"
    )
    matches = materialize(matches)
    match_counts = distinct_vectors.select(
        "node", *_vector_hash_columns(), "least_id", "copies"
    ).join(matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
    components = with_component_ids(
        match_counts, matches.filter(F.col("node") != F.col("parent"))
    )
    component_id = F.coalesce("component_id", "id")
    # xxhash64 skips null elements, so an invalid vector could otherwise get the same join key as a valid one.
    join_keys = {
        name: F.when(F.col("can_link"), hash_column)
        for name, hash_column in _vector_hash_columns().items()
    }
    keyed_df = df.withColumn("can_link", _is_valid_vector(F.col("vector"))).withColumns(
        join_keys
    )
    return skew_join(keyed_df, components, [*join_keys], "left").select(
        F.col("id").alias(id_column),
        (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("id") == component_id, F.lit(False)).alias("kept"),
    )
