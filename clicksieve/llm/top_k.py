"""Exact maximum inner product search (MIPS) by dual-tree traversal of query and data cover trees.

For a query within r of a centre q and a vector within s of x, the score is at most
<q, x> + r|x| + s|q| + rs (Curtin and Ram, "Dual-Tree Fast Exact Max-Kernel Search", 2014). A node
pair is pruned when that bound is below the lowest k-th score among the node's queries. Queries and
data share one anchor tree. Each query first searches the data block at its own anchor. Its k-th
score there is the threshold (``bar``) used to prune block pairs, and then node pairs within them.

Identical vectors tie, so no bound can separate them. Each block's tree therefore indexes only the
duplicates that can win a tie-break, and many duplicates cost a query no more than a few vectors do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.llm.cover_tree import (
    CoverTree,
    NodePairs,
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
    aggregate_by_anchor,
    replicate_to_block_pairs,
)
from clicksieve.plans.workspace import materialize

_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1

# Integer sums are exact in double precision below this magnitude.
_EXACT_IN_DOUBLES = 2.0**52

# Pad radii by this fraction of the centre's norm so that rounding errors never prune a valid pair.
_TOLERANCE = 1e-12

# Prevents overflow when squaring. A product with a component this large far exceeds a 64-bit score anyway.
_MAX_COMPONENT = 1e100


def find_candidate_leaf_pairs(
    query_tree: CoverTree, data_tree: CoverTree, min_thresholds: np.ndarray
) -> Iterator[NodePairs]:
    """Yield leaf pairs that may reach the query node's entry in ``min_thresholds``, which can rise during iteration."""
    query_norms = np.sqrt(squared_norms(query_tree.centre))
    data_norms = np.sqrt(squared_norms(data_tree.centre))
    query_radii = query_tree.radius + _TOLERANCE * (query_norms + query_tree.radius)
    data_radii = data_tree.radius + _TOLERANCE * (data_norms + data_tree.radius)

    def may_match(a: np.ndarray, b: np.ndarray, products: np.ndarray) -> np.ndarray:
        max_gain = (
            query_radii[a] * (data_norms[b] + data_radii[b])
            + query_norms[a] * data_radii[b]
        )
        return products + max_gain >= min_thresholds[a]

    return traverse_dual_tree(query_tree, data_tree, may_match)


class _TopKAccumulator:
    """Tracks each query's top ``k`` candidates, and the threshold score and tie-break id for new candidates."""

    def __init__(self, k: int, bar: np.ndarray, bar_id: np.ndarray):
        self.k = k
        self.bar = bar.copy()
        self.bar_id = bar_id.copy()
        self.scores, self.ids = np.zeros((2, len(bar), k), np.int64)
        self.taken = np.zeros((len(bar), k), bool)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> bool:
        """Merge in the candidates that meet their query's threshold, and return whether any did."""
        qualifies = (scores > self.bar[query_idx]) | (
            (scores == self.bar[query_idx]) & (ids <= self.bar_id[query_idx])
        )
        if not qualifies.any():
            return False
        updated_queries = np.unique(query_idx[qualifies])
        row, rank = np.nonzero(self.taken[updated_queries])
        query_idx = np.concatenate([query_idx[qualifies], updated_queries[row]])
        ids = np.concatenate([ids[qualifies], self.ids[updated_queries[row], rank]])
        scores = np.concatenate(
            [scores[qualifies], self.scores[updated_queries[row], rank]]
        )
        order = np.lexsort((ids, ~scores, query_idx))
        rank = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        order = order[rank < self.k]
        rank = rank[rank < self.k]
        slots = query_idx[order], rank
        self.scores[slots], self.ids[slots], self.taken[slots] = (
            scores[order],
            ids[order],
            True,
        )
        full_queries = updated_queries[self.taken[updated_queries, -1]]
        self.bar[full_queries], self.bar_id[full_queries] = (
            self.scores[full_queries, -1],
            self.ids[full_queries, -1],
        )
        return True


def find_rankable_positions(points: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the row positions that remain after pruning duplicate points that can never rank in the top ``k``.

    Ties are broken by smaller id, and a query excludes at most one id. Among identical points, only
    the ``k`` + 1 smallest ids are therefore needed, each at most ``k`` times.
    """
    _, point_group = np.unique(
        points.view(f"V{points[0].nbytes}").ravel(), return_inverse=True
    )
    order = np.lexsort((ids, point_group))
    point_group, ids = point_group[order], ids[order]
    pair_group = np.cumsum(
        np.append(True, (point_group[1:] != point_group[:-1]) | (ids[1:] != ids[:-1]))
    )
    id_rank = pair_group - pair_group[np.searchsorted(point_group, point_group)]
    duplicate_rank = np.arange(len(pair_group)) - np.searchsorted(
        pair_group, pair_group
    )
    return np.sort(order[(id_rank <= k) & (duplicate_rank < k)])


def _exact_product(left: np.ndarray, right: np.ndarray) -> int:
    return min(
        _HIGHEST, max(_LOWEST, sum(int(x) * int(y) for x, y in zip(left, right)))
    )


def _thresholds_to_bounds(thresholds: np.ndarray) -> np.ndarray:
    return np.where(thresholds == _LOWEST, -np.inf, thresholds)


def _search(
    space: VectorSpace,
    query_nodes: pa.Table,
    data_nodes: pa.Table,
    k: int,
    exclude_self: bool,
) -> tuple[pa.Table, _TopKAccumulator]:
    """Search a data tree with a query tree, returning the query rows and their top ``k`` candidates."""
    (query_tree, query_nodes), (data_tree, data_nodes) = space.read_tree(
        query_nodes
    ), space.read_tree(data_nodes)
    query_leaves = query_nodes.take(query_tree.leaves())
    accumulator = _TopKAccumulator(
        k, query_leaves["bar"].to_numpy(), query_leaves["bar_id"].to_numpy()
    )
    query_ids = query_nodes["id"].to_numpy()
    data_ids = data_nodes["id"].to_numpy()
    query_norms = np.sqrt(squared_norms(query_tree.centre))
    data_norms = np.sqrt(squared_norms(data_tree.centre))
    min_thresholds = _thresholds_to_bounds(
        query_tree.over_leaves(np.minimum, accumulator.bar)
    )
    for a, b, products in find_candidate_leaf_pairs(
        query_tree, data_tree, min_thresholds
    ):
        if exclude_self:
            ids_differ = query_ids[a] != data_ids[b]
            a, b, products = a[ids_differ], b[ids_differ], products[ids_differ]
        needs_exact = query_norms[a] * data_norms[b] >= _EXACT_IN_DOUBLES
        scores = np.where(needs_exact, 0, products).astype(np.int64)
        scores[needs_exact] = [
            _exact_product(query_tree.centre[i], data_tree.centre[j])
            for i, j in zip(a[needs_exact], b[needs_exact])
        ]
        if accumulator.offer(query_tree.first_leaf[a], data_ids[b], scores):
            min_thresholds[:] = _thresholds_to_bounds(
                query_tree.over_leaves(np.minimum, accumulator.bar)
            )
    return query_leaves, accumulator


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    scale: float = 256,
    exclude_self: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    size: IndexSize = IndexSize(),
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as ``query_id``, ``rank``, the vector id and ``score``.

    Each component x is quantized to floor(``scale`` * x). The score is the integer inner product,
    clamped to the 64-bit range, and ties are broken by smaller id. With ``exclude_self``, a query
    does not match rows with its own id. Neither side is broadcast or collected.

    Rows with a null id or vector, or with a null or non-finite component, are skipped. Shorter vectors,
    including empty ones, are zero-padded. Duplicate vectors can occupy several ranks, and duplicate
    queries each get their own results. Other columns are ignored. If either input is empty, so is the output.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def select_valid_vectors(df: DataFrame, is_query: bool) -> DataFrame:
        projected_df = df.select(
            F.col(id_column).cast("bigint").alias("id"),
            F.col(vector_column).alias("vector"),
        )
        return projected_df.filter(
            F.col("id").isNotNull() & is_finite(F.col("vector"))
        ).withColumn("is_query", F.lit(is_query))

    def quantize(components: np.ndarray) -> np.ndarray:
        return np.floor(scale * np.clip(components, -_MAX_COMPONENT, _MAX_COMPONENT))

    def prune_duplicates(block: pa.Table) -> pa.Table:
        return block.take(
            find_rankable_positions(
                space.points(block["point"].combine_chunks()), block["id"].to_numpy(), k
            )
        )

    def compute_initial_thresholds(
        query_rows: pa.Table, data_nodes: pa.Table
    ) -> pa.Table:
        query_leaves, accumulator = _search(
            space, space.grow_tree(query_rows), data_nodes, k, exclude_self
        )
        query_columns = {
            name: query_leaves[name] for name in ("node", "id", "anchor", "point")
        }
        return pa.table(
            {**query_columns, "bar": accumulator.bar, "bar_id": accumulator.bar_id}
        )

    def find_candidates(query_nodes: pa.Table, data_nodes: pa.Table) -> pa.Table:
        query_leaves, accumulator = _search(
            space, query_nodes, data_nodes, k, exclude_self
        )
        query_leaves = query_leaves.select(["node", "id"]).take(
            np.nonzero(accumulator.taken)[0]
        )
        match_columns = {
            "id": accumulator.ids[accumulator.taken],
            "score": accumulator.scores[accumulator.taken],
        }
        return pa.table(
            {
                "node": query_leaves["node"],
                "query_id": query_leaves["id"],
                **match_columns,
            }
        )

    combined_df = select_valid_vectors(queries, True).unionByName(
        select_valid_vectors(vectors, False)
    )
    space, anchor_tree, assigned_df = assign_to_anchors(combined_df, quantize, size)
    data_df = assigned_df.filter(~F.col("is_query"))
    data_blocks = Blocks(data_df, anchor_tree, size)
    data_trees_df = build_block_trees(
        data_df, space, data_blocks, "id", needed=prune_duplicates
    )
    query_df = assigned_df.filter(
        F.col("is_query") & F.lit(bool(data_blocks.counts.any()))
    )
    query_blocks = Blocks(query_df, anchor_tree, size)

    initial_blocks = {
        "left_block": query_blocks.block(),
        "right_block": data_blocks.block(),
    }
    default_thresholds = {"bar": F.lit(_LOWEST), "bar_id": F.lit(_HIGHEST)}
    initial_query_df = query_df.select("node", "id", "anchor", "point").withColumns(
        initial_blocks | default_thresholds
    )
    initial_trees_df = replicate_to_block_pairs(
        data_trees_df,
        initial_query_df.select(*initial_blocks).distinct(),
        "right_block",
    )
    thresholds_schema = (
        "node bigint, id bigint, anchor bigint, point binary, bar bigint, bar_id bigint"
    )
    thresholds_df = materialize(
        cogroup_block_pairs(
            initial_query_df,
            initial_trees_df,
            compute_initial_thresholds,
            thresholds_schema,
        )
    )

    (anchor_thresholds,) = aggregate_by_anchor(thresholds_df, anchor_tree, F.min("bar"))
    min_thresholds = anchor_tree.over_leaves(
        np.minimum,
        np.where(
            query_blocks.counts > 0, _thresholds_to_bounds(anchor_thresholds), np.inf
        ),
    )
    anchor_pairs = find_candidate_leaf_pairs(
        query_blocks.crown, data_blocks.crown, min_thresholds
    )
    pairs_df = block_pairs(
        vectors.sparkSession, query_blocks, data_blocks, anchor_pairs
    )
    candidates_df = cogroup_block_pairs(
        replicate_to_block_pairs(
            build_block_trees(
                thresholds_df, space, query_blocks, "node", "id", "bar", "bar_id"
            ),
            pairs_df,
            "left_block",
        ),
        replicate_to_block_pairs(data_trees_df, pairs_df, "right_block"),
        find_candidates,
        "node bigint, query_id bigint, id bigint, score bigint",
    )
    rank_window = Window.partitionBy("node").orderBy(F.desc("score"), "id")
    ranked_df = candidates_df.withColumn("rank", F.row_number().over(rank_window))
    return ranked_df.filter(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_column), "score"
    )
