"""Tests comparing the cover-tree searches with brute-force results."""

from __future__ import annotations

from collections import Counter
from itertools import product

import numpy as np
import pytest

from clicksieve.llm import queries
from clicksieve.llm.cover_tree import build_tree, traverse_dual_tree
from clicksieve.llm.embedding_dedup import (
    find_candidate_leaf_pairs,
    near_duplicates,
    find_similar_pairs,
    build_projection_filter,
)
from clicksieve.llm.top_k import find_rankable_positions, top_k
from clicksieve.llm.vector_index import (
    Blocks,
    IndexSize,
    block_pairs,
    assign_to_anchors,
)
from tests.compare import assert_same_table, run_sql
from tests.llm.corpus import reference_component_ids

SMALL_BLOCKS = IndexSize(min_block_rows=100, max_block_bytes=100 * 12 * 8)
NAN, INFINITY = float("nan"), float("inf")


def create_embeddings_df(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>"
    ).coalesce(2)


def normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def cloud() -> np.ndarray:
    """Return loose clusters, a chain of similar vectors, near duplicates and exact duplicates, in random order."""
    rng = np.random.default_rng(0)
    clusters = rng.normal(size=(20, 8)).repeat(15, axis=0) + rng.normal(
        0, 0.25, (300, 8)
    )
    chain = np.pad(
        np.column_stack([np.cos(np.arange(12) * 0.25), np.sin(np.arange(12) * 0.25)]),
        ((0, 0), (0, 6)),
    )
    near_dups = rng.normal(size=8) + rng.normal(0, 0.01, (250, 8))
    return rng.permutation(
        np.vstack([clusters, chain, near_dups, clusters[:1].repeat(250, axis=0)])
    )


@pytest.mark.parametrize("dimensions", [1, 2, 40])
def test_tree_satisfies_nesting_covering_and_separation_invariants(dimensions):
    points = np.random.default_rng(dimensions).normal(size=(700, dimensions))
    tree, centre_idx = build_tree(points)
    leaf_points = points[centre_idx[tree.leaves()]]
    assert sorted(centre_idx[tree.leaves()]) == list(range(len(points)))
    for node in np.flatnonzero(tree.n_leaves > 1):
        descendants = leaf_points[tree.first_leaf[node] :][: tree.n_leaves[node]]
        children = tree.first_child[node] + np.arange(tree.n_children[node])
        child_scale = 2.0 ** (np.ceil(np.log2(tree.radius[node])) - 1)
        distances = np.linalg.norm(
            tree.centre[children, None] - tree.centre[children], axis=2
        )
        assert tree.radius[node] == pytest.approx(
            np.linalg.norm(descendants - tree.centre[node], axis=1).max()
        )
        assert centre_idx[children[0]] == centre_idx[node]
        assert (
            tree.radius[children].max() <= child_scale < distances[distances > 0].min()
        )


def test_unpruned_traversal_visits_every_pair_once():
    rng = np.random.default_rng(1)
    (left, left_idx), (right, right_idx) = (
        build_tree(rng.integers(0, 3, (n, 9)).astype(float)) for n in (300, 90)
    )
    batches = traverse_dual_tree(
        left, right, lambda a, b, products: np.ones(products.shape, bool)
    )
    assert sorted(
        np.concatenate([left_idx[a] * 90 + right_idx[b] for a, b, _ in batches])
    ) == list(range(300 * 90))


@pytest.mark.parametrize("dimensions", [2, 4, 8])
def test_pruned_traversal_visits_every_similar_pair_once(dimensions):
    points = normalize(
        np.random.default_rng(dimensions).normal(size=(1500, dimensions))
    )
    (left, left_idx), (right, right_idx) = build_tree(points[:1000]), build_tree(
        points[1000:]
    )
    visited = np.concatenate(
        [
            left_idx[a] * 500 + right_idx[b]
            for a, b, _ in find_candidate_leaf_pairs(left, right, 0.9)
        ]
    )
    cosines = (points[:1000] @ points[1000:].T).ravel()
    assert (
        sorted(visited[cosines[visited] >= 0.9])
        == np.flatnonzero(cosines >= 0.9).tolist()
    )


@pytest.mark.parametrize("dimensions", [16, 64, 700])
def test_projection_filter_prunes_distant_pairs_but_keeps_pairs_at_threshold(
    dimensions,
):
    rng = np.random.default_rng(dimensions)
    points = rng.normal(size=(40, dimensions))
    # Equal trailing components make the bound as tight as possible.
    points[20:, 3:] = points[20, 3:]
    tree, _ = build_tree(normalize(points))
    pairs = [
        (tree.leaves()[[a]], tree.leaves()[[b]]) for a in range(40) for b in range(a)
    ]
    for a, b in pairs:
        assert not build_projection_filter(
            tree, tree, (tree.centre[a] @ tree.centre[b].T).item()
        )(a, b)
    assert (
        np.mean([build_projection_filter(tree, tree, 0.95)(a, b) for a, b in pairs])
        > 0.7
    )


def test_blocks_of_distant_clusters_are_not_paired(spark):
    rng = np.random.default_rng(2)
    vectors = np.eye(12).repeat(100, axis=0) + rng.normal(0, 0.01, (1200, 12))
    vectors_df = create_embeddings_df(
        spark, list(enumerate(vectors.tolist()))
    ).withColumnRenamed("embedding", "vector")
    _, anchor_tree, vectors_df = assign_to_anchors(
        vectors_df, lambda x: x / np.linalg.norm(x, axis=1)[:, None], SMALL_BLOCKS
    )
    blocks = Blocks(vectors_df, anchor_tree, SMALL_BLOCKS)
    assert (
        block_pairs(
            spark,
            blocks,
            blocks,
            find_candidate_leaf_pairs(blocks.crown, blocks.crown, 0.95),
        ).count()
        == 12
    )


def reference_duplicates(vectors: np.ndarray) -> list[tuple]:
    adjacency = (normalize(vectors) @ normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = reference_component_ids(
        range(len(vectors)), zip(*np.nonzero(np.triu(adjacency)))
    )
    return [
        (n, adjacency[n].sum(), component, n == component)
        for n, component in enumerate(components)
    ]


def test_near_duplicates_match_brute_force(spark, cloud):
    vectors_df = create_embeddings_df(spark, list(enumerate(cloud.tolist())))
    assert sorted(
        near_duplicates(vectors_df, size=SMALL_BLOCKS).collect()
    ) == reference_duplicates(cloud)


def test_near_duplicates_match_brute_force_across_cluster_densities(spark):
    rng = np.random.default_rng(3)
    std_devs = (1e-9, 0.02, 0.09, 0.16, 0.22, 0.35)
    clusters = np.vstack(
        [
            rng.normal(size=32) + rng.normal(0, std_dev, (300, 32))
            for std_dev in std_devs
        ]
    )
    result_df = near_duplicates(
        create_embeddings_df(spark, list(enumerate(clusters.tolist()))),
        size=IndexSize(min_block_rows=400),
    )
    assert sorted(result_df.collect()) == reference_duplicates(clusters)


def test_find_similar_pairs_returns_every_match_between_distinct_vectors(spark, cloud):
    unique_idx = np.sort(np.unique(cloud, axis=0, return_index=True)[1])
    a, b = np.nonzero(
        np.triu(normalize(cloud[unique_idx]) @ normalize(cloud[unique_idx]).T >= 0.9, 1)
    )
    result_df = find_similar_pairs(
        create_embeddings_df(spark, list(enumerate(cloud.tolist()))),
        0.9,
        size=SMALL_BLOCKS,
    )
    assert sorted(result_df.drop("cosine").collect()) == list(
        zip(unique_idx[a], unique_idx[b])
    )


def test_near_duplicates_handles_edge_case_vectors(spark):
    unmatched = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, None],
        [NAN, 1.0],
        [NAN, 1.0],
        [INFINITY, 0.0],
    ]
    matched = [
        (20, [1e200, 0.0]),
        (21, [1e-200]),
        (22, [3.0, -0.0]),
        (22, [3.0, 0.0]),
        (None, [1.0, 0.1]),
    ]
    vectors_df = create_embeddings_df(
        spark, [*enumerate(unmatched), *matched]
    ).selectExpr("*", "1 as node", "1 as id", "1 as kept")
    expected = [(n, 0, n, True) for n in range(len(unmatched))] + [
        (n, 4, 20, n == 20) for n, _ in matched
    ]
    assert Counter(map(tuple, near_duplicates(vectors_df).collect())) == Counter(
        expected
    )

    # Spark's hash functions skip null elements, so all of these vectors have the same hash.
    collisions_df = create_embeddings_df(
        spark, list(enumerate([[1.0], [1.0], [1.0, None], [None, 1.0]]))
    )
    expected = [(0, 1, 0, True), (1, 1, 0, False), (2, 0, 2, True), (3, 0, 3, True)]
    assert sorted(map(tuple, near_duplicates(collisions_df).collect())) == expected


def test_top_k_matches_brute_force_and_breaks_ties_by_id(spark, cloud):
    quantized = np.floor(4 * cloud).astype(int)
    expected = [
        (query_id, rank, candidate_id, -score)
        for query_id in range(0, len(cloud), 3)
        for rank, (score, candidate_id) in enumerate(
            sorted(
                (-score, vec_id)
                for vec_id, score in enumerate(quantized @ quantized[query_id])
                if vec_id != query_id
            )[:7],
            1,
        )
    ]
    vectors_df = create_embeddings_df(spark, list(enumerate(cloud.tolist())))
    assert (
        sorted(
            top_k(
                vectors_df.filter("vec_id % 3 = 0"),
                vectors_df,
                7,
                scale=4,
                size=SMALL_BLOCKS,
            ).collect()
        )
        == expected
    )


@pytest.mark.parametrize("k", [1, 3])
def test_pruning_outranked_duplicates_does_not_change_top_k(k):
    rng = np.random.default_rng(k)
    points = rng.integers(-1, 2, (3000, 2)).astype(float)
    ids = rng.integers(0, 150, 3000)
    rankable = find_rankable_positions(points, ids, k)

    def reference_top_k(
        positions: np.ndarray, query: np.ndarray, query_id: int
    ) -> list[tuple]:
        positions = positions[ids[positions] != query_id]
        return sorted(zip(-points[positions] @ query, ids[positions]))[:k]

    assert len(rankable) <= 9 * (k + 1) * k
    for query, query_id in product(np.unique(points, axis=0), range(8)):
        assert reference_top_k(rankable, query, query_id) == reference_top_k(
            np.arange(len(ids)), query, query_id
        )


def test_top_k_handles_edge_case_vectors(spark):
    large = 2.0**30 + 1
    valid_rows = [
        (1, [large, -0.5]),
        (2, [large]),
        (2, [large]),
        (3, []),
        (4, [-1e300, 0.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [NAN, 1.0]),
        (8, [-INFINITY, 1.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = create_embeddings_df(spark, valid_rows + invalid_rows).selectExpr(
        "*", "0 as score", "0 as rank", "0 as point"
    )
    result_df = top_k(
        vectors_df.filter("vec_id in (1, 5, 6, 7)"), vectors_df, k=9, scale=1
    )
    square = (2**30 + 1) ** 2
    assert sorted(result_df.collect()) == [
        (1, 1, 2, square),
        (1, 2, 2, square),
        (1, 3, 3, 0),
        (1, 4, 4, -(2**63)),
    ]


def test_top_k_returns_no_rows_for_empty_corpus(spark):
    assert top_k(
        create_embeddings_df(spark, [(1, [1.0])]), create_embeddings_df(spark, [])
    ).isEmpty()


def test_best_inner_products_match_reference_sql(spark, sample_dir):
    expected = run_sql(queries.BEST_INNER_PRODUCTS_SQL, sample_dir)
    assert_same_table(queries.best_inner_products(spark, sample_dir), expected)
