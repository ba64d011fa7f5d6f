"""Tests for SimHash fingerprints, the Gray-order index and near-duplicate groups against brute-force references."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from clicksieve.llm import components, queries, simhash
from clicksieve.llm.gray_index import (
    all_rotations,
    find_candidate_block_pairs,
    find_close_positions,
    gray_rank,
    search_index,
    build_sorted_chunks,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    prose,
    reference_component_ids,
    make_texts_df,
    evaluate_column,
)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = Counter(
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    )
    hashes = [
        (xxhash.xxh64_intdigest(shingle.encode(), 42), count)
        for shingle, count in shingles.items()
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(n for h, n in hashes if h >> bit & 1) > shingles.total()
    )


def reference_groups(ids: list[int], texts: list[str]) -> list[tuple]:
    fingerprints = list(map(plain_fingerprint, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(ids)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    return sorted(zip(ids, fingerprints, reference_component_ids(ids, edges)))


def generate_clustered_fingerprints(count: int) -> np.ndarray:
    rng = np.random.default_rng(count)
    flip_masks = np.packbits(rng.random((count, 64)) < 0.04).view(np.int64)
    return np.unique(
        rng.choice(rng.integers(-(2**63), 2**63 - 1, 1 + count // 30), count)
        ^ flip_masks
    )


def brute_force_pairs(fingerprints: np.ndarray, max_distance: int) -> list[tuple]:
    distances = np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
    return sorted(
        zip(
            *(
                fingerprints[indices]
                for indices in np.nonzero(np.triu(distances <= max_distance, 1))
            )
        )
    )


def test_fingerprints_match_reference_on_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "One Two three",
        "one two three four",
        "one two three four five",
        "a " + " " * 3_000_000 + "b",
    ]
    actual = evaluate_column(spark, texts, simhash.fingerprint("text"))
    assert [value % 2**64 for value in actual] == list(map(plain_fingerprint, texts))


def test_gray_rank_inverts_gray_code(spark):
    ranks = [0, 1, 2, 3, 12345, 2**63 - 1, 2**63, 2**64 - 1]
    codes = np.array([rank ^ rank >> 1 for rank in ranks], np.uint64).view(np.int64)
    actual = (
        spark.createDataFrame(pa.table({"code": codes}))
        .select(gray_rank(F.col("code")))
        .collect()
    )
    assert [rank + 2**63 for (rank,) in actual] == ranks


@pytest.mark.parametrize("max_distance", [0, 1, 4, 9])
@pytest.mark.parametrize("count", [1, 7, 33, 1500])
def test_single_block_search_finds_each_close_pair_once(count, max_distance):
    fingerprints = generate_clustered_fingerprints(count)
    actual = [
        pair
        for a, b in find_close_positions(fingerprints, fingerprints, max_distance)
        for pair in zip(fingerprints[a], fingerprints[b])
    ]
    assert sorted(actual) == brute_force_pairs(fingerprints, max_distance)


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3, 4])
def test_each_xor_mask_within_max_distance_belongs_to_exactly_one_rotation(
    max_distance,
):
    bit_combinations = (
        bits
        for count in range(max_distance + 1)
        for bits in combinations([1 << n for n in range(64)], count)
    )
    xor_masks = np.fromiter(map(sum, bit_combinations), np.uint64)
    owner_counts = sum(
        rotation.owns(xor_masks << rotation.shift | xor_masks >> -rotation.shift % 64)
        for rotation in all_rotations(max_distance)
    )
    assert (owner_counts == 1).all()


def find_pairs_with_index(
    spark, fingerprints: np.ndarray, max_distance: int, chunk_rows: int
) -> list[tuple]:
    def build_pairs_table(fingerprints, edges):
        endpoints = fingerprints[np.hstack([np.zeros((2, 0), int), *edges])]
        return pa.table({"a": endpoints.min(axis=0), "b": endpoints.max(axis=0)})

    df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    return sorted(
        search_index(
            df,
            len(fingerprints),
            max_distance,
            build_pairs_table,
            "a bigint, b bigint",
            chunk_rows,
        ).collect()
    )


@pytest.mark.parametrize(
    ("max_distance", "chunk_rows"), [(4, 37), (4, 5), (0, 100), (1, 100), (9, 8)]
)
def test_multi_block_search_finds_each_close_pair_once(spark, max_distance, chunk_rows):
    fingerprints = generate_clustered_fingerprints(1500)
    assert find_pairs_with_index(
        spark, fingerprints, max_distance, chunk_rows
    ) == brute_force_pairs(fingerprints, max_distance)


def test_search_handles_shared_prefix_spanning_many_blocks(spark):
    fingerprints = np.unique(generate_clustered_fingerprints(600) | -1 << 48)
    assert find_pairs_with_index(
        spark, fingerprints, 4, chunk_rows=25
    ) == brute_force_pairs(fingerprints, 4)


@pytest.mark.parametrize("count", [10_000, 80_000])
def test_candidate_block_pairs_scale_linearly(spark, count):
    rotations = all_rotations(4)
    chunks, height = build_sorted_chunks(
        spark.range(count).select(F.xxhash64("id").alias("fingerprint")),
        rotations,
        200,
        4,
    )
    assert (
        find_candidate_block_pairs(chunks, rotations, 0, height).count()
        <= chunks.count() + 3
    )


def test_rejects_out_of_range_max_distance():
    with pytest.raises(ValueError, match="max_distance"):
        all_rotations(64)


def test_groups_match_brute_force(spark):
    rng = Random(0)
    originals = [prose(rng, n_words=300) for _ in range(12)]
    texts = [
        f"{text} {prose(rng, n_words=rng.randint(0, 12))}" for text in originals * 12
    ] + [originals[0]] * 80
    texts += [None, "", "  "]
    rng.shuffle(texts)
    actual = simhash.near_duplicates(
        make_texts_df(spark, texts), simhash.SimHashConfig(chunk_rows=16)
    ).collect()
    expected = reference_groups(list(range(len(texts))), texts)
    assert (
        sorted(
            (doc_id, fingerprint % 2**64, group)
            for doc_id, fingerprint, group in actual
        )
        == expected
    )


def test_simhash_groups_match_reference_on_sample_corpus(spark, sample_dir):
    ids, texts = zip(
        *spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", group)
        for doc_id, fingerprint, group in reference_groups(ids, texts)
    ]
    assert sorted(queries.simhash_groups(spark, sample_dir).collect()) == expected


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (3, "a b"),
        (2, "A  b"),
        (2, "A  b"),
        (5, None),
        (6, ""),
        (7, "c"),
        (None, "c"),
        (None, "d"),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr(
        "*", "8 as row", "9 as component_id"
    )
    deduplicated_df = simhash.drop_near_duplicates(docs.coalesce(2))
    assert deduplicated_df.columns == docs.columns
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(
        (*rows[n], 8, 9) for n in (1, 3, 5, 6, 7)
    )


def test_rows_with_same_id_are_deduplicated_by_text(spark, as_if_large):
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (2, "b"),
        (2, "c"),
        (3, "c"),
        (3, "c"),
        (4, "d"),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(2)
    )
    assert sorted(deduplicated_df.collect()) == [(1, "a"), (2, "b"), (2, "c"), (4, "d")]


def test_dropping_few_duplicates_does_not_shuffle_texts(spark, sample_dir):
    deduplicated_df = simhash.drop_near_duplicates(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    assert (
        "Exchange hashpartitioning"
        not in deduplicated_df._jdf.queryExecution().executedPlan().toString()
    )


def test_connected_components_merge_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 10)
    chain = Random(0).sample(range(-30, 30), 60)
    edges = spark.createDataFrame(
        list(zip(chain, chain[1:])), components.EDGE_SCHEMA
    ).repartition(4)
    nodes = spark.range(-30, 31).selectExpr("id as node", "100 - id as least_id")
    assert Counter(
        row.component_id
        for row in components.with_component_ids(nodes, edges).collect()
    ) == {71: 60, 70: 1}
