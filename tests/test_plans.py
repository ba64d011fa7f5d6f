"""Test the skew-resistant primitives against brute-force reference implementations."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import combinations, islice
from random import Random

import pytest
from pyspark.sql import functions as F

from clicksieve.plans import skew
from clicksieve.plans.graph import find_bipartite_core, find_connected_components
from clicksieve.plans.ordered import (
    with_preceding_max,
    with_preceding_sum,
    with_previous_position,
)
from clicksieve.plans.set_join import (
    JoinTuning,
    OverlapThresholds,
    find_overlapping_sets,
)
from clicksieve.plans.workspace import (
    materialize_and_count,
    create_scratch_folder,
    scratch_scope,
    get_checkpoint_dir,
)
from tests.builders import make_df, rows


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.usefixtures("as_if_large")
def test_salted_join_matches_unsalted_join(spark, how):
    rng = Random(5)
    keys = ["hot"] * 6 + ["hot without partner"] * 3 + [None, *"abcdef"]
    facts = make_df(
        spark,
        "key string, at bigint",
        [(rng.choice(keys), rng.randrange(9)) for _ in range(90)],
    )
    lookup = make_df(
        spark,
        "key string, since bigint",
        [("hot", 2), ("hot", 6), ("a", 4), (None, 0), ("absent", 0)],
    )
    hot_keys = skew.find_hot_keys(facts.groupBy("key").count(), ["key"], "count")
    range_condition = F.col("at") >= F.col("since")
    expected = facts.join(
        lookup.toDF("other", "since"),
        (F.col("key") == F.col("other")) & range_condition,
        how,
    ).drop("other")
    assert hot_keys.count() >= 2
    assert rows(
        skew.salted_join(facts, lookup, ["key"], hot_keys, how, range_condition)
    ) == rows(expected)


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_distributes_duplicate_rows_across_partitions(spark):
    duplicates = spark.range(0, 6_400, 1, 64).select(
        F.least(F.col("id") + 1, F.lit(1)).alias("key")
    )
    hot_keys = skew.find_hot_keys(duplicates.groupBy("key").count(), ["key"], "count")
    joined = skew.salted_join(duplicates, spark.range(9).toDF("key"), ["key"], hot_keys)
    rows_per_partition = Counter(rows(joined.select(F.spark_partition_id())))
    assert rows_per_partition.total() == 6_400
    assert max(rows_per_partition.values()) < 6_400 / 3


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_preserves_rows_after_shuffle_output_loss(spark):
    facts = spark.range(0, 2_000, 1, 4).withColumn("key", F.col("id") % 2)
    hot_keys = skew.find_hot_keys(facts.groupBy("key").count(), ["key"], "count")
    row_iterator = skew.salted_join(
        facts, spark.range(9).toDF("key"), ["key"], hot_keys
    ).toLocalIterator()
    rows_before_loss = list(islice(row_iterator, 600))
    spark.sparkContext._jsc.sc().env().mapOutputTracker().removeOutputsOnHost(
        spark.conf.get("spark.driver.host")
    )
    assert sorted(row.id for row in [*rows_before_loss, *row_iterator]) == list(
        range(2_000)
    )


def test_previous_positions_are_found_across_blocks(spark):
    positions_by_key = {
        key: sorted(Random(key).sample(range(-90, 90), size))
        for key, size in enumerate([1, 5, 150])
    }
    input_df = make_df(
        spark,
        "key bigint, at bigint",
        [
            (key, pos)
            for key, positions in positions_by_key.items()
            for pos in positions
        ],
    )
    expected = [
        (key, pos, prev_pos)
        for key, positions in positions_by_key.items()
        for pos, prev_pos in zip(positions, [None, *positions])
    ]
    assert rows(with_previous_position(input_df, ["key"], "at", 8)) == expected


def test_running_aggregates_are_carried_across_blocks(spark):
    positions = sorted(Random(1).sample(range(-200, 200), 60))
    values = Random(2).choices(range(-50, 500), k=60)
    input_df = make_df(spark, "at bigint, value bigint", zip(positions, values))
    expected_sums = [(pos, sum(values[:index])) for index, pos in enumerate(positions)]
    expected_maxima = [
        (pos, max(values[:index], default=None)) for index, pos in enumerate(positions)
    ]
    assert (
        rows(with_preceding_sum(input_df, "at", 16, total="value"), "at", "total")
        == expected_sums
    )
    assert (
        rows(with_preceding_max(input_df, "at", 16, most="value"), "at", "most")
        == expected_maxima
    )


def test_finds_connected_components_of_chains_stars_and_cliques(spark):
    rng = Random(3)
    nodes = rng.sample(range(1000), 1000)
    chain = nodes[:500]
    star = nodes[500:800]
    clique = nodes[800:830]
    pair = nodes[830:832]
    edge_list = [
        *zip(chain, chain[1:]),
        *((max(star), leaf) for leaf in star),
        *combinations(clique, 2),
        tuple(pair),
    ]
    edges = make_df(
        spark,
        "node bigint, parent bigint",
        [(max(a, b), min(a, b)) for a, b in edge_list if a != b],
    )
    expected = [
        (node, min(component))
        for component in (chain, star, clique, pair)
        for node in component
        if node != min(component)
    ]
    assert rows(find_connected_components(edges)) == sorted(expected)


@pytest.mark.parametrize("seed", [1, 2])
def test_bipartite_core_matches_sequential_peeling(spark, seed):
    rng = Random(seed)
    edges = {(rng.randrange(120), rng.randrange(120)) for _ in range(420)}
    actual = find_bipartite_core(
        make_df(spark, "left bigint, right bigint", edges), {"left": 3, "right": 3}
    )
    while True:
        left_degrees, right_degrees = (
            Counter(edge[side] for edge in edges) for side in (0, 1)
        )
        edge_to_remove = next(
            (
                edge
                for edge in edges
                if left_degrees[edge[0]] < 3 or right_degrees[edge[1]] < 3
            ),
            None,
        )
        if edge_to_remove is None:
            break
        edges.remove(edge_to_remove)
    assert rows(actual, "left", "right") == sorted(edges)


def test_peeling_chain_does_not_rematerialize_core(spark, monkeypatch):
    core = [(left, right) for left in range(30) for right in range(30)]
    chain = [(100 + step // 2, 100 + (step + 1) // 2) for step in range(14)]
    materialized_counts = []

    def materialize_spy(edges):
        materialized, count = materialize_and_count(edges)
        materialized_counts.append(count)
        return materialized, count

    monkeypatch.setattr("clicksieve.plans.graph.materialize_and_count", materialize_spy)
    edges = make_df(spark, "left bigint, right bigint", core + chain)
    assert rows(find_bipartite_core(edges, {"left": 2, "right": 2})) == core
    assert len(materialized_counts) > 5 and max(materialized_counts[1:]) == len(chain)


def generate_skewed_sets() -> dict[int, set[int]]:
    """Generate sets over few tokens, with one token common to all, many exact and near duplicates, and one large set."""
    rng = Random(4)
    sets = [{0, *rng.sample(range(1, 25), rng.randrange(14))} for _ in range(90)]
    sets += [sets[index] ^ {rng.randrange(1, 40)} for index in range(40)]
    return dict(
        enumerate(sets + [max(sets, key=len)] * 12 + [{0, 1}] * 3 + [set(range(60))])
    )


BALANCES = [
    JoinTuning(),
    JoinTuning(small_group=2, tile=3, sortable_set=12),
    JoinTuning(small_group=4, tile=3, sortable_set=50, max_split_cost=float("inf")),
]


@pytest.mark.parametrize("balance", BALANCES)
@pytest.mark.parametrize(
    "overlap",
    [
        OverlapThresholds(min_shared=3),
        OverlapThresholds(min_jaccard=Fraction(4, 5), min_size=2),
    ],
)
def test_set_similarity_join_matches_brute_force(spark, overlap, balance):
    sets = generate_skewed_sets()
    members = make_df(
        spark,
        "id bigint, token bigint",
        [(set_id, token) for set_id in sets for token in sets[set_id]],
    )
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
        if min(len(sets[a]), len(sets[b])) >= overlap.min_size
        and len(sets[a] & sets[b])
        >= max(overlap.min_shared, overlap.min_jaccard * len(sets[a] | sets[b]))
    ]
    assert rows(find_overlapping_sets(members, overlap, balance)) == expected


def test_materialize_truncates_lineage_via_checkpoint_dir(spark):
    materialized, count = materialize_and_count(spark.range(5))
    assert count == 5
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in materialized.inputFiles()
    )


def test_scratch_scope_removes_only_its_own_folders(spark):
    existing_folder = create_scratch_folder(spark, "before")
    with scratch_scope():
        scoped_folder = create_scratch_folder(spark, "within")
        assert scoped_folder.exists()
    assert existing_folder.exists()
    assert not scoped_folder.exists()
