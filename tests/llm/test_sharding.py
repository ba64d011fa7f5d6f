"""Tests for histogram sort sharding: shard balance, key order and slot assignment."""

from __future__ import annotations

from collections import Counter, defaultdict
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from clicksieve.llm import queries, sharding
from tests.llm.corpus import EDGE_CASE_TEXTS, make_texts_df


def group_by_shard(rows) -> dict[int, list]:
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def test_skewed_keys_are_sorted_into_balanced_shards(spark):
    df = spark.range(20_000).selectExpr(
        "if(id % 3 = 0, id, -id * id * id * id) as key", "1 + id % 50 as size"
    )
    shards = group_by_shard(
        sharding.assign_shards(
            df, F.col("key"), F.col("size"), 7, tolerance=0.002
        ).collect()
    )
    assert [row.key for shard in shards.values() for row in shard] == sorted(
        row.key for row in df.collect()
    )
    assert [sum(row["size"] for row in shards[n]) for n in range(7)] == [
        pytest.approx(510_000 / 7, rel=0.002)
    ] * 7


def test_only_hot_key_is_split_across_shards(spark):
    docs = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 'hot', string(id % 2000)) as text"
    )
    keys = docs.select(
        sharding.grouped_key("text", "id").alias("key"), F.lit(1).alias("size"), "text"
    )
    ranges, _ = sharding.find_splitters(keys, 2, 0.5)
    assert max(key_range.rows for key_range in ranges) <= 30_000 / 8
    shards = group_by_shard(
        sharding.assign_shards(keys, F.col("key"), F.col("size"), 10).collect()
    )
    assert [len(shards[n]) for n in range(10)] == [pytest.approx(3000, rel=0.01)] * 10
    shards_per_text = Counter(
        text for shard in shards.values() for text in {row.text for row in shard}
    )
    assert [text for text, count in shards_per_text.items() if count > 1] == ["hot"]


def test_assign_shards_handles_nulls_duplicates_and_conflicting_columns(spark):
    values = [(None, None), (1, 10**9), (1, 10**9), (2**63 - 1, -5), (-(2**63), 0)]
    df = spark.createDataFrame(values, "k bigint, s bigint").selectExpr(
        "*", "'x' as shard", "7 as range", "8 as row"
    )
    sharded_df = sharding.assign_shards(df, F.col("k"), F.col("s"), 40)
    assert sharded_df.columns == ["k", "s", "shard", "range", "row", "slot"]
    shards = group_by_shard(sharded_df.collect())
    assert set(shards) <= set(range(40))
    assert [(row.k, row.range) for shard in shards.values() for row in shard] == [
        (key, 7) for key in (-(2**63), None, 1, 1, 2**63 - 1)
    ]


def test_write_shards_preserves_all_documents(spark, tmp_path):
    sharding.write_shards(
        make_texts_df(spark, EDGE_CASE_TEXTS), str(tmp_path / "shards"), 3
    )
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert len(group_by_shard(written_rows)) > 1
    assert sorted((row.doc_id, row.text) for row in written_rows) == list(
        enumerate(EDGE_CASE_TEXTS)
    )


def test_document_shards_are_complete_and_balanced(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    rows = queries.document_shards(spark, sample_dir).collect()
    expected = [
        (doc.doc_id, len(doc.text.encode()) + 16, crc32(doc.text.encode()), "bytes")
        for doc in docs
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    sizes = [
        sum(row["size"] for row in shard) for shard in group_by_shard(rows).values()
    ]
    assert (
        sizes
        == [pytest.approx(sum(sizes) / 40, abs=max(row["size"] for row in rows))] * 40
    )
