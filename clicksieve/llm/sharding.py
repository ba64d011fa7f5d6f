"""Build shards of nearly equal byte size with histogram sort (Kale and Krishnan, 1993). No Python runs on executors.

Only keys and sizes are aggregated. Each iteration proposes key boundaries (probes) and sums the exact
bytes below each one. Key ranges that contain an unresolved splitter are refined in the next iteration.
Once all splitters meet the tolerance, the full rows are shuffled once.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.llm.expressions import search_sorted, long_array
from clicksieve.plans.skew import add_optimizer_barrier, get_shuffle_partitions
from clicksieve.plans.workspace import materialize

# Approximate number of probes per iteration, divided among the key ranges that need refining.
PROBES_PER_STEP = 4096

_MEMBER_BITS = 24


class KeyRange(NamedTuple):
    """Key bounds, total size and count of the rows between two adjacent probes."""

    lowest: int
    highest: int
    size: int
    rows: int


def grouped_key(group: Column | str, member: Column | str) -> Column:
    """Build a hash key that orders groups pseudo-randomly and keeps each together unless a splitter divides it."""
    member_mask = (1 << _MEMBER_BITS) - 1
    return (
        F.xxhash64(group)
        .bitwiseAND(~member_mask)
        .bitwiseOR(F.xxhash64(member).bitwiseAND(member_mask))
    )


def _refine(keys: DataFrame, coarse_ranges: list[KeyRange]) -> list[KeyRange]:
    """Subdivide the given key ranges and compute the total size and row count of each subrange."""
    n_splits = max(8, PROBES_PER_STEP // len(coarse_ranges))
    probes = sorted(
        {
            low + (high - low + 1) * i // n_splits
            for low, high, *_ in coarse_ranges
            for i in range(n_splits)
        }
    )
    key = F.col("key")
    range_index = (
        search_sorted([key_range.lowest for key_range in coarse_ranges], key) - 1
    )
    histogram = (
        keys.filter(
            key
            <= F.get(
                long_array([key_range.highest for key_range in coarse_ranges]),
                range_index,
            )
        )
        .groupBy(search_sorted(probes, key))
        .agg(F.min(key), F.max(key), F.sum("size"), F.count("*"))
    )
    return [KeyRange(*row[1:]) for row in histogram.collect()]


def find_splitters(
    keys: DataFrame, n_shards: int, tolerance: float
) -> tuple[list[KeyRange], list[int]]:
    """Return the sorted key ranges and the index of each shard's first range.

    Ranges with more rows than an average shuffle partition are also refined, to avoid hot keys in the shuffle.
    """
    n_partitions = get_shuffle_partitions(keys.sparkSession)
    ranges, coarse_ranges = [], [KeyRange(-(1 << 63), (1 << 63) - 1, 0, 0)]
    while coarse_ranges:
        ranges = sorted(
            [*set(ranges).difference(coarse_ranges), *_refine(keys, coarse_ranges)]
        )
        byte_offsets = [0, *accumulate(key_range.size for key_range in ranges)]
        shard_size, rows_per_task = (
            byte_offsets[-1] / n_shards,
            sum(key_range.rows for key_range in ranges) / n_partitions,
        )
        shard_starts, to_refine = [0], {
            key_range for key_range in ranges if key_range.rows > rows_per_task
        }
        for target in (shard * shard_size for shard in range(1, n_shards)):
            upper_index = bisect_left(byte_offsets, target)
            shard_starts.append(
                min(
                    max(upper_index - 1, 0),
                    upper_index,
                    key=lambda i: abs(byte_offsets[i] - target),
                )
            )
            if (
                abs(byte_offsets[shard_starts[-1]] - target)
                > shard_size * tolerance / 2
            ):
                to_refine.add(ranges[upper_index - 1])
        coarse_ranges = sorted(
            key_range for key_range in to_refine if key_range.lowest < key_range.highest
        )
    return ranges, shard_starts


def assign_shards(
    df: DataFrame, key: Column, size: Column, n_shards: int, tolerance: float = 0.01
) -> DataFrame:
    """Range-partition rows by the integer ``key``, adding ``shard`` and a contiguous, zero-based ``slot`` in key order.

    Each shard's total ``size`` is within ``tolerance`` of the mean, except that rows with the same key
    cannot be split: a very large row, or a row and its duplicates, goes entirely to the nearer side of
    the boundary. Slots are derived from exact row counts, so no task has to hold a whole shard.

    Null keys and null or negative sizes are treated as 0. Existing ``shard`` and ``slot`` columns are
    replaced and all others preserved. With fewer rows than shards, or no rows, some shards are empty.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    keyed = df.select(
        F.zeroifnull(key.cast("bigint")).alias("key"),
        F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
        F.struct("*").alias("row"),
    )
    ranges, shard_starts = find_splitters(
        materialize(keyed.drop("row")), n_shards, tolerance
    )
    row_offsets = [0, *accumulate(key_range.rows for key_range in ranges)]
    shard_ids = [bisect_right(shard_starts, i) - 1 for i in range(len(ranges))]
    first_slots = [
        row_offsets[i] - row_offsets[shard_starts[shard]]
        for i, shard in enumerate(shard_ids)
    ]

    range_index = F.col("range")
    with_range = add_optimizer_barrier(keyed, ["key"]).withColumn(
        "range",
        search_sorted([key_range.lowest for key_range in ranges[1:]], F.col("key")),
    )
    shard = F.get(long_array(shard_ids), range_index).cast("int")
    slot = (
        F.get(long_array(first_slots), range_index)
        + F.row_number().over(Window.partitionBy(range_index).orderBy("key"))
        - 1
    )
    sharded = with_range.withColumn("slot", slot).select(
        F.col("row")
        .withField("shard", shard)
        .withField("slot", F.col("slot"))
        .alias("row")
    )
    return sharded.select("row.*")


def document_size(text: Column | str, overhead: int = 16) -> Column:
    """Return the UTF-8 byte length of the text (0 if null) plus the per-record ``overhead``."""
    return F.zeroifnull(F.octet_length(text)).cast("bigint") + overhead


def write_shards(
    docs: DataFrame,
    output_dir: str,
    n_shards: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Write documents to a new Parquet directory partitioned by shard, keeping identical texts adjacent."""
    sharded = assign_shards(
        docs, grouped_key(text_column, id_column), document_size(text_column), n_shards
    )
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
