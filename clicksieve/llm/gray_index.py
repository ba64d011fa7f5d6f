"""Hamming-distance self-join of 64-bit fingerprints using a hierarchical index in Gray-code order.

Adjacent fingerprints in Gray-code order share many bits. Each index node covers a consecutive range
and stores a *mask* of the shared bits and the *pattern* of their values. Nodes are grouped recursively
(Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce",
2015). The search traverses pairs of nodes, accumulating the distance over the bits that each level
newly fixes on both sides. A pair of subtrees is pruned once that distance exceeds the threshold.

Upper nodes fix only a few leading bits, so the overall threshold alone would prune few of them. The
index is therefore built once per ``Rotation``, with much tighter thresholds on the leading bits. Each
block is then compared only with itself and its neighbours, so shuffle size is linear in the row count.

Upper levels are DataFrames traversed with joins. Levels within a block are NumPy arrays local to a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.llm.batches import to_byte_buffer
from clicksieve.llm.expressions import long_array
from clicksieve.plans.workspace import materialize, materialize_with_metrics

# Maximum number of sorted fingerprints per chunk.
CHUNK_ROWS = 16_384

# A task compares two blocks. Each block covers roughly one prefix value, capped at 2^8 chunks (32 MB).
_MAX_BLOCK_BITS = 8

# Nodes rarely fix bits beyond this many segments, so thresholds on later segments would prune nothing.
_LIMITED_SEGMENTS = 3

_LEAF_ROWS = 8
_FAN_OUT_IN_BLOCK = 4
_FAN_OUT_BITS_ABOVE = 5
_CHUNKS_PER_TASK = 256
_PAIRS_PER_STEP = 2048
_SIGN_BIT = np.uint64(1 << 63)


@dataclass(frozen=True)
class Rotation:
    """A bit rotation that makes segment ``number`` of ``max_distance`` + 1 the leading segment, or *prefix*.

    A matching pair has fewer differing bits than there are segments. Under some rotation it therefore
    has none in the prefix, at most one in the first two segments, at most two in the first three, and
    so on (Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search", 2018).
    """

    max_distance: int
    number: int

    def _border(self, n_segments: int) -> int:
        return 64 * (self.number + n_segments) // (self.max_distance + 1)

    @property
    def shift(self) -> int:
        """The left rotation applied to fingerprints, in bits."""
        return self._border(0)

    @property
    def tails(self) -> list[int]:
        """The number of bits after the first segment, after the first two segments, and so on."""
        max_segments = min(self.max_distance + 1, _LIMITED_SEGMENTS)
        return [
            64 + self.shift - self._border(n_segments)
            for n_segments in range(1, max_segments + 1)
        ]

    def undo(self, rotated: np.ndarray) -> np.ndarray:
        return _rotate_left(rotated, -self.shift)

    def admits(self, diff_bits: np.ndarray) -> np.ndarray:
        """Return whether each XOR of rotated fingerprints is within the thresholds of the leading segments."""
        return np.logical_and.reduce(
            [
                np.bitwise_count(diff_bits >> tail) <= n
                for n, tail in enumerate(self.tails)
            ]
        )

    def owns(self, diff_bits: np.ndarray) -> np.ndarray:
        """Return whether this is the first rotation to accept each XOR, to deduplicate pairs across rotations."""
        is_first = self.admits(diff_bits)
        for earlier in all_rotations(self.max_distance)[: self.number]:
            is_first &= ~earlier.admits(
                _rotate_left(diff_bits, earlier.shift - self.shift)
            )
        return is_first


def all_rotations(max_distance: int) -> list[Rotation]:
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63")
    return [Rotation(max_distance, index) for index in range(max_distance + 1)]


def _rotate_left(bits: np.ndarray, shift: int) -> np.ndarray:
    return bits << shift % 64 | bits >> -shift % 64


def gray_rank(fingerprint: Column) -> Column:
    """Return the fingerprint's rank in the reflected Gray code, offset into the signed 64-bit range."""
    shifts = F.lit([1, 2, 4, 8, 16, 32])
    rank = F.aggregate(
        shifts,
        fingerprint,
        lambda x, n: x.bitwiseXOR(F.call_function("shiftrightunsigned", x, n)),
    )
    return rank.bitwiseXOR(F.lit(-(1 << 63)))


class BlockIndex:
    """In-memory index over a block of fingerprints in Gray-code order.

    Levels are stored as arrays indexed by [child, parent]. Incomplete groups are padded with their last value.
    """

    def __init__(self, fingerprints: np.ndarray, capacity: int):
        self.size = len(fingerprints)
        self.leaves = self._runs(fingerprints, _LEAF_ROWS)
        self.levels: list[tuple[np.ndarray, np.ndarray, int]] = []
        and_bits = or_bits = self.leaves
        while _LEAF_ROWS * _FAN_OUT_IN_BLOCK ** len(self.levels) < capacity:
            n_nodes = and_bits.shape[1]
            and_bits = self._runs(np.bitwise_and.reduce(and_bits), _FAN_OUT_IN_BLOCK)
            or_bits = self._runs(np.bitwise_or.reduce(or_bits), _FAN_OUT_IN_BLOCK)
            self.levels.insert(0, (~(and_bits ^ or_bits), and_bits, n_nodes))

    @staticmethod
    def _runs(values: np.ndarray, length: int) -> np.ndarray:
        return np.ascontiguousarray(
            np.pad(values, (0, -len(values) % length), "edge").reshape(-1, length).T
        )


def find_close_positions(
    left: np.ndarray,
    right: np.ndarray,
    max_distance: int,
    rotation: Rotation | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (left, right) indices for the fingerprint pairs within ``max_distance``.

    If ``rotation`` is given, only pairs assigned to it are included. Comparing a block with itself
    yields each pair once.
    """
    left, right = left.view(np.uint64), right.view(np.uint64)
    is_self_join = left[0] == right[0]
    index_a, index_b = (
        BlockIndex(side, max(len(left), len(right))) for side in (left, right)
    )

    def pairwise(
        values_a: np.ndarray,
        a: np.ndarray,
        op: np.ufunc,
        values_b: np.ndarray,
        b: np.ndarray,
    ) -> np.ndarray:
        return op(values_a.take(a, axis=1)[:, None], values_b.take(b, axis=1)[None])

    def filter_child_pairs(
        is_close: np.ndarray, a: np.ndarray, b: np.ndarray, n_a: int, n_b: int
    ):
        flat_indices = np.flatnonzero(is_close)
        i, j, pair = np.unravel_index(flat_indices, is_close.shape)
        a = a[pair] * len(is_close) + i
        b = b[pair] * len(is_close) + j
        is_valid = (a <= b if is_self_join else a < n_a) & (b < n_b)
        return a[is_valid], b[is_valid], flat_indices[is_valid]

    def traverse(
        depth: int,
        a: np.ndarray,
        b: np.ndarray,
        counted_mask: np.ndarray,
        lower_bounds: np.ndarray,
    ):
        if depth == len(index_a.levels):
            distances = np.bitwise_count(
                pairwise(index_a.leaves, a, np.bitwise_xor, index_b.leaves, b)
            )
            if distances.min() <= max_distance:
                a, b, _ = filter_child_pairs(
                    distances <= max_distance, a, b, index_a.size, index_b.size
                )
                diff_bits = left[a] ^ right[b]
                is_match = (diff_bits != 0) & (
                    rotation is None or rotation.owns(diff_bits)
                )
                yield a[is_match], b[is_match]
            return
        (masks_a, patterns_a, n_a), (masks_b, patterns_b, n_b) = (
            index_a.levels[depth],
            index_b.levels[depth],
        )
        fixed_mask = pairwise(masks_a, a, np.bitwise_and, masks_b, b)
        diff_bits = pairwise(patterns_a, a, np.bitwise_xor, patterns_b, b) & fixed_mask
        lower_bounds = lower_bounds + np.bitwise_count(diff_bits & ~counted_mask)
        is_close = (lower_bounds <= max_distance) & (
            rotation is None or rotation.admits(diff_bits)
        )
        a, b, flat_indices = filter_child_pairs(is_close, a, b, n_a, n_b)
        frontier = a, b, fixed_mask.take(flat_indices), lower_bounds.take(flat_indices)
        for start in range(0, len(flat_indices), _PAIRS_PER_STEP):
            yield from traverse(
                depth + 1,
                *(values[start : start + _PAIRS_PER_STEP] for values in frontier),
            )

    return traverse(
        0,
        np.zeros(1, np.int64),
        np.zeros(1, np.int64),
        np.zeros(1, np.uint64),
        np.zeros(1, np.uint8),
    )


def _chunk_spans(prefixes: np.ndarray, chunk_rows: int) -> Iterator[slice]:
    """Yield chunk slices over sorted prefixes, splitting at prefix boundaries unless one prefix fills a chunk."""
    start = 0
    while start < len(prefixes):
        stop = start + chunk_rows
        if stop < len(prefixes) and prefixes[stop] != prefixes[start]:
            stop = int(np.searchsorted(prefixes, prefixes[stop]))
        yield slice(start, stop)
        start = stop


def build_sorted_chunks(
    fingerprints: DataFrame,
    rotations: list[Rotation],
    chunk_rows: int,
    n_partitions: int,
) -> tuple[DataFrame, int]:
    """Materialize sorted fingerprint chunks for each rotation.

    Return the chunks, whose ``node`` IDs increase in Gray-code order, and the bit width of those IDs.
    """

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = (
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        )
        rotation_ids, signed_ranks = np.hstack([np.zeros((2, 0), np.int64), *arrays])
        for rotation_id in np.unique(rotation_ids):
            ranks = (
                signed_ranks[rotation_ids == rotation_id].view(np.uint64) ^ _SIGN_BIT
            )
            sorted_values = (ranks ^ ranks >> 1).view(np.int64)
            tail = rotations[rotation_id].tails[0]
            prefixes = (ranks ^ _SIGN_BIT).view(np.int64) >> tail
            for chunk_id, span in enumerate(_chunk_spans(prefixes, chunk_rows)):
                chunk = sorted_values[span]
                key = {
                    "turn": rotation_id,
                    "task": TaskContext.get().partitionId(),
                    "number": chunk_id,
                }
                prefix_range = {
                    "first_lead": prefixes[span][0],
                    "last_lead": prefixes[span][-1],
                }
                bit_stats = {
                    "in_all": np.bitwise_and.reduce(chunk),
                    "in_any": np.bitwise_or.reduce(chunk),
                }
                yield pa.RecordBatch.from_pylist(
                    [{**key, **prefix_range, **bit_stats, "members": chunk.tobytes()}]
                )

    def rotate(rotation: Rotation) -> Column:
        return F.shiftleft("fingerprint", rotation.shift).bitwiseOR(
            F.shiftrightunsigned("fingerprint", -rotation.shift % 64)
        )

    bigint_columns = (
        "turn",
        "task",
        "number",
        "first_lead",
        "last_lead",
        "in_all",
        "in_any",
    )
    chunks = (
        fingerprints.select(
            F.posexplode(
                F.transform(F.array(*map(rotate, rotations)), gray_rank)
            ).alias("turn", "rank")
        )
        .repartitionByRange(n_partitions, "turn", "rank")
        .sortWithinPartitions("rank")
        .mapInArrow(
            chunk_partition,
            ", ".join(
                [*(f"{name} bigint" for name in bigint_columns), "members binary"]
            ),
        )
    )
    bounds = {name: F.zeroifnull(F.max(name)) + 1 for name in ("task", "number")}
    chunks, bounds = materialize_with_metrics(chunks, **bounds)
    node_id = F.col("task") * bounds["number"] + F.col("number")
    return (
        chunks.withColumn("node", node_id),
        (bounds["task"] * bounds["number"]).bit_length(),
    )


def find_candidate_block_pairs(
    chunks: DataFrame, rotations: list[Rotation], block_bits: int, node_bits: int
) -> DataFrame:
    """Traverse each rotation's index and return the block pairs ``a`` <= ``b`` not pruned by their fixed bits."""

    def build_level(shift: int, side: str) -> DataFrame:
        nodes = chunks.groupBy(
            "turn", F.shiftright("node", shift).alias(f"child_{side}")
        ).agg(
            F.bitwise_not(F.bit_and("in_all").bitwiseXOR(F.bit_or("in_any"))).alias(
                f"mask_{side}"
            ),
            F.bit_and("in_all").alias(f"pattern_{side}"),
            F.min("first_lead").alias(f"first_lead_{side}"),
            F.max("last_lead").alias(f"last_lead_{side}"),
        )
        return nodes.withColumn(
            side, F.shiftright(f"child_{side}", _FAN_OUT_BITS_ABOVE)
        )

    fixed_mask = F.col("mask_a").bitwiseAND(F.col("mask_b"))
    diff_bits = F.col("pattern_a").bitwiseXOR(F.col("pattern_b")).bitwiseAND(fixed_mask)
    lower_bound = F.col("differences") + F.bit_count(
        diff_bits.bitwiseAND(F.bitwise_not("counted"))
    )
    is_close = (lower_bound <= rotations[0].max_distance) & (
        F.col("first_lead_b") <= F.col("last_lead_a")
    )
    for threshold, tails in enumerate(zip(*(rotation.tails for rotation in rotations))):
        tail = F.get(long_array(tails), F.col("turn").cast("int")).cast("int")
        is_close &= (
            F.bit_count(F.call_function("shiftrightunsigned", diff_bits, tail))
            <= threshold
        )

    roots = chunks.sparkSession.range(0, len(rotations), 1, 1)
    pairs = roots.selectExpr(
        "id as turn", "0L as a", "0L as b", "0L as counted", "0 as differences"
    )
    for shift in reversed(
        range(block_bits, max(node_bits, block_bits + 1), _FAN_OUT_BITS_ABOVE)
    ):
        children = pairs.join(build_level(shift, "a"), ["turn", "a"]).join(
            build_level(shift, "b"), ["turn", "b"]
        )
        candidates = children.filter((F.col("child_a") <= F.col("child_b")) & is_close)
        pairs = candidates.select(
            "turn", "child_a", "child_b", fixed_mask, lower_bound
        ).toDF(*pairs.columns)
    return materialize(pairs.select("turn", "a", "b"))


def search_index(
    fingerprints: DataFrame,
    n_rows: int,
    max_distance: int,
    build_result: Callable[
        [np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]], pa.Table
    ],
    schema: str,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Index ``n_rows`` distinct ``fingerprint`` values and find each pair within ``max_distance`` exactly once.

    ``build_result`` is called for each block pair with its fingerprints and the indices of the matching pairs.
    """
    rotations = all_rotations(max_distance)

    def search_block_pair(group: pa.Table) -> pa.Table:
        group, rotation = group.sort_by("node"), rotations[group["turn"][0].as_py()]
        data, offsets = to_byte_buffer(group["members"].combine_chunks())
        values = data.view(np.uint64)
        n_left = offsets[np.equal(group["block"], group["a"]).sum()] // 8
        right_start = n_left % len(values)
        matches = find_close_positions(
            values[:n_left], values[right_start:], max_distance, rotation
        )
        return build_result(
            rotation.undo(values).view(np.int64),
            ((a, right_start + b) for a, b in matches),
        )

    n_chunks = 1 + len(rotations) * n_rows // chunk_rows
    cores = fingerprints.sparkSession.sparkContext.defaultParallelism
    # Blocks are small but CPU-intensive, so base the partition count on the number of chunks rather than bytes.
    n_partitions = max(min(n_chunks, cores), n_chunks // _CHUNKS_PER_TASK)
    chunks, node_bits = build_sorted_chunks(
        fingerprints, rotations, chunk_rows, n_partitions
    )
    chunks_per_prefix = (n_rows >> 64 // len(rotations)) // chunk_rows
    block_bits = min(chunks_per_prefix.bit_length(), _MAX_BLOCK_BITS)
    pairs = find_candidate_block_pairs(chunks, rotations, block_bits, node_bits)
    pair_blocks = pairs.withColumn(
        "block", F.explode(F.array_distinct(F.array("a", "b")))
    )
    blocks = chunks.select(
        "turn", "node", "members", F.shiftright("node", block_bits).alias("block")
    )
    joined = blocks.join(pair_blocks, ["turn", "block"])
    return (
        joined.repartition(2 * n_partitions, *pairs.columns)
        .groupBy(*pairs.columns)
        .applyInArrow(search_block_pair, schema)
    )
