"""Helpers for passing text to NumPy in size-bounded batches and sizing the tasks that process them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.llm.expressions import sanitize_text

MEGABYTE = 1 << 20


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive items whose sizes total at most ``limit``. An oversized item gets its own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets, end_offsets[start] - sizes[start] + limit, "right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def text_batch_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    return batch_slices(pc.binary_length(texts).to_numpy(), max_bytes)


def map_texts(
    text: Column | str,
    batch_fn: Callable[[pa.Array], pa.Array],
    result_type: str,
    max_bytes: int = MEGABYTE,
) -> Column:
    """Apply ``batch_fn`` as an Arrow UDF to batches of about ``max_bytes``. Texts are never split or null."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in text_batch_slices(texts, max_bytes):
                yield batch_fn(texts[batch_slice])

    return F.arrow_udf(process_batches, result_type)(sanitize_text(text))


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' contiguous bytes, along with their boundary offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``to_byte_buffer``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return each item's start offset in a contiguous buffer, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between consecutive group offsets without copying their values."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


def enumerate_members(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each member's group index and its position within the group."""
    group_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        group_indices,
        np.arange(len(group_indices)) - sizes_to_offsets(sizes)[group_indices],
    )


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's total source size from plan statistics. Unknown sizes default to a very large value."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )


def spread(df: DataFrame, *sort_columns: str) -> DataFrame:
    """Repartition across cores if the input is small enough to be read by one task. Larger inputs are not shuffled.

    After repartitioning, row order within a partition is nondeterministic unless ``sort_columns`` are given.
    """
    spark = df.sparkSession
    source_bytes = estimate_source_bytes(df)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, source_bytes // MEGABYTE
    )
    fits_one_task = (
        source_bytes
        <= spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    if not fits_one_task or num_partitions < 2:
        return df
    repartitioned = df.repartition(num_partitions)
    return (
        repartitioned.sortWithinPartitions(*sort_columns)
        if sort_columns
        else repartitioned
    )
