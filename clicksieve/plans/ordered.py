"""Ordered window calculations that avoid sorting all rows of a key in a single task.

Rows are partitioned into blocks by position. Each block is sorted independently, and only one or two
rows per block are shuffled to combine results across the blocks of a key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.functions.time import floor_to


def assign_blocks(
    df: DataFrame, position_col: str, block_size: int, lookback: int
) -> DataFrame:
    """Assign each row to its ``block``, and replicate it to the next block if that starts within ``lookback``.

    Calculations that look back no further than that can then run per block. Afterwards, drop the
    replicas by keeping only rows whose position is at or after the start of their block.
    """
    blocks = F.array(
        floor_to(position_col, block_size),
        floor_to(F.col(position_col) + lookback, block_size),
    )
    return df.withColumn("block", F.explode(F.array_distinct(blocks)))


def with_previous_position(
    df: DataFrame, keys: Sequence[str], position_col: str, block_size: int
) -> DataFrame:
    """Add ``previous``, the preceding position for the same key. Positions must be unique per key."""
    block_window = Window.partitionBy(*keys, "_block").orderBy(position_col)
    with_neighbors = df.withColumn(
        "_block", floor_to(position_col, block_size)
    ).withColumns(
        {
            "_before": F.lag(position_col).over(block_window),
            "_after": F.lead(position_col).over(block_window),
        }
    )
    is_first_in_block = F.col("_before").isNull()
    non_first_rows = with_neighbors.filter(~is_first_in_block).withColumn(
        "previous", F.col("_before")
    )
    first_rows = (
        with_neighbors.filter(is_first_in_block | F.col("_after").isNull())
        .withColumn(
            "previous",
            F.lag(position_col).over(Window.partitionBy(*keys).orderBy(position_col)),
        )
        .filter(is_first_in_block)
    )
    return non_first_rows.unionByName(first_rows).select(*df.columns, "previous")


def with_preceding_max(
    df: DataFrame, position_col: str, block_size: int, **value_cols: str
) -> DataFrame:
    """For each ``name="column"``, add the running maximum over all lower positions (null for the first row)."""
    return _with_preceding_aggregate(
        df, position_col, block_size, value_cols, F.max, F.greatest
    )


def with_preceding_sum(
    df: DataFrame, position_col: str, block_size: int, **value_cols: str
) -> DataFrame:
    """For each ``name="column"``, add the running sum over all lower positions."""
    return _with_preceding_aggregate(
        df,
        position_col,
        block_size,
        value_cols,
        F.sum,
        lambda local, offset: F.zeroifnull(local) + F.zeroifnull(offset),
    )


def _with_preceding_aggregate(
    df: DataFrame,
    position_col: str,
    block_size: int,
    value_cols: dict[str, str],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    with_blocks = df.withColumn("_block", floor_to(position_col, block_size))
    preceding_blocks = Window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy("_block")
        .orderBy(position_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_prefix_aggs = (
        with_blocks.groupBy("_block")
        .agg(*[aggregate(column).alias(name) for name, column in value_cols.items()])
        .select(
            "_block",
            *[
                aggregate(name).over(preceding_blocks).alias(f"_{name}")
                for name in value_cols
            ],
        )
    )
    return (
        with_blocks.withColumns(
            {
                name: aggregate(column).over(preceding_rows)
                for name, column in value_cols.items()
            }
        )
        .join(block_prefix_aggs, "_block")
        .select(
            *df.columns,
            *[
                combine(F.col(name), F.col(f"_{name}")).alias(name)
                for name in value_cols
            ],
        )
    )
