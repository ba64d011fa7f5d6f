"""Partition sizing that keeps task size bounded as the input grows.

Spark sizes tasks by compressed bytes. An action takes about ten bytes compressed, but over a hundred during
a sort or aggregation, so a task of the default size would need gigabytes of memory.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from clicksieve.session import temporary_settings

ROWS_PER_TASK = 1_000_000

# Approximate compressed bytes per action in a file and in a shuffle, keyed by the setting that limits each.
_BYTES_PER_ROW = {
    "spark.sql.files.maxPartitionBytes": 8,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16,
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def estimate_task_count(spark: SparkSession, num_rows: int) -> int:
    """Return the number of tasks needed for ``num_rows`` rows, with at least one per core."""
    return max(spark.sparkContext.defaultParallelism, -(-num_rows // ROWS_PER_TASK))


def limit_task_size(spark: SparkSession, num_actions: int) -> AbstractContextManager:
    """Temporarily size scan and shuffle partitions for ``num_actions`` actions at about ``ROWS_PER_TASK`` each.

    A streaming query plans its file splits for each micro-batch, so await it inside the ``with`` block.
    """
    settings = {
        key: str(row_bytes * ROWS_PER_TASK) for key, row_bytes in _BYTES_PER_ROW.items()
    }
    num_tasks = estimate_task_count(spark, num_actions)
    if num_tasks > int(
        spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None)
        or spark.sparkContext.defaultParallelism
    ):
        settings[_SHUFFLE_PARTITIONS_KEY] = str(num_tasks)
    return temporary_settings(spark, settings)
