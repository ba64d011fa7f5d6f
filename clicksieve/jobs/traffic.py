"""Batch jobs that write tables derived from traffic data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clicksieve.operators.reports import mark_suspect
from clicksieve.operators.rules import CombinedRule
from clicksieve.operators.sketches import merge_reach_summaries, build_reach_summaries
from clicksieve.plans.sizing import limit_task_size
from clicksieve.sinks.parquet import write_parquet
from clicksieve.sinks.snapshots import SnapshotTable
from clicksieve.sinks.table import Layout


def separate_suspect_traffic(
    actions: DataFrame,
    output: str,
    rule: CombinedRule = CombinedRule(),
    window_seconds: int = 300,
) -> DataFrame:
    """Write each action, with its window start, to ``verdict=clean`` or ``verdict=suspect`` in a new folder.

    Returns both partitions as a single DataFrame.
    """
    with limit_task_size(actions.sparkSession, actions.count()):
        return write_parquet(
            mark_suspect(actions, rule, window_seconds), output, "verdict"
        )


def store_reach_summaries(
    actions: DataFrame, table_path: str, write_name: str | None = None
) -> DataFrame:
    """Merge new actions into a table with one summary per category and day, and return all summaries.

    Passing ``write_name`` makes the write idempotent, no matter how much later it is retried.
    """
    new_summaries = build_reach_summaries(actions)
    summaries = SnapshotTable(
        actions.sparkSession, table_path, new_summaries.schema, Layout("day_start")
    )
    days = summaries.partitions_of(actions.select(actions["ts"].alias("day_start")))
    summaries.rewrite(
        lambda existing: merge_reach_summaries(existing.unionByName(new_summaries)),
        days,
        write_name,
    )
    return summaries.read()
