"""Backfill, merge, correct and compact stored alert tables."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.functions.time import utc_day
from clicksieve.jobs.ingest import load_messages
from clicksieve.operators.alerts import (
    ALERT_KEY,
    STREAM_TTL,
    to_alert_writes,
    is_alive,
    last_write_time,
    get_latest_writes,
)
from clicksieve.operators.detectors import flagged_windows
from clicksieve.operators.profile import FIVE_MINUTES, Windowing
from clicksieve.operators.rules import CombinedRule
from clicksieve.plans.workspace import materialize, create_scratch_folder
from clicksieve.sinks.alerts import AlertStore
from clicksieve.sinks.parquet import write_parquet
from clicksieve.sinks.snapshots import KeyedTable, SnapshotTable
from clicksieve.sinks.table import Layout
from clicksieve.sources.topics import open_topic


def backfill(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    rule: CombinedRule = CombinedRule(),
    windowing: Windowing = FIVE_MINUTES,
    days: Collection[date] | None = None,
    quarantine: str | None = None,
) -> SnapshotTable:
    """Run the streaming job's detector over a topic's stored messages and write a table of ``ip`` and ``date``.

    Each UTC day partition with an action in the input is overwritten, even if it yields no alerts; others are kept.
    Pass ``days`` to prevent late events in a partial input from overwriting their day partitions.
    Rejected messages overwrite their arrival-day partitions in ``quarantine`` (default: ``<output>/_quarantine``).
    """
    actions, rejects = load_messages(
        open_topic(source).read(spark),
        create_scratch_folder(spark, "backfill") / "messages",
    )
    SnapshotTable(
        spark,
        quarantine or f"{output}/_quarantine",
        rejects.schema,
        Layout("arrived_at"),
    ).replace(rejects)

    alerts = flagged_windows(actions, rule, windowing).select(
        "ip", F.col("window_start").alias("date")
    )
    table = SnapshotTable(spark, output, alerts.schema, Layout("date"))
    if days is None:
        table.replace(
            alerts,
            table.partitions_of(
                actions.select(windowing.window()["start"].alias("date"))
            ),
        )
    else:
        table.replace(
            alerts.filter(utc_day("date").isin(list(days))),
            [day.isoformat() for day in days],
        )
    return table


def merge_new_alerts(
    store: AlertStore,
    actions: DataFrame,
    written_at: Column | None = None,
    ttl_seconds: int | None = STREAM_TTL,
    rule: CombinedRule = CombinedRule(),
    windowing: Windowing = FIVE_MINUTES,
) -> DataFrame:
    """Detect flagged windows in new actions and upsert their alerts into the store.

    Returns the merged store, with each row's ``outcome``: ``inserted``, ``updated`` or ``untouched``.
    """
    flagged = flagged_windows(actions, rule, windowing).select(
        "ip", F.col("window_start").alias("datets"), "reason"
    )
    new_writes = materialize(to_alert_writes(flagged, ttl_seconds, written_at))
    existing_keys = store.read().select(*ALERT_KEY, F.lit("updated").alias("outcome"))
    store.overwrite(new_writes)
    outcomes = (
        new_writes.select(*ALERT_KEY)
        .join(existing_keys, list(ALERT_KEY), "left")
        .fillna({"outcome": "inserted"})
    )
    return (
        store.read()
        .join(outcomes, list(ALERT_KEY), "left")
        .fillna({"outcome": "untouched"})
    )


def apply_corrections(table: KeyedTable, corrections: DataFrame) -> None:
    """Upsert ``added`` alerts and delete ``retracted`` alerts in a table keyed by ``ip`` and ``window_start``."""
    is_added = F.col("correction") == "added"
    table.upsert(corrections.filter(is_added), delete=corrections.filter(~is_added))


def compact(log: SnapshotTable, now: Column | datetime | None = None) -> DataFrame:
    """Keep only the latest write per alert key, dropping those expired at ``now`` (default: the last write time).

    Each day partition is replaced atomically, so an interrupted run loses no active alerts, and
    concurrent writes are preserved. Old rows and empty partitions are deleted from storage after
    the table's retention period. Returns write counts by outcome for each UTC day of ``datets``.
    """
    latest_writes = None

    def filter_active_writes(writes: DataFrame) -> DataFrame:
        nonlocal latest_writes
        is_active = is_alive(last_write_time(writes) if now is None else now)
        latest_writes = materialize(
            get_latest_writes(writes).withColumn("alive", is_active)
        )
        return latest_writes.filter("alive")

    log.rewrite(filter_active_writes)
    return latest_writes.groupBy(utc_day("datets").alias("alert_day")).agg(
        F.sum("writes").alias("writes"),
        F.sum(F.col("writes") - 1).alias("overwritten"),
        F.count_if(~F.col("alive")).alias("expired"),
        F.count_if("alive").alias("kept"),
    )


def publish(alerts: DataFrame, folder: str, time_column: str = "datets") -> DataFrame:
    """Write alerts to a new folder as plain Parquet that any reader can use, partitioned by UTC day."""
    return write_parquet(
        alerts.withColumn("day", utc_day(time_column)).hint("rebalance", "day"),
        folder,
        "day",
    )
