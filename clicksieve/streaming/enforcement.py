"""Streaming jobs that maintain the alert store and filter live traffic against it."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.operators.blocking import block_periods, mark_blocked
from clicksieve.plans.workspace import cached, materialize
from clicksieve.sinks.alerts import AlertSink, AlertStore, ConsoleSink
from clicksieve.sinks.snapshots import ConcurrentRewriteError
from clicksieve.sinks.table import AppendTable, Layout
from clicksieve.streaming.runner import MaintenanceTask, Job, foreach_batch


def start_alert_upserts(
    writes: DataFrame,
    checkpoint: str,
    table: str | AlertSink,
    *,
    every_seconds: int | None = None,
) -> Job:
    """Upsert a stream of alert writes into an ``AlertStore``, or any sink. They may be duplicated or out of order."""
    sink = (
        table
        if isinstance(table, AlertSink)
        else AlertStore(writes.sparkSession, table)
    )
    return foreach_batch(writes, sink.add, checkpoint, "alert-upserts", every_seconds)


def start_expiring_store(
    writes: DataFrame,
    checkpoint: str,
    store: AlertStore,
    *,
    echo: bool = False,
    compact_every_seconds: int = 600,
    every_seconds: int | None = None,
) -> Job:
    """Stream alerts into a store and compact it to remove expired and superseded rows.

    Expiry is relative to the store's latest write. With a trigger interval, compaction runs in the background
    every ``compact_every_seconds``; in drain mode it runs at the end. ``echo`` also prints every alert.
    """

    def compact_store() -> None:
        # Conflicts are safe to ignore: the other rewrite left the partition consistent, and compaction reruns soon.
        with suppress(ConcurrentRewriteError):
            store.shed(store.clock())

    sink = ConsoleSink(then=store) if echo else store
    job = start_alert_upserts(writes, checkpoint, sink, every_seconds=every_seconds)
    return job + Job(
        [
            MaintenanceTask(
                compact_store, None if every_seconds is None else compact_every_seconds
            )
        ]
    )


def start_blocklist_filter(
    actions: DataFrame,
    writes: DataFrame | Callable[[], DataFrame],
    checkpoint: str,
    allowed_path: str,
    blocked_path: str,
    *,
    every_seconds: int | None = None,
) -> Job:
    """Route each action to the allowed or blocked table, based on whether its IP was blocked at event time.

    ``writes`` is the log of alert writes. Its block periods are computed once; pass a function
    that reads the log to recompute them for every batch.
    """
    allowed_table = AppendTable(
        actions.sparkSession, allowed_path, actions.schema, Layout("ts")
    )
    blocked_table = AppendTable(
        actions.sparkSession, blocked_path, actions.schema, Layout("ts")
    )
    static_periods_df = (
        materialize(block_periods(writes)) if isinstance(writes, DataFrame) else None
    )

    def route_batch(batch_df: DataFrame, write_id: str) -> None:
        periods_df = (
            block_periods(writes()) if static_periods_df is None else static_periods_df
        )
        with cached(mark_blocked(batch_df, periods_df)) as marked_df:
            allowed_table.append(marked_df.filter(~F.col("blocked")), write_id)
            blocked_table.append(marked_df.filter("blocked"), write_id)

    return foreach_batch(
        actions, route_batch, checkpoint, "blocklist-filter", every_seconds
    )
