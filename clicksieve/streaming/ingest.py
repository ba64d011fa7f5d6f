"""Streaming ingestion from the spool directory to the topic, and from the topic to an action table."""

from __future__ import annotations

import re
import time
from collections import deque
from datetime import datetime
from functools import partial
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from clicksieve.files import Folder, generate_temp_name
from clicksieve.functions.time import DAY
from clicksieve.functions.wire import ACTION_FIELDS, ACTION_SCHEMA
from clicksieve.jobs.ingest import land_once
from clicksieve.operators.parsing import (
    accepted,
    validate_messages,
    rejected,
    with_event_time,
)
from clicksieve.plans.workspace import cached
from clicksieve.sinks.snapshots import SnapshotTable
from clicksieve.sinks.table import AppendTable, Layout
from clicksieve.sources.spool import Spool
from clicksieve.sources.topics import Topic
from clicksieve.streaming.runner import (
    BatchHandler,
    MaintenanceTask,
    Job,
    foreach_batch,
)

_UNREADABLE_FILE_PATTERN = re.compile(r"FAILED_READ_FILE.*? reading file \S*/(\S+)\. ")


def start_relay(
    spool: Spool, topic: Topic, checkpoint: str, *, every_seconds: int | None = None
) -> Job:
    """Publish every line of each new spool file to a topic, unchanged, then archive the file.

    Unreadable files, such as corrupt archives, are quarantined with a warning.
    """

    def publish_deliveries(deliveries_df: DataFrame, write_id: str) -> None:
        for (delivery_id,) in deliveries_df.collect():
            while (lines_df := spool.lines(delivery_id)) is not None:
                try:
                    topic.publish(lines_df.select("arrived_at", "value"), delivery_id)
                    break
                except Py4JJavaError as error:
                    if not (match := _UNREADABLE_FILE_PATTERN.search(str(error))):
                        raise
                    spool.set_aside(delivery_id, unquote(match[1]))
            spool.retire(delivery_id)

    spool.take_in()
    job = foreach_batch(
        spool.deliveries(),
        publish_deliveries,
        f"{checkpoint}/deliveries",
        "spool-relay",
        every_seconds,
    )
    return (
        job
        if every_seconds is None
        else Job([MaintenanceTask(spool.take_in, every_seconds)]) + job
    )


class ActionStagingArea:
    """Passes parsed actions between queries through a staging directory, so that the topic is read only once.

    The downstream query receives complete upstream batches, in order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._folder.make()
        self._sent: deque[tuple[float, str]] = deque()

    def send(self, actions: DataFrame, write_id: str) -> None:
        if self._folder.exists(write_id):
            return
        temp_dir = generate_temp_name()
        try:
            actions.select(*ACTION_FIELDS).write.parquet(self._folder / temp_dir)
            self._folder.move(temp_dir, self._folder / write_id)
            self._sent.append((time.time(), write_id))
        finally:
            self._folder.remove(temp_dir)

    def actions(self) -> DataFrame:
        reader = self._spark.readStream.schema(ACTION_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return with_event_time(reader.parquet(self._folder.uri))

    def follow(self, consumer: Job, every_seconds: int | None) -> Job:
        """Return the consumer job plus a cleanup task that deletes this run's batches once it has committed them."""

        def delete_committed_batches() -> None:
            # The first progress report may be for a replayed batch. Later ones cover everything staged before them.
            trigger_times = [
                progress.timestamp.replace("Z", "+00:00")
                for progress in consumer.queries[0].recentProgress[1:]
            ]
            consumed_until = (
                datetime.fromisoformat(trigger_times[-1]).timestamp()
                if trigger_times
                else 0
            )
            while self._sent and (
                every_seconds is None or self._sent[0][0] < consumed_until
            ):
                write_id = self._sent[0][1]
                if len(self._sent) > 1:
                    self._folder.remove(self._sent.popleft()[1])
                    continue
                # The latest batch may be replayed after a crash, so keep its empty directory as a commit marker.
                for name in self._folder.names(write_id):
                    self._folder.remove(f"{write_id}/{name}")
                return

        return consumer + Job(
            [MaintenanceTask(delete_committed_batches, every_seconds)]
        )


def _open_quarantine_table(
    rejected_df: DataFrame, checkpoint: str, path: str | None
) -> SnapshotTable:
    """Open the quarantine table, partitioned by arrival date if available so that old partitions can be dropped."""
    layout = Layout("arrived_at" if "arrived_at" in rejected_df.columns else None)
    return SnapshotTable(
        rejected_df.sparkSession,
        path or f"{checkpoint}/quarantine",
        rejected_df.schema,
        layout,
    )


def foreach_action_batch(
    validated_df: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    name: str,
    every_seconds: int | None,
    quarantine: str | None = None,
) -> Job:
    """Call ``handler`` with the valid actions in each micro-batch of ``validate_messages`` output.

    Invalid messages go to the ``quarantine`` table (default: ``<checkpoint>/quarantine``). Each batch is parsed once.
    """
    quarantine_table = _open_quarantine_table(
        rejected(validated_df), checkpoint, quarantine
    )

    def route_batch(batch_df: DataFrame, write_id: str) -> None:
        with cached(batch_df):
            quarantine_table.append(rejected(batch_df), write_id)
            handler(accepted(batch_df), write_id)

    return foreach_batch(
        validated_df, route_batch, f"{checkpoint}/stream", name, every_seconds
    )


def start_ingest(
    messages: DataFrame,
    checkpoint: str,
    table: str,
    *,
    quarantine: str | None = None,
    span_seconds: int = DAY,
    every_seconds: int | None = None,
) -> Job:
    """Write each message's action to an ``AppendTable`` exactly once, however often or late it is redelivered.

    Messages are deduplicated against the target table, so no streaming state accumulates; see ``land_once``.
    Each batch scans the partitions covering its arrival times, so use a short ``span_seconds``, such as
    600, when running with a trigger interval.
    """
    validated_df = validate_messages(messages)
    target_table = AppendTable(
        messages.sparkSession,
        table,
        accepted(validated_df).schema,
        Layout("arrived_at", span_seconds),
    )
    return foreach_action_batch(
        validated_df,
        partial(land_once, target_table),
        checkpoint,
        "ingest",
        every_seconds,
        quarantine,
    )
