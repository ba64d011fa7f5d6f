"""Detectors that evaluate each arrival batch independently, alerting within seconds without waiting for a window.

A batch is all messages in one epoch-aligned slot of ``arrived_at``. It is defined by the data, not by
trigger boundaries, so processing a backlog produces the same alerts as processing in real time.
"""

from __future__ import annotations

import logging
import threading
import time
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.files import Folder
from clicksieve.functions.time import floor_to, add_seconds, time_bucket_start
from clicksieve.operators.alerts import MICRO_BATCH_TTL, to_alert_writes
from clicksieve.operators.lateness import BATCH_SECONDS
from clicksieve.operators.parsing import validate_messages
from clicksieve.operators.profile import (
    FIVE_MINUTES,
    HUNDRED_SECONDS,
    Windowing,
    build_count_changelog,
    count_by_category,
    profile_aggs,
    merge_category_counts,
)
from clicksieve.operators.rules import NULL_RATIO_RULE, CombinedRule, Rule, ThreeRules
from clicksieve.plans.skew import skew_join
from clicksieve.plans.workspace import (
    materialize_and_count,
    materialize_with_metrics,
    scratch_scope,
)
from clicksieve.session import NUMERIC_TIMESTAMPS_CONF, temporary_settings
from clicksieve.sinks.alerts import AlertSink
from clicksieve.sinks.snapshots import SnapshotTable
from clicksieve.sinks.table import AppendTable, Layout
from clicksieve.streaming.ingest import foreach_action_batch
from clicksieve.streaming.runner import MaintenanceTask, Job

_ALERT_COLUMNS = ("batch_start", "ip", "datets", "reason")

# ``fetch`` is the sequence number of the fetch in which a slot was last evaluated, or null while pending.
# A single marker row with a null ip records the latest evicted slot.
_COUNTS_SCHEMA = (
    "batch_start timestamp, ip string, window struct<start timestamp, end timestamp>, category_id string, "
    "actions bigint, clicks bigint, views bigint, fetch bigint"
)

# Each evaluation task holds all of its count rows in memory.
_COUNT_ROWS_PER_TASK = 200_000

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SlotDetector:
    """Detector config for a micro-batch job. Alerts are tagged with ``name`` and timestamped at a window bound."""

    name: str
    rule: Rule
    windowing: Windowing
    dated_at: str


THREE_RULE_DETECTOR = SlotDetector(
    "three_rule", ThreeRules(), FIVE_MINUTES, "window_end"
)
ONE_PASS_DETECTOR = SlotDetector(
    "one_pass", NULL_RATIO_RULE, HUNDRED_SECONDS, "window_start"
)


class SlotEvaluator:
    """Counts actions per slot and writes each slot's alerts to a sink once the slot is complete.

    A slot is complete when every partition in a fetch has reached a later slot, when an ``availableNow``
    run ends, or when the source has been idle for one slot duration. Its state is retained for
    ``remembered_fetches`` more fetches; the latest slot is retained until a later one arrives. With 0,
    which suits a source ordered by arrival time, no state is retained for finished slots.

    Late data for a retained slot adds any new alerts and retracts those that no longer hold. Late data
    for an evicted slot cannot be evaluated: its counts are written to ``<checkpoint>/late`` with a warning.
    """

    def __init__(
        self,
        spark: SparkSession,
        detector: SlotDetector,
        checkpoint: str,
        sink: AlertSink,
        every_seconds: int | None,
        ttl_seconds: int | None = MICRO_BATCH_TTL,
        batch_seconds: int = BATCH_SECONDS,
        remembered_fetches: int = 2,
    ):
        self._detector = detector
        self._checkpoint = checkpoint
        self._sink = sink
        self._every_seconds = every_seconds
        self._ttl_seconds = ttl_seconds
        self._batch_seconds = batch_seconds
        self._remembered_fetches = remembered_fetches
        self._tallies = SnapshotTable(
            spark, f"{checkpoint}/tallies", _COUNTS_SCHEMA, retention_seconds=0
        )
        self._flushes = Folder(spark, f"{checkpoint}/flushes")
        self._one_at_a_time = threading.Lock()
        self._fetched_at = time.monotonic()
        self._flushed: str | None = None
        # An interrupted flush must be retried with exactly the same slots, before any new data is added.
        if (last_write_id := self._tallies.last_write("all")) and self._flushes.exists(
            last_write_id
        ):
            self.flush()

    def take(self, actions: DataFrame, write_id: str) -> None:
        """Append a fetch's counts and evaluate completed slots. An ``availableNow`` run evaluates only at its end."""
        slotted = actions.withColumn(
            "batch_start", time_bucket_start("arrived_at", self._batch_seconds)
        )
        # Co-locate rows by slot and ip so the counts compress well. Hot keys are salted by input partition.
        salted = slotted.withColumn("piece", F.spark_partition_id()).repartition(
            "batch_start", "ip", "piece"
        )
        counts = count_by_category(
            salted, self._detector.windowing, ["batch_start", "piece"]
        )
        with self._one_at_a_time:
            # Readers can only skip Parquet pages by slot if timestamps are stored as numbers.
            with temporary_settings(actions.sparkSession, NUMERIC_TIMESTAMPS_CONF):
                self._tallies.append(counts.withColumn("fetch", F.lit(None)), write_id)
            if self._every_seconds is not None:
                latest_slot = F.max(
                    floor_to(F.unix_seconds("arrived_at"), self._batch_seconds)
                ).alias("newest")
                by_partition = actions.groupBy(
                    *{"partition_id"}.intersection(actions.columns)
                ).agg(latest_slot)
                if (
                    complete_before := by_partition.agg(F.min("newest")).first()[0]
                ) is not None:
                    self._settle(write_id, complete_before)
            self._fetched_at = time.monotonic()

    def flush(self) -> None:
        """Evaluate all pending slots. Called when no more data has arrived."""
        with self._one_at_a_time, scratch_scope():
            last_write_id = self._tallies.last_write("all")
            if last_write_id in (None, self._flushed):
                return
            is_retry = self._flushes.exists(last_write_id)
            self._flushes.make(last_write_id)
            self._settle(f"end.{last_write_id}", None)
            self._flushed = self._tallies.last_write("all")
            if not is_retry:
                self._flushes.remove(last_write_id)

    def follow(self, job: Job) -> Job:
        """Extend ``job``, whose last query feeds this evaluator, to flush on completion and whenever it is idle."""

        def flush_if_idle() -> None:
            idle_seconds = time.monotonic() - self._fetched_at - self._every_seconds
            if (
                idle_seconds > self._batch_seconds
                and not job.queries[-1].status["isDataAvailable"]
            ):
                self.flush()

        return job + Job(
            [MaintenanceTask(self.flush, self._every_seconds, flush_if_idle)]
        )

    def _alerts(self, counts: DataFrame, max_rows: int, *keys: str) -> DataFrame:
        """Compute alerts from ``counts``, which has at most ``max_rows`` rows.

        The counts are pre-aggregated, so one shuffle serves both aggregation levels. Each window is
        shuffled as its offset from the slot and its length, which are much smaller than two timestamps.
        """
        slot, start_seconds, end_seconds = map(
            F.unix_seconds, ("batch_start", "window.start", "window.end")
        )
        encoded = counts.withColumns(
            {"window": start_seconds - slot, "length": end_seconds - start_seconds}
        )
        repartitioned = encoded.repartition(
            1 + max_rows // _COUNT_ROWS_PER_TASK, "batch_start", "ip", "window"
        )
        keys = ("batch_start", "length", *keys)
        start = add_seconds("batch_start", F.col("window"))
        profile = (
            merge_category_counts(repartitioned, keys)
            .groupBy(*keys, "ip", "window")
            .agg(*profile_aggs())
        )
        bounds = {
            "window_start": start,
            "window_end": add_seconds(start, F.col("length")),
        }
        flagged = self._detector.rule.alerts(profile.withColumns(bounds))
        return flagged.withColumnRenamed(self._detector.dated_at, "datets")

    def _stamped(self, alerts: DataFrame) -> DataFrame:
        return to_alert_writes(
            alerts.select(*_ALERT_COLUMNS, F.lit(self._detector.name).alias("job")),
            self._ttl_seconds,
        )

    def _settle(self, write_id: str, complete_before: int | None) -> None:
        """Evaluate pending slots before epoch second ``complete_before`` (all if ``None``) and evict expired slots."""
        state = self._tallies.read()
        write_id = f"{self._detector.name}.{write_id}"
        slot = F.unix_seconds("batch_start")
        fetch = F.col("fetch")
        is_marker = F.col("ip").isNull()
        is_due = (
            fetch.isNull()
            if complete_before is None
            else fetch.isNull() & (slot < complete_before)
        )
        is_even = slot % (2 * self._batch_seconds) == 0
        (
            first_due,
            last_evaluated,
            latest_slot,
            last_evicted,
            fetch_id,
            n_due,
            n_total,
            last_even,
            last_odd,
        ) = state.agg(
            F.min(F.when(is_due, slot)),
            F.max(F.when(fetch.isNotNull(), slot)),
            F.max(slot),
            F.max(F.when(is_marker, slot)),
            F.zeroifnull(F.max(fetch)) + 1,
            F.count_if(is_due),
            F.count("*"),
            F.max(F.when(is_due & is_even, slot)),
            F.max(F.when(is_due & ~is_even, slot)),
        ).first()
        if first_due is None:
            return
        counts = state.filter(~is_marker)
        if last_evaluated is None or first_due > last_evaluated:
            self._sink.add(
                self._stamped(self._alerts(counts.filter(is_due), n_due)), write_id
            )
            counts = counts.withColumn("touched", is_due)
            if self._remembered_fetches == 0 and None not in (last_even, last_odd):
                # The older of two due slots has expired, as have all earlier slots, so avoid reading them again.
                last_evicted = min(last_even, last_odd)
                start = F.col("batch_start")
                counts = counts.filter(
                    (start > F.timestamp_seconds(F.lit(last_evicted))) | start.isNull()
                )
        else:
            counts = self._revise(counts, n_total, is_due, last_evicted, write_id)
        counts = counts.withColumn(
            "fetch", F.when(F.col("touched"), fetch_id).otherwise(fetch)
        )
        is_expired = (
            fetch.isNotNull()
            & (fetch <= fetch_id - self._remembered_fetches)
            & (slot < latest_slot)
        )
        # Under steady traffic there is no slot between the last evicted and the latest, so the scan can be skipped.
        candidates = (
            counts.limit(0)
            if last_evicted == latest_slot - self._batch_seconds
            else counts.filter(is_expired)
        )
        evicted_through = F.timestamp_seconds(
            F.greatest(F.max(slot), F.lit(last_evicted))
        ).alias("batch_start")
        marker = candidates.agg(evicted_through, F.lit(fetch_id).alias("fetch"))
        self._tallies.replace(
            counts.filter(~is_expired).unionByName(marker, allowMissingColumns=True),
            write=write_id,
        )

    def _revise(
        self,
        counts: DataFrame,
        max_rows: int,
        is_due: Column,
        last_evicted: int | None,
        write_id: str,
    ) -> DataFrame:
        """Evaluate counts that may update already evaluated slots. Return the retained rows with a ``touched`` flag."""
        slots = counts.groupBy("batch_start").agg(
            F.bool_or(is_due).alias("touched"), F.max("fetch").alias("judged")
        )
        is_late = (
            F.col("judged").isNull()
            & F.col("touched")
            & (F.unix_seconds("batch_start") <= F.lit(last_evicted))
        )
        flagged = skew_join(counts, slots, ["batch_start"]).withColumn(
            "late", F.coalesce(is_late, F.lit(False))
        )
        counts, n_late = materialize_and_count(flagged, F.col("late"))
        if n_late:
            path = f"{self._checkpoint}/late"
            late_table = AppendTable(
                counts.sparkSession, path, _COUNTS_SCHEMA, Layout("batch_start")
            )
            late_table.append(
                merge_category_counts(counts.filter("late"), ["batch_start", "fetch"]),
                write_id,
            )
            _log.warning(
                "%d tallies came for slots that were finished, and were set aside in %s",
                n_late,
                path,
            )

        counts = counts.filter("not late")
        change = F.col("change")
        signed_alerts = self._alerts(
            build_count_changelog(
                counts.filter("touched").filter(~is_due), counts.filter(is_due)
            ),
            max_rows,
            "sign",
        )
        changes, metrics = materialize_with_metrics(
            signed_alerts.groupBy(*_ALERT_COLUMNS)
            .agg(F.sum("sign").alias("change"))
            .filter(change != 0),
            raised=F.count_if(change > 0),
            disproved=F.count_if(change < 0),
        )
        if metrics["raised"]:
            self._sink.add(self._stamped(changes.filter(change > 0)), write_id)
        if metrics["disproved"]:
            self._sink.withdraw(
                self._stamped(changes.filter(change < 0)), f"undo.{write_id}"
            )
        return counts


def start_three_rule_job(
    messages: DataFrame,
    checkpoint: str,
    sink: AlertSink,
    rules: ThreeRules = THREE_RULE_DETECTOR.rule,
    windowing: Windowing = THREE_RULE_DETECTOR.windowing,
    **options,
) -> Job:
    """Start a job that emits one alert per batch, ip, window and matched rule, timestamped at the window end.

    See ``start_micro_batch_job`` for the options.
    """
    detector = replace(THREE_RULE_DETECTOR, rule=rules, windowing=windowing)
    return start_micro_batch_job(messages, checkpoint, sink, detector, **options)


def start_one_pass_job(
    messages: DataFrame,
    checkpoint: str,
    sink: AlertSink,
    rule: CombinedRule = ONE_PASS_DETECTOR.rule,
    windowing: Windowing = ONE_PASS_DETECTOR.windowing,
    **options,
) -> Job:
    """Start a job that emits one alert per batch, ip and window matching the combined rule.

    Alerts are timestamped at the window start. See ``start_micro_batch_job`` for the options.
    """
    detector = replace(ONE_PASS_DETECTOR, rule=rule, windowing=windowing)
    return start_micro_batch_job(messages, checkpoint, sink, detector, **options)


def start_micro_batch_job(
    messages: DataFrame,
    checkpoint: str,
    sink: AlertSink,
    detector: SlotDetector,
    *,
    quarantine: str | None = None,
    every_seconds: int | None = None,
    **options,
) -> Job:
    """Evaluate each slot of a message stream and write alerts to a sink. Options are passed to ``SlotEvaluator``."""
    evaluator = SlotEvaluator(
        messages.sparkSession, detector, checkpoint, sink, every_seconds, **options
    )
    validated = validate_messages(messages)
    job = foreach_action_batch(
        validated, evaluator.take, checkpoint, detector.name, every_seconds, quarantine
    )
    return evaluator.follow(job)
