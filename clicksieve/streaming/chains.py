"""End-to-end pipelines that run a relay and detectors together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicksieve.operators.lateness import BATCH_SECONDS
from clicksieve.operators.profile import HUNDRED_SECONDS, Windowing
from clicksieve.operators.rules import ThreeRules
from clicksieve.sinks.alerts import AlertLog, AlertSink
from clicksieve.sources.spool import Spool
from clicksieve.sources.tables import BYTES_PER_TRIGGER
from clicksieve.sources.topics import FolderTopic, Topic
from clicksieve.streaming.closed_windows import start_fraud_job, start_window_detector
from clicksieve.streaming.ingest import start_relay
from clicksieve.streaming.micro_batch import (
    ONE_PASS_DETECTOR,
    THREE_RULE_DETECTOR,
    SlotEvaluator,
    start_three_rule_job,
)
from clicksieve.streaming.runner import Job, foreach_batch

_SLOT_DETECTORS_BY_NAME = {
    detector.name: detector for detector in (ONE_PASS_DETECTOR, THREE_RULE_DETECTOR)
}
DETECTORS = ("main", *_SLOT_DETECTORS_BY_NAME)


def _start_upstream_relay(
    spool: Spool, topic: Topic, checkpoint: str, every_seconds: int | None
) -> Job:
    """Start the relay. In drain mode, wait for it to finish so that the detectors see all of its messages."""
    relay = start_relay(
        spool, topic, f"{checkpoint}/relay", every_seconds=every_seconds
    )
    if every_seconds is None:
        relay.wait()
    return relay


def start_spool_to_alerts(
    spool: Spool,
    checkpoint: str,
    table: str | AlertSink,
    *,
    topic: Topic | None = None,
    rules: ThreeRules = ThreeRules(),
    windowing: Windowing = HUNDRED_SECONDS,
    quarantine: str | None = None,
    every_seconds: int | None = None,
) -> Job:
    """Relay log lines from a spool directory and evaluate the three rules on each batch to produce alerts.

    ``table`` is the path of an ``AlertLog``, or any sink. If ``topic`` is omitted, messages pass
    through ``<checkpoint>/topic`` and keep the arrival times of their source files.
    """
    topic = topic or FolderTopic(f"{checkpoint}/topic", remembered_days=7)
    sink = table if isinstance(table, AlertSink) else AlertLog(spool.spark, table)
    # A spool emits files in arrival order, so no state is needed for completed slots.
    options = {
        "quarantine": quarantine,
        "every_seconds": every_seconds,
        "remembered_fetches": 0,
    }
    with _start_upstream_relay(
        spool, topic, checkpoint, every_seconds
    ).stopped_on_error() as relay:
        messages = topic.subscribe(spool.spark, BYTES_PER_TRIGGER)
        return relay + start_three_rule_job(
            messages, f"{checkpoint}/three-rules", sink, rules, windowing, **options
        )


def start_all_detectors(
    spark: SparkSession,
    topic: Topic,
    checkpoint: str,
    store: AlertSink,
    *,
    spool: Spool | None = None,
    every_seconds: int | None = BATCH_SECONDS,
) -> Job:
    """Run all three detectors from one topic into one keyed store, plus the relay if ``spool`` is given.

    The topic is read and parsed once for all detectors. Each has its own alert TTL, which the store
    enforces. Invalid messages are written to ``<checkpoint>/main/quarantine``.
    """
    evaluators = [
        SlotEvaluator(spark, detector, f"{checkpoint}/{name}", store, every_seconds)
        for name, detector in _SLOT_DETECTORS_BY_NAME.items()
    ]
    relay = (
        _start_upstream_relay(spool, topic, checkpoint, every_seconds)
        if spool
        else Job([])
    )
    with relay.stopped_on_error():
        options = {"judges": evaluators, "every_seconds": every_seconds}
        return relay + start_fraud_job(
            topic.subscribe(spark), f"{checkpoint}/main", store, **options
        )


def open_shared_alert_table(spark: SparkSession, path: str) -> AlertLog:
    """Open the output table of ``start_shared_detector``, where ``job`` identifies each alert's detector."""
    return AlertLog(spark, path, "job string, batch_start timestamp")


def start_shared_detector(
    job_name: str,
    actions: DataFrame,
    checkpoint: str,
    table: str,
    *,
    every_seconds: int | None = None,
) -> Job:
    """Run one of the ``DETECTORS`` on typed actions, writing to a table that the others may write to concurrently.

    Each job has its own checkpoint and can run, stop and resume in a separate process. Actions are
    expected in arrival order, so no state is retained for completed slots.
    """
    if job_name not in DETECTORS:
        raise ValueError(f"the detectors are {', '.join(DETECTORS)}, not {job_name!r}")
    sink = open_shared_alert_table(actions.sparkSession, table)
    if job_name not in _SLOT_DETECTORS_BY_NAME:
        return start_window_detector(
            actions, checkpoint, sink, every_seconds=every_seconds
        )
    evaluator = SlotEvaluator(
        actions.sparkSession,
        _SLOT_DETECTORS_BY_NAME[job_name],
        checkpoint,
        sink,
        every_seconds,
        remembered_fetches=0,
    )
    return evaluator.follow(
        foreach_batch(
            actions, evaluator.take, f"{checkpoint}/stream", job_name, every_seconds
        )
    )
