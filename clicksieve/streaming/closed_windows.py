"""Stateful detectors that aggregate across micro-batches and emit once, when a window closes.

A window closes once an action at least ``delay_seconds`` (the watermark delay) past its end has been
seen. Its state is then evicted, and late actions for it are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.models.bots import BotModel, score_windows
from clicksieve.operators.alerts import STREAM_TTL, to_alert_writes
from clicksieve.operators.cooldown import (
    NUMBERED_ALERT_SCHEMA,
    get_latest_alerts,
    apply_cooldown,
)
from clicksieve.operators.detectors import detect, flagged_windows
from clicksieve.operators.parsing import validate_messages
from clicksieve.operators.profile import (
    FIVE_MINUTES,
    WINDOW_KEY,
    Windowing,
    build_window_profile,
)
from clicksieve.operators.rules import CombinedRule, ThreeRules
from clicksieve.operators.sessions import find_flagged_sessions
from clicksieve.operators.sketches import estimate_category_spread
from clicksieve.sinks.alerts import AlertSink, AlertStore
from clicksieve.sinks.snapshots import KeyedTable
from clicksieve.sinks.table import AppendTable, Layout
from clicksieve.streaming.ingest import ActionStagingArea, foreach_action_batch
from clicksieve.streaming.micro_batch import SlotEvaluator
from clicksieve.streaming.runner import (
    WATERMARK_SECONDS,
    Job,
    foreach_stateful_batch,
    write_parquet_stream,
    with_watermark,
)


def start_window_detector(
    actions: DataFrame,
    checkpoint: str,
    sink: AlertSink,
    ttl_seconds: int | None = STREAM_TTL,
    *,
    rule: CombinedRule = CombinedRule(),
    windowing: Windowing = FIVE_MINUTES,
    delay_seconds: int = WATERMARK_SECONDS,
    every_seconds: int | None = None,
    name: str = "main",
) -> Job:
    """Write one alert to the sink for each closed window that violates the combined rule.

    Each alert includes the window's counts, with ``datets`` set to the window start and ``job`` to ``name``.
    """
    flagged_df = flagged_windows(
        with_watermark(actions, delay_seconds), rule, windowing
    ).withColumn("job", F.lit(name))

    def write_alerts(alerts_df: DataFrame, write_id: str) -> None:
        sink.add(
            to_alert_writes(
                alerts_df.withColumnRenamed("window_start", "datets"), ttl_seconds
            ),
            write_id,
        )

    return foreach_stateful_batch(
        flagged_df,
        "append",
        write_alerts,
        f"{checkpoint}/windows",
        name,
        every_seconds,
        reads_once=sink.reads_once,
    )


def start_fraud_job(
    messages: DataFrame,
    checkpoint: str,
    table: str | AlertSink,
    ttl_seconds: int | None = STREAM_TTL,
    *,
    max_lead_seconds: int | None = None,
    quarantine: str | None = None,
    judges: Sequence[SlotEvaluator] = (),
    every_seconds: int | None = None,
    name: str = "main",
    **options,
) -> Job:
    """Start the main job: parse messages, apply the combined rule, and store alerts with a TTL.

    ``table`` is the path of an ``AlertStore``, or any sink. ``options`` are passed to
    ``start_window_detector``. Set ``max_lead_seconds`` to quarantine actions whose event time is further
    ahead of their arrival time, since a single one would advance the watermark and close earlier windows.

    One query reads and parses the messages. It writes invalid ones to the ``quarantine`` table (default:
    ``<checkpoint>/quarantine``) and forwards the actions to a second query, which holds the window state,
    and to any evaluators in ``judges``. In drain mode, parsing finishes before this function returns.
    """
    spark = messages.sparkSession
    sink = table if isinstance(table, AlertSink) else AlertStore(spark, table)
    staging = ActionStagingArea(spark, f"{checkpoint}/actions")

    def forward_actions(actions: DataFrame, write_id: str) -> None:
        staging.send(actions, write_id)
        for evaluator in judges:
            evaluator.take(actions, write_id)

    validated_df = validate_messages(messages, max_lead_seconds)
    parser_job = foreach_action_batch(
        validated_df,
        forward_actions,
        checkpoint,
        f"{name}-parser",
        every_seconds,
        quarantine,
    )
    if every_seconds is None:
        parser_job.wait()
    for evaluator in judges:
        parser_job = evaluator.follow(parser_job)
    with parser_job.stopped_on_error():
        options |= {"every_seconds": every_seconds, "name": name}
        detector_job = start_window_detector(
            staging.actions(), checkpoint, sink, ttl_seconds, **options
        )
    return parser_job + staging.follow(detector_job, every_seconds)


def start_sliding_detector(
    actions: DataFrame,
    checkpoint: str,
    output: str,
    length_seconds: int = 300,
    slide_seconds: int = 100,
    *,
    rule: CombinedRule = CombinedRule(),
    delay_seconds: int = WATERMARK_SECONDS,
    every_seconds: int | None = None,
) -> Job:
    """Append sliding windows that violate the combined rule, to catch bursts that span window boundaries."""
    flagged_df = flagged_windows(
        with_watermark(actions, delay_seconds),
        rule,
        Windowing(length_seconds, slide_seconds),
    )
    alerts_df = flagged_df.select("ip", "window_start", "window_end", "actions")
    return write_parquet_stream(
        alerts_df, output, checkpoint, "sliding-alerts", every_seconds
    )


def start_three_rule_detector(
    actions: DataFrame,
    checkpoint: str,
    output: str,
    *,
    rules: ThreeRules = ThreeRules(),
    windowing: Windowing = FIVE_MINUTES,
    delay_seconds: int = WATERMARK_SECONDS,
    every_seconds: int | None = None,
) -> Job:
    """Append one alert per window and matched rule, regardless of micro-batch boundaries."""
    flagged_df = detect(with_watermark(actions, delay_seconds), rules, windowing)
    alerts_df = flagged_df.select("ip", "reason", F.col("window_end").alias("date"))
    return write_parquet_stream(
        alerts_df, output, checkpoint, "three-rule-alerts", every_seconds
    )


def start_spread_detector(
    actions: DataFrame,
    checkpoint: str,
    output: str,
    *,
    max_categories: int = CombinedRule.max_categories,
    windowing: Windowing = FIVE_MINUTES,
    delay_seconds: int = WATERMARK_SECONDS,
    every_seconds: int | None = None,
) -> Job:
    """Append the windows with too many categories, keeping one sketch of bounded size per open window."""
    alerts_df = estimate_category_spread(
        with_watermark(actions, delay_seconds), max_categories, windowing
    )
    return write_parquet_stream(
        alerts_df, output, checkpoint, "spread-alerts", every_seconds
    )


def start_session_detector(
    actions: DataFrame,
    checkpoint: str,
    output: str,
    *,
    rule: CombinedRule = CombinedRule(),
    gap_seconds: int = 300,
    delay_seconds: int = WATERMARK_SECONDS,
    every_seconds: int | None = None,
) -> Job:
    """Append each session that violates the combined rule, once its session window closes.

    Each task sorts all the actions it reads, so use ``limit_task_size`` when draining a large backlog.
    """
    alerts_df = find_flagged_sessions(
        with_watermark(actions, delay_seconds), rule, gap_seconds
    )
    return write_parquet_stream(
        alerts_df, output, checkpoint, "session-alerts", every_seconds
    )


def start_window_scoring(
    actions: DataFrame,
    checkpoint: str,
    output: str,
    model_path: str,
    *,
    windowing: Windowing = FIVE_MINUTES,
    delay_seconds: int = WATERMARK_SECONDS,
    every_seconds: int | None = None,
) -> Job:
    """Score every closed window with a saved window model and append the results."""
    model = BotModel.load(actions.sparkSession, model_path)
    scores_df = score_windows(
        build_window_profile(with_watermark(actions, delay_seconds), windowing), model
    )
    return write_parquet_stream(
        scores_df, output, checkpoint, "window-scores", every_seconds
    )


def start_cooldown_detector(
    actions: DataFrame,
    checkpoint: str,
    output: str,
    cooldown_seconds: int = STREAM_TTL,
    *,
    rule: CombinedRule = CombinedRule(),
    windowing: Windowing = FIVE_MINUTES,
    delay_seconds: int = WATERMARK_SECONDS,
    every_seconds: int | None = None,
) -> Job:
    """Append a numbered alert to an ``AppendTable`` for each flagged window, unless the IP is still in cooldown.

    Spark does not allow custom state after an aggregation, so each IP's latest alert is stored in a table
    under ``checkpoint``. Windows close in event-time order, and a replayed batch emits no new alerts.
    """
    spark = actions.sparkSession
    alerts_table = AppendTable(
        spark, output, NUMBERED_ALERT_SCHEMA, Layout("window_start")
    )
    state_layout = Layout(bucket_by="ip")
    state_table = KeyedTable(
        spark,
        f"{checkpoint}/last-alerts",
        NUMBERED_ALERT_SCHEMA,
        state_layout,
        ["ip"],
        retention_seconds=0,
    )

    def write_alerts(windows_df: DataFrame, write_id: str) -> None:
        emitted_df = alerts_table.append(
            apply_cooldown(
                windows_df,
                state_table.read_near(windows_df, write_id),
                cooldown_seconds,
            ),
            write_id,
        )
        state_table.upsert(get_latest_alerts(emitted_df), write=write_id)

    flagged_df = flagged_windows(
        with_watermark(actions, delay_seconds), rule, windowing
    ).select(*WINDOW_KEY)
    return foreach_stateful_batch(
        flagged_df,
        "append",
        write_alerts,
        f"{checkpoint}/stream",
        "cooldown-alerts",
        every_seconds,
    )
