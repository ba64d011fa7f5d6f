"""Tests for the jobs' shuffle volume and rows per task, using synthetic traffic."""

from __future__ import annotations

from itertools import takewhile
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clicksieve.jobs.traffic import separate_suspect_traffic
from clicksieve.queries import streams, tuning
from clicksieve.queries.common import read_stored_actions
from clicksieve.session import temporary_settings
from clicksieve.sinks.alerts import AlertLog, FunctionSink
from clicksieve.sinks.parquet import write_parquet
from clicksieve.streaming.closed_windows import start_window_detector
from clicksieve.streaming.micro_batch import ONE_PASS_DETECTOR, SlotEvaluator
from tests.builders import (
    T0,
    StreamInputFolder,
    make_actions_df,
    make_actions,
    make_arrow_table,
    make_category_views,
    rows,
    write_tables,
)
from tests.compare import assert_same_table, run_sql

VISITS = [
    row for ip in range(100) for row in make_category_views(f"ip {ip}", 20, T0 + 7 * ip)
]


@pytest.fixture
def stages_of(spark):
    """Provide a helper that runs a function and returns the metrics of the Spark stages it triggered."""
    jvm_context = spark.sparkContext._jsc.sc()

    def iter_stages_newest_first():
        jvm_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            jvm_context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    def capture_stages(func) -> list:
        last_stage_id = next(
            (stage.stageId() for stage in iter_stages_newest_first()), -1
        )
        func()
        return list(
            takewhile(
                lambda stage: stage.stageId() > last_stage_id,
                iter_stages_newest_first(),
            )
        )

    return capture_stages


@pytest.fixture
def backlog_dir(spark, tmp_path, monkeypatch):
    """Write 4,000 actions per core, target 1,000 rows per task and scale down AQE's minimum partition size to match."""
    monkeypatch.setattr("clicksieve.plans.sizing.ROWS_PER_TASK", 1_000)
    seconds = range(4_000 * spark.sparkContext.defaultParallelism)
    actions = [
        row
        for n in seconds
        for row in make_actions(
            f"ip {n // 8}", "click" if n % 100 < 50 else "view", 1, T0 + n
        )
    ]
    pq.write_table(
        make_arrow_table("ad_actions", actions),
        tmp_path / "ad_actions.parquet",
        row_group_size=250,
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    ):
        yield str(tmp_path)


def max_rows_per_task(stages: list) -> float:
    """Return the highest mean number of rows read per task among the stages that sort or aggregate."""
    sort_or_agg_stages = [stage for stage in stages if stage.peakExecutionMemory()]
    return max(
        (stage.inputRecords() + stage.shuffleReadRecords()) / stage.numTasks()
        for stage in sort_or_agg_stages
    )


def count_shuffled_rows(stages: list) -> int:
    return sum(stage.shuffleWriteRecords() for stage in stages)


def write_backtest_tables(
    folder, actions: list[tuple], window_lengths: list[int], *thresholds
) -> str:
    settings = [
        (setting_id, length, *thresholds)
        for setting_id, length in enumerate(window_lengths)
    ]
    return write_tables(
        folder,
        {
            "ad_actions": actions,
            "detector_settings": settings,
            "ip_labels": [("ip 1", True)],
        },
    )


def test_backtest_does_not_reshuffle_traffic_per_window_length(
    spark, tmp_path, stages_of
):
    data_dir = write_backtest_tables(
        tmp_path, VISITS, [30, 45, 120, 300, 900, 7200], 30, 10, 5.0, True
    )
    assert count_shuffled_rows(
        stages_of(lambda: rows(tuning.settings_backtest(spark, data_dir)))
    ) < 3 * len(VISITS)


def test_backtest_is_exact_for_unaligned_window_lengths(spark, tmp_path):
    actions = [
        row
        for n in range(900)
        for row in make_actions(
            f"ip {n % 2}", "click", 1 + n % 3, T0 + n * n // 4, str(n % 7)
        )
    ]
    data_dir = write_backtest_tables(
        tmp_path,
        actions,
        [1, 60, 90, 301, 3607, 86_400, 604_800, 2**31 - 1],
        9,
        3,
        7.0,
        True,
    )
    assert_same_table(
        tuning.settings_backtest(spark, data_dir),
        run_sql(tuning.SETTINGS_BACKTEST_SQL, data_dir),
    )


def test_backlog_sessionization_limits_rows_per_task(spark, backlog_dir, stages_of):
    original_conf, results = spark.conf.getAll, []
    stages = stages_of(
        lambda: results.append(streams.session_fraud_stream(spark, backlog_dir))
    )
    assert max_rows_per_task(stages) <= 2_000
    assert spark.conf.getAll == original_conf
    assert_same_table(
        results[0], run_sql(streams.SESSION_FRAUD_STREAM_SQL, backlog_dir)
    )


def test_slot_evaluation_shuffles_counts_once(spark, tmp_path, stages_of):
    alerts = []
    benign_actions = [
        row for ip in range(1_000) for row in make_actions(f"ip {ip}", "view")
    ]
    sink = FunctionSink(lambda alerts_df, _: alerts.extend(rows(alerts_df, "ip")))
    evaluator = SlotEvaluator(
        spark, ONE_PASS_DETECTOR, str(tmp_path), sink, every_seconds=None
    )
    actions = (
        benign_actions
        + make_actions("bot", "view", 31)
        + 3 * make_category_views("at the limits", 10)
    )
    evaluator.take(make_actions_df(spark, actions).repartition(4), "fetch")
    assert count_shuffled_rows(stages_of(evaluator.flush)) < 1.5 * len(benign_actions)
    assert alerts == [("bot",)]


def test_completed_slots_are_evicted_without_rescanning_counts(
    spark, tmp_path, stages_of
):
    actions = [
        row for n in range(20_000) for row in make_actions(f"ip {n}", "view", 1, T0 + n)
    ]
    sink = FunctionSink(lambda alerts_df, _: rows(alerts_df))
    evaluator = SlotEvaluator(
        spark,
        ONE_PASS_DETECTOR,
        str(tmp_path),
        sink,
        every_seconds=None,
        remembered_fetches=0,
    )
    settings = {
        "parquet.page.row.count.limit": "100",
        "spark.sql.parquet.outputTimestampType": "INT96",
    }
    with temporary_settings(spark, settings):
        evaluator.take(make_actions_df(spark, actions), "fetch")
    rows_per_scan = [
        stage.inputRecords()
        for stage in stages_of(evaluator.flush)
        if stage.inputRecords()
    ]
    assert len(rows_per_scan) == 3 and sum(rows_per_scan) < 2.2 * len(actions)


def test_closed_windows_are_written_from_state_to_alert_log_in_one_pass(
    spark, tmp_path, stages_of
):
    source = StreamInputFolder(spark, tmp_path, "ad_actions")
    table = AlertLog(spark, f"{tmp_path}/alerts")
    source.deliver(
        actions := make_actions("bot", "click", 6)
        + make_actions("clock", "view", 1, T0 + 999)
    )
    stages = stages_of(
        lambda: start_window_detector(
            source.stream(), f"{tmp_path}/checkpoint", table
        ).wait()
    )
    assert len([stage for stage in stages if stage.numCompleteTasks()]) == 3
    assert sum(stage.inputRecords() for stage in stages) == len(actions)
    assert rows(table.read(), "ip", "datets") == [("bot", T0)]


def test_writing_two_partitions_does_not_sort_rows(spark, tmp_path, stages_of):
    numbers_df = spark.range(1_000).selectExpr("id", "id % 2 AS side")
    stages = stages_of(lambda: write_parquet(numbers_df, f"{tmp_path}/out", "side"))
    assert {stage.peakExecutionMemory() for stage in stages} == {0}
    assert rows(spark.read.parquet(f"{tmp_path}/out/side=1")) == [
        (number,) for number in range(1, 1_000, 2)
    ]


def test_separate_suspect_traffic_limits_rows_per_task(spark, backlog_dir, stages_of):
    stages = stages_of(
        lambda: separate_suspect_traffic(
            read_stored_actions(spark, backlog_dir), f"{backlog_dir}/out"
        )
    )
    assert max_rows_per_task(stages) <= 2_000
