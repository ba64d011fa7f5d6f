"""Streaming jobs match their batch results when input is split across micro-batches, restarts and crashes."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable

import pytest
from pyspark.sql import functions as F

from clicksieve.functions.wire import ACTION_FIELDS
from clicksieve.models.bots import WINDOW_FEATURES, BotModel, score_windows
from clicksieve.operators.profile import build_window_profile
from clicksieve.operators.sketches import estimate_category_spread
from clicksieve.queries import alert_store, detector_jobs, feeds, streams
from clicksieve.queries.common import read_stored_actions
from clicksieve.sinks.alerts import AlertLog, AlertStore, FunctionSink
from clicksieve.sinks.snapshots import KeyedTable, SnapshotTable
from clicksieve.sinks.table import AppendTable
from clicksieve.sources.tables import read_table
from clicksieve.streaming import (
    closed_windows,
    enforcement,
    ingest,
    live_tables,
    micro_batch,
)
from tests import awkward
from tests.builders import T0, StreamInputFolder, copy_uncommitted_checkpoint, rows
from tests.compare import assert_same_table, run_sql


def split_by_time(
    records: list[tuple], get_event_time: Callable[[tuple], int]
) -> list[list[tuple]]:
    """Split records into three batches by event time, with boundaries inside busy windows and no late data."""
    batches = [[], [], []]
    for row in records:
        batches[
            sum(
                get_event_time(row) >= boundary
                for boundary in (T0 + 310, T0 + 86_400 + 150)
            )
        ].append(row)
    return batches


def make_ordered_batches() -> list[list[tuple]]:
    return split_by_time(awkward.actions(), lambda action: action[0] or 0)


def stamp_of(message: tuple) -> int:
    match = re.search(rb'"unix_time": (\d+)', message[3] or b"")
    return int(match[1]) if match else 0


def make_out_of_order_batches(records: list[tuple]) -> list[list[tuple]]:
    return [records[offset::3] for offset in range(3)]


@pytest.fixture
def run_in_pieces(spark, tmp_path):
    """Restart a job for each input batch, simulating one crash between writing a batch and committing it."""

    def run(table: str, batches: list[list[tuple]], start: Callable) -> str:
        source = StreamInputFolder(spark, tmp_path, table)
        checkpoint = f"{tmp_path}/checkpoint"
        output = f"{tmp_path}/output"
        for batch_index, batch in enumerate(batches):
            source.deliver(batch)
            start(source.stream(), checkpoint, output).wait()
            if batch_index == 1:
                checkpoint = copy_uncommitted_checkpoint(checkpoint)
                start(source.stream(), checkpoint, output).wait()
        return output

    return run


CLOSED_WINDOW_JOBS = {
    closed_windows.start_sliding_detector: streams.SLIDING_FRAUD_STREAM_SQL,
    closed_windows.start_three_rule_detector: streams.THREE_RULE_STREAM_SQL,
    closed_windows.start_session_detector: streams.SESSION_FRAUD_STREAM_SQL,
}

LIVE_TABLE_JOBS = {
    live_tables.start_live_profile: (KeyedTable, streams.PROFILE_UPDATE_STREAM_SQL),
    live_tables.start_leaderboard: (SnapshotTable, streams.TOP_CLICKERS_STREAM_SQL),
    live_tables.start_early_warnings: (KeyedTable, streams.EARLY_WARNING_STREAM_SQL),
    live_tables.start_unviewed_clicks: (
        live_tables.UnviewedClicks,
        streams.UNVIEWED_CLICKS_STREAM_SQL,
    ),
}


@pytest.mark.parametrize("start", CLOSED_WINDOW_JOBS)
def test_closed_window_jobs_match_batch(spark, awkward_dir, run_in_pieces, start):
    output = run_in_pieces("ad_actions", make_ordered_batches(), start)
    assert_same_table(
        spark.read.parquet(output), run_sql(CLOSED_WINDOW_JOBS[start], awkward_dir)
    )


def test_cooldown_and_alert_numbering_persist_across_batches(
    spark, awkward_dir, run_in_pieces
):
    output = run_in_pieces(
        "ad_actions", make_ordered_batches(), closed_windows.start_cooldown_detector
    )
    assert_same_table(
        AppendTable(spark, output).read(),
        run_sql(streams.ALERT_COOLDOWN_STREAM_SQL, awkward_dir),
    )


@pytest.mark.parametrize("start", LIVE_TABLE_JOBS)
def test_live_table_jobs_match_batch(spark, awkward_dir, run_in_pieces, start):
    output = run_in_pieces(
        "ad_actions", make_out_of_order_batches(awkward.actions()), start
    )
    table_class, sql = LIVE_TABLE_JOBS[start]
    assert_same_table(
        table_class(spark, output).read().drop("bucket"), run_sql(sql, awkward_dir)
    )


def filter_closed_windows(windows_df, actions_df):
    return windows_df.filter(
        F.unix_seconds("window_start") + 301
        <= actions_df.select(F.max("unix_time")).scalar()
    )


def test_category_spread_estimate_matches_batch(spark, awkward_dir, run_in_pieces):
    output = run_in_pieces(
        "ad_actions", make_ordered_batches(), closed_windows.start_spread_detector
    )
    actions_df = read_stored_actions(spark, awkward_dir)
    assert_same_table(
        spark.read.parquet(output),
        filter_closed_windows(estimate_category_spread(actions_df), actions_df),
    )


def test_window_scores_match_batch(spark, tmp_path, awkward_dir, run_in_pieces):
    model = BotModel(
        WINDOW_FEATURES, tuple((-1) ** i / (i + 3) for i in range(20)), -1.5
    )
    model.save(spark, f"{tmp_path}/model")
    output = run_in_pieces(
        "ad_actions",
        make_ordered_batches(),
        lambda *args: closed_windows.start_window_scoring(*args, f"{tmp_path}/model"),
    )
    actions_df = read_stored_actions(spark, awkward_dir)
    assert rows(spark.read.parquet(output)) == rows(
        filter_closed_windows(
            score_windows(build_window_profile(actions_df), model), actions_df
        )
    )


def test_fraud_job_alerts_and_quarantine_match_batch(
    spark, tmp_path, awkward_dir, run_in_pieces
):
    def start(*args):
        return closed_windows.start_fraud_job(
            *args, quarantine=f"{tmp_path}/quarantine"
        )

    output = run_in_pieces(
        "topic_messages", split_by_time(awkward.messages(), stamp_of), start
    )
    alerts_df = AlertStore(spark, output).read()
    expected = run_sql(detector_jobs.CLOSED_WINDOW_ALERTS_SQL, awkward_dir)
    assert_same_table(alerts_df.select("ip", "datets", "ttl_seconds"), expected)
    assert all(
        expires_at - written_at == pytest.approx(600)
        for written_at, expires_at in rows(alerts_df, "written_at", "expires_at")
    )
    quarantined_df = SnapshotTable(spark, f"{tmp_path}/quarantine").read()
    quarantined_df = quarantined_df.selectExpr(
        "partition_id", "msg_offset", "problem", "bigint(length(value)) AS value_bytes"
    )
    assert_same_table(
        quarantined_df, run_sql(feeds.QUARANTINE_BAD_MESSAGES_SQL, awkward_dir)
    )


@pytest.mark.parametrize(
    ("start", "sql", "columns"),
    [
        (
            micro_batch.start_three_rule_job,
            detector_jobs.THREE_RULE_JOB_SQL,
            ["reason", "datets AS date"],
        ),
        (micro_batch.start_one_pass_job, detector_jobs.ONE_PASS_JOB_SQL, ["datets"]),
    ],
    ids=["three rules", "one pass"],
)
def test_batch_split_across_triggers_matches_full_batch_in_all_sinks(
    spark, tmp_path, awkward_dir, run_in_pieces, start, sql, columns
):
    log = AlertLog(spark, f"{tmp_path}/log")
    store = AlertStore(spark, f"{tmp_path}/store")
    alert_counts = Counter()
    key_columns = ("batch_start", "ip", "datets", "reason")

    def add_alerts(alerts_df, write_id):
        alert_counts.update(rows(alerts_df, *key_columns))
        for table in (log, store):
            table.add(alerts_df, write_id)

    def retract_alerts(alerts_df, write_id):
        alert_counts.subtract(rows(alerts_df, *key_columns))
        for table in (log, store):
            table.withdraw(alerts_df, write_id)

    run_in_pieces(
        "topic_messages",
        make_out_of_order_batches(awkward.messages()),
        lambda messages_df, checkpoint, _: start(
            messages_df, checkpoint, FunctionSink(add_alerts, retract_alerts)
        ),
    )
    alerts_df = log.read()
    assert alert_counts == Counter(rows(alerts_df, *key_columns))
    assert rows(store.read(), "ip", "datets") == sorted(
        set(rows(alerts_df, "ip", "datets"))
    )
    assert_same_table(
        alerts_df.selectExpr("batch_start", "ip", *columns), run_sql(sql, awkward_dir)
    )
    ttl_df = alerts_df.select(
        "ttl_seconds", F.unix_seconds("expires_at") - F.unix_seconds("written_at")
    )
    assert set(rows(ttl_df)) == {(432_000, 432_000)}


def test_ingest_deduplicates_redelivered_messages(spark, awkward_dir, run_in_pieces):
    batches = [*make_out_of_order_batches(awkward.messages())[:2], awkward.messages()]
    output = run_in_pieces("topic_messages", batches, ingest.start_ingest)
    ingested_df = AppendTable(spark, output).read().drop("arrived_at", "unix_time")
    assert_same_table(ingested_df, run_sql(feeds.INGEST_ONCE_STREAM_SQL, awkward_dir))


def test_alert_upserts_ignore_stale_writes(spark, awkward_dir, run_in_pieces):
    output = run_in_pieces(
        "alert_writes",
        make_out_of_order_batches(awkward.alert_writes()),
        enforcement.start_alert_upserts,
    )
    expected = run_sql(alert_store.ALERT_UPSERT_STREAM_SQL, awkward_dir)
    assert_same_table(AlertStore(spark, output).read().drop("ttl_seconds"), expected)


def test_every_action_is_either_passed_or_blocked(spark, awkward_dir, run_in_pieces):
    def start(actions_df, checkpoint, output):
        return enforcement.start_blocklist_filter(
            actions_df,
            lambda: read_table(spark, awkward_dir, "alert_writes"),
            checkpoint,
            f"{output}/in",
            f"{output}/out",
        )

    output = run_in_pieces(
        "ad_actions", make_out_of_order_batches(awkward.actions()), start
    )
    passed_df, blocked_df = (
        AppendTable(spark, f"{output}/{name}").read().select(*ACTION_FIELDS)
        for name in ("in", "out")
    )
    assert_same_table(
        passed_df, run_sql(alert_store.BLOCKLIST_FILTER_STREAM_SQL, awkward_dir)
    )
    assert rows(passed_df.union(blocked_df)) == rows(
        read_stored_actions(spark, awkward_dir), *ACTION_FIELDS
    )
