"""Tests for streaming output timing, dropped records and job lifecycle."""

from __future__ import annotations

import os
import threading
import time
from datetime import datetime, timedelta, timezone
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from clicksieve.operators.cooldown import NUMBERED_ALERT_SCHEMA, apply_cooldown
from clicksieve.operators.rules import CombinedRule
from clicksieve.queries.detector_jobs import CLOSED_WINDOW_ALERTS_SQL, stream_fraud_job
from clicksieve.sinks.alerts import AlertLog, AlertSink, AlertStore, FunctionSink
from clicksieve.sinks.snapshots import KeyedTable, SnapshotTable
from clicksieve.sources.spool import Spool
from clicksieve.sources.topics import FolderTopic
from clicksieve.streaming import chains, closed_windows, live_tables
from clicksieve.streaming.ingest import start_relay
from clicksieve.streaming.micro_batch import start_one_pass_job
from tests.builders import (
    T0,
    StreamInputFolder,
    make_actions,
    as_file,
    copy_uncommitted_checkpoint,
    as_messages,
    make_df,
    make_category_views,
    rows,
)
from tests.compare import assert_same_table, run_sql


class FlakyRecordingSink(AlertSink):
    """Test sink that fails the first `failures` writes, then records the alerts it receives."""

    def __init__(self, *columns: str, failures: int = 0):
        self.columns = columns
        self.failures = failures
        self.alerts = []

    def add(self, alerts, write=None):
        if self.failures:
            self.failures -= 1
            raise OSError("the store is down")
        self.alerts += rows(alerts, *self.columns)


def test_fraud_job_alerts_on_all_closed_windows(spark, sample_dir):
    alerts_df = stream_fraud_job(spark, sample_dir)
    assert_same_table(
        alerts_df.drop("expires_at"), run_sql(CLOSED_WINDOW_ALERTS_SQL, sample_dir)
    )


def test_window_closes_one_second_after_end_and_drops_late_data(spark, tmp_path):
    source = StreamInputFolder(spark, tmp_path, "topic_messages")
    sink = FlakyRecordingSink("ip", "datets", "actions")

    def run_and_get_alerts(actions: list[tuple]) -> list[tuple]:
        if actions:
            source.deliver(as_messages(actions))
        closed_windows.start_fraud_job(
            source.stream(), f"{tmp_path}/checkpoint", sink
        ).wait()
        return sink.alerts

    assert (
        run_and_get_alerts(
            make_actions("bot", "click", 6) + make_actions("clock", "view", 1, T0 + 300)
        )
        == []
    )
    assert run_and_get_alerts(
        make_actions("bot", "click", 1) + make_actions("clock", "view", 1, T0 + 301)
    ) == [("bot", T0, 7)]
    late_actions = make_actions("bot", "click", 9) + make_actions("late", "click", 9)
    assert run_and_get_alerts(
        late_actions + make_actions("clock", "view", 1, T0 + 999)
    ) == [("bot", T0, 7)]
    assert run_and_get_alerts([]) == [("bot", T0, 7)]


def test_alert_log_matches_custom_sink_and_skips_batches_without_alerts(
    spark, tmp_path
):
    source = StreamInputFolder(spark, tmp_path, "topic_messages")
    sink = FlakyRecordingSink("ip", "datets", "actions")
    table = AlertLog(spark, f"{tmp_path}/alerts", details="actions bigint")

    def run_and_list_files(actions: list[tuple]) -> set:
        source.deliver(2 * as_messages(actions))
        for name, target in {"sink": sink, "table": table}.items():
            closed_windows.start_fraud_job(
                source.stream(), f"{tmp_path}/{name}", target, max_lead_seconds=300
            ).wait()
        return set((tmp_path / "alerts").rglob("*"))

    initial_files = set((tmp_path / "alerts").rglob("*"))
    assert (
        run_and_list_files(
            make_actions("", None, 16, category=None) + make_actions(None, "click", 16)
        )
        == initial_files
    )
    assert run_and_list_files(
        make_actions("clock", "view", 1, T0 + 999)
    ) == run_and_list_files([])
    assert rows(table.read(), *sink.columns) == sink.alerts == [("", T0, 32)]


@pytest.mark.parametrize(("max_lead", "alerts"), [(None, []), (60, [("bot",)])])
def test_future_timestamp_suppresses_alerts_unless_quarantined(
    spark, tmp_path, max_lead, alerts
):
    source = StreamInputFolder(spark, tmp_path, "topic_messages")
    sink = FlakyRecordingSink("ip")
    future_actions = make_actions("fast", "view", 1, T0 + 10**8, arrived=T0)
    for batch in (
        future_actions,
        make_actions("bot", "click", 6, arrived=T0 - 60)
        + make_actions("clock", "view", 1, T0 + 999),
    ):
        source.deliver(as_messages(batch))
        closed_windows.start_fraud_job(
            source.stream(), f"{tmp_path}/c", sink, max_lead_seconds=max_lead
        ).wait()
    assert sink.alerts == alerts
    quarantined_rows = rows(
        SnapshotTable(spark, f"{tmp_path}/c/quarantine").read(), "value", "problem"
    )
    assert quarantined_rows == [(as_messages(future_actions)[0][3], "ahead")] * len(
        alerts
    )
    assert list(tmp_path.glob("c/actions/*/*")) == []


def test_categories_accumulate_in_one_state_row_per_ip_across_restarts(spark, tmp_path):
    source = StreamInputFolder(spark, tmp_path, "topic_messages")
    sink = FlakyRecordingSink("ip")
    first_batch = (
        make_category_views("10", 9)
        + make_category_views("11", 10)
        + make_category_views("many", 5_000)
    )
    second_batch = (
        make_category_views("10", 10)
        + make_actions("10", None, category=None)
        + make_actions("11", None, category="")
        + make_category_views("many", 1)
    )
    for batch, expected_updates in (
        (first_batch, 3),
        (second_batch, 3),
        (make_actions("clock", "view", 1, T0 + 999), 1),
    ):
        source.deliver(as_messages(batch))
        job = closed_windows.start_fraud_job(
            source.stream(), f"{tmp_path}/c", sink, rule=CombinedRule(max_actions=9_999)
        )
        job.wait()
        state_operators = [
            operator
            for progress in job.queries[-1].recentProgress
            for operator in progress.stateOperators
        ]
        assert (
            sum(operator.numRowsUpdated for operator in state_operators)
            == expected_updates
        )
    assert sink.alerts == [("11",), ("many",)]


def test_sink_failure_stops_all_queries_without_data_loss(spark, tmp_path):
    source = StreamInputFolder(spark, tmp_path, "topic_messages")
    sink = FlakyRecordingSink("ip", "ttl_seconds", failures=1)
    source.deliver(
        as_messages(
            make_actions("bot", "click", 6) + make_actions("clock", "view", 1, T0 + 999)
        )
    )
    job = closed_windows.start_fraud_job(
        source.stream(), f"{tmp_path}/c", sink, 60, every_seconds=1, name="mine"
    )
    assert job.queries[-1].name == "mine"
    with pytest.raises(StreamingQueryException, match="the store is down"):
        job.wait(120)
    assert spark.streams.active == []
    closed_windows.start_fraud_job(source.stream(), f"{tmp_path}/c", sink, 60).wait()
    assert sink.alerts == [("bot", 60)]


def test_micro_batches_are_evaluated_independently(spark, tmp_path):
    source = StreamInputFolder(spark, tmp_path, "topic_messages")
    saved_alerts = []
    sink = FunctionSink(
        lambda alerts_df, _: saved_alerts.extend(
            rows(alerts_df, "batch_start", "ip", "datets")
        )
    )
    cross_batch_actions = make_actions(
        "split", "view", 20, arrived=T0 + 9.9
    ) + make_actions("split", "view", 20, arrived=T0 + 10)
    same_batch_actions = make_actions(
        "whole", "view", 20, arrived=T0 + 10
    ) + make_actions("whole", "view", 20, arrived=T0 + 19.9)
    source.deliver(
        as_messages(
            cross_batch_actions
            + same_batch_actions
            + make_actions("no views", "click", 7)
        )
    )
    start_one_pass_job(source.stream(), f"{tmp_path}/checkpoint", sink).wait()
    assert saved_alerts == [(T0 + 10, "whole", T0)]


@pytest.mark.parametrize("cooldown", [1, 600, 1_000])
def test_cooldown_matches_sequential_reference_implementation(spark, cooldown):
    starts_by_ip = {
        ip: sorted(Random(ip).sample(range(T0, T0 + 9_000_000, 300), 12_000))
        for ip in ("", "new", "old")
    }
    previous_alerts = {"": (T0 - 300, 1), "old": (T0 - 900, 41), "gone": (T0 - 300, 5)}
    expected = []
    for ip in starts_by_ip:
        last_alert_start, alert_number = previous_alerts.get(ip, (0, 0))
        for window_start in starts_by_ip[ip]:
            if window_start - last_alert_start >= cooldown:
                last_alert_start = window_start
                alert_number = alert_number + 1
                expected.append((ip, window_start, alert_number))
    windows_df = make_df(
        spark,
        "ip string, window_start timestamp",
        [
            (ip, window_start)
            for ip in starts_by_ip
            for window_start in starts_by_ip[ip]
        ],
    )
    previous_alerts_df = make_df(
        spark,
        NUMBERED_ALERT_SCHEMA,
        [(ip, *alert) for ip, alert in previous_alerts.items()],
    )
    assert rows(apply_cooldown(windows_df, previous_alerts_df, cooldown)) == expected


def test_out_of_order_action_merges_two_sessions(spark, tmp_path):
    source = StreamInputFolder(spark, tmp_path, "ad_actions")
    two_session_actions = make_actions("a", "click", 3, T0) + make_actions(
        "a", "click", 3, T0 + 600
    )
    for batch in (
        two_session_actions,
        make_actions("a", None, 1, T0 + 300)
        + make_actions("clock", "view", 1, T0 + 9_000),
    ):
        source.deliver(batch)
        closed_windows.start_session_detector(
            source.stream(), f"{tmp_path}/c", f"{tmp_path}/o", delay_seconds=999
        ).wait()
    assert rows(spark.read.parquet(f"{tmp_path}/o")) == [("a", T0, T0 + 600, 7)]


def test_early_warning_is_emitted_immediately_then_updated_and_retracted(
    spark, tmp_path
):
    source = StreamInputFolder(spark, tmp_path, "ad_actions")
    with live_tables.start_early_warnings(
        source.stream(), f"{tmp_path}/c", f"{tmp_path}/o", every_seconds=0
    ) as job:

        def process_and_get_warnings(actions: list[tuple]) -> list[tuple]:
            source.deliver(actions)
            job.catch_up()
            return rows(
                KeyedTable(spark, f"{tmp_path}/o").read(),
                "warned_at",
                "actions_so_far",
                "confirmed",
            )

        assert process_and_get_warnings(make_actions("a", "click", 6, T0 + 20)) == [
            (T0 + 20, 6, True)
        ]
        assert process_and_get_warnings(make_actions("a", "view", 2, T0 + 30)) == [
            (T0 + 20, 6, False)
        ]
        assert process_and_get_warnings(make_actions("a", "view", 2, T0 + 10)) == []
        assert not job.wait(0)
    assert spark.streams.active == []


def test_leaderboard_counts_late_clicks_without_streaming_state(spark, tmp_path):
    source = StreamInputFolder(spark, tmp_path, "ad_actions")
    for batch in (
        make_actions("a", "click") + make_actions("b", "click", 1, T0 + 9_000),
        make_actions("a", "click", 5),
    ):
        source.deliver(batch)
        job = live_tables.start_leaderboard(
            source.stream(), f"{tmp_path}/c", f"{tmp_path}/o"
        )
        assert job.wait() and job.queries[0].lastProgress.stateOperators == []
    assert rows(SnapshotTable(spark, f"{tmp_path}/o").read(), "ip", "clicks") == [
        ("a", 6),
        ("b", 1),
    ]


def test_two_job_instances_run_concurrently_and_preserve_session_config(
    spark, tmp_path
):
    conf_before = spark.conf.getAll
    actions_df = StreamInputFolder(spark, tmp_path, "ad_actions").stream()

    def start(folder: str):
        return closed_windows.start_sliding_detector(
            actions_df, f"{folder}/c", f"{folder}/o", every_seconds=1
        )

    with start(f"{tmp_path}/first") + start(f"{tmp_path}/second") as combined_job:
        assert (
            len({query.name for query in combined_job.queries if query.isActive}) == 2
        )
    assert spark.conf.getAll == conf_before


@pytest.fixture
def spool_folder(tmp_path):
    (tmp_path / "spool").mkdir()
    return tmp_path / "spool"


def list_archived_files(folder) -> list[str]:
    return sorted(path.name for path in folder.glob("*/*"))


def test_relay_accepts_special_file_names_and_quarantines_unreadable_files(
    spark, tmp_path, spool_folder, caplog
):
    names = [
        "log-2025-03-04T17:05:00.json",
        "log-2025-03-04T17%3A05%3A00.json",
        "_log.json",
        "журнал é.json",
    ]
    names += ["_metadata", "a=b", "[x]*{y}?#", ":" * 200]
    for name in [*names, ".unfinished", "not gzip.gz"]:
        (spool_folder / name).write_text(name, encoding="utf-8")
    spool = Spool(spark, str(spool_folder))
    topic = FolderTopic(f"{tmp_path}/topic")
    for _ in range(2):
        start_relay(spool, topic, f"{tmp_path}/checkpoint").wait()
    assert rows(topic.read(spark), "value") == sorted(
        (name.encode(),) for name in names
    )
    assert len(list_archived_files(spool_folder / "_completed")) == len(names)
    assert (
        list_archived_files(spool_folder / "_unreadable") == ["not gzip.gz"]
        and "not gzip.gz" in caplog.text
    )


def test_arrival_times_stay_monotonic_when_file_has_older_mtime(
    spark, tmp_path, spool_folder
):
    topic = FolderTopic(f"{tmp_path}/topic")
    for name, mtime in {"first": T0 + 500, "old": T0, "third": T0 + 600}.items():
        (spool_folder / name).write_text(name)
        os.utime(spool_folder / name, (mtime, mtime))
        start_relay(
            Spool(spark, str(spool_folder)), topic, f"{tmp_path}/checkpoint"
        ).wait()
    arrivals = rows(topic.read(spark), "value", "arrived_at")
    assert arrivals == [(b"first", T0 + 500), (b"old", T0 + 500), (b"third", T0 + 600)]


@pytest.mark.parametrize("by_name", [False, True])
def test_backlog_spanning_multiple_listings_is_published_in_arrival_order(
    spark, tmp_path, spool_folder, monkeypatch, by_name
):
    for second in Random(0).sample(range(10), 10):
        (path := spool_folder / str(T0 + second)).write_text("line")
        os.utime(path, (T0, T0 - second if by_name else T0 + second))
    published = []
    arrival_expr = (
        F.timestamp_seconds(F.col("file_name").cast("long")) if by_name else None
    )
    monkeypatch.setattr("clicksieve.sources.spool._DELIVERIES_PER_LISTING", 2)
    monkeypatch.setattr(
        FolderTopic,
        "publish",
        lambda _, lines, write: published.append(rows(lines, "arrived_at")),
    )
    spool = Spool(
        spark, str(spool_folder), arrival=arrival_expr, max_files_per_trigger=2
    )
    start_relay(
        spool, FolderTopic(f"{tmp_path}/topic"), f"{tmp_path}/checkpoint"
    ).wait()
    assert published == [
        [(T0 + second,), (T0 + second + 1,)] for second in range(0, 10, 2)
    ]


def test_relay_publishes_each_line_exactly_once_and_archives_files(
    spark, tmp_path, spool_folder
):
    (tmp_path / "topic").mkdir()
    spool = Spool(spark, str(spool_folder), max_files_per_trigger=2)
    topic = FolderTopic(f"{tmp_path}/topic")

    def relay_and_read_topic(files: dict[str, bytes]) -> list[bytes]:
        for name, content in files.items():
            (spool_folder / name).write_bytes(content)
        start_relay(spool, topic, f"{tmp_path}/checkpoint").wait()
        assert list(spool.waiting()) == []
        return [value for (value,) in rows(topic.read(spark), "value")]

    assert relay_and_read_topic({"only an empty file": b""}) == []
    # The malformed lines are synthetic test data.
    expected_lines = [b"", b"", b" b", b"[a,", b"c]", b"same", b"same", b"\xff"]
    files = {
        "mixed": b"[a,\r\n b\r\xff\n\nc]\n",
        "empty": b"",
        "blank": b"\n",
        "a b+c": b"same",
        "copy": b"same",
    }
    assert relay_and_read_topic(files) == expected_lines
    assert list_archived_files(spool_folder / "_completed") == sorted(
        [*files, "only an empty file"]
    )
    assert relay_and_read_topic({}) == expected_lines
    assert relay_and_read_topic({"copy": b"same"}) == sorted([*expected_lines, b"same"])


def test_running_relay_detects_reused_file_name(spark, tmp_path, spool_folder):
    spool = Spool(spark, str(spool_folder))
    topic = FolderTopic(f"{tmp_path}/topic")
    with start_relay(spool, topic, f"{tmp_path}/checkpoint", every_seconds=1) as job:
        for delivered_count, content in enumerate(["", "first", "second", "second"], 1):
            (tmp_path / "log").write_text(content)
            (tmp_path / "log").rename(spool_folder / "log")
            for _ in range(60):
                if (
                    len(list_archived_files(spool_folder / "_completed"))
                    < delivered_count
                ):
                    job.wait(0)
    assert rows(topic.read(spark), "value") == [(b"first",), (b"second",), (b"second",)]


def test_graceful_shutdown_completes_in_flight_batch(spark, tmp_path):
    source = StreamInputFolder(spark, tmp_path, "topic_messages")
    write_started = threading.Event()
    write_ids = []

    def write_slowly(alerts_df, write_id):
        write_ids.append(write_id)
        write_started.set()
        time.sleep(2)

    source.deliver(as_messages(make_actions("bot", "view", 31)))
    with start_one_pass_job(
        source.stream(),
        f"{tmp_path}/checkpoint",
        FunctionSink(write_slowly),
        every_seconds=1,
    ):
        assert write_started.wait(120)
    start_one_pass_job(
        source.stream(), f"{tmp_path}/checkpoint", FunctionSink(write_slowly)
    ).wait()
    assert len(write_ids) == 1


@pytest.mark.parametrize("step", ["Folder.write_json", "Spool.retire", "Folder.remove"])
def test_relay_publishes_exactly_once_after_crash_at_any_step(
    spark, tmp_path, spool_folder, monkeypatch, step
):
    for name in ("a", "b"):
        (spool_folder / name).write_text(name)
    topic = FolderTopic(f"{tmp_path}/topic")

    def run_relay(checkpoint: str) -> None:
        start_relay(
            Spool(spark, str(spool_folder), f"{tmp_path}/archive"), topic, checkpoint
        ).wait()

    with monkeypatch.context() as patch, pytest.raises(Exception, match="not callable"):
        patch.setattr(f"clicksieve.sources.spool.{step}", None)
        run_relay(f"{tmp_path}/checkpoint")
    run_relay(f"{tmp_path}/checkpoint")
    monkeypatch.setattr(FolderTopic, "publish", None)
    run_relay(copy_uncommitted_checkpoint(f"{tmp_path}/checkpoint"))
    assert list_archived_files(tmp_path / "archive") == ["a", "b"]
    assert rows(topic.read(spark), "value") == [(b"a",), (b"b",)]


def test_files_arriving_in_same_batch_interval_are_evaluated_together(
    spark, tmp_path, spool_folder
):
    for name, mtime in {
        "first": T0 + 500,
        "second": T0 + 509,
        "third": T0 + 510,
    }.items():
        (spool_folder / name).write_text(
            as_file(make_actions("bot", "view", 4)) + "\nnot an action"
        )
        os.utime(spool_folder / name, (mtime, mtime))
    spool = Spool(spark, str(spool_folder))
    chains.start_spool_to_alerts(
        spool, f"{tmp_path}/c", f"{tmp_path}/o", quarantine=f"{tmp_path}/q"
    ).wait()
    alerts_df = AlertLog(spark, f"{tmp_path}/o").read()
    assert rows(alerts_df, "batch_start", "ip", "reason", "datets") == [
        (T0 + 500, "bot", "2", T0 + 100)
    ]
    assert (
        rows(SnapshotTable(spark, f"{tmp_path}/q").read(), "value")
        == [(b"not an action",)] * 3
    )


def test_relay_and_all_detectors_run_together_with_processing_time_trigger(
    spark, tmp_path, spool_folder
):
    spool = Spool(spark, str(spool_folder))
    topic = FolderTopic(f"{tmp_path}/topic")
    store = AlertStore(spark, f"{tmp_path}/store")
    with chains.start_all_detectors(
        spark, topic, f"{tmp_path}/checkpoint", store, spool=spool, every_seconds=1
    ) as job:
        (tmp_path / "log").write_text(
            as_file(
                make_actions("bot", "view", 31, T0 + 100)
                + make_actions("clock", "view", 1, T0 + 999)
            )
        )
        (tmp_path / "log").rename(spool_folder / "log")
        job.catch_up()
    assert rows(store.live(), "datets", "ttl_seconds") == [
        (T0, 600),
        (T0 + 100, 432_000),
        (T0 + 300, 432_000),
    ]
    in_an_hour = datetime.now(timezone.utc) + timedelta(hours=1)
    assert rows(store.live(in_an_hour), "datets") == [(T0 + 100,), (T0 + 300,)]
