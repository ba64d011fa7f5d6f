"""Tests for alerting on slots split across micro-batches, and for concurrent writes and expiry in alert tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clicksieve.operators.alerts import to_alert_writes
from clicksieve.queries.detector_jobs import (
    SHARED_ALERT_TABLE_JOB_SQL,
    THREE_RULE_JOB_SQL,
)
from clicksieve.sinks.alerts import (
    AlertLog,
    AlertStore,
    ConnectorSink,
    ConsoleSink,
    FunctionSink,
)
from clicksieve.sinks.snapshots import SnapshotTable
from clicksieve.sinks.table import AppendTable
from clicksieve.sinks.text import export_alerts
from clicksieve.sources.topics import FolderTopic
from clicksieve.streaming import chains
from clicksieve.streaming.enforcement import start_expiring_store
from clicksieve.streaming.micro_batch import (
    ONE_PASS_DETECTOR,
    SlotEvaluator,
    start_one_pass_job,
    start_three_rule_job,
)
from tests import awkward
from tests.builders import (
    T0,
    StreamInputFolder,
    make_actions_df,
    make_actions,
    as_messages,
    make_df,
    rows,
)
from tests.compare import assert_same_table, run_sql

SUSPICIOUS = make_actions("a", "click", 6) + make_actions("a", "view", 1)
EXCUSE = make_actions("a", "view", 5)


def count_stored_rows(folder) -> int:
    return sum(pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet"))


def at(epoch_seconds: int):
    return F.timestamp_seconds(F.lit(epoch_seconds))


class CallRecordingSink(FunctionSink):
    def __init__(self):
        self.added, self.withdrawn = [], []
        super().__init__(
            save=lambda alerts_df, _: self.added.extend(rows(alerts_df, "ip")),
            take_back=lambda alerts_df, _: self.withdrawn.extend(rows(alerts_df, "ip")),
        )


def test_interval_trigger_defers_slot_until_all_partitions_pass_it(spark, tmp_path):
    sink = CallRecordingSink()
    evaluator = SlotEvaluator(
        spark, ONE_PASS_DETECTOR, str(tmp_path), sink, every_seconds=10
    )
    batches = [
        SUSPICIOUS
        + make_actions("bot", "view", 31)
        + make_actions("fast", "view", arrived=T0 + 60),
        EXCUSE,
    ]
    for batch_id, batch in enumerate(
        [*batches, make_actions("b", "view", arrived=T0 + 10)]
    ):
        assert sink.added == []
        evaluator.take(
            make_actions_df(spark, batch).withColumn(
                "partition_id", F.col("ip") == "fast"
            ),
            f"job-{batch_id:09d}",
        )
    assert (sink.added, sink.withdrawn) == ([("bot",)], [])


def test_each_flush_evaluates_the_pending_slot(spark, tmp_path):
    sink = CallRecordingSink()
    evaluator = SlotEvaluator(
        spark, ONE_PASS_DETECTOR, str(tmp_path), sink, every_seconds=10
    )
    for batch_id in (1, 2):
        two_slots = make_actions("bot", "view", 31, T0 + 100 * batch_id) + make_actions(
            "bot", "view", 31, T0 + 100 * batch_id + 10
        )
        evaluator.take(make_actions_df(spark, two_slots), f"job-{batch_id:09d}")
        evaluator.flush()
        assert len(sink.added) == 2 * batch_id


def test_evaluator_state_stays_bounded_and_late_data_is_reported(
    spark, tmp_path, caplog
):
    sink, state_sizes = CallRecordingSink(), []
    evaluator = SlotEvaluator(
        spark, ONE_PASS_DETECTOR, str(tmp_path), sink, every_seconds=10
    )
    for batch_id in range(30):
        evaluator.take(
            make_actions_df(
                spark, make_actions("bot", "view", 31, T0 + 10 * batch_id)
            ).coalesce(1),
            f"job-{batch_id:09d}",
        )
        state_sizes.append(
            (count_stored_rows(tmp_path), len(list(tmp_path.rglob("write=*"))))
        )
    assert set(state_sizes[4:]) == {(4, 1)} and len(sink.added) == 29
    evaluator.take(
        make_actions_df(spark, make_actions("late", "view", 31)), "job-000000030"
    )
    evaluator.flush()
    assert sink.added == [("bot",)] * 30 and "set aside" in caplog.text
    assert rows(AppendTable(spark, f"{tmp_path}/late").read(), "ip", "actions") == [
        ("late", 31)
    ]


@pytest.mark.parametrize(
    "slots", [(0, 10, 20), (0, 20, 40), (0, 10, 40), (0, 10, 40, 60)]
)
def test_evaluator_evicts_all_but_latest_slot_regardless_of_gaps(
    spark, tmp_path, slots
):
    sink = CallRecordingSink()
    evaluator = SlotEvaluator(
        spark,
        ONE_PASS_DETECTOR,
        str(tmp_path),
        sink,
        every_seconds=None,
        remembered_fetches=0,
    )
    bursts = [
        row
        for slot in slots
        for ip in ("", None)
        for row in make_actions(ip, None, 31, T0 + slot, category=None)
    ]
    evaluator.take(make_actions_df(spark, []), "job-000000000")
    evaluator.take(make_actions_df(spark, bursts).coalesce(1), "job-000000001")
    evaluator.flush()
    assert sink.added == [("",)] * len(slots)
    state_rows = rows(
        SnapshotTable(spark, f"{tmp_path}/tallies").read(),
        "batch_start",
        "ip",
        "actions",
    )
    assert state_rows == [(T0 + slots[-2], None, None), (T0 + slots[-1], "", 31)]


def test_pending_counts_survive_eviction_even_with_null_arrival_time(spark, tmp_path):
    evaluator = SlotEvaluator(
        spark,
        ONE_PASS_DETECTOR,
        str(tmp_path),
        CallRecordingSink(),
        every_seconds=10,
        remembered_fetches=0,
    )
    lagging_actions = [
        row
        for slot in (0, 10, 20)
        for row in make_actions("slow", "view", 1, T0 + slot)
    ]
    batch_df = make_actions_df(
        spark,
        [
            *lagging_actions,
            *make_actions("fast", "view", 1, T0 + 50),
            (T0, "news", "undated", "view", None),
        ],
    )
    evaluator.take(
        batch_df.withColumn("partition_id", F.col("ip") == "fast"), "job-000000000"
    )
    state_rows = rows(
        SnapshotTable(spark, f"{tmp_path}/tallies").read(), "batch_start", "ip"
    )
    assert state_rows == [
        (T0 + 10, None),
        (T0 + 20, "slow"),
        (T0 + 50, "fast"),
        (None, "undated"),
    ]


def test_retraction_removes_alert_but_keeps_same_key_alert_from_another_slot(
    spark, tmp_path
):
    source = StreamInputFolder(spark, tmp_path, "topic_messages")
    store = AlertStore(spark, f"{tmp_path}/store")
    earlier_slot = make_actions("b", "view", 31, arrived=T0 - 10)

    def run_batch(actions: list[tuple], extra_actions: list[tuple]) -> list[tuple]:
        source.deliver(
            as_messages(
                [
                    *extra_actions,
                    *actions,
                    *((*row[:2], "b", *row[3:]) for row in actions),
                ]
            )
        )
        start_one_pass_job(
            source.stream(), f"{tmp_path}/checkpoint", store, remembered_fetches=0
        ).wait()
        store.shed()
        return rows(store.live(), "ip")

    assert run_batch(SUSPICIOUS, earlier_slot) == [("a",), ("b",)]
    assert run_batch(EXCUSE, []) == [("b",)]


def test_flush_failure_after_alerting_does_not_duplicate_alerts(
    spark, tmp_path, monkeypatch
):
    source = StreamInputFolder(spark, tmp_path, "topic_messages")
    alerts_by_write_id = {}
    sink = FunctionSink(
        lambda alerts_df, write_id: alerts_by_write_id.setdefault(
            write_id, rows(alerts_df, "ip")
        )
    )
    source.deliver(as_messages(make_actions("first", "view", 31)))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr("clicksieve.sinks.snapshots.SnapshotTable.replace", None)
        start_one_pass_job(source.stream(), f"{tmp_path}/checkpoint", sink).wait()
    source.deliver(as_messages(make_actions("second", "view", 31, T0 + 10)))
    start_one_pass_job(source.stream(), f"{tmp_path}/checkpoint", sink).wait()
    assert list(alerts_by_write_id.values()) == [[("first",)], [("second",)]]


def test_byte_limit_does_not_change_alerts_and_drain_retains_only_last_slot(
    spark, tmp_path, awkward_dir
):
    source = StreamInputFolder(spark, tmp_path, "topic_messages")
    log = AlertLog(spark, f"{tmp_path}/log")
    for i in range(3):
        source.deliver(awkward.messages()[i::3])
    messages_df = FolderTopic(str(source.folder)).subscribe(spark, max_bytes=1)
    job = start_three_rule_job(messages_df, f"{tmp_path}/c", log, remembered_fetches=0)
    assert job.wait() and len(job.queries[0].recentProgress) == 3
    alerts_df = log.read().selectExpr("batch_start", "ip", "reason", "datets AS date")
    assert_same_table(alerts_df, run_sql(THREE_RULE_JOB_SQL, awkward_dir))
    assert count_stored_rows(tmp_path / "c/tallies") < len(awkward.messages()) / 20


def test_append_only_sinks_receive_retractions(spark, tmp_path):
    alerts_df = to_alert_writes(
        make_df(spark, "ip string, datets timestamp", [("a", T0)]), 600
    )
    sink = ConnectorSink(
        "parquet", {"path": f"{tmp_path}/alerts"}, ["ip", "ttl_seconds"]
    )
    sink.add(alerts_df)
    sink.withdraw(alerts_df)
    assert rows(spark.read.parquet(f"{tmp_path}/alerts")) == [("a", 1), ("a", 600)]
    sink.withdrawals = {"path": f"{tmp_path}/withdrawn"}
    sink.withdraw(alerts_df)
    assert rows(spark.read.parquet(f"{tmp_path}/withdrawn")) == [("a", 600)]


def test_echo_prints_one_line_per_alert_up_to_preview_limit(spark, tmp_path, capsys):
    alerts_df = make_df(
        spark, "alert_writes", [(f"ip\n{i}", T0, None, T0, 60) for i in range(50)]
    )
    for echo, expected_lines in [
        (ConsoleSink().add, 50),
        (ConsoleSink(preview=3).add, 3),
        (lambda df: export_alerts(df, f"{tmp_path}/text", echo=True), 50),
    ]:
        echo(alerts_df)
        assert len(set(capsys.readouterr().out.splitlines())) == expected_lines


def test_store_purges_expired_rows_on_each_batch(spark, tmp_path, capsys):
    source = StreamInputFolder(spark, tmp_path, "alert_writes")

    def run_batch(*writes: tuple) -> list[tuple]:
        source.deliver(writes)
        store = AlertStore(spark, f"{tmp_path}/store", retention_seconds=0)
        start_expiring_store(
            source.stream(), f"{tmp_path}/checkpoint", store, echo=True
        ).wait()
        assert len(capsys.readouterr().out.splitlines()) == len(writes)
        assert count_stored_rows(tmp_path / "store") == store.read().count()
        return rows(store.read(), "ip", "expires_at")

    assert run_batch(("a", T0, None, T0, 432_000), ("b", T0, None, T0, 0)) == [
        ("a", T0 + 432_000),
        ("b", None),
    ]
    assert run_batch(("a", T0, None, T0 + 1, 60), ("c", T0, None, T0 + 61, 60)) == [
        ("b", None),
        ("c", T0 + 121),
    ]
    assert run_batch(("a", T0, None, T0 + 120, 60)) == [
        ("a", T0 + 180),
        ("b", None),
        ("c", T0 + 121),
    ]


@pytest.mark.parametrize("kind", [AlertStore, AlertLog])
def test_purging_loses_no_live_rows_during_concurrent_reads_and_writes(
    spark, tmp_path, kind
):
    def write_and_verify(writer_id: str) -> None:
        table = kind(spark, str(tmp_path))
        for i in range(3):
            writes_df = make_df(
                spark, "alert_writes", [(f"{writer_id}{i}", T0, None, T0, 0)]
            ).coalesce(1)
            table.add(
                to_alert_writes(writes_df, None).union(
                    to_alert_writes(
                        writes_df.withColumn("ip", F.lit("gone")), 1, at(T0)
                    )
                )
            )
            writer_alerts_df = table.live().filter(F.col("ip").startswith(writer_id))
            assert rows(writer_alerts_df, "ip") == [
                (f"{writer_id}{n}",) for n in range(i + 1)
            ]

    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(write_and_verify, writer_id) for writer_id in "ab"]
        while not all(future.done() for future in futures):
            kind(spark, str(tmp_path)).shed()
    assert [future.result() for future in futures] == [None, None]
    kind(spark, str(tmp_path)).shed()
    assert rows(kind(spark, str(tmp_path)).read(), "ip") == [
        (f"{writer_id}{n}",) for writer_id in "ab" for n in range(3)
    ]


def test_one_detector_stops_and_resumes_while_the_others_write(
    spark, tmp_path, awkward_dir
):
    source = StreamInputFolder(spark, tmp_path, "ad_actions")
    table_path = f"{tmp_path}/alerts"
    source.deliver(awkward.actions())

    def start_detector(name: str, every_seconds: int | None):
        checkpoint = f"{tmp_path}/{name}"
        return chains.start_shared_detector(
            name, source.stream(), checkpoint, table_path, every_seconds=every_seconds
        )

    with start_detector("main", 1) + start_detector("one_pass", 1) as other_jobs:
        with start_detector("three_rule", 1) as job_to_stop:
            job_to_stop.queries[0].processAllAvailable()
        start_detector("three_rule", None).wait()
        other_jobs.catch_up()
    count_cols = [
        F.count_if(F.col("job") == name).alias(f"{name}_alerts")
        for name in chains.DETECTORS
    ]
    alerts_df = chains.open_shared_alert_table(spark, table_path).read()
    assert_same_table(
        alerts_df.groupBy("ip", "datets").agg(*count_cols),
        run_sql(SHARED_ALERT_TABLE_JOB_SQL, awkward_dir),
    )
    assert set(rows(alerts_df, "job", "ttl_seconds")) == {
        ("main", 600),
        ("one_pass", 432_000),
        ("three_rule", 432_000),
    }
