"""Tests for the jobs that maintain stored tables. All traffic, including malformed messages, is synthetic."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from clicksieve.functions.wire import ACTION_FIELDS
from clicksieve.jobs import alert_tables
from clicksieve.jobs.ingest import recover_rejects
from clicksieve.jobs.ip_history import IpHistory, ProfileChanges
from clicksieve.jobs.traffic import separate_suspect_traffic, store_reach_summaries
from clicksieve.operators import lateness
from clicksieve.operators.alerts import live_alerts
from clicksieve.operators.detectors import detect
from clicksieve.operators.profile import WINDOW_KEY
from clicksieve.queries.common import read_stored_actions
from clicksieve.queries.traffic import IP_HISTORY_TABLE_SQL
from clicksieve.sinks.alerts import AlertStore
from clicksieve.sinks.snapshots import KeyedTable, SnapshotTable
from clicksieve.sinks.table import AppendTable, Layout
from clicksieve.sources.topics import FolderTopic
from clicksieve.streaming.ingest import start_ingest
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

SECONDS_PER_DAY = 86_400


def test_backfill_overwrites_only_the_days_it_covers(spark, tmp_path):
    def run_backfill(topic: str, messages: list[tuple], **options) -> list[tuple]:
        FolderTopic(f"{tmp_path}/{topic}").publish(
            make_df(spark, "topic_messages", messages)
        )
        return rows(
            alert_tables.backfill(
                spark, f"{tmp_path}/{topic}", f"{tmp_path}/alerts", **options
            ).read()
        )

    three_days = as_messages(
        row
        for day in range(3)
        for row in make_actions("old", "click", 6, T0 + day * SECONDS_PER_DAY)
    )
    assert run_backfill("first", three_days) == [
        ("old", T0),
        ("old", T0 + SECONDS_PER_DAY),
        ("old", T0 + 2 * SECONDS_PER_DAY),
    ]
    two_days = as_messages(
        make_actions("new", "click", 6, T0)
        + make_actions("harmless", "view", 1, T0 + SECONDS_PER_DAY)
    )
    assert run_backfill("second", two_days) == [
        ("new", T0),
        ("old", T0 + 2 * SECONDS_PER_DAY),
    ]
    one_day_result = run_backfill(
        "third", [*three_days, (0, 99, T0, b"noise")], days=[date(2025, 3, 9)]
    )
    assert one_day_result == [
        ("new", T0),
        ("old", T0 + SECONDS_PER_DAY),
        ("old", T0 + 2 * SECONDS_PER_DAY),
    ]
    rerun_table = alert_tables.backfill(
        spark, f"{tmp_path}/third", f"{tmp_path}/alerts", days=[date(2025, 3, 9)]
    )
    assert rows(rerun_table.read()) == one_day_result
    with pytest.raises(Exception, match="read-as-SnapshotTable"):
        spark.read.schema(rerun_table.schema).parquet(f"{tmp_path}/alerts").collect()
    quarantine = SnapshotTable(spark, f"{tmp_path}/alerts/_quarantine")
    assert rows(quarantine.read(), "value", "problem") == [(b"noise", "malformed")]


def test_backfill_from_missing_topic_fails_instead_of_clearing_partitions(
    spark, tmp_path
):
    with pytest.raises(AnalysisException, match="does not exist"):
        alert_tables.backfill(
            spark, f"{tmp_path}/missing", f"{tmp_path}/alerts", days=[date(2025, 3, 8)]
        )
    assert list(tmp_path.iterdir()) == []


def test_merge_upserts_alerts_and_is_idempotent(spark, tmp_path):
    store = AlertStore(spark, str(tmp_path))
    store.add(
        make_df(
            spark,
            "alert_writes",
            [("known", T0, "1", T0 + 5_000, None), ("quiet", T0, None, T0, 60)],
        )
    )
    actions_df = make_actions_df(
        spark, make_actions("known", "click", 6) + make_actions("new", "click", 6)
    )
    now = F.timestamp_seconds(F.lit(T0 + 1_000))
    assert rows(
        alert_tables.merge_new_alerts(store, actions_df, now),
        "ip",
        "expires_at",
        "outcome",
    ) == [
        ("known", T0 + 1_600, "updated"),
        ("new", T0 + 1_600, "inserted"),
        ("quiet", T0 + 60, "untouched"),
    ]
    first_merge_rows = rows(store.read())
    alert_tables.merge_new_alerts(store, actions_df, now)
    assert rows(store.read()) == first_merge_rows


def test_corrected_table_matches_full_rebuild(spark, tmp_path, sample_dir):
    actions_df = read_stored_actions(spark, sample_dir)
    verdicts_df = lateness.compare_on_time_and_final_verdicts(actions_df)
    corrections_df = lateness.get_alert_corrections(verdicts_df)
    assert set(rows(corrections_df, "correction")) == {("added",), ("retracted",)}
    table = KeyedTable(
        spark,
        str(tmp_path),
        "ip string, window_start timestamp",
        Layout("window_start"),
        WINDOW_KEY,
    )
    table.upsert(verdicts_df.filter("flagged_in_time"))
    for _ in range(2):
        alert_tables.apply_corrections(table, corrections_df)
        assert rows(table.read()) == rows(detect(actions_df), "ip", "window_start")


def interrupt(*_, **__):
    raise KeyboardInterrupt


def test_compaction_preserves_live_alerts_even_if_interrupted(
    spark, tmp_path, monkeypatch
):
    writes_df = make_df(
        spark,
        "alert_writes",
        [
            ("hidden", T0, None, T0, 432_000),
            ("hidden", T0, None, T0 + 1, 60),
            ("forever", T0 + SECONDS_PER_DAY, "1", T0, 0),
            (
                "just expired",
                T0 + SECONDS_PER_DAY,
                None,
                T0 + 2 * SECONDS_PER_DAY - 60,
                60,
            ),
            *[("newest", T0 + 2 * SECONDS_PER_DAY, None, T0 + 2 * SECONDS_PER_DAY, 60)]
            * 2,
        ],
    )
    SnapshotTable(spark, str(tmp_path), writes_df.schema, Layout("datets")).replace(
        writes_df
    )
    log = SnapshotTable(spark, str(tmp_path), retention_seconds=0)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr("clicksieve.files.Folder.move", interrupt)
        alert_tables.compact(log)
    assert rows(log.read()) == rows(writes_df)

    compaction_stats = [row[1:] for row in rows(alert_tables.compact(log))]
    assert compaction_stats == [(2, 1, 1, 0), (2, 0, 1, 1), (2, 1, 0, 1)]
    assert log.partitions() == ["2025-03-09", "2025-03-10"]
    assert rows(log.read()) == rows(live_alerts(writes_df), *writes_df.columns)
    assert rows(alert_tables.compact(log), "writes", "kept") == [(1, 1), (1, 1)]


def test_every_action_is_stored_as_either_clean_or_suspect(spark, tmp_path):
    suspect = make_actions("a", "click", 6)
    clean = make_actions("a", "click", 5, T0 + 300) + make_actions(
        "b", None, category=None
    )
    separate_suspect_traffic(make_actions_df(spark, suspect + clean), f"{tmp_path}/out")
    dfs_by_verdict = {
        verdict: spark.read.parquet(f"{tmp_path}/out/verdict={verdict}")
        for verdict in ("clean", "suspect")
    }
    assert rows(dfs_by_verdict["suspect"], "ip", "window_start") == [("a", T0)] * 6
    assert rows(dfs_by_verdict["clean"], *ACTION_FIELDS) == rows(
        make_actions_df(spark, clean), *ACTION_FIELDS
    )


def test_ip_history_is_unaffected_by_batching_replays_or_interruptions(
    spark, tmp_path, awkward_dir, monkeypatch
):
    loads = {
        f"load-{i}": make_actions_df(spark, awkward.actions()[i::3]) for i in range(3)
    }
    IpHistory(spark, str(tmp_path)).load(loads["load-0"], "load-0")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ProfileChanges, "append", interrupt)
        IpHistory(spark, str(tmp_path)).load(loads["load-1"], "load-1")

    history = IpHistory(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="load-1"):
        history.load(loads["load-2"], "load-2")
    for load_id in [*loads, "load-2"]:
        history.load(loads[load_id], load_id)
    assert_same_table(history.read(), run_sql(IP_HISTORY_TABLE_SQL, awkward_dir))


def test_reach_summary_load_is_idempotent_even_after_later_loads(spark, tmp_path):
    for load_id in ("a", "b", "a"):
        summaries_df = store_reach_summaries(
            make_actions_df(spark, make_actions(load_id, "view", 5)),
            str(tmp_path),
            load_id,
        )
    assert rows(summaries_df, "actions") == [(10,)]


def test_rejected_messages_are_recovered_exactly_once_even_if_interrupted(
    spark, tmp_path, monkeypatch
):
    recoverable = {
        '{"unix_time": "1741392000", "ip": "quoted"}': (T0, "quoted"),
        '[{"x": "\\":1", "unix_time": 1741392000.99999999999, "ip": "fraction"},': (
            T0,
            "fraction",
        ),
        '{"unix_time": "1741392000999.5", "ip": "millis"}]': (T0, "millis"),
        '{"unix_time": 1741392000, "ip": null, "IP": "upper"}': (T0, "upper"),
        '{"unix_time": 1000000000000, "IP": "other", "ip": "own"}': (10**9, "own"),
    }
    invalid_timestamps = [
        "1.741392e9",
        "-1741392000",
        '" 1741392000"',
        '"1741392000\\n"',
        "999999999999",
        "0.5",
        "9" * 30,
        "[1]",
    ]
    unrecoverable = [
        f'{{"unix_time": {timestamp}, "ip": "a"}}' for timestamp in invalid_timestamps
    ]
    unrecoverable += [
        '{"unix_time": "1741392000", "Ip": "a", "x": {"IP": "a"}}',
        '{"unix_time": "1741392000", "ip": "a"',
    ]
    messages = [
        (0, offset, T0, line.encode())
        for offset, line in enumerate([*recoverable, *unrecoverable])
    ]
    source = StreamInputFolder(spark, tmp_path, "topic_messages")
    without_offsets = [(None, None, *messages[2][2:])] * 2
    source.deliver(
        [
            *messages,
            messages[0],
            *without_offsets,
            *as_messages(make_actions("valid", "view"), 99),
        ]
    )
    start_ingest(
        source.stream(),
        f"{tmp_path}/c",
        f"{tmp_path}/actions",
        quarantine=f"{tmp_path}/q",
    ).wait()
    quarantine = SnapshotTable(spark, f"{tmp_path}/q")
    actions_table = AppendTable(spark, f"{tmp_path}/actions")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr("clicksieve.files.Folder.write_json", interrupt)
        recover_rejects(quarantine, actions_table)

    expected = sorted([*recoverable.values(), *[(T0, "millis")] * 2])
    assert (
        rows(recover_rejects(quarantine, actions_table), "unix_time", "ip") == expected
    )
    assert recover_rejects(quarantine, actions_table).isEmpty()
    assert rows(actions_table.read(), "unix_time", "ip") == [*expected, (T0, "valid")]
    assert rows(quarantine.read(), "value") == sorted(
        (line.encode(),) for line in unrecoverable
    )
