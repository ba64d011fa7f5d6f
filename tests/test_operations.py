"""Test operational scenarios: concurrent writer processes, startup failures and long backlogs."""

from __future__ import annotations

import os
import subprocess
import sys
from contextlib import suppress
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clicksieve.functions.time import DAY
from clicksieve.operators.alerts import to_alert_writes
from clicksieve.session import build_session
from clicksieve.sinks.alerts import AlertStore
from clicksieve.sinks.snapshots import ConcurrentRewriteError
from clicksieve.sources.spool import Spool
from clicksieve.sources.topics import FolderTopic
from clicksieve.streaming import chains
from clicksieve.streaming.runner import write_parquet_stream
from tests.builders import T0, make_df, rows

CONCURRENT_WRITE_COUNT = 6


def write_and_expire_alerts(spark, path: str, ip: str) -> None:
    """Write one permanent and one expired alert, then purge expired alerts, ignoring rewrite conflicts."""
    store = AlertStore(spark, path)
    alert = make_df(spark, "alert_writes", [(ip, T0, None, T0, 0)]).coalesce(1)
    expired = to_alert_writes(
        alert.withColumn("ip", F.lit("gone")), 1, F.timestamp_seconds(F.lit(T0))
    )
    store.add(to_alert_writes(alert, None).union(expired))
    with suppress(ConcurrentRewriteError):
        store.shed()


def other_writer(path: str) -> None:
    spark = build_session(
        "other-writer", "local[2]", {"spark.sql.shuffle.partitions": "2"}
    )
    for index in range(CONCURRENT_WRITE_COUNT):
        write_and_expire_alerts(spark, path, f"other-{index}")


def test_concurrent_processes_write_and_purge_without_data_loss(spark, tmp_path):
    script = f"from {__name__} import other_writer; other_writer({str(tmp_path)!r})"
    written_ips = [f"other-{index}" for index in range(CONCURRENT_WRITE_COUNT)]
    with subprocess.Popen(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[1]
    ) as writer_process:
        for index in count():
            written_ips.append(f"own-{index}")
            write_and_expire_alerts(spark, str(tmp_path), written_ips[-1])
            if writer_process.poll() is not None:
                break
    assert writer_process.returncode == 0
    AlertStore(spark, str(tmp_path)).shed()
    assert rows(AlertStore(spark, str(tmp_path)).read(), "ip") == [
        (ip,) for ip in sorted(written_ips)
    ]


class UnreadableTopic(FolderTopic):
    def subscribe(self, spark, max_bytes=None):
        raise PermissionError(self.path)


@pytest.mark.parametrize("all_detectors", [False, True])
def test_detector_startup_failure_does_not_leak_relay_query(
    spark, tmp_path, all_detectors
):
    spool = Spool(spark, f"{tmp_path}/spool")
    topic = UnreadableTopic(f"{tmp_path}/topic")
    store = AlertStore(spark, f"{tmp_path}/alerts")
    checkpoint = f"{tmp_path}/checkpoint"
    initial_run_ids = {query.runId for query in spark.streams.active}
    with pytest.raises(PermissionError):
        if all_detectors:
            chains.start_all_detectors(
                spark, topic, checkpoint, store, spool=spool, every_seconds=1
            )
        else:
            chains.start_spool_to_alerts(
                spool, checkpoint, store, topic=topic, every_seconds=1
            )
    assert {query.runId for query in spark.streams.active} <= initial_run_ids


def test_topic_with_short_max_file_age_delivers_long_backlog_exactly_once(
    spark, tmp_path
):
    topic = FolderTopic(f"{tmp_path}/topic", max_files_per_trigger=1, remembered_days=1)
    for days in ((0, 10, 20), (21, 40)):
        for day in days:
            topic.publish(
                make_df(spark, "value string", [(f"day {day}",)]).coalesce(1),
                f"day-{day}",
            )
            for file in (tmp_path / "topic" / f"day-{day}").iterdir():
                os.utime(file, (T0 + day * DAY,) * 2)
        write_parquet_stream(
            topic.subscribe(spark),
            f"{tmp_path}/copy",
            f"{tmp_path}/checkpoint",
            "copy",
            None,
        ).wait()
    assert rows(spark.read.parquet(f"{tmp_path}/copy"), "value") == [
        (b"day %d" % day,) for day in (0, 10, 20, 21, 40)
    ]
