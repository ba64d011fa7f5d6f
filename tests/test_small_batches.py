"""Write amplification tests: a small batch of late actions writes only a few rows, regardless of table size."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq
import pytest

from clicksieve.jobs.ip_history import IpHistory
from clicksieve.queries.common import read_stored_actions
from clicksieve.streaming import closed_windows, enforcement, live_tables
from tests.builders import T0, StreamInputFolder, make_actions_df, make_actions

GATEWAY_IP = "203.0.113.77"
THREE_LATE_CLICKS = [
    row
    for day in range(3)
    for row in make_actions(GATEWAY_IP, "click", 1, T0 - day * 86_400, "unseen")
]
LATER_BURST = make_actions(GATEWAY_IP, "click", 6, 2**31) + make_actions(
    "clock", "view", 1, 2**31 + 999
)


def count_rows_written(write_fn, folder) -> int:
    files_before = set(folder.rglob("part-*.parquet"))
    write_fn()
    return sum(
        pq.read_metadata(file).num_rows
        for file in set(folder.rglob("part-*.parquet")) - files_before
    )


@pytest.mark.parametrize(
    ("start", "table", "delivery"),
    [
        (live_tables.start_live_profile, "ad_actions", THREE_LATE_CLICKS),
        (live_tables.start_early_warnings, "ad_actions", THREE_LATE_CLICKS),
        (live_tables.start_unviewed_clicks, "ad_actions", THREE_LATE_CLICKS),
        (closed_windows.start_cooldown_detector, "ad_actions", LATER_BURST),
        (
            enforcement.start_alert_upserts,
            "alert_writes",
            [(GATEWAY_IP, T0 - n * 86_400, None, T0, 60) for n in range(3)],
        ),
    ],
)
def test_small_batch_after_backfill_writes_few_rows(
    spark, tmp_path, sample_dir, start, table, delivery
):
    source = StreamInputFolder(spark, tmp_path, table)
    shutil.copy(f"{sample_dir}/{table}.parquet", source.folder / "0.parquet")
    start(source.stream(), f"{tmp_path}/checkpoint", f"{tmp_path}/output").wait()
    source.deliver(delivery)

    def run_with_processing_time_trigger() -> None:
        with start(
            source.stream(),
            f"{tmp_path}/checkpoint",
            f"{tmp_path}/output",
            every_seconds=0,
        ) as job:
            job.catch_up()

    assert 0 < count_rows_written(run_with_processing_time_trigger, tmp_path) <= 9


def test_incremental_ip_history_load_writes_few_rows(spark, tmp_path, sample_dir):
    IpHistory(spark, str(tmp_path)).load(read_stored_actions(spark, sample_dir), "week")
    late_df = make_actions_df(spark, THREE_LATE_CLICKS)
    assert (
        count_rows_written(
            lambda: IpHistory(spark, str(tmp_path)).load(late_df, "late"), tmp_path
        )
        == 5
    )
