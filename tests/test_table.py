"""Tests for table behavior under retried, failed and interrupted writes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clicksieve.files import Folder
from clicksieve.sinks import snapshots
from clicksieve.sinks.snapshots import ConcurrentRewriteError, KeyedTable, SnapshotTable
from clicksieve.sinks.table import AppendTable, Layout
from tests.builders import T0, make_df, rows

SCHEMA = "name string, at timestamp, amount bigint"
KEY = ["name", "at"]
T1 = T0 + 86_400


@pytest.fixture
def some(spark):
    return lambda *records: make_df(spark, SCHEMA, records).coalesce(1)


@pytest.fixture
def table(spark, tmp_path, some):
    snapshot_table = SnapshotTable(spark, str(tmp_path), SCHEMA, Layout("at"))
    snapshot_table.replace(some(("a", T0, 1), ("b", T1, 2)))
    return snapshot_table


@pytest.fixture
def log(spark, tmp_path):
    return AppendTable(spark, str(tmp_path), SCHEMA, Layout("at"))


def test_table_is_partitioned_by_utc_day_and_validates_metadata_on_open(
    spark, tmp_path, table
):
    reopened = SnapshotTable(spark, str(tmp_path))
    assert reopened.partitions() == ["2025-03-08", "2025-03-09"]
    assert rows(reopened.read(["2025-03-09"])) == [("b", T1, 2)]
    with pytest.raises(FileNotFoundError):
        SnapshotTable(spark, f"{tmp_path}/missing")
    with pytest.raises(ValueError, match="must be opened as SnapshotTable"):
        AppendTable(spark, str(tmp_path))
    with pytest.raises(ValueError, match="span_seconds=600"):
        SnapshotTable(spark, str(tmp_path), SCHEMA, Layout("at", 600))


def test_upsert_writes_only_changed_rows(spark, tmp_path, some):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, Layout("at", bucket_by="name"), KEY
    )
    table.upsert(some(("a", T0, 1), ("b", T0, 2), (None, T0, 3)))
    files_before = set(table.read().inputFiles())
    table.upsert(
        some(("b", T0, 5), ("c", T1, 6)),
        delete=some(("b", T0, 0), (None, T0, 0), ("unknown", T0, 0)),
    )
    files_after = set(table.read().inputFiles())
    assert (
        files_before < files_after
        and spark.read.parquet(*files_after - files_before).count() == 4
    )
    for _ in range(2):
        assert rows(KeyedTable(spark, str(tmp_path)).read()) == [
            ("a", T0, 1),
            ("b", T0, 5),
            ("c", T1, 6),
        ]
        table.compact()


def test_auto_compaction_limits_write_directories_and_keeps_latest_value(
    spark, tmp_path, some
):
    table = KeyedTable(
        spark,
        str(tmp_path),
        SCHEMA,
        Layout("at"),
        KEY,
        max_writes=3,
        retention_seconds=0,
    )
    for amount, write_id in enumerate("zyxwvutz"):
        table.upsert(some(("a", T0, amount)), write=write_id)
        assert len(list(tmp_path.glob("_rows/*/write=*"))) <= 3
    assert rows(table.read()) == [("a", T0, 6)]


def test_rewrite_drops_empty_partition(spark, tmp_path, table, some):
    reopened = SnapshotTable(spark, str(tmp_path), retention_seconds=0)
    reopened.rewrite(lambda existing_df: existing_df.filter("name != 'a'"))
    assert rows(table.read()) == [("b", T1, 2)]
    assert (table.partitions(), table.superseded()) == (["2025-03-09"], [])


def test_rewrite_preserves_concurrent_append(spark, tmp_path, table, some):
    def drop_all_with_concurrent_append(existing_df):
        table.append(some(("meanwhile", T0, 7)))
        return existing_df.limit(0)

    SnapshotTable(spark, str(tmp_path), retention_seconds=0).rewrite(
        drop_all_with_concurrent_append
    )
    assert rows(table.read()) == [("meanwhile", T0, 7)]


def test_concurrent_rewrites_fail_on_second_commit(table, some):
    def commit_conflicting_replace(existing_df):
        table.replace(some(("first", T0, 7)))
        return existing_df

    with pytest.raises(ConcurrentRewriteError):
        table.rewrite(commit_conflicting_replace)
    assert rows(table.read()) == [("b", T1, 2), ("first", T0, 7)]


def test_append_is_idempotent_per_write_id(spark, tmp_path, log, some):
    for amount in (3, 4):
        assert rows(log.append(some(("c", T0, amount)), "007")) == [("c", T0, 3)]
    log.append(some(("d", T0, 6)), "7")
    assert (
        rows(log.read())
        == rows(spark.read.parquet(str(tmp_path)), *KEY, "amount")
        == [("c", T0, 3), ("d", T0, 6)]
    )
    with pytest.raises(ValueError, match="a write is named"):
        log.append(some(), "../elsewhere")


def test_replace_is_idempotent_per_write_id(table, some):
    for amount in (3, 4):
        table.replace(some(("c", T0, amount)), write="job-7")
    assert rows(table.read()) == [("b", T1, 2), ("c", T0, 3)]


def test_extend_groups_excludes_own_previous_attempt_from_existing_rows(
    spark, tmp_path, some
):
    log = SnapshotTable(
        spark, str(tmp_path), SCHEMA, Layout("at", bucket_by="name"), max_writes=1
    )
    assert log.extend_groups(some(("a", T0, 1), ("b", T0, 2)), KEY, "first")[1] is None
    for _ in range(2):
        new_df, existing_df = log.extend_groups(
            some(("a", T0, 3), ("a", T1, 4)), KEY, "second"
        )
        assert (rows(new_df, "amount"), rows(existing_df, "amount")) == (
            [(3,), (4,)],
            [(1,)],
        )


def test_failed_write_leaves_table_unchanged(tmp_path, table):
    files_before = set(tmp_path.rglob("*"))
    failing_df = table.read().withColumn(
        "amount", F.when(F.col("name") == "a", 9).otherwise(F.raise_error("disk full"))
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df.coalesce(1))
    assert rows(table.read()) == [("a", T0, 1), ("b", T1, 2)]
    assert set(tmp_path.rglob("*")) == files_before


def test_retry_completes_write_interrupted_between_partitions(
    spark, tmp_path, table, monkeypatch
):
    original_move = Folder.move

    def move_first_day_only(folder: Folder, name: str, destination: str) -> None:
        if "2025-03-09" in name:
            raise OSError("connection lost")
        original_move(folder, name, destination)

    def add_ten(target_table: SnapshotTable) -> None:
        target_table.replace(
            target_table.read().withColumn("amount", F.col("amount") + 10),
            write="raise",
        )

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "move", move_first_day_only)
        add_ten(table)
    assert rows(table.read()) == [("a", T0, 11), ("b", T1, 2)]
    add_ten(SnapshotTable(spark, str(tmp_path)))
    assert rows(table.read()) == [("a", T0, 11), ("b", T1, 12)]


def test_reads_are_snapshot_isolated(spark, tmp_path, table, some):
    reader = SnapshotTable(spark, str(tmp_path))
    snapshot_df = reader.read()
    table.replace(some(("z", T0, 9)))
    assert rows(snapshot_df, "name") == [("a",), ("b",)]
    assert rows(reader.read(), "name") == [("b",), ("z",)]


def reopen_table(spark, path, retention_seconds) -> SnapshotTable:
    snapshots._created_in_this_run.clear()
    return SnapshotTable(spark, str(path), retention_seconds=retention_seconds)


@pytest.mark.parametrize(("retention_seconds", "kept"), [(0, 1), (3_600, 6), (None, 6)])
def test_retention_cleanup_only_deletes_writes_from_current_run(
    spark, tmp_path, table, some, retention_seconds, kept
):
    previous_run_dirs = set(tmp_path.glob("_rows/day=*/write=*"))
    writer = reopen_table(spark, tmp_path, retention_seconds)
    for amount in range(5):
        writer.replace(some(("a", T0, amount)))
    writer.compact(["2025-03-08"])
    assert all(path.exists() for path in previous_run_dirs)
    assert len(set(tmp_path.glob("_rows/day=*/write=*")) - previous_run_dirs) == kept
    assert rows(table.read()) == [("a", T0, 4), ("b", T1, 2)]


def test_previous_run_rows_stay_superseded_after_partition_is_emptied(
    spark, tmp_path, table, some
):
    writer = reopen_table(spark, tmp_path, 0)
    writer.replace(some(), ["2025-03-08"])
    writer.tidy_up()
    assert rows(table.read()) == [("b", T1, 2)]
    assert len(writer.superseded()) == 1


def test_short_span_layout_writes_one_file_per_partition(spark, tmp_path):
    shuffled_df = make_df(
        spark, SCHEMA, [("a", T0 + i % 3 * 600, i) for i in range(90)]
    ).repartition(8)
    assert (
        len(
            AppendTable(spark, str(tmp_path), SCHEMA, Layout("at", 600))
            .append(shuffled_df)
            .inputFiles()
        )
        == 3
    )
