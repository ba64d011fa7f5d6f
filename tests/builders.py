"""Builders for small test inputs. Timestamps are passed in and returned as epoch seconds."""

from __future__ import annotations

import json
import shutil
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from clicksieve.operators.parsing import filter_valid_actions
from clicksieve.sources.tables import TABLE_SCHEMAS, stream_parquet

# 2025-03-08T00:00:00Z, the day before daylight saving time starts in North America.
T0 = 1_741_392_000

SCHEMAS = {
    **TABLE_SCHEMAS,
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(schema: str, records: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from records. ``schema`` is a table name in ``SCHEMAS`` or a DDL string."""
    records, columns = list(records), {}
    for index, field in enumerate(SCHEMAS.get(schema, schema).split(",")):
        name, data_type = field.split()
        values = [record[index] for record in records]
        if data_type.startswith("timestamp"):
            values = [
                None if value is None else int(value * 1_000_000) for value in values
            ]
        columns[name] = pa.array(values, _ARROW_TYPES[data_type])
    return pa.table(columns)


def make_df(spark: SparkSession, schema: str, records: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, records), SCHEMAS.get(schema, schema)
    )


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    for name, records in tables.items():
        pq.write_table(make_arrow_table(name, records), folder / f"{name}.parquet")
    return str(folder)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples."""

    def to_python_values(column: pa.ChunkedArray) -> list:
        if not pa.types.is_timestamp(column.type):
            return column.to_pylist()
        return [
            None if micros is None else micros / 1_000_000
            for micros in column.cast(pa.int64()).to_pylist()
        ]

    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        zip(*map(to_python_values, table.columns)),
        key=lambda row: [(value is None, value) for value in row],
    )


def make_actions(
    ip: str,
    action_type: str | None,
    count: int = 1,
    at: int = T0,
    category="news",
    arrived=None,
) -> list[tuple]:
    """Return ``count`` identical ``ad_actions`` rows."""
    return [(at, category, ip, action_type, at if arrived is None else arrived)] * count


def make_category_views(
    ip: str, n_categories: int, at: int = T0, arrived=None
) -> list[tuple]:
    """Return one view action for each of ``n_categories`` distinct categories."""
    return [
        row
        for i in range(n_categories)
        for row in make_actions(ip, "view", 1, at, str(i), arrived)
    ]


def make_actions_df(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    return filter_valid_actions(make_df(spark, "ad_actions", records))


def as_line(action: tuple) -> str:
    return json.dumps(dict(zip(("unix_time", "category_id", "ip", "type"), action)))


def as_messages(actions: Iterable[tuple], first_offset: int = 0) -> list[tuple]:
    """Convert ``ad_actions`` rows to ``topic_messages`` rows."""
    return [
        (0, offset, row[4], f"{as_line(row)},".encode())
        for offset, row in enumerate(actions, first_offset)
    ]


def as_file(actions: Iterable[tuple], newline: str = "\n") -> str:
    return "[" + f",{newline}".join(map(as_line, actions)) + "]"


class StreamInputFolder:
    """The input folder of a streaming file source, to which tests write rows."""

    def __init__(self, spark: SparkSession, folder: Path, table: str):
        self._spark, self._table = spark, table
        self.folder = folder / "feed"
        self.folder.mkdir()

    def deliver(self, records: Iterable[tuple]) -> None:
        name = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(self._table, records), self.folder / f"_{name}")
        (self.folder / f"_{name}").rename(self.folder / name)

    def stream(self) -> DataFrame:
        stream = stream_parquet(self._spark, str(self.folder), SCHEMAS[self._table])
        return filter_valid_actions(stream) if self._table == "ad_actions" else stream


def copy_uncommitted_checkpoint(checkpoint: str) -> str:
    """Copy a checkpoint without its last commit, simulating a crash between writing a batch and committing it."""

    def ignore_last_commit(folder: str, names: list[str]) -> list[str]:
        batch_ids = [int(name) for name in names if name.isdigit()]
        return (
            [str(max(batch_ids)), f".{max(batch_ids)}.crc"]
            if Path(folder).name == "commits" and batch_ids
            else []
        )

    return shutil.copytree(
        checkpoint, f"{checkpoint}-crashed", ignore=ignore_last_commit
    )
