"""Helpers for comparing Spark results with DuckDB queries over the same Parquet tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def _to_python_values(column: pa.ChunkedArray) -> list:
    return (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
    ).to_pylist()


def _field_signature(field: pa.Field) -> tuple[str, str]:
    return field.name, str(field.type).replace("<", "[").partition("[")[0]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def non_float_sort_key(row: tuple) -> list:
        return [(value is None, value) for value in row if not isinstance(value, float)]

    return sorted(zip(*map(_to_python_values, table.columns)), key=non_float_sort_key)


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a relative tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [_field_signature(field) for field in actual.schema] == [
        _field_signature(field) for field in expected.schema
    ]
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or actual_row == tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        ), f"{actual_row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
