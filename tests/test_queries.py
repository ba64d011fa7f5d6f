"""Check that the built-in queries return the same results as their reference SQL."""

from __future__ import annotations

import inspect

import pytest

from clicksieve.cli import get_builtin_queries
from tests.compare import assert_same_table, run_sql

QUERIES = get_builtin_queries()
STATEMENTS = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", [name for name, sql in STATEMENTS.items() if sql])
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(STATEMENTS[name], data_dir)
    assert expected.num_rows or tables == "empty_dir"
    assert_same_table(QUERIES[name](spark, data_dir), expected)


@pytest.mark.parametrize(
    "name",
    [
        "split_clean_traffic",
        "alert_episodes",
        "blocked_traffic",
        "unviewed_clicks_stream",
    ],
)
@pytest.mark.usefixtures("as_if_large")
def test_query_matches_reference_sql_when_hot_keys_are_salted(spark, awkward_dir, name):
    assert_same_table(
        QUERIES[name](spark, awkward_dir), run_sql(STATEMENTS[name], awkward_dir)
    )


@pytest.mark.parametrize("name", [name for name, sql in STATEMENTS.items() if not sql])
def test_query_without_reference_sql_handles_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).count() == 0
