"""Check the physical plan properties that the queries need in order to scale."""

from __future__ import annotations

import re

import pytest

from clicksieve.cli import get_builtin_queries

QUERIES = get_builtin_queries()

# Detector name -> (expected shuffle count, whether the scan reads category_id).
DETECTORS = {
    "burst_volume": (1, False),
    "click_view_ratio": (1, False),
    "category_repeat": (2, True),
    "category_spread": (2, True),
    "activity_profile": (2, True),
    "fraud_reasons": (2, True),
    "fraud_composite": (2, True),
    "fraud_composite_null": (2, True),
}

RANGE_AND_GRID_QUERIES = [
    "alert_evidence",
    "blocked_traffic",
    "blocklist_size_by_ttl",
    "learn_rule_thresholds",
    "lockstep_ip_pairs",
    "rolling_burst_peaks",
    "settings_backtest",
    "ttl_backtest",
    "volume_threshold_curve",
    "watermark_delay_losses",
]


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("name", DETECTORS)
def test_detector_uses_single_scan_with_pushdown_and_partial_aggregation(plan_of, name):
    plan, (shuffle_count, reads_category) = plan_of(name), DETECTORS[name]
    operators = extract_operators(plan)
    assert operators.count("Scan") == 1
    assert (
        "IsNotNull(ip), GreaterThan(unix_time,0), LessThan(unix_time,4294967296)"
        in plan
    )
    read_schema = re.search(r"ReadSchema: .*", plan)[0]
    assert ("category_id" in read_schema, "arrived_at" in read_schema) == (
        reads_category,
        False,
    )
    shuffle_inputs = [
        previous_op
        for previous_op, op in zip(operators, operators[1:])
        if op == "Exchange"
    ]
    assert [op.endswith("HashAggregate") for op in shuffle_inputs] == [
        True
    ] * shuffle_count


@pytest.mark.parametrize("name", RANGE_AND_GRID_QUERIES)
def test_range_and_grid_queries_avoid_cross_joins_and_python_udfs(plan_of, name):
    assert [
        op
        for op in extract_operators(plan_of(name))
        if re.search("Cartesian|NestedLoop|Python|Arrow", op)
    ] == []


def test_json_is_parsed_once_per_line(plan_of):
    assert plan_of("spool_file_audit").count("from_json(ArrayType(StructType") == 1
