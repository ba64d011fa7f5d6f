from __future__ import annotations

import pytest

from clicksieve.functions.ratio import register_safe_ratio
from clicksieve.operators.detectors import (
    detect,
    detect_abnormal_ratios,
    detect_excess_categories,
)
from clicksieve.operators.parsing import parse_actions
from clicksieve.operators.profile import (
    HUNDRED_SECONDS,
    WINDOW_KEY,
    Windowing,
    count_by_window,
    build_window_profile,
)
from clicksieve.operators.rules import NULL_RATIO_RULE, CombinedRule, ThreeRules
from clicksieve.queries.common import read_stored_actions
from tests.builders import (
    T0,
    make_actions_df,
    make_actions,
    as_messages,
    make_df,
    make_category_views,
    rows,
)


def make_clicks_and_views(ip: str, clicks: int, views: int) -> list[tuple]:
    return make_actions(ip, "click", clicks) + make_actions(ip, "view", views)


# Each scenario holds the input traffic, each IP's expected (actions, clicks, views, categories, top_count),
# the IPs flagged by the safe-ratio rule, the IPs flagged by the null-ratio rule, and the ThreeRules reason codes.
SCENARIOS = {
    "many categories": (
        make_category_views("a", 11)
        + make_actions("a", "view", 5, category="4")
        + make_actions("a", "click", category="11")
        + make_category_views("b", 11)
        + make_actions("b", "view", category="4")
        + make_category_views("c", 4)
        + make_category_views("c", 3)
        + make_category_views("c", 1)
        + [
            row
            for category in "024"
            for row in make_actions("c", "click", category=category)
        ],
        {"a": (17, 1, 16, 12, 6), "b": (12, 0, 12, 11, 2), "c": (11, 3, 8, 5, 4)},
        "ab",
        "ab",
        {"a": "3", "c": "3"},
    ),
    "more clicks than views": (
        make_clicks_and_views("a", 6, 1)
        + make_clicks_and_views("b", 7, 0)
        + make_clicks_and_views("c", 2, 8),
        {"a": (7, 6, 1, 1, 7), "b": (7, 7, 0, 1, 7), "c": (10, 2, 8, 1, 10)},
        "ab",
        "a",
        {"a": "23", "b": "23", "c": "23"},
    ),
    "many clicks": (
        make_clicks_and_views("a", 12, 5)
        + make_clicks_and_views("b", 32, 0)
        + make_clicks_and_views("c", 0, 15),
        {"a": (17, 12, 5, 1, 17), "b": (32, 32, 0, 1, 32), "c": (15, 0, 15, 1, 15)},
        "b",
        "b",
        {"a": "23", "b": "2", "c": "2"},
    ),
}


@pytest.mark.parametrize("scenario", SCENARIOS)
def test_each_rule_set_flags_expected_ips(spark, scenario):
    traffic, expected_profiles, safe_ratio_ips, null_ratio_ips, reasons_by_ip = (
        SCENARIOS[scenario]
    )
    actions = parse_actions(make_df(spark, "topic_messages", as_messages(traffic)))
    actual_profiles = rows(
        build_window_profile(actions),
        "ip",
        "actions",
        "clicks",
        "views",
        "categories",
        "top_count",
    )
    assert actual_profiles == [
        (ip, *profile) for ip, profile in expected_profiles.items()
    ]
    assert rows(detect(actions), "ip", "window_start") == [
        (ip, T0) for ip in safe_ratio_ips
    ]
    assert rows(detect(actions, NULL_RATIO_RULE, HUNDRED_SECONDS), "ip") == [
        (ip,) for ip in null_ratio_ips
    ]
    expected_alerts = [
        (ip, reason, T0 + 300)
        for ip, reasons in reasons_by_ip.items()
        for reason in reasons
    ]
    assert (
        rows(detect(actions, ThreeRules()), "ip", "reason", "window_end")
        == expected_alerts
    )


def test_combined_rule_thresholds_are_exclusive(spark):
    traffic = (
        make_actions("30", None, 30)
        + make_actions("31", None, 31)
        + make_category_views("10", 10)
        + make_actions("10", "view", category=None)
    )
    traffic += (
        make_category_views("11", 11)
        + make_clicks_and_views("5:0", 5, 0)
        + make_clicks_and_views("6:0", 6, 0)
    )
    traffic += (
        make_clicks_and_views("10:2", 10, 2)
        + make_clicks_and_views("11:2", 11, 2)
        + make_actions("other", "Click", 9)
    )
    actions = make_actions_df(spark, traffic)
    assert rows(detect(actions), "ip") == [("11",), ("11:2",), ("31",), ("6:0",)]
    assert rows(detect(actions, NULL_RATIO_RULE), "ip", "ratio") == [
        ("11", 0.0),
        ("11:2", 5.5),
        ("31", None),
    ]
    assert rows(detect(actions, CombinedRule(29, 11, 5.5)), "ip") == [
        ("30",),
        ("31",),
        ("6:0",),
    ]


def test_three_rules_thresholds_are_exclusive(spark):
    traffic = make_actions("35", "view", 35, category=None) + make_actions(
        "36", "view", 36, category=None
    )
    traffic += make_actions("6", "view", 6) + make_actions("7", "view", 7, category="")
    traffic += make_actions("29", "click", 29, category=None) + make_actions(
        "30", "click", 30, category=None
    )
    alerts = detect(make_actions_df(spark, traffic), ThreeRules())
    assert rows(alerts, "ip", "reason") == [("29", "3"), ("36", "1"), ("7", "2")]


def test_ratio_rule_direction_is_configurable(spark):
    actions = make_actions_df(
        spark,
        make_clicks_and_views("a", 4, 0)
        + make_clicks_and_views("b", 6, 2)
        + make_actions("c", "view"),
    )
    rules = ThreeRules(ratio_limit=3, ratio_direction="above")
    assert rows(detect_abnormal_ratios(actions, rules), "ip", "views", "ratio") == [
        ("a", 0, 4.0)
    ]


def test_ratio_rule_matches_left_join_of_clicks_to_views(spark, awkward_dir):
    actions = read_stored_actions(spark, awkward_dir)
    clicks, views = (
        count_by_window(actions.filter(f"type = '{kind}'")).select(
            *WINDOW_KEY, f"{kind}s"
        )
        for kind in ("click", "view")
    )
    joined = (
        clicks.join(views, list(WINDOW_KEY), "left")
        .fillna({"views": 1})
        .filter("clicks / views < 30")
    )
    assert rows(detect_abnormal_ratios(actions), *WINDOW_KEY) == rows(
        joined, *WINDOW_KEY
    )


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    actions = make_actions_df(
        spark,
        [
            row
            for offset in (-1, 0, 299, 300)
            for row in make_actions("a", "view", at=T0 + offset)
        ],
    )
    assert rows(build_window_profile(actions), "window_start", "actions") == [
        (T0 - 300, 1),
        (T0, 2),
        (T0 + 300, 1),
    ]


def test_sliding_windows_detect_burst_across_window_boundary(spark):
    actions = make_actions_df(
        spark, make_actions("a", "view", 20, T0 - 1) + make_actions("a", "view", 20, T0)
    )
    assert detect(actions).isEmpty()
    assert rows(detect(actions, windowing=Windowing(300, 100)), "window_start") == [
        (T0 - 200,),
        (T0 - 100,),
    ]


def test_category_ids_are_sorted_by_code_point(spark):
    category_ids = ["", "04100", "4100", "Z", "a", "￮", "\U0001f600"]
    actions = make_actions_df(
        spark,
        [
            row
            for category in reversed(category_ids)
            for row in make_actions("a", None, 2, category=category)
        ],
    )
    assert rows(detect_excess_categories(actions, 6), "categories", "category_ids") == [
        (7, category_ids)
    ]


def test_safe_ratio_is_callable_from_sql(spark):
    register_safe_ratio(spark, "per_view")
    assert rows(
        spark.sql("SELECT per_view(7, 2) a, per_view(7, 0) b, per_view(7, NULL) c")
    ) == [(3.5, 7.0, None)]


@pytest.mark.parametrize(
    "build",
    [
        lambda: Windowing(0),
        lambda: Windowing(100, 300),
        lambda: ThreeRules(ratio_direction="near"),
    ],
)
def test_invalid_settings_raise_value_error(build):
    with pytest.raises(ValueError):
        build()
