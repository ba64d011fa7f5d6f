"""Query tests with hand-computed expected results for small synthetic datasets at each boundary condition."""

from __future__ import annotations

from datetime import date
from hashlib import md5
from itertools import accumulate

import pytest

from clicksieve.queries import alert_store, detection, feeds, networks, traffic, tuning
from tests.builders import (
    T0,
    make_actions,
    as_line,
    make_category_views,
    rows,
    write_tables,
)

HOUR, DAY = 3600, 86_400
FIRST_DAY = date(2025, 3, 8)


@pytest.fixture
def result(spark, tmp_path):
    return lambda query, **tables: rows(query(spark, write_tables(tmp_path, tables)))


def write(ip: str, written_at: int, ttl: int | None, datets: int = T0) -> tuple:
    return ip, datets, None, written_at, ttl


def test_adjacent_block_intervals_merge_and_overwrite_truncates_interval(result):
    adjacent_writes = [
        write("a", T0, 60),
        write("a", T0 + 60, 60, T0 + 300),
        write("a", T0 + 121, 60, T0 + 600),
    ]
    overwrites = [
        write("cut", T0, None),
        write("cut", T0 + 10, 60),
        write("tie", T0, 60),
        write("tie", T0, 0),
    ]
    assert result(
        alert_store.block_intervals, alert_writes=adjacent_writes + overwrites
    ) == [
        ("a", T0, T0 + 120),
        ("a", T0 + 121, T0 + 181),
        ("cut", T0, T0 + 70),
        ("tie", T0, None),
    ]


def test_blocked_traffic_counts_actions_once_from_write_time_to_exclusive_expiry(
    result,
):
    actions = [
        row
        for offset in (-1, 0, 60)
        for row in make_actions("a", "click", 1, T0 + offset)
    ]
    actions += make_actions("a", "view", 2, T0 + 59) + make_actions("free", "click")
    writes = [write("a", T0, 60), write("a", T0, 60, T0 + 300), write("idle", T0, 60)]
    assert result(
        alert_store.blocked_traffic, ad_actions=actions, alert_writes=writes
    ) == [("a", 5, 3, 1, T0)]


def test_blocklist_size_is_sampled_at_hour_boundaries(result):
    writes = [
        write("a", T0 - 60, 0),
        write("a", T0 - 59, 0, T0 + 300),
        write("b", T0 + HOUR, 0),
    ]
    assert result(alert_store.blocklist_size_by_ttl, alert_writes=writes * 2) == [
        (60, T0, 1, 1),
        (60, T0 + HOUR, 1, 1),
        (600, T0, 2, 1),
        (600, T0 + HOUR, 1, 1),
        (432_000, T0, 2, 1),
        (432_000, T0 + HOUR, 3, 2),
    ]


def test_alert_evidence_spans_five_minutes_each_side_with_exclusive_end(result):
    in_range = (
        make_actions("a", "click", 2, T0 - 300, "a")
        + make_actions("a", "view", 2, T0 + 299, "Z")
        + make_actions("a", None, 3, T0, None)
    )
    out_of_range = make_actions("a", "click", 9, T0 - 301) + make_actions(
        "a", "click", 9, T0 + 300
    )
    writes = [write("a", T0, 60), write("a", T0 + 5, 60), write("none", T0, 60)]
    actual = result(
        alert_store.alert_evidence,
        ad_actions=in_range + out_of_range,
        alert_writes=writes,
    )
    assert actual == [("a", T0, 7, 2, 2, 2, "Z"), ("none", T0, 0, 0, 0, 0, None)]


def test_repeat_offenders_rank_by_days_then_alerts_then_ip(result):
    offsets_by_ip = {
        "days": (-1, 0, 2 * DAY),
        "alerts": (0, 300, 600, 900),
        "b": (0, 0),
        "a": (0,),
    }
    writes = [
        write(ip, T0, 60, T0 + offset)
        for ip in offsets_by_ip
        for offset in offsets_by_ip[ip]
    ]
    assert result(alert_store.repeat_offenders, alert_writes=writes) == [
        (1, "days", 3, 3, 2, T0 + 2 * DAY),
        (2, "alerts", 1, 4, 1, T0 + 900),
        (3, "a", 1, 1, 1, T0),
        (4, "b", 1, 1, 1, T0),
    ]


def test_unflagged_window_ends_alert_episode(result):
    windows = [(6, "x"), (7, "y"), (6, "x"), (5, "z"), (6, None)]
    actions = []
    for window_index, (count, category) in enumerate(windows):
        actions += make_actions("a", "click", count, T0 + 300 * window_index, category)
    assert result(traffic.alert_episodes, ad_actions=actions) == [
        ("a", T0, T0 + 900, 3, 19, 7, 2),
        ("a", T0 + 1200, T0 + 1500, 1, 6, 6, 0),
    ]


def test_rolling_burst_window_spans_exactly_300_seconds(result):
    actions = make_actions("evades", "view", 16, T0 + 100) + make_actions(
        "evades", "view", 15, T0 + 399
    )
    actions += make_actions("slow", "view", 16, T0 + 100) + make_actions(
        "slow", "view", 15, T0 + 400
    )
    actions += make_actions("plain", "view", 31, T0) + make_actions(
        "plain", "view", 31, T0 + 900
    )
    actual = result(traffic.rolling_burst_peaks, ad_actions=actions)
    assert actual == [("evades", 31, T0 + 399, 16, True), ("plain", 31, T0, 31, False)]


def test_adaptive_threshold_uses_only_previous_day(result):
    first_day_actions = [
        row
        for i, count in enumerate([1] * 98 + [3, 50])
        for row in make_actions(str(i), "view", count)
    ]
    later_actions = (
        make_actions("at", "view", 3, T0 + DAY)
        + make_actions("over", "view", 4, T0 + DAY)
        + make_actions("gap", "view", 99, T0 + 3 * DAY)
    )
    assert result(
        traffic.adaptive_volume_alerts, ad_actions=first_day_actions + later_actions
    ) == [("over", T0 + DAY, 4, 3)]


def test_regular_timing_requires_30_intervals_with_80_percent_identical(result):
    intervals_by_ip = {
        "steady": [300] * 24 + [7] * 6 + [301],
        "few": [5] * 29,
        "loose": [5] * 23 + [7] * 7,
        "copies": [0] * 40,
    }
    actions = [
        row
        for ip in intervals_by_ip
        for event_time in accumulate(intervals_by_ip[ip], initial=T0)
        for row in make_actions(ip, "view", 1, event_time)
    ]
    assert result(traffic.regular_timing_ips, ad_actions=actions) == [
        ("steady", 30, 300, 0.8)
    ]


def test_subnet_bursts_count_only_valid_ips_within_volume_threshold(result):
    clicks_by_ip = {"10.0.0.2": 1, "10.0.0.3": 31, "10.0.1.1": 15, "10.0.1.2": 15}
    clicks_by_ip |= {"10.0.0.04": 5, "10.0.0.256": 5, "10.0.0.6\n": 5}
    actions = make_actions("10.0.0.1", "view", 30) + [
        row
        for ip, count in clicks_by_ip.items()
        for row in make_actions(ip, "click", count)
    ]
    assert result(traffic.subnet_bursts, ad_actions=actions) == [
        ("10.0.0.0/24", T0, 2, 31, 1)
    ]


def test_click_spike_baseline_spans_exactly_24_hours(result):
    def make_click_history(
        category: str, hours_ago: int, prior_count: int, current_count: int
    ) -> list[tuple]:
        prior_actions = make_actions(
            "a", "click", prior_count, T0 - hours_ago * HOUR, category
        )
        return (
            prior_actions
            + make_actions("a", "click", current_count - 1, T0, category)
            + make_actions("b", "click", 1, T0 + HOUR - 1, category)
        )

    cases = [
        ("at", 24, 168, 35),
        ("over", 24, 168, 36),
        ("forgotten", 25, 168, 31),
        ("small", 1, 0, 30),
    ]
    actual = result(
        traffic.category_click_spikes,
        ad_actions=[row for case in cases for row in make_click_history(*case)],
    )
    assert [row for row in actual if row[1] == T0] == [
        ("forgotten", T0, 31, 0.0, 2, 30),
        ("over", T0, 36, 7.0, 2, 35),
    ]


def test_fraud_share_rollup_sums_actions_and_counts_distinct_ips(result):
    actions = (
        make_actions("a", "click", 6)
        + make_actions("b", "view", 2, T0 + HOUR - 1)
        + make_actions("a", "view", 4, T0 + HOUR)
    )
    assert result(traffic.fraud_share_report, ad_actions=actions) == [
        ("2025-03-08", 12, 6, 0.5, 1, 2, 1),
        ("2025-03-08T00", 8, 6, 0.75, 1, 2, 1),
        ("2025-03-08T01", 4, 0, 0.0, 0, 1, 0),
        ("all", 12, 6, 0.5, 1, 2, 1),
    ]


def test_watermark_depends_only_on_earlier_batches(result):
    actions = make_actions(
        "clock", "view", 1, T0 + 360, arrived=T0 + 400
    ) + make_actions("same batch", "view", 1, arrived=T0 + 409)
    with_loss, no_loss = (2, 0.5, 1), (0, 0.0, 0)
    actual = result(
        tuning.watermark_delay_losses,
        ad_actions=actions + make_actions("late", "view", 2, arrived=T0 + 410),
    )
    assert actual == [
        (1, *with_loss),
        (10, *with_loss),
        (60, *with_loss),
        (300, *no_loss),
        (3600, *no_loss),
        (86_400, *no_loss),
    ]


def test_fast_clock_requires_at_least_two_seconds_of_skew(result):
    actions = make_actions("fast", "view", 1, T0 + 2, arrived=T0 + 0.9) + make_actions(
        "fast", "view", 2
    )
    actions += make_actions("fine", "view", 1, T0 + 1, arrived=T0)
    assert result(tuning.fast_clock_ips, ad_actions=actions) == [("fast", 3, 1, 2)]


def test_micro_batching_causes_missed_and_spurious_alerts(result):
    first_batch = (
        make_actions("missed", "view", 30)
        + make_actions("spurious", "click", 6)
        + make_actions("agreed", "view", 31)
    )
    second_batch = [
        row
        for ip in ("missed", "spurious", "agreed")
        for row in make_actions(ip, "view", 2, arrived=T0 + 10)
    ]
    actual = result(
        tuning.micro_batch_blind_spots, ad_actions=first_batch + second_batch
    )
    assert actual == [
        ("missed", T0, "missed", 32, 2),
        ("spurious", T0, "spurious", 8, 2),
    ]


def test_detectors_disagree_on_zero_views_and_volume(result):
    actions = (
        make_actions("no views", "click", 6)
        + make_actions("no views", "click", 6, T0 + 300)
        + make_actions("one click", "click")
    )
    actions += make_actions("volume", "view", 35, category=None) + make_actions(
        "harmless", "view", 6
    )
    assert result(tuning.detector_agreement, ad_actions=actions) == [
        (False, False, False, 1, 1),
        (False, False, True, 1, 1),
        (True, False, True, 2, 1),
        (True, True, False, 1, 1),
    ]


def test_settings_backtest_applies_defaults_and_skips_invalid_settings(result):
    actions = (
        make_actions("bot", "click", 6)
        + make_actions("bot", "click", 6, T0 + 300)
        + make_actions("person", "view", 3)
        + make_category_views("new", 2)
    )
    settings = [
        (1, *[None] * 5),
        (2, *[None] * 4, False),
        (3, 600, 2, 1, None, None),
        (4, 0, 1, 1, 1.0, True),
    ]
    labels = [("bot", True), ("person", False), ("new", None)]
    actual = result(
        tuning.settings_backtest,
        ad_actions=actions,
        detector_settings=settings,
        ip_labels=labels,
    )
    assert actual == [(1, 2, 1, 1, 0), (2, 0, 0, 0, 0), (3, 3, 3, 1, 1)]


def test_alert_blocks_from_window_end_until_ttl_expires(result):
    later_actions = [
        row
        for offset in (300, 359, 360, 900)
        for row in make_actions("bot", "view", 1, T0 + offset)
    ]
    actual = result(
        tuning.ttl_backtest,
        ad_actions=make_actions("bot", "click", 6) + later_actions,
        ip_labels=[("bot", True)],
    )
    assert actual == [
        (60, "bot", 10, 2, 1, 0.2),
        (600, "bot", 10, 3, 1, 0.3),
        (432_000, "bot", 10, 4, 1, 0.4),
    ]


def test_rules_are_scored_on_labelled_ips_with_traffic(result):
    actions = (
        make_actions("clicker", "click", 35)
        + make_category_views("roamer", 11)
        + make_actions("person", "click")
        + make_actions("new", "click", 99)
    )
    labels = [
        ("clicker", True),
        ("roamer", True),
        ("person", False),
        ("new", None),
        ("silent", True),
    ]
    assert result(
        tuning.rule_precision_recall, ad_actions=actions, ip_labels=labels
    ) == [
        ("high_ratio", 1, 0, 1, 1, 1.0, 0.5),
        ("low_ratio", 0, 1, 2, 0, 0.0, 0.0),
        ("repeat", 1, 0, 1, 1, 1.0, 0.5),
        ("spread", 1, 0, 1, 1, 1.0, 0.5),
        ("volume_30", 1, 0, 1, 1, 1.0, 0.5),
        ("volume_35", 0, 0, 2, 1, None, 0.0),
    ]


def test_volume_threshold_curve_counts_peaks_strictly_above_each_threshold(result):
    actions = (
        make_actions("a", "view", 5)
        + make_actions("a", "view", 4, T0 + 300)
        + make_actions("b", "view", 2)
        + make_actions("c", "view", 2)
    )
    labels = [("a", True), ("b", True), ("c", False), ("d", False)]
    actions += make_actions("d", "view") + make_actions("new", "view", 9)
    actual = result(tuning.volume_threshold_curve, ad_actions=actions, ip_labels=labels)
    assert actual == [(1, 2, 1, 1.0, 0.5), (2, 1, 0, 0.5, 0.0), (5, 0, 0, 0.0, 0.0)]


def test_learns_most_permissive_thresholds_with_best_training_score(result):
    hash_sorted_ips = sorted(
        map(str, range(40)), key=lambda ip: md5(ip.encode()).hexdigest()
    )
    holdout_bot, holdout_human, *_, train_bot, train_human = hash_sorted_ips
    views_by_ip = {train_bot: 36, train_human: 21, holdout_bot: 35, holdout_human: 36}
    actions = [
        row
        for ip, count in views_by_ip.items()
        for row in make_actions(ip, "view", count)
    ]
    labels = [(ip, ip in (train_bot, holdout_bot)) for ip in views_by_ip]
    actual = result(tuning.learn_rule_thresholds, ad_actions=actions, ip_labels=labels)
    assert actual == [
        ("test", 35, 16, 8, 0, 1, 1, 0.0),
        ("train", 35, 16, 8, 1, 0, 0, 1.0),
    ]


def test_risk_propagates_only_through_shared_targets(result):
    actions = make_actions("bot", "view", 7) + make_actions("friend", "view", 7)
    actions += make_actions("weak", "view", 6) + make_actions(
        "apart", "view", 7, T0 + 300
    )
    actual = result(
        networks.risk_propagation,
        ad_actions=actions,
        ip_labels=[("bot", True), ("friend", None)],
    )
    assert [row[:2] for row in actual] == [
        ("apart", False),
        ("bot", True),
        ("friend", False),
    ]
    assert [row[2] for row in actual] == pytest.approx([0, 0.15 + 0.85 / 2, 0.85 / 2])


def test_detects_gaps_between_successive_offsets_per_partition(result):
    messages = [
        (0, 5, T0, None),
        (0, 6, T0, b""),
        (0, 8, T0 + 1, b""),
        (0, 2**33, T0 + 2, b""),
        (1, 7, T0, b""),
    ]
    actual = result(feeds.topic_offset_gaps, topic_messages=messages * 2)
    assert actual == [(0, 7, 7, 1, T0 + 1), (0, 9, 2**33 - 1, 2**33 - 9, T0 + 2)]


def test_data_quality_issues_are_counted_independently(result):
    actions = [(None, None, None, None, T0)] * 2 + make_actions(
        "", "Click", 1, 2**32, "", T0
    )
    actions += make_actions("a", "view", 1, T0 + 1, arrived=T0 + 0.5)
    actions += make_actions("a", "view", 1, T0 + 1) + make_actions(
        "a", "view", 1, T0 + 1, arrived=T0 + DAY
    )
    actual = result(feeds.action_quality_report, ad_actions=actions)
    assert actual == [
        (FIRST_DAY, 5, 2, 3, 1, 2, 3, 2),
        (date(2025, 3, 9), 1, 0, 0, 0, 0, 0, 0),
    ]


def test_spool_audit_detects_truncated_and_duplicate_files(result):
    earlier_line, later_line = (
        as_line((event_time, "1", "a", "view")) for event_time in (T0, T0 + 9)
    )
    complete_content = f" [{later_line},\r\n\r\n{earlier_line}]\n"
    contents = [
        complete_content,
        f"[{earlier_line},\r{later_line[:20]}",
        complete_content,
        None,
        None,
    ]
    assert result(
        feeds.spool_file_audit,
        spool_files=[
            (file_id, "log", T0, text) for file_id, text in enumerate(contents)
        ],
    ) == [
        (0, 2, 2, T0, T0 + 9, True, None),
        (1, 2, 1, T0, T0, False, None),
        (2, 2, 2, T0, T0 + 9, True, 0),
        (3, 0, 0, None, None, False, None),
        (4, 0, 0, None, None, False, None),
    ]


def test_composite_fraud_rules_are_evaluated_per_user_per_day(result):
    event_types_by_user = {
        1: ["click"] * 2,
        2: ["click", "view", "error"] * 2,
        3: ["signup"] * 7,
        None: ["click"] * 9,
    }
    props = [
        '{"k": 1}',
        '{"k": "1"}',
        '{"k": 2}',
        '{"x": {"k": 3}}',
        "broken",
        *[None] * 4,
    ]
    events = [
        (0, T0 + DAY - 1, user_id, event_type, 0.0, props_json)
        for user_id in event_types_by_user
        for event_type, props_json in zip(event_types_by_user[user_id], props)
    ]
    actual = result(
        detection.events_fraud_composite,
        events=[*events, (0, T0 + DAY, 2, "click", 0.0, None)],
    )
    assert actual == [(1, FIRST_DAY, 2, 1, 2.0), (3, FIRST_DAY, 7, 2, 0.0)]
