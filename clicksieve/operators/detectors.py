"""Rule-based detectors that aggregate actions and return flagged windows.

``detect``, ``flagged_windows`` and the single-rule detectors accept both batch input and watermarked streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.functions.distinct import capped_count_distinct
from clicksieve.functions.wire import get_json_field_text
from clicksieve.operators.profile import (
    FIVE_MINUTES,
    WINDOW_KEY,
    Windowing,
    action_count_aggs,
    profile_aggs,
    count_by_window,
    build_window_profile,
    with_window_bounds,
)
from clicksieve.operators.rules import (
    BURST,
    RATIO,
    REPEAT,
    CombinedRule,
    Rule,
    ThreeRules,
)

# Thresholds for sparse per-user event logs, which are evaluated per day.
DAILY_EVENT_RULE = CombinedRule(max_actions=6, max_categories=6, max_ratio=1.0)


def detect(
    actions: DataFrame, rule: Rule = CombinedRule(), windowing: Windowing = FIVE_MINUTES
) -> DataFrame:
    """Return the profiles of windows flagged by ``rule``. All conditions are evaluated in one scan, with no join."""
    return rule.alerts(build_window_profile(actions, windowing))


def flagged_windows(
    actions: DataFrame,
    rule: CombinedRule = CombinedRule(),
    windowing: Windowing = FIVE_MINUTES,
) -> DataFrame:
    """Return the output of ``detect`` for the combined rule, without ``categories`` and ``top_count``.

    The rule only needs categories counted until they exceed the threshold. A streaming query therefore
    keeps one fixed-size state row per open window instead of one per category, and shuffles once.
    """
    if not actions.isStreaming:
        return detect(actions, rule, windowing).drop("categories", "top_count")
    category_count = capped_count_distinct("category_id", rule.max_categories).alias(
        "categories"
    )
    profile = actions.groupBy("ip", windowing.window()).agg(
        *action_count_aggs(), category_count
    )
    return rule.alerts(with_window_bounds(profile)).drop("categories")


def _apply_single_rule(
    profile: DataFrame, rules: ThreeRules, reason: str, *evidence_cols: str
) -> DataFrame:
    return profile.filter(rules.tests()[reason]).select(
        "ip", "window_start", *evidence_cols, F.lit(reason).alias("reason")
    )


def detect_bursts(
    actions: DataFrame,
    rules: ThreeRules = ThreeRules(),
    windowing: Windowing = FIVE_MINUTES,
) -> DataFrame:
    """Apply rule 1 only: flag windows with too many actions."""
    return _apply_single_rule(
        count_by_window(actions, windowing), rules, BURST, "actions"
    )


def detect_category_bursts(
    actions: DataFrame,
    rules: ThreeRules = ThreeRules(),
    windowing: Windowing = FIVE_MINUTES,
) -> DataFrame:
    """Apply rule 2 only: flag windows with too many actions in one category."""
    return _apply_single_rule(
        build_window_profile(actions, windowing), rules, REPEAT, "top_count"
    )


def detect_abnormal_ratios(
    actions: DataFrame,
    rules: ThreeRules = ThreeRules(),
    windowing: Windowing = FIVE_MINUTES,
) -> DataFrame:
    """Apply rule 3 only: flag windows with an abnormal click-to-view ratio, skipping those with no views."""
    counts = count_by_window(actions, windowing).withColumn("ratio", rules.ratio())
    return _apply_single_rule(counts, rules, RATIO, "clicks", "views", "ratio")


def detect_excess_categories(
    actions: DataFrame,
    max_categories: int = CombinedRule.max_categories,
    windowing: Windowing = FIVE_MINUTES,
) -> DataFrame:
    """The windows with too many categories, each with the sorted list of them.

    Repeats and harmless windows are removed before the lists are built, so a group is never larger than its result.
    """
    window_categories = (
        actions.filter(F.col("category_id").isNotNull())
        .select("ip", windowing.window()["start"].alias("window_start"), "category_id")
        .distinct()
    )
    return (
        window_categories.withColumn(
            "categories", F.count("*").over(Window.partitionBy(*WINDOW_KEY))
        )
        .filter(F.col("categories") > max_categories)
        .groupBy(*WINDOW_KEY, "categories")
        .agg(F.sort_array(F.collect_list("category_id")).alias("category_ids"))
    )


def detect_fraud_in_events(
    events: DataFrame, rule: CombinedRule = DAILY_EVENT_RULE, category_field: str = "k"
) -> DataFrame:
    """Apply the combined rule to an application event log, per user and calendar day.

    Events have ``user_id``, ``ts``, ``event_type`` and a JSON object ``props`` that contains the category.
    """
    actions = events.filter(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    ).select(
        "user_id",
        F.col("ts").cast("date").alias("event_day"),
        get_json_field_text(F.col("props"), category_field).alias("category_id"),
        F.col("event_type").alias("type"),
    )
    category_counts = actions.groupBy("user_id", "event_day", "category_id").agg(
        *action_count_aggs()
    )
    return rule.alerts(
        category_counts.groupBy("user_id", "event_day").agg(*profile_aggs())
    )
