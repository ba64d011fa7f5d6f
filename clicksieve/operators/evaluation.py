"""Evaluate detection rules against each other and against IPs labeled as bots or humans.

Labels have one row per ``ip``, with ``is_bot`` true, false or null if unknown. Traffic is always
aggregated per IP before it is joined to the labels, so those joins cannot be skewed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from itertools import product
from math import gcd, lcm

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.functions.address import is_held_out
from clicksieve.functions.time import DAY, floor_to
from clicksieve.operators.alerts import TTLS_IN_USE
from clicksieve.operators.profile import (
    COUNT_COLUMNS,
    FIVE_MINUTES,
    action_count_aggs,
    profile_aggs,
    sum_aggs,
)
from clicksieve.operators.rules import (
    BURST,
    NULL_RATIO_RULE,
    RATIO,
    REPEAT,
    CombinedRule,
    ThreeRules,
)
from clicksieve.plans.ordered import with_preceding_sum
from clicksieve.plans.sizing import estimate_task_count
from clicksieve.plans.skew import skew_join
from clicksieve.plans.workspace import materialize

_THRESHOLDS = ("max_actions", "max_categories", "max_ratio")
_PEAK_BLOCK_SIZE = 1 << 16


def filter_known_labels(labels: DataFrame) -> DataFrame:
    """Return the labels where ``is_bot`` is not null."""
    return labels.filter(F.col("is_bot").isNotNull())


def compute_detector_agreement(profile: DataFrame) -> DataFrame:
    """Count windows and distinct IPs for each combination of the three detectors' verdicts."""
    verdicts = {
        "by_guarded": CombinedRule().is_broken(),
        "by_null_ratio": NULL_RATIO_RULE.is_broken(),
        "by_three_rules": ThreeRules().is_broken(),
    }
    return (
        profile.withColumns(verdicts)
        .groupBy(*verdicts)
        .agg(F.count("*").alias("ip_windows"), F.count_distinct("ip").alias("ips"))
    )


def _group_aligned_window_lengths(lengths: Sequence[int]) -> list[list[int]]:
    """Group window lengths whose boundaries align at least once a day. Lengths over a day get their own group."""
    groups: list[list[int]] = []
    for length in sorted(lengths):
        if group := next(
            (group for group in groups if lcm(length, *group) <= DAY), None
        ):
            group.append(length)
        else:
            groups.append([length])
    return groups


def _profiles(actions: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Build per-IP window profiles for several window lengths, identified by ``window_seconds``.

    Within a group of aligned lengths, each window consists of whole ticks (the GCD) and never crosses a
    block boundary (the LCM). Per-tick counts are therefore repartitioned once, by IP and block, and all
    lengths are aggregated without another shuffle.
    """
    length_groups = _group_aligned_window_lengths(lengths)

    def lookup_by_group(values: list, element_type: str = "bigint") -> Column:
        return F.lit(values).cast(f"array<{element_type}>")[F.col("family")]

    tick_seconds, block_seconds = (
        lookup_by_group([func(*group) for group in length_groups])
        for func in (gcd, lcm)
    )
    partition_keys = ["family", "ip", "block"]
    window_keys = [*partition_keys, "window_seconds", "window_start"]
    return (
        actions.withColumn(
            "family",
            F.explode(F.lit(list(range(len(length_groups)))).cast("array<int>")),
        )
        .groupBy(
            "family",
            "ip",
            floor_to("unix_time", tick_seconds).alias("tick"),
            "category_id",
        )
        .agg(*action_count_aggs())
        .withColumn("block", floor_to("tick", block_seconds))
        .repartition(
            estimate_task_count(actions.sparkSession, actions.count() * len(lengths)),
            *partition_keys,
        )
        .withColumn(
            "window_seconds", F.explode(lookup_by_group(length_groups, "array<bigint>"))
        )
        .withColumn("window_start", floor_to("tick", F.col("window_seconds")))
        .groupBy(*window_keys, "category_id")
        .agg(*sum_aggs(*COUNT_COLUMNS))
        .groupBy(*window_keys)
        .agg(*profile_aggs())
    )


def backtest(actions: DataFrame, settings: DataFrame, labels: DataFrame) -> DataFrame:
    """Count the alerts and flagged IPs the combined rule would produce for each row of a settings table.

    A setting has ``setting_id``, ``window_seconds`` and the fields of ``CombinedRule``; nulls take the
    defaults, and settings without a positive window length are skipped. Traffic is aggregated once per
    distinct window length, however many settings share it, and aligned lengths share their shuffles.
    """
    default_thresholds = asdict(CombinedRule())
    defaults = {"window_seconds": FIVE_MINUTES.length_seconds, **default_thresholds}
    filled_settings = settings.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()}
    )
    valid_settings = filled_settings.filter(F.col("window_seconds") > 0)
    profile = _profiles(
        actions, valid_settings.select(F.collect_set("window_seconds")).first()[0]
    )
    rule = CombinedRule(**{name: F.col(name) for name in default_thresholds})
    results = (
        skew_join(profile, valid_settings, ["window_seconds"])
        .filter(rule.is_broken())
        .groupBy("setting_id", "ip")
        .agg(F.count("*").alias("alerts"))
        .join(labels, "ip", "left")
        .groupBy("setting_id")
        .agg(
            F.sum("alerts").alias("alerts"),
            F.count("*").alias("flagged_ips"),
            F.count_if("is_bot").alias("bots_caught"),
            F.count_if(~F.col("is_bot")).alias("people_flagged"),
        )
    )
    return (
        valid_settings.select("setting_id")
        .join(results, "setting_id", "left")
        .fillna(0)
    )


def backtest_ttls(
    actions: DataFrame,
    labels: DataFrame,
    ttls: Sequence[int] = TTLS_IN_USE,
    rule: CombinedRule = CombinedRule(),
    window_seconds: int = 300,
) -> DataFrame:
    """Measure how much bot, human and unlabeled traffic active alerts would block under each TTL.

    Every flagged window raises an alert at its end. An alert covers a later window either fully or only
    for its first seconds, so counting that prefix separately avoids joining the alerts back to the actions.
    """
    offset = F.col("unix_time") % window_seconds
    prefix_counts = {
        f"head_{ttl}": F.count_if(offset < ttl % window_seconds) for ttl in ttls
    }
    preceding_rows = (
        Window.partitionBy("ip")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_alert_time = F.max(
        F.when(rule.is_broken(), F.col("start") + window_seconds)
    ).over(preceding_rows)

    def sum_blocked_actions(ttl: int) -> Column:
        remaining = ttl - F.col("alert_age")
        blocked = F.when(remaining >= window_seconds, F.col("actions")).when(
            remaining > 0, F.col(f"head_{ttl}")
        )
        return F.struct(
            F.lit(ttl).alias("ttl_seconds"),
            F.sum(blocked.otherwise(0)).alias("blocked_actions"),
        )

    ip_totals = (
        actions.groupBy(
            "ip", (F.col("unix_time") - offset).alias("start"), "category_id"
        )
        .agg(
            *action_count_aggs(),
            *[count.alias(name) for name, count in prefix_counts.items()],
        )
        .groupBy("ip", "start")
        .agg(*profile_aggs(), *sum_aggs(*prefix_counts))
        .withColumn("alert_age", F.col("start") - last_alert_time)
        .groupBy("ip")
        .agg(
            *sum_aggs("actions"),
            F.array(*map(sum_blocked_actions, ttls)).alias("effects"),
        )
    )
    sender = (
        F.when(F.col("is_bot"), "bot")
        .when(~F.col("is_bot"), "person")
        .otherwise("unlabelled")
    )
    return (
        ip_totals.join(labels, "ip", "left")
        .select(sender.alias("sender"), "actions", F.inline("effects"))
        .groupBy("ttl_seconds", "sender")
        .agg(
            *sum_aggs("actions", "blocked_actions"),
            F.count_if(F.col("blocked_actions") > 0).alias("blocked_ips"),
        )
        .withColumn("blocked_share", F.col("blocked_actions") / F.col("actions"))
    )


def build_rule_conditions(
    combined_rule: CombinedRule = CombinedRule(), three_rules: ThreeRules = ThreeRules()
) -> dict[str, Column]:
    """Return the individual conditions used by the detectors, keyed by name."""
    return {
        f"volume_{combined_rule.max_actions}": F.col("actions")
        > combined_rule.max_actions,
        f"volume_{three_rules.max_actions}": three_rules.tests()[BURST],
        "spread": F.col("categories") > combined_rule.max_categories,
        "repeat": three_rules.tests()[REPEAT],
        "high_ratio": combined_rule.ratio() > combined_rule.max_ratio,
        "low_ratio": three_rules.tests()[RATIO],
    }


def evaluate_conditions(
    profile: DataFrame, labels: DataFrame, conditions: dict[str, Column] | None = None
) -> DataFrame:
    """Compute each condition's confusion matrix, precision and recall. An IP is flagged if any window matches."""
    conditions = conditions or build_rule_conditions()
    predictions = profile.groupBy("ip").agg(
        F.array(*[F.count_if(cond) > 0 for cond in conditions.values()]).alias("caught")
    )
    is_bot = F.col("is_bot")

    def build_metrics(name: str, is_flagged: Column) -> Column:
        return F.struct(
            F.lit(name).alias("rule_name"),
            F.count_if(is_flagged & is_bot).alias("tp"),
            F.count_if(is_flagged & ~is_bot).alias("fp"),
            F.count_if(~is_flagged & is_bot).alias("fn"),
            F.count_if(~is_flagged & ~is_bot).alias("tn"),
            F.try_divide(F.count_if(is_flagged & is_bot), F.count_if(is_flagged)).alias(
                "precision_rate"
            ),
            F.try_divide(F.count_if(is_flagged & is_bot), F.count_if(is_bot)).alias(
                "recall_rate"
            ),
        )

    metrics = [
        build_metrics(name, F.col("caught")[index])
        for index, name in enumerate(conditions)
    ]
    return (
        predictions.join(filter_known_labels(labels), "ip")
        .agg(F.array(*metrics).alias("tests"))
        .select(F.inline("tests"))
    )


def compute_volume_threshold_curve(counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the count and share of bots and humans above each threshold, using every observed peak volume."""
    peaks = counts.groupBy("ip").agg(F.max("actions").alias("threshold"))
    histogram = materialize(
        peaks.join(filter_known_labels(labels), "ip")
        .groupBy("threshold")
        .agg(
            F.count_if("is_bot").alias("bots"),
            F.count_if(~F.col("is_bot")).alias("people"),
        )
    )
    with_sort_key = histogram.withColumn("depth", -F.col("threshold"))
    return with_preceding_sum(
        with_sort_key, "depth", _PEAK_BLOCK_SIZE, bots_over="bots", people_over="people"
    ).select(
        "threshold",
        "bots_over",
        "people_over",
        F.try_divide("bots_over", histogram.select(F.sum("bots")).scalar()).alias(
            "bot_rate"
        ),
        F.try_divide("people_over", histogram.select(F.sum("people")).scalar()).alias(
            "people_rate"
        ),
    )


def _confusion_matrix_agg(split: str) -> Column:
    """Build an aggregate of TP, FP, FN and F1 for one split's ``caught`` predictions, weighted by ``ips``."""
    in_split = F.col("split") == split
    is_flagged = F.col("caught")
    is_bot = F.col("is_bot")
    tp, fp, fn = (
        F.sum(F.when(in_split & condition, F.col("ips")).otherwise(0))
        for condition in (
            is_flagged & is_bot,
            is_flagged & ~is_bot,
            ~is_flagged & is_bot,
        )
    )
    f1 = F.zeroifnull(F.try_divide(2 * tp, 2 * tp + fp + fn))
    fields = (
        F.lit(split).alias("split"),
        tp.alias("tp"),
        fp.alias("fp"),
        fn.alias("fn"),
        f1.alias("f1"),
    )
    return F.struct(*fields).alias(split)


def find_best_thresholds(
    profile: DataFrame,
    labels: DataFrame,
    max_actions: Sequence[int] = (20, 30, 35, 45, 60),
    max_categories: Sequence[int] = (8, 10, 12, 16),
    max_ratio: Sequence[int] = (2, 3, 5, 8),
) -> DataFrame:
    """Grid search for the thresholds with the best training F1 and score them on both splits.

    Ties go to the higher thresholds. IPs whose peaks fall between the same candidates get the same
    prediction for every combination, so the search runs on a few hundred buckets instead of on every IP.
    """

    def ceil_to_candidate(peak: Column, candidates: Sequence[int]) -> Column:
        return F.least(
            *[F.when(peak <= limit, limit) for limit in candidates],
            F.lit(max(candidates) + 1),
        )

    buckets = (
        profile.groupBy("ip")
        .agg(
            ceil_to_candidate(F.max("actions"), max_actions).alias("actions"),
            ceil_to_candidate(F.max("categories"), max_categories).alias("categories"),
            ceil_to_candidate(F.max(CombinedRule().ratio()), max_ratio).alias("ratio"),
        )
        .join(filter_known_labels(labels), "ip")
        .withColumn(
            "split", F.when(is_held_out(F.col("ip")), "test").otherwise("train")
        )
        .groupBy("split", "is_bot", "actions", "categories", "ratio")
        .agg(F.count("*").alias("ips"))
    )
    # An empty bucket ensures every combination is evaluated even if no IP is labeled.
    empty_bucket = profile.sparkSession.range(0, 1, 1, 1).select(F.lit(0).alias("ips"))
    grid = F.lit(
        [list(limits) for limits in product(max_actions, max_categories, max_ratio)]
    )
    limits = F.col("limits")
    is_flagged = (
        (F.col("actions") > limits[0])
        | (F.col("categories") > limits[1])
        | (F.col("ratio") > limits[2])
    )
    return (
        buckets.unionByName(empty_bucket, allowMissingColumns=True)
        .withColumn("limits", F.explode(grid))
        .withColumn("caught", is_flagged)
        .groupBy("limits")
        .agg(_confusion_matrix_agg("train"), _confusion_matrix_agg("test"))
        .orderBy(F.desc("train.f1"), F.desc("limits"))
        .limit(1)
        .select(
            *[limits[i].alias(name) for i, name in enumerate(_THRESHOLDS)],
            F.inline(F.array("train", "test")),
        )
        .select("split", *_THRESHOLDS, "tp", "fp", "fn", "f1")
    )
