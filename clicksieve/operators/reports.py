"""Summary reports on flagged traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.functions.ratio import is_click, is_view
from clicksieve.functions.time import HOUR, time_bucket_start, utc_day, format_utc
from clicksieve.operators.detectors import flagged_windows
from clicksieve.operators.profile import WINDOW_KEY, Windowing, sum_aggs
from clicksieve.operators.rules import CombinedRule
from clicksieve.plans.skew import find_hot_keys, salted_join
from clicksieve.plans.workspace import materialize


def _join_flagged(
    actions: DataFrame, flagged: DataFrame, window_seconds: int, how: str
) -> DataFrame:
    """Join actions to their flagged windows. Only those can be hot keys, as the rest are within the action limit."""
    windowed = actions.withColumn(
        "window_start", time_bucket_start("ts", window_seconds)
    )
    return salted_join(
        windowed,
        flagged,
        WINDOW_KEY,
        find_hot_keys(flagged, WINDOW_KEY, "actions"),
        how,
    )


def mark_suspect(
    actions: DataFrame, rule: CombinedRule = CombinedRule(), window_seconds: int = 300
) -> DataFrame:
    """Add ``window_start`` and the window's ``verdict`` (``clean`` or ``suspect``) to each action."""
    flagged = materialize(
        flagged_windows(actions, rule, Windowing(window_seconds)).select(
            *WINDOW_KEY, "actions"
        )
    )
    verdict = F.when(F.col("actions").isNull(), "clean").otherwise("suspect")
    return (
        _join_flagged(actions, flagged, window_seconds, "left")
        .withColumn("verdict", verdict)
        .drop("actions")
    )


def summarize_category_traffic(marked_actions: DataFrame) -> DataFrame:
    """Count clean and suspect clicks and views per category and UTC day, from the output of ``mark_suspect``."""
    count_aggs = [
        F.count_if((F.col("verdict") == verdict) & matches_type).alias(
            f"{verdict}_{metric}"
        )
        for verdict in ("clean", "suspect")
        for metric, matches_type in (("clicks", is_click()), ("views", is_view()))
    ]
    return marked_actions.groupBy(utc_day("ts").alias("action_day"), "category_id").agg(
        *count_aggs
    )


def build_alert_episodes(
    actions: DataFrame, rule: CombinedRule = CombinedRule(), window_seconds: int = 300
) -> DataFrame:
    """Merge each IP's consecutive flagged windows into episodes (gaps and islands).

    Only flagged windows are sorted, and an IP has at most one per window interval regardless of its volume.
    """
    row_number = (
        F.row_number()
        .over(Window.partitionBy("ip").orderBy("window_start"))
        .cast("long")
    )
    windows = materialize(
        flagged_windows(actions, rule, Windowing(window_seconds))
        .select(*WINDOW_KEY, "window_end", "actions")
        .withColumn("run", F.unix_seconds("window_start") - row_number * window_seconds)
    )
    episode_totals = windows.groupBy("ip", "run").agg(
        F.min("window_start").alias("episode_start"),
        F.max("window_end").alias("episode_end"),
        F.count("*").alias("window_count"),
        F.sum("actions").alias("actions"),
        F.max("actions").alias("peak_actions"),
    )
    episode_categories = (
        _join_flagged(
            actions.select("ip", "ts", "category_id"), windows, window_seconds, "inner"
        )
        .groupBy("ip", "run")
        .agg(F.count_distinct("category_id").alias("categories"))
    )
    return episode_totals.join(episode_categories, ["ip", "run"]).drop("run")


def flagged_share(profile: DataFrame, rule: CombinedRule = CombinedRule()) -> DataFrame:
    """Summarize flagged traffic and IPs per UTC hour, per day and overall (``all``)."""
    is_flagged = rule.is_broken()
    total_aggs = sum_aggs("actions", "flagged_actions", "alerts")
    hour = format_utc("hour")
    periods = F.array(
        F.substring_index(hour, ":", 1), F.substring_index(hour, "T", 1), F.lit("all")
    )
    return (
        profile.groupBy("ip", time_bucket_start("window_start", HOUR).alias("hour"))
        .agg(
            F.sum("actions").alias("actions"),
            F.sum(F.when(is_flagged, F.col("actions")).otherwise(0)).alias(
                "flagged_actions"
            ),
            F.count_if(is_flagged).alias("alerts"),
        )
        .withColumn("period_label", F.explode(periods))
        .groupBy("period_label", "ip")
        .agg(*total_aggs)
        .groupBy("period_label")
        .agg(
            *total_aggs,
            F.count("*").alias("ips"),
            F.count_if(F.col("alerts") > 0).alias("flagged_ips"),
        )
        .withColumn("flagged_share", F.col("flagged_actions") / F.col("actions"))
        .select(
            "period_label",
            "actions",
            "flagged_actions",
            "flagged_share",
            "alerts",
            "ips",
            "flagged_ips",
        )
    )


def find_likely_gateways(
    profile: DataFrame,
    rule: CombinedRule = CombinedRule(),
    min_alerts: int = 5,
    tolerance: float = 0.5,
) -> DataFrame:
    """Find repeatedly flagged IPs whose click share is close to the baseline of unflagged traffic.

    Many users behind one IP exceed the thresholds together but keep a normal click share,
    clicks / (clicks + views), while bots click far more or not at all. ``tolerance`` is relative to the baseline.
    """
    is_flagged = rule.is_broken()
    clicks = F.col("clicks")
    total = F.col("clicks") + F.col("views")
    ip_stats = materialize(
        profile.groupBy("ip").agg(
            F.count_if(is_flagged).alias("alerts"),
            F.sum(F.when(is_flagged, F.col("actions"))).alias("flagged_actions"),
            F.try_divide(
                F.sum(F.when(is_flagged, clicks)), F.sum(F.when(is_flagged, total))
            ).alias("click_share"),
            F.sum(F.when(~is_flagged, clicks)).alias("clean_clicks"),
            F.sum(F.when(~is_flagged, total)).alias("clean_seen"),
        )
    )
    baseline_share = ip_stats.select(
        F.try_divide(F.sum("clean_clicks"), F.sum("clean_seen"))
    ).scalar()
    return (
        ip_stats.filter(F.col("alerts") >= min_alerts)
        .select(
            "ip",
            "alerts",
            "flagged_actions",
            "click_share",
            baseline_share.alias("usual_share"),
        )
        .filter(
            F.abs(F.col("click_share") - F.col("usual_share"))
            <= tolerance * F.col("usual_share")
        )
    )
