"""Detect attack patterns that evade fixed windows and static per-IP thresholds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.functions.address import extract_subnet
from clicksieve.functions.ratio import is_click
from clicksieve.functions.time import HOUR, floor_to, utc_day
from clicksieve.operators.profile import sum_aggs
from clicksieve.operators.rules import CombinedRule
from clicksieve.plans.ordered import assign_blocks

# Block size in window lengths. Limits how many of an IP's per-second rows a task sorts at a time.
_WINDOWS_PER_BLOCK = 256


def _count_per_second_in_blocks(actions: DataFrame, lookback_seconds: int) -> DataFrame:
    """Count ``actions`` per IP and second, in time blocks that spread a continuously active IP across tasks."""
    counts = actions.groupBy("ip", "unix_time").agg(F.count("*").alias("actions"))
    return assign_blocks(
        counts, "unix_time", lookback_seconds * _WINDOWS_PER_BLOCK, lookback_seconds
    )


def find_rolling_peaks(
    actions: DataFrame,
    window_seconds: int = 300,
    max_actions: int = CombinedRule.max_actions,
) -> DataFrame:
    """Find each IP's peak action count over a rolling ``window_seconds`` window, if it exceeds ``max_actions``.

    ``peak_at`` is the last second of that window. ``evades`` is true if no fixed window exceeds the threshold.
    """
    unix_time = F.col("unix_time")
    block_window = Window.partitionBy("ip", "block").orderBy("unix_time")

    def running_total(offset: int) -> Column:
        return F.zeroifnull(
            F.sum("actions").over(
                block_window.rangeBetween(Window.unboundedPreceding, offset)
            )
        )

    fixed_total = F.sum("actions").over(
        Window.partitionBy("ip", "block", floor_to(unix_time, window_seconds))
    )
    return (
        _count_per_second_in_blocks(actions, window_seconds)
        .withColumn("rolling", running_total(0) - running_total(-window_seconds))
        .filter(unix_time >= F.col("block"))
        .withColumn("fixed", fixed_total)
        .groupBy("ip")
        .agg(
            F.max(F.struct("rolling", -unix_time, unix_time)).alias("peak"),
            F.max("fixed").alias("fixed_peak"),
        )
        .filter(F.col("peak.rolling") > max_actions)
        .select(
            "ip",
            F.col("peak.rolling").alias("rolling_peak"),
            F.timestamp_seconds("peak.unix_time").alias("peak_at"),
            "fixed_peak",
            (F.col("fixed_peak") <= max_actions).alias("evades"),
        )
    )


def detect_adaptive_bursts(counts: DataFrame, percentile: float = 99) -> DataFrame:
    """Find windows whose action count exceeds the given exact percentile of the previous UTC day's windows.

    The percentile is computed from a daily histogram. A day with n actions has fewer than sqrt(2n) distinct counts.
    """
    windows = counts.select(
        "ip", "window_start", "actions", utc_day("window_start").alias("day")
    )
    day_window = Window.partitionBy("day")
    cumulative_count = F.sum("count").over(day_window.orderBy("actions"))
    thresholds = (
        windows.groupBy("day", "actions")
        .count()
        .withColumn(
            "enough",
            100 * cumulative_count >= percentile * F.sum("count").over(day_window),
        )
        .filter("enough")
        .groupBy("day")
        .agg(F.min("actions").alias("threshold"))
        .withColumn("day", F.date_add("day", 1))
    )
    # Plausible timestamps span fewer than 50,000 days, which bounds the broadcast size.
    return (
        windows.join(F.broadcast(thresholds), "day")
        .filter(F.col("actions") > F.col("threshold"))
        .drop("day")
    )


def detect_regular_intervals(
    actions: DataFrame,
    max_gap_seconds: int = 300,
    min_gaps: int = 30,
    min_share: float = 0.8,
) -> DataFrame:
    """Find IPs whose actions mostly occur at one non-zero interval. Gaps over ``max_gap_seconds`` are ignored."""
    gap_from_previous = F.struct(
        (F.col("unix_time") - F.col("previous")).alias("gap"), F.lit(1).alias("times")
    )
    same_second_gaps = F.struct(
        F.lit(0).alias("gap"), (F.col("actions") - 1).alias("times")
    )
    most_common_gap = F.max(F.struct("times", -F.col("gap"), "gap"))
    return (
        _count_per_second_in_blocks(actions, max_gap_seconds)
        .withColumn(
            "previous",
            F.lag("unix_time").over(
                Window.partitionBy("ip", "block").orderBy("unix_time")
            ),
        )
        .filter(F.col("unix_time") >= F.col("block"))
        .select("ip", F.inline(F.array(gap_from_previous, same_second_gaps)))
        .filter((F.col("gap") <= max_gap_seconds) & (F.col("times") > 0))
        .groupBy("ip", "gap")
        .agg(*sum_aggs("times"))
        .groupBy("ip")
        .agg(
            F.sum("times").alias("gaps"),
            most_common_gap["gap"].alias("beat_seconds"),
            (most_common_gap["times"] / F.sum("times")).alias("beat_share"),
        )
        .filter(
            (F.col("gaps") >= min_gaps)
            & (F.col("beat_seconds") > 0)
            & (F.col("beat_share") >= min_share)
        )
    )


def detect_subnet_bursts(
    counts: DataFrame, max_actions: int = CombinedRule.max_actions
) -> DataFrame:
    """Find windows where IPs in a /24 subnet each stay within ``max_actions`` but exceed it in total."""
    return (
        counts.filter(F.col("actions") <= max_actions)
        .groupBy(extract_subnet(F.col("ip")).alias("subnet"), "window_start")
        .agg(F.count("*").alias("ips"), *sum_aggs("actions", "clicks"))
        .filter(F.col("subnet").isNotNull() & (F.col("actions") > max_actions))
    )


def detect_click_spikes(
    actions: DataFrame,
    min_clicks: int = 30,
    factor: float = 5,
    baseline_hours: int = 24,
) -> DataFrame:
    """Find hours where a category's clicks exceed both ``min_clicks`` and ``factor`` times its baseline.

    ``baseline`` is the mean over the preceding ``baseline_hours``, counting hours without clicks as zero.
    """
    hourly_clicks = (
        actions.filter(is_click() & F.col("category_id").isNotNull())
        .groupBy("category_id", floor_to("unix_time", HOUR).alias("hour"), "ip")
        .count()
        .groupBy("category_id", "hour")
        .agg(
            F.sum("count").alias("clicks"),
            F.count("*").alias("ips"),
            F.max("count").alias("top_ip_clicks"),
        )
    )
    baseline_window = (
        Window.partitionBy("category_id")
        .orderBy("hour")
        .rangeBetween(-baseline_hours * HOUR, -1)
    )
    return (
        hourly_clicks.withColumn(
            "before", F.zeroifnull(F.sum("clicks").over(baseline_window))
        )
        .filter(
            (F.col("clicks") > min_clicks)
            & (F.col("clicks") * baseline_hours > factor * F.col("before"))
        )
        .select(
            "category_id",
            F.timestamp_seconds("hour").alias("hour_start"),
            "clicks",
            (F.col("before") / baseline_hours).alias("baseline"),
            "ips",
            "top_ip_clicks",
        )
    )
