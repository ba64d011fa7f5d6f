"""Approximate aggregations using bounded-size sketches, where exact results would need a count per IP."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.functions.distinct import to_sketch_input
from clicksieve.functions.time import DAY, time_bucket_start, utc_day
from clicksieve.operators.profile import (
    FIVE_MINUTES,
    Windowing,
    sum_aggs,
    with_window_bounds,
)
from clicksieve.operators.rules import CombinedRule

# HyperLogLog precision (log2 of the bucket count): 16 kB for 0.8% standard error, and 1 kB for 3.3%.
_REACH_PRECISION = 14
_SPREAD_PRECISION = 10

# Each day's frequent-items sketches are pre-aggregated in this many groups before the final single-task merge.
_MERGE_GROUPS = 256


def estimate_category_spread(
    actions: DataFrame,
    max_categories: int = CombinedRule.max_categories,
    windowing: Windowing = FIVE_MINUTES,
) -> DataFrame:
    """The windows with too many categories, by an estimate that takes at most 1 kB per window."""
    estimate = F.hll_sketch_estimate(
        F.hll_sketch_agg(to_sketch_input("category_id"), _SPREAD_PRECISION)
    )
    category_counts = actions.groupBy("ip", windowing.window()).agg(
        estimate.alias("categories")
    )
    return (
        with_window_bounds(category_counts)
        .filter(F.col("categories") > max_categories)
        .select("ip", "window_start", "categories")
    )


def build_reach_summaries(actions: DataFrame) -> DataFrame:
    """Compute the ``actions`` count and a mergeable ``ips`` sketch per category and UTC day."""
    return (
        actions.filter(F.col("category_id").isNotNull())
        .groupBy("category_id", time_bucket_start("ts", DAY).alias("day_start"))
        .agg(
            F.count("*").alias("actions"),
            F.hll_sketch_agg(to_sketch_input("ip"), _REACH_PRECISION).alias("ips"),
        )
    )


def merge_reach_summaries(summaries: DataFrame) -> DataFrame:
    """Merge summaries from different batches into one per category and day."""
    return summaries.groupBy("category_id", "day_start").agg(
        *sum_aggs("actions"), F.hll_union_agg("ips").alias("ips")
    )


def estimate_reach(summaries: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct IPs per category, using only the summaries."""
    cumulative_sketch = F.hll_union_agg("ips").over(
        Window.partitionBy("category_id").orderBy("day_start")
    )
    return summaries.select(
        "category_id",
        utc_day("day_start").alias("action_day"),
        "actions",
        F.hll_sketch_estimate("ips").alias("daily_ips"),
        F.hll_sketch_estimate(cumulative_sketch).alias("ips_to_date"),
    )


def estimate_metric_quantiles(
    profile: DataFrame,
    permilles: Sequence[int] = (500, 900, 990, 999),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate quantiles of the four rule metrics, with a relative rank error of at most 1/``accuracy``."""
    metrics = ("actions", "categories", "top_count", "ratio")
    quantiles = [permille / 1000 for permille in permilles]
    return (
        profile.withColumn("ratio", CombinedRule().ratio())
        .agg(
            *[
                F.percentile_approx(
                    F.col(name).cast("double"), quantiles, accuracy
                ).alias(name)
                for name in metrics
            ]
        )
        .unpivot([], list(metrics), "metric", "estimates")
        .select("metric", F.posexplode("estimates").alias("position", "estimate"))
        .select(
            "metric",
            F.lit(list(permilles))[F.col("position")].alias("permille"),
            "estimate",
        )
    )


def find_heavy_hitter_ips(
    actions: DataFrame, min_share: float = 0.002, tolerance: float = 0.001
) -> DataFrame:
    """Return all IPs above ``min_share`` of a UTC day's actions, and none below ``min_share - tolerance``.

    A frequent-items sketch with m counters has an error of at most 3.5/m of the total, regardless of row order.
    It is sized for half the tolerance, and the cutoff is the midpoint of the two bounds.
    """
    if not 0 < tolerance < min_share:
        raise ValueError("the tolerance must be positive and smaller than the share")
    num_counters = F.lit(math.ceil(7 / tolerance))
    top_k = F.lit(math.ceil(1 / (min_share - tolerance)))
    sketches = (
        actions.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy(utc_day("ts").alias("action_day"), "merge_group")
        .agg(
            F.count("*").alias("day_actions"),
            F.call_function("approx_top_k_accumulate", F.col("ip"), num_counters).alias(
                "sketch"
            ),
        )
        .groupBy("action_day")
        .agg(
            *sum_aggs("day_actions"),
            F.call_function(
                "approx_top_k_combine", F.col("sketch"), num_counters
            ).alias("sketch"),
        )
    )
    top_ips = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.least(top_k, num_counters)
    )
    return (
        sketches.select(
            "action_day", "day_actions", F.inline(top_ips).alias("ip", "actions")
        )
        .filter(F.col("actions") > (min_share - tolerance / 2) * F.col("day_actions"))
        .select("action_day", "ip", "actions", "day_actions")
    )
