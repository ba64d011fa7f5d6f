"""Detection of the first second at which an IP breaches the combined rule within a window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.functions.time import time_bucket_start
from clicksieve.operators.profile import COUNT_COLUMNS, WINDOW_KEY, action_count_aggs
from clicksieve.operators.rules import CombinedRule


def count_actions_per_second(
    actions: DataFrame, window_seconds: int = 300
) -> DataFrame:
    """Count actions per IP, second and category. Results from separate batches can be unioned without re-aggregating."""
    window_start = time_bucket_start("ts", window_seconds).alias("window_start")
    return actions.groupBy("ip", window_start, "unix_time", "category_id").agg(
        *action_count_aggs()
    )


def find_first_breaches(
    counts: DataFrame, rule: CombinedRule = CombinedRule()
) -> DataFrame:
    """Return ``warned_at``, ``actions_so_far`` and ``confirmed`` for the first breach in each window.

    Later views can lower the ratio again, so a warning is confirmed only if the full window breaches the
    rule. A window that exceeds the action threshold stays in breach, so its later rows cannot change the
    result. Spark drops them before the shuffle, which keeps windows small for hot IPs such as gateways.
    """
    event_time = F.col("unix_time")
    is_breach = F.col("breach")
    running_window = Window.partitionBy(*WINDOW_KEY).orderBy(event_time)
    category_row_number = F.row_number().over(
        Window.partitionBy(*WINDOW_KEY, "category_id").orderBy(event_time)
    )
    return (
        counts.withColumn("rank", F.rank().over(running_window))
        .filter(F.col("rank") <= rule.max_actions + 1)
        .withColumn(
            "categories",
            ((category_row_number == 1) & F.col("category_id").isNotNull()).cast("int"),
        )
        .withColumns(
            {
                name: F.sum(name).over(running_window)
                for name in (*COUNT_COLUMNS, "categories")
            }
        )
        .withColumn("breach", rule.is_broken())
        .groupBy(*WINDOW_KEY)
        .agg(
            F.timestamp_seconds(F.min(F.when(is_breach, event_time))).alias(
                "warned_at"
            ),
            F.min(F.when(is_breach, F.col("actions"))).alias("actions_so_far"),
            F.max_by(is_breach, event_time).alias("confirmed"),
        )
        .filter(F.col("warned_at").isNotNull())
    )
