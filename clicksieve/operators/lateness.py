"""Measure how late and out-of-order data affects verdicts. Input actions must include ``arrived_at``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.functions.ratio import is_click, is_view
from clicksieve.functions.time import DAY, floor_to, add_seconds, time_bucket_start
from clicksieve.operators.profile import (
    FIVE_MINUTES,
    Windowing,
    action_count_aggs,
    profile_aggs,
    sum_aggs,
    build_window_profile,
)
from clicksieve.operators.rules import CombinedRule
from clicksieve.plans.ordered import with_preceding_max
from clicksieve.plans.workspace import materialize

BATCH_SECONDS = 10
DELAYS_TO_COMPARE = (1, 10, 60, 300, 3_600, 86_400)


def compute_watermark_losses(
    actions: DataFrame,
    delays: Sequence[int] = DELAYS_TO_COMPARE,
    windowing: Windowing = FIVE_MINUTES,
    batch_seconds: int = BATCH_SECONDS,
) -> DataFrame:
    """Count the actions a stream would drop, and the IP windows affected, for each watermark delay.

    Whether an action is dropped depends only on its batch and window, and an IP's window is affected
    if and only if its last batch is. Traffic is therefore pre-aggregated by batch and window, so the
    row count depends on the time range rather than the volume.
    """
    batch = floor_to(F.unix_seconds("arrived_at"), batch_seconds).alias("batch")
    batched = actions.select(
        "ip", "unix_time", batch, F.unix_seconds(windowing.window()["end"]).alias("end")
    )
    action_counts = batched.groupBy("batch", "end").agg(
        F.count("*").alias("actions"), F.max("unix_time").alias("newest")
    )
    window_counts = (
        batched.groupBy("ip", "end")
        .agg(F.max("batch").alias("batch"))
        .groupBy("batch", "end")
        .agg(F.count("*").alias("windows"))
    )
    counts = materialize(
        action_counts.unionByName(window_counts, allowMissingColumns=True)
    )
    batch_max_times = counts.groupBy("batch").agg(F.max("newest").alias("newest"))
    prior_max_times = with_preceding_max(
        batch_max_times, "batch", DAY, clock="newest"
    ).drop("newest")

    def sum_dropped(column: str, delay: int) -> Column:
        return F.zeroifnull(
            F.sum(F.when(F.col("clock") - F.col("end") >= delay, F.col(column)))
        )

    metrics = [
        F.struct(
            F.lit(delay).alias("delay_seconds"),
            sum_dropped("actions", delay).alias("lost_actions"),
            F.try_divide(sum_dropped("actions", delay), F.sum("actions")).alias(
                "lost_share"
            ),
            sum_dropped("windows", delay).alias("windows_hit"),
        )
        for delay in delays
    ]
    return (
        counts.join(prior_max_times, "batch")
        .agg(F.array(*metrics).alias("delays"))
        .select(F.inline("delays"))
    )


def _lead_seconds() -> Column:
    return F.col("unix_time") - F.unix_seconds("arrived_at")


def find_clock_skewed_ips(actions: DataFrame, max_lead_seconds: int = 1) -> DataFrame:
    """Find IPs with event times more than ``max_lead_seconds`` ahead of arrival time, in whole seconds.

    The watermark tracks the maximum event time across all IPs, so one fast clock closes every IP's windows early.
    """
    return (
        actions.groupBy("ip")
        .agg(
            F.count("*").alias("actions"),
            F.count_if(_lead_seconds() > max_lead_seconds).alias("actions_ahead"),
            F.max(_lead_seconds()).alias("lead_seconds"),
        )
        .filter(F.col("actions_ahead") > 0)
    )


def compare_on_time_and_final_verdicts(
    actions: DataFrame,
    grace_seconds: int = 600,
    rule: CombinedRule = CombinedRule(),
    windowing: Windowing = FIVE_MINUTES,
) -> DataFrame:
    """Evaluate windows with and without late actions in one pass, and return those flagged in either case.

    An action is late if it arrived more than ``grace_seconds`` after the end of its window.
    """
    is_on_time = F.col("arrived_at") <= add_seconds("window.end", grace_seconds)
    category_counts = (
        actions.withColumn("window", windowing.window())
        .withColumn("timely", is_on_time)
        .groupBy("ip", "window", "category_id")
        .agg(
            *action_count_aggs(),
            F.count_if("timely").alias("timely_actions"),
            F.count_if(F.col("timely") & is_click()).alias("timely_clicks"),
            F.count_if(F.col("timely") & is_view()).alias("timely_views"),
        )
    )
    profile = category_counts.groupBy("ip", "window").agg(
        *profile_aggs(),
        *sum_aggs("timely_actions", "timely_clicks", "timely_views"),
        F.count(F.when(F.col("timely_actions") > 0, F.col("category_id"))).alias(
            "timely_categories"
        ),
    )
    return profile.select(
        "ip",
        F.col("window.start").alias("window_start"),
        rule.is_broken("timely_").alias("flagged_in_time"),
        rule.is_broken().alias("flagged"),
        "timely_actions",
        (F.col("actions") - F.col("timely_actions")).alias("late_actions"),
    ).filter(F.col("flagged_in_time") | F.col("flagged"))


def get_alert_corrections(verdicts: DataFrame) -> DataFrame:
    """Return the alerts ``added`` or ``retracted`` by late actions, from ``compare_on_time_and_final_verdicts``."""
    correction = (
        F.when(F.col("flagged"), "added").otherwise("retracted").alias("correction")
    )
    return verdicts.filter(F.col("flagged") != F.col("flagged_in_time")).select(
        "ip", "window_start", correction, "timely_actions", "late_actions"
    )


def find_micro_batch_discrepancies(
    actions: DataFrame,
    rule: CombinedRule = CombinedRule(),
    windowing: Windowing = FIVE_MINUTES,
    batch_seconds: int = BATCH_SECONDS,
) -> DataFrame:
    """Find windows where evaluating each micro-batch independently causes a ``missed`` or ``spurious`` alert."""
    window_verdicts = build_window_profile(actions, windowing).select(
        "ip", "window_start", "actions", rule.is_broken().alias("flagged")
    )
    batch_verdicts = (
        build_window_profile(
            actions.withColumn("batch", time_bucket_start("arrived_at", batch_seconds)),
            windowing,
            ["batch"],
        )
        .groupBy("ip", "window_start")
        .agg(
            F.count("*").alias("pieces"),
            F.bool_or(rule.is_broken()).alias("piece_flagged"),
        )
    )
    outcome = F.when(F.col("flagged"), "missed").otherwise("spurious").alias("outcome")
    return (
        window_verdicts.join(
            batch_verdicts.filter(F.col("pieces") > 1), ["ip", "window_start"]
        )
        .filter(F.col("flagged") != F.col("piece_flagged"))
        .select("ip", "window_start", outcome, "actions", "pieces")
    )
