"""Per-IP alert throttling with a cooldown period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBERED_ALERT_SCHEMA = "ip string, window_start timestamp, alert_number bigint"


def get_latest_alerts(alerts: DataFrame) -> DataFrame:
    """Return the latest numbered alert for each IP."""
    return alerts.groupBy("ip").agg(
        *[F.max(name).alias(name) for name in ("window_start", "alert_number")]
    )


def apply_cooldown(
    windows: DataFrame, previous_alerts: DataFrame, cooldown_seconds: int
) -> DataFrame:
    """Return numbered alerts for flagged windows, resuming from ``previous_alerts`` (see ``get_latest_alerts``).

    A window raises an alert if it starts at least ``cooldown_seconds`` after the last one that did. Each
    alert depends on the previous one, which a window function cannot express, so this folds over each IP's
    sorted window starts. An IP has at most one start per window length, regardless of traffic volume.
    """
    if cooldown_seconds <= 0:
        raise ValueError("the cooldown must be positive")

    def append_if_due(acc: Column, start: Column) -> Column:
        in_cooldown = start < F.element_at(acc, -1) + cooldown_seconds
        return F.when(in_cooldown, acc).otherwise(F.array_append(acc, start))

    starts_by_ip = windows.groupBy("ip").agg(
        F.sort_array(F.collect_set(F.unix_seconds("window_start"))).alias("starts")
    )
    # Seed the fold with the IP's latest alert, or null if it has none. The seed is filtered out below.
    alert_starts = F.aggregate(
        "starts", F.array(F.unix_seconds("window_start")), append_if_due
    )
    alert_number = (F.zeroifnull("alert_number") + F.col("later")).alias("alert_number")
    return (
        starts_by_ip.join(previous_alerts, "ip", "left")
        .select(
            "ip", "alert_number", F.posexplode(alert_starts).alias("later", "start")
        )
        .filter(F.col("later") > 0)
        .select("ip", F.timestamp_seconds("start").alias("window_start"), alert_number)
    )
