"""Upsert and time-to-live (TTL) semantics of the alert store, applied to its write log.

A write has ``ip``, ``datets``, ``reason``, ``written_at`` and ``ttl_seconds``. The store is keyed by
(ip, datets): a later write replaces an earlier one, and a write expires when its TTL elapses.
A null or non-positive TTL means that it never expires.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.functions.time import (
    floor_to,
    ceil_to_epoch_second,
    add_seconds,
    utc_day,
)
from clicksieve.operators.profile import COUNT_COLUMNS, action_count_aggs, sum_aggs
from clicksieve.plans.skew import skew_join

ALERT_KEY = ("ip", "datets")
WRITE_COLUMNS = (*ALERT_KEY, "reason", "written_at", "ttl_seconds")

# TTLs in seconds: the streaming detector's short and default settings, and the micro-batch detectors' setting.
SHORT_TTL = 60
STREAM_TTL = 600
MICRO_BATCH_TTL = 432_000
TTLS_IN_USE = (SHORT_TTL, STREAM_TTL, MICRO_BATCH_TTL)


def with_expiry(writes: DataFrame) -> DataFrame:
    """Add ``expires_at``, which is null for writes that never expire."""
    ttl = F.col("ttl_seconds")
    return writes.withColumn(
        "expires_at", F.when(ttl > 0, add_seconds("written_at", ttl))
    )


def to_alert_writes(
    alerts: DataFrame, ttl_seconds: int | None, written_at: Column | None = None
) -> DataFrame:
    """Add ``written_at`` (default: the current timestamp), ``ttl_seconds`` and ``expires_at`` to alerts."""
    write_metadata = {
        "written_at": F.current_timestamp() if written_at is None else written_at,
        "ttl_seconds": F.lit(ttl_seconds).cast("int"),
    }
    return with_expiry(alerts.withColumns(write_metadata))


def precedence(*extra_cols: str) -> Column:
    """Return a write's values as a sortable struct, where the greatest takes precedence."""
    never_expires = F.col("expires_at").isNull().alias("forever")
    return F.struct(
        "written_at", never_expires, "expires_at", "reason", "ttl_seconds", *extra_cols
    )


def get_latest_writes(writes: DataFrame) -> DataFrame:
    """Return the latest write per key, even if expired, with ``expires_at`` and the key's count of ``writes``.

    Ties are broken by the latest expiry, then by the greatest reason. Unlike ranking, ``max``
    partially aggregates hot keys before the shuffle, and its result does not depend on how the
    writes are ordered or batched.
    """
    return (
        with_expiry(writes)
        .groupBy(*ALERT_KEY)
        .agg(F.max(precedence()).alias("won"), F.count("*").alias("writes"))
        .select(
            *ALERT_KEY,
            "won.reason",
            "won.written_at",
            "won.ttl_seconds",
            "won.expires_at",
            "writes",
        )
    )


def last_write_time(writes: DataFrame) -> Column:
    """Return the latest ``written_at`` in the log as a scalar subquery."""
    return writes.select(F.max("written_at")).scalar()


def is_alive(as_of: Column | datetime) -> Column:
    """Return whether a write expires after ``as_of`` or never expires."""
    return F.col("expires_at").isNull() | (F.col("expires_at") > F.lit(as_of))


def live_alerts(writes: DataFrame, as_of: Column | datetime | None = None) -> DataFrame:
    """Return each key's latest write, omitting the key if that write expired by ``as_of`` (default: last write time)."""
    return (
        get_latest_writes(writes)
        .filter(is_alive(last_write_time(writes) if as_of is None else as_of))
        .drop("writes")
    )


def get_top_offenders(writes: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the IPs with the most alert days, with their longest streak of consecutive alert days."""
    daily_alerts = (
        writes.select(*ALERT_KEY)
        .distinct()
        .groupBy("ip", utc_day("datets").alias("day"))
        .agg(F.count("*").alias("alerts"), F.max("datets").alias("last_alert"))
    )
    streak_id = F.unix_date("day") - F.row_number().over(
        Window.partitionBy("ip").orderBy("day")
    )
    alert_aggs = [*sum_aggs("alerts"), F.max("last_alert").alias("last_alert")]
    offenders = (
        daily_alerts.withColumn("streak", streak_id)
        .groupBy("ip", "streak")
        .agg(F.count("*").alias("days"), *alert_aggs)
        .groupBy("ip")
        .agg(
            F.sum("days").alias("alert_days"),
            F.max("days").alias("longest_streak"),
            *alert_aggs,
        )
    )
    sort_order = [F.desc("alert_days"), F.desc("alerts"), F.asc("ip")]
    rank = F.row_number().over(Window.orderBy(*sort_order)).alias("place")
    return (
        offenders.orderBy(*sort_order)
        .limit(top_n)
        .select(rank, "ip", "alert_days", "alerts", "longest_streak", "last_alert")
    )


def _gcd_step_seconds(
    df: DataFrame, epoch_second: Column, radius_seconds: int
) -> Column:
    """Return the greatest common divisor of ``radius_seconds`` and every ``epoch_second`` as a scalar subquery."""
    divisors = [
        step for step in range(1, radius_seconds + 1) if radius_seconds % step == 0
    ]
    common_divisors = [
        F.when(F.bool_and(epoch_second % step == 0), step) for step in divisors
    ]
    return df.select(F.greatest(F.lit(1), *common_divisors)).scalar()


def get_alert_evidence(
    writes: DataFrame, actions: DataFrame, radius_seconds: int = 300
) -> DataFrame:
    """Summarize each alert's traffic in ``[datets - radius_seconds, datets + radius_seconds)``.

    Alerts fall on window boundaries, so actions are pre-aggregated into the largest time slots that align
    with every alert's range. The range join then runs as an equi-join on IP and time bucket: a slot
    joins only to nearby alerts, and the slots of a hot IP, such as a gateway, are spread across buckets.
    """
    alerts = writes.select(*ALERT_KEY).distinct()
    alert_second = ceil_to_epoch_second("datets")
    alert_bucket = floor_to("second", radius_seconds)
    bucketed_alerts = alerts.withColumn("second", alert_second).withColumn(
        "bucket",
        F.explode(
            F.array(
                alert_bucket - radius_seconds,
                alert_bucket,
                alert_bucket + radius_seconds,
            )
        ),
    )
    slot_counts = (
        actions.withColumn(
            "slot",
            floor_to(
                "unix_time", _gcd_step_seconds(writes, alert_second, radius_seconds)
            ),
        )
        .groupBy("ip", "slot", "category_id")
        .agg(*action_count_aggs())
        .withColumn("bucket", floor_to("slot", radius_seconds))
    )
    category_counts = (
        skew_join(slot_counts, bucketed_alerts, ["ip", "bucket"])
        .filter(
            (F.col("slot") - F.col("second")).between(
                -radius_seconds, radius_seconds - 1
            )
        )
        .groupBy(*ALERT_KEY, "category_id")
        .agg(*sum_aggs(*COUNT_COLUMNS))
    )
    zero_counts = alerts.withColumns({name: F.lit(0) for name in COUNT_COLUMNS})
    top_category = F.min(
        F.when(
            F.col("category_id").isNotNull(), F.struct(-F.col("actions"), "category_id")
        )
    )
    return (
        category_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy(*ALERT_KEY)
        .agg(
            *sum_aggs(*COUNT_COLUMNS),
            F.count("category_id").alias("categories"),
            top_category["category_id"].alias("top_category"),
        )
    )
