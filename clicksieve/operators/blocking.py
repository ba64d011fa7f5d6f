"""Blocklist analysis of the alert store: when each IP was blocked and which actions were affected."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.functions.ratio import is_click
from clicksieve.functions.time import (
    DAY,
    HOUR,
    MICROS,
    ceil_to,
    floor_to,
    ceil_to_epoch_second,
)
from clicksieve.functions.wire import TIME_LIMIT
from clicksieve.operators.alerts import ALERT_KEY, TTLS_IN_USE, with_expiry
from clicksieve.operators.profile import sum_aggs
from clicksieve.plans.ordered import with_previous_position
from clicksieve.plans.skew import find_hot_keys, salted_join, skew_join
from clicksieve.plans.workspace import materialize

_NO_EXPIRY = 2**63 - 1
_HOUR_MICROS = HOUR * MICROS
_DAY_KEY = ("ip", "_day")
_ANY_DAY = -1


def _get_validity_intervals(writes: DataFrame) -> DataFrame:
    """Return each write's validity interval ``[start, end)`` in epoch microseconds."""
    expiry = F.coalesce(F.unix_micros("expires_at"), F.lit(_NO_EXPIRY))
    # Negate the timestamp so that the previous position is the next write for the same key.
    write_times = (
        with_expiry(writes)
        .groupBy(*ALERT_KEY, (-F.unix_micros("written_at")).alias("countdown"))
        .agg(F.max(expiry).alias("expiry"))
    )
    return with_previous_position(
        write_times, ALERT_KEY, "countdown", _HOUR_MICROS
    ).select(
        "ip",
        (-F.col("countdown")).alias("start"),
        F.least("expiry", -F.col("previous")).alias("end"),
    )


def _merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent intervals per key."""
    window_spec = Window.partitionBy(*keys).orderBy("start", "end")
    max_previous_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("after_gap", F.col("start") > max_previous_end)
        .withColumn("period", F.count_if("after_gap").over(window_spec))
        .groupBy(*keys, "period")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )


def block_periods(writes: DataFrame) -> DataFrame:
    """Return each IP's continuous periods on the blocklist as ``[blocked_from, blocked_until)``.

    A write blocks until it expires or its key is overwritten; an open-ended period has a null end.
    Intervals are merged per hour first, so the task handling an IP receives only pre-merged periods.
    """
    intervals = _get_validity_intervals(writes).withColumn(
        "hour", floor_to("start", _HOUR_MICROS)
    )
    periods = _merge_intervals(_merge_intervals(intervals, ["ip", "hour"]), ["ip"])
    return periods.select(
        "ip",
        F.timestamp_micros("start").alias("blocked_from"),
        F.timestamp_micros(F.nullif(F.col("end"), F.lit(_NO_EXPIRY))).alias(
            "blocked_until"
        ),
    )


def _bucket_periods_by_hour(periods: DataFrame, active_days: DataFrame) -> DataFrame:
    """Explode each period, with its ``_first`` and ``_last`` second, into the hours its IP may have been active.

    A single-day period joins only to that day. Multi-day periods, at most one per IP per midnight,
    join to all of the IP's active days, which bounds the output for open-ended periods.
    """
    first_day = floor_to("_first", DAY)
    period_bounds = periods.select(
        "ip",
        ceil_to_epoch_second("blocked_from").alias("_first"),
        F.coalesce(ceil_to_epoch_second("blocked_until") - 1, F.lit(TIME_LIMIT)).alias(
            "_last"
        ),
    ).withColumn(
        "meets", F.when(F.col("_last") < first_day + DAY, first_day).otherwise(_ANY_DAY)
    )
    keyed_days = active_days.withColumn(
        "meets", F.explode(F.array("_day", F.lit(_ANY_DAY)))
    )
    overlap_start = F.greatest("_first", "since")
    overlap_end = F.least("_last", "until")
    hours = F.sequence(floor_to(overlap_start, HOUR), overlap_end, F.lit(HOUR))
    return (
        skew_join(period_bounds, keyed_days, ["ip", "meets"])
        .filter(overlap_start <= overlap_end)
        .select(*_DAY_KEY, F.explode(hours).alias("_hour"), "_first", "_last")
    )


def mark_blocked(actions: DataFrame, periods: DataFrame) -> DataFrame:
    """Add ``blocked``: whether the action falls within one of its IP's ``block_periods``.

    Each action is compared only with the periods in its hour. Periods do not overlap, so the join
    returns exactly one row per action.
    """
    dated_actions = actions.withColumn("_day", floor_to("unix_time", DAY))
    activity_aggs = [
        F.count("*").alias("count"),
        F.min("unix_time").alias("since"),
        F.max("unix_time").alias("until"),
    ]
    active_days = materialize(dated_actions.groupBy(*_DAY_KEY).agg(*activity_aggs))
    hot_keys = find_hot_keys(active_days, _DAY_KEY, "count")
    same_hour = floor_to("unix_time", HOUR) == F.col("_hour")
    in_period = F.col("unix_time").between(F.col("_first"), F.col("_last"))
    joined = salted_join(
        dated_actions,
        _bucket_periods_by_hour(periods, active_days),
        _DAY_KEY,
        hot_keys,
        "left",
        same_hour,
        in_period,
    )
    return joined.select(*actions.columns, F.col("_hour").isNotNull().alias("blocked"))


def summarize_blocked_traffic(actions: DataFrame, periods: DataFrame) -> DataFrame:
    """Return traffic counts and the time of the first blocked action for each IP with blocked actions."""
    is_blocked = F.col("blocked")
    return (
        mark_blocked(actions.select("ip", "unix_time", "type"), periods)
        .groupBy("ip")
        .agg(
            F.count("*").alias("actions"),
            F.count_if(is_blocked).alias("blocked_actions"),
            F.count_if(is_blocked & is_click()).alias("blocked_clicks"),
            F.timestamp_seconds(F.min(F.when(is_blocked, F.col("unix_time")))).alias(
                "first_blocked"
            ),
        )
        .filter(F.col("blocked_actions") > 0)
    )


def _membership_changes(
    intervals: DataFrame, member_keys: Sequence[str], delta_col: str
) -> DataFrame:
    """Emit +1 at the hour a member enters the blocklist and -1 at the hour it leaves, trimming overlaps."""
    previous_end = F.lag("end").over(
        Window.partitionBy("ttl_seconds", *member_keys).orderBy("start")
    )
    entry_event = F.struct(F.col("start").alias("hour"), F.lit(1).alias(delta_col))
    exit_event = F.struct(F.col("end").alias("hour"), F.lit(-1).alias(delta_col))
    return (
        intervals.groupBy("ttl_seconds", *member_keys, "start")
        .agg(F.max("end").alias("end"))
        .withColumn("start", F.greatest("start", previous_end))
        .select("ttl_seconds", F.inline(F.array(entry_event, exit_event)))
    )


def hourly_blocklist_size(
    writes: DataFrame, ttls: Sequence[int] = TTLS_IN_USE
) -> DataFrame:
    """Count the alerts and IPs that would be live at each hour boundary if all writes had a given TTL.

    Each write produces one entry event and one exit event regardless of its lifetime. The sizes are
    running sums over one row per hour.
    """
    exploded_ttl = F.explode(F.lit(list(ttls))).alias("ttl_seconds")
    written_micros = F.unix_micros("written_at")
    intervals = (
        writes.select(*ALERT_KEY, "written_at", exploded_ttl)
        .withColumn("start", ceil_to(written_micros, _HOUR_MICROS))
        .withColumn(
            "end",
            ceil_to(
                written_micros + F.col("ttl_seconds").cast("long") * MICROS,
                _HOUR_MICROS,
            ),
        )
        .filter(F.col("start") < F.col("end"))
    )
    reported_hours = (
        writes.agg(
            ceil_to(F.min(written_micros), _HOUR_MICROS).alias("first"),
            F.max(written_micros).alias("last"),
        )
        .filter(F.col("first") <= F.col("last"))
        .select(
            F.explode(F.sequence("first", "last", F.lit(_HOUR_MICROS))).alias("hour")
        )
        .select("hour", exploded_ttl, F.lit(True).alias("reported"))
    )
    changes = (
        _membership_changes(intervals, ALERT_KEY, "live_alerts")
        .unionByName(
            _membership_changes(intervals, ["ip"], "blocked_ips"),
            allowMissingColumns=True,
        )
        .unionByName(reported_hours, allowMissingColumns=True)
        .groupBy("ttl_seconds", "hour")
        .agg(
            *sum_aggs("live_alerts", "blocked_ips"), F.max("reported").alias("reported")
        )
    )
    running_window = Window.partitionBy("ttl_seconds").orderBy("hour")
    return (
        changes.withColumns(
            {
                name: F.zeroifnull(F.sum(name).over(running_window))
                for name in ("live_alerts", "blocked_ips")
            }
        )
        .filter("reported")
        .select(
            "ttl_seconds",
            F.timestamp_micros("hour").alias("as_of"),
            "live_alerts",
            "blocked_ips",
        )
    )
