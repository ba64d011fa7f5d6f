"""Traffic reports and queries that detect patterns the fixed rules miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.functions.time import DAY, floor_to
from clicksieve.jobs.ip_history import IpHistory
from clicksieve.jobs.traffic import separate_suspect_traffic, store_reach_summaries
from clicksieve.operators import patterns, reports, sketches
from clicksieve.operators.profile import count_by_window, build_window_profile
from clicksieve.queries.common import (
    ACTIONS_CTE,
    PROFILE_CTE,
    epoch_to_timestamp_sql,
    new_output_path,
    read_stored_actions,
)

_FLAGGED_ACTIONS_CTE = f"""{PROFILE_CTE}, judged AS (
    SELECT a.*, p.flagged, p.actions AS in_window FROM actions a JOIN profile p USING (ip, w)
)"""

ROLLING_BURST_PEAKS_SQL = f"""
WITH {ACTIONS_CTE}, counted AS (
    SELECT ip, unix_time, count(*) OVER (PARTITION BY ip, w) AS fixed,
        count(*) OVER (PARTITION BY ip ORDER BY unix_time RANGE 299 PRECEDING) AS rolling
    FROM actions
)
SELECT ip, max(rolling) AS rolling_peak, {epoch_to_timestamp_sql("first(unix_time ORDER BY rolling DESC, unix_time)")} AS peak_at,
    max(fixed) AS fixed_peak, max(fixed) <= 30 AS evades
FROM counted GROUP BY ip HAVING rolling_peak > 30
"""


def rolling_burst_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-IP rolling 300-second peaks and whether they evade the volume rule by spanning tumbling windows."""
    return patterns.find_rolling_peaks(read_stored_actions(spark, data_dir))


ADAPTIVE_VOLUME_ALERTS_SQL = f"""
WITH {PROFILE_CTE}, limits AS (
    SELECT w // 86400 + 1 AS applies_on, list(actions ORDER BY actions)[(99 * count(*) + 99) // 100] AS threshold
    FROM profile GROUP BY applies_on
)
SELECT ip, {epoch_to_timestamp_sql("w")} AS window_start, actions, threshold
FROM profile JOIN limits ON w // 86400 = applies_on WHERE actions > threshold
"""


def adaptive_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return windows whose action count exceeds the previous day's 99th percentile."""
    return patterns.detect_adaptive_bursts(
        count_by_window(read_stored_actions(spark, data_dir))
    )


REGULAR_TIMING_IPS_SQL = f"""
WITH {ACTIONS_CTE}, pauses AS (
    SELECT ip, gap, count(*) AS times
    FROM (SELECT ip, unix_time - lag(unix_time) OVER (PARTITION BY ip ORDER BY unix_time) AS gap FROM actions)
    WHERE gap <= 300 GROUP BY ip, gap
)
SELECT ip, sum(times)::BIGINT AS gaps, first(gap ORDER BY times DESC, gap) AS beat_seconds,
    max(times) / sum(times) AS beat_share
FROM pauses GROUP BY ip HAVING gaps >= 30 AND beat_seconds > 0 AND 5 * max(times) >= 4 * gaps
"""


def regular_timing_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs whose regular intervals between actions suggest automation, regardless of volume."""
    return patterns.detect_regular_intervals(read_stored_actions(spark, data_dir))


SUBNET_BURSTS_SQL = f"""
WITH {PROFILE_CTE}, quiet AS (
    SELECT *, string_split(ip, '.') AS parts FROM profile
    WHERE actions <= 30 AND len(parts) = 4 AND list_has_all(range(256)::VARCHAR[], parts)
)
SELECT array_to_string(parts[1:3], '.') || '.0/24' AS subnet, {epoch_to_timestamp_sql("w")} AS window_start, count(*) AS ips,
    sum(actions)::BIGINT AS actions, sum(clicks)::BIGINT AS clicks
FROM quiet GROUP BY subnet, w HAVING sum(quiet.actions) > 30
"""


def subnet_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts across a /24 subnet from IPs that each stay within the volume threshold."""
    return patterns.detect_subnet_bursts(
        count_by_window(read_stored_actions(spark, data_dir))
    )


CATEGORY_CLICK_SPIKES_SQL = f"""
WITH {ACTIONS_CTE}, per_ip AS (
    SELECT category_id, unix_time // 3600 AS h, ip, count(*) AS n FROM actions
    WHERE type = 'click' AND category_id IS NOT NULL GROUP BY ALL
), hourly AS (
    SELECT category_id, h, sum(n)::BIGINT AS clicks, count(*) AS ips, max(n) AS top_ip_clicks FROM per_ip GROUP BY ALL
), compared AS (
    SELECT *, (
        SELECT coalesce(sum(clicks), 0) FROM hourly WHERE category_id = c.category_id AND c.h - h BETWEEN 1 AND 24
    ) AS day_before
    FROM hourly c WHERE clicks > 30
)
SELECT category_id, {epoch_to_timestamp_sql("h * 3600")} AS hour_start, clicks, day_before / 24 AS baseline, ips, top_ip_clicks
FROM compared WHERE 24 * clicks > 5 * day_before
"""


def category_click_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly click spikes per category against a trailing 24-hour baseline, with source IP statistics."""
    return patterns.detect_click_spikes(read_stored_actions(spark, data_dir))


SPLIT_CLEAN_TRAFFIC_SQL = f"""
WITH {_FLAGGED_ACTIONS_CTE}
SELECT {epoch_to_timestamp_sql("unix_time")}::DATE AS action_day, category_id,
    count(*) FILTER (NOT flagged AND type = 'click') AS clean_clicks,
    count(*) FILTER (NOT flagged AND type = 'view') AS clean_views,
    count(*) FILTER (flagged AND type = 'click') AS suspect_clicks,
    count(*) FILTER (flagged AND type = 'view') AS suspect_views
FROM judged GROUP BY ALL
"""


def split_clean_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store clean and suspect traffic separately, then count the clicks and views of each per category and day."""
    return reports.summarize_category_traffic(
        separate_suspect_traffic(
            read_stored_actions(spark, data_dir), new_output_path(spark)
        )
    )


ALERT_EPISODES_SQL = f"""
WITH {_FLAGGED_ACTIONS_CTE}, openings AS (
    SELECT ip, w AS opened FROM profile p
    WHERE flagged AND NOT EXISTS (FROM profile WHERE flagged AND ip = p.ip AND w = p.w - 300)
)
SELECT j.ip, {epoch_to_timestamp_sql("opened")} AS episode_start, {epoch_to_timestamp_sql("max(w) + 300")} AS episode_end,
    count(DISTINCT w) AS window_count, count(*) AS actions, max(in_window) AS peak_actions,
    count(DISTINCT category_id) AS categories
FROM (FROM judged WHERE flagged) j ASOF JOIN openings o ON j.ip = o.ip AND w >= opened GROUP BY j.ip, opened
"""


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each IP's consecutive flagged windows so that a long attack is reported as one episode."""
    return reports.build_alert_episodes(read_stored_actions(spark, data_dir))


FRAUD_SHARE_REPORT_SQL = f"""
WITH {_FLAGGED_ACTIONS_CTE}, labelled AS (
    SELECT *, unnest([strftime(ts, '%Y-%m-%dT%H'), strftime(ts, '%Y-%m-%d'), 'all']) AS period_label
    FROM (SELECT *, {epoch_to_timestamp_sql("unix_time")} AS ts FROM judged)
)
SELECT period_label, count(*) AS actions, count(*) FILTER (flagged) AS flagged_actions,
    flagged_actions / count(*) AS flagged_share, count(DISTINCT (ip, w)) FILTER (flagged) AS alerts,
    count(DISTINCT ip) AS ips, count(DISTINCT ip) FILTER (flagged) AS flagged_ips
FROM labelled GROUP BY period_label
"""


def fraud_share_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of flagged traffic by hour, by day and overall."""
    return reports.flagged_share(
        build_window_profile(read_stored_actions(spark, data_dir))
    )


SHARED_GATEWAY_IPS_SQL = f"""
WITH {PROFILE_CTE}, offenders AS (
    SELECT ip, count(*) AS alerts, sum(actions)::BIGINT AS flagged_actions,
        sum(clicks) / nullif(sum(clicks + views), 0) AS click_share,
        (SELECT sum(clicks) / nullif(sum(clicks + views), 0) FROM profile WHERE NOT flagged) AS usual_share
    FROM profile WHERE flagged GROUP BY ip
)
FROM offenders WHERE alerts >= 5 AND abs(click_share - usual_share) <= usual_share / 2
"""


def shared_gateway_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find allowlist candidates: frequently flagged IPs whose normal click share suggests a shared gateway."""
    return reports.find_likely_gateways(
        build_window_profile(read_stored_actions(spark, data_dir))
    )


IP_HISTORY_TABLE_SQL = f"""
WITH {_FLAGGED_ACTIONS_CTE}
SELECT ip, {epoch_to_timestamp_sql("min(unix_time)")} AS first_ts, {epoch_to_timestamp_sql("max(unix_time)")} AS last_ts, count(*) AS actions,
    count(*) FILTER (type = 'click') AS clicks, count(DISTINCT category_id) AS categories,
    count(DISTINCT w) AS active_windows, count(DISTINCT w) FILTER (flagged) AS flagged_windows,
    max(in_window) AS peak_actions
FROM judged GROUP BY ip
"""


def ip_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each IP's lifetime profile by loading earlier arrival days, then incrementally merging the last day."""
    actions = read_stored_actions(spark, data_dir)
    history = IpHistory(spark, new_output_path(spark))
    last_day_start = actions.select(
        floor_to(F.unix_seconds(F.max("arrived_at")), DAY)
    ).first()[0]
    if last_day_start is not None:
        is_last_day = F.col("arrived_at") >= F.timestamp_seconds(F.lit(last_day_start))
        history.load(actions.filter(~is_last_day), f"before-{last_day_start}")
        history.load(actions.filter(is_last_day), f"from-{last_day_start}")
    return history.read()


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct IP counts per category from stored sketches."""
    return sketches.estimate_reach(
        store_reach_summaries(
            read_stored_actions(spark, data_dir), new_output_path(spark)
        )
    )


def approx_heavy_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter IPs with more than 0.2% of a day's traffic, without keeping a count for every IP."""
    return sketches.find_heavy_hitter_ips(read_stored_actions(spark, data_dir))
