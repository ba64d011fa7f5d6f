"""Queries for evaluating the detectors and tuning their thresholds and watermark delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicksieve.operators import evaluation, lateness, sketches
from clicksieve.operators.profile import count_by_window, build_window_profile
from clicksieve.queries.common import (
    ACTIONS_CTE,
    PROFILE_CTE,
    epoch_to_timestamp_sql,
    profile,
    read_stored_actions,
)
from clicksieve.sources.tables import read_table

_BATCHED_CTE = (
    "batched AS (SELECT *, epoch_us(arrived_at) // 10000000 AS batch FROM actions)"
)

_LABELLED_PROFILE_CTE = f"{PROFILE_CTE}, judged AS (FROM profile JOIN ip_labels USING (ip) WHERE is_bot IS NOT NULL)"

WATERMARK_DELAY_LOSSES_SQL = f"""
WITH {ACTIONS_CTE}, {_BATCHED_CTE}, overdue AS (
    SELECT ip, w, max(unix_time) OVER (ORDER BY batch RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        - (w + 300) AS behind
    FROM batched
)
SELECT delay_seconds, count(ip) AS lost_actions, count(ip) / (SELECT nullif(count(*), 0) FROM actions) AS lost_share,
    count(DISTINCT (ip, w)) FILTER (ip IS NOT NULL) AS windows_hit
FROM (SELECT unnest([1, 10, 60, 300, 3600, 86400]) AS delay_seconds) LEFT JOIN overdue ON behind >= delay_seconds
GROUP BY delay_seconds
"""


def watermark_delay_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late actions dropped under the one-second watermark delay and under longer delays."""
    return lateness.compute_watermark_losses(read_stored_actions(spark, data_dir))


FAST_CLOCK_IPS_SQL = f"""
WITH {ACTIONS_CTE}, compared AS (SELECT ip, unix_time - floor(epoch(arrived_at))::BIGINT AS ahead FROM actions)
SELECT ip, count(*) AS actions, count(*) FILTER (ahead > 1) AS actions_ahead, max(ahead) AS lead_seconds
FROM compared GROUP BY ip HAVING lead_seconds > 1
"""


def fast_clock_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs whose clocks run ahead by more than the watermark delay, making other IPs' actions late."""
    return lateness.find_clock_skewed_ips(read_stored_actions(spark, data_dir))


MICRO_BATCH_BLIND_SPOTS_SQL = f"""
WITH {PROFILE_CTE}, {_BATCHED_CTE}, {profile("batched", "ip, w, batch", "piece")}
SELECT ip, {epoch_to_timestamp_sql("w")} AS window_start, CASE WHEN profile.flagged THEN 'missed' ELSE 'spurious' END AS outcome,
    profile.actions, count(*) AS pieces
FROM profile JOIN piece USING (ip, w) GROUP BY ip, w, profile.flagged, profile.actions
HAVING profile.flagged <> bool_or(piece.flagged)
"""


def micro_batch_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missed and spurious alerts caused by evaluating ten-second micro-batches instead of full windows."""
    return lateness.find_micro_batch_discrepancies(read_stored_actions(spark, data_dir))


DETECTOR_AGREEMENT_SQL = f"""
WITH {PROFILE_CTE}
SELECT flagged AS by_guarded, flagged_given_views AS by_null_ratio,
    actions > 35 OR top_count > 6 OR (clicks > 0 AND ratio < 30) AS by_three_rules,
    count(*) AS ip_windows, count(DISTINCT ip) AS ips
FROM profile GROUP BY ALL
"""


def detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the results of the three fraud definitions on the same windows."""
    return evaluation.compute_detector_agreement(
        build_window_profile(read_stored_actions(spark, data_dir))
    )


SETTINGS_BACKTEST_SQL = f"""
WITH {ACTIONS_CTE}, settings AS (
    FROM detector_settings WHERE coalesce(window_seconds, 300) > 0
), replayed AS (
    SELECT *, unix_time // coalesce(window_seconds, 300) AS span FROM actions, settings
), {profile("replayed", "setting_id, ip, span")}, raised AS (
    SELECT setting_id, ip FROM profile JOIN settings USING (setting_id)
    WHERE actions > coalesce(max_actions, 30) OR categories > coalesce(max_categories, 10)
        OR ((views > 0 OR coalesce(zero_views_as_one, true)) AND ratio > coalesce(max_ratio, 5))
)
SELECT setting_id, count(ip) AS alerts, count(DISTINCT ip) AS flagged_ips,
    count(DISTINCT ip) FILTER (is_bot) AS bots_caught, count(DISTINCT ip) FILTER (NOT is_bot) AS people_flagged
FROM settings LEFT JOIN raised USING (setting_id) LEFT JOIN ip_labels USING (ip) GROUP BY setting_id
"""


def settings_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each stored detector configuration, counting alerts, detected bots and flagged humans."""
    settings = read_table(spark, data_dir, "detector_settings")
    labels = read_table(spark, data_dir, "ip_labels")
    return evaluation.backtest(read_stored_actions(spark, data_dir), settings, labels)


TTL_BACKTEST_SQL = f"""
WITH {PROFILE_CTE}, replayed AS (
    SELECT a.ip, unix_time - raised AS alert_age, unnest([60, 600, 432000]) AS ttl_seconds
    FROM actions a ASOF LEFT JOIN (SELECT ip, w + 300 AS raised FROM profile WHERE flagged) alerts
        ON a.ip = alerts.ip AND unix_time >= raised
)
SELECT ttl_seconds, CASE WHEN is_bot THEN 'bot' WHEN NOT is_bot THEN 'person' ELSE 'unlabelled' END AS sender,
    count(*) AS actions, count(*) FILTER (alert_age < ttl_seconds) AS blocked_actions,
    count(DISTINCT ip) FILTER (alert_age < ttl_seconds) AS blocked_ips, blocked_actions / count(*) AS blocked_share
FROM replayed LEFT JOIN ip_labels USING (ip) GROUP BY ttl_seconds, sender
"""


def ttl_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much bot and human traffic the main detector would block under each TTL."""
    return evaluation.backtest_ttls(
        read_stored_actions(spark, data_dir), read_table(spark, data_dir, "ip_labels")
    )


RULE_PRECISION_RECALL_SQL = f"""
WITH {_LABELLED_PROFILE_CTE}, rules AS (
    SELECT unnest(['volume_30', 'volume_35', 'spread', 'repeat', 'high_ratio', 'low_ratio']) AS rule_name
), verdicts AS (
    SELECT rule_name, is_bot, bool_or(CASE rule_name
        WHEN 'volume_30' THEN actions > 30 WHEN 'volume_35' THEN actions > 35
        WHEN 'spread' THEN categories > 10 WHEN 'repeat' THEN top_count > 6
        WHEN 'high_ratio' THEN ratio > 5 ELSE clicks > 0 AND ratio < 30 END) AS caught
    FROM judged, rules GROUP BY rule_name, ip, is_bot
)
SELECT rule_name, count(*) FILTER (caught AND is_bot) AS tp, count(*) FILTER (caught AND NOT is_bot) AS fp,
    count(*) FILTER (NOT caught AND is_bot) AS fn, count(*) FILTER (NOT caught AND NOT is_bot) AS tn,
    tp / nullif(tp + fp, 0) AS precision_rate, tp / nullif(tp + fn, 0) AS recall_rate
FROM rules LEFT JOIN verdicts USING (rule_name) GROUP BY rule_name
"""


def rule_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision and recall of each individual rule on the labelled IPs."""
    labels = read_table(spark, data_dir, "ip_labels")
    return evaluation.evaluate_conditions(
        build_window_profile(read_stored_actions(spark, data_dir)), labels
    )


VOLUME_THRESHOLD_CURVE_SQL = f"""
WITH {_LABELLED_PROFILE_CTE}, peaks AS (SELECT max(actions) AS peak, is_bot FROM judged GROUP BY ip, is_bot)
SELECT threshold, count(*) FILTER (is_bot AND peak > threshold) AS bots_over,
    count(*) FILTER (NOT is_bot AND peak > threshold) AS people_over,
    bots_over / nullif(count(*) FILTER (is_bot), 0) AS bot_rate,
    people_over / nullif(count(*) FILTER (NOT is_bot), 0) AS people_rate
FROM (SELECT DISTINCT peak AS threshold FROM peaks), peaks GROUP BY threshold
"""


def volume_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of bots and of humans flagged at each candidate volume threshold."""
    labels = read_table(spark, data_dir, "ip_labels")
    return evaluation.compute_volume_threshold_curve(
        count_by_window(read_stored_actions(spark, data_dir)), labels
    )


LEARN_RULE_THRESHOLDS_SQL = f"""
WITH {_LABELLED_PROFILE_CTE}, grid AS (
    FROM unnest(['train', 'test']) s(split), unnest([20, 30, 35, 45, 60]) a(max_actions),
        unnest([8, 10, 12, 16]) c(max_categories), unnest([2, 3, 5, 8]) r(max_ratio)
), verdicts AS (
    SELECT grid.*, ip, is_bot,
        bool_or(actions > max_actions OR categories > max_categories OR ratio > max_ratio) AS caught
    FROM grid LEFT JOIN judged ON split = CASE WHEN md5(ip) < '4' THEN 'test' ELSE 'train' END GROUP BY ALL
), scores AS (
    SELECT *, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1 FROM (
        SELECT split, max_actions, max_categories, max_ratio, count(*) FILTER (caught AND is_bot) AS tp,
            count(*) FILTER (caught AND NOT is_bot) AS fp, count(*) FILTER (NOT caught AND is_bot) AS fn
        FROM verdicts GROUP BY ALL
    )
)
FROM scores SEMI JOIN (
    FROM scores WHERE split = 'train' ORDER BY f1 DESC, max_actions DESC, max_categories DESC, max_ratio DESC LIMIT 1
) USING (max_actions, max_categories, max_ratio)
"""


def learn_rule_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search the combined rule's three thresholds on training IPs and evaluate the best on held-out IPs."""
    labels = read_table(spark, data_dir, "ip_labels")
    return evaluation.find_best_thresholds(
        build_window_profile(read_stored_actions(spark, data_dir)), labels
    )


def approx_threshold_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the upper quantiles of the four metrics used by the rules."""
    return sketches.estimate_metric_quantiles(
        build_window_profile(read_stored_actions(spark, data_dir))
    )
