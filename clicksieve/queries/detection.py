"""Batch fraud detection queries over stored actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.functions.ratio import register_safe_ratio
from clicksieve.operators import detectors
from clicksieve.operators.profile import HUNDRED_SECONDS, build_window_profile
from clicksieve.operators.rules import NULL_RATIO_RULE, CombinedRule, ThreeRules
from clicksieve.queries.common import (
    ACTIONS_CTE,
    PROFILE_CTE,
    REASONS_CTE,
    epoch_to_timestamp_sql,
    profile,
    read_stored_actions,
)
from clicksieve.sources.tables import read_table

ACTIVITY_PROFILE_SQL = f"""
WITH {PROFILE_CTE}
SELECT ip, {epoch_to_timestamp_sql("w")} AS window_start, {epoch_to_timestamp_sql("w + 300")} AS window_end,
    actions, clicks, views, categories, ratio
FROM profile
"""


def activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute action counts, distinct category count and click-to-view ratio per IP and five-minute window."""
    ratio = CombinedRule().ratio().alias("ratio")
    return build_window_profile(read_stored_actions(spark, data_dir)).select(
        "ip",
        "window_start",
        "window_end",
        "actions",
        "clicks",
        "views",
        "categories",
        ratio,
    )


BURST_VOLUME_SQL = f"""
WITH {PROFILE_CTE}, {REASONS_CTE}
SELECT ip, {epoch_to_timestamp_sql("w")} AS window_start, actions, reason FROM reasons WHERE reason = '1'
"""


def burst_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-minute windows in which an IP has more than 35 actions (rule 1)."""
    return detectors.detect_bursts(read_stored_actions(spark, data_dir))


CATEGORY_REPEAT_SQL = f"""
WITH {PROFILE_CTE}, {REASONS_CTE}
SELECT ip, {epoch_to_timestamp_sql("w")} AS window_start, top_count, reason FROM reasons WHERE reason = '2'
"""


def category_repeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-minute windows in which an IP has more than 6 actions in one category (rule 2)."""
    return detectors.detect_category_bursts(read_stored_actions(spark, data_dir))


CLICK_VIEW_RATIO_SQL = f"""
WITH {PROFILE_CTE}, {REASONS_CTE}
SELECT ip, {epoch_to_timestamp_sql("w")} AS window_start, clicks, views, ratio, reason FROM reasons WHERE reason = '3'
"""


def click_view_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-minute windows in which an IP has clicks and a click-to-view ratio below 30 (rule 3)."""
    return detectors.detect_abnormal_ratios(read_stored_actions(spark, data_dir))


FRAUD_REASONS_SQL = f"""
WITH {PROFILE_CTE}, {REASONS_CTE}
SELECT ip, reason, {epoch_to_timestamp_sql("w + 300")} AS date FROM reasons
"""


def fraud_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the three rules and return one alert per IP, window and matched rule, timestamped at the window end."""
    alerts = detectors.detect(read_stored_actions(spark, data_dir), ThreeRules())
    return alerts.select("ip", "reason", F.col("window_end").alias("date"))


FRAUD_COMPOSITE_SQL = f"""
WITH {PROFILE_CTE}
SELECT ip, {epoch_to_timestamp_sql("w")} AS date, actions, categories, ratio FROM profile WHERE flagged
"""


def fraud_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main detector, flagging five-minute windows that exceed 30 actions, 10 categories or 5 clicks per view.

    Also registers the SQL function ``guarded_ratio(clicks, views)`` in the session for follow-up queries.
    """
    register_safe_ratio(spark)
    alerts = detectors.detect(read_stored_actions(spark, data_dir))
    return alerts.select(
        "ip", F.col("window_start").alias("date"), "actions", "categories", "ratio"
    )


FRAUD_COMPOSITE_NULL_SQL = f"""
WITH {ACTIONS_CTE}, {profile("(SELECT *, unix_time // 100 * 100 AS short FROM actions)", "ip, short")}
SELECT ip, {epoch_to_timestamp_sql("short")} AS datets, actions, categories, clicks / nullif(views, 0) AS ratio
FROM profile WHERE flagged_given_views
"""


def fraud_composite_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the combined rule to 100-second windows, using a null ratio when an IP has no views."""
    alerts = detectors.detect(
        read_stored_actions(spark, data_dir), NULL_RATIO_RULE, HUNDRED_SECONDS
    )
    return alerts.select(
        "ip", F.col("window_start").alias("datets"), "actions", "categories", "ratio"
    )


CATEGORY_SPREAD_SQL = f"""
WITH {ACTIONS_CTE}
SELECT ip, {epoch_to_timestamp_sql("w")} AS window_start, count(DISTINCT category_id) AS categories,
    list(DISTINCT category_id ORDER BY category_id) AS category_ids
FROM actions WHERE category_id IS NOT NULL GROUP BY ip, w HAVING categories > 10
"""


def category_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the category IDs for each IP and window with more than 10 distinct categories."""
    return detectors.detect_excess_categories(read_stored_actions(spark, data_dir))


EVENTS_FRAUD_COMPOSITE_SQL = f"""
WITH actions AS (
    SELECT user_id, ts::DATE AS event_day, event_type AS type,
        (CASE WHEN json_valid(props) THEN props END) ->> '$.k' AS category_id
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), {profile(keys="user_id, event_day")}
SELECT user_id, event_day, actions, categories, ratio FROM profile WHERE actions > 6 OR categories > 6 OR ratio > 1
"""


def events_fraud_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the combined rule per user and day, with lower thresholds for the sparse event log."""
    alerts = detectors.detect_fraud_in_events(read_table(spark, data_dir, "events"))
    return alerts.select("user_id", "event_day", "actions", "categories", "ratio")
