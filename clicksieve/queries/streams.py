"""Streaming queries over typed actions. Each runs until all stored actions have been processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clicksieve.plans.sizing import limit_task_size
from clicksieve.queries.common import (
    ACTIONS_CTE,
    IS_WINDOW_CLOSED,
    PROFILE_CTE,
    REASONS_CTE,
    epoch_to_timestamp_sql,
    new_checkpoint_and_output_paths,
    profile,
    stream_stored_actions,
)
from clicksieve.sinks.snapshots import KeyedTable, SnapshotTable
from clicksieve.sinks.table import AppendTable
from clicksieve.sources.tables import BYTES_PER_TRIGGER, read_table
from clicksieve.streaming import closed_windows, live_tables
from clicksieve.streaming.runner import Job


def _run_to_completion(
    spark: SparkSession,
    data_dir: str,
    start_job: Callable[..., Job],
    max_bytes: int | None = None,
) -> str:
    """Run a streaming job over all stored actions and return its output path."""
    checkpoint_path, output_path = new_checkpoint_and_output_paths(spark)
    start_job(
        stream_stored_actions(spark, data_dir, max_bytes), checkpoint_path, output_path
    ).wait()
    return output_path


SLIDING_FRAUD_STREAM_SQL = f"""
WITH {ACTIONS_CTE}, overlapping AS (
    SELECT ip, category_id, type, unix_time // 100 * 100 - unnest([0, 100, 200]) AS w FROM actions
), {profile("overlapping")}
SELECT ip, {epoch_to_timestamp_sql("w")} AS window_start, {epoch_to_timestamp_sql("w + 300")} AS window_end, actions
FROM profile WHERE flagged AND {IS_WINDOW_CLOSED}
"""


def sliding_fraud_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the combined rule to five-minute sliding windows with a 100-second slide interval."""
    return spark.read.parquet(
        _run_to_completion(spark, data_dir, closed_windows.start_sliding_detector)
    )


THREE_RULE_STREAM_SQL = f"""
WITH {PROFILE_CTE}, {REASONS_CTE}
SELECT ip, reason, {epoch_to_timestamp_sql("w + 300")} AS date FROM reasons WHERE {IS_WINDOW_CLOSED}
"""


def three_rule_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the three rules to closed windows, aggregating actions across micro-batches."""
    return spark.read.parquet(
        _run_to_completion(spark, data_dir, closed_windows.start_three_rule_detector)
    )


ALERT_COOLDOWN_STREAM_SQL = f"""
WITH RECURSIVE {PROFILE_CTE}, candidates AS MATERIALIZED (
    SELECT ip, w FROM profile WHERE flagged AND {IS_WINDOW_CLOSED}
), raised AS (
    SELECT ip, min(w) AS w, 1::BIGINT AS alert_number FROM candidates GROUP BY ip
    UNION ALL
    SELECT r.ip, min(c.w), alert_number + 1 FROM raised r JOIN candidates c ON c.ip = r.ip AND c.w >= r.w + 600
    GROUP BY r.ip, alert_number
)
SELECT ip, {epoch_to_timestamp_sql("w")} AS window_start, alert_number FROM raised
"""


def alert_cooldown_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sequentially numbered alerts per IP, with a ten-minute cooldown after each alert."""
    return AppendTable(
        spark,
        _run_to_completion(spark, data_dir, closed_windows.start_cooldown_detector),
    ).read()


SESSION_FRAUD_STREAM_SQL = f"""
WITH {ACTIONS_CTE}, visits AS (
    SELECT *, count(*) FILTER (pause > 300) OVER (PARTITION BY ip ORDER BY unix_time) AS visit
    FROM (SELECT *, unix_time - lag(unix_time) OVER (PARTITION BY ip ORDER BY unix_time) AS pause FROM actions)
), bounded AS (
    SELECT *, min(unix_time) OVER whole AS opened, max(unix_time) OVER whole AS ended
    FROM visits WINDOW whole AS (PARTITION BY ip, visit)
), {profile("bounded", "ip, opened, ended")}
SELECT ip, {epoch_to_timestamp_sql("opened")} AS first_ts, {epoch_to_timestamp_sql("ended")} AS last_ts, actions
FROM profile WHERE flagged AND ended + 301 <= (SELECT max(unix_time) FROM actions)
"""


def session_fraud_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed session windows flagged by the combined rule."""
    with limit_task_size(spark, read_table(spark, data_dir, "ad_actions").count()):
        return spark.read.parquet(
            _run_to_completion(spark, data_dir, closed_windows.start_session_detector)
        )


def approx_category_spread_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed windows whose approximate distinct category count exceeds 10."""
    return spark.read.parquet(
        _run_to_completion(spark, data_dir, closed_windows.start_spread_detector)
    )


PROFILE_UPDATE_STREAM_SQL = f"""
WITH {PROFILE_CTE}
SELECT ip, {epoch_to_timestamp_sql("w")} AS window_start, actions, clicks, views, categories, flagged FROM profile
"""


def profile_update_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live table of activity metrics and fraud flags per IP and window, including open windows."""
    return KeyedTable(
        spark,
        _run_to_completion(
            spark, data_dir, live_tables.start_live_profile, BYTES_PER_TRIGGER
        ),
    ).read()


EARLY_WARNING_STREAM_SQL = f"""
WITH {PROFILE_CTE}, up_to_each_second AS (
    SELECT * FROM (SELECT DISTINCT ip, w, unix_time AS moment FROM actions) JOIN actions USING (ip, w)
    WHERE unix_time <= moment
), {profile("up_to_each_second", "ip, w, moment", "so_far")}
SELECT ip, {epoch_to_timestamp_sql("w")} AS window_start, {epoch_to_timestamp_sql("min(moment)")} AS warned_at,
    arg_min(so_far.actions, moment) AS actions_so_far, profile.flagged AS confirmed
FROM so_far JOIN profile USING (ip, w) WHERE so_far.flagged GROUP BY ip, w, profile.flagged
"""


def early_warning_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each IP first exceeded a threshold in a window, and whether the full window was also flagged."""
    return KeyedTable(
        spark,
        _run_to_completion(
            spark, data_dir, live_tables.start_early_warnings, BYTES_PER_TRIGGER
        ),
    ).read()


UNVIEWED_CLICKS_STREAM_SQL = f"""
WITH {ACTIONS_CTE}
SELECT ip, category_id, {epoch_to_timestamp_sql("unix_time")} AS ts FROM actions c
WHERE type = 'click' AND NOT EXISTS (
    FROM actions WHERE type = 'view' AND ip = c.ip AND category_id = c.category_id
        AND unix_time BETWEEN c.unix_time - 300 AND c.unix_time
)
"""


def unviewed_clicks_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clicks with no view for the same IP and category in the preceding five minutes."""
    table_dir = _run_to_completion(
        spark, data_dir, live_tables.start_unviewed_clicks, BYTES_PER_TRIGGER
    )
    return live_tables.UnviewedClicks(spark, table_dir).read().drop("bucket")


TOP_CLICKERS_STREAM_SQL = f"""
WITH {ACTIONS_CTE}, {profile("(SELECT *, unix_time // 3600 * 3600 AS h FROM actions)", "ip, h")}
SELECT {epoch_to_timestamp_sql("h")} AS hour_start, (row_number() OVER (PARTITION BY h ORDER BY clicks DESC, ip))::INT AS place,
    ip, clicks, views
FROM profile WHERE clicks > 0 QUALIFY place <= 10
"""


def top_clickers_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten IPs by click count for each hour."""
    return SnapshotTable(
        spark,
        _run_to_completion(
            spark, data_dir, live_tables.start_leaderboard, BYTES_PER_TRIGGER
        ),
    ).read()
