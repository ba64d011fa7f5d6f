"""Shared query inputs and the equivalent SQL fragments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicksieve.operators.parsing import filter_valid_actions
from clicksieve.plans.workspace import create_scratch_folder
from clicksieve.sources.tables import read_table, stream_table


def read_stored_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_actions(read_table(spark, data_dir, "ad_actions"))


def stream_stored_actions(
    spark: SparkSession, data_dir: str, max_bytes: int | None = None
) -> DataFrame:
    return filter_valid_actions(
        stream_table(spark, data_dir, "ad_actions", max_bytes)
    ).drop("arrived_at")


def new_output_path(spark: SparkSession) -> str:
    """Return an unused output path for a job."""
    return create_scratch_folder(spark, "job") / "output"


def new_checkpoint_and_output_paths(spark: SparkSession) -> tuple[str, str]:
    scratch_dir = create_scratch_folder(spark, "stream")
    return scratch_dir / "checkpoint", scratch_dir / "output"


ACTIONS_CTE = """actions AS (
    SELECT *, unix_time // 300 * 300 AS w FROM ad_actions
    WHERE ip IS NOT NULL AND unix_time > 0 AND unix_time < 4294967296
)"""

IS_WINDOW_CLOSED = "w + 301 <= (SELECT max(unix_time) FROM actions)"

REASONS_CTE = """reasons AS (
    SELECT *, '1' AS reason FROM profile WHERE actions > 35
    UNION ALL SELECT *, '2' FROM profile WHERE top_count > 6
    UNION ALL SELECT *, '3' FROM profile WHERE clicks > 0 AND ratio < 30
)"""


def epoch_to_timestamp_sql(seconds_expr: str) -> str:
    """Return SQL that converts epoch seconds to a UTC timestamp."""
    return f"make_timestamp(({seconds_expr})::BIGINT * 1000000)"


def to_utc_sql(column: str) -> str:
    """Return SQL that converts a stored timestamp column to UTC."""
    return f"make_timestamp(epoch_us({column}))"


def profile(source: str = "actions", keys: str = "ip, w", name: str = "profile") -> str:
    """Build a CTE with per-group metrics and a flag for each of the two combined rule variants."""
    return f"""{name} AS (
    SELECT *, clicks / greatest(views, 1) AS ratio,
        actions > 30 OR categories > 10 OR clicks > 5 * greatest(views, 1) AS flagged,
        actions > 30 OR categories > 10 OR (views > 0 AND clicks > 5 * views) AS flagged_given_views
    FROM (
        SELECT {keys}, count(*) AS actions, count(*) FILTER (type = 'click') AS clicks,
            count(*) FILTER (type = 'view') AS views, count(DISTINCT category_id) AS categories,
            max(alike) AS top_count
        FROM (SELECT *, count(category_id) OVER (PARTITION BY {keys}, category_id) AS alike FROM {source})
        GROUP BY {keys}
    )
)"""


def build_validation_ctes(source: str, window_seconds: int = 300) -> str:
    """Build the ``inspected`` and ``actions`` CTEs by parsing and validating the source's ``line`` text column."""
    return rf"""bodies AS (
    SELECT *, regexp_replace(regexp_replace(line, '^\s*\[?\s*', ''), '[\],\s]+$', '') AS body FROM {source}
), objects AS (
    SELECT *, CASE WHEN body LIKE '{{%' AND json_valid(body) THEN body END AS object FROM bodies
), fields AS (
    SELECT *, try_cast(regexp_extract((object -> 'unix_time')::VARCHAR, '^\d+$') AS BIGINT) AS unix_time,
        object ->> 'category_id' AS category_id, object ->> 'ip' AS ip, object ->> 'type' AS type
    FROM objects
), inspected AS (
    SELECT *, CASE
        WHEN body IS NULL OR body = '' THEN 'empty'
        WHEN object IS NULL THEN 'malformed'
        WHEN coalesce(unix_time, 0) NOT BETWEEN 1 AND 4294967295 THEN 'bad_time'
        WHEN ip IS NULL THEN 'no_ip' END AS problem
    FROM fields
), actions AS (
    SELECT *, unix_time // {window_seconds} * {window_seconds} AS w FROM inspected WHERE problem IS NULL
)"""


PROFILE_CTE = f"{ACTIONS_CTE}, {profile()}"

MESSAGE_ACTIONS_CTE = build_validation_ctes("""(
    SELECT *, epoch_us(arrived_at) // 10000000 * 10 AS batch,
        CASE WHEN value IS NOT NULL THEN coalesce(try(decode(value)), 'not UTF-8') END AS line
    FROM topic_messages
)""")

FILE_LINES_SUBQUERY = r"""(
    SELECT * FROM (
        SELECT file_id, epoch_us(moved_at) // 10000000 * 10 AS batch,
            unnest(regexp_split_to_array(content, '[\r\n]')) AS line
        FROM spool_files
    ) WHERE line <> ''
)"""
