"""Ingestion queries and data quality checks for the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.functions.wire import ACTION_SCHEMA
from clicksieve.jobs import ingest
from clicksieve.operators import feed_quality
from clicksieve.operators.parsing import ACTION_COLUMNS
from clicksieve.queries.common import (
    FILE_LINES_SUBQUERY,
    MESSAGE_ACTIONS_CTE,
    to_utc_sql,
    build_validation_ctes,
    epoch_to_timestamp_sql,
    new_checkpoint_and_output_paths,
    new_output_path,
    read_stored_actions,
)
from clicksieve.sinks.snapshots import SnapshotTable
from clicksieve.sinks.table import AppendTable
from clicksieve.sources.tables import (
    BYTES_PER_TRIGGER,
    MESSAGE_KEY,
    read_table,
    stream_table,
)
from clicksieve.sources.topics import FolderTopic
from clicksieve.streaming.ingest import start_ingest

PARSE_TOPIC_ACTIONS_SQL = f"""
WITH {MESSAGE_ACTIONS_CTE}
SELECT partition_id, msg_offset, unix_time, category_id, ip, type, {epoch_to_timestamp_sql("unix_time")} AS ts FROM actions
"""


def parse_topic_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw messages into a typed action table."""
    actions = ingest.store_actions(
        read_table(spark, data_dir, "topic_messages"), new_output_path(spark)
    )
    return actions.select(*MESSAGE_KEY, *ACTION_COLUMNS)


QUARANTINE_BAD_MESSAGES_SQL = f"""
WITH {MESSAGE_ACTIONS_CTE}
SELECT partition_id, msg_offset, problem, octet_length(value) AS value_bytes FROM inspected WHERE problem IS NOT NULL
"""


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages quarantined during a load, with their rejection reason and size in bytes."""
    result = ingest.load_messages(
        read_table(spark, data_dir, "topic_messages"), new_output_path(spark)
    )
    return result.rejects.select(
        *MESSAGE_KEY,
        "problem",
        F.octet_length("value").cast("long").alias("value_bytes"),
    )


_ARRAY_ELEMENTS_SUBQUERY = """(
    SELECT file_id, element::VARCHAR AS line FROM (
        SELECT file_id, unnest(json_extract(CASE WHEN json_valid(content) THEN content END, '$[*]')) AS element
        FROM spool_files
    ) WHERE json_type(element) = 'OBJECT'
)"""

LOAD_ARRAY_FILES_SQL = f"""
WITH {build_validation_ctes(_ARRAY_ELEMENTS_SUBQUERY)}
SELECT file_id, unix_time, category_id, ip, type, {epoch_to_timestamp_sql("unix_time")} AS ts FROM actions
"""


def load_array_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load actions from the archived log files that contain a complete JSON array."""
    result = ingest.load_files(
        read_table(spark, data_dir, "spool_files"), new_output_path(spark)
    )
    return result.actions.select("file_id", *ACTION_COLUMNS)


SPOOL_FILE_AUDIT_SQL = rf"""
WITH {build_validation_ctes(FILE_LINES_SUBQUERY)}
SELECT file_id,
    (SELECT count(*) FROM inspected WHERE file_id = f.file_id) AS line_count,
    (SELECT count(*) FROM actions WHERE file_id = f.file_id) AS actions,
    (SELECT {epoch_to_timestamp_sql("min(unix_time)")} FROM actions WHERE file_id = f.file_id) AS first_ts,
    (SELECT {epoch_to_timestamp_sql("max(unix_time)")} FROM actions WHERE file_id = f.file_id) AS last_ts,
    coalesce(regexp_full_match(content, '(?s)\s*\[.*\]\s*'), false) AS complete,
    (SELECT min(file_id) FROM spool_files WHERE content = f.content AND file_id < f.file_id) AS copy_of
FROM spool_files f
"""


def spool_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each spool file's valid line count and time range, and whether it is truncated or a duplicate."""
    return feed_quality.audit_files(read_table(spark, data_dir, "spool_files"))


def replay_actions_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored actions to a topic and return the published messages with their parsed fields."""
    topic = FolderTopic(new_output_path(spark))
    ingest.replay(read_stored_actions(spark, data_dir), topic)
    messages = topic.read(spark).select(F.col("value").cast("string"))
    return messages.withColumn("action", F.from_json("value", ACTION_SCHEMA)).select(
        "action.*", "value"
    )


INGEST_ONCE_STREAM_SQL = f"""
WITH {MESSAGE_ACTIONS_CTE}
SELECT DISTINCT partition_id, msg_offset, category_id, ip, type, {epoch_to_timestamp_sql("unix_time")} AS ts FROM actions
"""


def ingest_once_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into an action table, deduplicating redelivered messages."""
    checkpoint_path, table_dir = new_checkpoint_and_output_paths(spark)
    start_ingest(
        stream_table(spark, data_dir, "topic_messages", BYTES_PER_TRIGGER),
        checkpoint_path,
        table_dir,
    ).wait()
    return (
        AppendTable(spark, table_dir)
        .read()
        .select(*MESSAGE_KEY, "category_id", "ip", "type", "ts")
    )


RECOVER_REJECTS_JOB_SQL = rf"""
WITH {MESSAGE_ACTIONS_CTE}, stamped AS (
    SELECT *, try_cast(regexp_extract(object ->> 'unix_time', '^(\d+)(\.\d+)?$', 1) AS BIGINT) AS stamp
    FROM inspected WHERE problem IS NOT NULL
), repaired AS (
    SELECT partition_id, msg_offset, if(stamp >= 1000000000000, stamp // 1000, stamp) AS unix_time,
        category_id, coalesce(ip, object ->> 'IP') AS ip, type
    FROM stamped
)
SELECT DISTINCT * FROM repaired WHERE ip IS NOT NULL AND unix_time BETWEEN 1 AND 4294967295
"""


def recover_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reparse quarantined messages with lenient timestamp and IP rules, and return those moved to the action table."""
    checkpoint_path, output_path = new_checkpoint_and_output_paths(spark)
    actions_dir = f"{output_path}/actions"
    quarantine_dir = f"{output_path}/quarantine"
    messages = stream_table(spark, data_dir, "topic_messages", BYTES_PER_TRIGGER)
    start_ingest(
        messages, checkpoint_path, actions_dir, quarantine=quarantine_dir
    ).wait()
    recovered = ingest.recover_rejects(
        SnapshotTable(spark, quarantine_dir), AppendTable(spark, actions_dir)
    )
    return recovered.select(*MESSAGE_KEY, *ACTION_SCHEMA.names)


TOPIC_OFFSET_GAPS_SQL = f"""
SELECT partition_id, lag(msg_offset) OVER (PARTITION BY partition_id ORDER BY msg_offset) + 1 AS first_missing,
    msg_offset - 1 AS last_missing, msg_offset - first_missing AS missing, {to_utc_sql("arrived_at")} AS resumed_at
FROM (SELECT DISTINCT partition_id, msg_offset, arrived_at FROM topic_messages)
QUALIFY missing > 0
"""


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost messages by finding offset gaps in each partition."""
    return feed_quality.find_offset_gaps(read_table(spark, data_dir, "topic_messages"))


ACTION_QUALITY_REPORT_SQL = f"""
SELECT {to_utc_sql("arrived_at")}::DATE AS arrival_day, count(*) AS row_count,
    count(*) - count(ip) AS no_ip,
    count(*) FILTER (coalesce(unix_time, 0) NOT BETWEEN 1 AND 4294967295) AS bad_time,
    count(*) FILTER (unix_time BETWEEN 1 AND 4294967295 AND unix_time > epoch_us(arrived_at) // 1000000) AS ahead,
    count(*) - count(category_id) AS no_category,
    count(*) FILTER (type IS NULL OR type NOT IN ('click', 'view')) AS other_type,
    count(*) - count(DISTINCT [unix_time::VARCHAR, category_id, ip, type]) AS repeats
FROM ad_actions GROUP BY arrival_day
"""


def action_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing fields, invalid timestamps, unknown types and duplicates in the action feed per day."""
    return feed_quality.count_daily_defects(read_table(spark, data_dir, "ad_actions"))
