"""End-to-end detector jobs that read raw messages and write alert tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.jobs.alert_tables import backfill
from clicksieve.operators.parsing import filter_valid_actions
from clicksieve.plans.sizing import limit_task_size
from clicksieve.queries.common import (
    ACTIONS_CTE,
    IS_WINDOW_CLOSED,
    MESSAGE_ACTIONS_CTE,
    REASONS_CTE,
    epoch_to_timestamp_sql,
    new_checkpoint_and_output_paths,
    new_output_path,
    profile,
)
from clicksieve.sinks.alerts import AlertLog, AlertStore
from clicksieve.sources.tables import (
    BYTES_PER_TRIGGER,
    read_table,
    stream_table,
    table_path,
)
from clicksieve.streaming.chains import (
    DETECTORS,
    open_shared_alert_table,
    start_shared_detector,
)
from clicksieve.streaming.closed_windows import start_fraud_job
from clicksieve.streaming.micro_batch import start_one_pass_job, start_three_rule_job
from clicksieve.streaming.runner import Job

# Omits the alerts' expiry timestamp because it depends on when the job runs.
CLOSED_WINDOW_ALERTS_SQL = f"""
WITH {MESSAGE_ACTIONS_CTE}, {profile()}
SELECT ip, {epoch_to_timestamp_sql("w")} AS datets, 600 AS ttl_seconds FROM profile WHERE flagged AND {IS_WINDOW_CLOSED}
"""


def stream_fraud_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main streaming job on the topic and return the stored alerts for closed windows, with their TTL."""
    checkpoint_path, table_dir = new_checkpoint_and_output_paths(spark)
    start_fraud_job(
        stream_table(spark, data_dir, "topic_messages"), checkpoint_path, table_dir
    ).wait()
    return (
        AlertStore(spark, table_dir)
        .read()
        .select("ip", "datets", "ttl_seconds", "expires_at")
    )


THREE_RULE_JOB_SQL = f"""
WITH {MESSAGE_ACTIONS_CTE}, {profile(keys="batch, ip, w")}, {REASONS_CTE}
SELECT {epoch_to_timestamp_sql("batch")} AS batch_start, ip, reason, {epoch_to_timestamp_sql("w + 300")} AS date FROM reasons
"""


def three_rule_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the three rules to each ten-second message batch independently and return the alerts."""
    checkpoint_path, table_dir = new_checkpoint_and_output_paths(spark)
    messages = stream_table(spark, data_dir, "topic_messages", BYTES_PER_TRIGGER)
    alert_log = AlertLog(spark, table_dir)
    start_three_rule_job(
        messages, checkpoint_path, alert_log, remembered_fetches=0
    ).wait()
    return alert_log.read().select(
        "batch_start", "ip", "reason", F.col("datets").alias("date")
    )


ONE_PASS_JOB_SQL = f"""
WITH {MESSAGE_ACTIONS_CTE}, {profile("(SELECT *, unix_time // 100 * 100 AS short FROM actions)", "batch, ip, short")}
SELECT {epoch_to_timestamp_sql("batch")} AS batch_start, ip, {epoch_to_timestamp_sql("short")} AS datets FROM profile WHERE flagged_given_views
"""


def one_pass_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the combined rule to each ten-second message batch independently and return the alerts."""
    checkpoint_path, table_dir = new_checkpoint_and_output_paths(spark)
    messages = stream_table(spark, data_dir, "topic_messages", BYTES_PER_TRIGGER)
    alert_log = AlertLog(spark, table_dir)
    start_one_pass_job(
        messages, checkpoint_path, alert_log, remembered_fetches=0
    ).wait()
    return alert_log.read().select("batch_start", "ip", "datets")


BACKFILL_ALERTS_JOB_SQL = f"""
WITH {MESSAGE_ACTIONS_CTE}, {profile()}
SELECT ip, {epoch_to_timestamp_sql("w")} AS date FROM profile WHERE flagged
"""


def backfill_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the alert table by running the main detector over the stored messages in one batch."""
    return backfill(
        spark, table_path(data_dir, "topic_messages"), new_output_path(spark)
    ).read()


SHARED_ALERT_TABLE_JOB_SQL = f"""
WITH {ACTIONS_CTE}, slotted AS (
    SELECT *, epoch_us(arrived_at) // 10000000 AS batch, unix_time // 100 * 100 AS short FROM actions
), {profile(name="whole")}, {profile("slotted", "batch, ip, short", "brief")}, {profile("slotted", "batch, ip, w")},
{REASONS_CTE}, alerts AS (
    SELECT ip, w AS second, 'main' AS job FROM whole WHERE flagged AND {IS_WINDOW_CLOSED}
    UNION ALL SELECT ip, short, 'one_pass' FROM brief WHERE flagged_given_views
    UNION ALL SELECT ip, w + 300, 'three_rule' FROM reasons
)
SELECT ip, {epoch_to_timestamp_sql("second")} AS datets, count(*) FILTER (job = 'main') AS main_alerts,
    count(*) FILTER (job = 'one_pass') AS one_pass_alerts, count(*) FILTER (job = 'three_rule') AS three_rule_alerts
FROM alerts GROUP BY ALL
"""


def shared_alert_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three detectors as concurrent writers to one table and count each one's alerts per IP and timestamp."""
    checkpoint_root, table_dir = new_checkpoint_and_output_paths(spark)
    actions = filter_valid_actions(stream_table(spark, data_dir, "ad_actions"))
    jobs = Job([])
    with limit_task_size(spark, read_table(spark, data_dir, "ad_actions").count()):
        for name in DETECTORS:
            with jobs.stopped_on_error():
                jobs += start_shared_detector(
                    name, actions, f"{checkpoint_root}/{name}", table_dir
                )
        jobs.wait()
    alert_counts = [
        F.count_if(F.col("job") == name).alias(f"{name}_alerts") for name in DETECTORS
    ]
    return (
        open_shared_alert_table(spark, table_dir)
        .read()
        .groupBy("ip", "datets")
        .agg(*alert_counts)
    )
