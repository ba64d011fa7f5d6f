"""Queries that read and maintain the alert store and enforce its blocklist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.functions.wire import ACTION_FIELDS
from clicksieve.jobs import alert_tables
from clicksieve.operators import alerts, blocking, lateness
from clicksieve.plans.workspace import materialize
from clicksieve.queries.common import (
    ACTIONS_CTE,
    PROFILE_CTE,
    to_utc_sql,
    epoch_to_timestamp_sql,
    new_checkpoint_and_output_paths,
    new_output_path,
    profile,
    read_stored_actions,
    stream_stored_actions,
)
from clicksieve.sinks.alerts import AlertStore
from clicksieve.sinks.snapshots import KeyedTable, SnapshotTable
from clicksieve.sinks.table import AppendTable, Layout
from clicksieve.sinks.text import export_alerts
from clicksieve.sources.tables import BYTES_PER_TRIGGER, read_table, stream_table
from clicksieve.streaming.enforcement import start_alert_upserts, start_blocklist_filter

_WRITES_CTE = f"""writes AS (
    SELECT ip, {to_utc_sql("datets")} AS datets, reason, {to_utc_sql("written_at")} AS written_at,
        CASE WHEN ttl_seconds > 0 THEN {to_utc_sql("written_at")} + to_seconds(ttl_seconds) END AS expires_at
    FROM alert_writes
)"""

_RANKED_WRITES_CTE = f"""{_WRITES_CTE}, ranked AS (
    SELECT *, expires_at IS NULL OR expires_at > max(written_at) OVER () AS alive,
        1 = row_number() OVER (
            PARTITION BY ip, datets ORDER BY written_at DESC, expires_at DESC NULLS FIRST, reason DESC NULLS LAST
        ) AS won
    FROM writes
)"""

_SPANS_CTE = f"""{_WRITES_CTE}, spans AS (
    SELECT ip, written_at AS since, least(
        coalesce(expires_at, 'infinity'),
        (SELECT min(written_at) FROM writes WHERE ip = w.ip AND datets = w.datets AND written_at > w.written_at)
    ) AS until
    FROM writes w
)"""

_MARKED_ACTIONS_CTE = f"""{ACTIONS_CTE}, {_SPANS_CTE}, timed AS MATERIALIZED (
    SELECT *, {epoch_to_timestamp_sql("unix_time")} AS ts FROM actions
), marked AS (
    SELECT *, EXISTS (FROM spans WHERE ip = a.ip AND since <= a.ts AND a.ts < until) AS blocked FROM timed a
)"""


def _read_alert_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alert_writes")


ACTIVE_ALERTS_SQL = f"""
WITH {_RANKED_WRITES_CTE}
SELECT ip, datets, reason, written_at, expires_at FROM ranked WHERE won AND alive
"""


def active_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active alerts in the keyed store as of its latest write."""
    return alerts.live_alerts(_read_alert_writes(spark, data_dir)).drop("ttl_seconds")


COMPACT_ALERT_TABLE_SQL = f"""
WITH {_RANKED_WRITES_CTE}
SELECT datets::DATE AS alert_day, count(*) AS writes, count(*) FILTER (NOT won) AS overwritten,
    count(*) FILTER (won AND NOT alive) AS expired, count(*) FILTER (won AND alive) AS kept
FROM ranked GROUP BY alert_day
"""


def compact_alert_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of the alert writes and return daily counts of removed and retained rows."""
    writes = _read_alert_writes(spark, data_dir)
    path = new_output_path(spark)
    SnapshotTable(spark, path, writes.schema, Layout("datets")).append(writes)
    return alert_tables.compact(SnapshotTable(spark, path, retention_seconds=0))


UPSERT_NEW_ALERTS_SQL = f"""
WITH {PROFILE_CTE}, {_RANKED_WRITES_CTE}, fresh AS (
    SELECT ip, {epoch_to_timestamp_sql("w")} AS datets, (SELECT {to_utc_sql("max(arrived_at)")} FROM ad_actions) AS stamp
    FROM profile WHERE flagged
)
SELECT ip, datets, coalesce(stamp, old.written_at) AS written_at,
    coalesce(stamp + INTERVAL 600 SECONDS, old.expires_at) AS expires_at,
    CASE WHEN stamp IS NULL THEN 'untouched' WHEN won THEN 'updated' ELSE 'inserted' END AS outcome
FROM (FROM ranked WHERE won) old FULL JOIN fresh USING (ip, datets)
"""


def upsert_new_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the alerts detected in the actions as of the latest arrival time, and return the merged store."""
    store = AlertStore(spark, new_output_path(spark))
    store.add(_read_alert_writes(spark, data_dir))
    last_arrival = (
        read_table(spark, data_dir, "ad_actions").select(F.max("arrived_at")).scalar()
    )
    merged = alert_tables.merge_new_alerts(
        store, read_stored_actions(spark, data_dir), last_arrival
    )
    return merged.select("ip", "datets", "written_at", "expires_at", "outcome")


ALERT_UPSERT_STREAM_SQL = f"""
WITH {_RANKED_WRITES_CTE}
SELECT ip, datets, reason, written_at, expires_at FROM ranked WHERE won
"""


def alert_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream containing duplicate and out-of-order writes, and return the keyed alert table."""
    checkpoint, table_path = new_checkpoint_and_output_paths(spark)
    start_alert_upserts(
        stream_table(spark, data_dir, "alert_writes", BYTES_PER_TRIGGER),
        checkpoint,
        table_path,
    ).wait()
    return AlertStore(spark, table_path).read().drop("ttl_seconds")


EXPORT_ALERT_TEXT_SQL = f"""
WITH {_WRITES_CTE}
SELECT ip, strftime(datets, '%Y-%m-%dT%H:%M:%S') AS datets_text FROM writes GROUP BY ip, datets
"""


def export_alert_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all alerts to text files and read them back."""
    return export_alerts(_read_alert_writes(spark, data_dir), new_output_path(spark))


BLOCK_INTERVALS_SQL = f"""
WITH {_SPANS_CTE}, starts AS (
    SELECT DISTINCT ip, since FROM spans s
    WHERE NOT EXISTS (FROM spans WHERE ip = s.ip AND since < s.since AND s.since <= until)
), ends AS (
    SELECT DISTINCT ip, until FROM spans s
    WHERE NOT EXISTS (FROM spans WHERE ip = s.ip AND since <= s.until AND s.until < until)
)
SELECT ip, since AS blocked_from, nullif(min(until), 'infinity') AS blocked_until
FROM starts JOIN ends USING (ip) WHERE until > since GROUP BY ip, since
"""


def block_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous intervals during which each IP was blocked."""
    return blocking.block_periods(_read_alert_writes(spark, data_dir))


BLOCKED_TRAFFIC_SQL = f"""
WITH {_MARKED_ACTIONS_CTE}
SELECT ip, count(*) AS actions, count(*) FILTER (blocked) AS blocked_actions,
    count(*) FILTER (blocked AND type = 'click') AS blocked_clicks, min(ts) FILTER (blocked) AS first_blocked
FROM marked GROUP BY ip HAVING blocked_actions > 0
"""


def blocked_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how much of each IP's traffic occurred while it was blocked."""
    return blocking.summarize_blocked_traffic(
        read_stored_actions(spark, data_dir), block_intervals(spark, data_dir)
    )


BLOCKLIST_FILTER_STREAM_SQL = f"""
WITH {_MARKED_ACTIONS_CTE}
SELECT unix_time, category_id, ip, type FROM marked WHERE NOT blocked
"""


def blocklist_filter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed actions that pass the blocklist filter."""
    checkpoint, output_path = new_checkpoint_and_output_paths(spark)
    passed_path = f"{output_path}/passed"
    blocked_path = f"{output_path}/blocked"
    actions = stream_stored_actions(spark, data_dir, BYTES_PER_TRIGGER)
    start_blocklist_filter(
        actions,
        _read_alert_writes(spark, data_dir),
        checkpoint,
        passed_path,
        blocked_path,
    ).wait()
    return AppendTable(spark, passed_path).read().select(*ACTION_FIELDS)


BLOCKLIST_SIZE_BY_TTL_SQL = f"""
WITH {_WRITES_CTE}, grid AS (
    SELECT as_of, unnest([60, 600, 432000]) AS ttl_seconds FROM (
        SELECT unnest(generate_series(date_trunc('hour', min(written_at)), max(written_at), INTERVAL 1 HOUR)) AS as_of
        FROM writes
    ) WHERE as_of >= (SELECT min(written_at) FROM writes)
)
SELECT ttl_seconds, as_of, count(DISTINCT (ip, datets)) FILTER (ip IS NOT NULL) AS live_alerts,
    count(DISTINCT ip) AS blocked_ips
FROM grid LEFT JOIN writes ON written_at <= as_of AND written_at > as_of - to_seconds(ttl_seconds)
GROUP BY ttl_seconds, as_of
"""


def blocklist_size_by_ttl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly blocklist size for each of the three TTLs in use."""
    return blocking.hourly_blocklist_size(_read_alert_writes(spark, data_dir))


LATE_DATA_CORRECTIONS_SQL = f"""
WITH {PROFILE_CTE}, {profile("(FROM actions WHERE epoch(arrived_at) - 900 <= w)", name="timely")}
SELECT ip, {epoch_to_timestamp_sql("w")} AS window_start, CASE WHEN p.flagged THEN 'added' ELSE 'retracted' END AS correction,
    coalesce(t.actions, 0) AS timely_actions, p.actions - timely_actions AS late_actions
FROM profile p LEFT JOIN timely t USING (ip, w) WHERE p.flagged <> coalesce(t.flagged, false)
"""


def late_data_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply and return the inserts and deletes that reconcile a table of on-time alerts with late-arriving data."""
    verdicts = materialize(
        lateness.compare_on_time_and_final_verdicts(
            read_stored_actions(spark, data_dir)
        )
    )
    on_time = verdicts.filter("flagged_in_time").select("ip", "window_start")
    table = KeyedTable(
        spark,
        new_output_path(spark),
        on_time.schema,
        Layout("window_start"),
        on_time.columns,
    )
    table.upsert(on_time)
    corrections = lateness.get_alert_corrections(verdicts)
    alert_tables.apply_corrections(table, corrections)
    return corrections


REPEAT_OFFENDERS_SQL = f"""
WITH RECURSIVE {_WRITES_CTE}, alert_dates AS (
    SELECT DISTINCT ip, datets::DATE AS alerted FROM writes
), streaks AS (
    SELECT ip, alerted, 1::BIGINT AS length FROM alert_dates
    UNION ALL
    SELECT d.ip, d.alerted, length + 1 FROM streaks s JOIN alert_dates d ON d.ip = s.ip AND d.alerted = s.alerted + 1
), offenders AS (
    SELECT ip, count(DISTINCT datets::DATE) AS alert_days, count(DISTINCT datets) AS alerts,
        (SELECT max(length) FROM streaks WHERE ip = w.ip) AS longest_streak, max(datets) AS last_alert
    FROM writes w GROUP BY ip
)
SELECT (row_number() OVER (ORDER BY alert_days DESC, alerts DESC, ip))::INT AS place, * FROM offenders
QUALIFY place <= 100
"""


def repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 IPs by number of days with alerts, as candidates for a long-term ban."""
    return alerts.get_top_offenders(_read_alert_writes(spark, data_dir))


ALERT_EVIDENCE_SQL = f"""
WITH {ACTIONS_CTE}, {_WRITES_CTE}, nearby AS (
    SELECT k.ip, datets, unix_time, category_id, type,
        count(category_id) OVER (PARTITION BY k.ip, datets, category_id) AS alike
    FROM (SELECT DISTINCT ip, datets FROM writes) k
    LEFT JOIN actions a ON a.ip = k.ip AND unix_time >= epoch(datets) - 300 AND unix_time < epoch(datets) + 300
)
SELECT ip, datets, count(unix_time) AS actions, count(*) FILTER (type = 'click') AS clicks,
    count(*) FILTER (type = 'view') AS views, count(DISTINCT category_id) AS categories,
    first(category_id ORDER BY alike DESC, category_id) AS top_category
FROM nearby GROUP BY ip, datets
"""


def alert_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the traffic within five minutes of each stored alert, so a reviewer can confirm or dismiss it."""
    return alerts.get_alert_evidence(
        _read_alert_writes(spark, data_dir), read_stored_actions(spark, data_dir)
    )
