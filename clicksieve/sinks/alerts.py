"""Alert sinks. Every detector job accepts any of these, or a custom sink."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicksieve.files import Folder
from clicksieve.operators.alerts import (
    ALERT_KEY,
    to_alert_writes,
    is_alive,
    precedence,
    get_latest_writes,
    with_expiry,
)
from clicksieve.plans.workspace import cached
from clicksieve.sinks.snapshots import KeyedTable, SnapshotTable
from clicksieve.sinks.table import METADATA_FILE, Layout
from clicksieve.sinks.text import print_alerts

ALERT_SCHEMA = "ip string, datets timestamp, reason string, written_at timestamp, ttl_seconds int, expires_at timestamp"

# TTL in seconds used to withdraw an alert from a store that does not support deletes.
WITHDRAWN_TTL = 1

_log = logging.getLogger(__name__)


class AlertSink(ABC):
    """Receives each micro-batch's alerts, which have the ``ALERT_SCHEMA`` columns plus ``job``.

    Alerts from the micro-batch detectors also have the ``batch_start`` of their time slot. After a crash
    the last batch is replayed with the same ``write`` name.
    """

    # True if ``add`` evaluates all its alerts exactly once, so the job can skip caching and counting them first.
    # Alerts are then timestamped before they are computed, which is unsuitable for last-write-wins sinks.
    reads_once = False

    @abstractmethod
    def add(self, alerts: DataFrame, write: str | None = None) -> None:
        """Write alerts to the sink."""

    def withdraw(self, alerts: DataFrame, write: str | None = None) -> None:
        """Withdraw alerts invalidated by later data in their slot. By default, rewrite them with a minimal TTL."""
        self.add(to_alert_writes(alerts, WITHDRAWN_TTL), write)


@dataclass
class FunctionSink(AlertSink):
    """Passes each batch of alerts and its write name to a callback, with an optional callback for withdrawals."""

    save: Callable[[DataFrame, str | None], object]
    take_back: Callable[[DataFrame, str | None], object] | None = None

    def add(self, alerts: DataFrame, write: str | None = None) -> None:
        self.save(alerts, write)

    def withdraw(self, alerts: DataFrame, write: str | None = None) -> None:
        (self.take_back or super().withdraw)(alerts, write)


class AlertTable(SnapshotTable, AlertSink):
    """A table of alerts with a TTL. Multiple processes may write concurrently, even while rows are being purged."""

    def live(self, now: Column | datetime | None = None) -> DataFrame:
        """Return the rows that have not expired by ``now``, which defaults to the current time."""
        return self.read().filter(
            is_alive(F.current_timestamp() if now is None else now)
        )

    def clock(self) -> Column:
        """Return the latest ``written_at`` timestamp as a literal column."""
        latest_micros = (
            self._stored(self._versions(None))
            .agg(F.unix_micros(F.max("written_at")))
            .first()[0]
        )
        return F.timestamp_micros(F.lit(latest_micros).cast("long"))

    def shed(self, now: Column | datetime | None = None) -> None:
        """Purge rows that are overwritten, withdrawn or expired as of ``now`` by rewriting their partitions.

        Purged keys leave no tombstone, so pass an earlier time if older writes can still arrive.
        """
        is_unexpired = is_alive(F.current_timestamp() if now is None else now)
        stale_partitions_df = self._surplus(
            self._stored(self._versions(None)), is_unexpired
        )
        if partitions := [name for (name,) in stale_partitions_df.distinct().collect()]:
            self.rewrite(lambda df: self._in_force(df, is_unexpired), partitions)
        self.tidy_up()

    def _in_force(self, df: DataFrame, is_unexpired: Column) -> DataFrame:
        return df.filter(is_unexpired)

    def _surplus(self, stored_df: DataFrame, is_unexpired: Column) -> DataFrame:
        """Return the names of partitions that have rows to purge. The result may contain duplicates."""
        partition = self.layout.partition()
        return stored_df.select(partition).exceptAll(
            self._in_force(self._merged(stored_df), is_unexpired).select(partition)
        )


class AlertStore(AlertTable):
    """A table keyed by (ip, datets) and partitioned by day. The latest write wins, regardless of arrival order.

    An alert from a time slot is stored with its ``origin``, so withdrawing it does not affect other slots'
    alerts for the same key. Accepts the same options as ``SnapshotTable``.
    """

    def __init__(self, spark: SparkSession, path: str, **options):
        super().__init__(
            spark,
            path,
            f"{ALERT_SCHEMA}, origin string, withdrawn boolean",
            Layout("datets"),
            **options,
        )

    def add(self, alerts: DataFrame, write: str | None = None) -> None:
        self.append(self._as_stored(alerts, withdrawn=False), write)

    def withdraw(self, alerts: DataFrame, write: str | None = None) -> None:
        self.append(self._as_stored(alerts, withdrawn=True), write)

    def overwrite(self, alerts: DataFrame) -> None:
        """Upsert alerts unconditionally, replacing rows with the same key even if they were written later."""
        updates_df = self._as_stored(alerts, withdrawn=False)
        partitions = self.partitions_of(updates_df)
        self.rewrite(
            lambda df: df.join(updates_df, [*ALERT_KEY], "left_anti").unionByName(
                updates_df
            ),
            partitions,
        )

    def _as_stored(self, alerts: DataFrame, withdrawn: bool) -> DataFrame:
        origin = F.lit(None).cast("string")
        if {"job", "batch_start"} <= set(alerts.columns):
            origin = F.concat_ws(" ", "job", F.unix_seconds("batch_start"), "reason")
        annotated_df = with_expiry(alerts).withColumns(
            {"origin": origin, "withdrawn": F.lit(withdrawn)}
        )
        return annotated_df.select(self.schema.names)

    def _merged(self, df: DataFrame) -> DataFrame:
        latest_df = df.groupBy(*ALERT_KEY, "origin").agg(
            F.max(precedence("withdrawn")).alias("latest")
        )
        return (
            latest_df.select(*ALERT_KEY, "origin", "latest.*")
            .filter(~F.col("withdrawn"))
            .select(self.schema.names)
        )

    def _shown(self, df: DataFrame) -> DataFrame:
        return get_latest_writes(self._merged(df)).drop("writes")

    def _in_force(self, df: DataFrame, is_unexpired: Column) -> DataFrame:
        # When a key's latest write has expired, drop its older writes too so they do not become visible again.
        return df.join(
            get_latest_writes(df).filter(is_unexpired), [*ALERT_KEY], "left_semi"
        )

    def _surplus(self, stored_df: DataFrame, is_unexpired: Column) -> DataFrame:
        # Aggregates are enough to find keys with rows to purge, without computing which rows are retained.
        is_stale = (F.count("*") > 1) | F.bool_or("withdrawn")
        per_origin_df = stored_df.groupBy(*ALERT_KEY, "origin").agg(
            F.max(precedence()).alias("won"), is_stale.alias("stale")
        )
        per_key_df = per_origin_df.groupBy(*ALERT_KEY).agg(
            F.max("won").alias("won"), F.bool_or("stale").alias("stale")
        )
        return (
            per_key_df.select("datets", "stale", "won.*")
            .filter(F.col("stale") | ~is_unexpired)
            .select(self.layout.partition())
        )


class AlertLog(KeyedTable, AlertTable):
    """A table with one row per distinct alert, even when several share an IP and timestamp.

    ``details`` declares the extra columns of a new log. The default suits the micro-batch jobs; the main
    job provides window counts instead. Accepts the same options as ``SnapshotTable``.
    """

    reads_once = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        details: str = "batch_start timestamp",
        **options,
    ):
        key = [*StructType.fromDDL(details).names, *ALERT_KEY, "reason"]
        super().__init__(
            spark, path, f"{details}, {ALERT_SCHEMA}", Layout("datets"), key, **options
        )

    def add(self, alerts: DataFrame, write: str | None = None) -> None:
        missing_key_columns = {
            name: F.lit(None) for name in self.key if name not in alerts.columns
        }
        self.upsert(alerts.withColumns(missing_key_columns), write=write)

    def withdraw(self, alerts: DataFrame, write: str | None = None) -> None:
        self.upsert(alerts.limit(0), delete=alerts, write=write)


def open_alert_table(spark: SparkSession, path: str, **options) -> AlertTable:
    """Open the existing ``AlertStore`` or ``AlertLog`` at ``path``."""
    folder = Folder(spark, path)
    if not folder.exists(METADATA_FILE):
        raise FileNotFoundError(f"no table at {path}")
    table_class = (
        AlertLog
        if folder.read_json(METADATA_FILE)["kind"] == AlertLog.__name__
        else AlertStore
    )
    return table_class(spark, path, **options)


@dataclass
class ConnectorSink(AlertSink):
    """Appends alerts through any Spark data source, using at most ``max_writers`` concurrent tasks.

    ``columns`` are SQL expressions, such as ``"datets AS date"``, that map alerts to the target schema.
    If ``withdrawals`` is set, withdrawals are appended to a separate table using those option overrides.
    """

    source: str
    options: Mapping[str, str] = field(default_factory=dict)
    columns: Sequence[str] = ("*",)
    max_writers: int | None = None
    withdrawals: Mapping[str, str] | None = None

    def add(self, alerts: DataFrame, write: str | None = None) -> None:
        self._save(alerts, self.options)

    def withdraw(self, alerts: DataFrame, write: str | None = None) -> None:
        if self.withdrawals is None:
            super().withdraw(alerts, write)
        else:
            self._save(alerts, {**self.options, **self.withdrawals})

    def _save(self, alerts: DataFrame, options: Mapping[str, str]) -> None:
        output_df = alerts.selectExpr(*self.columns)
        if self.max_writers:
            output_df = output_df.repartition(self.max_writers)
        output_df.write.save(format=self.source, mode="append", **options)


class CassandraSink(ConnectorSink):
    """Writes to a Cassandra table, given as ``keyspace.table``. Cassandra handles upserts and TTL expiry.

    Requires the Spark Cassandra Connector on the classpath.
    """

    def __init__(
        self,
        table: str,
        columns: Sequence[str] = ALERT_KEY,
        max_writers: int | None = None,
    ):
        keyspace, _, table_name = table.partition(".")
        if not (keyspace and table_name):
            raise ValueError(
                f"a Cassandra table is named keyspace.table, not {table!r}"
            )
        super().__init__(
            "org.apache.spark.sql.cassandra",
            {"keyspace": keyspace, "table": table_name},
            columns,
            max_writers,
        )

    def add(self, alerts: DataFrame, write: str | None = None) -> None:
        """Write alerts that share a TTL, as a job's alerts do. The connector accepts only one TTL per write."""
        ttl = F.greatest(F.col("ttl_seconds"), F.lit(0))
        with cached(alerts):
            min_ttl, max_ttl = alerts.agg(F.min(ttl), F.max(ttl)).first()
            if min_ttl != max_ttl:
                raise ValueError(
                    "the alerts of one batch must share their time to live"
                )
            if max_ttl is not None:
                self._save(alerts, {**self.options, "ttl": str(max_ttl)})

    def withdraw(self, alerts: DataFrame, write: str | None = None) -> None:
        """Overwrite alerts with a minimal TTL. Skipped if the key lacks ``batch_start``, to protect other slots' alerts."""
        if "batch_start" in self.columns:
            super().withdraw(alerts, write)
        else:
            _log.warning(
                "%d disproved alerts stay, since the table's key has no batch_start",
                alerts.count(),
            )


@dataclass
class ConsoleSink(AlertSink):
    """Prints alerts, up to ``preview`` per batch if set, and optionally forwards all of them to another sink."""

    then: AlertSink | None = None
    preview: int | None = None

    def add(self, alerts: DataFrame, write: str | None = None) -> None:
        with cached(alerts):
            print_alerts(alerts, self.preview)
            if self.then:
                self.then.add(alerts, write)

    def withdraw(self, alerts: DataFrame, write: str | None = None) -> None:
        print_alerts(alerts, self.preview, prefix="withdrawn: ")
        if self.then:
            self.then.withdraw(alerts, write)
