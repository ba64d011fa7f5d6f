"""Incrementally maintain one lifetime profile per IP address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.files import Folder
from clicksieve.functions.time import time_bucket_start
from clicksieve.operators.profile import (
    COUNT_COLUMNS,
    WINDOW_KEY,
    action_count_aggs,
    build_count_changelog,
    profile_aggs,
    sum_aggs,
)
from clicksieve.operators.rules import CombinedRule
from clicksieve.sinks.snapshots import SnapshotTable
from clicksieve.sinks.table import Layout, resolve_write_name

_COUNTS_SCHEMA = (
    "ip string, window_start timestamp, category_id string, actions bigint, clicks bigint, views bigint, "
    "first_ts timestamp, last_ts timestamp"
)
_VISITS_SCHEMA = "ip string, category_id string"
_PROFILES_SCHEMA = (
    "ip string, first_ts timestamp, last_ts timestamp, actions bigint, clicks bigint, categories bigint, "
    "active_windows bigint, flagged_windows bigint, peak_actions bigint"
)


def _aggregate_profile_changes(changes: DataFrame) -> DataFrame:
    totals = sum_aggs(
        "actions", "clicks", "categories", "active_windows", "flagged_windows"
    )
    return changes.groupBy("ip").agg(
        *_time_range_aggregates(), *totals, F.max("peak_actions").alias("peak_actions")
    )


class ProfileChanges(SnapshotTable):
    """A table of per-IP profile deltas from each load, aggregated on read and during compaction."""

    def _merged(self, df: DataFrame) -> DataFrame:
        return _aggregate_profile_changes(df)


class IpHistory:
    """IP profiles stored under a folder, with two state tables that support incremental merges.

    A late action can change whether a previously loaded window is flagged. Per-window counts are
    therefore stored, and each load retracts the old contribution of the affected windows and adds the
    new one. A table of previously seen (IP, category) pairs keeps the distinct category count exact.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: CombinedRule = CombinedRule(),
        window_seconds: int = 300,
    ):
        self._rule = rule
        self._window_seconds = window_seconds
        self._loads = Folder(spark, f"{folder}/loads")
        by_ip = Layout(bucket_by="ip")
        by_day_and_ip = by_ip._replace(time_column="window_start")
        self._tallies = SnapshotTable(
            spark,
            f"{folder}/tallies",
            _COUNTS_SCHEMA,
            by_day_and_ip,
            retention_seconds=0,
        )
        self._visited = SnapshotTable(
            spark, f"{folder}/visited", _VISITS_SCHEMA, by_ip, retention_seconds=0
        )
        self._profiles = ProfileChanges(
            spark, f"{folder}/profiles", _PROFILES_SCHEMA, by_ip
        )

    def read(self) -> DataFrame:
        """Return one row per IP address, aggregated over all completed loads."""
        return self._profiles.read()

    def load(self, actions: DataFrame, name: str) -> None:
        """Merge new actions. The load is skipped if ``name`` has already completed, or resumed if interrupted."""
        finished = self._loads.names("finished")
        if resolve_write_name(name) in finished:
            return
        if interrupted := set(self._loads.names("started")) - {*finished, name}:
            raise RuntimeError(
                f"repeat the interrupted load {interrupted.pop()!r} first"
            )
        self._loads.make(f"started/{name}")

        new_counts, previous_counts = self._tallies.extend_groups(
            self._tally(actions), WINDOW_KEY, name
        )
        pairs = (
            new_counts.filter(F.col("category_id").isNotNull())
            .select("ip", "category_id")
            .distinct()
        )
        new_pairs = pairs.join(
            self._visited.read_near(new_counts, without=name),
            pairs.columns,
            "left_anti",
        )
        first_visits = self._visited.append(new_pairs, name).select(
            "ip", F.lit(1).alias("categories")
        )
        changes = self._changes(new_counts, previous_counts).unionByName(
            first_visits, allowMissingColumns=True
        )
        self._profiles.append(_aggregate_profile_changes(changes), name)
        self._loads.make(f"finished/{name}")

    def _tally(self, actions: DataFrame) -> DataFrame:
        window_start = time_bucket_start("ts", self._window_seconds).alias(
            "window_start"
        )
        return actions.groupBy("ip", window_start, "category_id").agg(
            *action_count_aggs(), *_time_range_aggregates("ts", "ts")
        )

    def _changes(
        self, new_counts: DataFrame, previous_counts: DataFrame | None
    ) -> DataFrame:
        """Compute profile deltas for the affected windows: their current contribution minus their previous one."""
        if previous_counts is None:
            signed_counts = new_counts.withColumn("sign", F.lit(1))
        else:
            grouped = build_count_changelog(previous_counts, new_counts).groupBy(
                "sign", *WINDOW_KEY, "category_id"
            )
            signed_counts = grouped.agg(
                *sum_aggs(*COUNT_COLUMNS), *_time_range_aggregates()
            )
        sign = F.col("sign")
        return (
            signed_counts.groupBy("sign", *WINDOW_KEY)
            .agg(*profile_aggs(), *_time_range_aggregates())
            .select(
                "ip",
                "first_ts",
                "last_ts",
                (sign * F.col("actions")).alias("actions"),
                (sign * F.col("clicks")).alias("clicks"),
                F.lit(0).alias("categories"),
                sign.alias("active_windows"),
                (sign * self._rule.is_broken().cast("int")).alias("flagged_windows"),
                F.col("actions").alias("peak_actions"),
            )
        )


def _time_range_aggregates(
    first_ts_column: str = "first_ts", last_ts_column: str = "last_ts"
) -> list[Column]:
    return [
        F.min(first_ts_column).alias("first_ts"),
        F.max(last_ts_column).alias("last_ts"),
    ]
