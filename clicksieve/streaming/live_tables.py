"""Tables that are updated incrementally after every micro-batch and corrected when late actions arrive.

These jobs never wait for a window to close or drop late actions, so the final table does not depend
on micro-batch boundaries. Without a watermark, Spark's state store would have to hold the full
history. Counts are instead stored in a table that is partitioned by day and sorted by a hash of
the IP. Each batch reads only the affected groups and writes only its changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.functions.time import HOUR
from clicksieve.operators.attribution import (
    get_attributed_clicks,
    aggregate_by_bucket,
    get_bucketed_clicks,
    explode_bucket_offsets,
    get_unattributed_clicks,
)
from clicksieve.operators.early_warning import (
    find_first_breaches,
    count_actions_per_second,
)
from clicksieve.operators.profile import (
    COUNT_COLUMNS,
    FIVE_MINUTES,
    WINDOW_KEY,
    Windowing,
    count_by_category,
    merge_category_counts,
    build_profile_from_counts,
    sum_aggs,
    count_by_window,
)
from clicksieve.operators.rules import CombinedRule
from clicksieve.sinks.snapshots import KeyedTable, SnapshotTable
from clicksieve.sinks.table import Layout
from clicksieve.streaming.runner import Job, foreach_batch


def _open_counts_table(
    counts_df: DataFrame, checkpoint: str, time_column: str
) -> SnapshotTable:
    """Open the job's internal counts table. It has no other readers, so replaced files need no retention period."""
    layout = Layout(time_column, bucket_by="ip")
    return SnapshotTable(
        counts_df.sparkSession,
        f"{checkpoint}/tallies",
        counts_df.schema,
        layout,
        retention_seconds=0,
    )


def start_live_profile(
    actions: DataFrame,
    checkpoint: str,
    table: str,
    *,
    rule: CombinedRule = CombinedRule(),
    windowing: Windowing = FIVE_MINUTES,
    every_seconds: int | None = None,
) -> Job:
    """Maintain a ``KeyedTable`` of profiles and rule results per IP and window, upserting each batch's changes."""

    def compute_counts(df: DataFrame) -> DataFrame:
        return count_by_category(df, windowing).withColumn(
            "window_start", F.col("window.start")
        )

    def build_profiles(counts_df: DataFrame) -> DataFrame:
        return build_profile_from_counts(counts_df).select(
            *WINDOW_KEY, *COUNT_COLUMNS, "categories", rule.is_broken().alias("flagged")
        )

    counts_table = _open_counts_table(
        compute_counts(actions), checkpoint, "window_start"
    )
    profiles_table = KeyedTable(
        actions.sparkSession,
        table,
        build_profiles(compute_counts(actions)).schema,
        counts_table.layout,
        WINDOW_KEY,
    )

    def upsert_profiles(batch_df: DataFrame, write_id: str) -> None:
        new_df, existing_df = counts_table.extend_groups(
            compute_counts(batch_df), WINDOW_KEY, write_id
        )
        profiles_table.upsert(
            build_profiles(
                new_df
                if existing_df is None
                else merge_category_counts(new_df.unionByName(existing_df))
            ),
            write=write_id,
        )

    return foreach_batch(
        actions, upsert_profiles, f"{checkpoint}/stream", "live-profile", every_seconds
    )


def start_leaderboard(
    actions: DataFrame,
    checkpoint: str,
    table: str,
    places: int = 10,
    *,
    every_seconds: int | None = None,
) -> Job:
    """Maintain a ``SnapshotTable`` of the top IPs by click count for each UTC hour.

    Click counts never decrease, so the new ranking needs only the previous ranking and the updated IPs.
    """
    group_keys = ["hour_start", "ip"]
    rank = F.row_number().over(
        Window.partitionBy("hour_start").orderBy(F.desc("clicks"), "ip")
    )

    def compute_counts(df: DataFrame) -> DataFrame:
        counts_df = count_by_window(df, Windowing(HOUR))
        return counts_df.select(
            F.col("window_start").alias("hour_start"), "ip", "clicks", "views"
        )

    def get_top_ips(df: DataFrame) -> DataFrame:
        return (
            df.filter(F.col("clicks") > 0)
            .withColumn("place", rank)
            .filter(F.col("place") <= places)
        )

    counts_table = _open_counts_table(compute_counts(actions), checkpoint, "hour_start")
    schema = "hour_start timestamp, place int, ip string, clicks bigint, views bigint"
    leaderboard_table = SnapshotTable(
        actions.sparkSession, table, schema, Layout("hour_start")
    )

    def update_leaderboard(batch_df: DataFrame, write_id: str) -> None:
        new_df, existing_df = counts_table.extend_groups(
            compute_counts(batch_df), group_keys, write_id
        )
        updated_df = (
            new_df
            if existing_df is None
            else new_df.unionByName(existing_df)
            .groupBy(group_keys)
            .agg(*sum_aggs("clicks", "views"))
        )

        def merge_rankings(previous_df: DataFrame) -> DataFrame:
            candidates = previous_df.unionByName(get_top_ips(updated_df)).groupBy(
                group_keys
            )
            return get_top_ips(
                candidates.agg(
                    F.max("clicks").alias("clicks"), F.max("views").alias("views")
                )
            )

        leaderboard_table.rewrite(
            merge_rankings, leaderboard_table.partitions_of(new_df), write_id
        )

    return foreach_batch(
        actions,
        update_leaderboard,
        f"{checkpoint}/stream",
        "leaderboard",
        every_seconds,
    )


def start_early_warnings(
    actions: DataFrame,
    checkpoint: str,
    table: str,
    *,
    rule: CombinedRule = CombinedRule(),
    window_seconds: int = 300,
    every_seconds: int | None = None,
) -> Job:
    """Emit a warning in the batch where an IP first violates the rule, and update it as more data arrives.

    A late action can change a warning's time or retract it. Each batch stores per-second counts, and
    the affected windows are re-evaluated from their counts. Warnings are stored in a ``KeyedTable``.
    """
    counts_table = _open_counts_table(
        count_actions_per_second(actions, window_seconds), checkpoint, "window_start"
    )
    schema = find_first_breaches(counts_table.read([]), rule).schema
    warnings_table = KeyedTable(
        actions.sparkSession, table, schema, counts_table.layout, WINDOW_KEY
    )

    def upsert_warnings(batch_df: DataFrame, write_id: str) -> None:
        new_df, existing_df = counts_table.extend_groups(
            count_actions_per_second(batch_df, window_seconds), WINDOW_KEY, write_id
        )
        combined_df = new_df if existing_df is None else new_df.unionByName(existing_df)
        warnings_table.upsert(
            find_first_breaches(combined_df, rule), delete=new_df, write=write_id
        )

    return foreach_batch(
        actions,
        upsert_warnings,
        f"{checkpoint}/stream",
        "early-warnings",
        every_seconds,
    )


class UnviewedClicks(SnapshotTable):
    """A table of clicks with a signed ``copies`` count. A negative count retracts that many clicks."""

    def _merged(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy("ip", "category_id", "ts", "bucket")
            .agg(*sum_aggs("copies"))
            .filter(F.col("copies") > 0)
        )

    def _shown(self, df: DataFrame) -> DataFrame:
        copies = F.col("copies")
        # Explode in two steps to avoid building a huge array for a click with millions of copies.
        chunked_df = self._merged(df).withColumn(
            "copies", F.explode(F.sequence(copies, F.lit(1), F.lit(-1000)))
        )
        copy_index = F.explode(F.sequence(F.lit(1), F.least(copies, F.lit(1000))))
        return chunked_df.withColumn("copies", copy_index).drop("copies")


def start_unviewed_clicks(
    actions: DataFrame,
    checkpoint: str,
    table: str,
    reach_seconds: int = 300,
    *,
    every_seconds: int | None = None,
) -> Job:
    """Maintain ``UnviewedClicks``: clicks with no view for the same IP and category in the prior ``reach_seconds``.

    A stream-stream join would delay each click until the watermark passes. This job emits it
    immediately and retracts it if a matching view arrives later.
    """

    def with_copies(clicks_df: DataFrame, sign: int) -> DataFrame:
        return clicks_df.withColumn("copies", F.lit(sign).cast("long"))

    state_table = _open_counts_table(
        aggregate_by_bucket(actions, reach_seconds), checkpoint, "bucket"
    )
    unviewed_table = UnviewedClicks(
        actions.sparkSession,
        table,
        with_copies(get_bucketed_clicks(actions), 1).schema,
        state_table.layout,
    )

    def update_unviewed_clicks(batch_df: DataFrame, write_id: str) -> None:
        new_df = state_table.append(
            aggregate_by_bucket(batch_df, reach_seconds), write_id
        )
        lookback_df = state_table.read_near(
            explode_bucket_offsets(new_df, -reach_seconds, 0)
        )
        changes_df = with_copies(
            get_unattributed_clicks(
                get_bucketed_clicks(batch_df, reach_seconds), lookback_df, reach_seconds
            ),
            1,
        )
        if not unviewed_table.is_new():
            existing_df = unviewed_table.read_near(
                explode_bucket_offsets(new_df, 0, reach_seconds), without=write_id
            )
            changes_df = changes_df.unionByName(
                with_copies(
                    get_attributed_clicks(existing_df, new_df, reach_seconds), -1
                )
            )
        unviewed_table.append(changes_df, write_id)

    return foreach_batch(
        actions,
        update_unviewed_clicks,
        f"{checkpoint}/stream",
        "unviewed-clicks",
        every_seconds,
    )
