"""Attribution of clicks to preceding views.

A click is attributed to a view with the same IP and category from 0 to ``lookback_seconds`` earlier.
Views less than that apart have overlapping attribution intervals, so all views in a time bucket of that
length reduce to the first and the last. A click is then compared only with the intervals of its own
bucket and the previous one, regardless of the number of views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.functions.ratio import is_click, is_view
from clicksieve.functions.time import add_seconds, time_bucket_start
from clicksieve.plans.skew import find_hot_keys, salted_join

_BUCKET_KEY = ("ip", "category_id", "bucket")


def get_bucketed_clicks(actions: DataFrame, lookback_seconds: int = 300) -> DataFrame:
    """Return the clicks, each with its time ``bucket``."""
    return actions.filter(is_click()).select(
        "ip",
        "category_id",
        "ts",
        time_bucket_start("ts", lookback_seconds).alias("bucket"),
    )


def aggregate_by_bucket(actions: DataFrame, lookback_seconds: int = 300) -> DataFrame:
    """Compute ``clicks``, ``first_view`` and ``last_view`` per IP, category and ``bucket``.

    Results from separate batches can be unioned without re-aggregating.
    """
    viewed_at = F.when(is_view(), F.col("ts"))
    return actions.groupBy(
        "ip", "category_id", time_bucket_start("ts", lookback_seconds).alias("bucket")
    ).agg(
        F.count_if(is_click()).alias("clicks"),
        F.min(viewed_at).alias("first_view"),
        F.max(viewed_at).alias("last_view"),
    )


def explode_bucket_offsets(df: DataFrame, *offset_seconds: int) -> DataFrame:
    """Replicate each row once per offset, shifting its ``bucket`` by that offset."""
    return df.withColumn(
        "bucket",
        F.explode(
            F.array(*[add_seconds("bucket", offset) for offset in offset_seconds])
        ),
    )


def _join_clicks_to_views(
    clicks: DataFrame, bucket_stats: DataFrame, lookback_seconds: int, how: str
) -> DataFrame:
    view_intervals = explode_bucket_offsets(
        bucket_stats.filter(F.col("first_view").isNotNull()), 0, lookback_seconds
    )
    in_interval = F.col("ts").between(
        F.col("first_view"), add_seconds("last_view", lookback_seconds)
    )
    return salted_join(
        clicks,
        view_intervals,
        _BUCKET_KEY,
        find_hot_keys(bucket_stats, _BUCKET_KEY, "clicks"),
        how,
        in_interval,
    )


def get_attributed_clicks(
    clicks: DataFrame, bucket_stats: DataFrame, lookback_seconds: int = 300
) -> DataFrame:
    """Return clicks with a matching view in ``bucket_stats``, preserving duplicates."""
    return _join_clicks_to_views(clicks, bucket_stats, lookback_seconds, "left_semi")


def get_unattributed_clicks(
    clicks: DataFrame, bucket_stats: DataFrame, lookback_seconds: int = 300
) -> DataFrame:
    """Return clicks with no matching view in ``bucket_stats``, preserving duplicates. Null categories never match."""
    return _join_clicks_to_views(clicks, bucket_stats, lookback_seconds, "left_anti")
