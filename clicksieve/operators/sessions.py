"""Apply the combined rule to session windows, to catch slow bots that stay under fixed-window thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.functions.distinct import capped_count_distinct
from clicksieve.operators.profile import action_count_aggs
from clicksieve.operators.rules import CombinedRule


def find_flagged_sessions(
    actions: DataFrame, rule: CombinedRule = CombinedRule(), gap_seconds: int = 300
) -> DataFrame:
    """Return the sessions that violate the rule. A session ends when its IP is idle for more than ``gap_seconds``.

    A gateway's session may never end, so the distinct category count is capped once it exceeds the threshold.
    """
    sessions = actions.groupBy(
        "ip", F.session_window("ts", f"{gap_seconds} seconds")
    ).agg(
        *action_count_aggs(),
        capped_count_distinct("category_id", rule.max_categories).alias("categories"),
        F.timestamp_seconds(F.min("unix_time")).alias("first_ts"),
        F.timestamp_seconds(F.max("unix_time")).alias("last_ts"),
    )
    return sessions.filter(rule.is_broken()).select(
        "ip", "first_ts", "last_ts", "actions"
    )
