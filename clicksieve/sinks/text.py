"""Text output of alerts for logs and external systems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.functions.time import format_utc
from clicksieve.operators.alerts import ALERT_KEY


def format_alerts(alerts: DataFrame) -> DataFrame:
    """Deduplicate alerts by key and return ``ip`` with the UTC timestamp string ``datets_text``."""
    return (
        alerts.select(*ALERT_KEY)
        .distinct()
        .select("ip", format_utc("datets").alias("datets_text"))
    )


def print_alerts(
    alerts: DataFrame, preview_limit: int | None = None, prefix: str = ""
) -> None:
    """Print one line per alert, up to ``preview_limit`` if set. The driver holds one partition at a time."""
    ip = F.regexp_replace("ip", r"\R", " ")
    lines_df = alerts.select(
        F.concat_ws(
            "|", ip, format_utc("datets"), *{"reason"}.intersection(alerts.columns)
        )
    )
    for (line,) in (
        lines_df.hint("rebalance")
        if preview_limit is None
        else lines_df.limit(preview_limit)
    ).toLocalIterator():
        print(prefix + line)


def export_alerts(
    alerts: DataFrame, path: str, echo: bool = False, preview_limit: int | None = None
) -> DataFrame:
    """Write alerts to a new directory as JSON Lines and read them back.

    JSON preserves any quotes, commas and line breaks in ``ip``. If ``echo`` is set, also print the alerts.
    """
    formatted_df = format_alerts(alerts)
    formatted_df.write.json(path)
    if echo:
        print_alerts(alerts.select(*ALERT_KEY).distinct(), preview_limit)
    return alerts.sparkSession.read.schema(formatted_df.schema).json(path)
