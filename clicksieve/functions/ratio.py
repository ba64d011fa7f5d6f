"""Click and view predicates, and the click-to-view ratio."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def is_click() -> Column:
    return F.col("type") == "click"


def is_view() -> Column:
    return F.col("type") == "view"


def clicks_per_view(
    clicks: Column, views: Column, zero_views_as_one: Column | bool = True
) -> Column:
    """Divide clicks by views. Zero views count as one, or yield null if ``zero_views_as_one`` is false."""
    return F.try_divide(
        clicks, F.when((views == 0) & F.lit(zero_views_as_one), 1).otherwise(views)
    )


def register_safe_ratio(spark: SparkSession, name: str = "guarded_ratio") -> None:
    """Register ``name(clicks, views)``, which computes the ratio with zero views treated as one.

    As a SQL UDF, it is inlined into the query plan and runs as generated code.
    """
    if not (name.isascii() and name.isidentifier()):
        raise ValueError(f"not a function name: {name!r}")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(clicks DOUBLE, views DOUBLE) RETURNS DOUBLE "
        "RETURN clicks / CASE WHEN views = 0 THEN 1D ELSE views END"
    )
