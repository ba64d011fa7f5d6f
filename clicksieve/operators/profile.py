"""Aggregate actions per IP and event-time window into the metrics that all rules use.

Aggregation runs in two stages, first per category and then per window. This gives exact values for the
distinct category count and the top category's count without collecting a set: each group holds a few
counters, both shuffles use map-side aggregation, and a gateway's rows are distributed across its
windows and categories. On a watermarked stream, the same code keeps these counters as
state.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.functions.ratio import is_click, is_view

COUNT_COLUMNS = ("actions", "clicks", "views")
WINDOW_KEY = ("ip", "window_start")


@dataclass(frozen=True)
class Windowing:
    """Epoch-aligned event-time windows. They overlap if the slide is shorter than the length."""

    length_seconds: int = 300
    slide_seconds: int | None = None

    def __post_init__(self) -> None:
        if self.slide_seconds is None:
            object.__setattr__(self, "slide_seconds", self.length_seconds)
        if not 0 < self.slide_seconds <= self.length_seconds:
            raise ValueError(
                "a window needs a positive length and a slide that is no longer than it"
            )

    def window(self) -> Column:
        """Return the window or windows containing the event time ``ts``, as a struct of start and end."""
        return F.window(
            "ts", f"{self.length_seconds} seconds", f"{self.slide_seconds} seconds"
        )


FIVE_MINUTES = Windowing(300)
HUNDRED_SECONDS = Windowing(100)


def action_count_aggs() -> list[Column]:
    """Return aggregate expressions that count all actions, clicks and views."""
    return [
        F.count("*").alias("actions"),
        F.count_if(is_click()).alias("clicks"),
        F.count_if(is_view()).alias("views"),
    ]


def sum_aggs(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the same name."""
    return [F.sum(name).alias(name) for name in names]


def profile_aggs() -> list[Column]:
    """Return aggregate expressions that roll up per-category rows into totals, ``categories`` and ``top_count``.

    Actions with a null category are included in the totals but not in ``categories`` or ``top_count``.
    """
    categorized = F.when(F.col("category_id").isNotNull(), F.col("actions")).otherwise(
        0
    )
    return [
        *sum_aggs(*COUNT_COLUMNS),
        F.count("category_id").alias("categories"),
        F.max(categorized).alias("top_count"),
    ]


def count_by_category(
    actions: DataFrame, windowing: Windowing = FIVE_MINUTES, by: Sequence[str] = ()
) -> DataFrame:
    """Count actions, clicks and views by IP, ``window``, category and any extra columns in ``by``."""
    return actions.groupBy(*by, "ip", windowing.window(), "category_id").agg(
        *action_count_aggs()
    )


def merge_category_counts(
    category_counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Sum partial category counts from different batches."""
    return category_counts.groupBy(*by, "ip", "window", "category_id").agg(
        *sum_aggs(*COUNT_COLUMNS)
    )


def build_count_changelog(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Build a changelog of the old counts with ``sign`` -1, and both the old and new counts with ``sign`` 1.

    Computing a metric for each sign and taking the signed sum gives the delta caused by the new counts.
    """
    return old_counts.withColumn("sign", F.explode(F.lit([-1, 1]))).unionByName(
        new_counts.withColumn("sign", F.lit(1))
    )


def build_profile_from_counts(
    category_counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Build the window profile from per-category counts; see ``build_window_profile``."""
    return with_window_bounds(
        category_counts.groupBy(*by, "ip", "window").agg(*profile_aggs())
    )


def with_window_bounds(df: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with ``window_start`` (inclusive) and ``window_end`` (exclusive)."""
    bounds = {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
    return df.withColumns(bounds).drop("window")


def build_window_profile(
    actions: DataFrame, windowing: Windowing = FIVE_MINUTES, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate actions into one row per IP and non-empty window.

    Each row has ``window_start``, ``window_end``, ``actions``, ``clicks``, ``views``, ``categories``
    (distinct count) and ``top_count`` (the highest action count in any one category).
    """
    return build_profile_from_counts(count_by_category(actions, windowing, by), by)


def count_by_window(
    actions: DataFrame, windowing: Windowing = FIVE_MINUTES
) -> DataFrame:
    """Build the window profile without category metrics, in a single aggregation."""
    return with_window_bounds(
        actions.groupBy("ip", windowing.window()).agg(*action_count_aggs())
    )
