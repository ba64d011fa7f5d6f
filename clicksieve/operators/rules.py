"""Fraud detection rules, expressed as predicates on the columns of a window profile."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.functions.ratio import clicks_per_view

# Reason codes reported for the three rules.
BURST, REPEAT, RATIO = "1", "2", "3"


@dataclass(frozen=True)
class CombinedRule:
    """One verdict: too many actions, too many categories or too many clicks per view.

    Reaching a limit is allowed. A window without views is judged as if it had one, or has no
    ratio if ``zero_views_as_one`` is off. Limits may be columns, to try many settings at once.
    """

    max_actions: int | Column = 30
    max_categories: int | Column = 10
    max_ratio: float | Column = 5.0
    zero_views_as_one: bool | Column = True

    def ratio(self, prefix: str = "") -> Column:
        return clicks_per_view(
            F.col(f"{prefix}clicks"), F.col(f"{prefix}views"), self.zero_views_as_one
        )

    def is_broken(self, prefix: str = "") -> Column:
        """Return a non-null violation flag. ``prefix`` selects one of several profiles in the same row."""
        return (
            (F.col(f"{prefix}actions") > self.max_actions)
            | (F.col(f"{prefix}categories") > self.max_categories)
            | F.coalesce(self.ratio(prefix) > self.max_ratio, F.lit(False))
        )

    def alerts(self, profile: DataFrame) -> DataFrame:
        """Return the profile rows that violate the rule, with their ``ratio`` and a null ``reason``."""
        return profile.filter(self.is_broken()).withColumns(
            {"ratio": self.ratio(), "reason": F.lit(None).cast("string")}
        )


@dataclass(frozen=True)
class ThreeRules:
    """Three independent rules: a burst of actions, repeated actions in one category, and the click ratio.

    By default the ratio rule flags windows with a click whose ratio is *below* the threshold, which
    is nearly all of them. Set ``ratio_direction`` to ``"above"`` to flag high click ratios instead.
    """

    max_actions: int = 35
    max_repeats: int = 6
    ratio_limit: float = 30.0
    ratio_direction: Literal["below", "above"] = "below"

    def __post_init__(self) -> None:
        if self.ratio_direction not in ("below", "above"):
            raise ValueError(
                f"ratio_direction is 'below' or 'above', not {self.ratio_direction!r}"
            )

    def ratio(self) -> Column:
        return clicks_per_view(F.col("clicks"), F.col("views"))

    def tests(self) -> dict[str, Column]:
        """Return each rule's predicate, keyed by reason code."""
        ratio, threshold = self.ratio(), self.ratio_limit
        return {
            BURST: F.col("actions") > self.max_actions,
            REPEAT: F.col("top_count") > self.max_repeats,
            RATIO: (F.col("clicks") > 0)
            & (
                ratio < threshold
                if self.ratio_direction == "below"
                else ratio > threshold
            ),
        }

    def is_broken(self) -> Column:
        """Return whether any of the three rules is violated."""
        predicates = self.tests()
        return predicates[BURST] | predicates[REPEAT] | predicates[RATIO]

    def alerts(self, profile: DataFrame) -> DataFrame:
        """Return one row per profile row and violated rule, with the rule's code as ``reason``."""
        reasons = F.array(
            *[F.when(predicate, code) for code, predicate in self.tests().items()]
        )
        return profile.withColumn("reason", F.explode(reasons)).filter(
            F.col("reason").isNotNull()
        )


Rule = CombinedRule | ThreeRules

NULL_RATIO_RULE = CombinedRule(zero_views_as_one=False)
