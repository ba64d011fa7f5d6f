"""Behaviour-based bot classification at the IP level and the window level.

Both models are logistic regressions on log-transformed counts and their pairwise products. The
interaction terms let one model capture opposite bot patterns, such as visiting many categories and
repeatedly hitting one. The IP address is never a feature, and held-out labels are used for evaluation only.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import combinations_with_replacement

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.files import Folder
from clicksieve.functions.address import is_held_out
from clicksieve.operators.rules import CombinedRule
from clicksieve.plans.ordered import with_preceding_sum
from clicksieve.plans.skew import skew_join
from clicksieve.plans.workspace import materialize

WINDOW_FEATURES = ("actions", "clicks", "views", "categories", "top_count")
IP_FEATURES = (
    "actions",
    "windows",
    "peak_actions",
    "peak_categories",
    "peak_top_count",
    "peak_ratio",
    "click_share",
    "variety",
    "concentration",
)

_SCORE_DIGITS = 9

# Floating-point summation order varies between runs. Rounding the weights makes training reproducible.
_WEIGHT_DIGITS = 6


def _polynomial_terms(features: Sequence[str]) -> list[str]:
    log_terms = [f"log1p(`{name}`)" for name in features]
    return [
        *log_terms,
        *(
            f"{left} * {right}"
            for left, right in combinations_with_replacement(log_terms, 2)
        ),
    ]


@dataclass(frozen=True)
class BotModel:
    """A fitted logistic regression model. With no weights, it gives every row the same score."""

    features: Sequence[str]
    weights: Sequence[float] = ()
    intercept: float = 0.0

    @classmethod
    def fit(
        cls, examples: DataFrame, features: Sequence[str], reg_param: float = 0.003
    ) -> BotModel:
        """Fit on rows with the feature columns, ``is_bot`` and ``weight``, first summing the weights of duplicates."""
        deduplicated = examples.groupBy(*features, "is_bot").agg(
            F.sum("weight").cast("double").alias("weight")
        )
        deduplicated = materialize(
            deduplicated.sortWithinPartitions(*features, "is_bot")
        )
        if deduplicated.select("is_bot").distinct().count() < 2:
            return cls(tuple(features))
        training = deduplicated.select(
            array_to_vector(
                F.expr(f"array({', '.join(_polynomial_terms(features))})")
            ).alias("features"),
            F.col("is_bot").cast("double").alias("label"),
            "weight",
        )
        # With so few terms, Newton's method converges in far fewer passes than a gradient method.
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=reg_param, weightCol="weight", tol=0.01
        )
        model = regression.fit(training)
        weights = model.coefficients.toArray().round(_WEIGHT_DIGITS).tolist()
        return cls(
            tuple(features), tuple(weights), round(model.intercept, _WEIGHT_DIGITS)
        )

    def score(self) -> Column:
        """Return the bot probability, from 0 to 1, as a column expression for both batch and streaming."""
        terms = [
            f"{float(weight)!r}D * {term}"
            for weight, term in zip(self.weights, _polynomial_terms(self.features))
        ]
        margin = F.expr(" + ".join([f"{float(self.intercept)!r}D", *terms]))
        return F.round(1 / (1 + F.exp(-margin)), _SCORE_DIGITS)

    def save(self, spark: SparkSession, path: str) -> None:
        Folder(spark, path).write_json("model.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BotModel:
        params = Folder(spark, path).read_json("model.json")
        return cls(
            tuple(params["features"]), tuple(params["weights"]), params["intercept"]
        )


def with_split(ips: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``is_bot`` and ``split`` (``train``, ``test`` or ``unlabelled``). Expects one row per IP."""
    split = (
        F.when(F.col("is_bot").isNull(), "unlabelled")
        .when(is_held_out(F.col("ip")), "test")
        .otherwise("train")
    )
    return ips.join(labels, "ip", "left").withColumn("split", split)


def build_ip_features(profile: DataFrame) -> DataFrame:
    """Aggregate window profiles into the ``IP_FEATURES`` of each IP."""
    total_actions = F.sum("actions")
    return profile.groupBy("ip").agg(
        total_actions.alias("actions"),
        F.count("*").alias("windows"),
        *[
            F.max(name).alias(f"peak_{name}")
            for name in ("actions", "categories", "top_count")
        ],
        F.max(CombinedRule().ratio()).alias("peak_ratio"),
        (F.sum("clicks") / total_actions).alias("click_share"),
        (F.sum("categories") / total_actions).alias("variety"),
        (F.sum("top_count") / total_actions).alias("concentration"),
    )


def quality(scored: DataFrame) -> dict:
    """Return the counts of ``bots`` and ``people`` among scored IPs, and the exact ROC AUC."""
    is_bot = F.col("is_bot")
    counts_by_score = scored.groupBy(
        F.round(F.col("score") * 10**_SCORE_DIGITS).cast("long").alias("level")
    ).agg(F.count_if(is_bot).alias("bots"), F.count_if(~is_bot).alias("people"))
    bots = F.zeroifnull(F.sum("bots"))
    people = F.zeroifnull(F.sum("people"))
    concordant_pairs = F.sum(
        F.col("bots") * (F.col("people_below") + F.col("people") / 2)
    )
    metrics = with_preceding_sum(
        counts_by_score, "level", 10**6, people_below="people"
    ).agg(
        bots.alias("bots"),
        people.alias("people"),
        F.try_divide(F.try_divide(concordant_pairs, bots), people).alias("auc"),
    )
    return metrics.first().asDict()


def classify_ips(profile: DataFrame, labels: DataFrame, model_path: str) -> DataFrame:
    """Fit a model on the training split and score every IP.

    Saves the model under ``model_path``, along with metrics for the held-out IPs in ``quality.json``.
    """
    spark = profile.sparkSession
    ip_features = materialize(with_split(build_ip_features(profile), labels))
    model = BotModel.fit(
        ip_features.filter(F.col("split") == "train").withColumn("weight", F.lit(1)),
        IP_FEATURES,
    )
    model.save(spark, model_path)
    scored = ip_features.withColumn("score", model.score())
    Folder(spark, model_path).write_json(
        "quality.json", quality(scored.filter(F.col("split") == "test"))
    )
    return scored.select("ip", "split", "score")


def fit_window_model(profile: DataFrame, labels: DataFrame) -> BotModel:
    """Fit a model on the windows of the training IPs, weighting IPs equally regardless of window count."""
    windows = materialize(
        profile.filter(~is_held_out(F.col("ip"))).select("ip", *WINDOW_FEATURES)
    )
    # Use decimal weights so that totals do not depend on summation order.
    ip_weights = windows.groupBy("ip").agg(
        (1 / F.count("*")).cast("decimal(13, 12)").alias("weight")
    )
    training_ips = with_split(ip_weights, labels).filter(F.col("split") == "train")
    return BotModel.fit(skew_join(windows, training_ips, ["ip"]), WINDOW_FEATURES)


def score_windows(profile: DataFrame, model: BotModel) -> DataFrame:
    """Compute each window's ``score`` with a window-level model. Accepts a batch or streaming profile."""
    return profile.select("ip", "window_start", "actions", model.score().alias("score"))
