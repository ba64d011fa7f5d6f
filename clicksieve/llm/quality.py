"""Positive-unlabelled (PU) quality classifier, trained on trusted texts and web text without negative labels.

Web text is a mixture of positives and negatives. Given the class *prior* (the fraction of positives),
the negative risk is the loss on the mixture minus the prior times the loss on positives. A flexible model
can drive this estimate below zero, so training constrains it to be non-negative (Kiryo et al.,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017). The prior is estimated by the
best-bin method (Garg et al., "Mixture Proportion Estimation and PU Learning: A Modern Approach", 2021).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.llm.text_features import MEASURES, N_FEATURES
from clicksieve.llm.training import Adam, bounded_sample, hash_to_unit_interval, sigmoid

_STEPS = 300
_SCORE_BINS = 200

# Weight decay for the measures and for the word buckets. The buckets could memorise
# training texts, so their decay is inversely proportional to the number of positives.
_MEASURE_DECAY, _BUCKET_DECAY = 1e-3, 2.0

# Maps the margins of positive and unlabelled rows to the gradients of a risk with respect to those margins.
GradientFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over ``text_features``, with the class prior used to train it."""

    weights: tuple[float, ...]
    bias: float
    prior: float | None

    def score(self, features: Column | str) -> Column:
        """Return a quality score from 0 to 1, where higher is better. Text without words scores 0."""
        weights = F.from_json(F.lit(str(list(self.weights))), "array<double>")
        terms = F.zip_with(features, weights, lambda feature, weight: feature * weight)
        margin = F.aggregate(terms, F.lit(self.bias), lambda acc, term: acc + term)
        has_words = F.get(features, MEASURES.index("word_length")) > 0
        return F.when(has_words, 1 / (1 + F.exp(-margin))).otherwise(0.0)


def balanced_slopes(
    positive: np.ndarray, unlabelled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the class-balanced logistic loss, treating all unlabelled rows as negative.

    This loss ranks rows well but cannot locate the decision boundary.
    """
    return -sigmoid(-positive) / len(positive), sigmoid(unlabelled) / len(unlabelled)


def non_negative_risk_gradients(prior: float) -> GradientFn:
    """Return the gradient function for the non-negative PU risk with sigmoid loss.

    While the estimated risk on negatives is below zero, it performs gradient ascent on that term.
    """

    def compute_gradients(
        positive: np.ndarray, unlabelled: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        positive_probs = sigmoid(positive)
        unlabelled_probs = sigmoid(unlabelled)
        positive_grad = prior * positive_probs * (1 - positive_probs) / len(positive)
        unlabelled_grad = unlabelled_probs * (1 - unlabelled_probs) / len(unlabelled)
        if unlabelled_probs.mean() - prior * positive_probs.mean() < 0:
            return positive_grad, -unlabelled_grad
        return -2 * positive_grad, unlabelled_grad

    return compute_gradients


def minimise_risk(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float | None = None
) -> QualityModel:
    """Fit a model to two feature matrices. If either is empty, the model accepts every text with words.

    Training starts with the balanced loss because it is convex and the PU risk is not. Without a prior,
    only the balanced loss is used.
    """
    if not (len(positive) and len(unlabelled)):
        return QualityModel((0.0,) * N_FEATURES, 0.0, prior)
    # Scale each measure by its standard deviation among positives, so outliers are comparable across measures.
    mean = positive.mean(axis=0)
    scale = positive.std(axis=0) + 0.01
    scale[len(MEASURES) :] = 1
    design_matrices = [
        np.insert((x - mean) / scale, N_FEATURES, 1, axis=1)
        for x in (positive, unlabelled)
    ]
    decay = np.full(N_FEATURES + 1, _BUCKET_DECAY / len(positive))
    decay[: len(MEASURES)], decay[-1] = _MEASURE_DECAY, 0
    weights = np.zeros(N_FEATURES + 1, np.float32)
    for gradient_fn in (
        [balanced_slopes]
        if prior is None
        else [balanced_slopes, non_negative_risk_gradients(prior)]
    ):
        optimiser = Adam([weights], 0.1, _STEPS)
        for _ in range(_STEPS):
            margin_grads = gradient_fn(*(x @ weights for x in design_matrices))
            optimiser.step(
                [
                    sum(grad @ x for grad, x in zip(margin_grads, design_matrices))
                    + decay * weights
                ]
            )
    coefficients = weights[:-1] / scale
    return QualityModel(
        tuple(coefficients.tolist()), float(weights[-1] - mean @ coefficients), prior
    )


def best_bin_prior(positive_counts: np.ndarray, unlabelled_counts: np.ndarray) -> float:
    """Estimate the class prior from the positive and unlabelled score histograms.

    Above a threshold that no negative reaches, the ratio of the unlabelled tail fraction to the positive
    tail fraction equals the prior. The threshold with the lowest upper confidence bound on that ratio is used.
    """
    totals = np.array([positive_counts.sum(), unlabelled_counts.sum()])
    if not totals.all():
        return 1.0
    tail_fractions = (
        np.cumsum([positive_counts[::-1], unlabelled_counts[::-1]], axis=1)
        / totals[:, None]
    )
    positive, unlabelled = tail_fractions[:, tail_fractions[0] > 0]
    error_bound = np.sqrt(np.log(4 / 0.1) / (2 * totals)).sum()
    best_bin = ((unlabelled + error_bound) / positive).argmin()
    return float(min(1, unlabelled[best_bin] / positive[best_bin]))


def fit_quality_model(
    df: DataFrame, max_rows: int = 20_000, prior: float | None = None
) -> QualityModel:
    """Fit a model to a materialized DataFrame of ``id``, ``features`` and the flags ``trusted`` and ``unlabelled``.

    A trusted text that is also in the web crawl has both flags set, and null flags are treated as false.
    The weights are fitted to at most ``max_rows`` rows per flag, sampled by id. If ``prior`` is not given,
    it is estimated from all rows by two-fold cross-fitting: each row is scored by the other fold's model.
    Rows are not deduplicated. If either flag has no rows, all texts with words score 0.5.
    """
    flag_columns = ("trusted", "unlabelled")
    df = df.withColumn("half", F.pmod(F.xxhash64("features"), F.lit(2)))

    def collect_sample(flag_column: str, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
        sample = bounded_sample(
            df.filter(flag_column),
            hash_to_unit_interval("id", "features") * n_rows,
            max_rows,
        )
        return (
            pc.list_flatten(sample["features"]).to_numpy().reshape(-1, N_FEATURES),
            sample["half"].to_numpy(),
        )

    samples = list(
        map(
            collect_sample, flag_columns, df.agg(*map(F.count_if, flag_columns)).first()
        )
    )
    if prior is None:
        model0_score, model1_score = (
            minimise_risk(
                *(features[folds == fold] for features, folds in samples)
            ).score("features")
            for fold in (0, 1)
        )
        score_bin = F.floor(
            F.when(F.col("half") == 0, model1_score).otherwise(model0_score)
            * _SCORE_BINS
        )
        histograms = np.zeros((2, _SCORE_BINS + 1))
        for bin_index, *counts in (
            df.groupBy(score_bin).agg(*map(F.count_if, flag_columns)).collect()
        ):
            histograms[:, bin_index] = counts
        prior = best_bin_prior(*histograms)
    return minimise_risk(*(features for features, _ in samples), prior)
