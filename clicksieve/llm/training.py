"""Shared model training utilities: deterministic bounded sampling and an optimizer."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_to_unit_interval(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, sample_key: Column, max_rows: int) -> pa.Table:
    """Collect up to ``max_rows`` rows with the lowest ``sample_key``, in ascending order.

    The key is a ``hash_to_unit_interval`` value multiplied by the size of the population the row is
    sampled from. Rows well above the cutoff are filtered out during the scan, so the amount of data
    transferred does not grow with the table.
    """
    candidates_df = df.withColumn("_place", sample_key).filter(
        F.col("_place") < 1.1 * max_rows + 10
    )
    return candidates_df.orderBy("_place").limit(max_rows).drop("_place").toArrow()


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class Adam:
    """In-place Adam optimizer (Kingma and Ba, 2015). The learning rate decays linearly to zero over ``steps``."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, steps: int
    ):
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = steps
        self._moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._taken = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        step_size = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        step_size *= (1 - 0.999**self._taken) ** 0.5 / (1 - 0.9**self._taken)
        for param, gradient, (first_moment, second_moment) in zip(
            self._parameters, gradients, self._moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
