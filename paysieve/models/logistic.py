"""Logistic regression that minimises ``C * summed log loss + ||weights||^2 / 2`` on unscaled features."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
from pyspark.sql import SparkSession

from paysieve.models import descent
from paysieve.models.arrays import sigmoid
from paysieve.models.scoring import Model
from paysieve.models.training import CACHE_LEVEL, TrainingSet, Trial
from paysieve.sources.outputs import Version
from paysieve.workspace import run_as_completed

# The hyperparameter search tries ten values of C, log-spaced from 1e-4 to 1e4.
CANDIDATE_COUNT = 10
LOWEST_EXPONENT = -4
HIGHEST_EXPONENT = 4

# Fits in a batch share their passes over the data. These limits bound the size of each pass's aggregates.
FITS_PER_BATCH = 25
BYTES_PER_PASS = 64 * 2**20


@dataclass(frozen=True)
class LogisticSettings:
    """Logistic regression hyperparameters.

    A larger ``c`` means weaker regularisation. ``tolerance`` is the approximate relative gap to the minimum at which
    a fit stops.
    """

    c: float = 1.0
    max_iterations: int = 10_000
    tolerance: float = 1e-9

    def __post_init__(self) -> None:
        if self.c <= 0:
            raise ValueError("c must be positive.")


@dataclass(frozen=True, eq=False)
class _Weights:
    """The weight vector, which is a logistic model's only shard."""

    values: np.ndarray
    size: int

    def load(self, spark: SparkSession) -> np.ndarray:
        return self.values


@dataclass(frozen=True)
class LogisticModel(Model):
    """A fitted logistic regression: weights on the original feature scale, and an intercept."""

    weights: np.ndarray
    intercept: float

    @property
    def feature_count(self) -> int:
        return len(self.weights)

    @property
    def pieces(self) -> list[_Weights]:
        return [_Weights(self.weights, len(self.weights))]

    def contribution(self, piece: np.ndarray, features: np.ndarray) -> np.ndarray:
        # Sum each row independently so that floating-point results do not depend on batching.
        return (features * piece).sum(axis=1)

    def link(self, raw_scores: np.ndarray) -> np.ndarray:
        return sigmoid(raw_scores + self.intercept)

    def save(self, version: Version) -> None:
        version.write_json(
            "weights.json",
            {"weights": self.weights.tolist(), "intercept": self.intercept},
        )

    @classmethod
    def load(cls, version: Version) -> LogisticModel:
        saved = version.read_json("weights.json")
        return cls(np.array(saved["weights"]), saved["intercept"])


def candidates(count: int = CANDIDATE_COUNT) -> list[LogisticSettings]:
    """Return the hyperparameter grid, strongest regularisation first."""
    span = HIGHEST_EXPONENT - LOWEST_EXPONENT
    return [
        LogisticSettings(10 ** (LOWEST_EXPONENT + span * step / max(count - 1, 1)))
        for step in range(count)
    ]


def fit_trials(
    training: TrainingSet, trials: Sequence[Trial]
) -> Iterator[dict[Trial, LogisticModel]]:
    """Fit all trials, yielding each batch's models as it completes."""
    blocks = training.spread().blocks().persist(CACHE_LEVEL)
    batch_size = min(
        FITS_PER_BATCH,
        BYTES_PER_PASS // descent.bytes_per_fit(training.feature_count) or 1,
    )
    # Sort by held-out fold so that fits on the same rows are batched together and share their initial Hessian.
    trials = sorted(trials, key=lambda trial: trial.held_out)

    def fit_batch(
        batch: Sequence[Trial], means: np.ndarray
    ) -> dict[Trial, LogisticModel]:
        solutions = descent.minimise(training, blocks, means, batch)
        return {
            trial: LogisticModel(*solution) for trial, solution in zip(batch, solutions)
        }

    try:
        means = training.means(blocks)
        yield from run_as_completed(
            training.spark,
            [partial(fit_batch, batch, means) for batch in batched(trials, batch_size)],
        )
    finally:
        blocks.unpersist()
