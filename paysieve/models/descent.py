"""Preconditioned L-BFGS for a batch of L2-regularised logistic regressions, with one data pass per step.

Unscaled features range from 0/1 flags to times in the millions, and adjacent columns are often nearly collinear, so
plain L-BFGS needs hundreds of passes. This solver preconditions with the Hessian's diagonal blocks, each covering
``HESSIAN_BLOCK_SIZE`` adjacent features, and recomputes them after 0, 1, 2, 4, 8... steps. The cost of a pass stays
linear in the number of features.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from paysieve.models.arrays import take_unchecked, sigmoid
from paysieve.models.training import Block, TrainingSet, Trial

HESSIAN_BLOCK_SIZE = 256
HISTORY_SIZE = 30
ROWS_PER_PRODUCT = 1024
# With at least this many Hessians, it is faster to use sparse products and larger row chunks.
SPARSE_HESSIAN_THRESHOLD = 5
ROWS_PER_SHARED_PRODUCT = 8192
ROWS_PER_COPY = 256
# Sample size for estimating a column's mode. A wrong estimate affects only performance.
ROWS_PER_GUESS = 64
SUFFICIENT_DECREASE = 1e-4
MIN_STEP_SIZE = 2.0**-30


def bytes_per_fit(feature_count: int) -> int:
    """Return an upper bound on the bytes that one fit adds to the aggregates of a pass."""
    return 8 * (feature_count + 1) * (HESSIAN_BLOCK_SIZE + 2)


def minimise(
    training: TrainingSet,
    blocks: RDD[Block],
    centre: np.ndarray,
    trials: Sequence[Trial],
) -> list[tuple[np.ndarray, float]]:
    """Return the weights and intercept that minimise each trial's objective.

    Subtracting ``centre`` keeps large, nearly constant features from being collinear with the intercept.
    """
    fits = [
        _FitState(
            trial, np.r_[training.prior_log_odds(trial.held_out), np.zeros(len(centre))]
        )
        for trial in trials
    ]
    while active_fits := [fit for fit in fits if not fit.is_done]:
        probes = [fit.probe() for fit in active_fits]
        partial_sums = blocks.flatMap(partial(_loss_derivatives, probes, centre))
        evaluations = partial_sums.reduceByKey(
            _merge_sums, min(len(probes), blocks.getNumPartitions())
        ).map(partial(_apply_penalty, probes))
        for fit_idx, *evaluation in evaluations.collect():
            active_fits[fit_idx].review(probes[fit_idx].point, *evaluation)
        evaluations.cleanShuffleDependencies()
    return [
        (fit.point[1:], float(fit.point[0] - fit.point[1:] @ centre)) for fit in fits
    ]


class _EvaluationRequest(NamedTuple):
    """A request to evaluate one fit's objective at ``point``, which holds the intercept followed by the weights."""

    point: np.ndarray
    held_out: int
    c: float
    wants_curvature: bool


@dataclass
class _FitState:
    """Optimiser state for one fit: the best ``point`` so far, the search ``direction`` and the ``step`` size."""

    trial: Trial
    point: np.ndarray
    objective: float = np.inf
    gradient: np.ndarray | float = 0.0
    direction: np.ndarray | float = 0.0
    slope: float = 0.0
    step: float = 1.0
    steps: int = 0
    passes: int = 0
    is_done: bool = False
    inverse_bands: list[np.ndarray] = field(default_factory=list)
    history: deque = field(default_factory=partial(deque, maxlen=HISTORY_SIZE))

    def probe(self) -> _EvaluationRequest:
        point = self.point + self.step * self.direction
        return _EvaluationRequest(
            point,
            self.trial.held_out,
            self.trial.settings.c,
            self.steps.bit_count() <= 1,
        )

    def review(
        self,
        point: np.ndarray,
        objective: float,
        gradient: np.ndarray,
        inverse_blocks: list,
    ) -> None:
        """Accept ``point`` if it meets the Armijo sufficient decrease condition; otherwise halve the step size."""
        settings = self.trial.settings
        if objective <= self.objective + SUFFICIENT_DECREASE * self.step * self.slope:
            point_delta = point - self.point
            grad_delta = gradient - self.gradient
            if inverse_blocks:
                self.inverse_bands = inverse_blocks
                self.history.clear()
            elif point_delta @ grad_delta > 0:
                self.history.append((point_delta, grad_delta))
            self.point, self.objective, self.gradient = point, objective, gradient
            self.direction = -self._solve(gradient)
            self.slope, self.step, self.steps = (
                gradient @ self.direction,
                1.0,
                self.steps + 1,
            )
        else:
            self.step /= 2
        self.passes += 1
        # Half the negated slope along a full step estimates the optimality gap.
        has_converged = (
            -self.slope / 2 <= settings.tolerance * self.objective + np.finfo(float).eps
        )
        self.is_done = (
            has_converged
            or self.step < MIN_STEP_SIZE
            or self.passes > settings.max_iterations
        )

    def _solve(self, gradient: np.ndarray) -> np.ndarray:
        """Multiply the gradient by the approximate inverse Hessian using the two-loop recursion."""
        alphas = []
        for point_delta, grad_delta in reversed(self.history):
            alphas.append(point_delta @ gradient / (point_delta @ grad_delta))
            gradient = gradient - alphas[-1] * grad_delta
        result = self._precondition(gradient)
        if self.history:
            point_delta, grad_delta = self.history[-1]
            result *= (
                point_delta @ grad_delta / (grad_delta @ self._precondition(grad_delta))
            )
        for (point_delta, grad_delta), alpha in zip(self.history, reversed(alphas)):
            result += (
                alpha - grad_delta @ result / (point_delta @ grad_delta)
            ) * point_delta
        return result

    def _precondition(self, vector: np.ndarray) -> np.ndarray:
        block_pairs = zip(self.inverse_bands, _split_feature_blocks(vector))
        return np.concatenate(
            [
                np.einsum("ij,j", inverse, subvector)
                for inverse, subvector in block_pairs
            ]
        )


def _split_feature_blocks(values: np.ndarray) -> list[np.ndarray]:
    return np.split(
        values, range(HESSIAN_BLOCK_SIZE, values.shape[-1], HESSIAN_BLOCK_SIZE), axis=-1
    )


def _invert_hessian(hessian: np.ndarray) -> np.ndarray:
    """Invert a Hessian, normalising its diagonal to remove feature scales and adding jitter to handle collinearity."""
    scale = np.sqrt(np.diag(hessian)) + 1e-150
    scales = np.outer(scale, scale)
    return np.linalg.inv(hessian / scales + 1e-10 * np.eye(len(hessian))) / scales


def _merge_sums(some: list, others: list) -> list:
    return list(map(np.add, some, others))


def _apply_penalty(
    probes: Sequence[_EvaluationRequest], total: tuple[int, list]
) -> tuple[int, float, np.ndarray, list]:
    """Add the L2 penalty to one fit's aggregated loss and derivatives, and invert its Hessian blocks."""
    fit_idx, (loss, gradient, *hessians) = total
    point = probes[fit_idx].point
    penalty = np.r_[0.0, np.full(len(point) - 1, 1 / probes[fit_idx].c)]
    inverses = [
        _invert_hessian(hess + np.diag(diag))
        for hess, diag in zip(hessians, _split_feature_blocks(penalty))
    ]
    return fit_idx, loss + penalty @ point**2 / 2, gradient + penalty * point, inverses


def _loss_derivatives(
    probes: Sequence[_EvaluationRequest], centre: np.ndarray, block: Block
) -> list[tuple[int, list]]:
    """Compute each fit's log loss, gradient and, if requested, diagonal Hessian blocks over one block of rows."""
    points, held_out, _, needs_hessian = map(np.array, zip(*probes))
    losses, gradients = np.zeros(len(points)), np.zeros(points.shape)
    hessians = {
        fit: [
            np.zeros((len(part), len(part)))
            for part in _split_feature_blocks(points[0])
        ]
        for fit in np.flatnonzero(needs_hessian)
    }
    chunk_size = (
        ROWS_PER_PRODUCT
        if len(hessians) < SPARSE_HESSIAN_THRESHOLD
        else ROWS_PER_SHARED_PRODUCT
    )
    for start in range(0, len(block.labels), chunk_size):
        rows = slice(start, start + chunk_size)
        signs = 1.0 - 2 * block.labels[rows]
        train_mask = block.folds[rows] != held_out[:, None]
        design = np.ones((len(signs), points.shape[1]), order="F")
        np.subtract(block.features.unpacked(rows).T, centre, out=design[:, 1:])
        neg_margins = signs * (points @ design.T)
        errors = sigmoid(neg_margins) * train_mask
        losses += (
            (np.maximum(neg_margins, 0) + np.log1p(np.exp(-np.abs(neg_margins))))
            * train_mask
        ).sum(axis=1)
        gradients += (signs * errors) @ design
        if hessians:
            for totals, parts in zip(
                hessians.values(),
                _hessian_diagonal_blocks(
                    design, errors[needs_hessian] * (1 - errors[needs_hessian])
                ),
            ):
                for total, part in zip(totals, parts):
                    total += part
    return [
        (fit, [losses[fit], gradients[fit], *hessians.get(fit, ())])
        for fit in range(len(points))
    ]


def _hessian_diagonal_blocks(
    design: np.ndarray, curvatures: np.ndarray
) -> list[tuple[np.ndarray, ...]]:
    """Compute each fit's diagonal Hessian blocks. Consecutive fits with identical ``curvatures`` share the result."""
    is_new = np.r_[True, (curvatures[1:] != curvatures[:-1]).any(axis=1)]
    gram_fn = (
        _dense_gram_matrices
        if is_new.sum() < SPARSE_HESSIAN_THRESHOLD
        else _sparse_gram_matrices
    )
    distinct = list(
        zip(
            *[
                gram_fn(part, curvatures[is_new])
                for part in _split_feature_blocks(design)
            ]
        )
    )
    return [distinct[idx] for idx in np.cumsum(is_new) - 1]


def _dense_gram_matrices(design: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute ``design.T @ diag(w) @ design`` for each row ``w`` of ``weights``."""
    weighted = (design * sqrt_weights[:, None] for sqrt_weights in np.sqrt(weights))
    return np.array([matrix.T @ matrix for matrix in weighted])


def _sparse_gram_matrices(design: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the same result as ``_dense_gram_matrices``, exploiting sparsity to sum far fewer terms.

    Flags, counts and imputed columns equal their mode in most rows. After subtracting it, a column's products need only
    its non-zero rows, which are selected once for all weights. The modes' contribution is added back at the end.
    """
    columns, row_count = design.T, len(design)
    modes = np.median(columns[:, :: row_count // ROWS_PER_GUESS + 1], axis=1)
    is_non_mode = columns != modes[:, None]
    counts = np.count_nonzero(is_non_mode, axis=1)
    is_dense = counts > row_count / 2
    order = np.argsort(-counts, kind="stable")
    modes[is_dense] = 0

    # Put a column of ones first, then the remaining columns from densest to sparsest.
    shifted = np.ones((row_count, len(order) + 1))
    for start in range(0, row_count, ROWS_PER_COPY):
        rows = slice(start, start + ROWS_PER_COPY)
        shifted[rows, 1:] = (columns[order, rows] - modes[order, None]).T
    dense_count = 1 + is_dense.sum()
    grams = np.zeros((len(weights), len(order) + 1, len(order) + 1))
    grams[:, :dense_count, :dense_count] = _dense_gram_matrices(
        np.asfortranarray(shifted[:, :dense_count]), weights
    )
    weights_by_row = weights.T.copy()
    for col_idx in range(dense_count, 1 + np.count_nonzero(counts)):
        rows = np.flatnonzero(is_non_mode[order[col_idx - 1]])
        submatrix = shifted[rows, : col_idx + 1]
        sums = (
            take_unchecked(weights_by_row, rows, 0) * submatrix[:, -1:]
        ).T @ submatrix
        grams[:, col_idx, : col_idx + 1] = grams[:, : col_idx + 1, col_idx] = sums

    positions = 1 + np.argsort(order)
    corrections = grams[:, 0, positions] + grams[:, 0, :1] * modes / 2
    restored = np.empty((len(weights), len(order), len(order)))
    for result, gram, correction in zip(restored, grams, corrections):
        result[:] = (
            take_unchecked(take_unchecked(gram, positions, 0), positions, 1)
            + np.c_[correction, modes] @ np.c_[modes, correction].T
        )
        # Clamp the diagonal so that cancellation cannot push a sum of squares below its rounding error.
        np.fill_diagonal(
            result,
            np.maximum(
                result.diagonal(), np.finfo(float).eps * gram.diagonal()[positions]
            ),
        )
    return restored
