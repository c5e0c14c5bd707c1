"""A generalised additive classifier with pairwise interactions, represented as lookup tables.

See Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions" (2013). Features are
discretised into quantile bins. Cyclic boosting fits a shallow tree to one feature at a time and adds it to that
feature's table. The feature pairs that best explain the residuals are then boosted into two-dimensional tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters: main-effect and interaction bins, number of pairs, boosting cycles, depth and learning rate."""

    bins: int = 64
    pair_bins: int = 16
    pairs: int = 6
    cycles: int = 40
    depth: int = 2
    learning_rate: float = 0.1


@dataclass(frozen=True)
class Term:
    """Lookup table of log-odds contributions for a feature or feature pair, with one axis per feature."""

    features: tuple[int, ...]
    borders: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def empty(cls, features: tuple[int, ...], all_bin_edges: list[np.ndarray]) -> Term:
        """Create a term with a zero-initialised table."""
        bin_edges = tuple(all_bin_edges[feature] for feature in features)
        return cls(
            features, bin_edges, np.zeros([len(edges) + 1 for edges in bin_edges])
        )

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(edges, rows[:, feature])
            for feature, edges in zip(self.features, self.borders)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """Binary classifier whose log-odds are an intercept plus a sum of terms."""

    intercept: float
    terms: list[Term]

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        settings: BoostingSettings = BoostingSettings(),
    ) -> AdditiveModel:
        """Fit by minimising logistic loss. For empty or single-class data, predict the smoothed positive rate."""
        num_positives = int(labels.sum())
        intercept = float(
            np.log((num_positives + 1) / (len(labels) - num_positives + 1))
        )
        if num_positives in (0, len(labels)):
            return cls(intercept, [])
        log_odds = np.full(len(labels), intercept)

        bin_edges = [_compute_bin_edges(column, settings.bins) for column in rows.T]
        main_effects = [
            Term.empty((feature,), bin_edges) for feature in range(len(bin_edges))
        ]
        _boost(main_effects, rows, labels, log_odds, settings)

        bin_edges = [
            _compute_bin_edges(column, settings.pair_bins) for column in rows.T
        ]
        derivatives = _derivatives(labels, log_odds)

        def compute_gain(term: Term) -> float:
            sums = _histogram(term, term.cells(rows), derivatives)
            return float((_fit_tree(sums, settings.depth) * sums[0]).sum())

        candidates = [
            Term.empty(pair, bin_edges)
            for pair in combinations(range(len(bin_edges)), 2)
        ]
        interactions = sorted(candidates, key=compute_gain, reverse=True)[
            : settings.pairs
        ]
        _boost(interactions, rows, labels, log_odds, settings)
        return cls(intercept, main_effects + interactions)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        log_odds = np.full(len(rows), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(rows))
        return _sigmoid(log_odds)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute bin edges near the quantiles, each at the midpoint of two consecutive distinct values."""
    distinct = np.unique(values)
    lower_idx = np.unique(
        np.searchsorted(
            distinct,
            np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower"),
        )
    )
    lower_idx = lower_idx[lower_idx < len(distinct) - 1]
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _derivatives(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    probabilities = _sigmoid(log_odds)
    return labels - probabilities, probabilities * (1 - probabilities)


def _histogram(
    term: Term, cells: np.ndarray, derivatives: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    return np.array(
        [
            np.bincount(cells, weights, term.table.size).reshape(term.table.shape)
            for weights in derivatives
        ]
    )


def _boost(
    terms: list[Term],
    rows: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    settings: BoostingSettings,
) -> None:
    """Run cyclic boosting over the terms, updating their tables and ``log_odds`` in place."""
    term_cells = [(term, term.cells(rows)) for term in terms]
    for term, cells in term_cells * settings.cycles:
        step = settings.learning_rate * _fit_tree(
            _histogram(term, cells, _derivatives(labels, log_odds)), settings.depth
        )
        np.add(term.table, step, out=term.table)
        log_odds += step.take(cells)


def _fit_tree(sums: np.ndarray, depth: int) -> np.ndarray:
    """Fit a shallow tree to per-cell residual and Hessian sums, and return the Newton step for each cell."""
    return (
        _fit_interval_tree(sums, depth) if sums.ndim == 2 else _fit_quadrant_tree(sums)
    )


def _structure_score(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + LEAF_PENALTY)


def _compute_leaf_values(sums: np.ndarray) -> np.ndarray:
    return np.full(sums.shape[1:], sums[0].sum() / (sums[1].sum() + LEAF_PENALTY))


def _fit_interval_tree(sums: np.ndarray, depth: int) -> np.ndarray:
    if depth == 0 or sums.shape[1] == 1:
        return _compute_leaf_values(sums)
    left_sums = sums.cumsum(axis=1)
    split_idx = 1 + np.argmax(
        (_structure_score(left_sums) + _structure_score(left_sums[:, -1:] - left_sums))[
            :-1
        ]
    )
    return np.concatenate(
        [
            _fit_interval_tree(child, depth - 1)
            for child in np.split(sums, [split_idx], axis=1)
        ]
    )


def _fit_quadrant_tree(sums: np.ndarray) -> np.ndarray:
    """Fit one split per axis, chosen jointly because a pure interaction has no gain from either split alone."""
    top_left = sums.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    scores = sum(
        map(
            _structure_score,
            [top_left, top - top_left, left - top_left, total - top - left + top_left],
        )
    )
    row_split, col_split = np.add(np.unravel_index(scores.argmax(), scores.shape), 1)
    halves = np.split(sums, [row_split], axis=1)
    return np.block(
        [
            [_compute_leaf_values(leaf) for leaf in np.split(half, [col_split], axis=2)]
            for half in halves
        ]
    )
