"""Brute-force reference models for validating the distributed implementations on small in-memory data."""

from collections.abc import Callable

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def logistic_objective(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    intercept: float,
    c: float,
) -> float:
    log_odds = features @ weights + intercept
    return (
        c * (np.logaddexp(0, log_odds) - labels * log_odds).sum()
        + weights @ weights / 2
    )


def minimize_logistic_objective(
    features: np.ndarray, labels: np.ndarray, c: float
) -> tuple[np.ndarray, float]:
    """Return the weights and intercept that minimise the objective, using damped Newton steps with the full Hessian."""
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 1
    design = np.c_[np.ones(len(labels)), (features - mean) / scale]
    penalty = np.r_[0, 1 / (c * scale**2)]
    coefs = np.zeros(design.shape[1])
    for damping in [0.3] * 8 + [1] * 12:
        probabilities = sigmoid(design @ coefs)
        hessian = (design.T * probabilities * (1 - probabilities)) @ design + np.diag(
            penalty
        )
        coefs -= damping * np.linalg.solve(
            hessian, (probabilities - labels) @ design + penalty * coefs
        )
    return coefs[1:] / scale, coefs[0] - coefs[1:] / scale @ mean


def build_greedy_tree_leaves(
    features: np.ndarray,
    rows: np.ndarray,
    depth: int,
    cost: Callable,
    is_valid_split: Callable,
    min_gain: float,
) -> list[np.ndarray]:
    """Grow a tree by trying every feature and threshold at each node, and return the row indices of each leaf."""
    best_gain, best_children = min_gain, None
    for column in features[rows].T if depth else ():
        for threshold in np.unique(column)[:-1]:
            children = rows[column <= threshold], rows[column > threshold]
            if (
                is_valid_split(*children)
                and (gain := cost(rows) - cost(children[0]) - cost(children[1]))
                > best_gain
            ):
                best_gain, best_children = gain, children
    if best_children is None:
        return [rows]
    return [
        leaf
        for child in best_children
        for leaf in build_greedy_tree_leaves(
            features, child, depth - 1, cost, is_valid_split, min_gain
        )
    ]


def fit_predict_tree(features: np.ndarray, labels: np.ndarray, settings) -> np.ndarray:
    """Fit one classification tree without sampling and return its predicted probabilities for the training rows."""

    def impurity(rows: np.ndarray) -> float:
        row_count = len(rows)
        fraud_count = labels[rows].sum()
        if settings.criterion == "gini":
            return 2 * fraud_count * (row_count - fraud_count) / row_count
        return -sum(
            count * np.log(count / row_count)
            for count in (fraud_count, row_count - fraud_count)
            if count
        )

    def is_valid_split(left: np.ndarray, right: np.ndarray) -> bool:
        sizes = len(left), len(right)
        return (
            min(sizes) >= settings.min_leaf_rows
            and sum(sizes) >= settings.min_split_rows
        )

    probabilities = np.empty(len(labels))
    for leaf in build_greedy_tree_leaves(
        features,
        np.arange(len(labels)),
        settings.max_depth,
        impurity,
        is_valid_split,
        1e-9,
    ):
        probabilities[leaf] = labels[leaf].mean()
    return probabilities


def fit_predict_boosting(
    features: np.ndarray, labels: np.ndarray, settings
) -> np.ndarray:
    """Fit second-order gradient-boosted trees and return their predicted probabilities for the training rows."""
    log_odds = np.full(len(labels), np.log(labels.mean() / (1 - labels.mean())))
    gradient = np.empty(len(labels))
    hessian = np.empty(len(labels))

    def cost(rows: np.ndarray) -> float:
        return -(gradient[rows].sum() ** 2) / (
            hessian[rows].sum() + settings.leaf_penalty
        )

    def is_valid_split(left: np.ndarray, right: np.ndarray) -> bool:
        return (
            min(hessian[left].sum(), hessian[right].sum()) >= settings.min_leaf_weight
        )

    min_gain = max(settings.min_split_gain, 1e-6)
    for _ in range(settings.trees):
        probability = sigmoid(log_odds)
        gradient[:], hessian[:] = probability - labels, probability * (1 - probability)
        for leaf in build_greedy_tree_leaves(
            features,
            np.arange(len(labels)),
            settings.max_depth,
            cost,
            is_valid_split,
            min_gain,
        ):
            log_odds[leaf] -= (
                settings.learning_rate
                * gradient[leaf].sum()
                / (hessian[leaf].sum() + settings.leaf_penalty)
            )
    return sigmoid(log_odds)
