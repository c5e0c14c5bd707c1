"""Log-bilinear model for next-symbol prediction, trained with noise-contrastive estimation (NCE).

See Mnih and Teh, "A Fast and Simple Algorithm for Training Neural Probabilistic Language Models" (2012). The
predicted embedding is the sum of the context embeddings, each multiplied by its position matrix. A symbol's score is
the sum of its log prior, its bias, and the dot product of its output embedding with the predicted embedding.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

SCORING_ROWS = 512


@dataclass(frozen=True)
class LogBilinear:
    """Log-bilinear model with parameters stored in one flat vector to simplify averaging across tasks."""

    prior: np.ndarray
    context: int
    dimensions: int
    parameters: np.ndarray

    @classmethod
    def initial(
        cls, prior: np.ndarray, context: int, dimensions: int, seed: int
    ) -> LogBilinear:
        """Create an untrained model that predicts ``prior`` for every context."""
        parameter_count = sum(map(math.prod, _shapes(len(prior), context, dimensions)))
        model = cls(prior, context, dimensions, np.zeros(parameter_count, np.float32))
        inputs, positions, _, _ = model.parts()
        inputs[:] = np.random.default_rng(seed).normal(0, 0.1, inputs.shape)
        positions[:] = np.eye(dimensions)
        return model

    def parts(self) -> list[np.ndarray]:
        """Return views of the input embeddings, position matrices, output embeddings and biases."""
        shapes = _shapes(len(self.prior), self.context, self.dimensions)
        flat_views = np.split(
            self.parameters, np.cumsum([math.prod(shape) for shape in shapes[:-1]])
        )
        return [view.reshape(shape) for view, shape in zip(flat_views, shapes)]

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return each target's natural log probability, normalised over all symbols. ``contexts`` has a row per lag."""
        inputs, positions, outputs, biases = self.parts()
        tables = inputs @ positions
        offsets = (biases + np.log(self.prior)).astype(np.float32)[:, None]
        log_probs = np.empty(len(targets))
        for start in range(0, len(targets), SCORING_ROWS):
            rows = slice(start, start + SCORING_ROWS)
            logits = outputs @ _predicted(tables, contexts[:, rows]).T
            logits += offsets
            logits -= logits.max(axis=0)
            log_probs[rows] = logits[targets[rows], np.arange(logits.shape[1])]
            log_probs[rows] -= np.log(np.exp(logits, out=logits).sum(axis=0))
        return log_probs

    def gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean NCE loss, given ``noise`` samples drawn from the prior.

        The prior is both the noise distribution and a term of the score, so it cancels from the log-odds.
        """
        inputs, positions, outputs, biases = self.parts()
        n_symbols = len(self.prior)
        log_odds = biases - np.float32(math.log(len(noise)))
        predicted = _predicted(inputs @ positions, contexts)
        target_embeddings = outputs.take(targets, axis=0)
        target_errors = (
            _sigmoid(
                np.einsum("ij,ij->i", predicted, target_embeddings) + log_odds[targets]
            )
            - 1
        )
        noise_errors = _sigmoid(outputs[noise] @ predicted.T + log_odds[noise, None])

        grad_predicted = (
            target_errors[:, None] * target_embeddings + noise_errors.T @ outputs[noise]
        )
        grad_tables = np.array(
            [_sum_rows(grad_predicted, context, n_symbols) for context in contexts]
        )
        grad_outputs = _sum_rows(target_errors[:, None] * predicted, targets, n_symbols)
        np.add.at(grad_outputs, noise, noise_errors @ predicted)
        grad_biases = np.bincount(targets, target_errors, n_symbols) + np.bincount(
            noise, noise_errors.sum(axis=1), n_symbols
        )
        grad_inputs = (grad_tables @ positions.transpose(0, 2, 1)).sum(axis=0)
        grads = [grad_inputs, inputs.T @ grad_tables, grad_outputs, grad_biases]
        return np.concatenate([grad.ravel() for grad in grads], dtype=np.float32) / len(
            targets
        )


def _shapes(n_symbols: int, context: int, dimensions: int) -> list[tuple[int, ...]]:
    return [
        (n_symbols, dimensions),
        (context, dimensions, dimensions),
        (n_symbols, dimensions),
        (n_symbols,),
    ]


def _predicted(tables: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    predicted = tables[0].take(contexts[0], axis=0)
    for table, context in zip(tables[1:], contexts[1:]):
        predicted += table.take(context, axis=0)
    return predicted


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _sum_rows(rows: np.ndarray, group_ids: np.ndarray, n_groups: int) -> np.ndarray:
    width = rows.shape[1]
    flat_indices = (
        np.arange(n_groups * width).reshape(n_groups, width).take(group_ids, axis=0)
    )
    sums = np.zeros(n_groups * width, np.float32)
    np.add.at(sums, flat_indices.ravel(), rows.ravel())
    return sums.reshape(n_groups, width)
