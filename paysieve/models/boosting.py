"""Second-order gradient boosting on the logistic loss (Chen and Guestrin, 2016).

A row with predicted probability ``p`` has gradient ``p - label`` and weight (Hessian) ``p * (1 - p)``. A leaf with
sums ``G`` and ``H`` updates its rows' log odds by ``-learning_rate * G / (H + leaf_penalty)``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.sql import SparkSession

from paysieve.models import grids
from paysieve.models.arrays import take_unchecked, concat_ranges, mix_hashes, sigmoid
from paysieve.models.binning import MAX_BINS
from paysieve.models.columns import BitPlanes
from paysieve.models.growth import BinnedRows, fit_batches, grow
from paysieve.models.scoring import Model
from paysieve.models.splitting import HistogramLayout, GrowthRule
from paysieve.models.training import CACHE_LEVEL, Block, TrainingSet, Trial
from paysieve.models.trees import LEAF, TreeNodes, NodePartition, load_trees, save_trees
from paysieve.sources import files
from paysieve.sources.outputs import Version

# Hyperparameter grid for random search (480 combinations).
GRID = {
    "feature_share": (0.3, 0.4, 0.5, 0.7),
    "min_split_gain": (0.0, 0.1, 0.2, 0.3, 0.4),
    "max_depth": (1, 6, 12, 18, 24, 30),
    "min_leaf_weight": (1, 3, 5, 7),
}

# Gradients and Hessians are fixed-point multiples of 1 / FIXED_POINT_SCALE, so 64-bit sums can hold 8e12 rows.
FIXED_POINT_SCALE = 2**20

ROWS_PER_STEP = 2**14

# Number of fits that share each pass over the data. An interrupted search loses only the batches in progress.
FITS_PER_BATCH = 30
UPDATES_PER_CHECKPOINT = 12

_TREE_DTYPE = np.dtype(
    [
        *[(name, np.int32) for name in ("held_out", "max_depth", "features_tried")],
        *[
            (name, float)
            for name in (
                "min_leaf_weight",
                "min_split_gain",
                "learning_rate",
                "leaf_penalty",
            )
        ],
        ("draw", np.uint64),
    ]
)


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. Split gain is the children's summed ``G^2 / (H + leaf_penalty)`` minus the parent's.

    Each tree samples ``feature_share`` of the features and splits on the edges of up to ``max_bins`` quantile bins.
    """

    max_depth: int = 6
    min_leaf_weight: int = 1
    min_split_gain: float = 0.0
    feature_share: float = 1.0
    trees: int = 100
    learning_rate: float = 0.3
    leaf_penalty: float = 1.0
    seed: int = grids.SEED
    max_bins: int = MAX_BINS

    def __post_init__(self) -> None:
        if (
            min(self.trees, self.max_depth) < 1
            or self.leaf_penalty <= 0
            or not 0 < self.feature_share <= 1
        ):
            raise ValueError(
                "trees, max_depth and leaf_penalty must be positive, and feature_share in (0, 1]."
            )


@dataclass(frozen=True)
class BoostedModel(Model):
    """An ensemble that adds the leaf values of a range of ``trees`` in a node table to the ``prior`` log odds."""

    pieces: tuple[NodePartition, ...]
    feature_count: int
    trees: range
    prior: float

    def contribution(self, piece: TreeNodes, features: np.ndarray) -> np.ndarray:
        return self.contributions([self], piece, features)[0]

    @classmethod
    def contributions(
        cls, models: Sequence[BoostedModel], piece: TreeNodes, features: np.ndarray
    ) -> np.ndarray:
        router = piece.router()
        return np.array(
            [
                piece.summed_values(router.leaves(piece.roots(model.trees), features))
                for model in models
            ]
        )

    def link(self, total: np.ndarray) -> np.ndarray:
        return sigmoid(self.prior + total)

    def save(self, version: Version) -> None:
        save_trees(self, version)

    @classmethod
    def load(cls, version: Version) -> BoostedModel:
        return cls(**load_trees(version))


def candidates(
    count: int = grids.CANDIDATE_COUNT, seed: int = grids.SEED
) -> list[BoostingSettings]:
    """Return candidate settings for a random search, in sampling order."""
    return [BoostingSettings(**params) for params in grids.draw(GRID, count, seed)]


def fit_trials(
    training: TrainingSet, trials: Sequence[Trial]
) -> Iterator[dict[Trial, BoostedModel]]:
    """Fit all trials, yielding each batch of models as it completes."""

    def estimate_depth(trial: Trial) -> float:
        return min(
            trial.settings.max_depth, 20 / max(trial.settings.min_leaf_weight, 1) ** 0.5
        )

    # A round takes one pass per level of its deepest tree, so batch fits of similar depth together.
    sorted_trials = sorted(
        trials, key=lambda trial: (-estimate_depth(trial), trial.settings.feature_share)
    )
    return fit_batches(
        training, [[trial] for trial in sorted_trials], FITS_PER_BATCH, _fit_batch
    )


def _fit_batch(
    rows: BinnedRows, batch: Sequence[Sequence[Trial]]
) -> dict[Trial, BoostedModel]:
    trials = [trial for (trial,) in batch]
    priors = [rows.training.prior_log_odds(trial.held_out) for trial in trials]
    rounds = max(trial.settings.trees for trial in trials)
    make_model = partial(
        BoostedModel,
        rows.store(_boost(rows, trials, priors, rounds)),
        rows.training.feature_count,
    )
    return {
        trial: make_model(
            range(trial_idx * rounds, trial_idx * rounds + trial.settings.trees), prior
        )
        for trial_idx, (trial, prior) in enumerate(zip(trials, priors))
    }


def _boost(
    rows: BinnedRows, trials: Sequence[Trial], priors: Sequence[float], rounds: int
) -> Iterator[TreeNodes]:
    """Grow one tree per trial in each round. Tree IDs for the trial at index ``n`` start at ``n * rounds``."""
    state = _CheckpointedRDD(
        rows.training.spark, rows.blocks.map(partial(_ScoredBlock.of, priors))
    )
    try:
        for round_idx in range(rounds):
            rule = _BoostingRule(
                _init_round_trees(rows, trials, round_idx),
                rows.binning.widths,
                rows.binning.median,
            )
            for piece in grow(
                state.cached_with(partial(_ScoredBlock.indexed, rule=rule)), rule
            ):
                state.update(partial(_ScoredBlock.corrected, piece=piece))
                yield piece._replace(tree=piece.tree * rounds + round_idx)
    finally:
        state.release()


def _init_round_trees(
    rows: BinnedRows, trials: Sequence[Trial], round_idx: int
) -> np.ndarray:
    def to_record(trial: Trial) -> tuple:
        params = vars(trial.settings) | {
            "held_out": trial.held_out,
            "features_tried": max(
                1, int(trial.settings.feature_share * rows.training.feature_count)
            ),
            "draw": trial.settings.seed,
        }
        return tuple(params[name] for name in _TREE_DTYPE.names)

    trees = np.array([to_record(trial) for trial in trials], _TREE_DTYPE)
    trees["draw"] = mix_hashes(mix_hashes(trees["draw"]) + np.uint64(round_idx))
    return trees


class _CheckpointedRDD:
    """An iteratively updated RDD that is cached and periodically checkpointed, as in MLlib's boosting."""

    def __init__(self, spark: SparkSession, rows: RDD) -> None:
        self.spark, self.rows = spark, rows
        self._kept: list[RDD] = []
        self._in_use: RDD | None = None
        self._is_updated = False
        self._version = 0

    def cached_with(self, transform: Callable) -> RDD:
        """Apply ``transform`` and cache the result for reuse. The previous call's RDD must already be materialised."""
        self._release(keep=1)
        self.rows = self.rows.map(transform)
        self._in_use = self._cache()
        return self._in_use

    def update(self, transform: Callable) -> None:
        """Apply ``transform`` lazily. Any pending update is materialised first, so no task is sent two updates."""
        if self._is_updated:
            self._cache().count()
            if self._kept[-2] is not self._in_use:
                self._kept[-2].unpersist()
        self.rows, self._is_updated = self.rows.map(transform), True

    def release(self) -> None:
        """Remove all caches and checkpoints created by this object."""
        self._release(keep=0)

    def _cache(self) -> RDD:
        self._kept.append(self.rows.persist(CACHE_LEVEL))
        self._version, self._is_updated = self._version + 1, False
        if self._version % UPDATES_PER_CHECKPOINT == 0:
            self.rows.checkpoint()
        return self.rows

    def _release(self, keep: int) -> None:
        checkpoints = [rdd for rdd in self._kept if rdd.isCheckpointed()]
        retained = checkpoints[-1:] + self._kept[-1:] if keep else []
        for rdd in [rdd for rdd in self._kept if rdd not in retained]:
            self._kept.remove(rdd.unpersist())
            if rdd in checkpoints:
                files.delete_owned_folder(self.spark, rdd.getCheckpointFile())


class _ScoredBlock(NamedTuple):
    """A block of binned rows with per-fit ``log_odds`` and a sparse index for each active feature-sampling seed.

    Trees that share a seed are grouped into tiers by feature count. An index is rebuilt only when a round samples
    different features.
    """

    labels: np.ndarray
    folds: np.ndarray
    features: BitPlanes
    log_odds: np.ndarray
    indexes: Sequence[_SparseIndex] = ()
    index_of_tree: np.ndarray | None = None
    tier_of_tree: np.ndarray | None = None

    @classmethod
    def of(cls, priors: Sequence[float], block: Block) -> _ScoredBlock:
        log_odds = np.repeat(
            np.array(priors, np.float32)[:, None], len(block.labels), axis=1
        )
        return cls(block.labels, block.folds, BitPlanes.of(block.features), log_odds)

    def corrected(self, piece: TreeNodes) -> _ScoredBlock:
        roots = piece.roots(range(len(self.log_odds)))
        log_odds = self.log_odds.copy()
        codes = self.features.unpacked(piece.feature[piece.left != LEAF])
        for tree, leaves in zip(piece.tree[roots], piece.router().leaves(roots, codes)):
            log_odds[tree] += take_unchecked(piece.value, leaves)
        return self._replace(log_odds=log_odds)

    def indexed(self, rule: _BoostingRule) -> _ScoredBlock:
        seeds, index_of_tree = np.unique(rule.trees["draw"], return_inverse=True)
        index_cache = {index.uses.tobytes(): index for index in self.indexes}
        indexes = []
        tier_of_tree = np.zeros_like(index_of_tree)
        for seed in seeds:
            tree_ids = np.flatnonzero(rule.trees["draw"] == seed)
            _, first_per_tier, tier_of_tree[tree_ids] = np.unique(
                rule.trees["features_tried"][tree_ids], True, True
            )
            sampled_features = rule.cells(
                tree_ids[first_per_tier], np.full(len(first_per_tier), seed)
            ).feature
            use_counts = np.bincount(sampled_features, minlength=len(rule.widths))
            indexes.append(
                index_cache.get(use_counts.tobytes())
                or _SparseIndex.of(self.features, use_counts, rule)
            )
        return self._replace(
            indexes=indexes, index_of_tree=index_of_tree, tier_of_tree=tier_of_tree
        )


class _SparseIndex(NamedTuple):
    """A CSR-style index of each row's histogram cells, excluding median bins. ``starts`` holds the row offsets.

    Each tier includes the features of earlier tiers. A feature's cells begin at ``first_cell``, and features used by
    the most tiers (``uses``) come first, so a tier reads only a prefix of a row's ``bins``, of length ``sizes``.
    """

    uses: np.ndarray
    first_cell: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    bins: np.ndarray

    @classmethod
    def of(
        cls, planes: BitPlanes, use_counts: np.ndarray, rule: _BoostingRule
    ) -> _SparseIndex:
        features = np.argsort(-use_counts, kind="stable")[
            : np.count_nonzero(use_counts)
        ]
        widths = rule.widths[features]
        median = rule.median[features]
        first_cell = np.zeros_like(use_counts)
        first_cell[features] = np.cumsum(widths) - widths
        columns = planes.unpacked(features).T[features]
        is_non_median = columns != median[:, None]
        size_dtype = np.min_scalar_type(len(features))
        tier_ends = [
            np.count_nonzero(use_counts >= min_uses)
            for min_uses in range(use_counts.max(), 0, -1)
        ]
        sizes = np.array(
            [
                is_non_median[:end].view(np.uint8).sum(axis=0, dtype=size_dtype)
                for end in tier_ends
            ]
        )
        codes = np.ascontiguousarray(columns.T)
        cells = codes + first_cell[features].astype(np.min_scalar_type(widths.sum()))
        starts = np.cumsum(sizes[-1], dtype=np.intp) - sizes[-1]
        return cls(
            use_counts,
            first_cell,
            starts,
            sizes,
            take_unchecked(cells, np.flatnonzero(codes != median)),
        )

    def add_to(
        self,
        sums: np.ndarray,
        rows: np.ndarray,
        tiers: np.ndarray,
        offsets: np.ndarray,
        values: np.ndarray,
    ) -> None:
        """Scatter-add each row's value into ``sums`` at ``offset + bin`` for each of the row's bins in its tier.

        Rows are sorted by bin count, so the rows that have a k-th bin always form a contiguous suffix.
        """
        for start in range(0, len(rows), ROWS_PER_STEP):
            chunk = slice(start, start + ROWS_PER_STEP)
            sizes = take_unchecked(
                self.sizes, tiers[chunk] * len(self.starts) + rows[chunk]
            )
            order = start + np.argsort(sizes, kind="stable")
            row_start = take_unchecked(self.starts, take_unchecked(rows, order))
            offset = take_unchecked(offsets, order)
            value = take_unchecked(values, order)
            for k, first in enumerate(np.cumsum(np.bincount(sizes))[:-1].tolist()):
                np.add.at(
                    sums,
                    offset[first:] + take_unchecked(self.bins[k:], row_start[first:]),
                    value[first:],
                )


def _gradient_and_weight(log_odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return each row's fixed-point gradient and Hessian as a complex number, so one scatter-add accumulates both."""
    probability = sigmoid(log_odds)
    grad_hess = np.empty(len(labels), complex)
    grad_hess.real = np.rint((probability - labels) * FIXED_POINT_SCALE)
    grad_hess.imag = np.rint(probability * (1 - probability) * FIXED_POINT_SCALE)
    return grad_hess


class _BoostingRule(GrowthRule):
    """A growth rule based on gradient and Hessian sums. All nodes of a tree use the same feature subset.

    Most values are zeros or unset flags, so histograms accumulate only non-median bins and derive each feature's
    median bin by subtraction.
    """

    measures = 2
    size_measure = 1
    shares_features = True

    def child_draw(self, draw: np.ndarray, side: np.ndarray) -> np.ndarray:
        return draw

    def histogram(
        self,
        block: _ScoredBlock,
        row: np.ndarray,
        node: np.ndarray,
        tree: np.ndarray,
        cells: HistogramLayout,
    ) -> np.ndarray:
        tree_of_row = take_unchecked(tree.astype(np.intp), node)
        grad_hess = _gradient_and_weight(
            take_unchecked(block.log_odds, tree_of_row * len(block.labels) + row),
            take_unchecked(block.labels, row),
        )
        sums = np.zeros(cells.count, complex)
        totals = np.zeros(len(tree), complex)
        np.add.at(totals, node, grad_hess)
        node_starts = cells.start[cells.first_segment[:-1]]
        index_ids = block.index_of_tree[tree]
        scatter_args = (
            row,
            take_unchecked(block.tier_of_tree, tree_of_row),
            take_unchecked(node_starts, node),
            grad_hess,
        )
        for index_id, index in enumerate(block.indexes):
            selection = (
                take_unchecked(index_ids, node) == index_id
                if len(block.indexes) > 1
                else slice(None)
            )
            index.add_to(sums, *[column[selection] for column in scatter_args])
        first_cells = np.array([index.first_cell for index in block.indexes])[
            index_ids[cells.node], cells.feature
        ]
        sums = take_unchecked(
            sums, concat_ranges(node_starts[cells.node] + first_cells, cells.width)
        )
        sums[cells.start + self.median[cells.feature]] = totals[
            cells.node
        ] - np.add.reduceat(sums, cells.start)
        return np.array([sums.real, sums.imag], np.int64)

    def least_size(self, tree: np.ndarray) -> np.ndarray:
        return np.maximum(
            self.trees["min_leaf_weight"][tree] * FIXED_POINT_SCALE, 1
        ).astype(np.int64)

    def cost(self, statistics: np.ndarray, tree: np.ndarray) -> np.ndarray:
        gradient, hessian = statistics / FIXED_POINT_SCALE
        return -gradient * gradient / (hessian + self.trees["leaf_penalty"][tree])

    def least_gain(self, tree: np.ndarray) -> np.ndarray:
        return np.maximum(self.trees["min_split_gain"][tree], 1e-6)

    def may_split(self, statistics: np.ndarray, tree: np.ndarray) -> np.ndarray:
        return (
            statistics[1] >= 2 * FIXED_POINT_SCALE * self.trees["min_leaf_weight"][tree]
        )

    def value_and_size(
        self, statistics: np.ndarray, tree: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        gradient, hessian = statistics / FIXED_POINT_SCALE
        return (
            -self.trees["learning_rate"][tree]
            * gradient
            / (hessian + self.trees["leaf_penalty"][tree]),
            hessian,
        )
