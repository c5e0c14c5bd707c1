"""Histogram layout and split selection for tree training.

A node is *open* until its split has been chosen. All statistics are integers, so their sums, and therefore the trees,
do not depend on row partitioning or task completion order.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from paysieve.models.arrays import take_unchecked, mix_hashes
from paysieve.models.training import Block


class HistogramLayout(NamedTuple):
    """The layout of a flat histogram: a segment of bins at offset ``start`` per ``node`` and sampled ``feature``."""

    node: np.ndarray
    feature: np.ndarray
    start: np.ndarray
    width: np.ndarray
    first_segment: np.ndarray
    count: int

    @property
    def per_node(self) -> np.ndarray:
        """The number of histogram cells for each node."""
        return np.add.reduceat(self.width, self.first_segment[:-1])


class Splits(NamedTuple):
    """The ``total`` statistics and best split of each open node. ``gain`` is 0 if the node has no valid split."""

    total: np.ndarray
    left: np.ndarray
    feature: np.ndarray
    bin: np.ndarray
    gain: np.ndarray


@dataclass(frozen=True)
class GrowthRule(ABC):
    """Base class for the algorithm-specific parts of tree training.

    ``trees`` is a record array of the trees that are trained together. It has at least ``held_out``, ``max_depth``,
    ``features_tried`` and ``draw``, the seed for feature sampling at the root.
    Statistics are arrays with one row per measure, such as row count and fraud count.
    If ``shares_features`` is set, all nodes of a tree use the same features, so sibling histograms sum to their
    parent's.
    """

    trees: np.ndarray
    widths: np.ndarray
    median: np.ndarray

    measures = 0
    size_measure = 0
    shares_features = False

    def twin_roots(self) -> np.ndarray:
        """Return a deduplication key per tree, equal only for the same rows, statistics and sampled features."""
        return np.arange(len(self.trees))

    @abstractmethod
    def child_draw(self, seeds: np.ndarray, side: np.ndarray) -> np.ndarray:
        """Derive each child node's seed from its parent's."""

    @abstractmethod
    def histogram(
        self,
        block: Block,
        row_idx: np.ndarray,
        node_idx: np.ndarray,
        tree_ids: np.ndarray,
        layout: HistogramLayout,
    ) -> np.ndarray:
        """Aggregate the statistics of the selected rows of a block into a histogram with the given ``layout``.

        ``node_idx`` gives the node of each row, and ``tree_ids`` the tree of each node.
        """

    @abstractmethod
    def least_size(self, tree_ids: np.ndarray) -> np.ndarray:
        """Return the minimum size of each child of a split, as measured by ``size_measure``."""

    @abstractmethod
    def cost(self, statistics: np.ndarray, tree_ids: np.ndarray) -> np.ndarray:
        """Return each node's cost as a leaf. The gain of a split is the reduction in cost."""

    @abstractmethod
    def least_gain(self, tree_ids: np.ndarray) -> np.ndarray | float:
        """Return the gain threshold that a split must exceed."""

    @abstractmethod
    def may_split(self, statistics: np.ndarray, tree_ids: np.ndarray) -> np.ndarray:
        """Return whether each node is eligible for splitting."""

    @abstractmethod
    def value_and_size(
        self, statistics: np.ndarray, tree_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's leaf value and size."""

    def cells(self, tree_ids: np.ndarray, seeds: np.ndarray) -> HistogramLayout:
        """Sample each node's features by taking those with the lowest hashes, and build the histogram layout."""
        salts = mix_hashes(np.arange(len(self.widths))).astype(np.uint32) | np.uint32(1)
        hashes = (seeds.astype(np.uint32) | np.uint32(1))[:, None] * salts
        hashes = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        sample_sizes = self.trees["features_tried"][tree_ids]
        hash_cutoffs = np.sort(hashes, axis=1)[
            np.arange(len(sample_sizes)), sample_sizes - 1
        ]
        node_idx, feature_idx = np.divmod(
            np.flatnonzero(hashes <= hash_cutoffs[:, None]), len(salts)
        )
        width = self.widths[feature_idx]
        first_segment = np.searchsorted(node_idx, np.arange(len(sample_sizes) + 1))
        return HistogramLayout(
            node_idx,
            feature_idx,
            np.cumsum(width) - width,
            width,
            first_segment,
            int(width.sum()),
        )

    def best_splits(
        self, tree_ids: np.ndarray, layout: HistogramLayout, histogram: np.ndarray
    ) -> Splits:
        """Choose each node's best split from its histogram over all rows. Ties go to the first feature and bin."""
        segment_sums = np.add.reduceat(histogram, layout.start, axis=1)
        total = take_unchecked(segment_sums, layout.first_segment[:-1], 1)
        cells_per_node = layout.per_node
        left = histogram.copy()
        left[:, layout.start[1:]] -= segment_sums[:, :-1]
        np.cumsum(left, axis=1, out=left)

        min_size = self.least_size(tree_ids)
        size = left[self.size_measure]
        max_size = total[self.size_measure] - min_size
        is_valid_size = (size >= np.repeat(min_size, cells_per_node)) & (
            size <= np.repeat(max_size, cells_per_node)
        )
        cell_idx = np.flatnonzero(
            is_valid_size & (np.bitwise_or.reduce(histogram) != 0)
        )
        node_idx = take_unchecked(
            np.repeat(np.arange(len(cells_per_node)), cells_per_node), cell_idx
        )
        cell_tree_ids = take_unchecked(tree_ids.astype(np.intp), node_idx)
        left = take_unchecked(left, cell_idx, 1)
        right = take_unchecked(total, node_idx, 1) - left
        gain = (
            self.cost(total, tree_ids)[node_idx]
            - self.cost(left, cell_tree_ids)
            - self.cost(right, cell_tree_ids)
        )
        best_gain = np.zeros(len(tree_ids))
        np.maximum.at(best_gain, node_idx, gain)
        best_gain[
            (best_gain <= self.least_gain(tree_ids)) | ~self.may_split(total, tree_ids)
        ] = 0

        best_candidates = np.flatnonzero((gain == best_gain[node_idx]) & (gain > 0))
        split_nodes, first_idx = np.unique(node_idx[best_candidates], return_index=True)
        best_idx = best_candidates[first_idx]
        segment_idx = (
            np.searchsorted(layout.start, cell_idx[best_idx], side="right") - 1
        )
        splits = Splits(
            total,
            np.zeros_like(total),
            np.zeros(len(best_gain), np.int32),
            np.zeros(len(best_gain), np.uint8),
            best_gain,
        )
        splits.left[:, split_nodes] = left[:, best_idx]
        splits.feature[split_nodes] = layout.feature[segment_idx]
        splits.bin[split_nodes] = cell_idx[best_idx] - layout.start[segment_idx]
        return splits
