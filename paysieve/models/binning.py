"""Quantile binning of features. The bin edges are the candidate split thresholds for trees."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from paysieve.models.training import Block

MAX_BINS = 64
SKETCH_RANGES = 4096


class QuantileSketch(NamedTuple):
    """A summary of a feature in at most ``SKETCH_RANGES`` ranges of values that differ only in their low-order bits.

    As few bits as possible are ``dropped``, as in UDDSketch (Epicoco et al., 2020). Unlike a sampling sketch, it is
    independent of partitioning and merge order, so the resulting trees are too.
    """

    dropped: int
    lows: np.ndarray
    highs: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> QuantileSketch:
        """Build a sketch from an array of values."""
        distinct, counts = np.unique(values + 0.0, return_counts=True)
        return cls(0, distinct, distinct, counts)._collapsed()

    def merge(self, other: QuantileSketch) -> QuantileSketch:
        """Return a new sketch that combines this one with ``other``."""
        lows, highs, counts = map(np.concatenate, zip(self[1:], other[1:]))
        order = np.argsort(lows)
        return QuantileSketch(
            max(self.dropped, other.dropped), lows[order], highs[order], counts[order]
        )._collapsed()

    def _collapsed(self) -> QuantileSketch:
        bits = self.lows.view(np.uint64)
        dropped_bits = self.dropped
        bit_diffs = bits[1:] ^ bits[:-1]
        if len(bit_diffs) >= SKETCH_RANGES:
            dropped_bits = max(
                dropped_bits,
                int(
                    np.partition(bit_diffs, -SKETCH_RANGES)[-SKETCH_RANGES]
                ).bit_length(),
            )
        starts = np.flatnonzero(np.r_[True, bit_diffs >> np.uint64(dropped_bits) != 0])
        highs = np.maximum.reduceat(self.highs, starts)
        counts = np.add.reduceat(self.counts, starts)
        return QuantileSketch(dropped_bits, self.lows[starts], highs, counts)

    def bins(self, max_bins: int) -> tuple[np.ndarray, int]:
        """Return the edges of at most ``max_bins`` quantile bins and the index of the median bin.

        Each range's weight is capped at one bin's share of the rows, so a mostly zero feature keeps its resolution
        for non-zero values. Low-cardinality features get one bin per value.
        """
        bin_ids = np.arange(len(self.counts))
        total = self.counts.sum()
        if len(bin_ids) > max_bins:
            capped_counts = np.minimum(self.counts, total // max_bins + 1)
            bin_ids = (
                (np.cumsum(capped_counts) - capped_counts / 2)
                * max_bins
                // capped_counts.sum()
            )
        ends = np.flatnonzero(np.diff(bin_ids))
        lower = self.highs[ends]
        upper = self.lows[ends + 1]
        midpoints = lower / 2 + upper / 2
        return np.where(midpoints < upper, midpoints, lower), int(
            np.cumsum(self.counts)[ends].searchsorted(total / 2)
        )


@dataclass(frozen=True)
class Binning:
    """The ascending bin edges (``borders``) and ``median`` bin index of each feature."""

    borders: Sequence[np.ndarray]
    median: np.ndarray

    @classmethod
    def learn(cls, blocks: RDD[Block], max_bins: int = MAX_BINS) -> Binning:
        """Fit quantile bins in a single pass over all rows."""
        if not 2 <= max_bins <= 255:
            raise ValueError("max_bins must lie between 2 and 255.")
        sketches = blocks.map(
            lambda block: [
                QuantileSketch.of(values) for values in block.features.unpacked()
            ]
        )
        merged = sketches.treeReduce(
            lambda left, right: list(map(QuantileSketch.merge, left, right))
        )
        edges, median_bins = zip(*[sketch.bins(max_bins) for sketch in merged])
        return cls(edges, np.array(median_bins, np.uint8))

    @property
    def widths(self) -> np.ndarray:
        """The number of bins per feature."""
        return np.array([len(edges) + 1 for edges in self.borders])

    def encode(self, features: np.ndarray) -> np.ndarray:
        """Map each value to its bin index. A value on an edge belongs to the lower bin."""
        codes = np.empty(features.shape, np.uint8, order="F")
        for feature, edges in enumerate(self.borders):
            codes[:, feature] = np.searchsorted(edges, features[:, feature])
        return codes

    def upper_borders(self, features: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """Return the inclusive upper edge of each given bin."""
        flat_edges = np.concatenate([np.r_[edges, np.inf] for edges in self.borders])
        return flat_edges[(np.cumsum(self.widths) - self.widths)[features] + bins]
