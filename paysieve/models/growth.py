"""Distributed, level-wise training of many trees at once, without shuffling the training rows.

Each pass grows every unfinished tree by one level, as in PLANET (Panda et al., 2009). Tasks assign their rows to the
open nodes and build histograms, ``reduceByKey`` merges them, and the reducers choose the splits. MLlib uses the same
approach but trains one model at a time, so a hyperparameter search would repeat every pass 300 times. It also lacks
second-order boosting and a minimum node size for splitting.

The chosen splits are collected to the driver, and finished nodes are emitted whenever they fill a shard. When all nodes
of a tree use the same features, the histograms of the few largest nodes are also collected and cached. The next pass
then builds a histogram only for the smaller child of each, and derives the larger child's by subtraction.

Nodes of different trees are duplicates (``twins``) if their roots are equivalent and the same splits lead to them.
Duplicates have the same histogram, so it is computed once, and each of them chooses its own split from it.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from paysieve.models import trees
from paysieve.models.arrays import SparseSums, take_unchecked, concat_ranges
from paysieve.models.binning import Binning
from paysieve.models.paths import BIN_CODES, Paths
from paysieve.models.splitting import GrowthRule, Splits
from paysieve.models.training import CACHE_LEVEL, Block, TrainingSet, Trial
from paysieve.models.trees import LEAF, TreeNodes, NodePartition, write_node_partitions
from paysieve.workspace import run_as_completed

# A run is a contiguous range of open nodes sharing one histogram array, which is shuffled as a single value.
# These limits bound the memory used per task.
HISTOGRAM_BYTES_PER_RUN = 2**20
NODES_PER_RUN = 1024
TREES_PER_RUN = 10
RUNS_PER_PASS = 128
KEPT_HISTOGRAM_BYTES = 4 * 2**20
BYTES_PER_REDUCER = 32 * 2**20

# Every block builds a histogram per open node, so binned blocks are concatenated until they reach one of these sizes.
BINNED_BLOCK_ROWS = 2**17
BINNED_BLOCK_VALUES = 2**25

_NODE_DTYPE = np.dtype(
    [
        *[
            (name, np.int32)
            for name in ("tree", "depth", "parent", "left", "feature", "twins")
        ],
        *[
            ("threshold", np.uint8),
            ("draw", np.uint64),
            ("value", float),
            ("size", np.float32),
            ("gain", np.float32),
        ],
    ],
    align=True,
)


@dataclass(frozen=True)
class BinnedRows:
    """A training set as cached, column-major ``blocks`` in which feature values are replaced by bin indices."""

    training: TrainingSet
    binning: Binning
    blocks: RDD[Block]

    @classmethod
    @contextmanager
    def cached(cls, training: TrainingSet, max_bins: int) -> Iterator[BinnedRows]:
        """Bin the rows within their partitions and cache them for the duration of a ``with`` block."""
        if not training.feature_count:
            raise ValueError(
                "Trees need at least one feature, but no column survived preparation."
            )
        with ExitStack() as stack:
            raw_blocks = training.blocks().persist(CACHE_LEVEL)
            stack.callback(raw_blocks.unpersist)
            binning = Binning.learn(raw_blocks, max_bins)
            blocks = raw_blocks.mapPartitions(partial(_bin_blocks, binning)).persist(
                CACHE_LEVEL
            )
            stack.callback(blocks.unpersist)
            blocks.count()
            raw_blocks.unpersist()
            yield cls(training, binning, blocks)

    def store(self, pieces: Iterable[TreeNodes]) -> tuple[NodePartition, ...]:
        """Write trained nodes to a table, converting thresholds from bin indices to the original feature scale."""
        upper_borders = self.binning.upper_borders
        rescaled = (
            shard._replace(threshold=upper_borders(shard.feature, shard.threshold))
            for shard in pieces
        )
        return write_node_partitions(self.training.spark, rescaled)


def _bin_blocks(binning: Binning, raw: Iterable[Block]) -> Iterator[Block]:
    def concat_blocks(blocks: Sequence[Block]) -> Block:
        return Block(
            *[np.asfortranarray(np.concatenate(parts)) for parts in zip(*blocks)]
        )

    buffer, target_rows = [], min(
        BINNED_BLOCK_ROWS, BINNED_BLOCK_VALUES // len(binning.borders)
    )
    for block in raw:
        buffer.append(
            block._replace(features=binning.encode(block.features.unpacked().T))
        )
        if sum(len(block.labels) for block in buffer) >= target_rows:
            yield concat_blocks(buffer)
            buffer = []
    if buffer:
        yield concat_blocks(buffer)


def fit_batches[M](
    training: TrainingSet,
    groups: Sequence[Sequence[Trial]],
    batch_size: int,
    fit: Callable[[BinnedRows, Sequence[Sequence[Trial]]], dict[Trial, M]],
) -> Iterator[dict[Trial, M]]:
    """Run ``fit`` on batches of trial groups, a few at a time, and yield each batch's models as it completes."""
    training = training.spread()
    groups_by_max_bins = defaultdict(list)
    for group in groups:
        groups_by_max_bins[group[0].settings.max_bins].append(group)
    for max_bins, bin_groups in groups_by_max_bins.items():
        with BinnedRows.cached(training, max_bins) as rows:
            yield from run_as_completed(
                training.spark,
                [
                    partial(fit, rows, batch)
                    for batch in batched(bin_groups, batch_size)
                ],
            )


def grow(blocks: RDD, rule: GrowthRule) -> Iterator[TreeNodes]:
    """Grow the rule's trees to completion and yield them in shards of at most ``PIECE_NODES`` nodes.

    When the trees would exceed the shard size, the finished nodes are emitted and the open nodes are divided into
    smaller sets, which are processed sequentially. Thresholds are bin indices.
    """
    pending = _GrowthState.of_roots(rule).divided()
    while pending:
        growth = pending.pop()
        growth = growth.extended(rule, *_find_splits(blocks, rule, growth))
        if len(growth.open) and growth.next_size <= trees.PIECE_NODES:
            pending.append(growth)
        else:
            yield TreeNodes(
                *[
                    np.ascontiguousarray(growth.nodes[name])
                    for name in TreeNodes._fields
                ]
            )
            pending += growth.divided()


class _GrowthState(NamedTuple):
    """Node records, plus the indices of the ``open`` nodes ordered by tree.

    ``inherited`` pairs the position in ``open`` of the larger of two children with its parent's histogram.
    Within one depth, duplicate nodes have the same ID in ``twins``.
    """

    nodes: np.ndarray
    open: np.ndarray
    inherited: Sequence[tuple[int, np.ndarray]] = ()

    @classmethod
    def of_roots(cls, rule: GrowthRule) -> _GrowthState:
        roots = np.zeros(len(rule.trees), _NODE_DTYPE)
        root_ids = np.arange(len(rule.trees))
        roots["tree"], roots["parent"], roots["left"], roots["draw"] = (
            root_ids,
            root_ids,
            LEAF,
            rule.trees["draw"],
        )
        roots["twins"] = rule.twin_roots()
        return cls(roots, root_ids)

    @property
    def next_size(self) -> int:
        return len(self.nodes) + 2 * len(self.open)

    def extended(
        self, rule: GrowthRule, splits: Splits, kept: dict[int, np.ndarray]
    ) -> _GrowthState:
        """Finalise the open nodes, append their children, and open the children that are eligible for splitting."""
        split_idx = np.flatnonzero(splits.gain > 0)
        parent_idx = np.repeat(split_idx, 2)
        side = np.arange(2 * len(split_idx)) % 2
        nodes = np.concatenate([self.nodes, self.nodes[self.open[parent_idx]]])
        children = nodes[len(self.nodes) :]
        child_ids = np.arange(len(self.nodes), len(nodes))
        children["parent"], children["draw"] = self.open[parent_idx], rule.child_draw(
            children["draw"], side
        )
        children["depth"] += 1
        path_keys = (
            children["twins"].astype(np.int64) * len(rule.widths)
            + splits.feature[parent_idx]
        ) * BIN_CODES
        children["twins"] = np.unique(
            2 * (path_keys + splits.bin[parent_idx]) + side, return_inverse=True
        )[1]
        stats = np.where(
            side,
            splits.total[:, parent_idx] - splits.left[:, parent_idx],
            splits.left[:, parent_idx],
        )
        tree_ids = children["tree"]
        is_open = (
            children["depth"] < rule.trees["max_depth"][tree_ids]
        ) & rule.may_split(stats, tree_ids)
        children["size"] = rule.value_and_size(stats, tree_ids)[1]

        inherited = []
        open_positions = np.cumsum(is_open) - 1
        for position, histogram in kept.items():
            left_child = 2 * split_idx.searchsorted(position)
            larger_child = (
                left_child + children["size"][left_child : left_child + 2].argmax()
            )
            if is_open[larger_child]:
                inherited.append((int(open_positions[larger_child]), histogram))

        closed_ids = np.r_[self.open, child_ids[~is_open]]
        stats = np.c_[splits.total, stats[:, ~is_open]]
        nodes["value"][closed_ids], nodes["size"][closed_ids] = rule.value_and_size(
            stats, nodes["tree"][closed_ids]
        )
        nodes["left"][self.open[split_idx]] = child_ids[::2]
        for name, values in {
            "feature": splits.feature,
            "threshold": splits.bin,
            "gain": splits.gain,
        }.items():
            nodes[name][self.open] = values
        return _GrowthState(nodes, child_ids[is_open], inherited)

    def without_twins(self) -> tuple[_GrowthState, np.ndarray]:
        """Deduplicate the open nodes, keeping the first of each group.

        Also returns, for each originally open node, the position of the node that now represents it.
        """
        _, first_idx, inverse = np.unique(
            self.nodes["twins"][self.open], return_index=True, return_inverse=True
        )
        unique_idx = np.sort(first_idx)
        positions = unique_idx.searchsorted(first_idx[inverse])
        inherited = [
            (int(positions[i]), histogram)
            for i, histogram in self.inherited
            if unique_idx[positions[i]] == i
        ]
        return _GrowthState(self.nodes, self.open[unique_idx], inherited), positions

    def towards(self, target_ids: np.ndarray) -> _GrowthState:
        """Prune the state to the open nodes in ``target_ids`` and the paths to them, with values and gains zeroed."""
        parent_ids = self.nodes["parent"]
        is_on_path = np.zeros(len(self.nodes), bool)
        frontier = target_ids
        while len(frontier := frontier[~is_on_path[frontier]]):
            is_on_path[frontier], frontier = True, parent_ids[frontier]
        keep_mask = is_on_path[parent_ids]
        nodes = self.nodes[keep_mask]
        new_ids = np.cumsum(keep_mask) - 1
        nodes["left"] = np.where(
            is_on_path[keep_mask] & (nodes["left"] != LEAF),
            new_ids[nodes["left"]],
            LEAF,
        )
        nodes["parent"], nodes["value"], nodes["gain"] = new_ids[nodes["parent"]], 0, 0
        return _GrowthState(nodes, new_ids[target_ids])

    def divided(self) -> list[_GrowthState]:
        """Partition the open nodes into states small enough to keep growing within the shard size limit."""
        pruned = self.towards(self.open)
        if pruned.next_size <= trees.PIECE_NODES // 2 or len(pruned.open) == 1:
            return [pruned] if len(pruned.open) else []
        return [
            part
            for half in np.array_split(pruned.open, 2)
            for part in pruned._replace(open=half).divided()
        ]


class _Level(NamedTuple):
    """The ``tree`` index and seed (``draw``) of each node processed in a pass, and their grouping into ``runs``."""

    tree: np.ndarray
    draw: np.ndarray
    runs: list[slice]


class _SplitNodes(NamedTuple):
    """The nodes that choose their splits from a run, each with its ``tree`` and histogram position (``place``)."""

    tree: np.ndarray
    place: np.ndarray
    is_kept: np.ndarray


class _HistogramSubtraction(NamedTuple):
    """Derives the histogram at position ``place`` of a run as ``parent`` minus the histogram at position ``sibling``.

    If the sibling is not in the run, its histogram is built at the node's own position.
    """

    place: int
    sibling: int
    parent: np.ndarray


def _plan_subtractions(
    growth: _GrowthState, start: int, stop: int
) -> list[_HistogramSubtraction]:
    """Return a subtraction for each node in a run whose histogram can be derived from its parent's."""
    parent_ids = growth.nodes["parent"][growth.open[start:stop]]
    subtractions = []
    for position, histogram in growth.inherited:
        if start <= position < stop:
            offset = position - start
            siblings = np.flatnonzero(parent_ids == parent_ids[offset])
            subtractions.append(
                _HistogramSubtraction(
                    offset,
                    siblings[-1] if siblings[0] == offset else siblings[0],
                    histogram,
                )
            )
    return subtractions


def _find_splits(
    blocks: RDD, rule: GrowthRule, growth: _GrowthState
) -> tuple[Splits, dict[int, np.ndarray]]:
    """Find the best split for every open node, using as many passes as needed to bound histogram memory per task.

    Also returns the histograms cached for the next level, keyed by position among the open nodes.
    """
    open_tree_ids = growth.nodes["tree"][growth.open]
    growth, histogram_idx = growth.without_twins()
    order = np.argsort(histogram_idx, kind="stable")
    group_offsets = np.r_[0, np.cumsum(np.bincount(histogram_idx))]
    tree_ids = growth.nodes["tree"][growth.open]
    seeds = growth.nodes["draw"][growth.open]
    histogram_bytes = (
        8 * rule.measures * rule.widths.mean() * rule.trees["features_tried"][tree_ids]
    )
    run_fractions = np.maximum(
        histogram_bytes / HISTOGRAM_BYTES_PER_RUN, 1 / NODES_PER_RUN
    )
    is_run_end = (np.diff(np.floor(np.cumsum(run_fractions))) > 0) | (
        np.diff(tree_ids // TREES_PER_RUN) > 0
    )
    can_have_grandchildren = (
        growth.nodes["depth"][growth.open] + 1 < rule.trees["max_depth"][tree_ids]
    )
    cache_candidates = np.flatnonzero(can_have_grandchildren & rule.shares_features)
    cache_candidates = cache_candidates[
        np.argsort(-growth.nodes["size"][growth.open[cache_candidates]])
    ]
    is_cached = np.zeros(len(tree_ids), bool)
    is_cached[cache_candidates] = (
        np.cumsum(histogram_bytes[cache_candidates]) <= KEPT_HISTOGRAM_BYTES
    )
    num_partitions = blocks.getNumPartitions()
    run_splits = []
    cached_histograms = {}
    for bounds in batched(
        pairwise([0, *np.flatnonzero(is_run_end) + 1, len(tree_ids)]), RUNS_PER_PASS
    ):
        pass_slice = slice(bounds[0][0], bounds[-1][1])
        runs = [
            slice(start - pass_slice.start, stop - pass_slice.start)
            for start, stop in bounds
        ]
        level = _Level(tree_ids[pass_slice], seeds[pass_slice], runs)
        subtractions = [_plan_subtractions(growth, *bound) for bound in bounds]
        paths = _exclude_subtracted_nodes(
            Paths.to(growth.nodes, growth.open[pass_slice]), runs, subtractions
        )
        histograms_rdd = blocks.mapPartitions(
            partial(_build_packed_histograms, rule, level, paths)
        )
        num_reducers = math.ceil(
            histogram_bytes[pass_slice].sum() * num_partitions / BYTES_PER_REDUCER
        )
        merged_rdd = histograms_rdd.reduceByKey(
            _merge_histograms, min(len(runs), num_reducers)
        )
        run_members = [
            order[group_offsets[start] : group_offsets[stop]] for start, stop in bounds
        ]
        split_nodes = [
            _SplitNodes(
                open_tree_ids[idx],
                (histogram_idx[idx] - start).astype(np.int32),
                is_cached[histogram_idx[idx]],
            )
            for idx, (start, _) in zip(run_members, bounds)
        ]
        splits_rdd = merged_rdd.map(
            partial(_choose_splits, rule, level, subtractions, split_nodes)
        )
        for run_id, splits, run_histograms in sorted(splits_rdd.collect()):
            run_splits.append(splits)
            cached_histograms |= {
                run_members[run_id][i]: histogram
                for i, histogram in run_histograms.items()
            }
        splits_rdd.cleanShuffleDependencies()
    inverse = np.argsort(order)
    return (
        Splits(
            *[
                np.concatenate(parts, axis=-1)[..., inverse]
                for parts in zip(*run_splits)
            ]
        ),
        cached_histograms,
    )


def _exclude_subtracted_nodes(
    paths: Paths,
    runs: Sequence[slice],
    remainders: Sequence[Sequence[_HistogramSubtraction]],
) -> Paths:
    redirected, skipped = [], []
    for run, subtractions in zip(runs, remainders):
        for position, sibling, _ in subtractions:
            (redirected if position == sibling else skipped).append(
                run.start + position
            )
    return paths.diverted(redirected, skipped)


def _build_histograms(
    rule: GrowthRule, level: _Level, paths: Paths, block: Block
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield a block's histogram for each run, keyed by run ID."""
    held_out_folds, root_fold_idx = np.unique(
        rule.trees["held_out"][paths.trees], return_inverse=True
    )
    root_bitmaps = np.packbits(block.folds != held_out_folds[:, None], axis=1)[
        root_fold_idx
    ]
    outcomes = paths.outcome_bitmaps(block.features)
    for run_id, run in enumerate(level.runs):
        row_idx, node_idx = paths.occupants(run, root_bitmaps, outcomes)
        yield run_id, rule.histogram(
            block,
            row_idx,
            node_idx,
            level.tree[run],
            rule.cells(level.tree[run], level.draw[run]),
        )


def _build_packed_histograms(
    rule: GrowthRule, level: _Level, paths: Paths, blocks: Iterable[Block]
) -> Iterable[tuple[int, SparseSums]]:
    """Return a partition's histogram for each run in sparse form, as most cells are empty after a few levels."""
    totals = {}
    for block in blocks:
        for run_id, histogram in _build_histograms(rule, level, paths, block):
            totals[run_id] = SparseSums.of(
                _merge_histograms(totals[run_id], histogram)
                if run_id in totals
                else histogram
            )
    return totals.items()


def _merge_histograms(
    some: np.ndarray | SparseSums, others: np.ndarray | SparseSums
) -> np.ndarray:
    return np.add(some, others, dtype=np.int64)


def _choose_splits(
    rule: GrowthRule,
    level: _Level,
    remainders: Sequence[Sequence[_HistogramSubtraction]],
    choosers: Sequence[_SplitNodes],
    total: tuple[int, np.ndarray | SparseSums],
) -> tuple[int, Splits, dict[int, np.ndarray]]:
    run_id = total[0]
    histogram = np.array(total[1], np.int64)
    run = level.runs[run_id]
    layout = rule.cells(level.tree[run], level.draw[run])
    offsets = np.r_[0, np.cumsum(layout.per_node)]

    def get_node_histogram(position: int) -> np.ndarray:
        return histogram[:, offsets[position] : offsets[position + 1]]

    for position, sibling, parent_histogram in remainders[run_id]:
        get_node_histogram(position)[:] = parent_histogram - get_node_histogram(sibling)
    tree_ids, positions, is_cached = choosers[run_id]
    node_histograms = take_unchecked(
        histogram, concat_ranges(offsets[positions], layout.per_node[positions]), 1
    )
    splits = rule.best_splits(
        tree_ids, rule.cells(tree_ids, level.draw[run][positions]), node_histograms
    )
    return (
        run_id,
        splits,
        {
            i: get_node_histogram(positions[i])
            for i in np.flatnonzero(is_cached & (splits.gain > 0))
        },
    )
