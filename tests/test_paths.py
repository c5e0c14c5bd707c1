"""Test bitmap-based row lookup against row-by-row tree traversal."""

import tracemalloc

import numpy as np
import pytest

from paysieve.models.columns import BitPlanes
from paysieve.models.paths import Paths
from paysieve.models.trees import LEAF

NODE_DTYPE = np.dtype(
    [
        (name, np.int32)
        for name in ("tree", "depth", "parent", "left", "feature", "threshold")
    ]
)
FEATURE_COUNT = 5


def generate_random_trees(
    rng: np.random.Generator, tree_count: int, max_depth: int
) -> np.ndarray:
    """Generate trees in breadth-first order, splitting each node with probability 0.8 up to ``max_depth``."""
    nodes = [[tree, 0, tree, LEAF, 0, 0] for tree in range(tree_count)]
    for node_id, node in enumerate(nodes):
        if node[1] < max_depth and rng.random() < 0.8:
            node[3:] = (
                len(nodes),
                rng.integers(FEATURE_COUNT),
                rng.choice([0, 90, 127, 128, 170, 254]),
            )
            nodes.extend([node[0], node[1] + 1, node_id, LEAF, 0, 0] for _ in range(2))
    return np.array([tuple(node) for node in nodes], NODE_DTYPE)


def find_leaf(nodes: np.ndarray, node_id: int, bins: np.ndarray) -> int:
    while nodes["left"][node_id] != LEAF:
        node_id = nodes["left"][node_id] + (
            bins[nodes["feature"][node_id]] > nodes["threshold"][node_id]
        )
    return node_id


@pytest.mark.parametrize("row_count", [1, 8, 203])
@pytest.mark.parametrize("depth", [0, 1, 7])
def test_batched_row_lookup_matches_tree_traversal(row_count, depth):
    rng = np.random.default_rng(depth)
    nodes = generate_random_trees(rng, 9, depth)
    bins = rng.integers(0, 256, (row_count, FEATURE_COUNT), np.uint8)
    sample_mask = rng.random((9, row_count)) < 0.7
    target_nodes = np.delete(np.flatnonzero(nodes["depth"] == depth), slice(1, None, 3))
    leaf_assignments = [
        (find_leaf(nodes, tree, bins[row]), row)
        for tree, row in np.argwhere(sample_mask)
    ]

    paths, actual = Paths.to(nodes, target_nodes), []
    root_bitmaps = np.packbits(sample_mask[paths.trees], axis=1)
    outcomes = paths.outcome_bitmaps(bins)
    for start in range(0, len(target_nodes), 5):
        rows, node_offsets = paths.occupants(
            slice(start, start + 5), root_bitmaps, outcomes
        )
        actual += zip(target_nodes[start + node_offsets], rows)
    assert actual == sorted(
        pair for pair in leaf_assignments if pair[0] in target_nodes
    )


@pytest.mark.parametrize("row_count", [1, 64, 203])
@pytest.mark.parametrize("widths", [[1, 2, 3, 64, 256], [1] * FEATURE_COUNT])
def test_outcome_bitmaps_match_for_packed_and_unpacked_bins(row_count, widths):
    bins = (
        np.random.default_rng(3)
        .integers(0, widths, (row_count, FEATURE_COUNT))
        .astype(np.uint8)
    )
    paths = Paths(np.arange(1), np.arange(256 * FEATURE_COUNT), [], [])
    row_mask = np.packbits(np.arange(64 * -(-row_count // 64)) < row_count).view(
        np.uint64
    )
    packed = paths.outcome_bitmaps(BitPlanes.of(bins))
    unpacked = paths.outcome_bitmaps(bins)
    np.testing.assert_array_equal(packed & row_mask, unpacked & row_mask)


def test_row_lookup_does_not_hold_all_node_bitmaps_in_memory():
    depth, leaf_offsets = 10, np.arange(2**17) % 1024
    levels = [(node_id + 1).bit_length() - 1 for node_id in range(2047)]
    nodes = np.array(
        [
            (0, level, (i - 1) // 2, 2 * i + 1, level, 0)
            for i, level in enumerate(levels)
        ],
        NODE_DTYPE,
    )
    bins = (leaf_offsets[:, None] >> np.arange(depth)[::-1] & 1).astype(np.uint8)
    paths = Paths.to(nodes, np.flatnonzero(nodes["depth"] == depth))
    root_bitmaps = np.packbits([np.arange(len(leaf_offsets)) < 4096], axis=1)
    outcomes = paths.outcome_bitmaps(bins)
    tracemalloc.start()
    try:
        rows, node_offsets = paths.occupants(slice(0, 1024), root_bitmaps, outcomes)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1024 * root_bitmaps.nbytes / 2
    assert list(zip(node_offsets, rows)) == sorted(zip(leaf_offsets, range(4096)))
