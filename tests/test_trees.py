"""Test tree node storage and routing."""

import tracemalloc

import numpy as np
from pyspark.sql import SparkSession

from paysieve.models.trees import LEAF, TreeNodes, write_node_partitions


def test_nodes_round_trip_without_creating_a_local_dataframe(spark, monkeypatch):
    rng = np.random.default_rng(0)
    dtypes = ["i4", "i4", "i4", "f8", "i4", "f8", "f4", "f4"]
    nodes = TreeNodes(*[(1000 * rng.random(30_000)).astype(dtype) for dtype in dtypes])
    nodes.left[::2] = LEAF
    monkeypatch.delattr(SparkSession, "createDataFrame")
    (partition,) = write_node_partitions(spark, [nodes])
    np.testing.assert_equal(tuple(partition.load(spark)), tuple(nodes))


def test_router_has_low_peak_memory_and_always_stops_at_leaves():
    node_ids = np.arange(300_000, dtype=np.int32)
    is_root = node_ids % 3 == 0
    zeros = np.zeros(len(node_ids))
    stumps = TreeNodes(
        node_ids // 3,
        1 - is_root,
        0 * node_ids,
        zeros,
        np.where(is_root, node_ids + 1, LEAF),
        *[zeros] * 3,
    )
    tracemalloc.start()
    try:
        router = stumps.router()
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 20 * len(node_ids)
    features = np.array([[-np.inf], [0.0], [np.nan], [1e-300], [np.inf]])
    assert router.leaves(np.array([0, 3]), features).tolist() == [
        [1, 1, 1, 2, 2],
        [4, 4, 4, 5, 5],
    ]
