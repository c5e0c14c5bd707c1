"""Decision trees of any size, stored as a node table that is read and written in bounded-size partitions."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from paysieve.models.arrays import take_unchecked
from paysieve.sources import files
from paysieve.sources.outputs import Version
from paysieve.workspace import new_scratch_path

# Number of nodes grown, or loaded by a scoring task, at a time (20 MB). Does not affect the fitted model.
PIECE_NODES = 500_000
LEAF = -1
PATHS_PER_STEP = 2**15
LEVELS_PER_STEP = 3
NODE_FIELDS = "tree int, depth int, feature int, threshold double, left int, value double, size float, gain float"


class TreeNodes(NamedTuple):
    """A partition of the nodes of one or more trees, with one array element per node.

    A row is routed to node ``left`` if its ``feature`` is at most ``threshold``, otherwise to ``left + 1``. Internal
    nodes also have a ``value`` and ``size``, so a tree can be truncated at prediction time.

    Each partition is self-contained: it repeats the path from the root to its own nodes, with a value and gain of 0
    along that path and on every branch off it. A tree's prediction is therefore the sum over its partitions.
    """

    tree: np.ndarray
    depth: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    size: np.ndarray
    gain: np.ndarray

    @classmethod
    def joined(cls, pieces: Sequence[TreeNodes]) -> TreeNodes:
        """Concatenate node partitions, offsetting their child indices."""
        nodes = cls(*map(np.concatenate, zip(*pieces)))
        sizes = [len(partition.left) for partition in pieces]
        offsets = np.repeat(np.cumsum(sizes) - sizes, sizes).astype(np.int32)
        return nodes._replace(
            left=np.where(nodes.left == LEAF, LEAF, nodes.left + offsets)
        )

    def roots(self, trees: range) -> np.ndarray:
        """Return the root indices of the given trees. A tree may have zero or more roots in a partition."""
        return np.flatnonzero(
            (self.depth == 0) & (self.tree >= trees.start) & (self.tree < trees.stop)
        )

    def router(self, may_split: np.ndarray | bool = True) -> RoutingNodes:
        """Build a router that maps rows to leaves, treating nodes where ``may_split`` is false as leaves."""
        return RoutingNodes.of(
            self.feature, self.threshold, np.where(may_split, self.left, LEAF)
        )

    def summed_values(self, node_indices: np.ndarray) -> np.ndarray:
        """Sum each row's values at ``node_indices``, of shape (trees, rows). Trees are always added sequentially."""
        return sum(
            take_unchecked(self.value, node_indices), np.zeros(node_indices.shape[1])
        )


class RoutingNodes(NamedTuple):
    """Node layout for fast construction and traversal: a leaf is its own ``left`` child and never routes right."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    is_inner: np.ndarray

    @classmethod
    def of(
        cls, feature: np.ndarray, threshold: np.ndarray, left: np.ndarray
    ) -> RoutingNodes:
        """Build from the columns of ``TreeNodes``."""
        is_inner = left != LEAF
        left = np.where(is_inner, left, np.arange(len(left), dtype=left.dtype))
        return cls(
            np.ascontiguousarray(feature),
            np.where(is_inner, threshold, np.inf),
            left,
            is_inner,
        )

    def descend(
        self,
        node: np.ndarray,
        row: np.ndarray,
        features: np.ndarray,
        levels: float = math.inf,
    ) -> np.ndarray:
        """Return the node each ``row`` of ``features`` reaches from ``node``: a leaf, or at most ``levels`` down."""
        reached = node = node.astype(np.intp)
        row_stride, feature_stride = (
            (1, len(features)) if np.isfortran(features) else (features.shape[1], 1)
        )
        column_offsets = (
            self.feature.astype(np.intp) * feature_stride
            if feature_stride > 1
            else self.feature
        )
        values = features.ravel("A")
        path_ids = np.arange(len(node))
        row_offsets = row * row_stride
        while levels > 0 and len(
            active := np.flatnonzero(take_unchecked(self.is_inner, node))
        ):
            path_ids = take_unchecked(path_ids, active)
            row_offsets = take_unchecked(row_offsets, active)
            node = take_unchecked(node, active)
            for _ in range(min(levels, LEVELS_PER_STEP)):
                goes_right = take_unchecked(
                    values, row_offsets + take_unchecked(column_offsets, node)
                ) > take_unchecked(self.threshold, node)
                node = np.add(
                    take_unchecked(self.left, node), goes_right, dtype=np.intp
                )
            reached[path_ids], levels = node, levels - LEVELS_PER_STEP
        return reached

    def leaves(self, roots: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return the leaf index each row reaches from each root, with shape (roots, rows)."""
        return self.advance(
            np.broadcast_to(roots[:, None], (len(roots), len(features))), features
        )

    def advance(
        self, nodes: np.ndarray, features: np.ndarray, levels: float = math.inf
    ) -> np.ndarray:
        """Run ``descend`` in row batches, starting from ``nodes`` of shape (trees, rows)."""
        reached = np.empty(nodes.shape, np.intp)
        batch_size = max(1, PATHS_PER_STEP // max(len(nodes), 1))
        for start in range(0, len(features), batch_size):
            batch = nodes[:, start : start + batch_size]
            rows = np.tile(np.arange(start, start + batch.shape[1]), len(nodes))
            reached[:, start : start + batch_size] = self.descend(
                batch.ravel(), rows, features, levels
            ).reshape(batch.shape)
        return reached


@dataclass(frozen=True)
class NodePartition:
    """One partition of a node table."""

    path: str
    size: int

    def table(self, spark: SparkSession) -> DataFrame:
        """Read the nodes and their indices as a DataFrame."""
        return spark.read.schema(f"node long, {NODE_FIELDS}").parquet(self.path)

    def load(self, spark: SparkSession) -> TreeNodes:
        """Read the nodes into memory."""
        table = self.table(spark).toArrow().sort_by("node")
        return TreeNodes(*[table[name].to_numpy() for name in TreeNodes._fields])


def write_node_partitions(
    spark: SparkSession, pieces: Iterable[TreeNodes]
) -> tuple[NodePartition, ...]:
    """Write node partitions incrementally to a scratch table, coalescing small ones up to ``PIECE_NODES``.

    Partitions are written directly from their arrays. A DataFrame would create several objects per node on the driver.
    """
    table_path = new_scratch_path(spark, "nodes")
    written = []
    buffer = []

    def flush() -> None:
        nodes = TreeNodes.joined(buffer)
        written.append(
            NodePartition(f"{table_path}/piece={len(written)}", len(nodes.left))
        )
        sink = pa.BufferOutputStream()
        pq.write_table(
            pa.table({"node": np.arange(len(nodes.left)), **nodes._asdict()}), sink
        )
        files.write_bytes(
            spark, f"{written[-1].path}/nodes.parquet", sink.getvalue().to_pybytes()
        )
        buffer.clear()

    for partition in pieces:
        if (
            buffer
            and sum(len(nodes.left) for nodes in [*buffer, partition]) > PIECE_NODES
        ):
            flush()
        buffer.append(partition)
    flush()
    return tuple(written)


def save_trees(model: object, version: Version) -> None:
    """Save a tree model to an open version: its ``pieces`` as the ``nodes`` table and its other fields as JSON."""
    for index, partition in enumerate(model.pieces):
        version.write(f"nodes/piece={index}", partition.table(version.spark))
    layout = {
        "pieces": [partition.size for partition in model.pieces],
        "trees": [model.trees.start, model.trees.stop],
    }
    version.write_json("trees.json", vars(model) | layout)


def load_trees(version: Version) -> dict:
    """Load the model fields written by ``save_trees``, without reading the nodes into memory."""
    metadata = version.read_json("trees.json")
    table_path = version.path_of("nodes")
    partitions = [
        NodePartition(f"{table_path}/piece={index}", size)
        for index, size in enumerate(metadata["pieces"])
    ]
    return metadata | {"pieces": tuple(partitions), "trees": range(*metadata["trees"])}
