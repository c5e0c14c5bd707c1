"""Shared inputs for all learners: the labelled training set and the trials to fit on it."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, spark_partition_id, when, xxhash64

from paysieve.functions.scalars import PROBABILITY_MARGIN
from paysieve.models.arrays import as_matrix
from paysieve.models.columns import FeatureColumns
from paysieve.names import FEATURES, FOLD, KEY, LABEL
from paysieve.operators.splits import stratified_folds
from paysieve.workspace import distribute_package, stored

NO_FOLD = -1
CACHE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

# Each partition adds a set of partial sums to every pass, so smaller partitions are not worth the overhead.
MIN_ROWS_PER_TASK = 12_000
MAX_BLOCK_ROWS = 2**16
MAX_BLOCK_VALUES = 2**21
# A task scans its entire cached partition on every pass, at one to eight bytes per value.
VALUES_PER_TASK = 2**26
MAX_PARTITION_SKEW = 1.75

_ROW_FIELDS = {"row_hashes": np.int64, "labels": np.int8, "folds": np.int16}
_BLOCK_FIELDS = [*_ROW_FIELDS, *FeatureColumns._fields]


class Block(NamedTuple):
    """Consecutive rows of a partition as arrays. ``row_hashes`` identify rows regardless of partitioning.

    Tree learners replace the packed ``features`` with a (rows, features) matrix of bin indices.
    """

    row_hashes: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    features: FeatureColumns | np.ndarray


@dataclass(frozen=True)
class Trial:
    """A single model fit: the learner's hyperparameters and the fold held out from training."""

    settings: Any
    held_out: int = NO_FOLD


@dataclass(frozen=True)
class TrainingSet:
    """Training rows with key, label, ``fold`` and ``features`` columns, plus row counts by fold and label.

    ``digest`` is a checksum of the rows, set by ``stored``. ``task_rows`` bounds the rows any task read while counting.
    """

    rows: DataFrame
    feature_count: int
    fold_count: int
    counts: Mapping[tuple[int, int], int]
    digest: int | None = None
    task_rows: float = math.inf

    @classmethod
    def of(
        cls,
        df: DataFrame,
        feature_count: int,
        fold_count: int = 1,
        least_classes: int = 2,
    ) -> TrainingSet:
        """Validate ``df`` and build a training set. Multiple folds also require the time column.

        With ``least_classes=1``, single-class data is accepted and produces a constant model.
        """
        fold = stratified_folds(df, [fold_count])[0] if fold_count > 1 else lit(0)
        df = df.select(KEY, LABEL, fold.alias(FOLD), FEATURES)
        label = when(col(LABEL).isin(0, 1), col(LABEL).cast("int"))
        by_partition = df.select(
            FOLD, label.alias(LABEL), spark_partition_id().alias("task")
        )
        by_partition = by_partition.groupBy(FOLD, LABEL, "task").count()
        group_stats = (
            by_partition.groupBy(FOLD, LABEL)
            .agg(F.sum("count"), F.max("count"))
            .collect()
        )
        counts = {(fold, label): count for fold, label, count, _ in group_stats}
        classes = {label for _, label in counts}
        if None in classes:
            raise ValueError(f"{LABEL} must be 0 or 1 on every fit row.")
        if len(classes) < least_classes:
            raise ValueError(
                f"A classifier needs both classes, but the fit rows hold only {LABEL} in {sorted(classes)}."
            )
        if sum(counts.values()) < fold_count:
            raise ValueError(
                f"{sum(counts.values())} fit rows cannot fill {fold_count} folds."
            )
        return cls(
            df,
            feature_count,
            fold_count,
            counts,
            task_rows=sum(max_count for *_, max_count in group_stats),
        )

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the underlying DataFrame."""
        return self.rows.sparkSession

    @property
    def row_count(self) -> int:
        """The total number of rows across all folds."""
        return sum(self.counts.values())

    @property
    def _even_share(self) -> int:
        task_count = max(
            2,
            min(
                self.row_count // MIN_ROWS_PER_TASK,
                self.spark.sparkContext.defaultParallelism,
            ),
        )
        return math.ceil(self.row_count / task_count)

    def spread(self) -> TrainingSet:
        """Rebalance the set for single-pass callers, materializing it only if its partitions are skewed."""
        return (
            self
            if self.task_rows <= MAX_PARTITION_SKEW * self._even_share
            else self.stored()
        )

    def stored(self) -> TrainingSet:
        """Materialize the set without a shuffle, so multi-pass callers compute the features only once.

        The digest hashes features in single precision, because a recomputed mean may differ in its last digit.
        """
        if self.digest is not None:
            return self
        row_hash = xxhash64(KEY, LABEL, FOLD, col(FEATURES).cast("array<float>"))
        df = self.rows.withColumn("digest", row_hash)
        df = stored(df, "training", rows_per_file=self._even_share)
        return replace(
            self, rows=df.drop("digest"), digest=df.agg(bit_xor("digest")).first()[0]
        )

    def blocks(self) -> RDD[Block]:
        """Return the rows as an RDD of bounded-size blocks.

        Partitioning is preserved unless the values per core exceed ``VALUES_PER_TASK``. In that case the packed blocks
        are repartitioned across more tasks, because compressed file size is a poor estimate of in-memory size.

        As in MLlib, learners use an RDD: they make hundreds of short passes over the same cached arrays, and
        planning a query for each would cost more than the pass itself.
        """
        distribute_package(self.spark)
        df = self.rows.select(
            xxhash64(KEY),
            col(LABEL).cast("int"),
            FOLD,
            col(FEATURES).cast("array<double>"),
        )
        schema = ", ".join(f"{name} binary" for name in _BLOCK_FIELDS)
        packed = df.mapInArrow(partial(_pack_blocks, self.feature_count), schema)
        cores = self.spark.sparkContext.defaultParallelism
        waves = math.ceil(
            self.row_count * self.feature_count / (VALUES_PER_TASK * cores)
        )
        return (
            packed.repartition(waves * cores, "row_hashes") if waves > 1 else packed
        ).rdd.map(_unpack_block)

    def means(self, blocks: RDD[Block] | None = None) -> np.ndarray:
        """Compute the mean of each feature. Pass the set's ``blocks`` if they are already cached."""
        sums = (blocks or self.blocks()).map(
            lambda block: block.features.unpacked().sum(axis=1)
        )
        return sums.treeReduce(np.add) / self.row_count

    def prior_log_odds(self, held_out: int = NO_FOLD) -> float:
        """Return the fraud log odds outside ``held_out``. This optimal constant prediction initializes every fit."""
        non_fraud_count, fraud_count = (
            sum(
                count
                for (fold, label), count in self.counts.items()
                if fold != held_out and label == target_label
            )
            for target_label in (0, 1)
        )
        return math.log(
            max(fraud_count, PROBABILITY_MARGIN)
            / max(non_fraud_count, PROBABILITY_MARGIN)
        )


def _pack_blocks(
    feature_count: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Regroup Arrow batches into blocks and yield one row of serialized arrays per block."""
    block_size = min(MAX_BLOCK_ROWS, MAX_BLOCK_VALUES // (feature_count + 1) + 1)
    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= block_size:
            table = pa.Table.from_batches(buffer)
            yield _pack_block(feature_count, table.slice(0, block_size))
            buffer = table.slice(block_size).to_batches()
    if sum(map(len, buffer)):
        yield _pack_block(feature_count, pa.Table.from_batches(buffer))


def _pack_block(feature_count: int, table: pa.Table) -> pa.RecordBatch:
    *scalar_columns, features = [column.combine_chunks() for column in table.columns]
    if features.value_lengths().unique().to_pylist() != [feature_count]:
        raise ValueError(f"Every fit row must have {feature_count} features.")
    arrays = [
        column.to_numpy().astype(dtype)
        for column, dtype in zip(scalar_columns, _ROW_FIELDS.values())
    ]
    arrays += FeatureColumns.of(np.ascontiguousarray(as_matrix(features).T))
    return pa.record_batch(
        [pa.array([array.tobytes()]) for array in arrays], _BLOCK_FIELDS
    )


def _unpack_block(packed: tuple[bytes, ...]) -> Block:
    arrays = [
        np.frombuffer(buffer, dtype)
        for buffer, dtype in zip(packed, _ROW_FIELDS.values())
    ]
    return Block(
        *arrays, FeatureColumns.from_bytes(len(arrays[0]), *packed[len(arrays) :])
    )
