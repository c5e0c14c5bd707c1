"""Batch scoring of prepared rows with fitted models, using Arrow UDFs and no shuffle.

A model of any size is evaluated as a sum over its shards. Shards are broadcast in groups with a bounded node count.
After each group, the running totals are written out and the broadcast is destroyed. Between groups, a row's features
are stored as one binary value, which Spark copies whole, whereas it would serialise an array element by element.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, arrow_udf, avg, col, lit, posexplode

from paysieve.functions.columns import constant_array
from paysieve.functions.scalars import row_log_loss
from paysieve.models import trees
from paysieve.models.arrays import as_bytes, as_lists, as_matrix
from paysieve.models.training import TrainingSet
from paysieve.names import FEATURES, FOLD, LABEL, PROBABILITY
from paysieve.sources import files
from paysieve.sources.outputs import Version
from paysieve.workspace import new_scratch_path, distribute_package

TOTALS = "_totals"


class ModelShard(Protocol):
    """A separately loadable part of a model, with its ``size`` in nodes or weights."""

    size: int

    def load(self, spark: SparkSession) -> Any:
        """Load the shard into memory."""


class Model(ABC):
    """A classifier whose probability is a ``link`` function of the summed contributions of its shards (``pieces``)."""

    pieces: Sequence[ModelShard]
    feature_count: int

    @abstractmethod
    def contribution(self, piece: Any, features: np.ndarray) -> np.ndarray:
        """Return one loaded shard's contribution to each row's raw score."""

    @classmethod
    def contributions(
        cls, models: Sequence[Model], piece: Any, features: np.ndarray
    ) -> np.ndarray:
        """Return a shard's ``contribution`` to each of the ``models`` that share it, with shape (models, rows)."""
        return np.array([model.contribution(piece, features) for model in models])

    @abstractmethod
    def link(self, raw_scores: np.ndarray) -> np.ndarray:
        """Convert raw scores to probabilities."""

    @abstractmethod
    def save(self, version: Version) -> None:
        """Write the model to an open output version."""

    @classmethod
    @abstractmethod
    def load(cls, version: Version) -> Model:
        """Load a model written by ``save``."""

    def loaded_pieces(self) -> Iterator[Any]:
        """Lazily load the shards into memory, one at a time."""
        return (shard.load(SparkSession.active()) for shard in self.pieces)

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the fraud probability for a small in-memory batch. For a DataFrame, use ``predict_probability``."""
        self.check_width(features.shape[1])
        return self.link(
            sum(self.contribution(shard, features) for shard in self.loaded_pieces())
        )

    def check_width(self, width: int | None) -> None:
        """Raise ``ValueError`` if the feature vector length does not match the model's feature count."""
        if width != self.feature_count:
            raise ValueError(
                f"The model takes {self.feature_count} features, but a row has {width}."
            )


def predict_probability(model: Model, df: DataFrame) -> DataFrame:
    """Replace ``features`` with the fraud ``probability``. The result is materialised as Parquet."""
    return (
        _score_rows(df, [[model]]).withColumn(PROBABILITY, col(TOTALS)[0]).drop(TOTALS)
    )


def predict_with_each(models: Mapping[str, Model], df: DataFrame) -> DataFrame:
    """Score with several models at once, returning one row per input row and ``model``."""
    scored_df = _score_rows(df, [list(models.values())]).select(
        "*", posexplode(TOTALS).alias("model", PROBABILITY)
    )
    return scored_df.withColumn("model", lit(list(models))[col("model")]).drop(TOTALS)


def staged_log_loss(model: Model, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ``log_loss`` of a boosted model truncated at each ``tree_count``."""

    def aggregate_loss(scored_df: DataFrame) -> DataFrame:
        staged_df = scored_df.select(
            *by, LABEL, posexplode(TOTALS).alias("stage", PROBABILITY)
        )
        tree_count = (col("stage") + 1).alias("tree_count")
        return staged_df.groupBy(*by, tree_count).agg(
            avg(row_log_loss(LABEL, PROBABILITY)).alias("log_loss")
        )

    stages = [replace(model, trees=range(tree, tree + 1)) for tree in model.trees]
    return _score_rows(
        df.select(*by, LABEL, FEATURES),
        [stages],
        combine=partial(np.cumsum, axis=0),
        summarise=aggregate_loss,
    )


def predict_held_out(
    models: Mapping[tuple[int, int], Model], training: TrainingSet
) -> DataFrame:
    """Compute out-of-fold predictions. ``models`` is keyed by candidate and held-out fold."""
    candidates = [
        [idx for idx, held_out in models if held_out == fold]
        for fold in range(training.fold_count)
    ]
    model_groups = [
        [models[idx, fold] for idx in indices]
        for fold, indices in enumerate(candidates)
    ]
    held_out_df = training.rows.where(col(FOLD).isin({fold for _, fold in models}))
    scored_df = _score_rows(
        held_out_df.select(FOLD, col(LABEL).cast("int"), FEATURES),
        model_groups,
        col(FOLD),
    )
    candidate_col = constant_array(candidates, "array<int>")[col(FOLD)][
        col("seat")
    ].alias("candidate")
    exploded_df = scored_df.select(
        FOLD, LABEL, posexplode(TOTALS).alias("seat", PROBABILITY)
    )
    return exploded_df.select(candidate_col, FOLD, LABEL, PROBABILITY)


def _score_rows(
    df: DataFrame,
    model_groups: Sequence[Sequence[Model]],
    group_col: Column | None = None,
    combine: Callable = np.asarray,
    summarise: Callable[[DataFrame], DataFrame] = lambda scored_df: scored_df,
) -> DataFrame:
    """Replace ``features`` with an array of probabilities, one per model in the group selected by ``group_col``.

    ``combine`` optionally transforms the raw scores, of shape (models, rows), before they become probabilities.
    ``summarise`` optionally aggregates the scored rows before they are written.
    """
    spark = df.sparkSession
    group_col = lit(0) if group_col is None else group_col
    distribute_package(spark)
    models_by_shard = defaultdict(list)
    for group_id, models in enumerate(model_groups):
        for model_idx, model in enumerate(models):
            for shard in model.pieces:
                models_by_shard[shard].append((group_id, model_idx))

    df = df.withColumn(
        TOTALS,
        array_repeat(
            lit(0.0), constant_array(map(len, model_groups), "int")[group_col]
        ),
    )
    shard_groups = _group_shards_for_broadcast(list(models_by_shard))
    scratch_paths = []
    if len(shard_groups) > 1:
        df = df.withColumn(
            FEATURES, arrow_udf(as_bytes, "binary")(col(FEATURES).cast("array<double>"))
        )
    for shards in shard_groups:
        finalise = combine if shards is shard_groups[-1] else None
        shards_bc = spark.sparkContext.broadcast(
            [(shard.load(spark), models_by_shard[shard]) for shard in shards]
        )
        try:
            df = df.withColumn(
                TOTALS,
                _make_scoring_udf(model_groups, shards_bc, finalise)(
                    FEATURES, group_col, TOTALS
                ),
            )
            df = summarise(df.drop(FEATURES)) if finalise else df
            scratch_paths.append(new_scratch_path(spark, "scores"))
            df.write.parquet(scratch_paths[-1])
        finally:
            shards_bc.destroy()
        df = spark.read.schema(df.schema).parquet(scratch_paths[-1])
        if scratch_paths[1:]:
            files.delete_owned_folder(spark, scratch_paths.pop(0))
    return df


def _group_shards_for_broadcast(shards: Sequence[ModelShard]) -> list[list[ModelShard]]:
    """Group shards for broadcasting, up to a total size of ``PIECE_NODES`` per group."""
    groups: list[list[ModelShard]] = []
    for shard in shards:
        if (
            not groups
            or sum(other.size for other in groups[-1]) + shard.size > trees.PIECE_NODES
        ):
            groups.append([])
        groups[-1].append(shard)
    return groups


def _make_scoring_udf(
    model_groups: Sequence[Sequence[Model]],
    shards_bc: Broadcast,
    finalise: Callable | None,
) -> Callable[..., Column]:
    """Build a UDF that adds the broadcast shards' contributions to each row's running totals.

    If ``finalise`` is given, the UDF also applies it to the totals and converts the result to probabilities.
    """

    @arrow_udf("array<double>")
    def accumulate_scores(
        features: pa.Array, group_ids: pa.Array, totals: pa.Array
    ) -> pa.Array:
        values = totals.values.to_numpy().copy()
        offsets = totals.offsets.to_numpy()
        for group_id in np.unique(group_ids.to_numpy()):
            models, row_idx = model_groups[group_id], np.flatnonzero(
                group_ids.to_numpy() == group_id
            )
            group_features = as_lists(features).take(row_idx)
            for width in group_features.value_lengths().unique().to_pylist():
                for model in models:
                    model.check_width(width)
            positions = offsets[row_idx] + np.arange(len(models))[:, None]
            matrix = as_matrix(group_features)
            sums = values[positions]
            for shard, model_refs in shards_bc.value:
                if model_idx := [
                    i for model_group_id, i in model_refs if model_group_id == group_id
                ]:
                    sums[model_idx] += models[model_idx[0]].contributions(
                        [models[i] for i in model_idx], shard, matrix
                    )
            values[positions] = (
                [model.link(total) for model, total in zip(models, finalise(sums))]
                if finalise
                else sums
            )
        return pa.ListArray.from_arrays(offsets, values)

    return accumulate_scores
