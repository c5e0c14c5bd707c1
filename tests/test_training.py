"""Test that cached training blocks are lossless and much smaller than a dense matrix of doubles."""

import pickle
from types import SimpleNamespace

import numpy as np

from paysieve.models.families import LOGISTIC
from paysieve.models.training import TrainingSet
from paysieve.plans import modelling
from tests.support import table


def test_cached_blocks_are_compact_and_lossless(spark):
    rng = np.random.default_rng(2)
    features = np.c_[
        np.arange(8000) / 7,
        rng.choice([0, 1, 1 / 3, -1e300], (8000, 40)),
        np.arange(8000) % 256,
    ]
    rows = [(key, key % 2, row) for key, row in enumerate(features.tolist())]
    rows = table(
        spark, rows, "transactionid long, isfraud int, features array<double>"
    ).coalesce(1)
    (block,) = TrainingSet.of(rows, features.shape[1]).blocks().collect()
    assert len(pickle.dumps(block)) < features.nbytes / 4
    np.testing.assert_array_equal(block.features.unpacked().T, features)
    np.testing.assert_array_equal(block.labels, np.arange(8000) % 2)


def test_partition_count_scales_with_input_without_losing_or_duplicating_rows(
    spark, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr("paysieve.models.training.VALUES_PER_TASK", 100, raising=False)
    for tasks_per_core in (1, 3):
        df = spark.range(50 * cores * tasks_per_core, numPartitions=cores)
        df = df.selectExpr(
            "id AS transactionid",
            "id % 2 AS isfraud",
            "array(double(id), 1D) AS features",
        )
        blocks = TrainingSet.of(df, 2).blocks()
        assert blocks.getNumPartitions() == cores * tasks_per_core
        actual = [
            pair
            for block in blocks.collect()
            for pair in zip(block.features.unpacked()[0], block.labels)
        ]
        assert sorted(actual) == [
            (key, key % 2) for key in range(50 * cores * tasks_per_core)
        ]


def make_sequential_training_set(spark, num_partitions: int) -> TrainingSet:
    columns = [
        "id AS transactionid",
        "int(id % 7 + id % 3 > 5) AS isfraud",
        "array(id % 7 / 2, id / 9) AS features",
    ]
    return TrainingSet.of(
        spark.range(400, numPartitions=num_partitions).selectExpr(*columns), 2
    )


def test_logistic_fit_does_not_rewrite_evenly_partitioned_data(spark, monkeypatch):
    rebalanced = make_sequential_training_set(spark, 1).spread()
    assert rebalanced.blocks().getNumPartitions() == 2
    expected = LOGISTIC.fit(rebalanced)
    monkeypatch.delattr(TrainingSet, "stored")
    np.testing.assert_allclose(
        LOGISTIC.fit(make_sequential_training_set(spark, 2)).weights,
        expected.weights,
        rtol=1e-9,
    )


def test_compare_models_does_not_rewrite_evenly_partitioned_data(spark, monkeypatch):
    training_set = make_sequential_training_set(spark, 2)
    prepared_data = SimpleNamespace(
        training_set=lambda: training_set, split=lambda name: training_set.rows
    )
    monkeypatch.setattr(modelling.PreparedData, "read", lambda *args: prepared_data)
    monkeypatch.setattr(modelling, "FAMILIES", {"logistic": LOGISTIC})
    monkeypatch.delattr(TrainingSet, "stored")
    (result,) = modelling.compare_models(spark, "unused").collect()
    assert (result.model, result.row_count, result.fraud_count) == (
        "logistic",
        400,
        training_set.counts[0, 1],
    )
