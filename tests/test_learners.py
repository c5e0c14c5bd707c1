"""Tests comparing the distributed learners with brute force and MLlib, and across execution configurations."""

from dataclasses import replace
from functools import reduce
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression

from paysieve.functions.vectors import feature_vector
from paysieve.models import boosting, growth, trees
from paysieve.models.binning import Binning, QuantileSketch
from paysieve.models.boosting import BoostingSettings
from paysieve.models.families import BOOSTED, LOGISTIC
from paysieve.models.logistic import LogisticSettings
from paysieve.models.scoring import predict_probability, staged_log_loss
from paysieve.models.training import TrainingSet, Trial
from paysieve.models.trees import LEAF, TreeNodes
from tests import brute_force
from tests.support import assert_rows_equal, get_physical_plan, table

TRAINING_SCHEMA = (
    "transactionid long, transactiondt long, isfraud int, features array<double>"
)


def make_rows(num_rows: int = 600) -> tuple[np.ndarray, np.ndarray]:
    """Generate labelled features on very different scales, including constant, duplicate and sparse columns."""
    rng = np.random.default_rng(11)
    signal = rng.integers(-20, 20, num_rows)
    flag = rng.random(num_rows) < 0.2
    sparse = rng.integers(1, 9, num_rows) * (rng.random(num_rows) < 0.1)
    features = np.c_[
        signal,
        flag,
        1e7 + 1e5 * rng.integers(0, 40, num_rows),
        np.full(num_rows, 3.0),
        flag,
        sparse,
    ]
    return features, (
        rng.random(num_rows) < brute_force.sigmoid(signal / 8 + 1.5 * flag - 1.5)
    ).astype(int)


FEATURES, LABELS = make_rows()


def training_set(spark, features=FEATURES, labels=LABELS, fold_count=1):
    rows = zip(
        range(len(labels)), range(len(labels)), labels.tolist(), features.tolist()
    )
    return TrainingSet.of(
        table(spark, rows, TRAINING_SCHEMA), features.shape[1], fold_count
    )


@pytest.fixture(scope="module")
def training(spark):
    return training_set(spark, fold_count=3).stored()


@pytest.fixture(scope="module")
def folds(training):
    return np.array(
        [
            fold
            for _, fold in sorted(
                training.rows.select("transactionid", "fold").collect()
            )
        ]
    )


def fit_all_trials(family, training, trials):
    return {
        trial: model
        for batch in family.fit_trials(training, trials)
        for trial, model in batch.items()
    }


def load_all_nodes(model) -> TreeNodes:
    return TreeNodes.joined(list(model.loaded_pieces()))


def collect_probabilities(model, training) -> list[float]:
    return [
        row.probability
        for row in sorted(predict_probability(model, training.rows).collect())
    ]


def test_logistic_fits_converge_to_zero_gradient(training, folds):
    trials = [
        Trial(LogisticSettings(c), fold) for c in (1e-4, 1.0, 1e4) for fold in (-1, 2)
    ]
    for trial, model in fit_all_trials(LOGISTIC, training, trials).items():
        features = FEATURES[folds != trial.held_out]
        labels = LABELS[folds != trial.held_out]
        residuals = model.probability(features) - labels
        gradient = (
            residuals @ (features - features.mean(axis=0))
            + model.weights / trial.settings.c
        )
        assert abs(residuals.sum()) < 0.01
        assert (np.abs(gradient) < 0.01 * (1 + features.std(axis=0))).all()


def test_logistic_objective_is_no_worse_than_mllib(training):
    model = LOGISTIC.fit(training)
    estimator = LogisticRegression(
        labelCol="isfraud", standardization=False, regParam=1 / len(LABELS), tol=1e-9
    )
    mllib_model = estimator.fit(training.rows.withColumn("features", feature_vector()))
    weights = mllib_model.coefficients.toArray()
    loss = brute_force.logistic_objective(
        FEATURES, LABELS, model.weights, model.intercept, 1.0
    )
    assert loss <= brute_force.logistic_objective(
        FEATURES, LABELS, weights, mllib_model.intercept, 1.0
    ) * (1 + 1e-8)
    expected = brute_force.sigmoid(FEATURES @ weights + mllib_model.intercept)
    np.testing.assert_allclose(model.probability(FEATURES), expected, atol=1e-3)


def test_logistic_fit_converges_on_high_dimensional_correlated_features(spark):
    rng = np.random.default_rng(5)
    latent_factors = rng.normal(size=(2000, 20))
    features = latent_factors @ rng.normal(size=(20, 1100)) + rng.normal(
        size=(2000, 1100)
    )
    features *= rng.lognormal(-3, 1, 1100)
    labels = (rng.random(2000) < brute_force.sigmoid(latent_factors[:, 0] - 1)).astype(
        int
    )
    model = LOGISTIC.fit(training_set(spark, features, labels))
    min_loss = brute_force.logistic_objective(
        features,
        labels,
        *brute_force.minimize_logistic_objective(features, labels, 1.0),
        1.0,
    )
    assert (
        brute_force.logistic_objective(
            features, labels, model.weights, model.intercept, 1.0
        )
        < min_loss * 1.0001
    )


def test_separable_classes_produce_finite_weights(spark):
    labels = (FEATURES[:, 0] > 0).astype(int)
    model = LOGISTIC.fit(training_set(spark, labels=labels), LogisticSettings(c=1e4))
    assert np.isfinite(model.weights).all()
    assert ((model.probability(FEATURES) > 0.5) == labels).all()


@pytest.mark.parametrize(
    ("labels", "complaint"), [(LABELS * 0, "both classes"), (LABELS * 2, "0 or 1")]
)
def test_rejects_invalid_labels(spark, labels, complaint):
    with pytest.raises(ValueError, match=complaint):
        training_set(spark, labels=labels)


def test_boosting_matches_brute_force_reference(training, folds):
    candidates = [
        BoostingSettings(trees=12, max_depth=1),
        BoostingSettings(trees=6, max_depth=3),
        BoostingSettings(trees=6, max_depth=30, min_leaf_weight=3, min_split_gain=0.4),
        BoostingSettings(trees=2, min_leaf_weight=1000),
    ]
    trials = [Trial(settings, fold) for settings in candidates for fold in (-1, 0, 1)]
    for trial, model in fit_all_trials(BOOSTED, training, trials).items():
        features = FEATURES[folds != trial.held_out]
        labels = LABELS[folds != trial.held_out]
        expected = brute_force.fit_predict_boosting(features, labels, trial.settings)
        np.testing.assert_allclose(model.probability(features), expected, atol=1e-5)


def test_training_rows_are_partitioned_without_shuffle(training):
    assert "Exchange" not in get_physical_plan(training.rows)
    assert (
        training.blocks().map(lambda block: len(block.labels)).max() <= len(LABELS) / 2
    )


def test_boosting_recovers_from_cache_eviction_and_cleans_up(
    spark, training, monkeypatch
):
    settings = BoostingSettings(trees=6, max_depth=2)
    expected = BOOSTED.fit(training, settings).probability(FEATURES)
    sc = spark.sparkContext
    original_find_splits = growth._find_splits
    checkpoint_dir = Path(sc.getCheckpointDir().removeprefix("file:"))
    checkpoints_before = set(checkpoint_dir.iterdir())

    def evict_caches_and_find_splits(*args):
        for rdd_id in sc._jsc.getPersistentRDDs():
            sc._jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)
        return original_find_splits(*args)

    monkeypatch.setattr(growth, "_find_splits", evict_caches_and_find_splits)
    monkeypatch.setattr(boosting, "UPDATES_PER_CHECKPOINT", 2)
    np.testing.assert_array_equal(
        BOOSTED.fit(training, settings).probability(FEATURES), expected
    )
    assert set(checkpoint_dir.iterdir()) == checkpoints_before
    assert not sc._jsc.getPersistentRDDs()


def test_boosting_subsamples_features_per_tree(training):
    nodes = load_all_nodes(
        BOOSTED.fit(
            training, BoostingSettings(trees=8, max_depth=4, feature_share=0.34)
        )
    )
    features_per_tree = [
        set(nodes.feature[(nodes.tree == tree) & (nodes.left != LEAF)])
        for tree in range(8)
    ]
    assert max(map(len, features_per_tree)) == 2
    assert len(set().union(*features_per_tree)) >= 4


def test_quantile_sketch_has_bounded_size_and_is_independent_of_merge_order():
    values = np.r_[
        1.7e9 + 1e6 * np.random.default_rng(1).random(60_000), -np.arange(2000.0)
    ]
    sketch = QuantileSketch.of(values)
    merged = reduce(
        QuantileSketch.merge, map(QuantileSketch.of, np.array_split(values[::-1], 9))
    )
    np.testing.assert_equal(tuple(merged), tuple(sketch))
    assert len(sketch.counts) <= 4096
    assert np.bincount(np.searchsorted(sketch.bins(10)[0], values)) == pytest.approx(
        [6200] * 10, rel=0.02
    )


def test_sparse_feature_keeps_bins_for_nonzero_values(spark):
    sparse_values = np.r_[np.zeros(5000), np.arange(1.0, 1001)]
    adjacent_floats = np.where(np.arange(6000) % 2, 1.0, np.nextafter(1.0, 0))
    features = np.c_[sparse_values, adjacent_floats]
    binning = Binning.learn(
        training_set(spark, features, np.arange(6000) % 2).blocks(), max_bins=32
    )
    bin_counts = np.bincount(binning.encode(features)[:, 0])
    assert (
        bin_counts[0] == 5000
        and 24 <= len(bin_counts) <= 32
        and bin_counts[1:].max() < 50
    )
    assert np.bincount(binning.encode(features)[:, 1]).tolist() == [3000, 3000]


def test_staged_log_loss_matches_truncated_ensembles(training):
    model = BOOSTED.fit(training, BoostingSettings(trees=3, max_depth=2))
    expected = []
    for num_trees in (1, 2, 3):
        probability = replace(model, trees=model.trees[:num_trees]).probability(
            FEATURES
        )
        expected.append(
            (
                num_trees,
                float(-np.log(np.where(LABELS, probability, 1 - probability)).mean()),
            )
        )
    assert_rows_equal(staged_log_loss(model, training.rows), expected)


@pytest.mark.parametrize(("module", "combinations"), [(boosting, 480)])
def test_sampled_candidates_are_distinct_and_deterministic(module, combinations):
    assert len(set(module.candidates())) == 100
    assert module.candidates() == module.candidates() != module.candidates(seed=1)
    assert len(set(module.candidates(count=10_000))) == combinations


@pytest.mark.parametrize(
    ("run_bytes", "share"),
    [(2**20, 0.6), (3000, 0.8)],
    ids=["same-run", "separate-runs"],
)
def test_histogram_subtraction_scans_fewer_rows_and_builds_same_trees(
    spark, training, monkeypatch, run_bytes, share
):
    settings = BoostingSettings(trees=2, max_depth=5)
    rows_scanned = spark.sparkContext.accumulator(0)

    class CountingRule(boosting._BoostingRule):
        def histogram(self, block, row, *args):
            rows_scanned.add(len(row))
            return super().histogram(block, row, *args)

    monkeypatch.setattr(boosting, "_BoostingRule", CountingRule)
    monkeypatch.setattr(growth, "HISTOGRAM_BYTES_PER_RUN", run_bytes)
    nodes_with_subtraction = load_all_nodes(BOOSTED.fit(training, settings))
    rows_with_subtraction = rows_scanned.value
    monkeypatch.setattr(growth, "KEPT_HISTOGRAM_BYTES", 0)
    np.testing.assert_equal(
        tuple(nodes_with_subtraction),
        tuple(load_all_nodes(BOOSTED.fit(training, settings))),
    )
    assert rows_with_subtraction < share * (rows_scanned.value - rows_with_subtraction)


def test_boosting_trials_with_same_seed_share_index_and_match_standalone_fits(
    spark, training, monkeypatch
):
    trial_params = [(0.34, 1), (0.5, 1), (0.7, 1), (1.0, 1), (0.5, 2), (0.7, 2)]
    trials = [
        Trial(BoostingSettings(3, feature_share=fraction, trees=2, seed=seed))
        for fraction, seed in trial_params
    ]
    index_counts = set()

    def grow_and_count_indexes(blocks, rule):
        index_counts.update(blocks.map(lambda block: len(block.indexes)).collect())
        return growth.grow(blocks, rule)

    with monkeypatch.context() as patch:
        patch.setattr(boosting, "grow", grow_and_count_indexes)
        batched_models = fit_all_trials(BOOSTED, training, trials)
    assert index_counts == {2}
    for trial in trials[::2]:
        standalone = BOOSTED.fit(training, trial.settings)
        np.testing.assert_array_equal(
            batched_models[trial].probability(FEATURES),
            standalone.probability(FEATURES),
        )
