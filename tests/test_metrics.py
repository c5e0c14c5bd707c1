"""Test evaluation metrics against hand-computed examples and a brute-force pairwise AUC."""

import random

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from paysieve.operators import metrics, roc
from paysieve.plans import evaluation, evaluation_sql
from tests.support import (
    HYPOTHESIS_SETTINGS,
    assert_rows_equal,
    connect_duckdb,
    pairwise_auc,
    table,
)

PREDICTION_SCHEMA = "isfraud int, probability double"
EXAMPLE_PREDICTIONS = [(0, 0.1), (0, 0.4), (1, 0.4), (0, 0.5), (1, 0.8), (1, 0.9)]


def test_summary_metrics_match_hand_computed_values(spark):
    result = (
        roc.evaluate(table(spark, EXAMPLE_PREDICTIONS, PREDICTION_SCHEMA))
        .first()
        .asDict()
    )
    counts = {"row_count": 6, "fraud_count": 3, "tn": 3, "fp": 0, "fn": 1, "tp": 2}
    assert result == pytest.approx(
        {**counts, "auc": 5 / 6, "accuracy": 5 / 6, "log_loss": 0.425688}, abs=1e-6
    )


def test_confusion_matrix_includes_zero_counts(spark):
    assert_rows_equal(
        metrics.confusion_matrix(table(spark, EXAMPLE_PREDICTIONS, PREDICTION_SCHEMA)),
        [(0, 0, 3), (0, 1, 0), (1, 0, 1), (1, 1, 2)],
    )


def test_roc_curve_matches_hand_computed_points(spark):
    roc_df = roc.roc_curve(table(spark, EXAMPLE_PREDICTIONS, PREDICTION_SCHEMA)).select(
        "threshold", "fp", "tp"
    )
    assert_rows_equal(
        roc_df,
        [(None, 0, 0), (0.9, 0, 1), (0.8, 0, 2), (0.5, 1, 2), (0.4, 2, 3), (0.1, 3, 3)],
    )


def test_roc_curve_optionally_drops_collinear_points(spark):
    predictions_df = table(
        spark, [(int(i >= 50), i / 100) for i in range(100)], PREDICTION_SCHEMA
    )
    assert_rows_equal(
        roc.roc_curve(predictions_df).select("fp", "tp"),
        [(0, 0), (0, 1), (0, 50), (50, 50)],
    )
    assert roc.roc_curve(predictions_df, drop_intermediate=False).count() == 101


@settings(HYPOTHESIS_SETTINGS)
@given(
    rows=st.lists(
        st.tuples(
            st.integers(0, 1), st.sampled_from([0.0, 0.5, 1.0]) | st.floats(0, 1)
        ),
        min_size=20,
    )
)
@example(rows=[(0, 0.3), (1, 0.3), (1, 0.3)])
@example(rows=[(1, 0.2), (1, 0.7)])
@example(rows=[])
def test_roc_auc_matches_pairwise_auc(spark, rows):
    result_df = roc.roc_auc(table(spark, rows, PREDICTION_SCHEMA))
    assert_rows_equal(
        result_df, [(len(rows), sum(label for label, _ in rows), pairwise_auc(rows))]
    )


def test_approx_auc_is_accurate_for_clustered_and_tied_scores(spark):
    rng = random.Random(3)
    signals = [(label, rng.random() + label / 3) for label in [0, 0, 1] * 150]
    transforms = {
        "spread": lambda signal: signal / 2,
        "near zero": lambda signal: signal * 1e-200,
        "one band": lambda signal: 0.25 + signal * 1e-9,
        "tied": lambda signal: float(signal > 0.8),
    }
    groups = {
        name: [(label, transform(signal)) for label, signal in signals]
        for name, transform in transforms.items()
    }
    groups["one class"] = [(0, 0.1), (0, 0.2)]
    predictions_df = table(
        spark,
        [(name, *row) for name, rows in groups.items() for row in rows],
        f"g string, {PREDICTION_SCHEMA}",
    )
    estimates = dict(
        roc.approx_roc_auc(predictions_df, ["g"]).select("g", "auc_estimate").collect()
    )
    assert estimates == pytest.approx(
        {name: pairwise_auc(rows) for name, rows in groups.items()}, abs=0.002
    )


def test_approx_auc_is_close_to_exact_auc_per_scorer(spark, tables):
    exact = sorted(connect_duckdb(tables).sql(evaluation_sql.ROC_AUC).fetchall())
    estimates = sorted(map(tuple, evaluation.approx_roc_auc(spark, tables).collect()))
    assert estimates == [pytest.approx(row, abs=0.002) for row in exact]


def test_threshold_is_null_when_top_score_exceeds_false_positive_budget(spark):
    points_df = roc.operating_points(
        table(spark, [(0, 0.9), (1, 0.8), (0, 0.1)], PREDICTION_SCHEMA),
        budgets_per_mille=[1, 500],
    )
    assert_rows_equal(points_df, [(1, None, 0, 0, 0.0), (500, 0.8, 1, 1, 1.0)])


def test_best_params_picks_first_tied_candidate_and_ignores_null_scores(spark):
    scores = [(0, 0.1), (1, 0.3), (1, None), (2, 0.1 + 0.2), (2, 0.1 + 0.2), (3, None)]
    assert_rows_equal(
        metrics.best_params(table(spark, scores, "candidate int, s double"), "s"),
        [(1, 0.3, 1)],
    )
