"""End-to-end tests for the modelling jobs, evaluated on held-out rows."""

from dataclasses import replace
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from paysieve.__main__ import build_parser, main
from paysieve.models.boosting import BoostingSettings
from paysieve.models.families import FOREST
from paysieve.models.logistic import LogisticSettings
from paysieve.plans import modelling, preparation, preparation_sql
from paysieve.plans.preparation import PreparedData
from paysieve.settings import JobSettings
from paysieve.sources.outputs import OutputFolder
from paysieve.workspace import run_concurrently, get_checkpoint_dir
from tests import brute_force
from tests.support import assert_rows_equal, connect_duckdb, pairwise_auc


@pytest.fixture(scope="module")
def fit_rows(sample_tables):
    """Return the features and labels of the fit split, computed with DuckDB."""
    rows = connect_duckdb(sample_tables).sql(f"""
        SELECT features, vectors.isfraud FROM ({preparation_sql.FEATURE_VECTORS}) vectors
        JOIN ({preparation_sql.TIME_SPLIT}) USING (transactionid) WHERE split = 'fit'
    """)
    return tuple(map(np.array, zip(*rows.fetchall())))


@pytest.fixture(scope="module")
def slow_results(spark, small_tables, sample_tables, awkward_tables):
    """Run the slow jobs concurrently, since a single fit makes many short passes that leave most cores idle."""
    jobs = {
        "boosted_fit": (modelling.boosted_fit, sample_tables),
        "compare_models": (modelling.compare_models, sample_tables),
        "compare_awkward": (modelling.compare_models, awkward_tables),
        "loss_curve": (modelling.boosted_loss_curve, small_tables),
        "forest_fit": (modelling.forest_fit, sample_tables),
    }
    results = run_concurrently(
        spark, [partial(job, spark, input_dir) for job, input_dir in jobs.values()]
    )
    return {name: result_df.toPandas() for name, result_df in zip(jobs, results)}


def validation_auc(predictions: pd.DataFrame) -> float:
    validation = predictions[predictions.split == "validation"]
    return pairwise_auc(zip(validation.isfraud, validation.probability))


def baseline_log_loss(fraud_rate: float) -> float:
    return -fraud_rate * np.log(fraud_rate) - (1 - fraud_rate) * np.log(1 - fraud_rate)


def test_logistic_coefficients_minimise_objective(spark, sample_tables, fit_rows):
    features, labels = fit_rows
    *terms, (name, intercept) = modelling.logistic_fit(spark, sample_tables).collect()
    weights = np.array([coefficient for _, coefficient in terms])
    residuals = brute_force.sigmoid(features @ weights + intercept) - labels
    assert name == "(intercept)"
    assert abs(residuals.sum()) < 0.01
    assert (
        np.abs(residuals @ (features - features.mean(axis=0)) + weights)
        < 0.01 * (1 + features.std(axis=0))
    ).all()


@pytest.mark.parametrize("job", ["forest_fit", "boosted_fit"])
def test_tree_models_detect_fraud_in_validation_split(slow_results, job):
    predictions = slow_results[job]
    fit_predictions = predictions[predictions.split == "fit"]
    assert predictions.transactionid.is_unique
    assert predictions.probability.between(0, 1).all()
    assert fit_predictions.probability.mean() == pytest.approx(
        fit_predictions.isfraud.mean(), abs=0.01
    )
    assert validation_auc(predictions) > 0.8


def test_mllib_baseline_detects_fraud_in_validation_split(spark, sample_tables):
    assert (
        pairwise_auc(
            modelling.mllib_baseline(spark, sample_tables)
            .select("isfraud", "probability")
            .collect()
        )
        > 0.7
    )


def test_important_features_are_correlated_with_fraud(spark, sample_tables, fit_rows):
    features, labels = fit_rows
    feature_names = [
        row.feature_name
        for row in modelling.logistic_fit(spark, sample_tables).collect()
    ][:-1]
    non_constant_features = pd.DataFrame(features, columns=feature_names).loc[
        :, features.std(axis=0) > 0
    ]
    top_correlated = (
        non_constant_features.corrwith(pd.Series(labels)).abs().nlargest(30).index
    )
    ranking = (
        modelling.forest_feature_importance(spark, sample_tables)
        .toPandas()
        .sort_values("place")
    )
    assert sorted(ranking.feature_name) == sorted(feature_names)
    assert ranking.importance.is_monotonic_decreasing
    assert ranking.importance.sum() == pytest.approx(1)
    assert ranking.feature_name.head(10).isin(top_correlated).sum() >= 5


def test_boosting_training_loss_decreases_and_one_iteration_is_marked_best(
    slow_results, small_tables
):
    curve = slow_results["loss_curve"].sort_values("tree_count")
    fraud_rate_sql = (
        f"SELECT avg(isfraud) FROM ({preparation_sql.TIME_SPLIT}) WHERE split = 'fit'"
    )
    [(fraud_rate,)] = connect_duckdb(small_tables).sql(fraud_rate_sql).fetchall()
    assert list(curve.tree_count) == list(range(1, 101))
    assert curve.fit_log_loss.diff().max() <= 0.001
    assert curve.fit_log_loss.iloc[-1] < baseline_log_loss(fraud_rate)
    assert list(curve.index[curve.is_best]) == [curve.validation_log_loss.idxmin()]


def test_model_families_are_compared_on_same_edge_case_rows(slow_results):
    results = slow_results["compare_awkward"]
    assert sorted(results.model) == ["boosted", "forest", "logistic"]
    assert results.row_count.nunique() == results.fraud_count.nunique() == 1
    assert (
        results.tn + results.fp + results.fn + results.tp == results.row_count
    ).all()
    assert (results.fn + results.tp == results.fraud_count).all()


def test_all_model_families_detect_fraud_in_validation_split(slow_results):
    assert (slow_results["compare_models"].auc > 0.7).all()


def test_backtest_expands_training_window_by_one_fifth_per_period(spark, sample_tables):
    [(total,)] = (
        connect_duckdb(sample_tables)
        .sql("SELECT count(*) FROM train_transaction")
        .fetchall()
    )
    periods = (
        modelling.logistic_backtest(spark, sample_tables)
        .toPandas()
        .sort_values("period")
    )
    assert list(periods.fit_count) == [period * total // 5 for period in range(1, 5)]
    assert list(periods.fit_count + periods.validation_count) == [
        period * total // 5 for period in range(2, 6)
    ]
    assert (periods.auc > 0.8).all()


def test_logistic_search_selects_best_candidate_from_saved_fold_scores(
    spark, sample_tables, tmp_path
):
    best_results = modelling.logistic_search(
        spark, sample_tables, str(tmp_path)
    ).collect()
    saved_df = OutputFolder(spark, tmp_path).current().read("fold_scores")
    scores_df = modelling.cross_validate(spark, sample_tables, str(tmp_path))
    assert_rows_equal(saved_df.select(scores_df.columns), scores_df.collect())
    assert scores_df.count() == 50
    assert len(list((tmp_path / "search").iterdir())) == 1
    for best in best_results:
        mean_scores = scores_df.toPandas().groupby("c")[best.metric].mean().round(12)
        assert (best.best_c, best.mean_score) == pytest.approx(
            (mean_scores.idxmax(), mean_scores.max())
        )
        assert best.validation_auc > 0.8


def test_full_forest_search_selects_single_best_candidate(
    spark, sample_tables, tmp_path
):
    ranking = modelling.forest_search(spark, sample_tables, str(tmp_path)).toPandas()
    ranking = ranking.set_index("candidate").sort_index()
    assert list(ranking.index) == list(range(100))
    assert (
        list(ranking.index[ranking.is_best])
        == list(ranking.validation_auc.dropna().index)
        == [ranking.mean_accuracy.idxmax()]
    )
    assert ranking.validation_auc.max() > 0.8
    assert OutputFolder(spark, tmp_path).current().read("fold_scores").count() == 300


class ReducedTreeSearch(JobSettings):
    """Job settings that reduce the tree count of the sampled hyperparameter candidates."""

    def candidates(self, family):
        return [
            replace(params, trees=20) if hasattr(params, "trees") else params
            for params in super().candidates(family)
        ]


def test_cli_forwards_max_levels(spark, small_tables, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "jobs",
                "forest-fraud-job",
                small_tables,
                "--max-levels",
                "3",
                "--max-bins",
                "8",
            ]
        )
    assert "more than 3 indicators" in capsys.readouterr().err
    assert {
        candidate.max_bins for candidate in JobSettings(max_bins=8).candidates(FOREST)
    } == {8}


def test_every_feature_can_be_selected_by_exact_name(spark, awkward_tables, tmp_path):
    summary = preparation.named_feature_tables(
        spark, awkward_tables, str(tmp_path)
    ).toPandas()
    fit_stats = summary[summary.split == "fit"].sort_values("ordinal")
    saved = (
        pd.read_parquet(next(tmp_path.glob("v*/fit")))
        .set_index(["transactionid", "isfraud"])
        .sort_index()
    )
    vectors = (
        PreparedData.read(spark, awkward_tables)
        .split("fit")
        .toPandas()
        .sort_values("transactionid")
    )
    assert list(saved.columns) == [
        name.replace("${", "$_{") for name in fit_stats.feature_name
    ]
    np.testing.assert_allclose(saved, np.stack(vectors.features))
    np.testing.assert_allclose(
        fit_stats[["min_value", "max_value", "mean_value"]],
        saved.agg(["min", "max", "mean"]).T,
    )


def test_logistic_job_publishes_consistent_outputs(
    spark, sample_tables, tmp_path, capsys
):
    main(
        [
            "jobs",
            "logistic-fraud-job",
            sample_tables,
            "--output",
            str(tmp_path),
            "--show",
            "0",
        ]
    )
    version = OutputFolder(spark, tmp_path).current()
    predictions = version.read("predictions").toPandas()
    metrics = version.read("metrics").first()
    curve = version.read("roc_curve").toPandas().sort_values(["fp", "tp"])
    submission = pd.concat(
        map(pd.read_csv, tmp_path.glob("v*/submission.csv/*.csv"))
    ).sort_values("TransactionID")
    test_predictions = predictions[predictions.split == "test"].sort_values(
        "transactionid"
    )

    assert "|TransactionID|" in capsys.readouterr().out
    assert version.read_json("parameters.json")["c"] in [
        10 ** (-4 + 8 * step / 9) for step in range(10)
    ]
    assert metrics.auc > 0.8
    assert [
        validation_auc(predictions),
        np.trapezoid(curve.tpr, curve.fpr),
    ] == pytest.approx([metrics.auc] * 2)
    assert_rows_equal(
        version.read("confusion_matrix"),
        [
            (0, 0, metrics.tn),
            (0, 1, metrics.fp),
            (1, 0, metrics.fn),
            (1, 1, metrics.tp),
        ],
    )
    assert list(submission.TransactionID) == sorted(
        pd.read_parquet(f"{sample_tables}/test_transaction.parquet").transactionid
    )
    np.testing.assert_allclose(
        submission.isFraud, test_predictions.probability, atol=1e-12
    )


def test_cli_saves_and_prints_result(spark, small_tables, tmp_path, capsys):
    main(["exploration", "class-balance", small_tables, "--save", str(tmp_path)])
    assert "Not Fraud" in capsys.readouterr().out
    assert OutputFolder(spark, tmp_path).current().read("result").count() == 2


def test_cli_reports_missing_source(spark, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["preparation", "prepare-features", str(tmp_path)])
    assert exc_info.value.code == 1
    assert (
        "neither train_transaction.parquet nor train_transaction.csv"
        in capsys.readouterr().err
    )
    assert "streams" in build_parser().format_help()
