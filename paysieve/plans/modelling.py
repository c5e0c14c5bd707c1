"""Classifier training, tuning and evaluation jobs. Models are trained on the earliest 80% of the labelled rows."""

import math
from fractions import Fraction
from functools import partial

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from paysieve.functions.columns import constant_table
from paysieve.functions.vectors import feature_vector, positive_probability
from paysieve.models import search
from paysieve.models.families import BOOSTED, FAMILIES, FOREST, LOGISTIC, ModelFamily
from paysieve.models.scorer import Scorer
from paysieve.models.scoring import (
    predict_probability,
    predict_with_each,
    staged_log_loss,
)
from paysieve.models.search import Search
from paysieve.models.training import TrainingSet
from paysieve.names import (
    FEATURES,
    FIT,
    FOLD,
    KEY,
    LABEL,
    PROBABILITY,
    SPLIT,
    TRAIN,
    VALIDATION,
)
from paysieve.operators.features import FeaturePreprocessor
from paysieve.operators.profile import MAX_MISSING_FRACTION
from paysieve.operators.relational import union_all
from paysieve.operators.roc import evaluate
from paysieve.operators.splits import time_segment
from paysieve.plans.preparation import PreparedData
from paysieve.settings import JobSettings
from paysieve.sources.outputs import OutputFolder
from paysieve.sources.payments import PaymentTables
from paysieve.workspace import leaves_only_its_result, run_concurrently, spread, stored

SEARCH_JOURNAL = "search"
BACKTEST_SEGMENTS = 5

# MLlib caches four bytes per feature per row, regardless of how well the input files compress.
MLLIB_VALUES_PER_TASK = 2**24


@leaves_only_its_result
def logistic_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a logistic regression with C = 1 and return its coefficients on the original feature scales."""
    data = PreparedData.read(spark, folder)
    model = LOGISTIC.fit(data.training_set())
    terms = [
        *zip(data.preparation.feature_names, model.weights.tolist()),
        ("(intercept)", model.intercept),
    ]
    rows = [
        {"feature_name": name, "coefficient": coefficient}
        for name, coefficient in terms
    ]
    return constant_table(spark, rows, "feature_name string, coefficient double")


@leaves_only_its_result
def forest_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a random forest (100 trees, depth 12) and return each labelled payment's fraud probability."""
    return _fit_and_score(FOREST, PreparedData.read(spark, folder))


@leaves_only_its_result
def boosted_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit boosted trees (100 trees, depth 6) and return each labelled payment's fraud probability."""
    return _fit_and_score(BOOSTED, PreparedData.read(spark, folder))


def _fit_and_score(family: ModelFamily, data: PreparedData) -> DataFrame:
    scored_df = predict_probability(
        family.fit(data.training_set()), spread(data.split(FIT, VALIDATION))
    )
    return scored_df.select(KEY, SPLIT, LABEL, PROBABILITY)


@leaves_only_its_result
def mllib_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Score the validation payments with a default MLlib random forest, as a baseline for tuned models."""
    data = PreparedData.read(spark, folder)
    fit_df, validation_df = (
        data.split(name).withColumn(FEATURES, feature_vector())
        for name in (FIT, VALIDATION)
    )
    fit_df = stored(fit_df, "training")
    num_partitions = math.ceil(
        fit_df.count() * len(data.preparation.feature_names) / MLLIB_VALUES_PER_TASK
    )
    if num_partitions > fit_df.rdd.getNumPartitions():
        # Bootstrap sampling depends on row order within a partition, so a retried task must see the same order.
        fit_df = fit_df.repartition(num_partitions, KEY).sortWithinPartitions(KEY)
    model = RandomForestClassifier(featuresCol=FEATURES, labelCol=LABEL, seed=42).fit(
        fit_df
    )
    return model.transform(validation_df).select(
        KEY, LABEL, positive_probability(model.getProbabilityCol()).alias(PROBABILITY)
    )


@leaves_only_its_result
def forest_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank features by their normalised Gini importance in the random forest."""
    data = PreparedData.read(spark, folder)
    feature_names = data.preparation.feature_names
    source_columns = data.preparation.feature_sources
    importances = FOREST.fit(data.training_set()).importances().tolist()
    ranked = sorted(
        zip(feature_names, source_columns, importances),
        key=lambda feature: (-feature[2], feature[0]),
    )
    rows = [
        {
            "feature_name": name,
            "source_column": source,
            "importance": importance,
            "place": rank,
        }
        for rank, (name, source, importance) in enumerate(ranked, start=1)
    ]
    return constant_table(
        spark,
        rows,
        "feature_name string, source_column string, importance double, place int",
    )


@leaves_only_its_result
def boosted_loss_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute fit and validation log loss after each boosting round to show where overfitting starts."""
    data = PreparedData.read(spark, folder)
    losses_df = staged_log_loss(
        BOOSTED.fit(data.training_set()), spread(data.split(FIT, VALIDATION)), [SPLIT]
    )
    curve_df = (
        losses_df.groupBy("tree_count").pivot(SPLIT, [FIT, VALIDATION]).max("log_loss")
    )
    curve_df = stored(
        curve_df.toDF("tree_count", "fit_log_loss", "validation_log_loss"), "curve"
    )
    best_tree_count = (
        curve_df.orderBy("validation_log_loss", "tree_count")
        .limit(1)
        .select("tree_count")
        .scalar()
    )
    return curve_df.withColumn("is_best", col("tree_count") == best_tree_count)


@leaves_only_its_result
def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the three model families with default hyperparameters and evaluate them on the same validation set."""
    data = PreparedData.read(spark, folder)
    training_set = data.training_set().spread()
    models = run_concurrently(
        spark, [partial(family.fit, training_set) for family in FAMILIES.values()]
    )
    return evaluate(
        predict_with_each(dict(zip(FAMILIES, models)), data.split(VALIDATION)),
        ["model"],
    )


@leaves_only_its_result
def logistic_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the logistic model on an expanding window: refit after each fifth of the data and evaluate on the next.

    The preprocessor is also refitted for each period to prevent leakage from later rows. A model
    trained on an early period with no fraud cases predicts no fraud.
    """
    tables = PaymentTables.read(spark, folder, [TRAIN])
    periods = range(1, BACKTEST_SEGMENTS)
    segment = time_segment(
        tables.transactions[TRAIN],
        [Fraction(period, BACKTEST_SEGMENTS) for period in periods],
    )

    def score_period(period: int) -> DataFrame:
        fit_tables = tables.where(segment < period)
        validation_tables = tables.where(segment == period)
        preprocessor = FeaturePreprocessor.learn(
            fit_tables.blocks_within(MAX_MISSING_FRACTION), tables.columns
        )
        fit_df, validation_df = (
            preprocessor.transform(subset.stack(preprocessor.columns), [KEY, LABEL])
            for subset in (fit_tables, validation_tables)
        )
        training_set = TrainingSet.of(
            fit_df, len(preprocessor.feature_names), least_classes=1
        )
        period_df = predict_probability(LOGISTIC.fit(training_set), validation_df)
        return period_df.withColumns(
            {
                "period": lit(period),
                "fit_count": lit(training_set.row_count).cast("long"),
            }
        )

    scored_df = union_all(
        run_concurrently(spark, [partial(score_period, period) for period in periods])
    )
    return evaluate(scored_df, ["period", "fit_count"]).selectExpr(
        "period",
        "fit_count",
        "row_count AS validation_count",
        "fraud_count AS validation_frauds",
        "auc",
        "accuracy",
    )


@leaves_only_its_result
def cross_validate(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: JobSettings = JobSettings(),
) -> DataFrame:
    """Return per-fold scores for each logistic candidate. Resuming an interrupted run skips completed fits."""
    training_set = PreparedData.read(spark, folder, settings).training_set(
        settings.folds(LOGISTIC)
    )
    candidates = settings.candidates(LOGISTIC)
    output_folder = OutputFolder.given_or_unfinished(spark, output, "cross-validation")
    scores = search.cross_validate(
        LOGISTIC, training_set, candidates, output_folder.subfolder(SEARCH_JOURNAL)
    )
    with output_folder.publish() as version:
        fold_scores_df = version.write(
            "fold_scores", search.with_parameters(scores, LOGISTIC, candidates)
        )
    return fold_scores_df.select(
        "candidate", FOLD, "c", "held_out_count", "held_out_frauds", "accuracy", "auc"
    )


@leaves_only_its_result
def logistic_search(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: JobSettings = JobSettings(),
) -> DataFrame:
    """Tune the logistic regression's C by accuracy and by ROC AUC; refit and evaluate both on the validation set."""
    data = PreparedData.read(spark, folder, settings)
    output_folder = OutputFolder.given_or_unfinished(spark, output, "logistic-search")
    training_set = data.training_set(settings.folds(LOGISTIC))
    search_result = Search.run(
        LOGISTIC,
        training_set,
        output_folder.subfolder(SEARCH_JOURNAL),
        settings.candidates(LOGISTIC),
        search.METRICS,
    )
    with output_folder.publish() as version:
        version.write("fold_scores", search_result.fold_scores)
    scored_df = predict_with_each(
        {metric: best.model for metric, best in search_result.winners.items()},
        data.split(VALIDATION),
    )
    metrics_df = evaluate(scored_df, ["model"]).selectExpr(
        "model AS metric",
        "row_count AS validation_count",
        "accuracy AS validation_accuracy",
        "auc AS validation_auc",
    )
    best_rows = [
        {"metric": metric, "best_c": best.settings.c, "mean_score": best.mean_score}
        for metric, best in search_result.winners.items()
    ]
    return constant_table(
        spark, best_rows, "metric string, best_c double, mean_score double"
    ).join(metrics_df, "metric")


@leaves_only_its_result
def forest_search(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: JobSettings = JobSettings(),
) -> DataFrame:
    """Rank 100 sampled random forest candidates by CV accuracy. Save all fold scores and the refitted best model."""
    return _search_and_rank(FOREST, spark, folder, output, settings)


@leaves_only_its_result
def boosted_search(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: JobSettings = JobSettings(),
) -> DataFrame:
    """Rank 100 sampled boosted tree candidates by CV accuracy. Save all fold scores and the refitted best model."""
    return _search_and_rank(BOOSTED, spark, folder, output, settings)


def _search_and_rank(
    family: ModelFamily,
    spark: SparkSession,
    folder: str,
    output: str | None,
    settings: JobSettings,
) -> DataFrame:
    data = PreparedData.read(spark, folder, settings)
    output_folder = OutputFolder.given_or_unfinished(
        spark, output, f"{family.name}-search"
    )
    search_result = tune(family, data, output_folder, settings)
    model = search_result.winners[settings.metric].model
    with output_folder.publish() as version:
        version.write("fold_scores", search_result.fold_scores)
        Scorer(data.preparation, model).save(version)
    auc = (
        evaluate(predict_probability(model, data.split(VALIDATION)), [SPLIT])
        .select("auc")
        .scalar()
    )
    return search_result.ranking(settings.metric).withColumn(
        "validation_auc", when(col("is_best"), auc)
    )


def tune(
    family: ModelFamily,
    data: PreparedData,
    output_folder: OutputFolder,
    settings: JobSettings,
    candidates: list | None = None,
) -> Search:
    """Tune a model family's hyperparameters on the fit split, checkpointing completed fits in ``output_folder``."""
    training_set = data.training_set(settings.folds(family))
    candidates = candidates or settings.candidates(family)
    return Search.run(
        family,
        training_set,
        output_folder.subfolder(SEARCH_JOURNAL),
        candidates,
        [settings.metric],
    )
