"""Jobs that evaluate the fraud detection performance of the external scorers in ``risk_scores``.

Unless stated otherwise, log rows are deduplicated, and only rows with a label and a score in [0, 1]
are included.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paysieve.functions.scalars import WEEK, period_number
from paysieve.names import KEY, PROBABILITY, SCORER, TIME
from paysieve.operators import metrics, roc, scores
from paysieve.operators.ordering import RangeBucketing
from paysieve.sources.payments import read_source
from paysieve.sources.tables import read_table
from paysieve.workspace import leaves_only_its_result


class _ScoreLog:
    """The score log joined to its labels. Score range buckets are computed from the log alone to avoid the join."""

    def __init__(
        self, spark: SparkSession, folder: str, keep: Sequence[str] = ()
    ) -> None:
        self._log = read_table(spark, folder, "risk_scores")
        labelled_df = scores.join_scores_with_labels(
            self._log, read_source(spark, folder, "train_transaction"), keep
        )
        self.rows = labelled_df.withColumn("week", period_number(TIME, WEEK))

    def slicing(self, *group_cols: str) -> RangeBucketing:
        return RangeBucketing.of(
            scores.filter_valid_scores(self._log),
            [*group_cols, PROBABILITY],
            self._log.count(),
        )


def threshold_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each logged score to a prediction, with its true label if known. Invalid scores are kept as nulls."""
    return scores.build_decisions(
        read_table(spark, folder, "risk_scores"),
        read_source(spark, folder, "train_transaction"),
    )


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each scorer's accuracy and the baseline accuracy of never predicting fraud."""
    return metrics.accuracy(_ScoreLog(spark, folder).rows, [SCORER])


def log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each scorer's mean negative log-likelihood."""
    return metrics.log_loss(_ScoreLog(spark, folder).rows, [SCORER])


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Count each scorer's predictions by actual and predicted class."""
    return metrics.confusion_matrix(_ScoreLog(spark, folder).rows, [SCORER])


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each scorer's confusion matrix counts at decision thresholds from 0 to 100 percent."""
    sweep_df = metrics.threshold_sweep(
        _ScoreLog(spark, folder).rows, [SCORER], steps=100
    )
    return sweep_df.withColumnRenamed("step", "threshold_percent")


def best_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Select the decision threshold from 0.1 to 0.9 that maximises each scorer's mean weekly accuracy."""
    sweep_df = metrics.threshold_sweep(
        _ScoreLog(spark, folder).rows, [SCORER, "week"], steps=10
    )
    weekly_df = sweep_df.where(col("step").between(1, 9)).withColumnRenamed(
        "step", "candidate"
    )
    return metrics.best_params(weekly_df, "accuracy", [SCORER]).select(
        SCORER,
        "candidate",
        (col("candidate") / 10).alias("threshold"),
        col("mean_score").alias("mean_accuracy"),
        "fold_count",
    )


def score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each scorer's predicted probability with the observed fraud rate in ten score bins."""
    return metrics.calibration(_ScoreLog(spark, folder).rows, [SCORER])


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each scorer's exact area under the ROC curve (AUC)."""
    score_log = _ScoreLog(spark, folder)
    return roc.roc_auc(score_log.rows, [SCORER], slicing=score_log.slicing())


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each scorer's ROC AUC to within 0.002, for frequent checks on very large logs."""
    return roc.approx_roc_auc(_ScoreLog(spark, folder).rows, [SCORER])


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each scorer's exact ROC curve, dropping redundant points."""
    score_log = _ScoreLog(spark, folder)
    return roc.roc_curve(score_log.rows, [SCORER], slicing=score_log.slicing())


def operating_points(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each scorer's recall with at most 1, 10 and 50 false positives per thousand legitimate payments."""
    score_log = _ScoreLog(spark, folder)
    return roc.operating_points(score_log.rows, [SCORER], slicing=score_log.slicing())


def weekly_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each scorer's weekly ROC AUC, accuracy and log loss to detect performance degradation."""
    score_log = _ScoreLog(spark, folder)
    return roc.evaluate(
        score_log.rows, [SCORER, "week"], slicing=score_log.slicing()
    ).drop(*metrics.CONFUSION_CELLS)


def auc_by_card(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each scorer's ROC AUC for every card account with both fraudulent and legitimate payments."""
    score_log = _ScoreLog(spark, folder, keep=["card1"])
    auc_df = roc.roc_auc(
        score_log.rows.where(col("card1").isNotNull()),
        [SCORER, "card1"],
        slicing=score_log.slicing("card1"),
    )
    return auc_df.where(col("auc").isNotNull())


@leaves_only_its_result
def paired_scorer_test(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the ROC AUCs of each pair of scorers on the payments that both scored.

    The result includes the standard error of the AUC difference, for significance testing.
    """
    scores_df = _ScoreLog(spark, folder).rows
    left_df = scores_df.withColumnsRenamed({SCORER: "scorer_a", PROBABILITY: "first"})
    right_df = scores_df.select(
        KEY, col(SCORER).alias("scorer_b"), col(PROBABILITY).alias("second")
    )
    paired_df = left_df.join(right_df, KEY).where(col("scorer_a") < col("scorer_b"))
    return roc.compare_aucs(paired_df, ["scorer_a", "scorer_b"], "first", "second")
