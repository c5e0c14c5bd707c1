"""Classification and calibration metrics. Each takes any table with a 0/1 label and a probability in [0, 1]."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from paysieve.functions.scalars import (
    DECISION_THRESHOLD,
    row_log_loss,
    threshold_predict,
)
from paysieve.names import LABEL, PROBABILITY

# The cells of a confusion matrix as (actual, predicted).
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}

# Mean scores within this tolerance differ only by floating-point error and count as a tie.
TIE_TOLERANCE = 1e-12


def accuracy(
    df: DataFrame,
    by: Sequence[str] = (),
    label: str = LABEL,
    probability: str = PROBABILITY,
) -> DataFrame:
    """Compute accuracy, along with the ``baseline_accuracy`` of never predicting fraud."""
    row_count = count("*")
    correct_count = count_if(threshold_predict(probability) == col(label))
    return df.groupBy(*by).agg(
        row_count.alias("row_count"),
        correct_count.alias("correct_count"),
        try_divide(correct_count, row_count).alias("accuracy"),
        try_divide(count_if(col(label) == 0), row_count).alias("baseline_accuracy"),
    )


def log_loss(
    df: DataFrame,
    by: Sequence[str] = (),
    label: str = LABEL,
    probability: str = PROBABILITY,
) -> DataFrame:
    """Compute the mean negative log-likelihood. The result is finite even for probabilities of exactly 0 or 1."""
    return df.groupBy(*by).agg(
        count("*").alias("row_count"),
        avg(row_log_loss(label, probability)).alias("log_loss"),
    )


def confusion_counts(
    df: DataFrame,
    by: Sequence[Column | str] = (),
    label: str = LABEL,
    probability: str = PROBABILITY,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Return one row per group with the ``tp``, ``fp``, ``fn`` and ``tn`` counts."""
    prediction = threshold_predict(probability, threshold)
    return df.groupBy(*by).agg(
        *[
            count_if((col(label) == actual) & (prediction == predicted)).alias(cell)
            for cell, (actual, predicted) in CONFUSION_CELLS.items()
        ]
    )


def confusion_matrix(
    df: DataFrame,
    by: Sequence[str] = (),
    label: str = LABEL,
    probability: str = PROBABILITY,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Return four rows per group, one for each ``actual`` and ``predicted`` pair, including zero counts."""
    cells = [
        struct(
            lit(actual).alias("actual"),
            lit(predicted).alias("predicted"),
            col(cell).alias("row_count"),
        )
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    return confusion_counts(df, by, label, probability, threshold).select(
        *by, inline(array(*cells))
    )


def threshold_sweep(
    df: DataFrame,
    by: Sequence[str] = (),
    label: str = LABEL,
    probability: str = PROBABILITY,
    steps: int = 100,
) -> DataFrame:
    """Compute confusion counts and accuracy at every threshold ``step / steps`` from 0 to 1.

    Rows are pre-aggregated by the number of thresholds they exceed, so only those counts are exploded.
    """
    nearest_step = floor(col(probability) * steps + 0.5)
    thresholds_exceeded = nearest_step + (col(probability) > nearest_step / steps).cast(
        "int"
    )
    bin_counts = df.groupBy(*by, label, thresholds_exceeded.alias("exceeded")).count()
    exploded_df = bin_counts.withColumn("step", explode(sequence(lit(0), lit(steps))))
    prediction = (col("step") < col("exceeded")).cast("int")
    counts = exploded_df.groupBy(*by, "step").agg(
        *[
            F.sum(
                when(
                    (col(label) == actual) & (prediction == predicted), col("count")
                ).otherwise(0)
            ).alias(cell)
            for cell, (actual, predicted) in CONFUSION_CELLS.items()
        ]
    )
    return counts.withColumn("accuracy", expr("try_divide(tp + tn, tp + fp + fn + tn)"))


def calibration(
    df: DataFrame,
    by: Sequence[str] = (),
    label: str = LABEL,
    probability: str = PROBABILITY,
    bins: int = 10,
) -> DataFrame:
    """Compare mean predicted probability with observed fraud rate in each non-empty, equal-width score bin."""
    bin_index = least(floor(col(probability) * bins), lit(bins - 1)).cast("int")
    row_count = count("*")
    fraud_count = count_if(col(label) == 1)
    return df.groupBy(*by, bin_index.alias("bin")).agg(
        row_count.alias("row_count"),
        fraud_count.alias("fraud_count"),
        avg(probability).alias("mean_score"),
        (fraud_count / row_count).alias("fraud_rate"),
    )


def rank_candidates(
    fold_scores: DataFrame, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each ``candidate``'s unweighted ``mean_score`` over its non-null fold scores, plus an ``is_best`` flag.

    The best candidate has the highest mean, with ties broken by lowest candidate number. The comparison
    window processes only one row per candidate.
    """
    mean_scores = fold_scores.groupBy(*by, "candidate").agg(
        avg(score).alias("mean_score"), count(score).alias("fold_count")
    )
    group_window = Window.partitionBy(*by)
    is_below_best = (
        col("mean_score") < F.max("mean_score").over(group_window) - TIE_TOLERANCE
    )
    candidates = mean_scores.withColumn(
        "contender", when(~is_below_best, col("candidate"))
    )
    best_candidate = coalesce(
        F.min("contender").over(group_window), F.min("candidate").over(group_window)
    )
    return candidates.withColumn("is_best", col("candidate") == best_candidate).drop(
        "contender"
    )


def best_params(
    fold_scores: DataFrame, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the best candidate from ``rank_candidates`` for each group."""
    return rank_candidates(fold_scores, score, by).where("is_best").drop("is_best")
