"""Validate and deduplicate a log of third-party risk scores. Rows with the same scorer and key are exact duplicates."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id, when

from paysieve.functions.scalars import is_probability, threshold_predict
from paysieve.names import KEY, LABEL, PROBABILITY, SCORE, SCORER, TIME
from paysieve.operators.joins import attach_label
from paysieve.workspace import get_shuffle_partition_count

# A task holds its distinct rows in a hash table and then sorts them, which takes about 350 bytes per row.
ROWS_PER_TASK = 1_000_000


def filter_valid_scores(score_log: DataFrame) -> DataFrame:
    """Keep rows with a score in [0, 1] and rename the score to ``probability``. Duplicates are not removed."""
    return score_log.where(is_probability(SCORE)).withColumnRenamed(SCORE, PROBABILITY)


def join_scores_with_labels(
    score_log: DataFrame, payments: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per valid score of a labelled payment, with the payment's label and time.

    The partition count scales with the input size. Rows are first deduplicated per input partition so that duplicates
    cannot skew the join key. A sort-merge join is forced because Spark underestimates the size of a few columns from
    a wide, well-compressed table and would otherwise broadcast every payment.
    """
    num_partitions = max(
        get_shuffle_partition_count(score_log.sparkSession),
        math.ceil(max(score_log.count(), payments.count()) / ROWS_PER_TASK),
    )
    scores = filter_valid_scores(score_log).select(
        KEY, SCORER, PROBABILITY, *keep, spark_partition_id().alias("_reader")
    )
    scores = (
        scores.repartition(num_partitions, KEY, SCORER, "_reader")
        .distinct()
        .drop("_reader")
    )
    labels = (
        payments.where(col(LABEL).isNotNull())
        .select(KEY, LABEL, TIME)
        .repartition(num_partitions, KEY)
    )
    return (
        scores.repartition(num_partitions, KEY)
        .distinct()
        .join(labels.hint("merge"), KEY)
    )


def build_decisions(score_log: DataFrame, payments: DataFrame) -> DataFrame:
    """Return one row per scorer and key with its prediction and label, each null if unknown."""
    scores = score_log.select(
        KEY, SCORER, when(is_probability(SCORE), col(SCORE)).alias(PROBABILITY)
    ).distinct()
    return attach_label(
        scores.withColumn("predicted", threshold_predict(PROBABILITY)), payments
    )


def get_payment_scores(
    payments: DataFrame, score_log: DataFrame, scorer: str
) -> DataFrame:
    """Return the probability from ``scorer`` for every payment, or null if it has no valid score."""
    scores = (
        filter_valid_scores(score_log)
        .where(col(SCORER) == scorer)
        .select(KEY, PROBABILITY)
        .distinct()
    )
    return payments.select(KEY).join(scores, KEY, "left")
