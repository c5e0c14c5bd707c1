"""ROC curves and AUC, exact for any number of distinct scores.

Rows are first aggregated to positive (fraud) and negative counts per distinct score, which avoids skew
from ties. Scores are then processed in range buckets, so one large group is spread across the cluster.
Pass the optional ``slicing`` to reuse bucket boundaries from a table that is cheaper to sample than
``df`` and has a similar score distribution.
"""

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
    lit,
    log,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from paysieve.functions.scalars import DECISION_THRESHOLD, negative_log_probability
from paysieve.names import LABEL, PROBABILITY
from paysieve.operators.joins import skew_aware_lookup_join, null_safe_join
from paysieve.operators.ordering import RANGE_BUCKET, RangeBucketing, running_totals
from paysieve.workspace import checkpoint_dataframe, stored

BINS_PER_LOGIT = 256


def _class_counts(label: str) -> list[Column]:
    return [
        count_if(col(label) == 1).alias("frauds"),
        count_if(col(label) != 1).alias("honest"),
    ]


def _concordant_pairs(partition_cols: Sequence[str], order: str) -> Column:
    """Count concordant pairs between a row's positives and the negatives ranked at or below it; ties count as half."""
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return col("frauds") * (F.sum("honest").over(running_window) - col("honest") / 2)


def _auc_from_pairs(pairs: Column | str) -> Column:
    return try_divide(F.sum(pairs), F.sum("frauds").cast("double") * F.sum("honest"))


def _group_sizes() -> list[Column]:
    return [
        coalesce(F.sum(col("frauds") + col("honest")), lit(0)).alias("row_count"),
        coalesce(F.sum("frauds"), lit(0)).alias("fraud_count"),
    ]


def evaluate(
    df: DataFrame,
    by: Sequence[str] = (),
    label: str = LABEL,
    probability: str = PROBABILITY,
    slicing: RangeBucketing | None = None,
) -> DataFrame:
    """Compute row and fraud counts, ``auc``, ``accuracy``, ``log_loss`` and confusion counts in one pass.

    Spark computes only the metrics that the caller selects.
    """
    slicing = slicing or RangeBucketing.of(df, [*by, probability])
    positives = col("frauds")
    negatives = col("honest")
    prediction = (col(probability) > DECISION_THRESHOLD).cast("int")
    additive_terms = {
        "frauds": positives,
        "honest": negatives,
        "tp": positives * prediction,
        "fp": negatives * prediction,
        "loss": positives * negative_log_probability(probability)
        + negatives * negative_log_probability(1 - col(probability)),
        "won_inside": col("won"),
    }
    score_counts = slicing.assign(
        df.groupBy(*by, probability).agg(*_class_counts(label))
    )
    bucket_totals = (
        score_counts.withColumn(
            "won", _concordant_pairs([RANGE_BUCKET, *by], probability)
        )
        .groupBy(RANGE_BUCKET, *by)
        .agg(*[F.sum(term).alias(name) for name, term in additive_terms.items()])
    )
    # Treat each bucket as one tied score, then replace its half-counted ties with the exact within-bucket count.
    concordant_count = (
        _concordant_pairs(by, RANGE_BUCKET)
        - positives * (negatives / 2)
        + col("won_inside")
    )
    row_count = F.sum(positives + negatives)
    tn = F.sum(negatives - col("fp"))
    return (
        bucket_totals.withColumn("won", concordant_count)
        .groupBy(*by)
        .agg(
            *_group_sizes(),
            _auc_from_pairs("won").alias("auc"),
            ((tn + F.sum("tp")) / row_count).alias("accuracy"),
            (F.sum("loss") / row_count).alias("log_loss"),
            tn.alias("tn"),
            F.sum("fp").alias("fp"),
            F.sum(positives - col("tp")).alias("fn"),
            F.sum("tp").alias("tp"),
        )
    )


def roc_auc(
    df: DataFrame,
    by: Sequence[str] = (),
    label: str = LABEL,
    probability: str = PROBABILITY,
    slicing: RangeBucketing | None = None,
) -> DataFrame:
    """Compute exact ROC AUC: the fraction of (positive, negative) pairs in which the positive scores higher.

    Ties count as half. The AUC is null if only one class is present.
    """
    return evaluate(df, by, label, probability, slicing).select(
        *by, "row_count", "fraud_count", "auc"
    )


def approx_roc_auc(
    df: DataFrame,
    by: Sequence[str] = (),
    label: str = LABEL,
    probability: str = PROBABILITY,
    max_error: float = 0.002,
) -> DataFrame:
    """Estimate ROC AUC to within ``max_error``, usually with a single aggregation and without sorting any scores.

    Scores are counted in narrow log-odds bins. Only pairs within a bin of unequal scores have an unknown
    order, which bounds the error. In the rare case that a group's bound exceeds ``max_error``, its AUC is
    computed exactly.
    """
    score = col(probability)
    log_odds = log(score + 1e-300) - log(1 - score + 1e-300)
    bin_counts = df.groupBy(*by, floor(log_odds * BINS_PER_LOGIT).alias("band")).agg(
        *_class_counts(label),
        (F.min(score) < F.max(score)).cast("int").alias("is_mixed"),
    )
    pair_error_bound = col("is_mixed") * col("frauds") * (col("honest") / 2)
    estimates = checkpoint_dataframe(
        bin_counts.withColumn("won", _concordant_pairs(by, "band"))
        .groupBy(*by)
        .agg(
            *_group_sizes(),
            _auc_from_pairs("won").alias("auc"),
            (_auc_from_pairs(pair_error_bound) > max_error)
            .eqNullSafe(True)
            .alias("is_loose"),
        )
    )
    fallback_groups = estimates.where("is_loose")
    result = estimates.where(~col("is_loose")).drop("is_loose")
    if not fallback_groups.isEmpty():
        fallback_df = (
            null_safe_join(df, fallback_groups.select(*by), by, "left_semi")
            if by
            else df
        )
        result = result.unionByName(roc_auc(fallback_df, by, label, probability))
    return result.withColumnRenamed("auc", "auc_estimate")


def compare_aucs(
    df: DataFrame, by: Sequence[str], score_a: str, score_b: str, label: str = LABEL
) -> DataFrame:
    """Compute ``auc_a`` and ``auc_b`` for two score columns on the same rows, and the standard error of their difference.

    Uses the method of DeLong et al. (1988). A row's *placement value* is the fraction of the other class that it is
    correctly ranked against. The standard error comes from the within-class variance of the difference between each
    row's two placement values, and is null if a class has fewer than two rows.
    """
    paired_df = stored(
        df.select(*by, label, col(score_a).alias("a"), col(score_b).alias("b")),
        "paired-scores",
    )
    group_cols = [*by, "side"]
    grouped_scores = paired_df.unpivot(
        [*by, label], ["a", "b"], "side", "score"
    ).groupBy(*group_cols, "score")
    score_counts = stored(grouped_scores.agg(*_class_counts(label)), "ties")
    placements = running_totals(
        score_counts, ["score"], ["frauds", "honest"], group_cols
    ).select(
        *group_cols,
        "score",
        expr("frauds + honest AS ties"),
        expr("try_divide(running_honest - honest / 2, total_honest) AS of_fraud"),
        expr("1 - try_divide(running_frauds - frauds / 2, total_frauds) AS of_honest"),
    )
    placements = stored(placements, "placements")
    is_fraud = col(label) == 1
    for side in "ab":
        side_placements = placements.where(col("side") == side).withColumnRenamed(
            "score", side
        )
        placement = when(is_fraud, col("of_fraud")).otherwise(col("of_honest"))
        joined_df = skew_aware_lookup_join(
            paired_df, side_placements, [*by, side], "ties"
        ).withColumn(side, placement)
        paired_df = stored(joined_df.select(*paired_df.columns), "placed")
    variances = [
        try_divide(
            var_samp(when(is_in_class, col("a") - col("b"))), count_if(is_in_class)
        )
        for is_in_class in (is_fraud, ~is_fraud)
    ]
    return paired_df.groupBy(*by).agg(
        count("*").alias("row_count"),
        count_if(is_fraud).alias("fraud_count"),
        *[avg(when(is_fraud, col(side))).alias(f"auc_{side}") for side in "ab"],
        sqrt(sum(variances)).alias("standard_error"),
    )


def _cumulative_counts_by_threshold(
    df: DataFrame,
    by: Sequence[str],
    label: str,
    probability: str,
    slicing: RangeBucketing | None,
) -> DataFrame:
    """Return one row per distinct score, with ``tp`` and ``fp`` counting the rows at or above that score."""
    slicing = slicing or RangeBucketing.of(df, [*by, probability])
    score_counts = df.groupBy(*by, probability).agg(*_class_counts(label))
    return running_totals(
        score_counts, [probability], ["frauds", "honest"], by, slicing
    ).withColumns(
        {
            "threshold": col(probability),
            "tp": expr("total_frauds - running_frauds + frauds"),
            "fp": expr("total_honest - running_honest + honest"),
        }
    )


def roc_curve(
    df: DataFrame,
    by: Sequence[str] = (),
    label: str = LABEL,
    probability: str = PROBABILITY,
    slicing: RangeBucketing | None = None,
    drop_intermediate: bool = True,
) -> DataFrame:
    """Return the points of the ROC curve, including the origin, which has a null ``threshold``.

    With ``drop_intermediate``, a point is dropped when the ``tp`` and ``fp`` increments before and after it are equal.
    """
    points = _cumulative_counts_by_threshold(df, by, label, probability, slicing)
    is_max_threshold = expr("tp = frauds AND fp = honest")
    if drop_intermediate:
        points = points.where(
            is_max_threshold
            | ~expr("frauds <=> previous_frauds AND honest <=> previous_honest")
        )
    point = struct("threshold", "tp", "fp")
    origin = expr("named_struct('threshold', double(NULL), 'tp', 0L, 'fp', 0L)")
    points_with_origin = inline(
        when(is_max_threshold, array(origin, point)).otherwise(array(point))
    )
    return points.select(
        *by, "total_frauds", "total_honest", points_with_origin
    ).select(
        *by,
        "threshold",
        "tp",
        "fp",
        try_divide("tp", "total_frauds").alias("tpr"),
        try_divide("fp", "total_honest").alias("fpr"),
    )


def operating_points(
    df: DataFrame,
    by: Sequence[str] = (),
    label: str = LABEL,
    probability: str = PROBABILITY,
    slicing: RangeBucketing | None = None,
    budgets_per_mille: Sequence[int] = (1, 10, 50),
) -> DataFrame:
    """Return the lowest threshold within each per-mille false positive rate budget, with its ``tp``, ``fp`` and ``tpr``."""
    points = _cumulative_counts_by_threshold(df, by, label, probability, slicing)
    points_by_budget = points.withColumn(
        "budget_per_mille", explode(lit(list(budgets_per_mille)))
    )
    is_within_budget = expr("1000 * fp <= budget_per_mille * total_honest")
    true_positives = F.max(when(is_within_budget, col("tp")).otherwise(0))
    return points_by_budget.groupBy(*by, "budget_per_mille").agg(
        F.min(when(is_within_budget, col("threshold"))).alias("threshold"),
        true_positives.alias("tp"),
        F.max(when(is_within_budget, col("fp")).otherwise(0)).alias("fp"),
        try_divide(true_positives, F.max("total_frauds")).alias("tpr"),
    )
