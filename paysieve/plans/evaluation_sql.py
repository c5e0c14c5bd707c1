"""DuckDB reference queries for the ``evaluation`` jobs."""

from paysieve.plans.common_sql import LABELLED_SCORES

_IS_CORRECT = "((score > 0.5)::INTEGER = isfraud)"
_LOG_LOSS = "avg(-ln(least(greatest(if(isfraud = 1, score, 1 - score), pow(2, -52)), 1 - pow(2, -52))))"

_THRESHOLDS = f"""
SELECT scorer, score AS threshold, count(*) FILTER (isfraud = 1) AS frauds, count(*) FILTER (isfraud = 0) AS honest,
       (sum(frauds) OVER descending)::BIGINT AS tp, (sum(honest) OVER descending)::BIGINT AS fp,
       nullif(sum(frauds) OVER (PARTITION BY scorer), 0) AS all_frauds,
       nullif(sum(honest) OVER (PARTITION BY scorer), 0) AS all_honest
FROM ({LABELLED_SCORES}) GROUP BY scorer, score WINDOW descending AS (PARTITION BY scorer ORDER BY score DESC)
"""


def _rank_sum_metrics(group_cols: str) -> str:
    """Return SQL for per-group ROC AUC (via the Mann-Whitney rank sum), accuracy and log loss."""
    return f"""
SELECT {group_cols}, count(*) AS row_count, count(*) FILTER (isfraud = 1) AS fraud_count,
       (sum(midrank) FILTER (isfraud = 1) - fraud_count * (fraud_count + 1) / 2)
           / nullif(fraud_count * (row_count - fraud_count), 0) AS auc,
       avg({_IS_CORRECT}::INTEGER) AS accuracy, {_LOG_LOSS} AS log_loss
FROM (SELECT *, rank() OVER (PARTITION BY {group_cols} ORDER BY score)
                + (count(*) OVER (PARTITION BY {group_cols}, score) - 1) / 2 AS midrank
      FROM ({LABELLED_SCORES}))
GROUP BY {group_cols}
"""


DECISIONS = """
SELECT transactionid, scorer, CASE WHEN score BETWEEN 0 AND 1 THEN score END AS probability,
       (probability > 0.5)::INTEGER AS predicted, isfraud
FROM (SELECT DISTINCT transactionid, scorer, score FROM risk_scores) LEFT JOIN train_transaction USING (transactionid)
"""

ACCURACY = f"""
SELECT scorer, count(*) AS row_count, count(*) FILTER {_IS_CORRECT} AS correct_count,
       correct_count / row_count AS accuracy, avg((isfraud = 0)::INTEGER) AS baseline_accuracy
FROM ({LABELLED_SCORES}) GROUP BY scorer
"""

LOG_LOSS = f"SELECT scorer, count(*) AS row_count, {_LOG_LOSS} AS log_loss FROM ({LABELLED_SCORES}) GROUP BY scorer"

CONFUSION_MATRIX = f"""
SELECT scorer, actual, predicted, count(*) FILTER (isfraud = actual AND (score > 0.5)::INTEGER = predicted) AS row_count
FROM (SELECT *, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted FROM ({LABELLED_SCORES}))
GROUP BY ALL
"""

THRESHOLD_SWEEP = f"""
SELECT scorer, threshold_percent,
       count(*) FILTER (flagged AND isfraud = 1) AS tp, count(*) FILTER (flagged AND isfraud = 0) AS fp,
       count(*) FILTER (NOT flagged AND isfraud = 1) AS fn, count(*) FILTER (NOT flagged AND isfraud = 0) AS tn,
       (tp + tn) / count(*) AS accuracy
FROM (SELECT *, score > threshold_percent::DOUBLE / 100 AS flagged
      FROM (SELECT *, unnest(range(101))::INTEGER AS threshold_percent FROM ({LABELLED_SCORES})))
GROUP BY scorer, threshold_percent
"""

BEST_THRESHOLD = f"""
WITH weekly AS (
    SELECT scorer, candidate, week, avg(((score > candidate::DOUBLE / 10)::INTEGER = isfraud)::INTEGER) AS accuracy
    FROM (SELECT *, unnest(range(1, 10))::INTEGER AS candidate FROM ({LABELLED_SCORES})) GROUP BY ALL),
leaders AS (
    SELECT scorer, candidate, candidate::DOUBLE / 10 AS threshold, avg(accuracy) AS mean_accuracy,
           count(*) AS fold_count
    FROM weekly GROUP BY scorer, candidate
    QUALIFY mean_accuracy >= max(mean_accuracy) OVER (PARTITION BY scorer) - 1e-12)
SELECT * FROM leaders QUALIFY candidate = min(candidate) OVER (PARTITION BY scorer)
"""

SCORE_CALIBRATION = f"""
SELECT scorer, least(floor(score * 10), 9)::INTEGER AS bin, count(*) AS row_count,
       count(*) FILTER (isfraud = 1) AS fraud_count, avg(score) AS mean_score, fraud_count / row_count AS fraud_rate
FROM ({LABELLED_SCORES}) GROUP BY scorer, bin
"""

ROC_AUC = (
    f"SELECT scorer, row_count, fraud_count, auc FROM ({_rank_sum_metrics('scorer')})"
)

WEEKLY_METRICS = _rank_sum_metrics("scorer, week")

AUC_BY_CARD = f"""
SELECT scorer, card1, row_count, fraud_count, auc FROM ({_rank_sum_metrics("scorer, card1")})
WHERE card1 IS NOT NULL AND auc IS NOT NULL
"""

ROC_CURVE = f"""
WITH t AS ({_THRESHOLDS}),
points AS (
    SELECT scorer, threshold, tp, fp, all_frauds, all_honest FROM t
    WINDOW descending AS (PARTITION BY scorer ORDER BY threshold DESC)
    QUALIFY row_number() OVER descending = 1 OR [frauds, honest] IS DISTINCT FROM lead([frauds, honest]) OVER descending
    UNION ALL SELECT DISTINCT scorer, NULL, 0, 0, all_frauds, all_honest FROM t)
SELECT scorer, threshold, tp, fp, tp / all_frauds AS tpr, fp / all_honest AS fpr FROM points
"""

OPERATING_POINTS = f"""
SELECT scorer, budget_per_mille, min(threshold) FILTER (fits) AS threshold,
       coalesce(max(tp) FILTER (fits), 0) AS tp, coalesce(max(fp) FILTER (fits), 0) AS fp,
       coalesce(max(tp) FILTER (fits), 0) / max(all_frauds) AS tpr
FROM (SELECT *, 1000 * fp <= budget_per_mille * coalesce(all_honest, 0) AS fits
      FROM (SELECT *, unnest([1, 10, 50]) AS budget_per_mille FROM ({_THRESHOLDS})))
GROUP BY scorer, budget_per_mille
"""


def _delong_placement_sql(score_col: str) -> str:
    """Return SQL for each row's DeLong placement value.

    A row's overall midrank minus its within-class midrank counts the opposite-class rows ranked below it.
    """
    pair_partition = "PARTITION BY scorer_a, scorer_b"
    midranks = [
        f"(rank() OVER ({partition} ORDER BY {score_col}) + (count(*) OVER ({partition}, {score_col}) - 1) / 2)"
        for partition in (pair_partition, f"{pair_partition}, isfraud")
    ]
    fraction_below = f"({' - '.join(midranks)}) / nullif(count(*) OVER ({pair_partition}) - count(*) OVER ({pair_partition}, isfraud), 0)"
    return f"if(isfraud = 1, {fraction_below}, 1 - {fraction_below})"


PAIRED_AUCS = f"""
WITH scores AS ({LABELLED_SCORES}),
shared AS (
    SELECT a.scorer AS scorer_a, b.scorer AS scorer_b, a.isfraud, a.score AS score_a, b.score AS score_b
    FROM scores a JOIN scores b ON a.transactionid = b.transactionid AND a.scorer < b.scorer
)
SELECT scorer_a, scorer_b, count(*) AS row_count, count(*) FILTER (isfraud = 1) AS fraud_count,
       avg(a) FILTER (isfraud = 1) AS auc_a, avg(b) FILTER (isfraud = 1) AS auc_b,
       sqrt(var_samp(a - b) FILTER (isfraud = 1) / fraud_count
            + var_samp(a - b) FILTER (isfraud = 0) / (row_count - fraud_count)) AS standard_error
FROM (SELECT *, {_delong_placement_sql("score_a")} AS a, {_delong_placement_sql("score_b")} AS b FROM shared)
GROUP BY scorer_a, scorer_b
"""
