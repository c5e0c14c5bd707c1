"""Test joining the score log to payment labels."""

from paysieve.operators import scores
from tests.support import assert_rows_equal, get_physical_plan, table


def test_scores_are_joined_to_labels_without_a_broadcast(spark):
    score_rows = [
        (1, "a", 0.2),
        (1, "a", 0.2),
        (2, "a", 7.0),
        (3, "a", 0.9),
        (4, "b", 0.1),
    ]
    scores_df = table(
        spark, score_rows, "transactionid long, scorer string, score double"
    )
    payments_df = table(
        spark,
        [(1, 0, 5), (2, 1, 6), (3, None, 7)],
        "transactionid long, isfraud int, transactiondt long",
    )
    labelled_df = scores.join_scores_with_labels(scores_df, payments_df)
    assert "Broadcast" not in get_physical_plan(labelled_df)
    assert_rows_equal(labelled_df, [(1, "a", 0.2, 0, 5)])


def test_join_scales_task_count_with_input_and_deduplicates_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(scores, "ROWS_PER_TASK", 200, raising=False)
    scores_df = spark.range(6000, numPartitions=5).selectExpr(
        "id % 3000 AS transactionid", "'a' AS scorer", "0.5D AS score"
    )
    payments_df = spark.range(3000).selectExpr(
        "id AS transactionid", "int(id % 2) AS isfraud", "id AS transactiondt"
    )
    labelled_df = scores.join_scores_with_labels(scores_df, payments_df)
    partition_sizes = (
        labelled_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(size for _, size in partition_sizes) <= 200
    assert_rows_equal(
        labelled_df, [(key, "a", 0.5, key % 2, key) for key in range(3000)]
    )
