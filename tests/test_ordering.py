"""Test distributed ranking, splits and folds against in-memory sorting."""

import random
from collections import Counter

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paysieve.operators import splits
from paysieve.operators.ordering import RANGE_BUCKET, RangeBucketing, running_totals
from paysieve.plans import preparation
from tests.support import HYPOTHESIS_SETTINGS, assert_rows_equal, table

PAYMENT_SCHEMA = "transactionid long, transactiondt long, isfraud int"


def test_running_totals_match_reference_per_group(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 5 + ["cold", None]), position, rng.randrange(9))
        for position in range(600)
    ]
    expected = []
    for group in ("hot", "cold", None):
        group_rows = [row for row in rows if row[0] == group]
        amounts = [amount for *_, amount in group_rows]
        for i, row in enumerate(group_rows):
            expected.append(
                (
                    *row,
                    sum(amounts[: i + 1]),
                    sum(amounts),
                    amounts[i - 1] if i else None,
                )
            )
    result_df = running_totals(
        table(spark, rows, "g string, o int, v int").repartition(5),
        ["o"],
        ["v"],
        by=["g"],
    )
    assert_rows_equal(
        result_df.select("g", "o", "v", "running_v", "total_v", "previous_v"), expected
    )


def test_range_buckets_stay_balanced_with_skewed_timestamps(spark):
    payments_df = spark.range(60_000).selectExpr(
        "id AS transactionid", "if(id % 3 = 0, 777, id) AS transactiondt"
    )
    bucket_sizes = dict(
        RangeBucketing.of(payments_df, splits.time_order())
        .assign(payments_df)
        .groupBy(RANGE_BUCKET)
        .count()
        .collect()
    )
    assert max(bucket_sizes.values()) < 60_000 / 16


def test_split_planning_scales_to_many_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2000")
    payments_df = session.range(50_000, numPartitions=2).selectExpr(
        "id AS transactionid", "-id AS transactiondt"
    )
    assert (
        payments_df.where(splits.split_column(payments_df) == "fit")
        .agg(F.min("transactionid"))
        .first()[0]
        == 10_000
    )


@pytest.mark.parametrize(("row_count", "fit_count"), [(0, 0), (1, 0), (5, 4), (7, 5)])
def test_time_split_has_exact_size_and_breaks_ties_by_key(spark, row_count, fit_count):
    payments_df = table(
        spark, [(key, 9, 0) for key in reversed(range(row_count))], PAYMENT_SCHEMA
    )
    expected = [
        (key, "fit" if key < fit_count else "validation") for key in range(row_count)
    ]
    assert_rows_equal(
        splits.time_split(payments_df).select("transactionid", "split"), expected
    )
    assert_rows_equal(
        payments_df.select("transactionid", splits.split_column(payments_df)), expected
    )


def test_sort_by_time_puts_nulls_last_and_preserves_long_precision(spark):
    payments_df = table(
        spark,
        [(1, None, 0), (2, 2**62 + 1, 0), (3, 2**62, 0), (4, -5, 0)],
        PAYMENT_SCHEMA,
    )
    assert_rows_equal(
        splits.sort_by_time(payments_df).select("transactionid", "ordinal"),
        [(4, 1), (3, 2), (2, 3), (1, 4)],
    )


def assign_stratified_folds(labels: list[int], fold_count: int) -> list[int]:
    grouped_labels = sorted(labels, key=labels.index)
    queues = {
        label: sorted(
            i % fold_count for i, y in enumerate(grouped_labels) if y == label
        )
        for label in (0, 1)
    }
    return [queues[label].pop(0) for label in labels]


def test_reference_folds_continue_round_robin_across_classes():
    assert assign_stratified_folds([0, 0, 0, 0, 1, 1, 1, 1], 3) == [
        0,
        0,
        1,
        2,
        0,
        1,
        1,
        2,
    ]


@settings(HYPOTHESIS_SETTINGS)
@given(labels=st.lists(st.integers(0, 1), min_size=1, max_size=40))
@example(labels=[0, 0, 0, 0, 1, 1, 1, 1])
@example(labels=[1, 1, 0])
def test_stratified_folds_match_reference(spark, labels):
    payments_df = table(
        spark,
        [(key, key // 3, label) for key, label in enumerate(labels)],
        PAYMENT_SCHEMA,
    )
    folds_df = payments_df.select(
        "transactionid", *splits.stratified_folds(payments_df, [3, 5])
    )
    assert_rows_equal(
        folds_df,
        zip(
            range(len(labels)),
            assign_stratified_folds(labels, 3),
            assign_stratified_folds(labels, 5),
        ),
    )


def test_stratified_folds_reject_non_binary_labels(spark):
    with pytest.raises(ValueError, match="must be 0 or 1"):
        splits.stratified_folds(
            table(spark, [(1, 1, 0), (2, 2, 2)], PAYMENT_SCHEMA), [3]
        )


def test_approx_time_split_uses_single_cutoff_near_80th_percentile(spark, tables):
    rows = preparation.approx_time_split(spark, tables).collect()
    (cutoff,) = {row.cut_dt for row in rows}
    sign_counts = Counter(
        (row.transactiondt > cutoff) - (row.transactiondt < cutoff) for row in rows
    )
    assert sign_counts[0] > 0
    assert sign_counts[-1] <= 0.801 * len(rows) + 1
    assert sign_counts[-1] + sign_counts[0] >= 0.799 * len(rows) - 1
    assert all((row.split == "fit") == (row.transactiondt <= cutoff) for row in rows)
