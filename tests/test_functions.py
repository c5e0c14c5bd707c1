"""Tests for row-level column expressions."""

import math

import pytest
from pyspark.ml.linalg import Vectors

from paysieve.functions.columns import (
    replace_nan_with_null,
    numeric_columns,
    require_columns,
    text_columns,
    text_literal,
)
from paysieve.functions.scalars import (
    hour_of_day,
    log_amount,
    row_log_loss,
    threshold_predict,
)
from paysieve.functions.vectors import positive_probability
from tests.awkward_tables import EDGE_CASE_STRINGS, NAN
from tests.support import assert_rows_equal, table


def test_hour_of_day_wraps_around_in_both_directions(spark):
    expected = [
        (0, 0),
        (3599, 0),
        (3600, 1),
        (86399, 23),
        (86400, 0),
        (-1, 23),
        (2**62, 2**62 // 3600 % 24),
        (None, None),
    ]
    df = table(spark, [(seconds,) for seconds, _ in expected], "t long")
    assert_rows_equal(df.select("t", hour_of_day("t")), expected)


def test_log_amount_is_null_unless_amount_is_positive(spark):
    df = table(
        spark,
        list(enumerate([1.0, math.e, 0.0, -1.0, NAN, None])),
        "id int, amount double",
    )
    assert_rows_equal(
        df.select("id", log_amount("amount")),
        enumerate([0.0, 1.0, None, None, None, None]),
    )


def test_probability_equal_to_threshold_is_not_fraud(spark):
    df = table(spark, list(enumerate([0.49, 0.5, 0.51, None])), "id int, p double")
    assert_rows_equal(
        df.select("id", threshold_predict("p")), enumerate([0, 0, 1, None])
    )


def test_log_loss_is_finite_for_fully_confident_misclassification(spark):
    misclassified_df = table(spark, [(1, 0.0), (0, 1.0)], "y int, p double")
    assert_rows_equal(
        misclassified_df.select(row_log_loss("y", "p")), [(52 * math.log(2),)] * 2
    )


def test_positive_probability_reads_dense_and_sparse_vectors(spark):
    df = spark.createDataFrame(
        [(Vectors.dense(0.75, 0.25),), (Vectors.sparse(2, {0: 1.0}),)], ["probability"]
    )
    assert_rows_equal(df.select(positive_probability()), [(0.25,), (0.0,)])


def test_replace_nan_with_null_handles_special_characters_in_column_names(spark):
    df = table(spark, [(NAN, NAN, "NaN")], "`a.b` double, `c``d` float, `e f` string")
    assert replace_nan_with_null(df).dtypes == df.dtypes
    assert_rows_equal(replace_nan_with_null(df), [(None, None, "NaN")])


def test_booleans_are_categorical_and_decimals_are_numeric(spark):
    df = table(
        spark,
        [],
        "transactionid long, isfraud int, a decimal(9, 2), b boolean, c string, d date",
    )
    assert (numeric_columns(df), text_columns(df)) == (["a"], ["b", "c"])


def test_require_columns_is_case_insensitive_and_reports_missing_columns(spark):
    with pytest.raises(
        ValueError, match=r"payments lacks the required column\(s\): isfraud$"
    ):
        require_columns(
            table(spark, [], "TransactionID long"),
            ["transactionid", "isfraud"],
            "payments",
        )


def test_text_literals_round_trip_through_sql_parser(spark):
    assert (
        list(spark.range(1).selectExpr(*map(text_literal, EDGE_CASE_STRINGS)).first())
        == EDGE_CASE_STRINGS
    )
