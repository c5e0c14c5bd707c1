"""Tests for pairwise correlations, using pandas as the reference."""

import numpy as np
import pandas as pd

from paysieve.operators.correlations import correlations
from paysieve.plans import profiling
from tests.support import assert_rows_equal, table


def test_training_column_correlations_match_pandas(spark, awkward_tables):
    transactions = pd.read_parquet(f"{awkward_tables}/train_transaction.parquet")
    identities = pd.read_parquet(f"{awkward_tables}/train_identity.parquet")
    numeric_df = (
        transactions.merge(identities, "left", "transactionid")
        .drop(columns="transactionid")
        .select_dtypes("number")
    )
    numeric_df = numeric_df.sort_index(axis=1)
    pairs = np.triu_indices(numeric_df.shape[1], 1)
    is_present = numeric_df.notna().to_numpy(float)
    actual = (
        profiling.column_correlations(spark, awkward_tables)
        .toPandas()
        .sort_values(["column_a", "column_b"])
    )
    np.testing.assert_array_equal(actual.pair_count, (is_present.T @ is_present)[pairs])
    np.testing.assert_allclose(
        actual.correlation, numeric_df.corr().to_numpy()[pairs], atol=1e-9
    )


def test_correlation_is_stable_with_large_offsets_and_null_for_constants(spark):
    rows = [
        (1e9 + n, float(-n), 0.1 if n else 7.0, 1.0 * n if n else float("nan"), None)
        for n in range(40)
    ]
    df = table(
        spark, rows, "a double, b double, c double, d double, e double"
    ).repartition(3)
    actual = correlations(df, df.columns).where(
        "column_a || column_b IN ('ab', 'ad', 'cd', 'ae')"
    )
    assert_rows_equal(
        actual,
        [
            ("a", "b", 40, -1.0),
            ("a", "d", 39, 1.0),
            ("c", "d", 39, None),
            ("a", "e", 0, None),
        ],
    )
    assert_rows_equal(correlations(df.limit(0), ["b", "a"]), [("a", "b", 0, None)])
