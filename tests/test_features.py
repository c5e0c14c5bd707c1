"""Tests for sparse column removal, imputation and one-hot encoding."""

import json

import pandas as pd
import pytest
from pyspark.sql.functions import exists, isnan, lit, size

from paysieve.operators import features, profile, sketches
from paysieve.operators.features import FeaturePreprocessor
from paysieve.plans import preparation
from paysieve.plans.preparation import PreparedData
from paysieve.sources.outputs import OutputFolder
from paysieve.settings import PreparationSettings
from paysieve.sources.payments import PaymentTables
from tests.awkward_tables import NAN
from tests.support import assert_rows_equal, get_physical_plan, table


def test_drop_sparse_columns_keeps_column_exactly_at_missing_threshold(spark):
    rows = [
        (1, NAN, None, None),
        (1, 2.0, None, None),
        (1, 2.0, "x", None),
        (1, 2.0, "x", None),
    ]
    assert features.drop_sparse_columns(
        table(spark, rows, "a int, b double, c string, d int")
    ).columns == ["a", "b"]


def test_impute_mean_does_not_round_to_column_type(spark):
    df = table(
        spark,
        [(1, 1.0, None), (2, NAN, None), (None, 3.0, None)],
        "a int, `b.c` double, d double",
    )
    assert_rows_equal(
        features.impute_mean(df), [(1.0, 1.0, None), (2.0, 2.0, None), (1.5, 3.0, None)]
    )


def test_impute_mode_breaks_ties_by_smallest_value(spark):
    rows = [
        ("b", True, None),
        ("a", None, None),
        (None, None, None),
        (None, None, None),
    ]
    imputed_df = features.impute_mode(
        table(spark, rows, "`a.b` string, flag boolean, empty string")
    )
    assert_rows_equal(imputed_df, [("b", True, None)] + [("a", True, None)] * 3)


def test_one_hot_matches_pandas(spark):
    pdf = pd.DataFrame(
        {"n": [1, 2, 3, 4], "c": ["b.com", "a.com", "c d", None], "same": ["x"] * 4}
    )
    encoded_df, _ = features.one_hot(
        table(spark, pdf.itertuples(index=False), "n long, c string, same string")
    )
    expected = pd.get_dummies(pdf, drop_first=True, dtype=int)
    assert encoded_df.columns == list(expected.columns) == ["n", "c_b.com", "c_c d"]
    assert_rows_equal(encoded_df, expected.itertuples(index=False))


def test_indicators_differing_only_in_case_get_unique_column_names(
    spark, awkward_tables, tmp_path
):
    preparation.one_hot(spark, awkward_tables, str(tmp_path))
    version = OutputFolder(spark, tmp_path).current()
    stored_names = {
        indicator["name"]: indicator["stored_name"]
        for indicator in version.read_json("indicators.json")
    }
    assert version.read("indicators").columns == [
        "origin",
        "transactionid",
        *stored_names.values(),
    ]
    assert (stored_names["productcd_Case"], stored_names["productcd_case"]) == (
        "productcd_Case",
        "productcd_case~2",
    )


def test_max_levels_error_reports_high_cardinality_column(spark):
    with pytest.raises(ValueError, match="serial alone has 50 levels"):
        FeaturePreprocessor.learn(
            [spark.range(50).selectExpr("string(id) AS serial")], max_levels=10
        )


def test_unsupported_type_error_reports_column(spark):
    with pytest.raises(ValueError, match="booked"):
        FeaturePreprocessor.learn([table(spark, [], "booked date")])


def test_rejects_duplicate_identity_join_keys(spark):
    payments_df = table(spark, [(1, 5)], "transactionid long, amount int")
    identities_df = table(
        spark, [(1, "a"), (1, "b")], "transactionid long, device string"
    )
    with pytest.raises(ValueError, match="repeat a key"):
        FeaturePreprocessor.learn(
            PaymentTables.of({"train": (payments_df, identities_df)}).blocks()
        )


def test_restored_preprocessor_handles_nulls_unseen_categories_and_missing_columns(
    spark,
):
    preprocessor = FeaturePreprocessor.learn(
        [
            table(
                spark,
                [("a", 1, 5), ("b", 2, 5), ("b", 6, 5), ("c", 3, 5)],
                "c string, n int, m int",
            )
        ]
    )
    restored = FeaturePreprocessor.from_dict(
        json.loads(json.dumps(preprocessor.to_dict()))
    )
    new_df = table(
        spark,
        [(1, None, NAN), (2, "new", 7.0), (3, "c", None), (4, "a", 0.0)],
        "id int, C string, n double",
    )
    assert restored.feature_names == ["n", "m", "c_b", "c_c"]
    with pytest.warns(UserWarning, match=r"absent column\(s\) m "):
        transformed_df = restored.transform(new_df, ["id"])
    assert_rows_equal(
        transformed_df,
        [
            (1, [3.0, 5.0, 1.0, 0.0]),
            (2, [7.0, 5.0, 0.0, 0.0]),
            (3, [3.0, 5.0, 0.0, 1.0]),
            (4, [0.0, 5.0, 0.0, 0.0]),
        ],
    )


def test_preprocessor_handles_wide_dataframe(spark):
    wide_df = spark.range(100).selectExpr(
        *[f"if(id < {i % 50}, NULL, id) AS v{i}" for i in range(400)]
    )
    preprocessor = FeaturePreprocessor.learn([wide_df])
    assert preprocessor.feature_names == [f"v{i}" for i in range(400) if i % 50 <= 25]
    assert None not in preprocessor.transform(wide_df, []).first().features


def test_profiling_reports_columns_of_empty_dataframe(spark):
    empty_df = table(spark, [], "n double, c string")
    assert_rows_equal(
        profile.null_profile(empty_df), [("n", 0, 0, None), ("c", 0, 0, None)]
    )
    assert_rows_equal(profile.column_modes(empty_df), [("c", 0, None, 0)])
    assert_rows_equal(sketches.approx_quantiles(empty_df), [("n", 0, None, None, None)])
    assert_rows_equal(
        sketches.approx_distinct_counts(empty_df),
        [("n", "numeric", 0, 0), ("c", "text", 0, 0)],
    )
    assert_rows_equal(sketches.frequent_values(empty_df, "c"), [])


def test_preprocessor_depends_on_test_rows_unless_leak_free(spark, small_tables):
    tables = PaymentTables.read(spark, small_tables)
    modified_df = tables.transactions["test"].withColumns(
        {"transactionamt": lit(1e6), "card4": lit("zzz")}
    )
    modified_tables = PaymentTables(
        {**tables.transactions, "test": modified_df}, tables.identities
    )
    leak_free = PreparationSettings(leak_free=True)
    assert (
        PreparedData.of(modified_tables, leak_free).preparation
        == PreparedData.of(tables, leak_free).preparation
    )
    assert "card4_zzz" in PreparedData.of(modified_tables).preparation.feature_names


def test_preprocessing_does_not_shuffle_wide_rows(spark, small_tables):
    assert "Exchange" not in get_physical_plan(
        PreparedData.read(spark, small_tables).rows
    )


def test_saved_splits_share_schema_and_have_no_missing_features(
    spark, small_tables, tmp_path
):
    preparation.prepare_features(spark, small_tables, str(tmp_path))
    version = OutputFolder(spark, tmp_path).current()
    num_features = len(version.read_json("preparation.json")["feature_names"])
    for split in ("fit", "validation", "test"):
        split_df = version.read(f"features/split={split}")
        has_missing = exists("features", lambda value: value.isNull() | isnan(value))
        assert split_df.columns == [
            "transactionid",
            "transactiondt",
            "isfraud",
            "features",
        ]
        assert_rows_equal(
            split_df.select(size("features"), has_missing).distinct(),
            [(num_features, False)],
        )
