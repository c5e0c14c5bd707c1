"""Test projections, unions and joins, using pandas as a reference implementation."""

import pandas as pd
import pytest
from pyspark.sql.functions import col, spark_partition_id

from paysieve.operators import joins, relational
from paysieve.sources.payments import PaymentTables
from tests.support import assert_rows_equal, get_physical_plan, table


def test_drop_columns_rejects_unknown_column(spark):
    with pytest.raises(ValueError, match="typo"):
        relational.drop_columns(table(spark, [], "a int"), ["a", "typo"])


def test_split_features_and_label_round_trips(spark):
    rows = [(1, 2.0, 0), (2, None, 1)]
    features_df, labels_df = relational.split_features_and_label(
        table(spark, rows, "transactionid long, x double, isfraud int")
    )
    assert features_df.columns == ["transactionid", "x"]
    assert_rows_equal(joins.attach_label(features_df, labels_df), rows)


def test_union_fills_missing_columns_with_nulls_and_keeps_duplicates(spark):
    train_df = table(spark, [(1, 2), (1, 2)], "a int, b int")
    test_df = table(spark, [("x", 3.5)], "c string, b double")
    union_df = relational.union_by_name({"train": train_df, "test": test_df})
    assert union_df.columns == ["origin", "a", "b", "c"]
    assert_rows_equal(
        union_df,
        [("train", 1, 2.0, None), ("train", 1, 2.0, None), ("test", None, 3.5, "x")],
    )
    assert_rows_equal(relational.split_by_origin(union_df)["test"], [(None, 3.5, "x")])


def test_union_casts_mixed_numeric_and_string_column_to_string(spark):
    union_df = relational.union_by_name(
        {
            "train": table(spark, [(1,)], "a int"),
            "test": table(spark, [("x",)], "a string"),
        }
    )
    assert_rows_equal(union_df, [("train", "1"), ("test", "x")])


@pytest.mark.parametrize("rows_per_salt", [None, 3, 50])
def test_left_join_matches_pandas_with_and_without_salting(spark, rows_per_salt):
    left_keys = [1] * 40 + [2] * 2 + [3] * 30 + [None] * 9 + [4, 5]
    right_keys = [1] * 3 + [2] * 25 + [None] * 2 + [4] + [6] * 20
    left, right = (
        [(key, i % 4) for i, key in enumerate(keys)] for keys in (left_keys, right_keys)
    )
    dfs = [table(spark, rows, "k long, v int") for rows in (left, right)]
    joined_df = (
        joins.salted_left_join(*dfs, "k", rows_per_salt)
        if rows_per_salt
        else joins.left_join(*dfs, "k")
    )

    expected = pd.merge(
        *[
            pd.DataFrame(rows, columns=["k", "v"], dtype="Int64")
            for rows in (left, right)
        ],
        "left",
        "k"
    )
    assert joined_df.columns == list(expected.columns)
    assert_rows_equal(
        joined_df,
        expected.astype(object).where(expected.notna(), None).itertuples(index=False),
    )


@pytest.mark.parametrize(("left_rows", "right_rows"), [(3000, 2), (2, 3000)])
def test_salted_join_distributes_hot_key_duplicates_across_partitions(
    spark, left_rows, right_rows
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    left_df, right_df = (
        session.range(n).select((col("id") * 0).alias("k"))
        for n in (left_rows, right_rows)
    )
    partition_sizes = dict(
        joins.salted_left_join(left_df, right_df, "k", 100)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert sum(partition_sizes.values()) == 6000
    assert max(partition_sizes.values()) < 2000


def test_stack_joins_identities_only_when_identity_columns_are_selected(
    spark, small_tables
):
    tables = PaymentTables.read(spark, small_tables)
    assert "Join" not in get_physical_plan(tables.stack(["transactionamt", "card4"]))
    assert "Join" in get_physical_plan(tables.stack(["devicetype"]))


def test_blocks_preserve_all_columns_with_name_collisions_and_schema_drift(spark):
    tables = PaymentTables.of(
        {
            "train": (
                table(
                    spark,
                    [(1, 0, 5, 6), (2, 1, 7, 8)],
                    "transactionid long, isfraud int, both int, moved int",
                ),
                table(spark, [(1, 9), (3, 9)], "transactionid long, both int"),
            ),
            "test": (
                table(spark, [(4,)], "transactionid long"),
                table(spark, [(4, 2)], "transactionid long, moved int"),
            ),
        }
    )
    transactions_df, joined_df = tables.blocks()
    assert tables.columns == ["both_x", "moved", "both_y"]
    assert_rows_equal(
        transactions_df.select("transactionid", "both_x"), [(1, 5), (2, 7), (4, None)]
    )
    assert_rows_equal(
        joined_df.select("transactionid", "moved", "both_y"),
        [(1, 6, 9), (2, 8, None), (4, 2, None)],
    )


def test_skew_aware_lookup_matches_inner_join_for_broadcast_and_shuffled_keys(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 4)
    df = table(spark, [(key,) for key in [1] * 20 + [2, 2, 3, None]], "key int")
    counts_df = df.where("key <> 3").groupBy("key").count()
    assert_rows_equal(
        joins.skew_aware_lookup_join(df, counts_df, "key", "count"),
        [(1, 20)] * 20 + [(2, 2)] * 2,
    )


def test_labels_are_attached_without_a_broadcast(spark):
    df = table(spark, [(1,), (1,), (2,), (None,)], "transactionid long")
    labelled_df = joins.attach_label(
        df, table(spark, [(1, 1), (3, 0)], "transactionid long, isfraud int")
    )
    assert "Broadcast" not in get_physical_plan(labelled_df)
    assert_rows_equal(labelled_df, [(1, 1), (1, 1), (2, None), (None, None)])
