"""Test the physical plan properties that jobs need in order to scale to large datasets."""

import re

import pytest

from paysieve.operators import profile
from paysieve.plans import evaluation, exploration, preparation, profiling, shaping
from paysieve.sources.payments import PaymentTables
from tests.support import get_physical_plan, table

RELATIONAL_JOBS = [
    evaluation.roc_curve,
    evaluation.auc_by_card,
    evaluation.threshold_sweep,
    exploration.card_fraud_profile,
    exploration.density_histogram,
    exploration.hour_histogram,
    exploration.kernel_density,
    exploration.fraud_rate_by_level,
    preparation.time_split,
    profiling.null_profile,
]


@pytest.mark.parametrize("job", RELATIONAL_JOBS)
def test_relational_jobs_avoid_python_udfs_and_non_equi_joins(spark, small_tables, job):
    assert not re.search(
        "Python|MapInArrow|CartesianProduct|BroadcastNestedLoopJoin",
        get_physical_plan(job(spark, small_tables)),
    )


@pytest.mark.parametrize(
    "job",
    [
        evaluation.roc_curve,
        evaluation.auc_by_card,
        exploration.card_fraud_profile,
        preparation.time_split,
    ],
)
def test_windows_are_partitioned_or_ordered_by_range_bucket(spark, small_tables, job):
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe",
        get_physical_plan(job(spark, small_tables)),
    )
    assert windows
    assert all("_slice" in window for window in windows)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_tables):
    assert "EqualTo(isfraud,1)" in get_physical_plan(
        shaping.filter_label(spark, small_tables)
    )
    assert "ReadSchema: struct<transactionid:bigint,isfraud:int>" in get_physical_plan(
        evaluation.roc_auc(spark, small_tables)
    )


def test_folds_are_assigned_without_a_shuffle(spark, small_tables):
    assert "Exchange" not in get_physical_plan(
        preparation.stratified_folds(spark, small_tables)
    )


def test_identity_records_are_joined_without_a_broadcast(spark):
    input_dfs = [
        table(spark, [(1, 2.0)], f"transactionid long, {name} double")
        for name in ("amount", "id_01")
    ]
    assert "Broadcast" not in get_physical_plan(
        PaymentTables.of({"train": input_dfs}).stack()
    )


@pytest.mark.parametrize(
    ("melt", "cell"), [(profile.melt_numbers, 0.0), (profile.melt_text, "0")]
)
def test_melt_evaluates_values_once_per_row(spark, melt, cell):
    df = spark.range(1).selectExpr("id AS amount", "nullif(id, 0) AS gap")
    melted_df = melt(df, ["amount", "gap"])
    assert "Filter" not in get_physical_plan(melted_df)
    assert list(map(tuple, melted_df.collect())) == [(0, cell), (1, None)]
    assert melt(df, []).count() == 0
