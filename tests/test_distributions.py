"""Tests for histograms, quantiles, density estimates and sketches."""

import numpy as np
import pandas as pd
import pytest

from paysieve.operators import counts, distributions, sketches
from paysieve.plans import exploration, exploration_sql, profiling, profiling_sql
from tests.awkward_tables import NAN
from tests.support import assert_rows_equal, connect_duckdb, table


def make_numeric_df(spark, values):
    return table(spark, [(value,) for value in values], "x double")


def test_histogram_includes_upper_edge_and_empty_bins(spark):
    histogram_df = distributions.histogram(
        make_numeric_df(spark, [0.0, 1.0, 4.0, None, NAN]), "x", bins=4
    )
    assert_rows_equal(
        histogram_df,
        [(0, 0.0, 1.0, 1), (1, 1.0, 2.0, 1), (2, 2.0, 3.0, 0), (3, 3.0, 4.0, 1)],
    )


@pytest.mark.parametrize(
    ("values", "bars"),
    [
        ([], []),
        ([2.0], [(0, 1.5, 2.5, 1, 1.0)]),
        ([2.0] * 5, [(0, 1.5, 2.0, 0, 0.0), (1, 2.0, 2.5, 5, 2.0)]),
    ],
)
def test_densities_handle_empty_and_zero_variance_input(spark, values, bars):
    assert_rows_equal(
        distributions.density_histogram(make_numeric_df(spark, values), "x"), bars
    )
    assert distributions.kernel_density(make_numeric_df(spark, values), "x").isEmpty()


def test_quantiles_are_exact_for_large_and_small_groups(spark):
    rng = np.random.default_rng(2)
    groups = {
        "hot": np.round(rng.lognormal(size=2000), 1),
        "pair": np.array([1.0, 4.0]),
        None: np.array([-3.0]),
    }
    rows = [
        (group, float(value)) for group, values in groups.items() for value in values
    ] + [("empty", NAN)]
    probs = {"least": 0.0, "quarter": 0.25, "median": 0.5, "most": 1.0}
    result_df = distributions.quantiles(
        table(spark, rows, "g string, x double"), "x", probs, by=["g"]
    )
    expected = [
        (group, *np.quantile(values, list(probs.values())).tolist())
        for group, values in groups.items()
    ]
    assert_rows_equal(result_df.select("g", *probs), expected)


def test_kernel_density_keeps_zero_density_grid_points(spark):
    values = np.r_[np.random.default_rng(4).normal(size=5000), 1e4]
    curve = (
        distributions.kernel_density(make_numeric_df(spark, values.tolist()), "x")
        .orderBy("grid_point")
        .toPandas()
    )
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernels = np.exp(-(((curve.x.to_numpy()[:, None] - values) / bandwidth) ** 2) / 2)
    assert list(curve.grid_point) == list(range(200))
    assert (curve.density == 0).any()
    np.testing.assert_allclose(
        curve.density,
        kernels.mean(axis=1) / bandwidth / np.sqrt(2 * np.pi),
        atol=1e-300,
    )


def test_approx_kernel_density_error_is_within_one_percent_of_peak(spark, tables):
    exact = connect_duckdb(tables).sql(exploration_sql.EXACT_DENSITY_BY_PRODUCT).df()
    estimated = exploration.approx_kernel_density(spark, tables).toPandas()
    joined = exact.merge(estimated, "outer", ["productcd", "isfraud", "grid_point"])
    peaks = joined.groupby(["productcd", "isfraud"]).density.transform("max")
    np.testing.assert_allclose(joined.log_amount_x, joined.log_amount_y, atol=1e-9)
    assert ((joined.density - joined.density_estimate).abs() <= 0.01 * peaks).all()


def test_top_k_categories_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    df = table(
        spark,
        [(category,) for category in ["b", "b", "a", "a", "c"] + [None] * 9],
        "`a.b` string",
    )
    assert_rows_equal(counts.top_k_categories(df, "a.b", k=1), [("a", 1, 2)])


def test_approx_quartiles_are_observed_values_within_rank_error(spark, tables):
    payments = pd.read_parquet(f"{tables}/train_transaction.parquet").drop(
        columns=["transactionid", "isfraud"]
    )
    rows = profiling.approx_column_quartiles(spark, tables).collect()
    assert sorted(row.column_name for row in rows) == sorted(
        payments.select_dtypes("number")
    )
    for name, count, *quartiles in rows:
        values = payments[name].dropna().to_numpy()
        assert count == len(values)
        assert quartiles == (sorted(quartiles) if count else [None] * 3)
        for prob, estimate in zip((0.25, 0.5, 0.75), quartiles if count else ()):
            assert estimate in values
            assert (values < estimate).sum() <= (prob + 0.001) * count + 1
            assert (values <= estimate).sum() >= (prob - 0.001) * count - 1


def test_approx_distinct_counts_are_within_tolerance(spark, tables):
    exact = sorted(
        connect_duckdb(tables).sql(profiling_sql.EXACT_DISTINCT_COUNTS).fetchall()
    )
    estimated = sorted(profiling.approx_distinct_counts(spark, tables).collect())
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.05
    )


def test_approx_top_devices_includes_frequent_and_excludes_rare_devices(spark, tables):
    devices = pd.concat(
        pd.read_parquet(f"{tables}/{split}_identity.parquet").deviceinfo
        for split in ("train", "test")
    )
    true_counts = devices.value_counts()
    total = devices.count()
    rows = profiling.approx_top_devices(spark, tables).collect()
    assert set(true_counts[true_counts >= 0.005 * total].index) <= {
        row.deviceinfo for row in rows
    }
    for device, estimate, reported_total in rows:
        assert reported_total == total
        assert true_counts[device] >= 0.004 * total
        assert abs(estimate - true_counts[device]) <= 0.001 * total


def test_sketches_stay_within_error_bounds_when_input_exceeds_capacity(spark):
    num_rows = 1_000_000
    device_expr = "CASE WHEN id % 200 = 0 THEN 'just in' WHEN id % 260 = 1 THEN 'just out' ELSE string(id) END AS device"
    df = spark.range(num_rows, numPartitions=12).selectExpr(
        f"double(id * 7919 % {num_rows}) AS x", device_expr
    )
    assert sketches.approx_quantiles(df).first()[2:] == pytest.approx(
        [250_000, 500_000, 750_000], abs=1000
    )
    assert sketches.approx_distinct_counts(
        df.select("x")
    ).first().distinct_estimate == pytest.approx(num_rows, rel=0.05)
    frequent_counts = dict(
        sketches.frequent_values(df, "device").drop("total_count").collect()
    )
    assert frequent_counts == pytest.approx({"just in": 5000}, abs=1000)
