"""Ranges, exact quantiles, histograms and density estimates for a numeric column.

Nulls and NaNs are excluded. Rows are pre-aggregated to a count per group and distinct value, so repeated
prices add no extra cost and no group has to fit in a single task.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    isnan,
    least,
    lit,
    sequence,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from paysieve.functions.columns import named
from paysieve.operators.joins import join_group_statistics
from paysieve.operators.ordering import RangeBucketing, running_totals
from paysieve.workspace import checkpoint_dataframe, stored

MAX_AUTOMATIC_BINS = 50
GRID_POINTS = 200
GRID_MARGIN = 3

# exp(-z * z / 2) underflows to 0.0 in double precision at this many bandwidths and beyond.
KERNEL_CUTOFF_BANDWIDTHS = 39


def _select_valid_values(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    value = named(column).cast("double")
    return df.where(value.isNotNull() & ~isnan(value)).select(*by, value.alias("value"))


def _value_counts(values: DataFrame) -> DataFrame:
    return values.groupBy(*values.columns).agg(count("*").alias("weight"))


def _count_and_range_aggs() -> list[Column]:
    return [
        F.sum("weight").alias("n"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
    ]


def value_range(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``value_count``, ``min_<column>`` and ``max_<column>`` for each group with a valid value."""
    return (
        _select_valid_values(df, column, by)
        .groupBy(*by)
        .agg(
            count("*").alias("value_count"),
            F.min("value").alias(f"min_{column}"),
            F.max("value").alias(f"max_{column}"),
        )
    )


def quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute one exact quantile column per entry ``q`` of ``probabilities``, interpolated at ``(n - 1) * q``.

    The result also includes each group's count, minimum and maximum as ``n``, ``lo`` and ``hi``.
    """
    return _quantiles(
        stored(_value_counts(_select_valid_values(df, column, by)), "value-counts"),
        probabilities,
        by,
    )


def _quantiles(
    counts: DataFrame, probabilities: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    ranked = running_totals(
        counts, ["value"], ["weight"], by, RangeBucketing.of(counts, [*by, "value"])
    )

    def value_at(position: Column) -> Column:
        return F.min(when(col("running_weight") > position, col("value")))

    def interpolate(q: float) -> Column:
        position = (col("total_weight") - 1) * q
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    return ranked.groupBy(*by).agg(
        *_count_and_range_aggs(),
        *[interpolate(q).alias(name) for name, q in probabilities.items()],
    )


def histogram(
    df: DataFrame, column: str, bins: int = 24, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows in equal-width bins over each group's range, including empty bins. The last bin is right-inclusive."""
    counts = _value_counts(_select_valid_values(df, column, by))
    bin_specs = (
        counts.groupBy(*by).agg(*_count_and_range_aggs()).withColumn("bins", lit(bins))
    )
    return _build_histogram_bins(counts, bin_specs, by).drop("density")


def density_histogram(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute a unit-area histogram per group, choosing up to 50 bins with the Freedman-Diaconis rule."""
    n = col("n")
    bin_width = 2 * (col("q75") - col("q25")) * F.pow(n, -1 / 3)
    uncapped_bins = when(bin_width > 0, (col("hi") - col("lo")) / bin_width).otherwise(
        floor(sqrt(n))
    )
    bins = ceil(least(uncapped_bins, lit(MAX_AUTOMATIC_BINS))).cast("int")
    counts = stored(_value_counts(_select_valid_values(df, column, by)), "value-counts")
    bin_specs = _quantiles(counts, {"q25": 0.25, "q75": 0.75}, by).select(
        *by, "n", "lo", "hi", bins.alias("bins")
    )
    return _build_histogram_bins(counts, bin_specs, by)


def _build_histogram_bins(
    counts: DataFrame, bin_specs: DataFrame, by: Sequence[str]
) -> DataFrame:
    lo = col("lo")
    hi = col("hi")
    bins = col("bins")
    bin_index = col("bin")
    padding = when(lo == hi, 0.5).otherwise(0.0)
    bin_specs = checkpoint_dataframe(
        bin_specs.where(col("n") > 0).withColumns(
            {"lo": lo - padding, "hi": hi + padding}
        )
    )
    assigned_bin = least(floor((col("value") - lo) * bins / (hi - lo)), bins - 1).cast(
        "int"
    )
    binned = join_group_statistics(counts, bin_specs, by).select(
        *bin_specs.columns, assigned_bin.alias("bin"), "weight"
    )
    all_bins = bin_specs.select(
        "*", explode(sequence(lit(0), bins - 1)).alias("bin"), lit(0).alias("weight")
    )
    bin_counts = (
        binned.unionByName(all_bins)
        .groupBy(*bin_specs.columns, "bin")
        .agg(F.sum("weight").alias("row_count"))
    )
    return bin_counts.select(
        *by,
        "bin",
        (lo + bin_index * (hi - lo) / bins).alias("bin_start"),
        (lo + (bin_index + 1) * (hi - lo) / bins).alias("bin_end"),
        "row_count",
        (col("row_count") / (col("n") * (hi - lo) / bins)).alias("density"),
    )


def kernel_density(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    points: int = GRID_POINTS,
    margin: float = GRID_MARGIN,
    cells_per_bandwidth: int | None = None,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate with Scott's bandwidth per group with two or more distinct values.

    The grid has ``points`` evenly spaced points and extends ``margin`` bandwidths beyond the group's range.
    Evaluation is exact unless ``cells_per_bandwidth`` is set: values are then binned into cells and approximated
    by the cell mean, which makes the work after the scan independent of the row count. With 64 cells, the
    error in a value's contribution within nine bandwidths is below 0.3%.
    """
    values = _select_valid_values(df, column, by)
    bandwidth = col("bandwidth")
    start = col("start")
    step = col("step")
    grids = checkpoint_dataframe(
        values.groupBy(*by)
        .agg(
            count("*").alias("n"),
            F.min("value").alias("lo"),
            F.max("value").alias("hi"),
            stddev_samp("value").alias("spread"),
        )
        .where("lo < hi AND spread > 0")
        .withColumn("bandwidth", col("spread") * F.pow("n", -1 / 5))
        .withColumn("start", col("lo") - margin * bandwidth)
        .withColumn("step", (col("hi") + margin * bandwidth - start) / (points - 1))
        .select(*by, "n", "bandwidth", "start", "step")
    )
    if cells_per_bandwidth:
        cell = floor((col("value") - start) / bandwidth * cells_per_bandwidth)
        cells = join_group_statistics(values, grids, by).groupBy(*grids.columns, cell)
        weighted_values = cells.agg(
            avg("value").alias("value"), count("*").alias("weight")
        )
    else:
        weighted_values = join_group_statistics(_value_counts(values), grids, by)

    centre = (col("value") - start) / step
    radius = KERNEL_CUTOFF_BANDWIDTHS * bandwidth / step
    support_points = sequence(
        greatest(floor(centre - radius), lit(0)),
        least(ceil(centre + radius), lit(points - 1)),
    )
    location = start + col("grid_point") * step
    distance = (location - col("value")) / bandwidth
    contributions = weighted_values.withColumn(
        "grid_point", explode(support_points)
    ).select(
        *grids.columns,
        "grid_point",
        (col("weight") * exp(-distance * distance / 2)).alias("height"),
    )
    all_points = grids.select(
        "*",
        explode(sequence(lit(0), lit(points - 1))).alias("grid_point"),
        lit(0.0).alias("height"),
    )
    curves = (
        contributions.unionByName(all_points)
        .groupBy(*grids.columns, "grid_point")
        .agg(F.sum("height").alias("height"))
    )
    return curves.select(
        *by,
        col("grid_point").cast("int"),
        location.alias(column),
        "bandwidth",
        try_divide("height", col("n") * bandwidth * math.sqrt(2 * math.pi)).alias(
            "density"
        ),
    )
