"""Per-column statistics for tables with hundreds of columns.

Columns are melted into ``(position, value)`` pairs and aggregated by position. Map-side partial
aggregation means each task shuffles one row per column or level. Unlike one aggregate per column,
this also keeps the aggregation narrow enough for whole-stage code generation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    nanvl,
    posexplode,
    posexplode_outer,
    stddev_samp,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType

from paysieve.functions.columns import (
    constant_array,
    feature_columns,
    numeric_columns,
    quoted,
    text_columns,
)
from paysieve.names import FIT, LABEL, SPLIT, TEST, VALIDATION
from paysieve.operators.ordering import add_row_numbers
from paysieve.workspace import checkpoint_dataframe

MAX_MISSING_FRACTION = 0.25


def melt_numbers(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    padded: bool = False,
) -> DataFrame:
    """Unpivot to one row per cell, with its ``position`` in ``columns`` and its numeric ``value``.

    Missing values become null and non-null text becomes 0. ``padded`` adds one all-null input row, so
    the columns of an empty table still appear in the output.
    """
    numeric_cols = set(numeric_columns(df))
    value_exprs = [
        (
            f"double({quoted(name)})"
            if name in numeric_cols
            else f"if({quoted(name)} IS NULL, NULL, 0D)"
        )
        for name in columns
    ]
    packed_df = _pack_columns(df, value_exprs, "double", keep)
    if padded:
        padding_df = _pack_columns(
            df.sparkSession.range(1, numPartitions=1),
            ["NULL"] * len(value_exprs),
            "double",
            (),
        )
        packed_df = packed_df.unionByName(padding_df, allowMissingColumns=True)
    melted_df = packed_df.select(*keep, _explode_packed_columns(columns, "value"))
    return melted_df.withColumn("value", nanvl("value", lit(None)))


def melt_text(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per cell, with its ``position`` in ``columns`` and its string value as ``level``."""
    packed_df = _pack_columns(
        df, [f"string({quoted(name)})" for name in columns], "string", keep
    )
    return packed_df.select(*keep, _explode_packed_columns(columns, "level"))


def _pack_columns(
    df: DataFrame, value_exprs: Sequence[str], element_type: str, keep: Sequence[str]
) -> DataFrame:
    return df.select(
        *keep,
        F.expr(f"array({', '.join(value_exprs)})")
        .cast(f"array<{element_type}>")
        .alias("_cells"),
    )


def _explode_packed_columns(columns: Sequence[str], name: str) -> Column:
    """Explode the packed array, using an outer explode so Spark does not rebuild each array for a non-empty check."""
    return (posexplode_outer if columns else posexplode)("_cells").alias(
        "position", name
    )


def column_name_at(columns: Sequence[str]) -> Column:
    """Map the ``position`` of a melted cell back to its ``column_name``."""
    return constant_array(columns, "string")[col("position")].alias("column_name")


def column_kind(df: DataFrame) -> Column:
    """Return the ``kind`` ('numeric' or 'text') of the ``df`` column identified by ``column_name``."""
    is_numeric = array_contains(
        constant_array(numeric_columns(df), "string"), col("column_name")
    )
    return when(is_numeric, "numeric").otherwise("text").alias("kind")


def column_statistics(
    df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute counts, sum, mean, standard deviation, min and max for each column in one scan.

    Null and NaN count as missing. Spark computes only the statistics that the caller selects.
    """
    columns = feature_columns(df) if columns is None else columns
    padded = not by
    agg_exprs = {
        "row_count": count("*") - int(padded),
        "present_count": count("value"),
        "mean_value": avg("value"),
        "deviation": stddev_samp("value"),
        "min_value": F.min("value"),
        "max_value": F.max("value"),
        "total": coalesce(F.sum("value"), lit(0.0)),
    }
    melted_df = melt_numbers(df, columns, by, padded)
    statistics = melted_df.groupBy("position", *by).agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    missing_count = col("row_count") - col("present_count")
    return statistics.select(column_name_at(columns), *by, *agg_exprs).withColumns(
        {
            "kind": column_kind(df),
            "missing_count": missing_count,
            "missing_fraction": try_divide(missing_count, "row_count"),
        }
    )


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the count and fraction of missing values in each column."""
    return column_statistics(df, columns).select(
        "column_name", "row_count", "missing_count", "missing_fraction"
    )


def column_means(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the mean of each numeric column's non-missing values, or null if there are none."""
    columns = numeric_columns(df) if columns is None else columns
    return column_statistics(df, columns).select(
        "column_name", "present_count", "mean_value"
    )


def profile_by_label(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Compute the missing count, mean, min and max of each numeric column per class."""
    statistics = column_statistics(df, numeric_columns(df), by=[label])
    return statistics.select(
        "column_name",
        label,
        "row_count",
        "missing_count",
        "mean_value",
        "min_value",
        "max_value",
    )


def compute_drift(
    train: DataFrame, test: DataFrame, max_missing: float = MAX_MISSING_FRACTION
) -> DataFrame:
    """Compare missing fractions and means of the numeric columns shared by ``train`` and ``test``.

    ``mean_shift`` is in standard deviations of ``train``. ``crosses_limit`` flags columns whose missing
    fraction exceeds ``max_missing`` in exactly one of the two tables.
    """
    test_cols = set(numeric_columns(test))
    shared_cols = [name for name in numeric_columns(train) if name in test_cols]
    train_stats = column_statistics(train, shared_cols).select(
        "column_name",
        col("missing_fraction").alias("train_missing"),
        col("mean_value").alias("train_mean"),
        when(col("min_value") < col("max_value"), col("deviation")).alias("deviation"),
    )
    test_stats = column_statistics(test, shared_cols).select(
        "column_name",
        col("missing_fraction").alias("test_missing"),
        col("mean_value").alias("test_mean"),
    )
    is_sparse_in_train, is_sparse_in_test = [
        (col(name) > max_missing).eqNullSafe(True)
        for name in ("train_missing", "test_missing")
    ]
    return train_stats.join(test_stats, "column_name").select(
        "column_name",
        "train_missing",
        "test_missing",
        "train_mean",
        "test_mean",
        try_divide(col("test_mean") - col("train_mean"), "deviation").alias(
            "mean_shift"
        ),
        (is_sparse_in_train != is_sparse_in_test).alias("crosses_limit"),
    )


def level_counts(
    df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per text column, non-null level and group in one scan."""
    columns = text_columns(df) if columns is None else columns
    return _level_counts(df, columns, by).select(
        column_name_at(columns), "level", *by, "row_count"
    )


def _level_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    melted_df = melt_text(df, columns, by).where(col("level").isNotNull())
    return melted_df.groupBy("position", "level", *by).agg(
        count("*").alias("row_count")
    )


def mode_from_counts(level_col: str, count_col: str) -> Column:
    """Aggregate a table of counts to its most frequent level, breaking ties by smallest level."""
    return F.min(
        when(col(count_col) > 0, struct(-col(count_col), col(level_col).alias("level")))
    )["level"]


def column_modes(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the mode of each text column, or null if it has no values. Ties are broken by smallest level."""
    columns = text_columns(df) if columns is None else columns
    zero_counts = df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id) AS position", "0L AS row_count"
    )
    counts = _level_counts(df, columns).unionByName(
        zero_counts, allowMissingColumns=True
    )
    modes = counts.groupBy("position").agg(
        F.sum("row_count").alias("present_count"),
        mode_from_counts("level", "row_count").alias("mode_value"),
        F.max("row_count").alias("mode_count"),
    )
    return modes.select(
        column_name_at(columns), "present_count", "mode_value", "mode_count"
    )


def category_levels(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """List the levels of each text column, indexed from 0 in ascending order, with their one-hot indicator names."""
    numbered_df = add_row_numbers(
        checkpoint_dataframe(level_counts(df, columns)), ["level"], by=["column_name"]
    )
    return numbered_df.select(
        "column_name",
        "level",
        (col("ordinal") - 1).cast("int").alias("ordinal"),
        "row_count",
        when(col("ordinal") > 1, concat_ws("_", "column_name", "level")).alias(
            "indicator_name"
        ),
    )


def unseen_levels(df: DataFrame, split: str = SPLIT) -> DataFrame:
    """Return the levels that occur in the validation or test split but not in the fit split."""
    grouped_counts = level_counts(df, by=[split]).groupBy("column_name", "level")
    split_counts = grouped_counts.agg(
        *[
            F.sum(when(col(split) == name, col("row_count")).otherwise(0)).alias(
                f"{name}_count"
            )
            for name in (FIT, VALIDATION, TEST)
        ]
    )
    return split_counts.where(col(f"{FIT}_count") == 0).drop(f"{FIT}_count")


def column_control_totals(df: DataFrame) -> DataFrame:
    """Compute a control total for every column, including the key and label.

    The total is the sum of absolute values for numeric columns and the sum of string lengths otherwise.
    """
    size_exprs = [
        (
            f"abs(double({quoted(field.name)}))"
            if isinstance(field.dataType, NumericType)
            else f"length(string({quoted(field.name)}))"
        )
        for field in df.schema
    ]
    statistics = column_statistics(
        df.selectExpr(
            *[f"{expr} AS `{position}`" for position, expr in enumerate(size_exprs)]
        )
    )
    data_type = constant_array([data_type for _, data_type in df.dtypes], "string")[
        col("position")
    ]
    return statistics.withColumn("position", col("column_name").cast("int")).select(
        column_name_at(df.columns),
        data_type.alias("data_type"),
        "row_count",
        "missing_count",
        "total",
    )
