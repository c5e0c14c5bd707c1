"""Single-pass approximate aggregations using mergeable sketches, whose size does not grow with the table."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_estimate,
    inline,
    kll_sketch_agg_bigint,
    lit,
    posexplode,
    spark_partition_id,
)

from paysieve.functions.columns import feature_columns, named, numeric_columns, quoted
from paysieve.operators.profile import column_kind, column_name_at
from paysieve.operators.relational import union_all

# With more columns than this, the generated code grows too long for the JVM to compile.
COLUMNS_PER_SCAN = 20
MERGE_GROUPS = 256

# A rank error of 0.1% is seven standard errors of a KLL sketch of this size.
QUANTILE_SKETCH_SIZE = 8192
# A count error of 5% is six standard errors of a HyperLogLog sketch with this many index bits.
DISTINCT_SKETCH_BITS = 14

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def _normalised_double_sql(name: str) -> str:
    """Return SQL that casts a column to double, converting NaN to null and -0.0 to 0.0."""
    return f"nanvl(double({quoted(name)}) + 0D, NULL)"


def _sketch_columns(
    df: DataFrame, value_exprs: Mapping[str, str], sketch_template: str, merge_expr: str
) -> DataFrame:
    """Compute ``present_count`` and a merged ``sketch`` for each SQL expression in ``value_exprs``.

    Each scan reads a separate batch of columns to limit the number of sketches a task holds. Sketches are
    merged in two stages, so no task receives one from every input partition.
    """

    def build_partial_sketches(columns: Sequence[str]) -> DataFrame:
        values_df = df.selectExpr(
            f"spark_partition_id() % {MERGE_GROUPS} AS merge_group",
            *[
                f"{value_exprs[name]} AS _{position}"
                for position, name in enumerate(columns)
            ],
        )
        structs_sql = ", ".join(
            f"struct(count({name}), {sketch_template.format(name)})"
            for name in values_df.columns[1:]
        )
        sketch_array = F.expr(f"array({structs_sql})").cast(
            "array<struct<present_count: bigint, sketch: binary>>"
        )
        partial_df = values_df.groupBy("merge_group").agg(sketch_array.alias("parts"))
        return partial_df.select(posexplode("parts").alias("position", "part")).select(
            column_name_at(columns), "part.*"
        )

    names = list(value_exprs)
    batch_dfs = [
        build_partial_sketches(names[start : start + COLUMNS_PER_SCAN])
        for start in range(0, len(names) or 1, COLUMNS_PER_SCAN)
    ]
    column_names_df = (
        df.sparkSession.range(len(names), numPartitions=1)
        .toDF("position")
        .select(column_name_at(names))
    )
    return (
        union_all([*batch_dfs, column_names_df])
        .groupBy("column_name")
        .agg(
            coalesce(F.sum("present_count"), lit(0)).alias("present_count"),
            F.expr(merge_expr).alias("sketch"),
        )
    )


def approx_quantiles(
    df: DataFrame, probabilities: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Estimate quantiles of each numeric column within 0.1% rank error. Empty columns get null quantiles."""
    sketches_df = _sketch_columns(
        df,
        {name: _normalised_double_sql(name) for name in numeric_columns(df)},
        f"kll_sketch_agg_double({{}}, {QUANTILE_SKETCH_SIZE})",
        f"kll_merge_agg_double(sketch, {QUANTILE_SKETCH_SIZE})",
    )
    quantile_exprs = [
        f"if(present_count > 0, kll_sketch_get_quantile_double(sketch, {probability}D), NULL) AS {quoted(name)}"
        for name, probability in probabilities.items()
    ]
    return sketches_df.selectExpr("column_name", "present_count", *quantile_exprs)


def approx_quantile(df: DataFrame, column: str, probability: float) -> int | None:
    """Estimate a quantile of an integer column within 0.1% rank error, or return ``None`` if it has no values."""
    partial_df = (
        df.where(named(column).isNotNull())
        .groupBy(spark_partition_id() % MERGE_GROUPS)
        .agg(kll_sketch_agg_bigint(named(column), QUANTILE_SKETCH_SIZE).alias("sketch"))
    )
    quantile_expr = f"kll_sketch_get_quantile_bigint(kll_merge_agg_bigint(sketch, {QUANTILE_SKETCH_SIZE}), {probability}D)"
    return partial_df.selectExpr(f"if(count(*) > 0, {quantile_expr}, NULL)").first()[0]


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Estimate the number of distinct non-missing values in each feature column, to within about 1%."""
    numeric_cols = set(numeric_columns(df))
    value_exprs = {
        name: _normalised_double_sql(name) if name in numeric_cols else quoted(name)
        for name in feature_columns(df)
    }
    sketches_df = _sketch_columns(
        df,
        {
            name: f"if({expr} IS NULL, NULL, xxhash64({expr}))"
            for name, expr in value_exprs.items()
        },
        f"hll_sketch_agg({{}}, {DISTINCT_SKETCH_BITS})",
        "hll_union_agg(sketch)",
    )
    return sketches_df.select(
        "column_name",
        column_kind(df),
        "present_count",
        hll_sketch_estimate("sketch").alias("distinct_estimate"),
    )


def frequent_values(
    df: DataFrame, column: str, support: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return all non-null values with relative frequency at least ``support``, and none below ``support - error``.

    The sketch is sized for a count error below half of ``error``, so filtering at the midpoint meets both bounds.
    """
    threshold = support - error / 2
    k = math.ceil(1 / (support - error))
    max_items_tracked = math.ceil(8 / error)
    partial_df = (
        df.where(named(column).isNotNull())
        .groupBy(spark_partition_id() % MERGE_GROUPS)
        .agg(
            F.expr(
                f"approx_top_k_accumulate({quoted(column)}, {max_items_tracked}) AS sketch"
            ),
            count("*").alias("rows"),
        )
    )
    # An ungrouped approx_top_k_combine fails on an empty partition; grouping by a constant avoids that.
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {k})"
    )
    summary_df = partial_df.groupBy(lit("all")).agg(
        top_k.alias("top"), F.sum("rows").alias("total_count")
    )
    return (
        summary_df.select(inline("top"), "total_count")
        .where(col("count") >= threshold * col("total_count"))
        .select(
            col("item").alias(column),
            col("count").alias("count_estimate"),
            "total_count",
        )
    )
