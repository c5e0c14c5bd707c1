"""Convert CSV strings to typed values: missing-value tokens, strict parsing and type inference.

Spark's built-in casts are more lenient (``T`` is a boolean, ``1d`` a double), and its reader accepts only one null
token, so a single ``NA`` would make a numeric column categorical.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_repeat,
    coalesce,
    col,
    concat,
    lit,
    posexplode,
    size,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    StringType,
)

from paysieve.functions.columns import constant_array

# Match the default NA values in pandas so that both parse an export the same way.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

INTEGER = r"\A *[+-]?[0-9]+ *\z"
DECIMAL_PATTERN = (
    r"\A *[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
)
BOOLEAN_PATTERN = r"(?i)\A *(?:true|false) *\z"

# Type inference picks the first of these that can parse every value.
INFERRED_TYPES = (LongType(), DoubleType(), BooleanType())


def null_if_missing(raw_value: Column) -> Column:
    """Replace missing-value tokens with null."""
    return when(
        ~array_contains(constant_array(MISSING_TOKENS, "string"), raw_value), raw_value
    )


def parse_value(raw_value: Column, data_type: DataType) -> Column:
    """Parse a string as ``data_type``, returning null if it is invalid. Only strings keep surrounding spaces."""
    if isinstance(data_type, StringType):
        return raw_value
    value = raw_value.try_cast(data_type)
    if isinstance(data_type, IntegralType):
        return when(raw_value.rlike(INTEGER), value)
    if isinstance(data_type, FractionalType):
        return when(
            raw_value.rlike(DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value
        )
    if isinstance(data_type, BooleanType):
        return when(raw_value.rlike(BOOLEAN_PATTERN), value)
    return value


def infer_types(
    records: DataFrame, column_names: Sequence[str], fields_column: str = "fields"
) -> DataFrame:
    """Infer each column's type from all its values. ``fields_column`` holds string arrays; short ones are padded.

    Returns ``ordinal`` (1-based), ``column_name``, ``data_type``, ``row_count`` and ``missing_count``. Columns
    with no values default to double.
    """
    padded = concat(
        fields_column, array_repeat(lit(""), len(column_names) - size(fields_column))
    )
    exploded = records.select(posexplode(padded).alias("position", "text")).withColumn(
        "text", null_if_missing(col("text"))
    )
    raw_value = col("text")
    type_ranks = [
        when(parse_value(raw_value, candidate).isNotNull(), rank)
        for rank, candidate in enumerate(INFERRED_TYPES)
    ]
    ranked = exploded.select(
        "position",
        when(raw_value.isNotNull(), coalesce(*type_ranks, lit(len(type_ranks)))).alias(
            "rank"
        ),
    )
    rank_counts = ranked.groupBy("position", "rank").count()
    zero_counts = records.sparkSession.range(
        len(column_names), numPartitions=1
    ).selectExpr("int(id) AS position", "0L AS count")
    summary = (
        rank_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(col("rank").isNull(), col("count"))).alias("missing_count"),
            F.min("rank").alias("narrowest"),
            F.max("rank").alias("widest"),
        )
    )
    integer_rank, double_rank, boolean_rank = range(len(INFERRED_TYPES))
    min_rank = col("narrowest")
    max_rank = col("widest")
    data_type = (
        when(max_rank == integer_rank, "bigint")
        .when(max_rank.isNull() | (max_rank == double_rank), "double")
        .when((min_rank == boolean_rank) & (max_rank == boolean_rank), "boolean")
        .otherwise("string")
    )
    return summary.select(
        (col("position") + 1).alias("ordinal"),
        constant_array(column_names, "string")[col("position")].alias("column_name"),
        data_type.alias("data_type"),
        "row_count",
        "missing_count",
    )
