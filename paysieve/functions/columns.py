"""Helpers for selecting, quoting and validating the columns of wide tables."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, from_json, inline, lit
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from paysieve.names import NON_FEATURE_COLUMNS


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Names may contain dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return col(quoted(name))


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in a single call, regardless of its size."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def constant_table(
    spark: SparkSession, rows: Sequence[dict], schema_ddl: str
) -> DataFrame:
    """Build a small DataFrame of literal rows, such as settings or names, without starting a Python worker."""
    return spark.range(1, numPartitions=1).select(
        inline(constant_array(rows, f"struct<{schema_ddl}>"))
    )


def text_literal(text: str) -> str:
    """Return a SQL expression for a string. Hex encoding avoids escaping and Spark's ``${variable}`` substitution."""
    return f"string(X'{text.encode().hex()}')"


def with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add a column via a generator so that downstream filters cannot inline and re-evaluate its expression."""
    return df.withColumn(name, explode(array(expression)))


def require_columns(
    df: DataFrame, names: Iterable[str], table_name: str = "The table"
) -> None:
    """Raise ``ValueError`` if ``df`` is missing any of the columns. Matching is case-insensitive, as in Spark."""
    available = {name.lower() for name in df.columns}
    missing = [name for name in names if name.lower() not in available]
    if missing:
        raise ValueError(
            f"{table_name} lacks the required column(s): {', '.join(missing)}"
        )


def feature_columns(df: DataFrame) -> list[str]:
    """Return all column names except the key, label, origin and split columns."""
    return [name for name in df.columns if name.lower() not in NON_FEATURE_COLUMNS]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the numeric feature columns, including numerically encoded categories."""
    return _features_of_type(df, (NumericType,))


def text_columns(df: DataFrame) -> list[str]:
    """Return the categorical (string and boolean) feature columns."""
    return _features_of_type(df, (StringType, BooleanType))


def _features_of_type(df: DataFrame, types: tuple[type, ...]) -> list[str]:
    matching_columns = {
        field.name for field in df.schema if isinstance(field.dataType, types)
    }
    return [name for name in feature_columns(df) if name in matching_columns]


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null so that missing values have a single representation."""

    def to_select_expr(field: StructField) -> str:
        name = quoted(field.name)
        return (
            f"nanvl({name}, NULL) AS {name}"
            if isinstance(field.dataType, (DoubleType, FloatType))
            else name
        )

    return df.selectExpr(*map(to_select_expr, df.schema))
