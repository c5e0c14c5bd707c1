"""Projections, filters and unions. Rows are identified by key, never by position."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import NumericType

from paysieve.functions.columns import (
    feature_columns,
    named,
    numeric_columns,
    require_columns,
)
from paysieve.names import KEY, LABEL, ORIGIN, TEST, TRAIN


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, raise an error if a column does not exist."""
    require_columns(df, columns)
    return df.drop(*columns)


def split_features_and_label(
    df: DataFrame, key: str = KEY, label: str = LABEL
) -> tuple[DataFrame, DataFrame]:
    """Separate the label from the other columns. Both DataFrames keep the key."""
    return drop_columns(df, [label]), df.select(key, label)


def select_by_type(df: DataFrame, numeric: bool) -> DataFrame:
    """Select either the numeric or the non-numeric features, along with key, label, origin and split."""
    numeric_cols = set(numeric_columns(df))
    return df.drop(
        *[name for name in feature_columns(df) if (name in numeric_cols) != numeric]
    )


def filter_label(df: DataFrame, label: str = LABEL, value: int = 1) -> DataFrame:
    """Keep the rows whose label equals ``value``."""
    return df.where(named(label) == value)


def preview(df: DataFrame, key: str = KEY, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows ordered by key."""
    return df.orderBy(key).limit(num_rows)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_by_name(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables with schema drift, tagging each row with its source table's name in ``origin``.

    A column that is numeric in one table and text in another is cast to string; Spark would otherwise
    fail when casting a non-numeric string to a number.
    """
    column_types = defaultdict(set)
    for table in tables.values():
        for field in table.schema:
            column_types[field.name].add(
                "number"
                if isinstance(field.dataType, NumericType)
                else field.dataType.typeName()
            )

    def align_schema(origin: str, table: DataFrame) -> DataFrame:
        string_casts = {
            name: named(name).cast("string")
            for name in table.columns
            if len(column_types[name]) > 1
        }
        return (table.withColumns(string_casts) if string_casts else table).select(
            lit(origin).alias(ORIGIN), "*"
        )

    return union_all(align_schema(origin, table) for origin, table in tables.items())


def split_by_origin(
    df: DataFrame, origins: Sequence[str] = (TRAIN, TEST)
) -> dict[str, DataFrame]:
    """Split the output of ``union_by_name`` by origin. Spark prunes the other tables from each result's plan."""
    return {origin: df.where(col(ORIGIN) == origin).drop(ORIGIN) for origin in origins}
