"""Helpers for building small DataFrames and comparing them with expected rows or DuckDB results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from hypothesis import Phase, settings
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Every example runs Spark jobs, so property tests use a small, deterministic set of examples.
HYPOTHESIS_SETTINGS = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
)

SQL_TYPES = {"VARCHAR": "string", "INTEGER": "int", "DOUBLE[]": "array<double>"}


def table(spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str) -> DataFrame:
    """Create a DataFrame from rows via Arrow, so evaluating it does not start Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(path.stem)
    return connection


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    return actual == expected


def _row_sort_key(row: Sequence) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the DataFrame has the expected rows in any order, within floating-point tolerance."""
    actual, expected = sorted(map(tuple, df.collect()), key=_row_sort_key), sorted(
        map(tuple, expected), key=_row_sort_key
    )
    mismatches = [pair for pair in zip(actual, expected) if not _is_close(*pair)]
    assert len(actual) == len(expected), mismatches[:3]
    assert not mismatches[:3]


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's column names, types and rows match the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            SQL_TYPES.get(str(sql_type), str(sql_type).lower())
            for sql_type in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types))
        assert_rows_equal(df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def pairwise_auc(rows: Iterable[Sequence]) -> float | None:
    """Compute ROC AUC from (label, score) rows by comparing every positive with every negative."""
    rows = list(rows)
    positives, negatives = (
        np.array([score for label, score in rows if label == target])
        for target in (1, 0)
    )
    comparisons = np.sign(positives[:, None] - negatives[None, :])
    return float(comparisons.mean() + 1) / 2 if comparisons.size else None
