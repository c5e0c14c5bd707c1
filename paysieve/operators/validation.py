"""Data quality checks for the training jobs' assumptions about keys, labels, amounts and schemas."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from paysieve.functions.columns import constant_table
from paysieve.functions.scalars import is_positive
from paysieve.names import AMOUNT, KEY, LABEL
from paysieve.operators.relational import union_all

COUNTERPART_TABLES = {
    "train_transaction": "test_transaction",
    "test_transaction": "train_transaction",
    "train_identity": "test_identity",
    "test_identity": "train_identity",
}
ONE_SIDED_COLUMN_CHECK = "one_sided_column"


def _row_violation_conditions() -> dict[tuple[str, str], Column]:
    """Map each (table, check) pair to a predicate that is true for rows failing the check."""
    return {
        ("train_transaction", "bad_amount"): ~is_positive(AMOUNT),
        ("test_transaction", "bad_amount"): ~is_positive(AMOUNT),
        ("train_transaction", "bad_label"): ~col(LABEL).isin(0, 1).eqNullSafe(True),
    }


def _key_violation_conditions() -> dict[tuple[str, str], Column]:
    """Map each (table, check) pair to a predicate on per-key row counts. If true, all rows with that key fail."""
    return {
        **{(table, "repeated_key"): col(table) > 1 for table in COUNTERPART_TABLES},
        ("train_transaction", "no_identity"): col("train_identity") == 0,
        ("test_transaction", "no_identity"): col("test_identity") == 0,
        ("train_transaction", "key_on_both_sides"): col("test_transaction") > 0,
        ("test_transaction", "key_on_both_sides"): col("train_transaction") > 0,
        ("train_identity", "orphan"): col("train_transaction") == 0,
        ("test_identity", "orphan"): col("test_transaction") == 0,
    }


def _non_label_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name != LABEL]


def source_findings(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table, check and failing key or column, with its violation count in ``finding_count``.

    All four tables are counted by key in a single aggregation to avoid a join per check.
    """
    row_conditions = _row_violation_conditions()

    def select_indicators(name: str) -> DataFrame:
        violation_flags = [
            condition.cast("int").alias(f"{table}_{check}")
            for (table, check), condition in row_conditions.items()
            if table == name
        ]
        return tables[name].select(KEY, lit(1).alias(name), *violation_flags)

    indicators_df = union_all(map(select_indicators, COUNTERPART_TABLES))
    key_counts_df = indicators_df.groupBy(KEY).agg(
        *[
            count_if(col(name) == 1).alias(name)
            for name in indicators_df.columns
            if name != KEY
        ]
    )
    violation_counts = {
        (table, check): col(f"{table}_{check}") for table, check in row_conditions
    }
    violation_counts |= {
        (table, check): when(condition, col(table))
        for (table, check), condition in _key_violation_conditions().items()
    }
    check_structs = [
        struct(
            lit(table).alias("table_name"),
            lit(check).alias("check_name"),
            count.alias("finding_count"),
        )
        for (table, check), count in violation_counts.items()
    ]
    key_findings_df = key_counts_df.select(inline(array(*check_structs)), KEY).where(
        col("finding_count") > 0
    )
    column_findings = [
        {
            "table_name": table,
            "check_name": ONE_SIDED_COLUMN_CHECK,
            "finding_count": 1,
            "column_name": name,
        }
        for table, counterpart in COUNTERPART_TABLES.items()
        for name in _non_label_columns(tables[table])
        if name not in tables[counterpart].columns
    ]
    schema = (
        "table_name string, check_name string, finding_count bigint, column_name string"
    )
    return union_all(
        [
            key_findings_df,
            constant_table(key_findings_df.sparkSession, column_findings, schema),
        ]
    )


def summarise_findings(
    tables: Mapping[str, DataFrame], findings_df: DataFrame
) -> DataFrame:
    """Return ``checked_count`` and ``finding_count`` per table and applicable check, including passing checks."""
    row_checks = [*_row_violation_conditions(), *_key_violation_conditions()]

    def get_checked_counts(name: str) -> DataFrame:
        checks = [check for table, check in row_checks if table == name] + [
            ONE_SIDED_COLUMN_CHECK
        ]
        row_counts_df = (
            tables[name]
            .groupBy()
            .count()
            .withColumn("check_name", explode(lit(checks)))
        )
        checked_count = when(
            col("check_name") == ONE_SIDED_COLUMN_CHECK,
            len(_non_label_columns(tables[name])),
        ).otherwise(col("count"))
        return row_counts_df.select(
            lit(name).alias("table_name"),
            "check_name",
            checked_count.alias("checked_count"),
        )

    return (
        union_all([*map(get_checked_counts, COUNTERPART_TABLES), findings_df])
        .groupBy("table_name", "check_name")
        .agg(
            F.max("checked_count").alias("checked_count"),
            coalesce(F.sum("finding_count"), lit(0)).alias("finding_count"),
        )
    )
