"""Counts and fraud rates by category."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    inline,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from paysieve.functions.columns import named
from paysieve.names import LABEL
from paysieve.operators.distributions import quantiles
from paysieve.operators.profile import mode_from_counts, level_counts
from paysieve.operators.relational import union_all


def row_count(df: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Count rows per group."""
    return df.groupBy(*by).agg(count("*").alias("row_count"))


def class_balance(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Count rows per class. Class names depend on the label value, not on which class is the majority."""
    class_name = when(col(label) == 0, "Not Fraud").when(col(label) == 1, "Fraud")
    return row_count(df, [label]).select(
        label, class_name.alias("class_name"), "row_count"
    )


def category_counts(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Count rows per non-null level of a column."""
    return row_count(df.where(named(column).isNotNull()), [named(column), *by])


def category_label_counts(
    df: DataFrame, columns: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Count rows per column, non-null level and class."""
    return level_counts(df, columns, by=[label])


def rate_by_group(
    df: DataFrame, by: Sequence[Column | str], label: str = LABEL
) -> DataFrame:
    """Compute the row count, fraud count and fraud rate per group. Supports streaming DataFrames."""
    counts = df.groupBy(*by).agg(
        count("*").alias("row_count"), count_if(col(label) == 1).alias("fraud_count")
    )
    return counts.withColumn("fraud_rate", col("fraud_count") / col("row_count"))


def rate_by_level(blocks: Sequence[DataFrame], label: str = LABEL) -> DataFrame:
    """Compute the row count, fraud rate and ``lift`` over the overall rate for each level of each text column.

    ``blocks`` are column subsets of the same rows; pass a single table as one block.
    """
    is_fraud = col(label) == 1
    counts = (
        union_all(level_counts(block, by=[label]) for block in blocks)
        .groupBy("column_name", "level")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum(when(is_fraud, col("row_count")).otherwise(0)).alias("fraud_count"),
        )
    )
    rate = col("fraud_count") / col("row_count")
    overall_rate = blocks[0].agg(avg(is_fraud.cast("int"))).scalar()
    return counts.withColumns(
        {"fraud_rate": rate, "lift": try_divide(rate, overall_rate)}
    )


def top_k_categories(df: DataFrame, column: str, k: int = 6) -> DataFrame:
    """Return the ``k`` most frequent non-null levels, ranked from 1 in ``place``. Ties go to the smaller level."""
    return _select_top_k(category_counts(df, column), column, "row_count", k).select(
        named(column), "place", "row_count"
    )


def top_k_label_counts(
    df: DataFrame, column: str, label: str = LABEL, k: int = 6
) -> DataFrame:
    """Count rows per class for the ``k`` most frequent levels; ``level_count`` is the level's total."""
    per_level = (
        category_counts(df, column, by=[label])
        .groupBy(named(column))
        .agg(
            F.sum("row_count").alias("level_count"),
            collect_list(struct(label, "row_count")).alias("classes"),
        )
    )
    top_levels = _select_top_k(per_level, column, "level_count", k).select(
        "*", inline("classes")
    )
    return top_levels.select(named(column), label, "place", "row_count", "level_count")


def _select_top_k(counts: DataFrame, column: str, count_col: str, k: int) -> DataFrame:
    top = counts.orderBy(desc(count_col), named(column)).limit(k)
    ranked = top.agg(
        sort_array(
            collect_list(struct(-col(count_col), struct("*").alias("row")))
        ).alias("ranked")
    )
    return ranked.select(posexplode("ranked.row")).select(
        "col.*", (col("pos") + 1).alias("place")
    )


def account_profile(
    df: DataFrame,
    account_col: str,
    amount_col: str,
    category_col: str,
    label: str = LABEL,
) -> DataFrame:
    """Compute the fraud rate, exact ``median_amount`` and category mode (``usual_level``) per non-null account.

    The median and mode are derived from value counts, so even a hot account key is never collected into one task.
    """
    df = df.where(col(account_col).isNotNull())
    per_level = rate_by_group(df, [account_col, category_col], label).withColumn(
        "votes", when(col(category_col).isNotNull(), col("row_count"))
    )
    totals = per_level.groupBy(account_col).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("fraud_count").alias("fraud_count"),
        (F.sum("fraud_count") / F.sum("row_count")).alias("fraud_rate"),
        mode_from_counts(category_col, "votes").alias("usual_level"),
    )
    medians = quantiles(df, amount_col, {"median_amount": 0.5}, by=[account_col])
    return totals.join(medians, account_col, "left").select(
        account_col,
        "row_count",
        "fraud_count",
        "fraud_rate",
        "median_amount",
        "usual_level",
    )
