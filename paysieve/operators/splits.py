"""Chronological hold-out sets and cross-validation folds.

Payments are ordered by time, then by their unique key. Splits and folds are ranges of that order, so
each is returned as a column expression: finding the boundaries reads only the sort columns, and
the wide rows are never sorted or shuffled.
"""

from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from paysieve.names import FIT, KEY, LABEL, SPLIT, TIME, VALIDATION
from paysieve.operators.ordering import (
    RangeBucketing,
    add_row_numbers,
    sort_key,
    get_sort_keys_at,
)
from paysieve.operators.sketches import approx_quantile

FIT_FRACTION = Fraction(4, 5)


def time_order(time_col: str = TIME, key_col: str = KEY) -> list[Column]:
    """Return sort expressions for ascending time with nulls last, breaking ties by key."""
    return [col(time_col).isNull(), col(time_col), col(key_col)]


def sort_by_time(df: DataFrame, time_col: str = TIME, key_col: str = KEY) -> DataFrame:
    """Add ``ordinal``, the 1-based row number in time order."""
    return add_row_numbers(df, time_order(time_col, key_col))


def time_split(
    df: DataFrame,
    time_col: str = TIME,
    key_col: str = KEY,
    fit_share: Fraction | float = FIT_FRACTION,
) -> DataFrame:
    """Add ``ordinal`` and ``split``, assigning the earliest ``fit_share`` of rows (rounded down) to the fit split."""
    row_count = df.count()
    sort_cols = time_order(time_col, key_col)
    numbered_df = add_row_numbers(
        df, sort_cols, slicing=RangeBucketing.of(df, sort_cols, row_count)
    )
    return numbered_df.withColumn(
        SPLIT,
        _split_name(col("ordinal") <= _fraction_to_row_count(row_count, fit_share)),
    )


def split_column(
    df: DataFrame,
    time_col: str = TIME,
    key_col: str = KEY,
    fit_share: Fraction | float = FIT_FRACTION,
) -> Column:
    """Return the same ``split`` column as ``time_split``, without adding row numbers."""
    return _split_name(time_segment(df, [fit_share], time_col, key_col) == 0)


def time_segment(
    df: DataFrame,
    fractions: Sequence[Fraction | float],
    time_col: str = TIME,
    key_col: str = KEY,
) -> Column:
    """Return each row's 0-based segment index, splitting the time-ordered rows at the cumulative ``fractions``."""
    row_count = df.count()
    sort_cols = time_order(time_col, key_col)
    boundaries = [_fraction_to_row_count(row_count, fraction) for fraction in fractions]
    return _count_preceding_boundaries(
        sort_cols, boundaries, _boundary_keys(df, sort_cols, row_count, boundaries)
    )


def approx_time_split(
    df: DataFrame, time_col: str = TIME, fit_share: Fraction | float = FIT_FRACTION
) -> DataFrame:
    """Add ``cut_dt`` and ``split`` using a cutoff from a single-pass sketch. Equal times get the same split."""
    cutoff = lit(approx_quantile(df, time_col, float(fit_share))).cast("long")
    return df.withColumn("cut_dt", cutoff).withColumn(
        SPLIT, _split_name(col(time_col) <= col("cut_dt"))
    )


def stratified_folds(
    df: DataFrame,
    fold_counts: Sequence[int],
    label_col: str = LABEL,
    time_col: str = TIME,
    key_col: str = KEY,
) -> list[Column]:
    """Return a 0-based fold index expression over ``df`` for each of ``fold_counts``.

    Each class is split into contiguous blocks, one per fold. Remainder rows are allocated round-robin, class
    by class in order of first appearance, so fold sizes differ by at most one, both overall and per class.
    """
    class_stats_df = df.groupBy(label_col).agg(
        count("*").alias("size"),
        F.min(sort_key(time_order(time_col, key_col))).alias("first"),
    )
    class_sizes = dict(
        class_stats_df.orderBy("first").limit(3).select(label_col, "size").collect()
    )
    if not class_sizes.keys() <= {0, 1}:
        raise ValueError(
            f"{label_col} must be 0 or 1 on every row, but it takes values such as {list(class_sizes)}."
        )
    allocation_offsets = dict(
        zip(class_sizes, accumulate(class_sizes.values(), initial=0))
    )
    sort_offsets = {0: 0, 1: class_sizes.get(0, 0)}

    def get_fold_boundaries(label: int, num_folds: int) -> list[int]:
        indices = range(
            allocation_offsets[label], allocation_offsets[label] + class_sizes[label]
        )
        fold_sizes = [
            len(indices[(fold - indices.start) % num_folds :: num_folds])
            for fold in range(num_folds - 1)
        ]
        return [sort_offsets[label] + end for end in accumulate(fold_sizes)]

    sort_cols = [col(label_col), *time_order(time_col, key_col)]
    boundaries = {
        (label, num_folds): get_fold_boundaries(label, num_folds)
        for label in class_sizes
        for num_folds in fold_counts
    }
    boundary_keys = _boundary_keys(
        df,
        sort_cols,
        sum(class_sizes.values()),
        [end for fold_ends in boundaries.values() for end in fold_ends],
    )
    return [
        when(
            col(label_col) == 0,
            _count_preceding_boundaries(
                sort_cols, boundaries.get((0, num_folds), []), boundary_keys
            ),
        ).otherwise(
            _count_preceding_boundaries(
                sort_cols, boundaries.get((1, num_folds), []), boundary_keys
            )
        )
        for num_folds in fold_counts
    ]


def _fraction_to_row_count(row_count: int, fraction: Fraction | float) -> int:
    """Round ``row_count * fraction`` down without floating-point error, so 0.29 of 100 rows is 29, not 28."""
    return int(row_count * Fraction(str(fraction)))


def _split_name(is_fit: Column) -> Column:
    return when(is_fit, FIT).otherwise(VALIDATION)


def _boundary_keys(
    df: DataFrame,
    sort_cols: Sequence[Column],
    row_count: int,
    boundaries: Sequence[int],
) -> dict[int, Column]:
    row_numbers = sorted(set(boundaries) - {0})
    return (
        get_sort_keys_at(df, RangeBucketing.of(df, sort_cols, row_count), row_numbers)
        if row_numbers
        else {}
    )


def _count_preceding_boundaries(
    sort_cols: Sequence[Column],
    boundaries: Sequence[int],
    boundary_keys: dict[int, Column],
) -> Column:
    """Count the row numbers in ``boundaries`` that precede each row. A boundary of 0 precedes every row."""
    row_key = sort_key(sort_cols)
    return sum(
        (
            (row_key > boundary_keys[boundary]).cast("int")
            for boundary in boundaries
            if boundary
        ),
        lit(boundaries.count(0)),
    )
