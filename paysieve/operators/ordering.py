"""Exact ranks and running totals that never sort a whole table, or a whole group, in one task.

Rows are split by sort key into range buckets of roughly equal size. Window functions run within each
bucket and are offset by the totals of the preceding buckets. Bucket boundaries come from a small
sample, which affects how balanced the buckets are but never the results.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc_nulls_last,
    element_at,
    expr,
    first,
    from_json,
    lag,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
)

from paysieve.functions.columns import constant_array, with_column_evaluated_once
from paysieve.workspace import get_shuffle_partition_count

RANGE_BUCKET = "_slice"
BUCKETS_PER_TASK = 4
MAX_RANGE_BUCKETS = 2**15
SAMPLES_PER_BUCKET = 32


def sort_key(order: Sequence[Column | str]) -> Column:
    """Combine the ``order`` columns into a single struct with the same sort order."""
    columns = [col(column) if isinstance(column, str) else column for column in order]
    return struct(
        *[column.alias(f"_{position}") for position, column in enumerate(columns)]
    )


@dataclass(frozen=True)
class RangeBucketing:
    """Fixed boundaries (``cuts``) that split a sort order into ``2 ** depth`` range buckets.

    The boundaries are literals, so a row is assigned to the same bucket whenever a task is rerun. Spark's
    built-in range partitioning samples new boundaries for every execution.
    """

    order: Sequence[Column | str]
    cuts: Column
    depth: int

    @classmethod
    def of(
        cls, df: DataFrame, order: Sequence[Column | str], row_count: int | None = None
    ) -> RangeBucketing:
        """Sample ``df`` to build balanced buckets over ``order``. Pass an approximate ``row_count`` to skip the count."""
        depth = (
            min(
                BUCKETS_PER_TASK * get_shuffle_partition_count(df.sparkSession),
                MAX_RANGE_BUCKETS,
            )
            - 1
        ).bit_length()
        num_buckets = 2**depth
        row_count = df.count() if row_count is None else row_count
        fraction = min(1.0, SAMPLES_PER_BUCKET * num_buckets / max(row_count, 1))
        sample = df.sample(fraction, seed=0).agg(
            sort_array(collect_list(sort_key(order))).alias("keys")
        )
        boundaries = expr(
            f"transform(sequence(1L, {num_buckets - 1}L), i -> get(keys, int(i * size(keys) div {num_buckets})))"
        )
        (boundaries_json,) = sample.select(to_json(boundaries)).first()
        return cls(
            order,
            sort_array(from_json(lit(boundaries_json), sample.schema["keys"].dataType)),
            depth,
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's bucket ID, found by a binary search that is unrolled into generated code."""
        df = df.select(
            "*", sort_key(self.order).alias("_sort_key"), lit(0).alias(RANGE_BUCKET)
        )
        for level in reversed(range(self.depth)):
            midpoint = col(RANGE_BUCKET) + 2**level
            is_above_boundary = col("_sort_key") > element_at(self.cuts, midpoint)
            df = df.withColumn(
                RANGE_BUCKET,
                when(is_above_boundary, midpoint).otherwise(col(RANGE_BUCKET)),
            )
        # Each step references the previous one several times, so inlining would grow the expression exponentially.
        return with_column_evaluated_once(
            df.drop("_sort_key"), RANGE_BUCKET, col(RANGE_BUCKET)
        )


def running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    value_cols: Sequence[str],
    by: Sequence[str] = (),
    slicing: RangeBucketing | None = None,
) -> DataFrame:
    """Compute running totals of ``value_cols`` sorted by ``order``, which must be unique within each group.

    Adds three columns per value column: ``running_<name>`` up to and including the row, ``total_<name>``
    over the group, and ``previous_<name>`` from the preceding row. ``slicing`` may come from a cheaper
    table with a similar distribution; its order must be ``order``, optionally preceded by grouping columns.
    """
    bucketed_df = (slicing or RangeBucketing.of(df, [*by, *order])).assign(df)
    bucket_totals = bucketed_df.groupBy(*by, RANGE_BUCKET).agg(
        *[F.sum(name).alias(name) for name in value_cols],
        *[
            max_by(name, sort_key(order) if order[1:] else order[0]).alias(
                f"_last_{name}"
            )
            for name in value_cols
        ],
    )

    # Prepend an offset row to each bucket with the totals of the preceding buckets, which avoids a join.
    # This window processes at most MAX_RANGE_BUCKETS rows per group.
    group_window = Window.partitionBy(*by).orderBy(RANGE_BUCKET)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = bucket_totals.select(
        *by,
        RANGE_BUCKET,
        lit(True).alias("_opening"),
        *[lag(f"_last_{name}").over(group_window).alias(name) for name in value_cols],
        *[
            F.sum(name).over(preceding_window).alias(f"running_{name}")
            for name in value_cols
        ],
        *[F.sum(name).over(total_window).alias(f"total_{name}") for name in value_cols],
    )

    bucket_window = Window.partitionBy(RANGE_BUCKET, *by).orderBy(
        desc_nulls_last("_opening"), *order
    )
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    output_cols = {}
    for name in value_cols:
        increment = when(col("_opening"), col(f"running_{name}")).otherwise(col(name))
        output_cols[f"running_{name}"] = F.sum(increment).over(running_window)
        output_cols[f"total_{name}"] = first(f"total_{name}").over(running_window)
        output_cols[f"previous_{name}"] = lag(name).over(bucket_window)
    cumulative_df = bucketed_df.unionByName(
        offsets_df, allowMissingColumns=True
    ).withColumns(output_cols)
    return cumulative_df.where(col("_opening").isNull()).drop("_opening", RANGE_BUCKET)


def add_row_numbers(
    df: DataFrame,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    slicing: RangeBucketing | None = None,
) -> DataFrame:
    """Add ``ordinal``, the 1-based row number within each group when sorted by ``order``."""
    slicing = slicing or RangeBucketing.of(df, [*by, *order])
    if not by:
        bucketed_df = slicing.assign(df)
        return bucketed_df.withColumn(
            "ordinal",
            _global_row_number(_get_bucket_offsets(bucketed_df, slicing), order),
        ).drop(RANGE_BUCKET)
    numbered_df = running_totals(
        df.withColumn("_row", lit(1)), order, ["_row"], by, slicing
    )
    return numbered_df.withColumnRenamed("running__row", "ordinal").drop(
        "_row", "total__row", "previous__row"
    )


def get_sort_keys_at(
    df: DataFrame, slicing: RangeBucketing, ordinals: Sequence[int]
) -> dict[int, Column]:
    """Return the ``sort_key`` values, as literals, of the rows at a small set of 1-based ordinals.

    Only the buckets containing these rows are shuffled. Filtering on the keys can then split a table of
    any width at exact row counts without shuffling it.
    """
    bucketed_df = slicing.assign(df).select(
        RANGE_BUCKET, sort_key(slicing.order).alias("key")
    )
    bucket_offsets = _get_bucket_offsets(bucketed_df, slicing)
    candidates = bucketed_df.where(
        col(RANGE_BUCKET).isin(
            {bisect_left(bucket_offsets, ordinal) - 1 for ordinal in ordinals}
        )
    )
    numbered_df = candidates.select(
        _global_row_number(bucket_offsets, ["key"]).alias("ordinal"), "key"
    )
    key_schema = bucketed_df.schema["key"].dataType
    return {
        ordinal: sort_key(
            [lit(value).cast(field.dataType) for value, field in zip(key, key_schema)]
        )
        for ordinal, key in numbered_df.where(
            col("ordinal").isin(list(ordinals))
        ).collect()
    }


def _get_bucket_offsets(bucketed_df: DataFrame, slicing: RangeBucketing) -> list[int]:
    """Return, for each bucket, the number of rows in all preceding buckets."""
    bucket_sizes = dict(bucketed_df.groupBy(RANGE_BUCKET).count().collect())
    return list(
        accumulate(
            (bucket_sizes.get(bucket_id, 0) for bucket_id in range(2**slicing.depth)),
            initial=0,
        )
    )


def _global_row_number(
    bucket_offsets: Sequence[int], order: Sequence[Column | str]
) -> Column:
    bucket_window = Window.partitionBy(RANGE_BUCKET).orderBy(*order)
    return constant_array(bucket_offsets, "bigint")[
        col(RANGE_BUCKET)
    ] + row_number().over(bucket_window)
