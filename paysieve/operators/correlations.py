"""Pearson correlations for all column pairs, using pairwise-complete observations."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from paysieve.functions.columns import constant_array, quoted
from paysieve.workspace import distribute_package

PER_COLUMN_STATS = ("mean", "squares", "low", "high")


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``pair_count`` and ``correlation`` for each pair with ``column_a < column_b`` in a single scan.

    The correlation is null unless both columns vary over the pair's rows. Each task emits one row of moments per pair.
    Moments are centred on the pair's own means, so a large offset in a column causes no loss of precision.
    """
    spark, names = df.sparkSession, sorted(columns)
    distribute_package(spark)
    stats_schema = ", ".join(
        f"{name}_{side} double" for name in PER_COLUMN_STATS for side in "ab"
    )
    values = df.selectExpr(
        *[f"double({quoted(name)}) AS _{index}" for index, name in enumerate(names)]
    )
    moments = values.mapInArrow(
        _compute_partition_moments,
        f"a long, b long, count double, products double, {stats_schema}",
    )
    index_b = explode(sequence(col("id") + 1, lit(len(names) - 1))).alias("b")
    all_pairs = spark.range(len(names) - 1, numPartitions=1).select(
        col("id").alias("a"), index_b
    )
    moments = moments.unionByName(
        all_pairs.withColumn("count", lit(0.0)), allowMissingColumns=True
    )

    window = Window.partitionBy("a", "b")
    count = col("count")
    for side in "ab":
        overall_mean = try_divide(
            F.sum(count * col(f"mean_{side}")).over(window), F.sum(count).over(window)
        )
        moments = moments.withColumn(
            f"shift_{side}", col(f"mean_{side}") - overall_mean
        )
    norm_a, norm_b = (
        sqrt(expr(f"sum(squares_{side} + count * shift_{side} * shift_{side})"))
        for side in "ab"
    )
    corr = coalesce(
        try_divide(expr("sum(products + count * shift_a * shift_b)"), norm_a * norm_b),
        lit(0),
    )
    both_vary = expr("min(low_a) < max(high_a) AND min(low_b) < max(high_b)")
    pair_stats = moments.groupBy("a", "b").agg(
        *[
            constant_array(names, "string")[col(side)].alias(f"column_{side}")
            for side in "ab"
        ],
        F.sum(count).cast("long").alias("pair_count"),
        when(both_vary, greatest(least(corr, lit(1.0)), lit(-1.0))).alias(
            "correlation"
        ),
    )
    return pair_stats.drop("a", "b")


class _Moments(NamedTuple):
    """Pairwise moment matrices. Entry ``[a, b]`` describes column ``a`` over rows where neither column is missing."""

    count: np.ndarray
    products: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Moments":
        """Compute a batch's moments. Columns often share a null mask, so each such group is processed as one matrix."""
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        is_present = ~np.isnan(values)
        columns_by_mask = defaultdict(list)
        for column, mask in enumerate(is_present):
            columns_by_mask[mask.tobytes()].append(column)
        moments = cls(
            *[
                np.full((len(values),) * 2, initial)
                for initial in (0.0, 0.0, 0.0, 0.0, np.inf, -np.inf)
            ]
        )
        for group_a, group_b in combinations_with_replacement(
            columns_by_mask.values(), 2
        ):
            if len(
                rows := np.flatnonzero(is_present[group_a[0]] & is_present[group_b[0]])
            ):
                centred_a = moments._record(
                    values[group_a].take(rows, axis=1), np.ix_(group_a, group_b)
                )
                centred_b = moments._record(
                    values[group_b].take(rows, axis=1), np.ix_(group_b, group_a)
                )
                moments.products[np.ix_(group_a, group_b)] = products = (
                    centred_a @ centred_b.T
                )
                moments.products[np.ix_(group_b, group_a)] = products.T
        return moments

    def _record(self, values: np.ndarray, indices: tuple) -> np.ndarray:
        """Record statistics for one side of the pairs at ``indices`` and return ``values``, centred in place."""
        self.count[indices], self.mean[indices] = values.shape[1], (
            mean := values.mean(axis=1, keepdims=True)
        )
        self.low[indices], self.high[indices] = values.min(
            axis=1, keepdims=True
        ), values.max(axis=1, keepdims=True)
        values -= mean
        self.squares[indices] = np.einsum("ij,ij->i", values, values)[:, None]
        return values

    def merge(self, other: "_Moments") -> "_Moments":
        """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
        count = self.count + other.count
        delta = other.mean - self.mean
        weight = other.count / np.maximum(count, 1)
        return _Moments(
            count,
            self.products + other.products + self.count * weight * delta * delta.T,
            self.mean + weight * delta,
            self.squares + other.squares + self.count * weight * delta * delta,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batch_moments = map(_Moments.of, batches)
    if first := next(batch_moments, None):
        total = reduce(_Moments.merge, batch_moments, first)
        a, b = np.nonzero(np.triu(total.count, 1))
        sides = {"a": (a, b), "b": (b, a)}
        stats = {
            f"{name}_{side}": getattr(total, name)[indices]
            for name in PER_COLUMN_STATS
            for side, indices in sides.items()
        }
        yield pa.record_batch(
            {
                "a": a,
                "b": b,
                "count": total.count[a, b],
                "products": total.products[a, b],
                **stats,
            }
        )
