"""Streaming aggregations with small result tables: fraud rates, imputation statistics and confusion counts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when
from pyspark.sql.streaming import StreamingQuery

from paysieve.functions.columns import numeric_columns, text_columns
from paysieve.functions.scalars import DAY, HOUR, hour_of_day, period_number
from paysieve.names import KEY, LABEL, PROBABILITY, SCORER, TIME
from paysieve.operators.counts import rate_by_group
from paysieve.operators.metrics import confusion_counts
from paysieve.operators.profile import (
    MAX_MISSING_FRACTION,
    column_name_at,
    mode_from_counts,
    melt_numbers,
    melt_text,
)
from paysieve.operators.scores import filter_valid_scores
from paysieve.sources.outputs import OutputFolder, Version
from paysieve.streaming.batches import (
    CURRENT_TABLE,
    ROCKSDB_STATE_SETTINGS,
    AVAILABLE_NOW_TRIGGER,
    start_versioned_sink,
)


def start_hourly_fraud_rate(
    payments: DataFrame, output: OutputFolder, trigger: Mapping = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Maintain hourly payment volume and fraud rate. The state is one row per hour, so no watermark is needed."""
    rates = rate_by_group(
        payments, [(period_number(TIME, HOUR) * HOUR).alias("hour_start")]
    )
    rates = rates.select(
        "hour_start",
        hour_of_day("hour_start").alias("hours"),
        "row_count",
        "fraud_count",
        "fraud_rate",
    )
    return start_versioned_sink(
        rates, output, _write_current_snapshot, trigger, "complete"
    )


def start_fill_statistics(
    payments: DataFrame, output: OutputFolder, trigger: Mapping = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Maintain each column's missing count and fill value. The state is one row per numeric column or category."""
    numeric_cols = numeric_columns(payments)
    text_cols = text_columns(payments)
    melted_numeric = melt_numbers(payments, numeric_cols).select(
        "position", lit("").alias("level"), "value"
    )
    # Nulls and empty strings share a state row, but only empty strings count as present.
    melted_text = melt_text(payments, text_cols).select(
        (col("position") + len(numeric_cols)).alias("position"),
        coalesce("level", lit("")).alias("level"),
        when(col("level").isNotNull(), 0.0).alias("value"),
    )
    aggregates = (
        melted_numeric.unionByName(melted_text)
        .groupBy("position", "level")
        .agg(
            count("*").alias("rows"),
            count("value").alias("present"),
            F.sum("value").alias("total"),
        )
    )

    def write_batch(state: DataFrame, version: Version) -> None:
        row_count = F.sum("rows")
        missing_count = F.sum("rows") - F.sum("present")
        is_numeric = col("position") < len(numeric_cols)
        statistics = state.groupBy("position").agg(
            column_name_at([*numeric_cols, *text_cols]),
            row_count.alias("row_count"),
            missing_count.alias("missing_count"),
            (missing_count / row_count > MAX_MISSING_FRACTION).alias("is_sparse"),
            when(is_numeric, try_divide(F.sum("total"), F.sum("present"))).alias(
                "mean_value"
            ),
            when(~is_numeric, mode_from_counts("level", "present")).alias("mode_value"),
        )
        version.write(CURRENT_TABLE, statistics.drop("position"))

    return start_versioned_sink(aggregates, output, write_batch, trigger, "complete")


def start_daily_confusion(
    score_log: DataFrame,
    payments: DataFrame,
    output: OutputFolder,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain confusion counts per scorer and payment day. Scores are deduplicated however late they arrive."""
    labels = payments.where(col(LABEL).isNotNull()).select(
        KEY, LABEL, period_number(TIME, DAY).alias("day")
    )
    scores = (
        filter_valid_scores(score_log)
        .select(KEY, SCORER, PROBABILITY)
        .dropDuplicates([KEY, SCORER])
    )
    counts = confusion_counts(scores.join(labels, KEY), [SCORER, "day"])
    return start_versioned_sink(
        counts,
        output,
        _write_current_snapshot,
        trigger,
        "complete",
        ROCKSDB_STATE_SETTINGS,
    )


def _write_current_snapshot(table: DataFrame, version: Version) -> None:
    version.write(CURRENT_TABLE, table)
