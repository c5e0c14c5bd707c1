"""Column profiling jobs for the sources: missing values, imputation values, category levels and drift."""

from pyspark.sql import DataFrame, SparkSession

from paysieve.functions.columns import numeric_columns, text_columns
from paysieve.names import LABEL, TRAIN
from paysieve.operators import profile, sketches
from paysieve.operators.correlations import correlations
from paysieve.operators.features import get_dense_column_stats
from paysieve.operators.relational import select_by_type, union_all
from paysieve.sources.payments import PaymentTables, read_source


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile missing values per column across train and test, including nulls introduced by joins and unions."""
    return union_all(
        map(profile.null_profile, PaymentTables.read(spark, folder).blocks())
    )


def column_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each numeric column's mean across train and test, used as its imputation value."""
    return union_all(
        map(profile.column_means, PaymentTables.read(spark, folder).blocks())
    )


def column_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each text column's mode across train and test, used as its imputation value."""
    return union_all(
        map(profile.column_modes, PaymentTables.read(spark, folder).blocks())
    )


def category_levels(spark: SparkSession, folder: str) -> DataFrame:
    """List each text column's sorted category levels and their one-hot indicator names, excluding sparse columns."""
    tables = PaymentTables.read(spark, folder)
    stats_df = get_dense_column_stats(
        [select_by_type(block, numeric=False) for block in tables.blocks()]
    )
    payments_df = tables.stack(
        [name for (name,) in stats_df.select("column_name").collect()]
    )
    return profile.category_levels(payments_df, text_columns(payments_df))


def unseen_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Find category levels that occur in the validation or test split but not in the fit split."""
    return union_all(
        map(
            profile.unseen_levels,
            PaymentTables.read(spark, folder).with_split().blocks(),
        )
    )


def column_profile_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each numeric column's missing count, mean and range for fraudulent and for legitimate payments."""
    return union_all(
        map(
            profile.profile_by_label,
            PaymentTables.read(spark, folder, [TRAIN]).blocks(),
        )
    )


def column_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations of numeric training columns to find redundant or fraud-correlated features."""
    payments_df = select_by_type(
        PaymentTables.read(spark, folder, [TRAIN]).stack(), numeric=True
    )
    return correlations(payments_df, [LABEL, *numeric_columns(payments_df)])


def train_test_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure drift in the missing fraction and mean of each numeric column between train and test."""
    return profile.compute_drift(
        read_source(spark, folder, "train_transaction"),
        read_source(spark, folder, "test_transaction"),
    )


def approx_column_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the quartiles of each numeric payment column with a rank error of at most 0.1%."""
    return sketches.approx_quantiles(read_source(spark, folder, "train_transaction"))


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each column's cardinality to gauge the number of features after encoding."""
    return union_all(
        map(sketches.approx_distinct_counts, PaymentTables.read(spark, folder).blocks())
    )


def approx_top_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Find device descriptions in at least 0.5% of identity records, with count error within 0.1% of the total."""
    devices_df = union_all(
        read_source(spark, folder, name).select("deviceinfo")
        for name in ("train_identity", "test_identity")
    )
    return sketches.frequent_values(devices_df, "deviceinfo")
