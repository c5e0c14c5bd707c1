"""Preprocessing jobs that turn the four raw sources into model-ready features, as single steps or end to end."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when

from paysieve.functions.columns import (
    constant_array,
    constant_table,
    feature_columns,
    replace_nan_with_null,
    text_columns,
)
from paysieve.models.scorer import PREPARATION_FILE
from paysieve.models.training import TrainingSet
from paysieve.names import (
    AMOUNT,
    FEATURES,
    FIT,
    KEY,
    LABEL,
    ORIGIN,
    SPLIT,
    TEST,
    TIME,
    VALIDATION,
)
from paysieve.operators import features, splits
from paysieve.operators.features import FeaturePreprocessor
from paysieve.operators.profile import MAX_MISSING_FRACTION, melt_numbers
from paysieve.operators.relational import union_all
from paysieve.settings import PreparationSettings
from paysieve.sources.outputs import OutputFolder, Version
from paysieve.sources.payments import PaymentTables, read_source, read_transactions
from paysieve.workspace import run_concurrently, scratch


@dataclass(frozen=True)
class PreparedData:
    """Preprocessed payments (key, time, ``split``, label, ``features``) and the preprocessor that produced them."""

    preparation: FeaturePreprocessor
    rows: DataFrame

    @classmethod
    def of(
        cls,
        tables: PaymentTables,
        settings: PreparationSettings = PreparationSettings(),
    ) -> PreparedData:
        """Split the tables by time and preprocess them.

        By default, column selection, imputation values and category levels are fitted on all rows, including
        unlabelled ones. With ``leak_free`` they are fitted on the fit split only.
        """

        def fit_preprocessor(input_tables: PaymentTables) -> FeaturePreprocessor:
            blocks = input_tables.blocks_within(settings.max_missing)
            return FeaturePreprocessor.learn(
                blocks, input_tables.columns, settings.max_missing, settings.max_levels
            )

        assign_splits = partial(tables.with_split, settings.fit_share)
        if settings.leak_free:
            tables = assign_splits()
            preprocessor = fit_preprocessor(tables.where(col(SPLIT) == FIT))
        else:
            tables, preprocessor = run_concurrently(
                tables.spark, [assign_splits, partial(fit_preprocessor, tables)]
            )
        payments_df = tables.stack([TIME, *preprocessor.columns])
        return cls(
            preprocessor,
            preprocessor.transform(
                payments_df, [KEY, TIME, SPLIT, col(LABEL).cast("int")]
            ),
        )

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        folder: str,
        settings: PreparationSettings = PreparationSettings(),
    ) -> PreparedData:
        """Read and preprocess the four source tables in ``folder``."""
        return cls.of(
            PaymentTables.read(spark, folder, leak_free=settings.leak_free), settings
        )

    def split(self, *names: str) -> DataFrame:
        """Return the rows in the given splits."""
        return self.rows.where(col(SPLIT).isin(*names))

    def training_set(self, fold_count: int = 1) -> TrainingSet:
        """Build a training set from the fit split."""
        return TrainingSet.of(
            self.split(FIT), len(self.preparation.feature_names), fold_count
        )

    def stored(self, version: Version) -> PreparedData:
        """Write the rows to ``features``, partitioned by split, and return a copy backed by the written table."""
        return replace(
            self, rows=version.write("features", self.rows, partition_by=[SPLIT])
        )


def drop_sparse_columns(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the combined sources to ``dense`` without columns over 25% missing, and list the retained columns."""
    tables = PaymentTables.read(spark, folder)
    stats_df = features.get_dense_column_stats(tables.blocks()).select(
        "column_name", "kind", "missing_fraction"
    )
    stats_by_column = {row.column_name: row.asDict() for row in stats_df.collect()}
    dense_columns = [name for name in tables.columns if name in stats_by_column]
    with OutputFolder.given_or_new(spark, output, "dense").publish() as version:
        version.write("dense", replace_nan_with_null(tables.stack(dense_columns)))
    rows = [
        {**stats_by_column[name], "ordinal": ordinal}
        for ordinal, name in enumerate(dense_columns)
    ]
    return constant_table(
        spark,
        rows,
        "column_name string, ordinal int, kind string, missing_fraction double",
    )


def impute_mean(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Mean-impute the numeric columns, write all payments to ``filled`` and return six of the imputed columns."""
    with OutputFolder.given_or_new(spark, output, "mean-filled").publish() as version:
        imputed_df = version.write(
            "filled", features.impute_mean(read_transactions(spark, folder))
        )
    return imputed_df.select(
        ORIGIN, KEY, AMOUNT, "card2", "addr1", "dist1", "d4", "v22"
    )


def impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Return the text columns of all payments, with missing values imputed with the column mode."""
    payments_df = read_transactions(spark, folder)
    return features.impute_mode(
        payments_df.select(ORIGIN, KEY, *text_columns(payments_df))
    )


def one_hot(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """One-hot encode the text columns, write the result to ``indicators`` and return the active indicators."""
    payments_df = read_transactions(spark, folder)
    encoded_df, indicators = features.one_hot(
        payments_df.select(ORIGIN, KEY, *text_columns(payments_df))
    )
    with OutputFolder.given_or_new(spark, output, "one-hot").publish() as version:
        version.write_json(
            "indicators.json", [asdict(indicator) for indicator in indicators]
        )
        saved_df = version.write("indicators", encoded_df)
    return features.unpivot_active_indicators(saved_df, indicators, [ORIGIN, KEY])


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Assemble one fully imputed feature vector per payment, in a fixed feature order."""
    tables = PaymentTables.read(spark, folder)
    preprocessor = FeaturePreprocessor.learn(
        tables.blocks_within(MAX_MISSING_FRACTION), tables.columns
    )
    return preprocessor.transform(
        tables.stack(preprocessor.columns), [ORIGIN, KEY, LABEL]
    )


def prepare_features(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: PreparationSettings = PreparationSettings(),
) -> DataFrame:
    """Write imputed, all-numeric fit, validation and test sets and their preprocessor; return a summary per row."""
    with scratch(spark), OutputFolder.given_or_new(
        spark, output, "prepared"
    ).publish() as version:
        data = PreparedData.read(spark, folder, settings).stored(version)
        version.write_json(PREPARATION_FILE, data.preparation.to_dict())
    return data.rows.select(KEY, SPLIT, LABEL, *data.preparation.describe())


def prepare_features_leak_free(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: PreparationSettings = PreparationSettings(),
) -> DataFrame:
    """Run ``prepare_features``, fitting the preprocessor on the fit split only to prevent leakage from later rows."""
    return prepare_features(spark, folder, output, replace(settings, leak_free=True))


def named_feature_tables(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: PreparationSettings = PreparationSettings(),
) -> DataFrame:
    """Write ``fit``, ``validation`` and ``test`` with a named column per feature; return feature statistics by split.

    Category levels may differ only in case, so read these tables with ``spark.sql.caseSensitive`` enabled.
    """
    case_sensitive_spark = spark.newSession()
    case_sensitive_spark.conf.set(
        "spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions")
    )
    case_sensitive_spark.conf.set("spark.sql.caseSensitive", True)
    with scratch(case_sensitive_spark), OutputFolder.given_or_new(
        case_sensitive_spark, output, "named-features"
    ).publish() as version:
        data = PreparedData.read(case_sensitive_spark, folder, settings)
        preprocessor = data.preparation
        version.write_json(PREPARATION_FILE, preprocessor.to_dict())
        split_dfs = {
            name: data.split(name).select(KEY, LABEL, FEATURES)
            for name in (FIT, VALIDATION, TEST)
        }
        saved_dfs = version.write_all(
            {name: preprocessor.named_features(df) for name, df in split_dfs.items()}
        )
        features_df = union_all(
            df.withColumn(SPLIT, lit(name)) for name, df in saved_dfs.items()
        )
        value = col("value")
        position = col("position")
        summary_df = (
            melt_numbers(features_df, feature_columns(features_df), [SPLIT, LABEL])
            .groupBy(SPLIT, position)
            .agg(
                constant_array(preprocessor.feature_names, "string")[position].alias(
                    "feature_name"
                ),
                constant_array(preprocessor.feature_sources, "string")[position].alias(
                    "source_column"
                ),
                count("*").alias("row_count"),
                F.min(value).alias("min_value"),
                F.max(value).alias("max_value"),
                avg(value).alias("mean_value"),
                avg(when(col(LABEL) == 1, value)).alias("fraud_mean"),
            )
        )
        version.write("summary", summary_df.withColumnRenamed("position", "ordinal"))
    return spark.read.parquet(version.path_of("summary"))


def sort_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a chronological row number to every payment, labelled or not."""
    return splits.sort_by_time(
        read_transactions(spark, folder, [TIME]).select(ORIGIN, KEY, TIME)
    )


def time_split(spark: SparkSession, folder: str) -> DataFrame:
    """Number the labelled payments chronologically and hold out the latest 20% for validation."""
    return splits.time_split(
        read_source(spark, folder, "train_transaction").select(KEY, TIME, LABEL)
    )


def approx_time_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the labelled payments roughly 80/20 at a cutoff time. Use when exact split sizes are not required."""
    return splits.approx_time_split(
        read_source(spark, folder, "train_transaction").select(KEY, TIME)
    )


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """The fit rows' unshuffled, class-balanced folds, for five and for three folds."""
    payments_df = read_source(spark, folder, "train_transaction").select(
        KEY, TIME, LABEL
    )
    fit_df = payments_df.where(splits.split_column(payments_df) == FIT)
    fold_of_5, fold_of_3 = splits.stratified_folds(fit_df, [5, 3])
    return fit_df.select(
        KEY, LABEL, fold_of_5.alias("fold_of_5"), fold_of_3.alias("fold_of_3")
    )


def split_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count, fraud count, identity coverage and time range of the fit, validation and test sets."""
    tables = PaymentTables.read(spark, folder).with_split()
    identity_flags = {
        origin: df.select(KEY, lit(True).alias("has_identity"))
        for origin, df in tables.identities.items()
    }
    return (
        replace(tables, identities=identity_flags)
        .stack([TIME, "has_identity"])
        .groupBy(SPLIT)
        .agg(
            count("*").alias("row_count"),
            F.sum((col(LABEL) == 1).cast("int")).alias("fraud_count"),
            count("has_identity").alias("identity_count"),
            F.min(TIME).alias("first_dt"),
            F.max(TIME).alias("last_dt"),
        )
    )
