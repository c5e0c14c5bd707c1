"""Joins, unions and projections over the raw payment tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from paysieve.functions import scalars
from paysieve.functions.columns import replace_nan_with_null
from paysieve.names import AMOUNT, KEY, LABEL, ORIGIN, TEST, TIME, TRAIN
from paysieve.operators import counts, features, joins, relational
from paysieve.sources.outputs import OutputFolder
from paysieve.sources.payments import PaymentTables, read_source, read_transactions
from paysieve.sources.tables import read_table


def left_join(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Left join labelled payments to identity records, write the result as ``joined`` and return the main columns."""
    identities = read_source(spark, folder, "train_identity").withColumn(
        "has_identity", lit(True)
    )
    joined = joins.left_join(
        read_source(spark, folder, "train_transaction"), identities
    ).fillna(False, "has_identity")
    with OutputFolder.given_or_new(spark, output, "joined").publish() as version:
        stored = version.write("joined", replace_nan_with_null(joined))
    return stored.select(
        KEY, LABEL, AMOUNT, "has_identity", "id_01", "devicetype", "deviceinfo"
    )


def left_join_repeated_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Left join raw payment messages to identity messages on the transaction ID, without deduplicating."""
    payments = read_table(spark, folder, "transaction_feed").select(
        KEY, "delivery_id", "receiveddt", AMOUNT
    )
    identities = read_table(spark, folder, "identity_feed").select(
        KEY, "delivery_id", "receiveddt", "devicetype"
    )
    return joins.salted_left_join(replace_nan_with_null(payments), identities)


def union_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Union the train and test identity records by exact column name."""
    tables = {
        origin: read_source(spark, folder, f"{origin}_identity")
        for origin in (TRAIN, TEST)
    }
    return replace_nan_with_null(relational.union_by_name(tables))


def split_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Return the test identity records from the train/test union, with the merged schema."""
    return relational.split_by_origin(union_by_name(spark, folder))[TEST]


def filter_label(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fraudulent payments with their device type for further analysis."""
    columns = [TIME, AMOUNT, "productcd", "card4", "p_emaildomain", "devicetype"]
    payments = PaymentTables.read(spark, folder, [TRAIN]).stack(columns)
    return replace_nan_with_null(
        relational.filter_label(payments).select(KEY, *columns)
    )


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the key and label from the labelled payments, leaving only the feature columns."""
    return replace_nan_with_null(
        relational.drop_columns(
            read_source(spark, folder, "train_transaction"), [KEY, LABEL]
        )
    )


def features_and_label(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the labelled payments as ``features`` and ``labels`` tables, each with the key, and return the labels."""
    features_df, labels_df = relational.split_features_and_label(
        read_source(spark, folder, "train_transaction")
    )
    with OutputFolder.given_or_new(
        spark, output, "features-and-labels"
    ).publish() as version:
        version.write("features", features_df)
        return version.write("labels", labels_df)


def select_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Select the string columns, which need encoding, from all payments."""
    return relational.select_by_type(read_transactions(spark, folder), numeric=False)


def combine_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Join the mean-imputed numeric columns of the identity records to their mode-imputed string columns."""
    identities = read_source(spark, folder, "train_identity")
    numeric_df = features.impute_mean(
        relational.select_by_type(identities, numeric=True)
    )
    string_df = features.impute_mode(
        relational.select_by_type(identities, numeric=False)
    )
    return joins.join_column_blocks(numeric_df, string_df)


def attach_label(spark: SparkSession, folder: str) -> DataFrame:
    """Add the payment's label to each training identity record. Unmatched records get a null label."""
    identities = replace_nan_with_null(read_source(spark, folder, "train_identity"))
    return joins.attach_label(
        identities, read_source(spark, folder, "train_transaction")
    )


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the labelled and unlabelled payments separately."""
    return counts.row_count(read_transactions(spark, folder), [ORIGIN])


def hour_and_log_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Return each payment's hour of day and log amount. The log amount is null unless the amount is positive."""
    return read_transactions(spark, folder, [TIME, AMOUNT]).select(
        ORIGIN,
        KEY,
        scalars.hour_of_day(TIME).alias("hours"),
        scalars.log_amount(AMOUNT).alias("log_amount"),
    )


def hour_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return each labelled payment's transaction time and hour of day."""
    return read_source(spark, folder, "train_transaction").select(
        KEY, LABEL, TIME, scalars.hour_of_day(TIME).alias("hours")
    )


def log_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Return each labelled payment's amount and log amount."""
    payments = replace_nan_with_null(
        read_source(spark, folder, "train_transaction").select(KEY, LABEL, AMOUNT)
    )
    return payments.withColumn("log_amount", scalars.log_amount(AMOUNT))
