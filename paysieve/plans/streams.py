"""Streaming jobs that process all available input and return the resulting table.

The jobs are incremental: a rerun with the same ``output`` reads only the files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from paysieve.models.scorer import Scorer
from paysieve.names import DELIVERY_ID, KEY
from paysieve.operators.messages import IDENTITY_DELIVERY_ID
from paysieve.plans.jobs import train_scorer
from paysieve.plans.loading import EXPORT_SCHEMA
from paysieve.sources.outputs import OutputFolder
from paysieve.sources.payments import read_source
from paysieve.sources.tables import stream_table
from paysieve.sources.upsert_table import UpsertTable
from paysieve.streaming import aggregates, feeds, ingest, scoring
from paysieve.streaming.batches import read_current_table


def csv_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest each CSV export in ``folder`` exactly once, and report the loaded and rejected rows per file."""
    output_folder = OutputFolder.given_or_new(spark, output, "ingest")
    ingest.start_csv_ingest(folder, EXPORT_SCHEMA, output_folder).awaitTermination()
    return ingest.read_ingest_report(output_folder)


def hourly_fraud_rate(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute hourly payment volume and fraud rate, including late-arriving payments."""
    output_folder = OutputFolder.given_or_new(spark, output, "hourly-rate")
    aggregates.start_hourly_fraud_rate(
        stream_table(spark, folder, "train_transaction"), output_folder
    ).awaitTermination()
    return read_current_table(output_folder)


def fill_statistics(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Incrementally compute missing-value counts and imputation values for all payment columns."""
    output_folder = OutputFolder.given_or_new(spark, output, "fill-statistics")
    aggregates.start_fill_statistics(
        stream_table(spark, folder, "train_transaction"), output_folder
    ).awaitTermination()
    return read_current_table(output_folder)


def daily_confusion(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute the daily confusion matrix for each scorer."""
    output_folder = OutputFolder.given_or_new(spark, output, "daily-confusion")
    scores = stream_table(spark, folder, "risk_scores")
    payments = read_source(spark, folder, "train_transaction")
    aggregates.start_daily_confusion(scores, payments, output_folder).awaitTermination()
    return read_current_table(output_folder)


def upsert_transactions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest message for each payment from a feed with duplicates, corrections and late messages."""
    table = UpsertTable(OutputFolder.given_or_new(spark, output, "current-payments"))
    feeds.start_upsert(
        stream_table(spark, folder, "transaction_feed"), table
    ).awaitTermination()
    return table.read()


def identity_join(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Left join each payment message to the matching identity messages received within an hour of it."""
    output_folder = OutputFolder.given_or_new(spark, output, "identity-join")
    payments = stream_table(spark, folder, "transaction_feed")
    identities = stream_table(spark, folder, "identity_feed")
    feeds.start_identity_join(payments, identities, output_folder).awaitTermination()
    return feeds.read_joined_messages(output_folder).select(
        DELIVERY_ID, KEY, IDENTITY_DELIVERY_ID, "devicetype"
    )


def score_transactions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Score unlabelled payments as they arrive. The first run fits and saves the model; later runs load it."""
    output_folder = OutputFolder.given_or_new(spark, output, "streamed-scores")
    model_folder = output_folder.subfolder("model")
    if not model_folder.versions():
        train_scorer(spark, folder, model_folder.path)
    payments = stream_table(spark, folder, "test_transaction")
    identities = read_source(spark, folder, "test_identity")
    scoring.start_scoring(
        Scorer.load(model_folder.current()), payments, identities, output_folder
    ).awaitTermination()
    return scoring.read_streamed_scores(output_folder)
