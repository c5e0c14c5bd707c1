"""Ingestion and export jobs: CSV parsing, source validation, payment feed upserts and reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from paysieve.functions.columns import require_columns
from paysieve.names import AMOUNT, DELIVERY_ID, KEY, TRAIN
from paysieve.operators import relational, validation
from paysieve.operators.counts import rate_by_group
from paysieve.operators.messages import RECENCY_COLUMNS
from paysieve.operators.profile import column_control_totals
from paysieve.operators.scores import get_payment_scores
from paysieve.sources import csv_lines, files, reports
from paysieve.sources.outputs import OutputFolder
from paysieve.sources.payments import (
    REQUIRED_COLUMNS,
    PaymentTables,
    parse_csv_sources,
    read_source,
    read_sources,
)
from paysieve.sources.tables import read_table
from paysieve.sources.upsert_table import UpsertTable

# The fields of a payment export, in file order.
EXPORT_SCHEMA = (
    StructType()
    .add("transactionid", "long")
    .add("isfraud", "integer")
    .add("transactiondt", "long")
    .add("transactionamt", "double")
    .add("productcd", "string")
    .add("card1", "long")
    .add("card4", "string")
    .add("addr1", "long")
    .add("p_emaildomain", "string")
    .add("deviceinfo", "string")
    .add("m1", "string")
    .add("recurring", "boolean")
    .add("settled", "string")
    .add("id_01", "long")
    .add("spare", "double")
)

SUBMISSION_SCORER = "gateway"


def _read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw lines from the ``transaction_csv`` table if it exists, otherwise from the folder's CSV files."""
    if files.exists(spark, f"{folder}/transaction_csv.parquet"):
        return read_table(spark, folder, "transaction_csv")
    return csv_lines.read_lines(spark, folder)


def csv_scan(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Parse payment exports into typed ``rows``.

    Malformed lines are written to ``quarantine`` with their file name, line number and rejection reason.
    ``folder`` contains either CSV files with headers or their raw lines in the ``transaction_csv`` table.
    """
    with OutputFolder.given_or_new(spark, output, "exports").publish() as version:
        valid_df, _ = csv_lines.write_parsed(
            _read_export_lines(spark, folder), EXPORT_SCHEMA, version
        )
    return valid_df.drop("file_name")


def csv_infer_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each export column's type from all its values, so missing-value tokens cannot skew the result."""
    return csv_lines.infer_line_types(_read_export_lines(spark, folder))


def load_source_files(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    schemas: Mapping[str, StructType] | None = None,
) -> DataFrame:
    """Load the four ``<name>.csv`` sources into typed ``<name>.parquet`` tables and return per-column control totals.

    The schema is inferred for any source not in ``schemas``. The published version is valid input for any job.
    """
    sources = parse_csv_sources(spark, folder, list(REQUIRED_COLUMNS), schemas)
    with OutputFolder.given_or_new(spark, output, "sources").publish() as version:
        tables = version.write_all(
            {f"{name}.parquet": source_df for name, source_df in sources.items()}
        )
    return relational.union_all(
        column_control_totals(tables[f"{name}.parquet"]).select(
            lit(name).alias("table_name"), "*"
        )
        for name in sources
    )


def validate_sources(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count violations of the training jobs' assumptions and write the failing keys and columns to ``findings``."""
    tables = read_sources(spark, folder)
    for name in ("train_transaction", "test_transaction"):
        require_columns(tables[name], [AMOUNT], name)
    with OutputFolder.given_or_new(spark, output, "validation").publish() as version:
        findings_df = version.write("findings", validation.source_findings(tables))
    return validation.summarise_findings(tables, findings_df)


def merge_transaction_feed(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed's new and corrected payments into a stored copy of the training table.

    ``outcome`` is each row's status relative to the original table: 'kept', 'updated' or 'inserted'.
    """
    feed_df = read_table(spark, folder, "transaction_feed")
    columns = [name for name in feed_df.columns if name not in RECENCY_COLUMNS]
    original_df = read_source(spark, folder, "train_transaction").select(*columns)
    table = UpsertTable(
        OutputFolder.given_or_new(spark, output, "payments"), max_change_sets=0
    )
    table.create(original_df)
    table.merge(feed_df)
    merged_df = table.read()
    from_feed = col(DELIVERY_ID).isNotNull()
    unchanged_df = merged_df.where(~from_feed).withColumn("outcome", lit("kept"))
    upserted_df = merged_df.where(from_feed).join(
        original_df.select(KEY, lit("updated").alias("outcome")), KEY, "left"
    )
    return unchanged_df.unionByName(upserted_df.fillna("inserted", "outcome")).select(
        *columns, "outcome"
    )


def _read_submission_scores(spark: SparkSession, folder: str) -> DataFrame:
    return get_payment_scores(
        read_source(spark, folder, "test_transaction"),
        read_table(spark, folder, "risk_scores"),
        SUBMISSION_SCORER,
    )


def submission_table(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the gateway's fraud probability for every test payment to ``submission.csv`` and return the rows."""
    with OutputFolder.given_or_new(spark, output, "submission").publish() as version:
        return reports.write_submission(_read_submission_scores(spark, folder), version)


def submission_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five rows that ``submission_table`` would write."""
    return relational.preview(_read_submission_scores(spark, folder))


def device_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the fraud rate per device description as Parquet and CSV, and return the rows read back from both."""
    payments_df = PaymentTables.read(spark, folder, [TRAIN]).stack(["deviceinfo"])
    report_df = rate_by_group(
        payments_df.where(col("deviceinfo").isNotNull()), ["deviceinfo"]
    )
    with OutputFolder.given_or_new(spark, output, "device-report").publish() as version:
        return reports.write_report(report_df, version, "devices")
