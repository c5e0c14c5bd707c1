"""Incremental ingestion of CSV exports from a landing directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from paysieve.functions.columns import constant_table
from paysieve.names import AMOUNT, LABEL
from paysieve.operators.relational import union_all
from paysieve.sources.csv_lines import add_file_metadata, add_line_numbers, write_parsed
from paysieve.sources.outputs import OutputFolder, Version
from paysieve.sources.tables import FILES_PER_BATCH
from paysieve.streaming.batches import AVAILABLE_NOW_TRIGGER, start_versioned_sink

REPORT_SCHEMA = "file_name string, loaded_count bigint, rejected_count bigint, fraud_count bigint, amount_total double"


def build_load_report(loaded_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return each file's loaded and rejected line counts, and the fraud count and total amount of its loaded lines."""
    lines = union_all(
        [
            loaded_df.select("file_name", lit(True).alias("loaded"), LABEL, AMOUNT),
            rejected_df.select("file_name"),
        ]
    )
    return lines.groupBy("file_name").agg(
        count("loaded").alias("loaded_count"),
        count_if(col("loaded").isNull()).alias("rejected_count"),
        count_if(col(LABEL) == 1).alias("fraud_count"),
        coalesce(F.sum(AMOUNT), lit(0.0)).alias("amount_total"),
    )


def start_csv_ingest(
    input_dir: str,
    schema: StructType,
    output: OutputFolder,
    files_per_batch: int = FILES_PER_BATCH,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Recursively load each file in ``input_dir`` once, appending to ``rows``, ``quarantine`` and ``report``."""
    lines = output.spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).text(input_dir)

    def write_batch(batch: DataFrame, version: Version) -> None:
        version.write(
            "report",
            build_load_report(*write_parsed(add_line_numbers(batch), schema, version)),
        )

    return start_versioned_sink(
        add_file_metadata(lines, input_dir), output, write_batch, trigger
    )


def read_ingest_report(output: OutputFolder) -> DataFrame:
    """Read the ``build_load_report`` output for all files loaded so far."""
    report = output.read_all("report")
    return constant_table(output.spark, [], REPORT_SCHEMA) if report is None else report
