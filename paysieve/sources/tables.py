"""Batch and streaming readers for Parquet tables. ``<name>.parquet`` may be one file or a folder of files."""

from pyspark.sql import DataFrame, SparkSession

# Cap the micro-batch size so that a restart reprocesses one batch rather than the whole backlog.
FILES_PER_BATCH = 10_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table as a batch DataFrame."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read a Parquet table as a stream of its existing and newly added files."""
    reader = spark.readStream.schema(read_table(spark, folder, name).schema).options(
        maxFilesPerTrigger=files_per_batch
    )
    # The file stream source requires a directory unless the path is a glob, so wrap the name in glob braces.
    return reader.parquet(f"{folder}/{{{name}}}.parquet")
