"""A versioned streaming sink that writes each micro-batch exactly once."""

from collections.abc import Callable, Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from paysieve.sources import files
from paysieve.sources.outputs import OutputFolder, Version
from paysieve.workspace import scratch, session_setting

# Process all available data, then stop. Pass {"processingTime": "1 minute"} to keep running.
AVAILABLE_NOW_TRIGGER = {"availableNow": True}

CURRENT_TABLE = "current"
SNAPSHOTS_TO_RETAIN = 10

# Without a watermark, state is never evicted. RocksDB keeps this unbounded state on disk, where each batch
# looks up only its own keys and checkpoints only its own changes.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def checkpoint_path(output: OutputFolder) -> str:
    """Return the checkpoint location (offsets and state) of the stream that writes to ``output``."""
    return f"{output.path}/_checkpoint"


def start_versioned_sink(
    stream: DataFrame,
    output: OutputFolder,
    write_batch: Callable[[DataFrame, Version], object],
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that writes each micro-batch with ``write_batch``, using the batch ID as the version number.

    After a restart, Spark may replay the last batch; it is skipped if its version is already committed.
    In 'complete' mode each version supersedes the previous one, so a running query retains only its latest few.
    ``settings`` apply to this query unless they are already set on the session.
    """
    if output.versions() and not files.exists(output.spark, checkpoint_path(output)):
        raise ValueError(
            f"{output.path} holds versions that this stream did not write; it would skip its own batches."
        )

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        if output.versions(batch_id):
            # Stateful operators commit only when their batch is computed, so force it with a no-op write.
            batch.write.format("noop").mode("append").save()
            return
        with scratch(output.spark), output.publish(batch_id) as version:
            write_batch(batch, version)
        if output_mode == "complete":
            output.discard_own_history(keep=SNAPSHOTS_TO_RETAIN)

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_path(output)
    )
    # Each batch opens and commits one state store per partition, so the default of 200 is too high for most clusters.
    partition_settings = {
        "spark.sql.shuffle.partitions": str(
            output.spark.sparkContext.defaultParallelism
        )
    }
    with ExitStack() as query_settings:
        for name, value in {**partition_settings, **(settings or {})}.items():
            query_settings.enter_context(
                session_setting(stream.sparkSession, name, value)
            )
        return writer.foreachBatch(publish_batch).trigger(**trigger).start()


def read_current_table(output: OutputFolder) -> DataFrame:
    """Read the latest result table that a stream has published to ``output``."""
    return output.current().read(CURRENT_TABLE)
