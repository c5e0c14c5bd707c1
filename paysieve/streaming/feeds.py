"""Streaming jobs over the message feeds: upserting payments and joining them to device identity records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from paysieve.functions.scalars import HOUR
from paysieve.names import DELIVERY_ID
from paysieve.operators.messages import (
    IDENTITY_DELIVERY_ID,
    NUM_SALTS,
    join_identity_messages,
)
from paysieve.operators.relational import union_all
from paysieve.sources.outputs import OutputFolder, Version
from paysieve.sources.upsert_table import UpsertTable
from paysieve.streaming.batches import (
    ROCKSDB_STATE_SETTINGS,
    AVAILABLE_NOW_TRIGGER,
    start_versioned_sink,
)


def start_upsert(
    messages: DataFrame, table: UpsertTable, trigger: Mapping = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Upsert messages into ``table`` as they arrive. The stream must be the table's only writer."""
    return start_versioned_sink(messages, table.folder, table.write_merge, trigger)


def start_identity_join(
    payments: DataFrame,
    identities: DataFrame,
    output: OutputFolder,
    tolerance: int = HOUR,
    num_salts: int = NUM_SALTS,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Left-join two message streams using ``join_identity_messages``; read the result with ``read_joined_messages``.

    Stream-stream outer joins require a watermark, which drops late messages and delays the latest unmatched ones.
    Inner joins do not, so each payment message is written unmatched on arrival, then again for each matching
    identity message as it is found.
    """
    payments = payments.dropDuplicates([DELIVERY_ID])
    matched_df = join_identity_messages(
        payments,
        identities.dropDuplicates([DELIVERY_ID]),
        "inner",
        tolerance,
        num_salts,
    )
    combined_df = union_all([matched_df, payments])
    return start_versioned_sink(
        combined_df, output, _write_joined, trigger, settings=ROCKSDB_STATE_SETTINGS
    )


def read_joined_messages(output: OutputFolder) -> DataFrame:
    """Return the current left-join result: all matched pairs, plus one row per unmatched payment message."""
    df = output.read_all("joined")
    is_matched = col(IDENTITY_DELIVERY_ID).isNotNull()
    unmatched_df = df.where(~is_matched).join(
        df.where(is_matched).select(DELIVERY_ID).distinct(), DELIVERY_ID, "left_anti"
    )
    return df.where(is_matched).unionByName(unmatched_df)


def _write_joined(batch: DataFrame, version: Version) -> None:
    version.write("joined", batch)
