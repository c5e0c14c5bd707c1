"""Operators for feeds with duplicate, corrected and out-of-order messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, max_by, pmod, sequence, struct

from paysieve.functions.columns import named
from paysieve.functions.scalars import HOUR, period_number
from paysieve.names import DELIVERY_ID, KEY, RECEIVED_TIME

RECENCY_COLUMNS = (RECEIVED_TIME, DELIVERY_ID)
IDENTITY_DELIVERY_ID = f"identity_{DELIVERY_ID}"
IDENTITY_RECEIVED_TIME = f"identity_{RECEIVED_TIME}"
NUM_SALTS = 8


def latest_per_key(
    messages: DataFrame, key: str = KEY, recency: Sequence[str] = RECENCY_COLUMNS
) -> DataFrame:
    """Return the latest message for each key, with all its columns. Null recency values sort as oldest.

    Partial aggregation keeps one row per key in each task, so hot keys do not skew the shuffle.
    """
    values = struct(*[named(name) for name in messages.columns if name != key])
    return (
        messages.groupBy(key)
        .agg(max_by(values, struct(*recency)).alias("latest"))
        .select(key, "latest.*")
    )


def upsert(
    target: DataFrame,
    changes: DataFrame,
    key: str = KEY,
    recency: Sequence[str] = RECENCY_COLUMNS,
) -> DataFrame:
    """Upsert ``changes`` into a table with unique keys. An older message never replaces a newer row."""
    changed_keys = changes.select(key)
    candidates = target.join(changed_keys, key, "left_semi").unionByName(changes)
    return target.join(changed_keys, key, "left_anti").unionByName(
        latest_per_key(candidates, key, recency)
    )


def join_identity_messages(
    payments: DataFrame,
    identities: DataFrame,
    how: str = "left",
    tolerance: int = HOUR,
    num_salts: int = NUM_SALTS,
) -> DataFrame:
    """Join each payment message to the identity messages with the same key received within ``tolerance`` seconds.

    The join key includes a received-time bucket, so only messages close in time are compared. Salting spreads a burst
    on one key across ``num_salts`` tasks: payments are salted by delivery ID hash and identities replicated to each salt.
    """
    identities = identities.withColumnsRenamed(
        {
            DELIVERY_ID: IDENTITY_DELIVERY_ID,
            RECEIVED_TIME: IDENTITY_RECEIVED_TIME,
            KEY: "_key",
        }
    )
    period_seconds = 2 * tolerance + 1
    periods = sequence(
        *[
            period_number(col(IDENTITY_RECEIVED_TIME) + offset, period_seconds)
            for offset in (-tolerance, tolerance)
        ]
    )
    replicated_identities = identities.withColumn("_periods", explode(periods))
    replicated_identities = replicated_identities.withColumn(
        "_salts", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    salt = pmod(F.hash(DELIVERY_ID), lit(num_salts))
    salted_payments = payments.withColumns(
        {"_period": period_number(RECEIVED_TIME, period_seconds), "_salt": salt}
    )
    join_conditions = [
        col(KEY) == col("_key"),
        col("_period") == col("_periods"),
        col("_salt") == col("_salts"),
        F.abs(col(RECEIVED_TIME) - col(IDENTITY_RECEIVED_TIME)) <= tolerance,
    ]
    return salted_payments.join(replicated_identities, join_conditions, how).drop(
        "_key", "_period", "_periods", "_salt", "_salts"
    )
