"""Joins on the payment key, and joins of per-group statistics back onto their groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
    xxhash64,
)

from paysieve.functions.columns import named
from paysieve.names import KEY, LABEL
from paysieve.workspace import checkpoint_dataframe, get_shuffle_partition_count

ROWS_PER_SALT = 200_000
MAX_BROADCAST_GROUPS = 100_000
BROADCAST_KEYS = 10_000


def suffix_shared_columns(
    left: DataFrame, right: DataFrame, key: str = KEY
) -> tuple[DataFrame, DataFrame]:
    """Rename the non-key columns present on both sides to ``<name>_x`` and ``<name>_y``."""
    shared = {name.lower() for name in left.columns} & {
        name.lower() for name in right.columns
    } - {key.lower()}
    if not shared:
        return left, right
    return (
        left.withColumnsRenamed(
            {name: f"{name}_x" for name in left.columns if name.lower() in shared}
        ),
        right.withColumnsRenamed(
            {name: f"{name}_y" for name in right.columns if name.lower() in shared}
        ),
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left equi-join, keeping one copy of each join key column."""
    aliases = {key: f"_right_key_{position}" for position, key in enumerate(keys)}
    join_conditions = [
        named(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def left_join(left: DataFrame, right: DataFrame, key: str = KEY) -> DataFrame:
    """Perform a null-safe left outer join. Duplicate keys multiply rows.

    Use ``salted_left_join`` when the join key may be heavily skewed.
    """
    return null_safe_join(*suffix_shared_columns(left, right, key), [key], "left")


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    key: str = KEY,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Return the same rows as ``left_join``, salting hot keys to spread them across tasks.

    Adaptive query execution measures skew by input size and can only split the left side of a left join.
    Here, hot keys are detected by *output* size. The larger side of each hot key is distributed across
    several salts, and the smaller side is replicated to each of them.
    """
    left, right = suffix_shared_columns(left, right, key)
    hot_keys = checkpoint_dataframe(_find_hot_keys(left, right, key, rows_per_salt))
    if hot_keys.isEmpty():
        return null_safe_join(left, right, [key], "left")

    def add_salt(df: DataFrame, side: str) -> DataFrame:
        # Round-robin salting also spreads exact duplicates. Sort first to keep it deterministic on task retries.
        tagged_df = null_safe_join(df, broadcast(hot_keys), [key], "left")
        tagged_df = tagged_df.sortWithinPartitions(xxhash64(*map(named, df.columns)))
        salts = (
            when(col("_dealt").isNull(), array(lit(0)))
            .when(
                col("_dealt") == side, array((col("_turn") % col("_salts")).cast("int"))
            )
            .otherwise(sequence(lit(0), col("_salts") - 1))
        )
        numbered_df = tagged_df.withColumn("_turn", monotonically_increasing_id())
        return numbered_df.withColumn("_salts", explode(salts)).drop("_turn")

    salted_right = (
        add_salt(right, "right").drop("_dealt").withColumn("_matched", lit(True))
    )
    joined_df = null_safe_join(
        add_salt(left, "left").hint("merge"), salted_right, [key, "_salts"], "left"
    )
    is_unmatched_replica = col("_dealt").eqNullSafe("right") & col("_matched").isNull()
    return joined_df.where(~is_unmatched_replica).drop("_salts", "_dealt", "_matched")


def _find_hot_keys(
    left: DataFrame, right: DataFrame, key: str, rows_per_salt: int
) -> DataFrame:
    """Return the hot keys with the largest estimated output, limited to the shuffle partition count.

    Any key beyond that limit produces fewer rows than an average partition holds.
    """
    num_partitions = get_shuffle_partition_count(left.sparkSession)
    all_keys = left.select(key, lit(True).alias("is_left")).unionByName(
        right.select(key, lit(False).alias("is_left"))
    )
    left_count = count_if("is_left")
    right_count = count_if(~col("is_left"))
    key_sizes = all_keys.groupBy(key).agg(
        greatest(
            left_count.cast("double") * right_count, left_count, right_count
        ).alias("work"),
        when(left_count >= right_count, "left").otherwise("right").alias("_dealt"),
    )
    hot_keys = (
        key_sizes.where(col("work") > rows_per_salt)
        .orderBy(desc("work"))
        .limit(num_partitions)
    )
    num_salts = least(ceil(col("work") / rows_per_salt), lit(4 * num_partitions)).cast(
        "int"
    )
    return hot_keys.select(key, "_dealt", num_salts.alias("_salts"))


def join_column_blocks(left: DataFrame, right: DataFrame, key: str = KEY) -> DataFrame:
    """Join two sets of columns for the same rows. The join key must be unique on both sides."""
    left, right = suffix_shared_columns(left, right, key)
    return left.join(right, key)


def attach_label(
    rows: DataFrame, labels: DataFrame, key: str = KEY, label: str = LABEL
) -> DataFrame:
    """Add each row's label, or null if it is unknown. The join key must be unique in ``labels``.

    The labels are never broadcast: Spark greatly underestimates the size of two columns selected from a wide table.
    """
    return rows.join(labels.select(key, label).hint("merge"), key, "left")


def join_group_statistics(
    rows: DataFrame, statistics: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join ``rows`` to ``statistics``, a materialized table with one row per group.

    With few groups, the statistics are broadcast to avoid a skewed shuffle. With many, they are shuffled and
    adaptive query execution splits skewed partitions. Without grouping columns, a scalar subquery is used.
    """
    if not by:
        packed_df = rows.withColumn(
            "_statistics", statistics.select(struct("*")).scalar()
        )
        return (
            packed_df.where(col("_statistics").isNotNull())
            .select("*", "_statistics.*")
            .drop("_statistics")
        )
    if statistics.count() <= MAX_BROADCAST_GROUPS:
        statistics = broadcast(statistics)
    return null_safe_join(rows, statistics, by)


def skew_aware_lookup_join(
    rows: DataFrame, lookup_df: DataFrame, key: str | list[str], frequency_col: str
) -> DataFrame:
    """Inner join to a narrow lookup table with one row per ``key`` and the key's frequency in ``frequency_col``.

    Keys above ``1 / BROADCAST_KEYS`` of the total frequency are broadcast, so they number fewer than ``BROADCAST_KEYS``.
    Only rows with other keys are shuffled. Both inputs are read more than once, so they should be materialized or
    cheap to recompute.
    """
    (total_frequency,) = lookup_df.agg(F.sum(frequency_col)).first()
    is_hot = col(frequency_col) > (total_frequency or 0) // BROADCAST_KEYS
    hot_df = broadcast(lookup_df.where(is_hot))
    return rows.join(hot_df, key).unionByName(
        rows.join(hot_df, key, "left_anti").join(lookup_df.where(~is_hot), key)
    )
