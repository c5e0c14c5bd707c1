"""A persistent table with one row per payment, maintained by upserts from a message feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from paysieve.functions.columns import replace_nan_with_null
from paysieve.names import KEY
from paysieve.operators.messages import RECENCY_COLUMNS, latest_per_key, upsert
from paysieve.sources import files
from paysieve.sources.outputs import OutputFolder, Version

SNAPSHOT = "snapshot"
CHANGES = "changes"
QUARANTINE = "quarantine"


class UpsertTable:
    """A merge-on-read table made up of a Parquet snapshot and the change sets published after it.

    Rows keep the time and sequence number of their source message, so merging a duplicate or stale
    message has no effect. The cost of a merge scales with its input until ``max_change_sets`` have
    accumulated, at which point it compacts them into a new snapshot.
    """

    def __init__(self, folder: OutputFolder, max_change_sets: int = 16) -> None:
        self.folder = folder
        self.max_change_sets = max_change_sets

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot unless the table already exists. Its rows count as older than any message."""
        if not self.folder.versions():
            with self.folder.publish() as version:
                version.write(
                    SNAPSHOT,
                    replace_nan_with_null(df).withColumns(
                        {name: lit(None).cast("long") for name in RECENCY_COLUMNS}
                    ),
                )

    def merge(self, messages: DataFrame) -> None:
        """Upsert ``messages`` atomically."""
        with self.folder.publish() as version:
            self.write_merge(messages, version)

    def write_merge(self, messages: DataFrame, version: Version) -> None:
        """Write the changes from ``messages`` to an uncommitted version, quarantining messages with a null key."""
        version.write(QUARANTINE, messages.where(col(KEY).isNull()))
        changes = version.write(
            CHANGES,
            latest_per_key(replace_nan_with_null(messages.where(col(KEY).isNotNull()))),
        )
        snapshot, change_sets = self._layers()
        if len(change_sets) >= self.max_change_sets:
            version.write(
                SNAPSHOT,
                self._combine(snapshot, [*change_sets, version]).select(
                    *changes.columns
                ),
            )

    def read(self) -> DataFrame:
        """Return the latest snapshot with any subsequent change sets applied."""
        snapshot, change_sets = self._layers()
        return (
            self._combine(snapshot, change_sets)
            if change_sets
            else self.folder.current().read(SNAPSHOT)
        )

    def quarantine(self) -> DataFrame:
        """Return the distinct messages quarantined for having a null key."""
        spark = self.folder.spark
        paths = [version.path_of(QUARANTINE) for version in self.folder.versions()]
        return spark.read.parquet(
            *[path for path in paths if files.exists(spark, path)]
        ).distinct()

    def _layers(self) -> tuple[Version | None, list[Version]]:
        change_sets = []
        for version in reversed(self.folder.versions()):
            if files.exists(self.folder.spark, version.path_of(SNAPSHOT)):
                return version, change_sets
            change_sets.append(version)
        return None, change_sets

    def _combine(
        self, snapshot: Version | None, change_sets: Sequence[Version]
    ) -> DataFrame:
        changes = self.folder.spark.read.parquet(
            *[version.path_of(CHANGES) for version in change_sets]
        )
        if snapshot:
            return upsert(snapshot.read(SNAPSHOT), changes)
        return latest_per_key(changes) if len(change_sets) > 1 else changes
