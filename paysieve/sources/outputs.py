"""Atomic publishing of job outputs on any Hadoop-compatible file system.

Each run writes to a new subfolder, ``v<number>-<id>``, then commits it by creating a ``_COMPLETE`` marker.
Readers see only committed versions, and the highest-numbered one is current. A rerun therefore replaces all
outputs at once, an interrupted run has no visible effect, and no atomic rename is required. Output from other
runs is never deleted; ``superseded`` lists what a retention policy may remove.
"""

from __future__ import annotations

import json
import re
import uuid
import warnings
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from paysieve.sources import files
from paysieve.sources.csv_files import read_written_csv, write_csv
from paysieve.workspace import (
    CHECKPOINT_SETTING,
    new_shared_path,
    run_concurrently,
    get_checkpoint_dir,
)

COMPLETION_MARKER = "_COMPLETE"
VERSION_NAME_PATTERN = re.compile(r"/v(\d{8,})-[0-9a-f]{8}$")


@dataclass(frozen=True)
class Version:
    """The outputs of one run or micro-batch."""

    spark: SparkSession
    path: str
    number: int

    def path_of(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.path}/{name}"

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back, which also truncates its lineage."""
        df.write.parquet(self.path_of(name), partitionBy=list(partition_by) or None)
        stored = self.spark.read.schema(df.schema).parquet(self.path_of(name))
        return stored.to(df.schema.toNullable()) if partition_by else stored

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Call ``write`` on several tables concurrently."""
        stored = run_concurrently(
            self.spark, [partial(self.write, name, df) for name, df in tables.items()]
        )
        return dict(zip(tables, stored))

    def read(self, name: str) -> DataFrame:
        """Read a Parquet table."""
        return self.spark.read.parquet(self.path_of(name))

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table as CSV with a header and read it back."""
        write_csv(df, self.path_of(name))
        return read_written_csv(self.spark, self.path_of(name), df.schema)

    def write_json(self, name: str, content: object) -> None:
        """Write a small JSON document."""
        files.write_bytes(
            self.spark, self.path_of(name), json.dumps(content, indent=1).encode()
        )

    def read_json(self, name: str) -> object:
        """Read a small JSON document."""
        return json.loads(files.read_bytes(self.spark, self.path_of(name)))


class OutputFolder:
    """A versioned output folder. Only one job may write to it at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._published_here: list[Version] = []

    @classmethod
    def given_or_new(
        cls, spark: SparkSession, path: str | None, job_name: str
    ) -> OutputFolder:
        """Return the folder at ``path``, or a new one on shared storage if no path is given."""
        return cls(spark, path or new_shared_path(spark, job_name))

    @classmethod
    def given_or_unfinished(
        cls, spark: SparkSession, path: str | None, job_name: str
    ) -> OutputFolder:
        """Return the folder at ``path`` if given, else the job's unfinished or next run folder on shared storage."""
        if path:
            return cls(spark, path)
        if not spark.conf.get(CHECKPOINT_SETTING, None):
            warnings.warn(
                f"Without an output folder or {CHECKPOINT_SETTING}, a restart cannot resume.",
                stacklevel=2,
            )
        runs = (
            cls(
                spark,
                f"{get_checkpoint_dir(spark).rstrip('/')}/{job_name}/run-{number}",
            )
            for number in count()
        )
        return next(run for run in runs if not run.versions())

    def subfolder(self, name: str) -> OutputFolder:
        """Return an independently versioned subfolder."""
        return OutputFolder(self.spark, f"{self.path}/{name}")

    def versions(self, number: int | None = None) -> list[Version]:
        """List the committed versions, oldest first, optionally filtered by ``number``."""
        pattern = "v*" if number is None else f"v{number:08d}-*"
        markers = files.glob_paths(
            self.spark, f"{self.path}/{pattern}/{COMPLETION_MARKER}"
        )
        return self._parse(
            [marker.removesuffix(f"/{COMPLETION_MARKER}") for marker in markers]
        )

    def current(self) -> Version:
        """Return the latest committed version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"No run has completed in {self.path}.")
        return versions[-1]

    def read_all(self, name: str) -> DataFrame | None:
        """Read an append-only table across all committed versions, or return ``None`` if there are none."""
        paths = [version.path_of(name) for version in self.versions()]
        return self.spark.read.parquet(*paths) if paths else None

    def superseded(self) -> list[str]:
        """List the folders of earlier runs, committed or not. Not for append-only outputs, which need every version."""
        current = self.current()
        return [
            version.path
            for version in self._attempts()
            if version.number <= current.number and version != current
        ]

    @contextmanager
    def publish(self, number: int | None = None) -> Iterator[Version]:
        """Yield a new version, with the next number by default, and commit it if the block exits without an error."""
        if number is None:
            number = (
                max((version.number for version in self._attempts()), default=-1) + 1
            )
        version = Version(
            self.spark, f"{self.path}/v{number:08d}-{uuid.uuid4().hex[:8]}", number
        )
        try:
            yield version
        except Exception:
            files.delete_owned_folder(self.spark, version.path)
            raise
        files.write_bytes(self.spark, version.path_of(COMPLETION_MARKER), b"")
        self._published_here.append(version)

    def discard_own_history(self, keep: int) -> None:
        """Delete the versions published by this instance, except for the latest ``keep``."""
        while len(self._published_here) > keep:
            files.delete_owned_folder(self.spark, self._published_here.pop(0).path)

    def _attempts(self) -> list[Version]:
        return self._parse(files.glob_paths(self.spark, f"{self.path}/v*"))

    def _parse(self, paths: Sequence[str]) -> list[Version]:
        versions = [
            Version(self.spark, path, int(match[1]))
            for path in paths
            if (match := VERSION_NAME_PATTERN.search(path))
        ]
        return sorted(versions, key=lambda version: version.number)
