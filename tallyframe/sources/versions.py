"""Versioned output folders with atomic multi-table commits.

Spark's overwrite mode deletes the old files before it writes the new ones, so a failure in between loses
both. Here every write is staged in a new folder under ``data/``, and becomes visible only when a manifest
under ``versions/`` references it. Readers therefore always see a consistent snapshot.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, substring_index
from pyspark.sql.types import StructType

from tallyframe.functions.literals import create_empty_df
from tallyframe.sources.filesystem import Location, OwnedFolder

# A writer deletes its own superseded data after this many versions, giving active readers time to finish.
MAX_RETAINED_VERSIONS = 20


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer published first. Nothing was committed, so the job is safe to retry."""


@dataclass(frozen=True)
class Version:
    """A published snapshot: each table's data folders, plus metadata (``notes``) such as the last applied batch."""

    number: int = 0
    tables: Mapping[str, Sequence[str]] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    def folders(self, table: str) -> list[str]:
        """Return the table's data folders, or an empty list if it was never published."""
        return list(self.tables.get(table, ()))


class VersionedFolder:
    """Versioned tables under one root path, supporting a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._unpublished: list[OwnedFolder] = []
        self._idle_versions: dict[OwnedFolder, int] = {}
        self._seen = 0

    def latest(self) -> Version:
        """Return the latest published version, or an empty version 0 if there is none."""
        # Version numbers are contiguous, so an exponential search finds the latest without a directory listing.
        while self._version_file(self._seen + 1).exists():
            step = 1
            while self._version_file(self._seen + 2 * step).exists():
                step *= 2
            self._seen += step
        if not self._seen:
            return Version()
        manifest = json.loads(self._version_file(self._seen).read_text())
        tables = {
            name: [f"{self.root}/{folder}" for folder in folders]
            for name, folders in manifest["tables"].items()
        }
        return Version(self._seen, tables, manifest["notes"])

    def new_folder(self) -> str:
        """Create an empty data folder that is invisible to readers until published."""
        folder = OwnedFolder(self.spark, f"{self.root}/data")
        self._unpublished.append(folder)
        return folder.path

    def stage(self, df: DataFrame) -> str:
        """Write rows to a new data folder as Parquet, without publishing them."""
        folder = self.new_folder()
        df.write.mode("append").parquet(folder)
        return folder

    def stage_split(self, df: DataFrame, partition_column: str) -> dict[str, str]:
        """Like :meth:`stage`, but return one folder per partition value. Values must be plain words or numbers."""
        folder = self.new_folder()
        prefix = f"{partition_column}="
        df.write.mode("append").partitionBy(partition_column).parquet(folder)
        partitions = [
            name
            for name in Location(self.spark, folder).children()
            if name.startswith(prefix)
        ]
        return {name.removeprefix(prefix): f"{folder}/{name}" for name in partitions}

    def discard(self, staged_path: str) -> None:
        """Delete an unpublished data folder created by this writer. Any other path is ignored."""
        for folder in self._unpublished:
            if folder.path == staged_path:
                self._unpublished.remove(folder)
                folder.remove()
                return

    def publish(
        self,
        base: Version,
        tables: Mapping[str, Sequence[str]],
        notes: Mapping[str, Any] | None = None,
    ) -> Version:
        """Atomically point tables at staged folders. Other tables and notes are carried over from ``base``."""
        version = Version(
            base.number + 1, {**base.tables, **tables}, {**base.notes, **(notes or {})}
        )
        relative_paths = {
            name: [folder.removeprefix(f"{self.root}/") for folder in folders]
            for name, folders in version.tables.items()
        }
        try:
            self._version_file(version.number).create_text(
                json.dumps({"tables": relative_paths, "notes": version.notes})
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"version {version.number} of {self.root} exists already"
            ) from exc
        self._remove_own_replaced_data(version)
        return version

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Atomically overwrite one table and return the persisted rows."""
        base, folder = self.latest(), self.stage(df)
        self.publish(base, {table: [folder]})
        return self.scan([folder], df.schema)

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """Read the table's latest version. If a schema is given, an unpublished table yields an empty DataFrame."""
        return self.scan(self.latest().folders(table), schema)

    def scan(
        self, folders: Sequence[str], schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the given data folders as Parquet."""
        if folders:
            return (
                self.spark.read if schema is None else self.spark.read.schema(schema)
            ).parquet(*folders)
        if schema is None:
            raise FileNotFoundError(f"no such table has been published in {self.root}")
        return create_empty_df(self.spark, schema)

    def file_of_row(self) -> Column:
        """Return a column with each row's source file path. Files can be scanned and published like folders."""
        return concat(
            lit(f"{self.root}/data/"),
            substring_index("_metadata.file_path", "/data/", -1),
        )

    def unused_folders(self) -> list[str]:
        """List data folders not referenced by the latest version, so the caller can apply a retention policy.

        They come from earlier or interrupted runs, or from a write that is still in progress.
        """
        referenced = self._data_folders(self.latest())
        existing = (
            f"{self.root}/data/{name}"
            for name in Location(self.spark, f"{self.root}/data").children()
        )
        return [folder for folder in existing if folder not in referenced]

    def _version_file(self, number: int) -> Location:
        return Location(self.spark, f"{self.root}/versions/{number:010d}.json")

    @staticmethod
    def _data_folders(version: Version) -> set[str]:
        referenced = {
            folder for folders in version.tables.values() for folder in folders
        }
        return referenced | {folder.rpartition("/")[0] for folder in referenced}

    def _remove_own_replaced_data(self, version: Version) -> None:
        referenced = self._data_folders(version)
        self._idle_versions |= {
            folder: 0 for folder in self._unpublished if folder.path in referenced
        }
        self._unpublished = [
            folder for folder in self._unpublished if folder.path not in referenced
        ]
        for folder, idle_versions in list(self._idle_versions.items()):
            self._idle_versions[folder] = (
                0 if folder.path in referenced else idle_versions + 1
            )
            if self._idle_versions[folder] == MAX_RETAINED_VERSIONS:
                del self._idle_versions[folder]
                folder.remove()
