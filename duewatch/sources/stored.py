"""Versioned output tables that stay readable when a job fails mid-write.

Spark's `overwrite` deletes the old files before the new ones exist. Here each write goes to a
new subfolder `version=N` and is committed once its `_published` commit file exists. Readers
ignore uncommitted versions, and a restarted job uses the next version number. Nothing is ever
deleted; `obsolete_paths` lists what an operator can clean up. Concurrent writers to a table are
not supported.

External systems can read the output of a batch job without knowing this protocol. The `_manifest`
file in the table root lists the current data files, one per line, relative to that root.
"""

import json
import re
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import count, takewhile
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duewatch.sources.folders import Folder

MANIFEST = "_manifest"

_COMMIT_FILE = "_published"
_TOMBSTONE_COLUMN = "is_deleted"


@dataclass(frozen=True)
class _Version:
    name: str
    note: dict[str, Any]


def _name(number: int) -> str:
    return f"version={number}"


class _VersionedTable(ABC):
    """Base class for tables stored as numbered version folders in a Spark-supported format."""

    def __init__(
        self, spark: SparkSession, path: str, file_format: str = "parquet", **options
    ):
        self._folder = Folder(spark, path)
        self._format = file_format
        self._options = options
        matches = (
            re.fullmatch(r"version=(\d+)", name) for name in self._folder.names()
        )
        numbers = [int(match[1]) for match in matches if match]
        self._taken = range(min(numbers, default=1), max(numbers, default=0) + 1)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return next(self._published(), None) is not None

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the returned DataFrame."""
        return self._load(self._live()).drop("version")

    def obsolete_paths(self) -> list[str]:
        """Return the paths of superseded versions and failed writes, which no new reader opens."""
        latest_name = self._newest().name
        older_names = takewhile(
            lambda name: name != latest_name, map(_name, self._versions())
        )
        live_names = {subfolder.partition("/")[0] for subfolder in self._live()}
        unreferenced_names = set(self._folder.names()) - live_names
        return [
            self._folder.path_of(name)
            for name in older_names
            if name in unreferenced_names
        ]

    @abstractmethod
    def _live(self) -> list[str]:
        """Return the subfolders that make up the current snapshot."""

    def _versions(self) -> range:
        """Return the version numbers allocated so far, whether committed or not."""
        # The folder was listed once. Probing only for newer versions keeps long streams fast.
        while self._folder.has(_name(self._taken.stop)):
            self._taken = range(self._taken.start, self._taken.stop + 1)
        return self._taken

    def _published(self) -> Iterator[_Version]:
        """Yield the committed versions, newest first."""
        for name in map(_name, reversed(self._versions())):
            if self._folder.has(f"{name}/{_COMMIT_FILE}"):
                yield _Version(
                    name, json.loads(self._folder.read_text(f"{name}/{_COMMIT_FILE}"))
                )

    def _newest(self) -> _Version:
        if latest_version := next(self._published(), None):
            return latest_version
        raise FileNotFoundError(f"nothing has been stored in {self._folder.path}")

    def _write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> int:
        """Write the data files of a new, uncommitted version and return its number."""
        number = self._versions().stop
        writer = df.write.format(self._format).options(**self._options)
        writer.partitionBy(*partition_by).save(self._folder.path_of(_name(number)))
        return number

    def _list_in_manifest(self, subfolders: Sequence[str]) -> None:
        """Update the manifest. Call before `_publish` so a run that fails in between is retried."""
        paths = (
            path for name in subfolders for path in self._folder.files(f"{name}/[!_.]*")
        )
        root = self._folder.path_of("")
        self._folder.update_text(
            MANIFEST, "".join(f"{p.removeprefix(root)}\n" for p in paths)
        )

    def _publish(self, number: int, schema: StructType, **metadata: Any) -> None:
        metadata["schema"] = schema.jsonValue()
        self._folder.write_text(f"{_name(number)}/{_COMMIT_FILE}", json.dumps(metadata))

    def _noted(self, key: str, default: Any) -> Any:
        """Return a value from the latest commit metadata, or `default` if there is no commit."""
        latest_version = next(self._published(), None)
        return latest_version.note[key] if latest_version else default

    def _load(self, subfolders: Sequence[str]) -> DataFrame:
        """Read the given subfolders, with `version` as the last column."""
        schema = StructType.fromJson(self._newest().note["schema"]).add(
            "version", "long"
        )
        reader = self._folder.spark.read.format(self._format).schema(schema)
        reader = reader.options(basePath=self._folder.path, **self._options)
        return reader.load([self._folder.path_of(name) for name in subfolders]).select(
            schema.names
        )


class SnapshotTable(_VersionedTable):
    """A table that each run fully overwrites."""

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`."""
        number = self._write(df)
        self._list_in_manifest([_name(number)])
        self._publish(number, df.schema)

    def current_path(self) -> str:
        """Return the path of the current snapshot, for systems that read its files directly."""
        return self._folder.path_of(self._newest().name)

    def _live(self) -> list[str]:
        return [self._newest().name]


class KeyedTable(_VersionedTable):
    """A merge-on-read table with one row per key. Merges write only the changed rows.

    Reads select the latest row for each key. After `compact_after` merges the table is compacted
    into a full snapshot, which bounds the number of versions that a reader has to open.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_after: int = 50,
    ):
        super().__init__(spark, path)
        self._keys = list(keys)
        self._compact_after = compact_after

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`."""
        df = df.withColumn(_TOMBSTONE_COLUMN, F.lit(False))
        self._publish(self._write(df), df.schema, whole=True)

    def merge(self, changes_df: DataFrame, delete_where: Column | None = None) -> None:
        """Upsert or delete one row per key. Merging the same rows again is idempotent."""
        is_deleted = (
            F.lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        changes_df = changes_df.withColumn(_TOMBSTONE_COLUMN, is_deleted)
        self._publish(self._write(changes_df), changes_df.schema, whole=False)
        if len(self._live()) > self._compact_after:
            self.replace(self.read())

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        versions = self._live()
        df = self._load(versions)
        if len(versions) > 1:
            value_columns = [name for name in df.columns if name not in self._keys]
            latest_values = [
                F.max_by(name, "version").alias(name) for name in value_columns
            ]
            df = df.groupBy(*self._keys).agg(*latest_values).select(df.columns)
        return df.filter(~F.col(_TOMBSTONE_COLUMN)).drop(_TOMBSTONE_COLUMN, "version")

    def _live(self) -> list[str]:
        live_names = []
        for version in self._published():
            live_names.append(version.name)
            if version.note["whole"]:
                break
        return live_names


class BatchTable(_VersionedTable):
    """An append-only table that stores each streaming micro-batch exactly once.

    Compaction is tiered: every `compact_after` batches are compacted into one version with
    well-sized files, every `compact_after` of those are compacted again, and so on. Write
    amplification and the number of versions a reader opens therefore grow logarithmically with
    the number of batches. The latest commit metadata lists the versions in each tier.
    """

    def __init__(self, spark: SparkSession, path: str, compact_after: int = 50):
        if compact_after < 2:
            raise ValueError("it takes at least two versions to compact")
        super().__init__(spark, path)
        self._compact_after = compact_after

    def append(
        self, df: DataFrame, batch_id: int, partition_by: Sequence[str] = ()
    ) -> None:
        """Append a micro-batch, skipping it if it was committed before a stream restart."""
        if self._noted("batch_id", -1) >= batch_id:
            return
        tiers = self._noted("tiers", [])
        for level in count():
            if level == len(tiers):
                tiers.append([])
            number = self._write(df, partition_by)
            tiers[level].append(number)
            self._publish(number, df.schema, batch_id=batch_id, tiers=tiers)
            if len(tiers[level]) < self._compact_after:
                return
            versions_to_compact, tiers[level] = list(map(_name, tiers[level])), []
            df = (
                self._load(versions_to_compact)
                .drop("version")
                .hint("rebalance", *partition_by)
            )

    def _live(self) -> list[str]:
        return [_name(number) for tier in self._noted("tiers", []) for number in tier]


class DatePartitionedTable(_VersionedTable):
    """A date-partitioned table whose partitions are overwritten or appended to independently.

    The latest commit metadata lists the versions that make up each partition.
    """

    def __init__(self, spark: SparkSession, path: str, partition_column: str):
        super().__init__(spark, path)
        self._column = partition_column

    def append(self, df: DataFrame) -> None:
        """Append rows to any date partitions without rewriting existing data."""
        self.replace_dates(df, [])

    def replace_dates(self, df: DataFrame, days: Sequence[date]) -> None:
        """Clear the partitions for `days` and append `df` in a single commit.

        A day without rows is recorded as an empty partition.
        """
        versions_by_day = self._noted("days", {}) | {
            day.isoformat(): [] for day in days
        }
        number = self._write(df, [self._column])
        for name in Folder(
            self._folder.spark, self._folder.path_of(_name(number))
        ).names():
            if day := name.partition("=")[2]:
                versions_by_day.setdefault(day, []).append(number)
        self._list_in_manifest(self._subfolders(versions_by_day))
        self._publish(number, df.schema, days=versions_by_day)

    def dates(self) -> set[date]:
        """Return the dates of all committed partitions, including empty ones."""
        return {date.fromisoformat(day) for day in self._noted("days", {})}

    def _live(self) -> list[str]:
        return self._subfolders(self._noted("days", {}))

    def _subfolders(self, versions: dict[str, list[int]]) -> list[str]:
        return [
            f"{_name(n)}/{self._column}={day}"
            for day in versions
            for n in versions[day]
        ]
