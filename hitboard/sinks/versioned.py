"""Atomic, idempotent writes to a partitioned Parquet table.

Overwriting Parquet in place loses rows if a job fails midway, and appending duplicates rows on
retry. Instead, each change is written to a new directory and committed by renaming a small
manifest, which lists the active partition directories, into place:

    <table>/write=<id>/day=20240301/part-....parquet
    <table>/_manifests/00000007.json

Each change has an ID and is skipped if the manifest already lists it. A table supports one writer
at a time. Files from previous runs are never deleted; ``unused_paths`` lists what a retention job
can safely remove.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit
from pyspark.sql.types import StructType

from hitboard import filesystem

_COMPACTION_PREFIX = "compaction-"
_WRITE_PREFIX = "write=w"


@dataclass(frozen=True)
class Change:
    """A single write and its active partition directories."""

    change_id: str
    folder: str
    partitions: list[str]


@dataclass(frozen=True)
class _Manifest:
    version: int
    change_ids: list[str]
    writes: list[Change]


class VersionedTable:
    """A partitioned Parquet table with manifest-based commits.

    ``partition_by`` lists low-cardinality string columns of ``schema``, such as a day or a bucket.
    ``remembered`` limits how many recent change IDs are retained (all by default). For tables of
    partial aggregates, ``condense`` is an optional function that merges them during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str],
        remembered: int | None = None,
        condense: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self.partition_by = list(partition_by)
        self.remembered = remembered
        self.condense = condense
        self._last_read = _Manifest(0, [], [])

    def change_ids(self) -> list[str]:
        """Return the IDs of committed changes, oldest first."""
        return self._manifest().change_ids

    def has(self, change_id: str) -> bool:
        """Return whether a change has been committed."""
        return change_id in self.change_ids()

    def partition_values(self, column: str, change_id: str | None = None) -> set[str]:
        """Return a partition column's non-null values for the table or a single change, without scanning data."""
        writes = [
            write
            for write in self._manifest().writes
            if change_id in (None, write.change_id)
        ]
        return {
            _parse_partition_values(name)[column]
            for write in writes
            for name in write.partitions
        } - {None}

    def read(self, **partition_filters: Collection[str]) -> DataFrame:
        """Read the current snapshot. ``read(day=days)`` prunes other partitions without listing or scanning them."""
        return self._scan(self._folders(partition_filters))

    def added_by(self, change_ids: Collection[str]) -> DataFrame:
        """Return the rows added by the given changes, excluding any since overwritten or compacted."""
        writes = (
            write for write in self._manifest().writes if write.change_id in change_ids
        )
        return self._scan(
            [f"{write.folder}/{name}" for write in writes for name in write.partitions]
        )

    def append(self, df: DataFrame, change_id: str) -> None:
        """Append ``df`` unless the change is already committed."""
        if not self.has(change_id):
            self.commit(self.stage(df, change_id))

    def overwrite(
        self, df: DataFrame, change_id: str, **partition_filters: Collection[str]
    ) -> None:
        """Overwrite the partitions matching ``partition_filters`` with ``df``."""
        if not self.has(change_id):
            self._replace(self._folders(partition_filters), df, change_id)

    def merge(
        self, df: DataFrame, change_id: str, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Upsert ``df`` by applying ``merge_fn`` to the union of existing and new rows in the affected partitions.

        ``df`` is evaluated twice, so materialize it first. Its partition columns must not be null.
        """
        if self.has(change_id):
            return
        distinct_values = df.agg(
            *(collect_set(column) for column in self.partition_by)
        ).first()
        partition_filters = {
            column: set(values)
            for column, values in zip(self.partition_by, distinct_values)
        }
        self.overwrite(
            merge_fn(self.read(**partition_filters).unionByName(df)),
            change_id,
            **partition_filters,
        )

    def compact(self, only_new: bool = False) -> None:
        """Compact partitions that span multiple writes into fewer files.

        With ``only_new``, output from previous compactions is skipped, so no row is rewritten twice.
        """
        manifest = self._manifest()
        writes = [
            write
            for write in manifest.writes
            if not (only_new and write.change_id.startswith(_COMPACTION_PREFIX))
        ]
        write_counts = Counter(name for write in writes for name in write.partitions)
        if fragmented := {
            f"{write.folder}/{name}"
            for write in writes
            for name in write.partitions
            if write_counts[name] > 1
        }:
            df = self._scan(fragmented)
            self._replace(
                fragmented,
                self.condense(df) if self.condense else df,
                f"{_COMPACTION_PREFIX}{manifest.version}",
            )

    def stage(self, df: DataFrame, change_id: str) -> Change:
        """Write the data files for a change. They are not visible to readers until ``commit``."""
        write_dir = self._new_folder()
        # Rebalancing splits a skewed partition across tasks and writes a small one as a single file.
        rebalanced = df.to(self.schema).hint("rebalance", *self.partition_by)
        rebalanced.write.partitionBy(*self.partition_by).parquet(
            f"{self.path}/{write_dir}"
        )
        return Change(change_id, write_dir, self._partitions_on_disk(write_dir))

    def commit(self, change: Change, replaced_dirs: Collection[str] = ()) -> None:
        """Commit a staged change, dropping the partition directories in ``replaced_dirs`` from the manifest."""
        previous_manifest = self._manifest()
        if change.change_id in previous_manifest.change_ids:
            return
        change_ids = [*previous_manifest.change_ids, change.change_id]
        retained_writes = (
            replace(
                write,
                partitions=[
                    name
                    for name in write.partitions
                    if f"{write.folder}/{name}" not in replaced_dirs
                ],
            )
            for write in previous_manifest.writes
        )
        manifest = _Manifest(
            previous_manifest.version + 1,
            change_ids[-self.remembered :] if self.remembered else change_ids,
            [write for write in (*retained_writes, change) if write.partitions],
        )
        filesystem.create_text_atomically(
            self.spark,
            self._manifest_path(manifest.version),
            json.dumps(asdict(manifest)),
        )
        self._last_read = manifest

    def unused_paths(self) -> list[str]:
        """List old manifests and replaced or uncommitted directories. Call only while no writer is running."""
        active_partitions = {
            write.folder: write.partitions for write in self._manifest().writes
        }
        unused = [
            f"_manifests/{name}"
            for name in filesystem.list_names(self.spark, f"{self.path}/_manifests")[
                :-1
            ]
        ]
        for dir_name in filesystem.list_names(self.spark, self.path):
            if dir_name in active_partitions:
                stale_partitions = set(self._partitions_on_disk(dir_name)).difference(
                    active_partitions[dir_name]
                )
                unused += (f"{dir_name}/{name}" for name in sorted(stale_partitions))
            elif dir_name.startswith(_WRITE_PREFIX):
                unused.append(dir_name)
        return [f"{self.path}/{name}" for name in unused]

    def _new_folder(self) -> str:
        return f"{_WRITE_PREFIX}{uuid.uuid4().hex}"

    def _replace(
        self, partition_dirs: Collection[str], df: DataFrame, change_id: str
    ) -> None:
        base_version = self._manifest().version
        change = self.stage(df, change_id)
        if self._manifest().version != base_version:
            raise RuntimeError(
                f"another run changed {self.path} while {change_id} was written; offer it again"
            )
        self.commit(change, partition_dirs)

    def _folders(self, partition_filters: dict[str, Collection[str]]) -> set[str]:
        """Return the active partition directories matching the filters, relative to the table root."""
        return {
            f"{write.folder}/{name}"
            for write in self._manifest().writes
            for name in write.partitions
            if all(
                _parse_partition_values(name)[column] in allowed
                for column, allowed in partition_filters.items()
            )
        }

    def _partitions_on_disk(self, write_dir: str) -> list[str]:
        root = f"{self.path}/{write_dir}"
        names = filesystem.list_names(self.spark, root)
        for _ in self.partition_by[1:]:
            names = [
                f"{name}/{sub}"
                for name in names
                for sub in filesystem.list_names(self.spark, f"{root}/{name}")
            ]
        return names

    def _scan(self, partition_dirs: Collection[str]) -> DataFrame:
        if not partition_dirs:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self.spark.range(0).select(*null_columns).limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/{name}" for name in sorted(partition_dirs))
        ).select(*self.schema.names)

    def _manifest(self) -> _Manifest:
        """Return the latest manifest, reusing the cached one if its file exists and the next version does not."""
        cached_path, next_path = (
            self._manifest_path(self._last_read.version + offset) for offset in (0, 1)
        )
        if filesystem.exists(self.spark, cached_path) and not filesystem.exists(
            self.spark, next_path
        ):
            return self._last_read
        if names := filesystem.list_names(self.spark, f"{self.path}/_manifests"):
            manifest_data = json.loads(
                filesystem.read_text(self.spark, f"{self.path}/_manifests/{names[-1]}")
            )
            writes = [Change(**fields) for fields in manifest_data["writes"]]
            self._last_read = _Manifest(
                manifest_data["version"], manifest_data["change_ids"], writes
            )
        return self._last_read

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_manifests/{version:08d}.json"


class PurgeableTable(VersionedTable):
    """A versioned table with one partition column that can delete stale files written by this instance."""

    def __init__(self, spark: SparkSession, path: str, schema: str, partition_by: str):
        super().__init__(spark, path, schema, [partition_by])
        self._own_folders: list[filesystem.ManagedFolder] = []

    def purge(self) -> list[str]:
        """Delete unused files written by this instance, and return the unused directories left by other runs."""
        active_partitions = {
            write.folder: write.partitions for write in self._manifest().writes
        }
        for folder in self._own_folders:
            folder.remove_all_but(active_partitions.get(folder.name, ()))
        return [
            path
            for path in self.unused_paths()
            if path.startswith(f"{self.path}/{_WRITE_PREFIX}")
        ]

    def _new_folder(self) -> str:
        self._own_folders.append(
            filesystem.ManagedFolder(self.spark, self.path, _WRITE_PREFIX)
        )
        return self._own_folders[-1].name


def _parse_partition_values(partition_path: str) -> dict[str, str | None]:
    """Parse a Hive-style partition path such as ``kind=entries/day=20240301`` into column values."""
    pairs = (segment.split("=", 1) for segment in partition_path.split("/"))
    return {
        column: None if value == "__HIVE_DEFAULT_PARTITION__" else unquote(value)
        for column, value in pairs
    }
