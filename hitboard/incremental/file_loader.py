"""Incremental, exactly-once ingestion of uploaded log files."""

from __future__ import annotations

from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, format_string, isnull, lit

from hitboard.operators.sequences import with_position
from hitboard.sinks.landing import LineStore
from hitboard.sinks.versioned import Change, VersionedTable
from hitboard.sources.log_files import Location, iter_scan_files, read_lines, scan_files
from hitboard.workspace import materialize, get_table_size

_LEDGER_SCHEMA = "file_name string, load_run int, batch string"


class FileLoader:
    """Loads log lines incrementally, tracking source files by name in a ledger table.

    Each run compares its file listing with the ledger once and registers new files in batches of
    ``files_per_batch``. Each batch's lines are then committed under its batch id. A batch that is
    registered but not committed was interrupted, and the next run loads it first.
    """

    def __init__(self, spark: SparkSession, folder: str, files_per_batch: int = 10_000):
        self.spark = spark
        self.files_per_batch = files_per_batch
        self.lines = LineStore(spark, f"{folder}/lines", "file_name string")
        self.ledger = VersionedTable(
            spark, f"{folder}/ledger", _LEDGER_SCHEMA, ["batch"]
        )

    def load(self, location: Location, run: int) -> list[str]:
        """Load all unprocessed files at ``location`` and return their batch ids."""
        batch_ids = []
        for change in self.staged_batches(location, run):
            self.lines.table.commit(change)
            batch_ids.append(change.change_id)
        return batch_ids

    def staged_batches(self, location: Location, run: int) -> Iterator[Change]:
        """Parse, stage and yield one batch at a time. Each must be committed before requesting the next."""
        interrupted_ids = self._waiting_batches()
        pending = materialize(
            self._listing(location)
            .join(self.ledger.read(), "file_name", "full")
            .filter(isnull("batch") | col("batch").isin(interrupted_ids))
        )
        if interrupted_ids and (
            missing := pending.filter("location IS NULL").orderBy("file_name").first()
        ):
            raise FileNotFoundError(
                f"files of {missing.batch} are gone, among them {missing.file_name}"
            )
        if not get_table_size(pending).rows:
            return
        files = pending.filter("batch IS NOT NULL").unionByName(
            self._enter(pending.filter("batch IS NULL"), run)
        )
        for batch_id in self._waiting_batches():
            paths = [
                row.location
                for row in files.filter(col("batch") == batch_id)
                .select("location")
                .collect()
            ]
            yield self.lines.stage(read_lines(self.spark, paths), batch_id)

    def next_run(self) -> int:
        """Return the run number following the last run that found new files."""
        return (self.ledger.read().agg(F.max("load_run")).first()[0] or 0) + 1

    def account(self, batch_ids: Collection[str] | None = None) -> DataFrame:
        """Return the run number, valid and rejected line counts, and first and last day for each loaded file.

        Pass the ``batch_ids`` that were just loaded to read only those batches.
        """
        table = self.lines.table
        files = self.ledger.read(
            batch=set(table.change_ids() if batch_ids is None else batch_ids)
        ).drop("batch")
        lines = table.read() if batch_ids is None else table.added_by(batch_ids)
        file_stats = lines.groupBy("file_name").agg(
            count("day").alias("valid_count"),
            count("reason").alias("rejected_count"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
        return files.join(file_stats, "file_name", "left").fillna(
            0, ["valid_count", "rejected_count"]
        )

    def _waiting_batches(self) -> list[str]:
        return sorted(
            self.ledger.partition_values("batch") - set(self.lines.table.change_ids())
        )

    def _listing(self, location: Location) -> DataFrame:
        paths: dict[str, str] = {}
        for name, path in iter_scan_files(scan_files(self.spark, location)):
            if paths.setdefault(name, path) != path:
                raise FileExistsError(
                    f"files are known by name, but {paths[name]} and {path} share theirs"
                )
        columns = {"file_name": list(paths), "location": list(paths.values())}
        return self.spark.createDataFrame(
            pa.table(columns, pa.schema(dict.fromkeys(columns, pa.string())))
        )

    def _enter(self, new_files: DataFrame, run: int) -> DataFrame:
        """Assign batch ids to new files and register them in the ledger in a single commit."""
        if new_files.isEmpty():
            return new_files
        change_id = f"batch-{len(self.ledger.change_ids()):08d}"
        batch_id = format_string(
            f"{change_id}-%06d", expr(f"(position - 1) div {self.files_per_batch:d}")
        )
        numbered = with_position(new_files, [], ["file_name"]).withColumns(
            {"load_run": lit(run), "batch": batch_id}
        )
        batched_files = materialize(numbered.drop("position"))
        self.ledger.append(batched_files, change_id)
        return batched_files
