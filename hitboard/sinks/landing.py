"""Parsed entries stored by day, with the rejected lines in a quarantine beside them.

Both come from a single parse and a single write, split into the folders ``kind=entries`` and
``kind=quarantine``, so a line can't end up in both or in neither.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from hitboard.operators.parsing import (
    ENTRY_FIELDS,
    ENTRY_SCHEMA,
    classify_lines,
    is_valid,
)
from hitboard.sinks.replacing import replacing
from hitboard.sinks.versioned import Change, VersionedTable

ENTRIES = "entries"
QUARANTINE = "quarantine"
_PARTITION_COLUMNS = ("kind", "day")


def land_lines(lines: DataFrame, path: str) -> None:
    """Write a full log as plain Parquet, replacing any previous output at ``path``.

    Columns other than ``value`` are source metadata and are stored with each line.
    """
    with replacing(lines.sparkSession, path) as staging_path:
        _prepare_for_storage(lines).hint(
            "rebalance", *_PARTITION_COLUMNS
        ).write.partitionBy(*_PARTITION_COLUMNS).parquet(staging_path)


def read_landed(spark: SparkSession, path: str, metadata_schema: str) -> DataFrame:
    """Read the output of ``land_lines``; ``metadata_schema`` describes the input columns other than ``value``."""
    return spark.read.schema(_build_schema(metadata_schema)).parquet(path)


def with_outcome(landed: DataFrame) -> DataFrame:
    """Add an ``outcome`` column: ``valid`` for parsed entries, otherwise the reject reason."""
    return landed.withColumn("outcome", coalesce("reason", lit("valid")))


def summarize_by_day(landed: DataFrame) -> DataFrame:
    """Count lines per day or reject reason, with each day's total bytes and distinct visitors and URLs."""
    is_entry = col("outcome") == "valid"
    return (
        with_outcome(landed)
        .groupBy("outcome", "day")
        .agg(
            count("*").alias("line_count"),
            F.sum(col("bytes_sent").cast("decimal(38,0)")).alias("bytes_total"),
            when(is_entry, count_distinct("visitor")).alias("visitors"),
            when(is_entry, count_distinct("url")).alias("urls"),
        )
    )


class LineStore:
    """Incremental store of entries and quarantined lines that ingests each batch exactly once."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        metadata_schema: str,
        remembered: int | None = None,
    ):
        self.table = VersionedTable(
            spark, path, _build_schema(metadata_schema), _PARTITION_COLUMNS, remembered
        )

    def append(self, lines: DataFrame, batch_id: str) -> None:
        """Parse and append raw lines, skipping the batch if it is already committed."""
        if not self.table.has(batch_id):
            self.table.commit(self.stage(lines, batch_id))

    def stage(self, lines: DataFrame, batch_id: str) -> Change:
        """Write a batch's files without committing them (the first phase of ``append``)."""
        return self.table.stage(_prepare_for_storage(lines), batch_id)

    def entries(self, days: Collection[str] | None = None) -> DataFrame:
        """Return the stored entries for the given days, or for all days by default."""
        day_filter = {} if days is None else {"day": days}
        return self.table.read(kind=[ENTRIES], **day_filter).drop(
            "kind", "value", "reason"
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their ``reason``."""
        return self.table.read(kind=[QUARANTINE]).drop("kind", *ENTRY_FIELDS)


def _build_schema(metadata_schema: str) -> str:
    return (
        f"{metadata_schema}, {ENTRY_SCHEMA}, value string, reason string, kind string"
    )


def _prepare_for_storage(lines: DataFrame) -> DataFrame:
    return classify_lines(lines).select(
        *(column for column in lines.columns if column != "value"),
        *ENTRY_FIELDS,
        when(~is_valid(), col("value")).alias("value"),
        "reason",
        when(is_valid(), ENTRIES).otherwise(QUARANTINE).alias("kind"),
    )
