"""Log entry and report storage with support for visitor erasure."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    count,
    count_distinct,
    expr,
    lit,
)

from hitboard.analytics.report import DEFAULT_N, REPORT_SCHEMA, paired_rankings
from hitboard.functions.traffic import day_partition, all_not_null
from hitboard.operators.joins import lookup_join
from hitboard.sinks.versioned import PurgeableTable, VersionedTable
from hitboard.sources.tables import SCHEMAS
from hitboard.workspace import materialize, releasing_shuffle_files, scratch_block

log = logging.getLogger(__name__)

_ERASURE_PREFIX = "erasure-"
_JOURNAL_SCHEMA = "day string, day_folder string, erased_rows bigint, erased_visitors bigint, erasure string"


class ErasableStore:
    """Entry and report tables partitioned by day, with an erasure journal that stores only counts.

    An erasure is written to the journal first, then applied to the entries in a single commit, and
    finally to the report. After an interruption, the next call recomputes the stale report partitions.
    """

    def __init__(self, spark: SparkSession, folder: str, n: int = DEFAULT_N):
        self.spark = spark
        self.n = n
        self.entries, self.report = (
            PurgeableTable(
                spark, f"{folder}/{name}", f"{schema}, day_folder string", "day_folder"
            )
            for name, schema in (
                ("entries", SCHEMAS["log_entries"]),
                ("report", f"{REPORT_SCHEMA}, promoted boolean"),
            )
        )
        self.journal = VersionedTable(
            spark, f"{folder}/journal", _JOURNAL_SCHEMA, ["erasure"]
        )

    def add(self, entries: DataFrame, delivery_id: str) -> None:
        """Append entries and recompute the rankings for their days. Idempotent per ``delivery_id``."""
        with scratch_block(self.spark), releasing_shuffle_files(self.spark):
            self.entries.append(entries.select("*", day_partition()), delivery_id)
            self._bring_report_up_to_date()

    def erase(self, requests_df: DataFrame) -> list[str]:
        """Delete all entries for each ``visitor`` in ``requests_df``, rewriting only the affected partitions.

        Purges all superseded and temporary files written by this instance. The library never deletes
        output from earlier runs: those directories are no longer read and are returned for the caller to remove.
        """
        with scratch_block(self.spark), releasing_shuffle_files(self.spark):
            visitors = materialize(
                requests_df.select("visitor").filter(all_not_null("visitor")).distinct()
            )
            erasure_counts = materialize(
                lookup_join(self.entries.read(), visitors, ["visitor"], "left_semi")
                .groupBy("day", "day_folder")
                .agg(
                    count("*").alias("erased_rows"),
                    count_distinct("visitor").alias("erased_visitors"),
                )
            )
            if days := _collect_day_partitions(erasure_counts):
                erasure_id = f"{_ERASURE_PREFIX}{uuid.uuid4().hex}"
                self.journal.append(
                    erasure_counts.withColumn("erasure", lit(erasure_id)), erasure_id
                )
                retained_df = lookup_join(
                    self.entries.read(day_folder=days),
                    visitors,
                    ["visitor"],
                    "left_anti",
                )
                self.entries.overwrite(retained_df, erasure_id, day_folder=days)
            self._bring_report_up_to_date()
        if orphaned_dirs := self.entries.purge() + self.report.purge():
            log.warning(
                "Remove these unused folders of earlier runs to complete the erasure: %s",
                orphaned_dirs,
            )
        return orphaned_dirs

    def account(self) -> DataFrame:
        """Return daily counts of erased, retained and report rows, and of visitors erased or promoted by erasures."""
        erased = self.journal.read(erasure=set(self.entries.change_ids()))
        retained = self.entries.read().groupBy("day").agg(count("*").alias("kept_rows"))
        promoted_count = expr(
            "count(DISTINCT visitor) FILTER (WHERE promoted) AS promoted_visitors"
        )
        reported = (
            self.report.read()
            .groupBy("day")
            .agg(count("*").alias("report_rows"), promoted_count)
        )
        counts = erased.unionByName(retained, allowMissingColumns=True).unionByName(
            reported, allowMissingColumns=True
        )
        metric_cols = (
            "erased_rows",
            "kept_rows",
            "erased_visitors",
            "report_rows",
            "promoted_visitors",
        )
        return counts.groupBy("day").agg(
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in metric_cols)
        )

    def _bring_report_up_to_date(self) -> None:
        for change_id in self.entries.change_ids():
            if self.report.has(change_id):
                continue
            if self.journal.has(change_id):
                self._rank(
                    change_id,
                    _collect_day_partitions(self.journal.read(erasure=[change_id])),
                    after_erasure=True,
                )
            else:
                self._rank(
                    change_id,
                    self.entries.partition_values("day_folder", change_id),
                    after_erasure=False,
                )

    def _rank(self, change_id: str, days: Collection[str], after_erasure: bool) -> None:
        ranked = paired_rankings(self.entries.read(day_folder=days), max_rank=self.n)
        if after_erasure:
            previous = materialize(
                self.report.read(day_folder=days)
                .select("day", "visitor", "promoted")
                .distinct()
            )
            ranked = lookup_join(ranked, previous, ["day", "visitor"], "left").fillna(
                True, ["promoted"]
            )
        else:
            ranked = ranked.withColumn("promoted", lit(False))
        self.report.overwrite(
            ranked.select("*", day_partition()), change_id, day_folder=days
        )


def _collect_day_partitions(df: DataFrame) -> set[str]:
    return set(df.agg(collect_set("day_folder")).first()[0])
