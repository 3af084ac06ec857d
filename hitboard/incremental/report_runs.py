"""Unattended daily report runs with a persistent run history."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from hitboard import filesystem
from hitboard.operators.parsing import REJECT_REASONS
from hitboard.report_job import (
    read_configured_lines,
    record_rejects,
    build_report_and_rejects,
)
from hitboard.settings import LOCAL_SETTINGS_PATH, resolve_settings
from hitboard.sinks.report_files import read_report, write_report
from hitboard.sinks.versioned import VersionedTable
from hitboard.workspace import ObservedMetrics, scratch_block

_COUNT_COLUMNS = ("line_count", "valid_count", *REJECT_REASONS, "report_rows")
_RUN_RECORD_SCHEMA = "run_number int, settings_source string, top_n int, " + ", ".join(
    f"{name} bigint" for name in _COUNT_COLUMNS
)


class ReportRuns:
    """Writes each run's report and rejects under ``run-<number>``, unless its settings override the paths.

    The run record is committed last, so an interrupted run is retried under the same number.
    """

    def __init__(
        self, spark: SparkSession, folder: str, default_location: str | None = None
    ):
        self.spark = spark
        self.folder = folder
        self.default_location = default_location
        self._record = VersionedTable(
            spark, f"{folder}/record", _RUN_RECORD_SCHEMA, ["settings_source"]
        )

    def run(self, working_dir: str | None = None) -> int:
        """Run the report and return the run number.

        Settings are looked up under ``working_dir``: any path Spark can read, by default the current directory.
        """
        config_path = f"{working_dir or 'file:' + os.getcwd()}/{LOCAL_SETTINGS_PATH}"
        config = (
            filesystem.read_text(self.spark, config_path)
            if filesystem.exists(self.spark, config_path)
            else None
        )
        settings, source = resolve_settings(config, self.default_location)
        run_number = len(self._record.change_ids()) + 1
        run_id = f"run-{run_number}"
        output_path = settings.output or f"{self.folder}/{run_id}/report"
        with scratch_block(self.spark):
            lines = ObservedMetrics(
                read_configured_lines(self.spark, settings),
                count("*").alias("line_count"),
            )
            report, rejects = build_report_and_rejects(
                lines.rows, settings.n, settings.keep_statuses, settings.drop_statuses
            )
            run_rejects_dir = f"{self.folder}/{run_id}/rejects"
            reject_counts = record_rejects(
                rejects,
                settings.rejects or run_rejects_dir,
                replace=not settings.rejects,
            )
            write_report(report, output_path, settings.output_format)
        line_count = lines.get()["line_count"]
        run_stats = {
            "run_number": run_number,
            "settings_source": source,
            "top_n": settings.n,
            "line_count": line_count,
            "valid_count": line_count - sum(reject_counts.values()),
            **reject_counts,
        }
        written_report = read_report(
            self.spark, output_path, report.schema, settings.output_format
        )
        count_df = written_report.agg(count("*").alias("report_rows"))
        self._record.append(
            count_df.withColumns(
                {name: lit(value) for name, value in run_stats.items()}
            ),
            run_id,
        )
        return run_number

    def record(self) -> DataFrame:
        """Return the run history, with one row per completed run."""
        return self._record.read()
