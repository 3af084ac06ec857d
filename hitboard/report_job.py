"""Batch job that builds the daily report from raw log lines."""

from __future__ import annotations

import logging
from collections.abc import Collection
from urllib.parse import urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct, when

from hitboard import filesystem
from hitboard.analytics.report import DEFAULT_N, REPORT_COLUMNS, sort_report
from hitboard.operators.pairing import pair_sides
from hitboard.operators.parsing import (
    ENTRY_FIELDS,
    REJECT_REASONS,
    classify_lines,
    is_valid,
    parse_entries,
    status_filter,
)
from hitboard.operators.ranking import (
    COUNT,
    DAY,
    SIDE,
    validate_rank_limit,
    count_by_columns,
    filter_top_ranked,
)
from hitboard.settings import ReportSettings, SettingsError
from hitboard.sinks.console import print_preview, print_rows
from hitboard.sinks.replacing import validate_replaceable, replace_table
from hitboard.sinks.report_files import write_report
from hitboard.sources.log_files import read_scan_lines, scan_files
from hitboard.sources.uploads import download
from hitboard.workspace import ObservedMetrics, materialize, new_folder

log = logging.getLogger(__name__)

# Spark can't split or list files with these schemes, so they are downloaded to the shared directory first.
_DOWNLOAD_SCHEMES = ("ftp", "http", "https")
_REJECT = "reject"


def run_report(spark: SparkSession, settings: ReportSettings) -> DataFrame:
    """Read the configured log files, show a preview, record the rejects and return the report."""
    lines = read_configured_lines(spark, settings)
    return report_from_lines(
        lines,
        settings.n,
        settings.rejects,
        settings.keep_statuses,
        settings.drop_statuses,
    )


def read_configured_lines(spark: SparkSession, settings: ReportSettings) -> DataFrame:
    """Validate the configured paths, show a preview and return the raw log lines."""
    locations = _resolve_input_locations(spark, settings.locations)
    for path in filter(None, (*locations, settings.output, settings.rejects)):
        if not filesystem.is_scheme_supported(spark, path):
            raise SettingsError(f"no file system is installed for the scheme of {path}")
    try:
        if settings.output:
            validate_replaceable(spark, settings.output)
        files = scan_files(spark, locations)
    except FileExistsError as error:
        raise SettingsError(f"setting 'output' can't be used: {error}") from error
    except AnalysisException as error:
        raise SettingsError(
            f"setting 'location' names nothing to read: {error.getMessage()}"
        ) from error
    preview_entries(files)
    return read_scan_lines(files)


def output_report(report: DataFrame, settings: ReportSettings) -> None:
    """Write the report to the configured output path, or print it in full if none is set."""
    if settings.output:
        write_report(report, settings.output, settings.output_format)
    else:
        print_rows(report)


def report_from_lines(
    lines: DataFrame,
    n: int = DEFAULT_N,
    rejects_path: str | None = None,
    keep_statuses: Collection[int] = (),
    drop_statuses: Collection[int] = (),
) -> DataFrame:
    """Return the top ``n`` URLs and visitors per day, sorted by day and rank.

    Rejected lines are appended to the Parquet table at ``rejects_path`` (a new table by default),
    and their count is logged as a warning.
    """
    report, rejects = build_report_and_rejects(lines, n, keep_statuses, drop_statuses)
    record_rejects(rejects, rejects_path or new_folder(lines.sparkSession, "rejects"))
    return report


def build_report_and_rejects(
    lines: DataFrame,
    n: int,
    keep_statuses: Collection[int] = (),
    drop_statuses: Collection[int] = (),
) -> tuple[DataFrame, DataFrame]:
    """Return the report and the rejected rows, reading and parsing the input once and materializing nothing else."""
    validate_rank_limit(n)
    aggregated = aggregate_lines(lines, keep_statuses, drop_statuses)
    # Each rejected row has its own window partition, so it ranks first and passes the top-N filter.
    top_ranked, rejects = split_counts_and_rejects(
        filter_top_ranked(aggregated, [DAY, SIDE, _REJECT], max(n, 1))
    )
    return (
        sort_report(
            pair_sides(top_ranked if n > 0 else top_ranked.limit(0), *REPORT_COLUMNS)
        ),
        rejects,
    )


def record_rejects(
    rejects: DataFrame, path: str, replace: bool = False
) -> dict[str, int]:
    """Append to or overwrite the rejects table, warn about any rejects, and return line counts by reason."""
    count_exprs = (
        expr(f"coalesce(sum(if(reason = '{name}', copies, 0)), 0) AS {name}")
        for name in REJECT_REASONS
    )
    metrics = ObservedMetrics(rejects, *count_exprs)
    if replace:
        replace_table(metrics.rows, path)
    else:
        metrics.rows.write.mode("append").parquet(path)
    counts = metrics.get()
    if any(counts.values()):
        log.warning(
            "Recorded %d rejected lines in %s: %s", sum(counts.values()), path, counts
        )
    return counts


def aggregate_lines(
    lines: DataFrame,
    keep_statuses: Collection[int] = (),
    drop_statuses: Collection[int] = (),
) -> DataFrame:
    """Return daily URL and visitor counts (see ``count_by_columns``) together with the rejected lines.

    Parsing dominates the job's cost, so all three are computed in a single aggregation. Each
    distinct rejected row forms its own group.
    """
    valid = is_valid()
    projected = (
        classify_lines(lines)
        .filter(~valid | status_filter(keep_statuses, drop_statuses))
        .select(
            DAY,
            *REPORT_COLUMNS,
            when(~valid, struct(*lines.columns, "reason")).alias(_REJECT),
        )
    )
    dedup_filter = col(_REJECT).isNull() | (col(SIDE) == REPORT_COLUMNS[0])
    return count_by_columns(projected, REPORT_COLUMNS, [DAY, _REJECT]).filter(
        dedup_filter
    )


def split_counts_and_rejects(aggregated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize rows from ``aggregate_lines`` and split them into counts and rejected rows.

    Each rejected row includes its ``reason`` and its occurrence count in ``copies``.
    """
    materialized = materialize(aggregated)
    is_count = col(_REJECT).isNull()
    rejects = materialized.filter(~is_count).select(
        f"{_REJECT}.*", col(COUNT).alias("copies")
    )
    return materialized.filter(is_count).drop(_REJECT), rejects


def preview_entries(lines: DataFrame) -> None:
    """Print the first five entries as a sanity check on parsing."""
    print_preview("First parsed entries", parse_entries(lines).select(*ENTRY_FIELDS))


def _resolve_input_locations(spark: SparkSession, locations: list[str]) -> list[str]:
    remote_urls = [
        location
        for location in locations
        if urlsplit(location).scheme in _DOWNLOAD_SCHEMES
    ]
    if not remote_urls:
        return locations
    download_dir = new_folder(spark, "downloads")
    download(spark, remote_urls, download_dir)
    return [
        download_dir,
        *(location for location in locations if location not in remote_urls),
    ]
