"""Daily rankings and related analyses of web-server access logs, on Spark."""

from hitboard.analytics.report import (
    paired_rankings,
    register_paired_view,
    report_from_view,
    top_report,
)
from hitboard.operators.pairing import align_by_rank, pair_by_rank
from hitboard.operators.parsing import (
    classify_lines,
    find_rejects,
    parse_entries,
    status_filter,
)
from hitboard.operators.ranking import count_within, rank_within, top_n_within
from hitboard.report_job import preview_entries, report_from_lines, run_report
from hitboard.settings import ReportSettings, SettingsError
from hitboard.sinks.console import print_rows
from hitboard.sinks.report_files import read_report, write_report
from hitboard.sources.log_files import read_lines, stream_lines

__all__ = [
    "ReportSettings",
    "SettingsError",
    "align_by_rank",
    "classify_lines",
    "count_within",
    "find_rejects",
    "pair_by_rank",
    "paired_rankings",
    "parse_entries",
    "preview_entries",
    "print_rows",
    "rank_within",
    "read_lines",
    "read_report",
    "register_paired_view",
    "report_from_lines",
    "report_from_view",
    "run_report",
    "status_filter",
    "stream_lines",
    "top_n_within",
    "top_report",
    "write_report",
]
