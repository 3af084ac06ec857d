"""Human-readable console output for DataFrames."""

from __future__ import annotations

import csv
import sys
from typing import TextIO

from pyspark.sql import DataFrame

PREVIEW_ROWS = 5


def print_rows(df: DataFrame, out: TextIO | None = None) -> None:
    """Print every row, in order, untruncated and tab-separated, fetching one partition at a time."""
    _create_table_writer(df, out or sys.stdout).writerows(df.toLocalIterator())


def print_notice(title: str, df: DataFrame) -> None:
    """Print all rows of an auxiliary result to stderr; stdout is reserved for the main output."""
    print(f"{title}:", file=sys.stderr)
    print_rows(df, sys.stderr)


def print_preview(title: str, df: DataFrame) -> None:
    """Print the first few rows to stderr, scanning only as much input as needed."""
    preview_rows = df.take(PREVIEW_ROWS)
    print(f"{title}:", file=sys.stderr)
    _create_table_writer(df, sys.stderr).writerows(preview_rows)


def _create_table_writer(df: DataFrame, out: TextIO):
    writer = csv.writer(out, delimiter="\t", lineterminator="\n")
    writer.writerow(df.columns)
    return writer
