"""Schemas and reader for the Parquet tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitboard.operators.parsing import ENTRY_SCHEMA

SCHEMAS = {
    # Raw lines with collector-assigned IDs; ``received_at`` is in UTC, and redelivered rows are exact duplicates.
    "access_lines": "line_id bigint, server_name string, received_at timestamp_ntz, value string",
    # Raw bytes of uploaded plain-text and gzip log files; file names are unique.
    "log_files": "file_id bigint, file_name string, received_at timestamp_ntz, content binary",
    # Parsed requests; ``logged_at`` is in the site's local time, and all columns but the unique ID are nullable.
    "log_entries": f"entry_id bigint, {ENTRY_SCHEMA}, logged_at timestamp_ntz",
    # Robot classification labels, at most one per visitor.
    "visitor_labels": "visitor string, is_robot boolean, reviewed_on date",
    # Revisions of the site's URL catalog, each effective from ``valid_from``.
    "site_catalog": "revision_id bigint, url string, section_name string, is_live boolean, valid_from timestamp_ntz",
    # URL redirect rules; newer rules have higher IDs.
    "url_redirects": "rule_id bigint, old_url string, new_url string",
    # IPv4 ranges and their network operators; bounds are inclusive, and ranges may nest and overlap.
    "network_blocks": "block_id bigint, first_address bigint, last_address bigint, network_name string",
    # Settings for user-requested top-N reports.
    "report_settings": (
        "report_id bigint, ranked_column string, top_n int, keep_statuses array<int>, drop_statuses array<int>"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, using its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")
