"""Mask personally identifiable information (PII) in log entries for external sharing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from hitboard.functions.hosts import extract_network
from hitboard.functions.traffic import is_authenticated
from hitboard.functions.urls import url_path


def mask_entries(entries: DataFrame) -> DataFrame:
    """Replace each entry's visitor with its ``network`` and its URL with its ``path``, and drop the account name.

    Query strings are removed because they contain search terms and session keys. Masking does not
    guarantee anonymity: a network with a single host still identifies that host.
    """
    return entries.select(
        "day",
        "logged_at",
        extract_network(col("visitor")).alias("network"),
        coalesce(is_authenticated(), lit(False)).alias("signed_in"),
        "request",
        url_path(col("url")).alias("path"),
        "status_code",
        "bytes_sent",
    )
