"""Shared column expressions on parsed log entries that keep definitions consistent across jobs."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, greatest, lit, sha2, when

from hitboard.functions.urls import is_page

NOT_FOUND = 404
PAGE_VIEW_STATUSES = (200, 304)
ANONYMOUS_USER_VALUES = ("-", "")


def all_not_null(*columns: str) -> Column:
    """Return whether all the columns are non-null. Unlike ``dropna``, this is pushed down to the scan."""
    return reduce(operator.and_, (col(column).isNotNull() for column in columns))


def log_date() -> Column:
    """Return the date of ``logged_at``, aliased as ``log_date``."""
    return col("logged_at").cast("date").alias("log_date")


def day_partition() -> Column:
    """Derive the ``day_folder`` partition value from ``day``, encoding null or malformed days that wouldn't round-trip."""
    day = col("day")
    fallback_partition = concat_ws("-", lit("odd"), sha2(day, 224))
    return (
        when(day.rlike(r"^\d{8}\z"), day)
        .otherwise(fallback_partition)
        .alias("day_folder")
    )


def utc_time() -> Column:
    """Convert ``logged_at`` to UTC by subtracting ``offset_minutes``."""
    return expr("logged_at - offset_minutes * INTERVAL '1' MINUTE")


def is_page_view() -> Column:
    """Return whether the entry is a successful page request with a non-null visitor and timestamp."""
    return (
        all_not_null("visitor", "logged_at")
        & col("status_code").isin(*PAGE_VIEW_STATUSES)
        & is_page(col("url"))
    )


def is_authenticated() -> Column:
    """Return whether the request has an authenticated user."""
    return ~col("auth_user").isin(*ANONYMOUS_USER_VALUES)


def in_status_class(status_class: int) -> Column:
    """Return whether the HTTP status is in the given class, such as 4 for 4xx."""
    return col("status_code").between(status_class * 100, status_class * 100 + 99)


def is_error() -> Column:
    """Return whether the HTTP status is a client or server error (4xx or 5xx)."""
    return col("status_code").between(400, 599)


def bytes_total() -> Column:
    """Return the exact sum of ``bytes_sent`` as ``bytes_total``, treating null and negative sizes as zero."""
    return F.sum(greatest("bytes_sent", lit(0)).cast("decimal(38,0)")).alias(
        "bytes_total"
    )
