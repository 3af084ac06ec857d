"""Site and log ingestion health: traffic totals, rejected lines, error spikes, outages, delays and duplicate files."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    lit,
    unix_date,
    xxhash64,
)

from hitboard.functions.clock import (
    SECOND,
    time_bucket_index,
    time_bucket_start,
    interval_to_units,
)
from hitboard.functions.traffic import (
    NOT_FOUND,
    bytes_total,
    in_status_class,
    all_not_null,
    log_date,
    utc_time,
)
from hitboard.operators.joins import lookup_join
from hitboard.operators.parsing import REJECT_REASONS, classify_lines, parse_entries
from hitboard.operators.ranking import add_counts, with_rank
from hitboard.operators.sequences import with_position, with_previous
from hitboard.workspace import materialize

# Exclusive upper bound of each delay band. Each band starts where the previous one ends.
_DELAY_BANDS = {
    "within_minute": dt.timedelta(minutes=1),
    "within_hour": dt.timedelta(hours=1),
    "within_12_hours": dt.timedelta(hours=12),
    "within_2_days": dt.timedelta(days=2),
}


def traffic_summary(entries: DataFrame) -> DataFrame:
    """Aggregate daily hits, distinct visitors and URLs, bytes and counts by status class."""
    return entries.groupBy("day").agg(
        F.count("*").alias("hits"),
        count_distinct("visitor").alias("visitors"),
        count_distinct("url").alias("urls"),
        bytes_total(),
        count_if(col("bytes_sent") == 0).alias("zero_byte_hits"),
        *(
            count_if(in_status_class(status_class)).alias(f"hits_{status_class}xx")
            for status_class in (2, 3, 4, 5)
        ),
        (F.count("*") - count_if(col("status_code").between(200, 599))).alias(
            "hits_other"
        ),
    )


def line_quality(lines: DataFrame) -> DataFrame:
    """Count lines, duplicate deliveries and rejects by reason, per ``server_name`` and ``received_at`` date."""
    return (
        classify_lines(lines)
        .groupBy("server_name", col("received_at").cast("date").alias("received_date"))
        .agg(
            F.count("*").alias("line_count"),
            (F.count("*") - count_distinct("line_id")).alias("resent_count"),
            *(
                count_if(col("reason") == reason).alias(reason)
                for reason in REJECT_REASONS
            ),
            (F.count("reason") / F.count("*")).alias("reject_share"),
        )
    )


def detect_status_spikes(
    entries: DataFrame,
    status: int = NOT_FOUND,
    min_count: int = 5,
    factor: int = 3,
    prior_days: int = 7,
) -> DataFrame:
    """Find URLs and dates where the count of ``status`` exceeds ``factor`` times its trailing daily mean."""
    trailing_window = (
        Window.partitionBy("url")
        .orderBy(unix_date("log_date"))
        .rangeBetween(-prior_days, -1)
    )
    count = col("count")
    spikes = (
        entries.filter(
            (col("status_code") == status) & all_not_null("logged_at", "url")
        )
        .groupBy(log_date(), "url")
        .agg(F.count("*").alias("count"), count_distinct("visitor").alias("visitors"))
        .withColumn("prior_count", coalesce(F.sum(count).over(trailing_window), lit(0)))
        .filter(
            (count >= min_count) & (prior_days * count > factor * col("prior_count"))
        )
        .select("log_date", "url", "count", "prior_count", "visitors")
    )
    return with_rank(spikes, ["log_date"], name="spike_rank")


def detect_error_incidents(
    entries: DataFrame,
    bucket_width: dt.timedelta,
    min_errors: int = 3,
    min_error_rate: float = 0.1,
) -> DataFrame:
    """Find runs of consecutive time buckets where 5xx errors reach both ``min_errors`` and ``min_error_rate``.

    Each incident reports its hit, error and affected visitor counts, and the URL with the most errors.
    One pass aggregates the log into buckets, and a second reads only the errors.
    """
    bucketed = entries.filter(all_not_null("logged_at")).withColumn(
        "slot", time_bucket_index(col("logged_at"), bucket_width)
    )
    is_error = in_status_class(5)
    error_count = col("errors")
    failing_buckets = (
        bucketed.groupBy("slot")
        .agg(F.count("*").alias("hits"), count_if(is_error).alias("errors"))
        .filter(
            (error_count >= min_errors)
            & (error_count >= col("hits") * Decimal(str(min_error_rate)))
        )
    )
    # Gaps and islands: slot - position is constant within a run of consecutive buckets.
    incident_buckets = materialize(
        with_position(failing_buckets, [], ["slot"]).withColumn(
            "incident", expr("slot - position")
        )
    )
    failures = materialize(
        lookup_join(bucketed.filter(is_error), incident_buckets, ["slot"])
        .groupBy("incident", "visitor", "url")
        .count()
    )
    affected_visitors = failures.groupBy("incident").agg(
        count_distinct("visitor").alias("affected_visitors")
    )
    worst_urls = (
        add_counts(failures.filter(all_not_null("url")).drop("visitor"))
        .groupBy("incident")
        .agg(expr("min(struct(-count, url)).url AS worst_url"))
    )
    incidents = incident_buckets.groupBy("incident").agg(
        time_bucket_start(F.min("slot"), bucket_width).alias("incident_start"),
        time_bucket_start(F.max("slot") + 1, bucket_width).alias("incident_end"),
        F.sum("hits").alias("hits"),
        F.sum("errors").alias("errors"),
    )
    enriched = incidents.join(affected_visitors, "incident", "left").join(
        worst_urls, "incident", "left"
    )
    return enriched.fillna(0, ["affected_visitors"]).drop("incident")


def find_traffic_gaps(entries: DataFrame, threshold: dt.timedelta) -> DataFrame:
    """Find gaps longer than ``threshold`` between consecutive requests across the whole log.

    Such a gap can't fit inside a bucket of that width, so only each bucket's first and last timestamps are needed.
    """
    return _filter_long_gaps(
        _gaps_between_buckets(
            _time_bucket_bounds(entries, threshold, "logged_at", []), []
        ),
        threshold,
    )


def find_feed_gaps(lines: DataFrame, threshold: dt.timedelta) -> DataFrame:
    """Find gaps longer than ``threshold`` in each named server's feed, starting from its first line.

    If the server never resumes, its gap is flagged ``is_open`` and ends at the latest timestamp in the whole feed.
    """
    buckets = materialize(
        _time_bucket_bounds(lines, threshold, "received_at", ["server_name"])
    )
    server_buckets = buckets.filter(all_not_null("server_name"))
    closed_gaps = _gaps_between_buckets(server_buckets, ["server_name"]).withColumn(
        "is_open", lit(False)
    )
    last_seen = server_buckets.groupBy("server_name").agg(
        F.max("last").alias("gap_start")
    )
    open_gaps = last_seen.withColumns(
        {"gap_end": buckets.select(F.max("last")).scalar(), "is_open": lit(True)}
    )
    gaps = _filter_long_gaps(closed_gaps.unionByName(open_gaps), threshold)
    return gaps.select("server_name", "gap_start", "gap_end", "gap_seconds", "is_open")


def arrival_delays(lines: DataFrame) -> DataFrame:
    """Count valid lines per ``server_name`` by ingestion delay, measured from request to receipt.

    ``received_at`` is in UTC. ``early`` lines indicate clock skew or a wrong time zone on the server.
    """
    delay = col("received_at") - utc_time()
    band_counts = [count_if(delay < lit(dt.timedelta())).alias("early")]
    start = dt.timedelta()
    for name, end in _DELAY_BANDS.items():
        band_counts.append(
            count_if((delay >= lit(start)) & (delay < lit(end))).alias(name)
        )
        start = end
    band_counts.append(count_if(delay >= lit(start)).alias("later"))
    by_server = parse_entries(lines, "logged_at", "offset_minutes").groupBy(
        "server_name"
    )
    return by_server.agg(F.count("*").alias("line_count"), *band_counts)


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Return each duplicate ``file_name`` with ``copy_of``, the smallest name among files with the same lines.

    Files are fingerprinted by line count and two sums of 64-bit line hashes, so compression,
    line endings and line order don't matter, and the raw lines are never shuffled.
    """
    hash_sums = (
        F.sum(xxhash64(lit(seed), "value").cast("decimal(38,0)")).alias(f"sum_{seed}")
        for seed in (1, 2)
    )
    fingerprints = materialize(
        lines.groupBy("file_name").agg(F.count("*").alias("line_count"), *hash_sums)
    )
    fingerprint_columns = ["line_count", "sum_1", "sum_2"]
    canonical_files = fingerprints.groupBy(*fingerprint_columns).agg(
        F.min("file_name").alias("copy_of"), F.count("*").alias("names")
    )
    return (
        lookup_join(
            fingerprints,
            materialize(canonical_files.filter("names > 1")),
            fingerprint_columns,
        )
        .filter("file_name <> copy_of")
        .select("file_name", "copy_of", "line_count")
    )


def _time_bucket_bounds(
    df: DataFrame, width: dt.timedelta, time_column: str, group_keys: Sequence[str]
) -> DataFrame:
    return (
        df.filter(all_not_null(time_column))
        .groupBy(*group_keys, time_bucket_index(col(time_column), width).alias("slot"))
        .agg(F.min(time_column).alias("first"), F.max(time_column).alias("last"))
    )


def _gaps_between_buckets(buckets: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    return with_previous(buckets, group_keys, ["slot"]).selectExpr(
        *group_keys, "previous.last AS gap_start", "first AS gap_end"
    )


def _filter_long_gaps(gaps: DataFrame, threshold: dt.timedelta) -> DataFrame:
    duration = col("gap_end") - col("gap_start")
    return gaps.filter(duration > lit(threshold)).withColumn(
        "gap_seconds", interval_to_units(duration, SECOND)
    )
