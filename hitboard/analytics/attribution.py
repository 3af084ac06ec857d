"""Last-touch attribution of downloads to external referrers."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, try_divide, when

from hitboard.functions.clock import MINUTE, time_bucket_index
from hitboard.functions.log_line import referrer_host
from hitboard.functions.text import with_pushdown_barrier
from hitboard.functions.traffic import all_not_null, utc_time
from hitboard.operators.parsing import parse_entries
from hitboard.workspace import materialize

_BUCKET_WIDTH = 10 * MINUTE


def attribute_downloads(
    lines: DataFrame,
    internal_hosts: Collection[str],
    url_prefix: str,
    lookback: dt.timedelta,
) -> DataFrame:
    """Count referrals, attributed downloads and the distinct visitors for each, per external ``referrer_host``.

    A download is a successful GET of a URL starting with ``url_prefix``. It is attributed to the visitor's
    latest referral within ``lookback`` (UTC, inclusive bounds). Timestamp ties are broken by the
    largest ``line_id``. Unattributed downloads are reported under a null host.
    """
    host, value = col("host"), col("value")
    referral = when(
        ~host.isin("", *internal_hosts), struct(utc_time().alias("at"), "line_id", host)
    )
    is_download = expr("request = 'GET' AND status_code = 200") & col("url").startswith(
        url_prefix
    )
    # Prefilter the raw text for downloads and referrers to avoid parsing most lines.
    candidate_lines = lines.filter(
        value.contains(url_prefix) | value.contains(' "http')
    )
    events = materialize(
        parse_entries(candidate_lines, "logged_at", "offset_minutes", "trailer")
        .withColumn("host", with_pushdown_barrier(referrer_host(col("trailer"))))
        .select(
            "visitor",
            utc_time().alias("at"),
            referral.alias("arrival"),
            is_download.alias("is_download"),
        )
        .filter("is_download OR arrival IS NOT NULL")
    )
    attributed_host = when(
        expr("at - latest.at") <= lit(lookback), col("latest.host")
    ).alias("referrer_host")
    downloads = (
        _with_latest_referral(events)
        .filter("is_download")
        .select(attributed_host, "visitor", "is_download")
    )
    referrals = events.filter(all_not_null("arrival")).selectExpr(
        "arrival.host", "visitor", "false"
    )
    return (
        downloads.union(referrals)
        .groupBy("referrer_host", "visitor")
        .agg(
            expr("count_if(NOT is_download) AS arrivals"),
            expr("count_if(is_download) AS downloads"),
        )
        .groupBy("referrer_host")
        .agg(
            expr("sum(arrivals) AS arrivals"),
            expr("count_if(arrivals > 0) AS visitors"),
            expr("sum(downloads) AS downloads"),
            expr("count_if(downloads > 0) AS downloaders"),
        )
        .withColumn("conversion", try_divide("downloaders", "visitors"))
    )


def _with_latest_referral(events: DataFrame) -> DataFrame:
    """Add the visitor's ``latest`` referral as of each event, without sorting any visitor's full history.

    Events are sorted only within short time buckets. Each bucket is seeded with the latest prior
    referral, computed from one summary row per bucket.
    """
    events = events.withColumn("slot", time_bucket_index(col("at"), _BUCKET_WIDTH))
    prior_buckets_window = (
        Window.partitionBy("visitor")
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        events.groupBy("visitor", "slot")
        .agg(F.max("arrival").alias("arrival"))
        .withColumn("arrival", F.max("arrival").over(prior_buckets_window))
        .filter(all_not_null("arrival"))
        .withColumn("at", col("arrival.at"))
    )
    running_window = Window.partitionBy("visitor", "slot").orderBy("at")
    seeded_events = events.unionByName(seed_rows, allowMissingColumns=True)
    return seeded_events.withColumn("latest", F.max("arrival").over(running_window))
