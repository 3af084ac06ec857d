"""Daily top-N rankings by additional metrics and at a finer grain than the main report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    when,
)

from hitboard.functions.clock import day_key
from hitboard.functions.traffic import bytes_total, all_not_null, utc_time
from hitboard.operators.joins import lookup_join
from hitboard.operators.parsing import parse_entries
from hitboard.operators.ranking import (
    count_by_columns,
    with_rank_in_population,
    filter_top_ranked,
)
from hitboard.workspace import materialize


def top_by_bytes(entries: DataFrame, column: str = "visitor", n: int = 10) -> DataFrame:
    """Return each day's top ``column`` values by bytes sent, along with their rank by hits."""
    totals = materialize(
        entries.filter(all_not_null("day", column))
        .groupBy("day", column)
        .agg(bytes_total(), count("*").alias("hits"))
    )
    top_consumers = filter_top_ranked(totals, ["day"], n, "bytes_total", "bytes_rank")
    ranked = with_rank_in_population(
        top_consumers, totals, ["day"], "hits", "hits_rank"
    )
    return ranked.select(
        "day", column, "bytes_total", "bytes_rank", "hits", "hits_rank"
    )


def top_by_unique_visitors(entries: DataFrame, n: int = 10) -> DataFrame:
    """Return each day's top URLs by distinct visitors, so one high-volume visitor can't inflate a rank."""
    url_stats = (
        entries.filter(all_not_null("day", "url", "visitor"))
        .groupBy("day", "url")
        .agg(count_distinct("visitor").alias("visitors"), count("*").alias("hits"))
    )
    return filter_top_ranked(url_stats, ["day"], n, "visitors")


def top_visitors_per_top_url(
    entries: DataFrame, n_urls: int = 5, n_visitors: int = 3
) -> DataFrame:
    """Return the top visitors for each day's top URLs, with their ``share`` of the URL's hits.

    The top URLs are computed first, so visitor counts are aggregated only for those URLs.
    """
    hits = entries.filter(all_not_null("day", "url", "visitor")).select(
        "day", "url", "visitor"
    )
    url_counts = hits.groupBy("day", "url").agg(count("*").alias("url_count"))
    top_urls = materialize(
        filter_top_ranked(url_counts, ["day"], n_urls, "url_count", "url_rank")
    )
    visitor_counts = (
        lookup_join(hits, top_urls, ["day", "url"])
        .groupBy(*top_urls.columns, "visitor")
        .agg(count("*").alias("visitor_count"))
    )
    top_visitors = filter_top_ranked(
        visitor_counts, ["day", "url"], n_visitors, "visitor_count", "visitor_rank"
    )
    return top_visitors.withColumn("share", col("visitor_count") / col("url_count"))


def concentration(
    entries: DataFrame, columns: tuple[str, ...] = ("url", "visitor"), n: int = 10
) -> DataFrame:
    """Compute the daily traffic share of the top ``n`` values and the size of the long tail.

    All metrics are derived from a histogram of hit counts, which avoids sorting individual values.
    """
    histogram = (
        count_by_columns(entries, columns)
        .filter(all_not_null("day", "item"))
        .groupBy("day", "side", "count")
        .agg(count("*").alias("tied"), F.sum("count").alias("hits"))
    )
    daily_window = Window.partitionBy("day", "side")
    preceding_window = daily_window.orderBy(desc("count")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_hits = coalesce(F.sum("hits").over(preceding_window), lit(0))
    cumulative = histogram.select(
        "*",
        coalesce(F.sum("tied").over(preceding_window), lit(0)).alias("values_above"),
        # Scale by 5 so the 80% threshold is compared exactly, using integer arithmetic.
        (4 * F.sum("hits").over(daily_window) - 5 * preceding_hits).alias("missing"),
    )
    values_needed = expr(
        "if(missing > 0, least(tied, (missing - 1) div (5 * count) + 1), 0)"
    )
    return cumulative.groupBy("day", "side").agg(
        F.sum("hits").alias("hits"),
        F.sum("tied").alias("distinct_values"),
        expr("sum(if(count = 1, tied, 0)) AS single_hit_values"),
        (
            F.sum(when(col("values_above") < n, col("hits")).otherwise(0))
            / F.sum("hits")
        ).alias("top_share"),
        F.sum(values_needed).alias("values_for_80"),
    )


def top_by_utc_day(lines: DataFrame, n: int = 10) -> DataFrame:
    """Return the top URLs per UTC day. ``shifted_count`` is the number of hits with a different local date."""
    counts = (
        parse_entries(lines, "logged_at", "offset_minutes")
        .select(
            utc_time().cast("date").alias("utc_date"),
            col("logged_at").cast("date").alias("local_date"),
            "url",
        )
        .groupBy("utc_date", "url")
        .agg(
            count("*").alias("count"),
            expr("count_if(local_date <> utc_date) AS shifted_count"),
        )
    )
    top_urls = filter_top_ranked(counts, ["utc_date"], n)
    return top_urls.select(
        day_key(col("utc_date")).alias("utc_day"),
        "url",
        "count",
        "shifted_count",
        "daily_rank",
    )


def top_by_server(entries: DataFrame, n: int = 5) -> DataFrame:
    """Return the daily top URLs per ``server_name``, along with their site-wide count and rank."""
    server_counts = materialize(entries.groupBy("server_name", "day", "url").count())
    site_counts = materialize(
        server_counts.groupBy("day", "url").agg(F.sum("count").alias("site_count"))
    )
    top_urls = filter_top_ranked(
        server_counts, ["server_name", "day"], n, name="server_rank"
    )
    joined = lookup_join(site_counts, materialize(top_urls), ["day", "url"])
    return with_rank_in_population(
        joined, site_counts, ["day"], "site_count", "site_rank"
    ).select(*top_urls.columns, "site_count", "site_rank")
