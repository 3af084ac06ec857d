"""Unsupervised anomaly detection on daily visitor activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from hitboard.functions.clock import MINUTE, time_bucket_index
from hitboard.functions.traffic import bytes_total, is_error, all_not_null, log_date
from hitboard.functions.urls import is_page
from hitboard.workspace import materialize

# Maps each anomaly type to its SQL expression and the minimum spread used for scaling.
# Ratios are smoothed by adding ten hits to the denominator, so low-traffic days don't look extreme.
SIGNALS = {
    "scanning": ("error_hits / (hits + 10)", 0.1),
    "scraping": ("greatest(2 * pages - hits, 0) / (hits + 10)", 0.1),
    "repeating": ("(top_url_hits - 1) / (hits + 10)", 0.1),
    "polling": ("head_hits / (hits + 10)", 0.15),
    "bursting": ("ln(peak_minute_hits)", 0.7),
    "volume": ("ln(hits)", 1.0),
    "bandwidth": ("log1p(bytes_total)", 2.0),
}


def aggregate_visitor_days(entries: DataFrame) -> DataFrame:
    """Aggregate the metrics used by ``SIGNALS`` per ``visitor`` and ``log_date``.

    Grouping sets count by URL and by minute in one pass; a second aggregation rolls both up to the day.
    """
    group_keys = ["visitor", "log_date"]
    minute = time_bucket_index(col("logged_at"), MINUTE).alias("minute")
    is_url_group = col("minute").isNull()
    sum_cols = ("hits", "error_hits", "head_hits", "bytes_total")
    return (
        entries.filter(all_not_null("visitor", "logged_at"))
        .select("*", log_date(), minute)
        .groupingSets(
            [[*group_keys, "url"], [*group_keys, "minute"]],
            *group_keys,
            "url",
            "minute",
        )
        .agg(
            count("*").alias("hits"),
            count_if(is_error()).alias("error_hits"),
            count_if(col("request") == "HEAD").alias("head_hits"),
            bytes_total(),
        )
        .groupBy(*group_keys)
        .agg(
            *(F.sum(when(is_url_group, col(name))).alias(name) for name in sum_cols),
            count_if(is_page(col("url"))).alias("pages"),
            F.max(when(is_url_group, col("hits"))).alias("top_url_hits"),
            F.max(when(~is_url_group, col("hits"))).alias("peak_minute_hits"),
        )
    )


def unusual_days(entries: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Return the rows of ``aggregate_visitor_days`` with an ``anomaly_score`` of at least ``threshold``.

    Each signal's baseline is its median and 95th percentile over all visitor days, which are robust
    to outliers. The score is a day's largest deviation above a median, scaled by the spread between
    the two, and ``reason`` names that signal. Comparing ``unusual_days`` to ``active_days``
    distinguishes a long-running proxy or monitor from a visitor whose behavior changed.
    """
    visitor_days = materialize(aggregate_visitor_days(entries))
    baselines = visitor_days.selectExpr(
        *(
            f"percentile_approx({expr}, array(0.5, 0.95), 10000) AS {name}"
            for name, (expr, _) in SIGNALS.items()
        )
    ).first()
    signal_scores = []
    for name, (expr, min_spread) in SIGNALS.items():
        median, p95 = baselines[name] or (0.0, 0.0)
        score = (F.expr(expr) - median) / max(p95 - median, min_spread)
        signal_scores.append(
            struct(score.alias("anomaly_score"), lit(name).alias("reason"))
        )

    is_anomaly = col("anomaly_score") >= threshold
    visitor_window = Window.partitionBy("visitor")
    return (
        visitor_days.select("*", inline(array(greatest(*signal_scores))))
        .withColumns(
            {
                "unusual_days": count_if(is_anomaly).over(visitor_window),
                "active_days": count("*").over(visitor_window),
            }
        )
        .filter(is_anomaly)
    )
