"""Hourly traffic forecasting for capacity planning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    date_add,
    expr,
    least,
    lit,
    percentile,
    posexplode,
    sqrt,
    try_divide,
    weekday,
    when,
)

from hitboard.functions.clock import HOUR, start_of_day


def forecast_hourly_hits(
    entries: DataFrame, start: dt.date, days: int = 7
) -> DataFrame:
    """Return hourly ``forecast_hits`` and ``actual_hits`` for ``days`` days beginning at ``start``.

    The forecast is the weekday's median total times the hour's mean share of daily traffic, with
    separate shares for weekends. Both are estimated from all dates with traffic before ``start``.
    Shares are clipped to the interquartile range before averaging, which suppresses outages and spikes
    and, unlike a median, still works when most hours are empty. Each date is weighted by the square
    root of its hits, capped at a median date's weight, so sparse dates from bad timestamps have little effect.
    """
    date_window = Window.partitionBy("date")
    weekday_window = Window.partitionBy(weekday("date"))
    hour_window = Window.partitionBy(F.hour("hour_start"))
    hour_day_type_window = Window.partitionBy(
        F.hour("hour_start"), weekday("date") >= 5
    )

    def weighted_mean_share(window: WindowSpec) -> Column:
        return F.sum(col("share") * col("weight")).over(window) / F.sum("weight").over(
            window
        )

    share, weight = col("share"), col("weight")
    past_total = when(col("is_past"), F.sum("actual_hits").over(date_window))
    q1, q3 = (
        percentile(share, quartile, weight).over(hour_day_type_window)
        for quartile in (0.25, 0.75)
    )
    # Fall back to all days when a weekday or day type has no history.
    median_total = percentile("total", 0.5, weight)
    level = coalesce(
        median_total.over(weekday_window), median_total.over(hour_window), lit(0.0)
    )
    shape = coalesce(
        weighted_mean_share(hour_day_type_window), weighted_mean_share(hour_window)
    )
    normalized_share = coalesce(
        try_divide("shape", F.sum("shape").over(date_window)), lit(1 / 24)
    )
    return (
        _count_hourly_hits(entries, start, days)
        .withColumn("total", past_total)
        .withColumns(
            {"share": expr("actual_hits / total"), "weight": ceil(sqrt("total"))}
        )
        .withColumn(
            "weight",
            when(
                col("is_past"),
                least(weight, ceil(sqrt(median_total.over(hour_window)))),
            ),
        )
        .withColumn("share", when(share < q1, q1).when(share > q3, q3).otherwise(share))
        .withColumns({"level": level, "shape": shape})
        .filter("NOT is_past")
        .select(
            "hour_start",
            "actual_hits",
            (col("level") * normalized_share).alias("forecast_hits"),
        )
    )


def _count_hourly_hits(entries: DataFrame, start: dt.date, days: int) -> DataFrame:
    """Count hits per hour, zero-filled to 24 rows for each past date with traffic and each forecast date."""
    date = col("logged_at").cast("date").alias("date")
    hits = entries.filter(date < start + dt.timedelta(days)).select(
        date, F.hour("logged_at").alias("hour")
    )
    forecast_dates = entries.sparkSession.range(days).select(
        date_add(lit(start), col("id").cast("int")).alias("date")
    )
    hourly_counts = array(*(count_if(col("hour") == hour) for hour in range(24)))
    return (
        hits.unionByName(forecast_dates, allowMissingColumns=True)
        .groupBy("date")
        .agg(hourly_counts.alias("by_hour"))
        .select("date", posexplode("by_hour").alias("hour", "actual_hits"))
        .withColumn("hour_start", start_of_day(col("date")) + col("hour") * lit(HOUR))
        .withColumn("is_past", col("date") < start)
    )
