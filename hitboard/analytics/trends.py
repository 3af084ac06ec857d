"""Rankings over time: calendar periods, rolling windows, rank changes, streaks and trending values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    explode,
    expr,
    inline,
    lit,
    row_number,
    sequence,
    struct,
    trunc,
    when,
)

from hitboard.functions.clock import hour_start, start_of_day, week_start
from hitboard.functions.traffic import all_not_null, log_date
from hitboard.operators.joins import lookup_join
from hitboard.operators.ranking import (
    add_counts,
    count_within,
    filter_top_ranked,
    with_rank,
)
from hitboard.workspace import materialize


def top_by_period(entries: DataFrame, column: str = "url", n: int = 5) -> DataFrame:
    """Return the top values per hour, week, month and overall, rolled up from one hourly aggregation."""
    hourly_groups = entries.filter(all_not_null("logged_at", column)).groupBy(
        hour_start(col("logged_at")).alias("hour"), column
    )
    date = col("hour").cast("date")
    period_starts = {
        "hour": col("hour"),
        "week": start_of_day(week_start(date)),
        "month": start_of_day(trunc(date, "month")),
        "all": lit(None).cast("timestamp_ntz"),
    }
    periods = (
        struct(lit(name).alias("period"), start.alias("period_start"))
        for name, start in period_starts.items()
    )
    counts = (
        hourly_groups.count()
        .select(inline(array(*periods)), column, "count")
        .groupBy("period", "period_start", column)
        .agg(F.sum("count").alias("count"))
    )
    return filter_top_ranked(counts, ["period", "period_start"], n, name="period_rank")


def rolling_week_top(entries: DataFrame, column: str = "url", n: int = 10) -> DataFrame:
    """Return the top values in the rolling seven-day window ending on each date with traffic."""
    daily_counts = materialize(_daily_counts(entries, column))
    rolling_counts = (
        daily_counts.select("*", _explode_day_offsets(7))
        .groupBy(date_add("log_date", "age").alias("log_date"), column)
        .agg(
            F.sum("count").alias("week_count"),
            expr("sum(if(age = 0, count, 0)) AS day_count"),
        )
    )
    top_ranked = filter_top_ranked(
        rolling_counts, ["log_date"], n, "week_count", "week_rank"
    )
    return _filter_to_active_dates(top_ranked, daily_counts).select(
        "log_date", column, "week_count", "week_rank", "day_count"
    )


def top_rank_changes(entries: DataFrame, column: str = "url", n: int = 20) -> DataFrame:
    """Classify day-over-day changes in the top ``n`` as entered, left, up, down or same.

    Neither rank is capped at ``n``, so a value that left the top ``n`` shows how far it fell.
    """
    ranked = with_rank(_daily_counts(entries, column), ["log_date"])
    top_values = materialize(
        ranked.filter(col("daily_rank") <= n).select(column).distinct()
    )
    current_rank = col("daily_rank")
    previous_rank = col("previous_rank")
    is_top_n, was_top_n = (
        coalesce(rank <= n, lit(False)) for rank in (current_rank, previous_rank)
    )
    movement = (
        when(~was_top_n, "entered")
        .when(~is_top_n, "left")
        .when(current_rank < previous_rank, "up")
        .when(current_rank > previous_rank, "down")
        .otherwise("same")
    )
    changes = (
        lookup_join(ranked, top_values, [column], "left_semi")
        .select("*", _explode_day_offsets(2))
        .groupBy(date_add("log_date", "age").alias("log_date"), column)
        .agg(
            expr("max(if(age = 0, daily_rank, NULL)) AS daily_rank"),
            expr("max(if(age = 1, daily_rank, NULL)) AS previous_rank"),
        )
        .filter(is_top_n | was_top_n)
        .withColumn("movement", movement)
    )
    return _filter_to_active_dates(changes, ranked)


def top_streaks(entries: DataFrame, column: str = "visitor", n: int = 10) -> DataFrame:
    """Find streaks of consecutive calendar dates on which a value stays in the daily top ``n``."""
    top_ranked = filter_top_ranked(_daily_counts(entries, column), ["log_date"], n)
    # Gaps and islands: the date minus its row number is constant within a streak.
    streak_key = date_sub(
        "log_date", row_number().over(Window.partitionBy(column).orderBy("log_date"))
    )
    return (
        top_ranked.withColumn("run", streak_key)
        .groupBy(column, "run")
        .agg(
            F.min("log_date").alias("first_date"),
            F.max("log_date").alias("last_date"),
            count("*").cast("int").alias("streak_days"),
            F.min("daily_rank").alias("best_rank"),
            F.sum("count").alias("hits"),
        )
        .drop("run")
    )


def top_trending(
    entries: DataFrame,
    column: str = "url",
    n: int = 10,
    lookback_days: int = 7,
    min_surprise: float = 0.0,
) -> DataFrame:
    """Return the values that most exceed their ``expected`` count on each date.

    ``expected`` is based on the value's share of traffic in the previous ``lookback_days``.
    ``surprise`` is the excess in standard deviations of a Poisson count, so neither high-traffic
    dates nor normal variance in high-volume values dominate the ranking. Every value above its
    expected count is ranked, unless it scores below ``min_surprise``. Dates without prior traffic
    produce no rows.
    """
    daily_counts = materialize(_daily_counts(entries, column))

    def with_prior_count(counts: DataFrame, *keys: str) -> DataFrame:
        return (
            counts.select("*", _explode_day_offsets(lookback_days + 1))
            .groupBy(date_add("log_date", "age").alias("log_date"), *keys)
            .agg(
                expr("sum(if(age = 0, count, 0)) AS count"),
                expr("sum(if(age > 0, count, 0)) AS prior_count"),
            )
        )

    totals = with_prior_count(add_counts(daily_counts.drop(column))).toDF(
        "log_date", "hits", "prior_hits"
    )
    trending = (
        lookup_join(
            with_prior_count(daily_counts, column),
            materialize(totals.filter("prior_hits > 0")),
            ["log_date"],
        )
        .filter(
            "cast(count AS decimal(19)) * prior_hits > cast(prior_count AS decimal(19)) * hits"
        )
        .selectExpr(
            "log_date", column, "count", "prior_count / prior_hits * hits AS expected"
        )
        .withColumn("surprise", expr("(count - expected) / sqrt(expected + 1)"))
        .filter(col("surprise") >= min_surprise)
    )
    return filter_top_ranked(trending, ["log_date"], n, "surprise", "trend_rank")


def _daily_counts(entries: DataFrame, column: str) -> DataFrame:
    return count_within(
        entries.filter(all_not_null("logged_at", column)).select(log_date(), column),
        column,
        "log_date",
    )


def _explode_day_offsets(window_days: int) -> Column:
    """Explode each row into offsets 0 to ``window_days - 1``, one per rolling window that includes it."""
    return explode(sequence(lit(0), lit(window_days - 1))).alias("age")


def _filter_to_active_dates(df: DataFrame, daily_counts: DataFrame) -> DataFrame:
    return df.join(daily_counts.select("log_date").distinct(), "log_date", "left_semi")
