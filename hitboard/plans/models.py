"""Model plans. Predictive models are trained on earlier data and evaluated on a later holdout set."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hitboard.analytics.navigation import page_transitions
from hitboard.analytics.report import top_report
from hitboard.functions.clock import timestamp_ntz_literal
from hitboard.functions.traffic import is_page_view
from hitboard.models import (
    anomalies,
    forecast,
    next_page,
    recommendations,
    robots,
    segments,
)
from hitboard.plans.inputs import read_stored_entries
from hitboard.sinks.console import print_notice
from hitboard.sources.tables import read_table
from hitboard.workspace import materialize

ENTRIES_HELD_OUT_FROM = dt.datetime(2024, 2, 19)
LABELS_HELD_OUT_FROM = dt.date(2024, 3, 11)


def robot_visitor_scores(
    spark: SparkSession, data_dir: str, *, held_out_from: dt.date = LABELS_HELD_OUT_FROM
) -> DataFrame:
    """Score each visitor's likelihood of being a robot with a model trained on labelled visitors."""
    labels = read_table(spark, data_dir, "visitor_labels")
    is_held_out = col("reviewed_on") >= held_out_from
    features = materialize(
        robots.build_visitor_features(read_stored_entries(spark, data_dir))
    )
    scores = robots.score_robots(features, labels.filter(~is_held_out))
    print_notice(
        "Robot scores on the held-out labels",
        robots.evaluate_robot_scores(scores, labels.filter(is_held_out)),
    )
    return scores


def daily_top_report_without_robots(
    spark: SparkSession, data_dir: str, *, n: int = 5
) -> DataFrame:
    """Build the daily top-N report, excluding labelled and predicted robots from both rankings."""
    human_entries = robots.filter_out_robots(
        read_stored_entries(spark, data_dir),
        read_table(spark, data_dir, "visitor_labels"),
    )
    return top_report(human_entries, n)


def visitor_segments(
    spark: SparkSession, data_dir: str, *, kinds: int = 5, min_hits: int = 5
) -> DataFrame:
    """Cluster visitors with at least ``min_hits`` hits into ``kinds`` segments by usage pattern."""
    return segments.segment_visitors(
        read_stored_entries(spark, data_dir), kinds, min_hits
    )


def hourly_traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    held_out_from: dt.datetime = ENTRIES_HELD_OUT_FROM,
    days: int = 7,
) -> DataFrame:
    """Forecast hourly hits for ``days`` days and return them alongside the actual counts."""
    return forecast.forecast_hourly_hits(
        read_stored_entries(spark, data_dir), held_out_from.date(), days
    )


def next_page_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    guesses: int = 3,
    held_out_from: dt.datetime = ENTRIES_HELD_OUT_FROM,
) -> DataFrame:
    """Predict the most likely next pages, returning up to ``guesses`` predictions per page."""
    transitions = page_transitions(read_stored_entries(spark, data_dir))
    is_held_out = col("logged_at") >= timestamp_ntz_literal(held_out_from)
    counts = materialize(
        transitions.groupBy(
            "from_url", "to_url", is_held_out.alias("is_held_out")
        ).count()
    )
    predictions = materialize(
        next_page.predict_next_pages(counts.filter("NOT is_held_out"), guesses)
    )
    metrics = next_page.evaluate_predictions(predictions, counts.filter("is_held_out"))
    print_notice("Next pages on the held-out moves", metrics)
    return predictions


def page_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = 5,
    skip_top: int = 50,
    held_out_from: dt.datetime = ENTRIES_HELD_OUT_FROM,
) -> DataFrame:
    """Recommend ``n`` unseen pages per visitor based on similar visitors, excluding the ``skip_top`` most popular."""
    page_views = read_stored_entries(spark, data_dir).filter(is_page_view())
    is_held_out = col("logged_at") >= timestamp_ntz_literal(held_out_from)
    recommended_pages = materialize(
        recommendations.recommend_pages(page_views.filter(~is_held_out), n, skip_top)
    )
    metrics = recommendations.evaluate_recommendations(
        recommended_pages, page_views.filter(is_held_out)
    )
    print_notice("Recommendations on the held-out views", metrics)
    return recommended_pages


def unusual_visitor_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect visitors with anomalous daily activity, such as scanners, scrapers and runaway clients."""
    return anomalies.unusual_days(read_stored_entries(spark, data_dir))
