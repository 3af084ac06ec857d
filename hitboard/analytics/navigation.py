"""Clickstream analytics: page transitions, PageRank, click depth and co-viewed pages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from hitboard.functions.traffic import is_page_view, log_date
from hitboard.operators.cooccurrence import find_top_cooccurrences
from hitboard.operators.graphs import page_rank, shortest_paths
from hitboard.operators.ranking import filter_top_ranked
from hitboard.operators.sequences import with_previous
from hitboard.operators.sessions import MAX_PAUSE


def page_transitions(
    entries: DataFrame, session_timeout: dt.timedelta = MAX_PAUSE
) -> DataFrame:
    """Return transitions between different pages within a session: ``from_url``, ``to_url``, ``logged_at``."""
    page_views = entries.filter(is_page_view()).select(
        "visitor", "logged_at", "entry_id", "url"
    )
    gap = col("logged_at") - col("previous.logged_at")
    return (
        with_previous(page_views, ["visitor"], ["logged_at", "entry_id"])
        .filter((col("previous.url") != col("url")) & (gap <= lit(session_timeout)))
        .selectExpr("previous.url AS from_url", "url AS to_url", "logged_at")
    )


def top_transitions(entries: DataFrame, n: int = 10) -> DataFrame:
    """Return the most frequent transitions per date. Those spanning midnight count toward the later date."""
    return filter_top_ranked(
        page_transitions(entries).groupBy(log_date(), "from_url", "to_url").count(),
        ["log_date"],
        n,
    )


def compute_page_rank(entries: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each page's PageRank ``score``, using transition counts as edge weights."""
    return page_rank(_build_weighted_edges(entries), damping).withColumnRenamed(
        "node", "url"
    )


def click_depth(entries: DataFrame, home_url: str = "/") -> DataFrame:
    """Return each viewed page's shortest-path depth from ``home_url`` and its predecessor, or nulls if unreachable."""
    source_node = entries.sparkSession.range(1, numPartitions=1).select(
        lit(home_url).alias("node")
    )
    paths = shortest_paths(_build_weighted_edges(entries), source_node).selectExpr(
        "node AS url", "depth", "via AS via_url"
    )
    view_counts = (
        entries.filter(is_page_view()).groupBy("url").agg(count("*").alias("views"))
    )
    return view_counts.join(paths, "url", "left").select(
        "url", "depth", "via_url", "views"
    )


def top_co_viewed_pages(
    entries: DataFrame, n: int = 5, min_cooccurrences: int = 2
) -> DataFrame:
    """For each page, return the pages most often viewed by the same visitor on the same date."""
    page_views = entries.filter(is_page_view()).select("visitor", log_date(), "url")
    return find_top_cooccurrences(
        page_views, ["visitor", "log_date"], "url", n, min_cooccurrences
    ).selectExpr(
        "item AS url",
        "partner AS other_url",
        "shared AS shared_baskets",
        "shared / baskets AS confidence",
        "rank AS pair_rank",
    )


def _build_weighted_edges(entries: DataFrame) -> DataFrame:
    transitions = page_transitions(entries).selectExpr(
        "from_url AS src", "to_url AS dst"
    )
    return transitions.groupBy("src", "dst").agg(count("*").alias("weight"))
