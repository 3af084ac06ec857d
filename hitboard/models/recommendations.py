"""Recommendations of unread long-tail pages, based on what similar visitors read.

Visitors are considered similar when they read the same site section (top-level directory). A page's
score for a visitor is the fraction of the section's readers who read it, times the number of pages
the visitor read in that section. Pages from other sections rank next, by unique visitor count.

The top n are exact without scoring every visitor-page pair: if a visitor has read k candidates in a
ranked list, its first k + n entries contain enough unread ones, so the cost is linear in the input size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    regexp_extract,
    sequence,
)

from hitboard.operators.joins import lookup_join
from hitboard.operators.ranking import collect_top_n, with_rank
from hitboard.operators.sequences import with_position
from hitboard.workspace import materialize


def recommend_pages(
    views: DataFrame, n: int = 5, skip_top: int = 50, min_known: int = 2
) -> DataFrame:
    """Recommend up to ``n`` unread candidates, best first, to visitors with ``known_pages >= min_known``.

    Candidates are the pages ranked outside the top ``skip_top`` by unique visitor count.
    """
    distinct_views = materialize(views.select("visitor", "url").distinct())
    ranked = with_rank(
        distinct_views.groupBy("url").agg(count("*").alias("audience")),
        [],
        "audience",
        "rank",
    )
    candidates = ranked.filter(col("rank") > skip_top)
    # Rank each page both within its section and site-wide, where ``part`` is null.
    sections = explode(array(_top_level_directory(col("url")), lit(None))).alias("part")
    section_rankings = materialize(
        with_position(candidates.select("*", sections), ["part"], ["rank", "url"])
    )

    interests = materialize(
        lookup_join(distinct_views, candidates, ["url"], "left")
        .select("visitor", "rank", sections)
        .groupBy("visitor", "part")
        .agg(count("*").alias("pages_read"), count("rank").alias("known_pages"))
    )
    reader_counts = materialize(
        interests.groupBy("part").agg(count("*").alias("readers"))
    )
    visitors = interests.filter(
        col("part").isNull() & (col("known_pages") >= min_known)
    )
    visitors = visitors.select("visitor", "known_pages")

    positions = lookup_join(
        interests.join(visitors, "visitor", "left_semi"), reader_counts, ["part"]
    ).withColumn(
        "position", explode(sequence(lit(1).cast("bigint"), col("known_pages") + n))
    )
    unread = (
        lookup_join(positions, section_rankings, ["part", "position"])
        .groupBy("visitor", "url")
        .agg(
            expr("max(if(part IS NULL, 0, pages_read * audience / readers)) AS score"),
            F.max("audience").alias("audience"),
        )
        .join(distinct_views, ["visitor", "url"], "left_anti")
    )
    top_pages = collect_top_n(
        unread, "visitor", "url", ["score", "audience"], n, "recommended"
    )
    return visitors.join(top_pages, "visitor", "left").withColumn(
        "recommended", coalesce("recommended", array())
    )


def evaluate_recommendations(
    recommendations: DataFrame, holdout_views: DataFrame
) -> DataFrame:
    """Return one row with the number of ``visitors`` in both inputs and the fraction who viewed a recommended page."""
    suggested = recommendations.select(
        "visitor", explode("recommended").alias("url"), lit(True).alias("followed")
    )
    outcomes = (
        holdout_views.select("visitor", "url")
        .distinct()
        .join(suggested, ["visitor", "url"], "left")
        .groupBy("visitor")
        .agg((count("followed") > 0).alias("success"))
        .join(recommendations, "visitor", "left_semi")
    )
    return outcomes.selectExpr(
        "count(*) AS visitors", "avg(int(success)) AS success_rate"
    )


def _top_level_directory(url: Column) -> Column:
    return regexp_extract(url, "^/([^/]*)/", 1)
