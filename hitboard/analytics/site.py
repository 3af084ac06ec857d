"""Traffic by site structure: paths, searches, directories, sections, redirects and broken links."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    max_by,
    octet_length,
    replace,
    sequence,
    struct,
    when,
)

from hitboard.functions.clock import week_start
from hitboard.functions.log_line import referrer_host, referring_page
from hitboard.functions.text import with_pushdown_barrier
from hitboard.functions.traffic import NOT_FOUND, bytes_total, all_not_null
from hitboard.functions.urls import url_directory, normalized_path, search_term
from hitboard.operators.as_of import count_as_of
from hitboard.operators.graphs import resolve_chains
from hitboard.operators.parsing import parse_entries
from hitboard.operators.ranking import count_within, filter_top_ranked, with_rank


def top_paths(entries: DataFrame, n: int = 20) -> DataFrame:
    """Return each day's top normalized paths. ``spellings`` is the number of raw URL variants per path.

    URLs are aggregated first, so each is normalized once per day rather than once per hit.
    """
    path_counts = (
        count_within(entries.filter(all_not_null("day", "url")), "url")
        .groupBy("day", normalized_path(col("url")).alias("path"))
        .agg(F.sum("count").alias("count"), count("*").alias("spellings"))
    )
    return filter_top_ranked(path_counts, ["day"], n)


def top_searches(
    entries: DataFrame, query_param: str = "q", n: int = 20, min_visitors: int = 1
) -> DataFrame:
    """Return each week's top search terms by distinct visitors.

    Increase ``min_visitors`` when publishing results, since a term used by a single visitor may be private.
    """
    url = col("url")
    term_counts = (
        entries.filter(
            all_not_null("logged_at", "visitor") & url.contains(f"{query_param}=")
        )
        .withColumn("term", with_pushdown_barrier(search_term(url, query_param)))
        .filter("term <> ''")
        .groupBy(week_start(col("logged_at").cast("date")).alias("week"), "term")
        .agg(count_distinct("visitor").alias("visitors"), count("*").alias("searches"))
    )
    return filter_top_ranked(
        term_counts.filter(col("visitors") >= min_visitors),
        ["week"],
        n,
        "visitors",
        "week_rank",
    )


def roll_up_directories(entries: DataFrame) -> DataFrame:
    """Aggregate hits, distinct visitors and bytes for each directory, including its subdirectories."""
    directory_totals = (
        entries.filter(col("url").startswith("/"))
        .groupBy(url_directory(col("url")).alias("folder"), "visitor")
        .agg(count("*").alias("hits"), bytes_total())
    )
    slash_count = octet_length("folder") - octet_length(replace("folder", lit("/")))
    return (
        directory_totals.withColumn("depth", explode(sequence(lit(0), slash_count - 1)))
        .groupBy(
            expr("substring_index(folder, '/', depth + 1) || '/'").alias("directory"),
            "depth",
        )
        .agg(
            F.sum("hits").alias("hits"),
            count_distinct("visitor").alias("visitors"),
            F.sum("bytes_total").alias("bytes_total"),
        )
    )


def rank_sections(entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rank sections by hits per date, attributing each hit to the URL's section as of the request time."""
    section = when(~col("is_live"), "(withdrawn)").otherwise(
        coalesce("section_name", lit("(none)"))
    )
    revisions = catalog.groupBy("url", col("valid_from").alias("moment")).agg(
        max_by(section, "revision_id").alias("revision")
    )
    hits = entries.filter(all_not_null("logged_at", "url")).select(
        "url", col("logged_at").alias("moment")
    )
    section_counts = (
        count_as_of(hits, revisions, "url")
        .groupBy(
            col("date").alias("log_date"),
            coalesce("revision", lit("(unlisted)")).alias("section_name"),
        )
        .agg(F.sum("count").alias("count"), count_distinct("url").alias("urls"))
    )
    return with_rank(section_counts, ["log_date"])


def find_unrequested_urls(entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return catalog URLs that are live in their latest revision but never appear in the log."""
    live_urls = (
        catalog.groupBy("url")
        .agg(
            F.max(struct("valid_from", "revision_id", "is_live", "section_name")).alias(
                "latest"
            )
        )
        .filter("latest.is_live")
        .select("url", "latest.section_name", "latest.valid_from")
    )
    return live_urls.join(entries.select("url").distinct(), "url", "left_anti")


def rank_resolved_urls(entries: DataFrame, redirects: DataFrame) -> DataFrame:
    """Rank URLs across the whole log, attributing each hit to the final target of its redirect chain.

    Only the latest rule for each URL applies. A URL that leads into a redirect loop keeps its own hits.
    """
    active_redirects = (
        redirects.filter(all_not_null("new_url"))
        .groupBy(col("old_url").alias("src"))
        .agg(max_by("new_url", "rule_id").alias("dst"))
    )
    resolved_counts = (
        entries.filter(all_not_null("url"))
        .groupBy(col("url").alias("src"))
        .count()
        .join(resolve_chains(active_redirects), "src", "left")
        .groupBy(coalesce("dst", "src").alias("final_url"))
        .agg(
            F.sum("count").alias("hits"),
            expr("sum(if(hops IS NULL, 0, count)) AS redirected_hits"),
            expr("int(coalesce(max(hops), 0)) AS max_hops"),
        )
    )
    return with_rank(resolved_counts, [], "hits", "overall_rank")


def find_broken_links(lines: DataFrame, internal_hosts: Collection[str]) -> DataFrame:
    """Return each ``referring_page`` and ``url`` pair that resulted in a 404, ranked by distinct visitors.

    ``is_internal`` flags pages on ``internal_hosts`` (must be lowercase), whose links the site owner can fix.
    """
    trailer = col("trailer")
    # Prefilter the raw text for the status code to avoid parsing most lines.
    candidate_lines = lines.filter(col("value").contains(f'" {NOT_FOUND} '))
    broken_links = (
        parse_entries(candidate_lines, "trailer")
        .filter(col("status_code") == NOT_FOUND)
        .withColumn("referring_page", with_pushdown_barrier(referring_page(trailer)))
        .filter("referring_page <> ''")
        .groupBy(
            "url",
            "referring_page",
            referrer_host(trailer).isin(*internal_hosts).alias("is_internal"),
        )
        .agg(
            count("*").alias("hits"),
            count_distinct("visitor").alias("visitors"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
    return with_rank(broken_links, [], "visitors", "link_rank")
