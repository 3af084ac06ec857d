"""Audience analytics: traffic sources, visitor retention and identity resolution."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    struct,
)

from hitboard.functions import hosts
from hitboard.functions.clock import week_start
from hitboard.functions.log_line import (
    user_agent_product,
    extract_user_agent,
    referrer_host,
)
from hitboard.functions.text import with_pushdown_barrier
from hitboard.functions.traffic import is_authenticated, all_not_null, log_date
from hitboard.operators.graphs import connected_components
from hitboard.operators.joins import lookup_join
from hitboard.operators.parsing import parse_entries
from hitboard.operators.ranges import lookup_best_range
from hitboard.operators.ranking import (
    count_within,
    with_rank_in_population,
    filter_top_ranked,
)
from hitboard.workspace import materialize


def top_referrers(
    lines: DataFrame, internal_hosts: Collection[str], n: int = 10
) -> DataFrame:
    """Return each day's top external referrers by request count. ``internal_hosts`` must be lowercase."""
    lines_with_referrer = lines.filter(col("value").contains(' "http'))
    counts = (
        parse_entries(lines_with_referrer, "trailer")
        .select(
            "day",
            with_pushdown_barrier(referrer_host(col("trailer"))).alias("referrer_host"),
        )
        .filter(~col("referrer_host").isin("", *internal_hosts))
        .groupBy("day", "referrer_host")
        .count()
    )
    return filter_top_ranked(counts, ["day"], n)


def top_agents(lines: DataFrame, n: int = 10) -> DataFrame:
    """Return each day's top user agents by request count, ignoring lines without a user agent."""
    lines_with_agent = lines.filter(col("value").contains('" "'))
    counts = (
        parse_entries(lines_with_agent, "trailer")
        .groupBy("day", "visitor", extract_user_agent(col("trailer")).alias("text"))
        .count()
        .withColumn("agent", with_pushdown_barrier(user_agent_product(col("text"))))
        .filter("agent <> '-'")
        .groupBy("day", "agent")
        .agg(F.sum("count").alias("count"), count_distinct("visitor").alias("visitors"))
    )
    return filter_top_ranked(counts, ["day"], n)


def top_domains(entries: DataFrame, n: int = 10) -> DataFrame:
    """Return each day's top visitor domains by request count, ignoring visitors without a hostname."""
    host = col("host")
    domain_counts = (
        count_within(entries.filter(all_not_null("day", "visitor")), "visitor")
        .withColumn("host", with_pushdown_barrier(hosts.host_name(col("visitor"))))
        .filter(host.isNotNull())
        .groupBy("day", hosts.extract_domain(host).alias("domain"))
        .agg(F.sum("count").alias("count"), count_distinct(host).alias("hosts"))
    )
    return filter_top_ranked(domain_counts, ["day"], n)


def top_networks(entries: DataFrame, ip_blocks: DataFrame, n: int = 10) -> DataFrame:
    """Return each day's top networks, matching each IPv4 visitor to the narrowest block containing its address."""
    visitor = col("visitor")
    address_counts = (
        entries.filter(all_not_null("day") & hosts.is_ipv4(visitor))
        .groupBy("day", hosts.ipv4_to_long(visitor).alias("address"))
        .count()
    )
    width = col("last_address").cast("decimal(20,0)") - col("first_address")
    ranges = ip_blocks.select(
        col("first_address").alias("low"),
        col("last_address").alias("high"),
        struct(width.alias("width"), "block_id", "network_name").alias("choice"),
    )
    network_counts = (
        lookup_best_range(address_counts, "address", ranges, hosts.ADDRESS_BITS)
        .groupBy(
            "day",
            coalesce("choice.network_name", lit("(unknown)")).alias("network_name"),
        )
        .agg(F.sum("count").alias("count"), count("*").alias("addresses"))
    )
    return filter_top_ranked(network_counts, ["day"], n)


def count_new_and_returning_visitors(entries: DataFrame) -> DataFrame:
    """Count new and returning visitors and their hits per date. Visitors are new on their first date in the log."""
    daily_counts = (
        entries.filter(all_not_null("visitor", "logged_at"))
        .groupBy("visitor", log_date())
        .count()
    )
    is_new = col("log_date") == F.min("log_date").over(Window.partitionBy("visitor"))
    return (
        daily_counts.withColumn("is_new", is_new)
        .groupBy("log_date")
        .agg(
            expr("count_if(is_new) AS new_visitors"),
            expr("count_if(NOT is_new) AS returning_visitors"),
            expr("sum(if(is_new, count, 0)) AS new_hits"),
            expr("sum(if(is_new, 0, count)) AS returning_hits"),
        )
    )


def weekly_retention(entries: DataFrame) -> DataFrame:
    """Compute weekly cohort retention, grouping visitors by the week they were first seen."""
    week = week_start(col("logged_at").cast("date")).alias("week")
    cohort_activity = (
        entries.filter(all_not_null("visitor", "logged_at"))
        .select("visitor", week)
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("visitor")))
        .groupBy(
            "cohort_week",
            expr("int(datediff(week, cohort_week) div 7)").alias("weeks_later"),
        )
        .agg(count("*").alias("active_visitors"))
    )
    # The whole cohort is active in its first week, so the maximum is the cohort size.
    with_cohort_size = cohort_activity.withColumn(
        "cohort_size", F.max("active_visitors").over(Window.partitionBy("cohort_week"))
    )
    return with_cohort_size.withColumn(
        "retention", col("active_visitors") / col("cohort_size")
    )


def resolve_identities(entries: DataFrame) -> DataFrame:
    """Group authenticated visitors into connected components via shared accounts, and rank the groups by hits."""
    # Prefix node ids to avoid collisions between accounts and visitors with the same name.
    edges = (
        entries.filter(all_not_null("visitor") & is_authenticated())
        .selectExpr("'v' || visitor AS src", "'a' || auth_user AS dst")
        .distinct()
    )
    visitor_components = (
        connected_components(edges)
        .filter(col("node").startswith("v"))
        .selectExpr("substr(node, 2) AS visitor", "component")
    )
    group_stats = materialize(
        entries.groupBy("visitor")
        .count()
        .join(visitor_components, "visitor")
        .groupBy("component")
        .agg(
            F.min("visitor").alias("group_id"),
            count("*").alias("group_size"),
            F.sum("count").alias("group_hits"),
        )
    )
    members = lookup_join(visitor_components, group_stats, ["component"]).drop(
        "component"
    )
    return with_rank_in_population(members, group_stats, [], "group_hits", "group_rank")
