"""Shared helpers for operators that link similar items within buckets and keep one per connected component.

These operators first compare each item with only a few others in its bucket, which connects large
clusters of near-duplicates in linear time. Connected pairs need no further comparison, so only the
items outside a bucket's largest component must be compared with the rest. No connectivity is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, isnull, struct

from hitboard.operators.graphs import connected_components
from hitboard.operators.joins import broadcast_if_small, lookup_join
from hitboard.workspace import materialize, get_table_size


def doc_id_sort_key(*tiebreakers: str) -> Column:
    """Return a sort key that orders rows by ``key.doc_id``, nulls last, and then by ``tiebreakers``."""
    return struct(isnull("key.doc_id").alias("unnamed"), "key", *tiebreakers)


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each ``node``'s ``component``. An isolated node is its own component."""
    joined = df.join(broadcast_if_small(components), "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the materialized members (``bucket``, ``node``) of buckets that still span multiple components.

    Adds ``component`` and an ``outsider`` flag, which is true outside the bucket's largest component.
    """
    members = materialize(with_component(members, components))
    unresolved = materialize(
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            count("*").alias("parts"),
            F.max(struct("count", "component"))["component"].alias("largest"),
        )
        .filter("parts > 1")
        .drop("parts")
    )
    flagged = lookup_join(members, unresolved, ["bucket"]).withColumn(
        "outsider", expr("component <> largest")
    )
    return materialize(flagged.drop("largest"))


def merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge components using new edges (``src``, ``dst``) between them. Only the new edges are traversed."""
    edges = materialize(edges)
    if not get_table_size(edges).rows:
        return components
    merged = connected_components(edges)
    mapping = materialize(merged.selectExpr("node AS component", "component AS merged"))
    relabelled = lookup_join(components, mapping, ["component"], "left").selectExpr(
        "node", "coalesce(merged, component)"
    )
    return materialize(merged.union(relabelled).distinct())


def with_representative(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add each ``node``'s representative as ``leader``: the minimum sort key (``place``) in its component."""
    members = materialize(
        nodes.select("node", "place").join(broadcast_if_small(components), "node")
    )
    representatives = materialize(
        members.groupBy("component").agg(F.min("place").alias("leader"))
    )
    mapping = materialize(
        lookup_join(members, representatives, ["component"]).select("node", "leader")
    )
    return nodes.join(broadcast_if_small(mapping), "node", "left").withColumn(
        "leader", coalesce("leader", "place")
    )
