"""Exact top-N item co-occurrences for baskets of any size.

Enumerating all pairs in a basket is quadratic, and a proxy's or crawler's basket can cover much of
the site. The algorithm therefore runs in three steps:

1. Count pairs in small baskets only, at a bounded cost per row. This gives each item a threshold
   (``bar``): the minimum count a partner needs to enter the item's top N.
2. For pairs that can still reach the threshold, intersect the bitmaps of their large baskets.
3. Find pairs that co-occur only in large baskets. Their count is bounded by the item's number of
   large baskets, so only items with enough of those to reach their threshold are searched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    max_by,
    monotonically_increasing_id,
    when,
)

from hitboard import tuning
from hitboard.operators.joins import lookup_join, tiled_join
from hitboard.operators.ranking import filter_top_ranked
from hitboard.workspace import materialize

_PAIR_COLUMNS = ("item", "partner")
# Number of 64-bit words per block of a large-basket bitmap.
_BLOCK_WORDS = 8


def find_top_cooccurrences(
    df: DataFrame,
    basket_cols: Sequence[str],
    item_col: str,
    n: int,
    min_shared: int = 2,
) -> DataFrame:
    """Return each item's co-occurring items up to rank ``n``, requiring at least ``min_shared`` shared baskets.

    The output columns are ``item``, ``partner``, ``shared``, ``rank`` and ``baskets`` (the item's basket count).
    """
    if min_shared < 2:
        raise ValueError(
            "min_shared must be at least 2, or all pairs of the largest basket would tie"
        )

    basket_items = materialize(
        df.select(*basket_cols, col(item_col).alias("item")).distinct()
    )
    basket_items = materialize(
        lookup_join(
            basket_items,
            _find_large_baskets(basket_items, basket_cols),
            basket_cols,
            "left",
        )
    )
    large_basket_items = basket_items.filter("large_id IS NOT NULL").select(
        "large_id", "item"
    )
    item_stats = materialize(
        basket_items.groupBy("item").agg(
            count("*").alias("baskets"),
            count("large_id").alias("large"),
            max_by("large_id", "size").alias("largest_id"),
        )
    )

    def filter_top_pairs(pairs: DataFrame) -> DataFrame:
        return filter_top_ranked(
            pairs.filter(col("shared") >= min_shared), ["item"], n, "shared", "rank"
        )

    def compute_thresholds(ranked: DataFrame) -> DataFrame:
        thresholds = ranked.groupBy("item").agg(
            when(count("*") >= n, F.min("shared")).alias("bar")
        )
        return (
            item_stats.join(thresholds, "item", "left")
            .fillna(min_shared, ["bar"])
            .drop("baskets")
        )

    small_basket_pairs = materialize(
        _count_small_basket_pairs(basket_items.filter("large_id IS NULL"), basket_cols)
    )
    top_pairs = materialize(
        filter_top_pairs(
            _add_large_basket_counts(
                small_basket_pairs,
                compute_thresholds(filter_top_pairs(small_basket_pairs)),
                large_basket_items,
            )
        )
    )
    large_basket_pairs = _count_large_basket_pairs(
        compute_thresholds(top_pairs).filter(col("large") >= min_shared),
        large_basket_items,
    )
    # A count from step 3 alone can be too low only for a pair that step 2 has already pruned.
    merged = (
        top_pairs.drop("rank")
        .unionByName(large_basket_pairs)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.max("shared").alias("shared"))
    )
    return lookup_join(filter_top_pairs(merged), item_stats, ["item"]).drop(
        "large", "largest_id"
    )


def _find_large_baskets(
    basket_items: DataFrame, basket_cols: Sequence[str]
) -> DataFrame:
    """Return the baskets larger than ``SMALL_BASKET_ITEMS``, each with its ``size`` and a ``large_id``."""
    sizes = basket_items.groupBy(*basket_cols).agg(count("*").alias("size"))
    large_baskets = sizes.filter(
        col("size") > tuning.SMALL_BASKET_ITEMS.get(basket_items.sparkSession)
    )
    return materialize(
        large_baskets.withColumn("large_id", monotonically_increasing_id())
    )


def _count_small_basket_pairs(
    basket_items: DataFrame, basket_cols: Sequence[str]
) -> DataFrame:
    return (
        basket_items.repartition(
            tuning.shuffle_partitions(basket_items.sparkSession), *basket_cols
        )
        .groupBy(*basket_cols)
        .agg(collect_list("item").alias("items"))
        .select("items", explode("items").alias("item"))
        .select("item", explode("items").alias("partner"))
        .filter("item <> partner")
        .groupBy(*_PAIR_COLUMNS)
        .agg(count("*").alias("shared"))
    )


def _add_large_basket_counts(
    pairs: DataFrame, thresholds: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """Add large-basket counts to the small-basket pairs that can still reach their item's threshold."""
    thresholds = materialize(thresholds)
    partner_stats = thresholds.selectExpr("item AS partner", "large AS partner_large")
    pair_stats = lookup_join(
        lookup_join(pairs, thresholds, ["item"]), partner_stats, ["partner"]
    )
    candidates = materialize(
        pair_stats.filter("shared + least(large, partner_large) >= bar")
    )
    # Scan the bitmap blocks of the item with fewer large baskets and look up the other item's matching blocks.
    probes = candidates.filter("least(large, partner_large) > 0").selectExpr(
        *_PAIR_COLUMNS, "if(large <= partner_large, item, partner) AS member"
    )
    blocks = materialize(_build_bitmap_blocks(large_basket_items))
    other_item = expr("if(member = item, partner, item)")
    probe_blocks = tiled_join(
        probes, blocks.withColumnRenamed("bits", "own"), ["member"]
    ).withColumn("member", other_item)
    overlap_expr = " + ".join(
        f"bit_count(own[{word}] & bits[{word}])" for word in range(_BLOCK_WORDS)
    )
    overlaps = lookup_join(probe_blocks, blocks, ["member", "block"]).selectExpr(
        *_PAIR_COLUMNS, f"{overlap_expr} AS shared"
    )
    return (
        candidates.select(*_PAIR_COLUMNS, "shared")
        .unionByName(overlaps)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("shared").alias("shared"))
    )


def _build_bitmap_blocks(large_basket_items: DataFrame) -> DataFrame:
    """Build a sparse bitmap (``bits``) of large-basket IDs per ``member``, with one row per non-empty ``block``."""
    words = (
        expr(
            f"bit_or(if(large_id div 64 % {_BLOCK_WORDS} = {word}, shiftleft(1L, int(large_id % 64)), 0))"
        )
        for word in range(_BLOCK_WORDS)
    )
    block = expr(f"large_id div {64 * _BLOCK_WORDS} AS block")
    return large_basket_items.groupBy(col("item").alias("member"), block).agg(
        array(*words).alias("bits")
    )


def _count_large_basket_pairs(
    thresholds: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """Count co-occurrences for pairs that reach their item's threshold in large baskets alone.

    These pairs share at least two baskets, so candidate generation can skip each item's largest
    basket. That basket is only checked for candidates found in the others.
    """
    basket_items = materialize(
        lookup_join(large_basket_items, materialize(thresholds), ["item"])
    )
    probes = basket_items.filter("large >= bar AND large_id <> largest_id").drop(
        "large"
    )
    partners = basket_items.selectExpr(
        "large_id", "item AS partner", "large AS partner_large"
    )
    candidates = materialize(
        tiled_join(probes, partners, ["large_id"])
        .filter("item <> partner AND partner_large >= bar")
        .groupBy(*_PAIR_COLUMNS, "bar", col("largest_id").alias("large_id"))
        .agg(count("*").alias("shared"))
        .filter("shared + 1 >= bar")
    )
    return (
        lookup_join(candidates, partners, ["large_id", "partner"], "left")
        .withColumn("shared", expr("shared + int(partner_large IS NOT NULL)"))
        .filter("shared >= bar")
        .select(*_PAIR_COLUMNS, "shared")
    )
