"""Join two rankings side by side on their rank."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, isnotnull, lit, when

from hitboard import tuning
from hitboard.operators.joins import (
    LEFT_ROWS,
    RIGHT_ROWS,
    tiled_join_with_counts,
    lookup_join,
    tiled_join,
)
from hitboard.operators.ranking import (
    COUNT,
    DAILY_RANK,
    DAY,
    ITEM,
    SIDE,
    TIE_COUNT,
    validate_ranked_columns,
    compute_rank_tiers,
    filter_top_ranked,
)
from hitboard.operators.sequences import with_position
from hitboard.workspace import materialize, get_table_size

_IS_LEFT = "_is_left"
_SHORT_LIST_MAX_STRIPES = 4


def rank_and_pair(
    df: DataFrame, left_column: str, right_column: str, key: str = DAY
) -> DataFrame:
    """Rank two columns in a single scan and join their full rankings as ``pair_by_rank`` does.

    The rank tiers also provide the number of tied values per rank on each side, which is used to
    size the join tiles. A downstream rank filter is pushed down to the materialized rankings.
    """
    counts = materialize(_count_both_columns(df, left_column, right_column, key))
    is_left = col(_IS_LEFT)
    rank_window = Window.partitionBy(key, DAILY_RANK)
    tie_counts = {
        name: F.max(when(side_filter, col(TIE_COUNT))).over(rank_window)
        for name, side_filter in ((LEFT_ROWS, is_left), (RIGHT_ROWS, ~is_left))
    }
    tiers = materialize(
        compute_rank_tiers(counts, [key, _IS_LEFT])
        .withColumns(tie_counts)
        .drop(TIE_COUNT)
    )
    ranked = materialize(lookup_join(counts, tiers, [key, _IS_LEFT, COUNT]))

    has_match = isnotnull(key) & isnotnull(LEFT_ROWS) & isnotnull(RIGHT_ROWS)
    matched = tiled_join_with_counts(
        _select_ranking_columns(
            ranked.filter(has_match & is_left), left_column, key, *tie_counts
        ),
        _select_ranking_columns(
            ranked.filter(has_match & ~is_left), right_column, key, *tie_counts
        ),
        [key, DAILY_RANK],
    )
    left_count, right_count = (
        when(side_filter, col(COUNT)) for side_filter in (is_left, ~is_left)
    )
    unmatched = ranked.filter(~has_match).select(
        key, DAILY_RANK, left_column, left_count, right_column, right_count
    )
    return matched.union(unmatched)


def pair_top_n(
    df: DataFrame, left_column: str, right_column: str, n: int, key: str = DAY
) -> DataFrame:
    """Return the rows of ``rank_and_pair`` with a rank up to ``n``, materializing only those ranks."""
    top_ranked = filter_top_ranked(
        _count_both_columns(df, left_column, right_column, key), [key, _IS_LEFT], n
    )
    combined = materialize(top_ranked)
    is_left = col(_IS_LEFT)
    left = _select_ranking_columns(combined.filter(is_left), left_column, key)
    right = _select_ranking_columns(combined.filter(~is_left), right_column, key)
    return _join_ranks(left, right, key, combined)


def pair_by_rank(
    left: DataFrame,
    right: DataFrame,
    left_column: str,
    right_column: str,
    key: str = DAY,
) -> DataFrame:
    """Full outer join two rankings on ``key`` and ``daily_rank``, renaming each ``count`` to ``<column>_count``.

    Ties produce the Cartesian product of their values. A rank present on only one side leaves the
    other side null, and null keys never match.
    """
    validate_ranked_columns([left_column, right_column], key)
    left = _select_ranking_columns(left, left_column, key)
    right = _select_ranking_columns(right, right_column, key)
    combined = materialize(
        left.withColumn(_IS_LEFT, lit(True)).unionByName(
            right, allowMissingColumns=True
        )
    )
    is_left = col(_IS_LEFT).isNotNull()
    return _join_ranks(
        combined.filter(is_left).select(left.columns),
        combined.filter(~is_left).select(right.columns),
        key,
        combined,
    )


def pair_sides(ranked: DataFrame, left_column: str, right_column: str) -> DataFrame:
    """Like ``pair_by_rank``, for the two sides of a materialized ``count_by_columns`` result with ``daily_rank``."""
    left, right = (
        _select_ranking_columns(
            ranked.filter(col(SIDE) == column).withColumnRenamed(ITEM, column),
            column,
            DAY,
        )
        for column in (left_column, right_column)
    )
    return _join_ranks(left, right, DAY, ranked)


def align_by_rank(
    left: DataFrame,
    right: DataFrame,
    left_column: str,
    right_column: str,
    key: str = DAY,
) -> DataFrame:
    """Like ``pair_by_rank``, but every value appears once, so ties cause no join fan-out.

    Tied values are numbered in ascending order as ``tie_place``, which is part of the join key.
    """
    validate_ranked_columns([left_column, right_column], key)
    left, right = (
        with_position(
            _select_ranking_columns(ranking, column, key), [key, DAILY_RANK], [column]
        )
        for ranking, column in ((left, left_column), (right, right_column))
    )
    return left.join(right, [key, DAILY_RANK, "position"], "full").withColumnRenamed(
        "position", "tie_place"
    )


def _count_both_columns(
    df: DataFrame, left_column: str, right_column: str, key: str
) -> DataFrame:
    """Count the values of two columns of any types using grouping sets; each row leaves the other column null."""
    validate_ranked_columns([left_column, right_column], key)
    return df.groupingSets(
        [[key, left_column], [key, right_column]], key, left_column, right_column
    ).agg((grouping(left_column) == 0).alias(_IS_LEFT), count("*").alias(COUNT))


def _select_ranking_columns(
    ranking: DataFrame, column: str, key: str, *extra_columns: str
) -> DataFrame:
    return ranking.select(
        key, DAILY_RANK, column, col(COUNT).alias(f"{column}_{COUNT}"), *extra_columns
    )


def _join_ranks(
    left: DataFrame, right: DataFrame, key: str, materialized: DataFrame
) -> DataFrame:
    """Join on rank, using a tiled join unless ``materialized`` is small, since long-tail ties cause heavy skew."""
    if get_table_size(
        materialized
    ).rows <= _SHORT_LIST_MAX_STRIPES * tuning.STRIPE_ROWS.get(
        materialized.sparkSession
    ):
        return left.join(right, [key, DAILY_RANK], "full")
    return tiled_join(left, right, [key, DAILY_RANK], outer=True)
