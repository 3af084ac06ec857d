"""The daily report: each day's top values of two columns, side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitboard.functions.text import quoted
from hitboard.operators.pairing import pair_top_n, rank_and_pair
from hitboard.operators.ranking import COUNT, DAILY_RANK, DAY, validate_rank_limit

DEFAULT_N = 10
REPORT_COLUMNS = ("url", "visitor")
REPORT_SCHEMA = "day string, daily_rank int, url string, url_count bigint, visitor string, visitor_count bigint"

_REPORT_SQL = """
SELECT day, daily_rank, IDENTIFIER(:left), IDENTIFIER(:left_count), IDENTIFIER(:right), IDENTIFIER(:right_count)
FROM IDENTIFIER(:view)
WHERE daily_rank <= :n
ORDER BY day, daily_rank, IDENTIFIER(:left), IDENTIFIER(:right)
"""


def top_report(
    df: DataFrame,
    n: int = DEFAULT_N,
    columns: tuple[str, str] = REPORT_COLUMNS,
    key: str = DAY,
) -> DataFrame:
    """Build the top-N report from any DataFrame containing ``key`` and both ``columns``, sorted by key and rank."""
    validate_rank_limit(n)
    return sort_report(paired_rankings(df, columns, key, n), columns, key)


def paired_rankings(
    df: DataFrame,
    columns: tuple[str, str] = REPORT_COLUMNS,
    key: str = DAY,
    max_rank: int | None = None,
) -> DataFrame:
    """Rank both columns in a single scan and join the rankings, optionally limited to ``max_rank``.

    Rank is part of the join key, so each side is filtered first to avoid joining the long tails.
    """
    return (
        rank_and_pair(df, *columns, key)
        if max_rank is None
        else pair_top_n(df, *columns, max_rank, key)
    )


def register_paired_view(
    df: DataFrame,
    view_name: str,
    columns: tuple[str, str] = REPORT_COLUMNS,
    max_rank: int | None = None,
) -> None:
    """Register ``paired_rankings`` as a temporary view, replacing any existing view with the same name.

    A view limited by ``max_rank`` is cheaper to build and supports any report up to that rank.
    """
    rankings = paired_rankings(df, columns, DAY, max_rank)
    metadata = {} if max_rank is None else {"max_rank": max_rank}
    rankings.withMetadata(DAILY_RANK, metadata).createOrReplaceTempView(
        quoted(view_name)
    )


def report_from_view(
    spark: SparkSession,
    view_name: str,
    n: int = DEFAULT_N,
    columns: tuple[str, str] = REPORT_COLUMNS,
) -> DataFrame:
    """Query the report from a paired rankings view. Identifiers and ``n`` are bound parameters, not interpolated."""
    validate_rank_limit(n)
    if n > (
        max_rank := spark.table(quoted(view_name))
        .schema[DAILY_RANK]
        .metadata.get("max_rank", n)
    ):
        raise ValueError(
            f"the view {view_name!r} ends at rank {max_rank}, so it can't give the top {n}"
        )
    left, right = columns
    identifiers = {
        "view": view_name,
        "left": left,
        "left_count": f"{left}_{COUNT}",
        "right": right,
        "right_count": f"{right}_{COUNT}",
    }
    return spark.sql(
        _REPORT_SQL,
        args={"n": n} | {marker: quoted(name) for marker, name in identifiers.items()},
    )


def sort_report(
    rankings: DataFrame, columns: tuple[str, str] = REPORT_COLUMNS, key: str = DAY
) -> DataFrame:
    """Sort by key and rank, breaking ties by ``columns`` for a deterministic order."""
    return rankings.orderBy(key, DAILY_RANK, *columns)
