"""Count and rank values within groups.

A rank is 1 plus the number of values in the group with a larger measure, so counts 5, 2, 2, 1 get
ranks 1, 2, 2, 4. Nulls are treated as ordinary values and group keys. A plain ``rank()`` window
would sort each whole day in one task, which these operators avoid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from hitboard.operators.joins import lookup_join
from hitboard.workspace import materialize

DAY = "day"
COUNT = "count"
DAILY_RANK = "daily_rank"
SIDE = "side"
ITEM = "item"
TIE_COUNT = "_tied"

_PRE_RANK_BUCKETS = 16
# Spark's default threshold for pushing a window's rank limit below the shuffle.
_MAX_RANK_LIMIT_PUSHDOWN = 1000


def count_within(rows: DataFrame, column: str, key: str = DAY) -> DataFrame:
    """Return the number of rows per ``key`` and ``column`` as ``count``."""
    validate_ranked_columns([column], key)
    return rows.groupBy(key, column).count()


def count_by_columns(
    rows: DataFrame, columns: Sequence[str], group_keys: Sequence[str] = (DAY,)
) -> DataFrame:
    """Compute ``count_within`` for several columns of the same type in a single pass.

    Returns the ``group_keys``, ``side`` (the column name), ``item`` (its value) and ``count``.
    """
    return (
        rows.unpivot(list(group_keys), list(columns), SIDE, ITEM)
        .groupBy(*group_keys, SIDE, ITEM)
        .count()
    )


def add_counts(rows: DataFrame) -> DataFrame:
    """Sum ``count``, grouping by all other columns."""
    return rows.groupBy(*(column for column in rows.columns if column != COUNT)).agg(
        F.sum(COUNT).alias(COUNT)
    )


def rank_within(rows: DataFrame, column: str, key: str = DAY) -> DataFrame:
    """Return the full ranking of a column: ``key``, ``column``, ``count`` and ``daily_rank``."""
    return with_rank(count_within(rows, column, key), [key])


def top_n_within(rows: DataFrame, column: str, n: int, key: str = DAY) -> DataFrame:
    """Return the rows of ``rank_within`` with a rank up to ``n``, including ties."""
    return filter_top_ranked(count_within(rows, column, key), [key], n)


def with_rank(
    rows: DataFrame,
    group_keys: Sequence[str],
    order_by: str = COUNT,
    name: str = DAILY_RANK,
) -> DataFrame:
    """Add each row's rank by descending ``order_by``, without sorting the rows."""
    materialized = materialize(rows)
    return with_rank_in_population(
        materialized, materialized, group_keys, order_by, name
    )


def with_rank_in_population(
    rows: DataFrame,
    population: DataFrame,
    group_keys: Sequence[str],
    order_by: str = COUNT,
    name: str = DAILY_RANK,
) -> DataFrame:
    """Add each row's rank within ``population``, the full dataset that ``rows`` is a subset of."""
    return lookup_join(
        rows,
        materialize(
            compute_rank_tiers(population, group_keys, order_by, name).drop(TIE_COUNT)
        ),
        [*group_keys, order_by],
    )


def compute_rank_tiers(
    population: DataFrame,
    group_keys: Sequence[str],
    order_by: str = COUNT,
    name: str = DAILY_RANK,
) -> DataFrame:
    """Return each group's distinct measures with their rank and number of tied rows (``TIE_COUNT``).

    Equal measures share a rank, so only the distinct measures are sorted. Counts that sum to R
    take fewer than sqrt(2R) distinct values: about a million for a day of a trillion hits.
    """
    preceding_window = (
        Window.partitionBy(*group_keys)
        .orderBy(desc(order_by))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = (coalesce(F.sum(TIE_COUNT).over(preceding_window), lit(0)) + 1).cast("int")
    return (
        population.groupBy(*group_keys, order_by)
        .agg(count("*").alias(TIE_COUNT))
        .withColumn(name, rank)
    )


def filter_top_ranked(
    rows: DataFrame,
    group_keys: Sequence[str],
    n: int,
    order_by: str = COUNT,
    name: str = DAILY_RANK,
) -> DataFrame:
    """Add a rank by descending ``order_by`` and keep the rows ranked up to ``n``, including ties.

    Spark drops rows beyond rank ``n`` before each shuffle, but a partition with no frequent values
    still emits its entire long tail of ties. Rows are therefore pre-ranked in salted buckets, which
    prunes those ties in parallel, and only each bucket's top rows reach the group's final task.
    """
    validate_rank_limit(n)
    if n > _MAX_RANK_LIMIT_PUSHDOWN:
        return with_rank(rows, group_keys, order_by, name).filter(col(name) <= n)
    salted_window = Window.partitionBy(
        *group_keys, pmod(xxhash64(*rows.columns), lit(_PRE_RANK_BUCKETS))
    ).orderBy(desc(order_by))
    final_window = Window.partitionBy(*group_keys).orderBy(desc(order_by))
    for window in (salted_window, final_window):
        rows = rows.withColumn(name, F.rank().over(window)).filter(col(name) <= n)
    return rows


def collect_top_n(
    rows: DataFrame,
    key: str,
    value_column: str,
    order_by: Sequence[str],
    n: int,
    name: str,
) -> DataFrame:
    """Collect an array of the top ``n`` values per ``key`` by descending ``order_by``.

    Ties are broken by ascending value. With no ties left, each partition shuffles at most ``n`` rows per key.
    """
    row_number = F.row_number().over(
        Window.partitionBy(key).orderBy(*map(desc, order_by), value_column)
    )
    return (
        rows.withColumn("_place", row_number)
        .filter(col("_place") <= n)
        .groupBy(key)
        .agg(
            sort_array(collect_list(struct("_place", value_column)))[
                value_column
            ].alias(name)
        )
    )


def validate_rank_limit(n: int) -> None:
    """Raise ``ValueError`` unless ``n`` is an integer. Zero and negative limits are valid and select no rows."""
    if isinstance(n, bool) or not isinstance(n, int):
        raise ValueError(f"n must be a whole number, not {n!r}")


def validate_ranked_columns(columns: Sequence[str], key: str = DAY) -> None:
    """Raise ``ValueError`` if the column names would collide in a ranking or a report."""
    names = [
        key,
        COUNT,
        DAILY_RANK,
        *columns,
        *(f"{column}_{COUNT}" for column in columns),
    ]
    if len({name.lower() for name in names}) < len(names):
        raise ValueError(
            f"cannot rank {list(columns)} within {key!r}: the result's column names would collide"
        )
