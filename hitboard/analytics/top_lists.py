"""Build multiple top-N reports in a single pass over the log entries.

An order is a report definition: a row with ``report_id``, ``ranked_column``, ``top_n``,
``keep_statuses`` and ``drop_statuses``. Orders are joined to the counts as a DataFrame, so the
query plan doesn't grow with the number of orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_set,
    lit,
    size,
    sort_array,
)

from hitboard.analytics.report import DEFAULT_N
from hitboard.operators.joins import lookup_join
from hitboard.operators.ranking import count_by_columns, filter_top_ranked
from hitboard.workspace import materialize

RANKABLE_COLUMNS = (
    "url",
    "visitor",
    "request",
    "status_code",
    "auth_user",
    "client_identity",
)

_RANKING_KEY_COLUMNS = ("ranked_column", "keep_statuses", "drop_statuses")


def find_invalid_orders(orders: DataFrame) -> DataFrame:
    """Return the orders that are skipped because their ``ranked_column`` is null or unsupported."""
    return orders.filter(~coalesce(_is_valid_order(), lit(False)))


def build_top_lists(entries: DataFrame, orders: DataFrame) -> DataFrame:
    """Build the daily top-N list for each valid order. Orders that differ only in ``top_n`` share one ranking."""
    valid_orders = (
        orders.filter(_is_valid_order())
        .withColumn("top_n", coalesce("top_n", lit(DEFAULT_N)))
        .withColumns(
            {name: _as_set(name) for name in ("keep_statuses", "drop_statuses")}
        )
        .filter("top_n > 0")
    )
    ranking_specs = materialize(
        valid_orders.groupBy(*_RANKING_KEY_COLUMNS).agg(
            F.min("report_id").alias("list_id"), F.max("top_n").alias("depth")
        )
    )
    requested_columns, max_top_n = ranking_specs.agg(
        collect_set("ranked_column"), F.max("depth")
    ).first()

    columns = sorted(requested_columns) or RANKABLE_COLUMNS
    string_values = entries.selectExpr(
        "day",
        "status_code AS status",
        *(f"string({name}) AS {name}" for name in columns),
    )
    counts_by_status = count_by_columns(
        string_values, columns, ["day", "status"]
    ).withColumnRenamed("side", "ranked_column")
    counts = (
        lookup_join(counts_by_status, ranking_specs, ["ranked_column"])
        .filter(
            ((size("keep_statuses") == 0) | _status_in("keep_statuses"))
            & ~_status_in("drop_statuses")
        )
        .groupBy("list_id", "depth", "day", "item")
        .agg(F.sum("count").alias("count"))
    )
    report_mapping = valid_orders.join(
        ranking_specs, list(_RANKING_KEY_COLUMNS)
    ).select("list_id", "report_id", "top_n")
    return (
        filter_top_ranked(counts, ["list_id", "day"], max_top_n or 0)
        .filter("daily_rank <= depth")
        .join(report_mapping, "list_id")
        .filter("daily_rank <= top_n")
        .select("report_id", "day", "item", "count", "daily_rank")
    )


def _is_valid_order() -> Column:
    return col("ranked_column").isin(*RANKABLE_COLUMNS)


def _as_set(statuses_column: str) -> Column:
    return sort_array(array_distinct(array_compact(coalesce(statuses_column, array()))))


def _status_in(statuses_column: str) -> Column:
    return coalesce(array_contains(statuses_column, col("status")), lit(False))
