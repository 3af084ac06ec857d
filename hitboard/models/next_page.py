"""Next-page prediction for prefetching.

Both functions expect materialized ``transitions``: one row per ``from_url`` and ``to_url`` with its ``count``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, array_union, col

from hitboard.functions.urls import url_directory
from hitboard.operators.joins import lookup_join
from hitboard.operators.ranking import collect_top_n
from hitboard.workspace import materialize


def predict_next_pages(transitions: DataFrame, n: int = 3) -> DataFrame:
    """Return the ``transitions`` count and up to ``n`` most likely ``next_urls`` for each ``from_url``.

    Targets are ranked by transition count from the page, then by transition count from any page in
    its directory. Pages with too few targets are padded with the directory's top targets.
    """
    pairs = transitions.select(
        "from_url", "to_url", "count", url_directory(col("from_url")).alias("folder")
    )
    folder_counts = materialize(
        pairs.groupBy("folder", "to_url").agg(F.sum("count").alias("folder_count"))
    )
    # Collect one extra target because the list may include the source page itself.
    top_by_folder = materialize(
        collect_top_n(
            folder_counts, "folder", "to_url", ["folder_count"], n + 1, "favorites"
        )
    )
    top_by_page = collect_top_n(
        lookup_join(pairs, folder_counts, ["folder", "to_url"]),
        "from_url",
        "to_url",
        ["count", "folder_count"],
        n,
        "own",
    )
    pages = (
        pairs.groupBy("from_url", "folder")
        .agg(F.sum("count").alias("transitions"))
        .join(top_by_page, "from_url")
    )
    candidates = array_union("own", array_remove("favorites", col("from_url")))
    return lookup_join(pages, top_by_folder, ["folder"]).select(
        "from_url", "transitions", F.slice(candidates, 1, n).alias("next_urls")
    )


def evaluate_predictions(predictions: DataFrame, transitions: DataFrame) -> DataFrame:
    """Return one row with the count (``moves``) and ``hit_rate`` of transitions from pages with a prediction."""
    return lookup_join(transitions, predictions, ["from_url"]).selectExpr(
        "coalesce(sum(count), 0) AS moves",
        "sum(if(array_contains(next_urls, to_url), count, 0)) / sum(count) AS hit_rate",
    )
