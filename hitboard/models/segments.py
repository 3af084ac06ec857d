"""Behavioral segmentation of active visitors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit

from hitboard.functions.traffic import is_error, all_not_null
from hitboard.functions.urls import is_page
from hitboard.workspace import materialize

_FEATURE_EXPRS = ("ln(hits)", "page_share", "error_share", "head_share")


def build_visitor_profiles(entries: DataFrame, min_hits: int = 5) -> DataFrame:
    """Compute ``hits`` and the page, error and HEAD request shares for visitors with at least ``min_hits`` hits."""
    indicators = {
        "page_share": is_page(col("url")),
        "error_share": is_error(),
        "head_share": col("request") == "HEAD",
    }
    shares = (
        (count_if(condition) / count("*")).alias(name)
        for name, condition in indicators.items()
    )
    profiles = (
        entries.filter(all_not_null("visitor"))
        .groupBy("visitor")
        .agg(count("*").alias("hits"), *shares)
    )
    return profiles.filter(col("hits") >= min_hits)


def segment_visitors(
    entries: DataFrame, num_segments: int = 5, min_hits: int = 5, num_runs: int = 2
) -> DataFrame:
    """Add a ``segment`` to the output of ``build_visitor_profiles`` using k-means on standardized features.

    K-means can converge to a poor local optimum, so the lowest-cost model of ``num_runs`` runs is used.
    """
    profiles = materialize(build_visitor_profiles(entries, min_hits))
    feature_stats = profiles.selectExpr(
        *(
            f"struct(avg({expr}), if(min({expr}) < max({expr}), stddev_pop({expr}), NULL))"
            for expr in _FEATURE_EXPRS
        )
    ).first()
    scaled_features = [
        (F.expr(expr) - mean) / std
        for expr, (mean, std) in zip(_FEATURE_EXPRS, feature_stats)
        if std
    ]
    if not scaled_features:
        return profiles.withColumn("segment", lit(0))
    points = profiles.withColumn("features", array_to_vector(array(*scaled_features)))
    k_means = KMeans(k=num_segments, maxIter=50, tol=0.01, predictionCol="segment")
    models = (k_means.setSeed(seed).fit(points) for seed in range(num_runs))
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(points)
        .drop("features")
    )
