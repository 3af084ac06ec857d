"""Robot detection, used to exclude automated traffic from the visitor ranking."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    expr,
    floor,
    lit,
)

from hitboard.functions.traffic import (
    is_error,
    is_authenticated,
    all_not_null,
    log_date,
)
from hitboard.functions.urls import is_page
from hitboard.operators.joins import lookup_join
from hitboard.workspace import materialize

_SCORE_STEPS = 100_000


def build_visitor_features(entries: DataFrame) -> DataFrame:
    """Compute ``hits`` and non-null numeric behavioral features for each visitor."""
    url = col("url")
    indicators = {
        "pages": is_page(url),
        "embedded": url.rlike(r"\.(?:gif|png|jpe?g|css|js|ico|svg)\z"),
        "errors": is_error(),
        "heads": col("request") == "HEAD",
        "posts": col("request") == "POST",
        "cached": col("status_code") == 304,
        "queries": url.contains("?"),
        "signed_in": is_authenticated(),
        "robots_txt": url == "/robots.txt",
    }
    totals = (
        entries.filter(all_not_null("visitor"))
        .groupBy("visitor")
        .agg(
            count("*").alias("hits"),
            count_distinct(log_date()).alias("days"),
            *(
                count_if(condition).alias(name)
                for name, condition in indicators.items()
            ),
        )
    )
    return totals.selectExpr(
        "visitor",
        "hits",
        "ln(hits) AS log_hits",
        "log1p(days) AS log_days",
        *(f"{name} / hits AS {name}_share" for name in indicators),
        *(f"double({name} > 0) AS any_{name}" for name in indicators),
    )


def score_robots(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a logistic regression on the labelled visitors and compute a ``robot_score`` for every visitor.

    ``features`` is the materialized output of ``build_visitor_features``. If the labels don't
    include both classes, no model is trained and every score is 0.5.
    """
    feature_cols = [
        column for column in features.columns if column not in ("visitor", "hits")
    ]
    training_data = features.join(
        labels.filter(all_not_null("is_robot")), "visitor"
    ).select(
        array_to_vector(array(*feature_cols)).alias("features"),
        col("is_robot").cast("double").alias("label"),
    )
    score: Column = lit(0.5)
    if training_data.agg(F.min("label") < F.max("label")).first()[0]:
        model = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-5).fit(
            training_data
        )
        terms = (
            col(name) * float(weight)
            for name, weight in zip(feature_cols, model.coefficients.toArray())
        )
        score = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    return features.select("visitor", "hits", score.alias("robot_score"))


def filter_out_robots(
    entries: DataFrame, labels: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Remove entries from labelled robots and from unlabelled visitors scoring above ``threshold``."""
    scores = score_robots(materialize(build_visitor_features(entries)), labels)
    robots = scores.join(labels, "visitor", "left").filter(
        coalesce("is_robot", col("robot_score") > threshold)
    )
    return lookup_join(
        entries, materialize(robots.select("visitor")), ["visitor"], "left_anti"
    )


def evaluate_robot_scores(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row with the counts of labelled ``robots`` and ``people`` and the ROC ``auc``.

    Scores are bucketed into bins of width 1e-5 to bound the number of rows sorted.
    """
    score_bins = (
        scores.join(labels, "visitor")
        .groupBy(floor(col("robot_score") * _SCORE_STEPS).alias("step"))
        .agg(
            expr("count_if(is_robot) AS robots"),
            expr("count_if(NOT is_robot) AS people"),
        )
    )
    negatives_below = F.sum("people").over(Window.orderBy("step")) - col("people") / 2
    return score_bins.withColumn("beaten", negatives_below).selectExpr(
        "sum(robots) AS robots",
        "sum(people) AS people",
        "try_divide(sum(robots * beaten), double(sum(robots)) * sum(people)) AS auc",
    )
