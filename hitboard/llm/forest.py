"""A random forest trained with Spark ML and evaluated as a native column expression."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


class Split(NamedTuple):
    feature: str
    threshold: float
    at_most: Split | float
    above: Split | float


class Forest(NamedTuple):
    """An ensemble of decision trees whose leaves hold the fraction of positive examples."""

    trees: tuple[Split | float, ...]

    def as_sql(self, features: str) -> str:
        """Return a SQL expression for the mean tree prediction, given the name of the feature struct column."""

        def to_sql(node: Split | float) -> str:
            if not isinstance(node, Split):
                return f"{node!r}D"
            return f"if({features}.{node.feature} <= {node.threshold!r}D, {to_sql(node.at_most)}, {to_sql(node.above)})"

        return f"({' + '.join(map(to_sql, self.trees))}) / {len(self.trees)}"


def train_forest(
    train_df: DataFrame, features: Sequence[str], n_trees: int, max_depth: int
) -> Forest:
    """Fit a forest to a 0/1 ``label``. For binary labels, variance and Gini impurity select the same splits."""
    estimator = RandomForestRegressor(
        numTrees=n_trees, maxDepth=max_depth, minInstancesPerNode=3, seed=0
    )
    model = estimator.fit(
        VectorAssembler(inputCols=list(features), outputCol="features").transform(
            train_df
        )
    )
    nodes = _NODE_PATTERN.finditer(model.toDebugString)
    return Forest(tuple(_parse_tree(nodes, features) for _ in range(n_trees)))


def _parse_tree(nodes: Iterator[re.Match], features: Sequence[str]) -> Split | float:
    """Parse one tree from Spark's debug string, which lists nodes in pre-order."""
    feature, threshold, prediction = next(nodes).groups()
    if prediction is not None:
        return float(prediction)
    return Split(
        features[int(feature)],
        float(threshold),
        _parse_tree(nodes, features),
        _parse_tree(nodes, features),
    )
