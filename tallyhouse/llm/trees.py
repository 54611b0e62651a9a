"""Fit tree ensembles with Spark ML and compile each one to a single SQL expression.

The expression scores array elements in place, which avoids exploding candidates into rows and shuffling them back to
their documents. It is plain text, so models are easy to store and inspect.
"""

import re
from collections.abc import Iterable, Iterator

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, lit

from tallyhouse.sources.scratch import materialize

SEED = 1
TREE_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


def feature_array(features: Iterable[Column]) -> Column:
    """Assemble numeric and boolean features into an array of doubles, replacing nulls with 0."""
    return array(*(coalesce(feature.cast("double"), lit(0.0)) for feature in features))


def sample_training_set(examples: DataFrame, max_examples: int) -> DataFrame:
    """Return the ``max_examples`` rows with the lowest ``draw``, in deterministic order.

    Raises ``ValueError`` unless the sample contains both labels, 0 and 1.
    """
    sample = materialize(examples.orderBy(*examples.columns).limit(max_examples))
    if tuple(sample.agg(F.min("label"), F.max("label")).first()) != (0, 1):
        raise ValueError("training needs both true and false candidates")
    return sample


def fit_forest(examples: DataFrame, n_trees: int, max_depth: int) -> str:
    """Fit a random forest and return SQL for the probability of ``label`` 1, given the array ``candidate.features``.

    With 0/1 labels, regression splits are equivalent to Gini impurity splits, and leaves hold the positive fraction.
    """
    forest = RandomForestRegressor(
        numTrees=n_trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=SEED
    )
    return _weighted_sum_sql(
        forest.fit(_to_ml_vectors(examples)).trees, [1 / n_trees] * n_trees
    )


def fit_boosted_trees(examples: DataFrame, n_trees: int, max_depth: int) -> str:
    """Fit gradient-boosted trees and return SQL for the margin on ``candidate.features``, positive for ``label`` 1."""
    classifier = GBTClassifier(
        maxIter=n_trees,
        maxDepth=max_depth,
        stepSize=0.3,
        minInstancesPerNode=5,
        seed=SEED,
    )
    model = classifier.fit(_to_ml_vectors(examples))
    return _weighted_sum_sql(model.trees, model.treeWeights)


def score_candidates(candidates_column: str, model_sql: str) -> Column:
    """Score each struct in the array column ``candidates_column`` using its ``features`` field."""
    return expr(f"transform(`{candidates_column}`, candidate -> {model_sql})")


def _to_ml_vectors(examples: DataFrame) -> DataFrame:
    return examples.select(array_to_vector(col("features")).alias("features"), "label")


def _weighted_sum_sql(trees: list, weights: list[float]) -> str:
    tree_exprs = (
        _build_tree_sql(iter(TREE_NODE_PATTERN.findall(tree.toDebugString)))
        for tree in trees
    )
    return " + ".join(
        f"{weight!r}D * {tree_expr}" for weight, tree_expr in zip(weights, tree_exprs)
    )


def _build_tree_sql(nodes: Iterator[tuple[str, str, str]]) -> str:
    feature_idx, threshold, prediction = next(nodes)
    if prediction:
        return f"{prediction}D"
    return f"if(candidate.features[{feature_idx}] <= {threshold}D, {_build_tree_sql(nodes)}, {_build_tree_sql(nodes)})"
