"""Means and covariances that can be persisted and updated incrementally.

Moments are a struct of the row count (``rows``), the ``means`` of the features and label, and the ``covariances`` of
each feature with every feature and the label. They are stored centred, because raw sums of squares suffer catastrophic
cancellation for low-variance features. See T. F. Chan, G. H. Golub and R. J. LeVeque, *Algorithms for computing the
sample variance*, 1983.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, WindowSpec
from pyspark.sql.functions import array, avg, count, covar_pop, struct, try_divide, when

from tallyhouse.functions.exact import null_to_zero


def moments_over(
    window: WindowSpec, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Compute the moments over a window. All values are 0 for an empty window frame."""
    columns = (*feature_cols, label_col)
    return _moments_struct(
        count("*").over(window),
        [null_to_zero(avg(name).over(window)) for name in columns],
        [
            null_to_zero(covar_pop(*pair).over(window))
            for pair in product(feature_cols, columns)
        ],
    )


def merge_moments(previous: Column, current: Column, n_features: int) -> Column:
    """Merge the moments of two disjoint sets of rows. ``previous`` may be null."""
    row_count = previous["rows"] + current["rows"]
    weight = null_to_zero(try_divide(current["rows"], row_count))
    mean_deltas = [
        current["means"][index] - previous["means"][index]
        for index in range(n_features + 1)
    ]
    covariances = [
        (1 - weight) * (previous["covariances"][index] + weight * left * right)
        + weight * current["covariances"][index]
        for index, (left, right) in enumerate(product(mean_deltas[:-1], mean_deltas))
    ]
    means = [
        previous["means"][index] + weight * delta
        for index, delta in enumerate(mean_deltas)
    ]
    return when(previous.isNull(), current).otherwise(
        _moments_struct(row_count, means, covariances)
    )


def _moments_struct(
    row_count: Column, means: Sequence[Column], covariances: Sequence[Column]
) -> Column:
    return struct(
        row_count.alias("rows"),
        array(*means).alias("means"),
        array(*covariances).alias("covariances"),
    )
