"""Lookup, substring and as-of joins, all expressed as equi-joins or windows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    contains,
    explode,
    last,
    lit,
    sequence,
    substring,
    transform,
)

NGRAM_LENGTH = 3


def lookup_join(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a fact table with possibly skewed keys to a dimension of any size.

    No broadcast hint is used: Spark broadcasts the dimension if statistics or adaptive query execution (AQE) show it
    is small. Otherwise the plan qualifies for AQE skew-join splitting: both sides come directly from a shuffle, and no
    downstream step relies on the output partitioning. When joining a small aggregate to a very large fact table,
    ``materialize`` the aggregate first so that its size is known before the facts are shuffled.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    # The extra join key does not affect matches. Dropping it stops downstream aggregations from reusing the join's
    # partitioning, which Spark would otherwise preserve by keeping each key in a single task.
    facts, dimension = (
        side.withColumn("_extra", F.hash(col(join_keys[0]).cast("string")))
        for side in (facts, dimension)
    )
    return facts.join(dimension, [*join_keys, "_extra"], how).drop("_extra")


def flag_matches(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether each row's keys exist in ``lookup``."""
    matches = lookup.select(*keys).distinct().withColumn(flag_col, lit(True))
    return lookup_join(facts, matches, keys).select(
        *facts.columns, col(flag_col).isNotNull().alias(flag_col)
    )


def contains_join(
    texts: DataFrame, text_col: str, substrings: DataFrame, substring_col: str
) -> DataFrame:
    """Inner join rows where ``text_col`` contains ``substring_col``, avoiding a cross join.

    A text can only contain a substring if it contains that substring's leading n-gram, so n-grams are used as the
    join key.
    """
    ngrams = [
        transform(
            sequence(lit(1), F.length(text_col) + 1),
            lambda start: substring(text_col, start, lit(length)),
        )
        for length in range(NGRAM_LENGTH + 1)
    ]
    text_ngrams = texts.withColumn("_gram", explode(array_distinct(concat(*ngrams))))
    prefix_index = substrings.withColumn(
        "_gram", substring(substring_col, 1, NGRAM_LENGTH)
    )
    return (
        text_ngrams.join(prefix_index, "_gram")
        .where(contains(text_col, substring_col))
        .drop("_gram")
    )


def asof_join(
    df: DataFrame, history: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Add the latest non-null value of each ``history`` value column on or before each row's date.

    Assumes both sides have only one or two rows per key and date, so the date range bounds each window partition.
    """
    value_cols = [name for name in history.columns if name not in (*keys, date_col)]
    timeline = df.withColumn("_is_row", lit(True)).unionByName(
        history.withColumn("_is_row", lit(False)), allowMissingColumns=True
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(date_col, "_is_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = timeline.withColumns(
        {name: last(name, ignorenulls=True).over(running_window) for name in value_cols}
    )
    return filled.where("_is_row").drop("_is_row")
