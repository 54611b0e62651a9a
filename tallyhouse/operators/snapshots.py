"""Row selection operators: latest snapshot, top-N, deduplication and high-water mark filtering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct

from tallyhouse.functions import ColumnLike
from tallyhouse.operators.joins import lookup_join


def latest_snapshot(
    df: DataFrame, keys: Sequence[str], *version_cols: str
) -> DataFrame:
    """Return all rows at each key's latest version, comparing ``version_cols`` in order.

    Snapshots can be arbitrarily large, so versions are aggregated and joined back instead of ranked in a window.
    """
    if len(version_cols) == 1:
        latest_versions = df.groupBy(*keys).agg(
            F.max(version_cols[0]).alias(version_cols[0])
        )
    else:
        latest_versions = (
            df.groupBy(*keys)
            .agg(F.max(struct(*version_cols)).alias("_newest"))
            .select(*keys, "_newest.*")
        )
    return lookup_join(df, latest_versions, [*keys, *version_cols], "left_semi").select(
        *df.columns
    )


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per key, with a 1-based rank in ``place``.

    Spark applies the limit in every map task before the shuffle (``WindowGroupLimit``, for limits up to 1,000), so a
    hot key's rows are never all shuffled to one task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).where(col("place") <= limit)


def top_overall(df: DataFrame, order_by: Sequence[ColumnLike], limit: int) -> DataFrame:
    """Return the top ``limit`` rows, with a 1-based rank in ``place``. The limit is applied before the window."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn("place", row_number().over(Window.orderBy(*order_by)))
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order."""
    return top_per_key(df, keys, order_by, 1).drop("place")


def filter_newer_than(
    incoming: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    version_col: str,
    or_equal: bool = False,
) -> DataFrame:
    """Return incoming rows that are newer than their key's high-water mark in ``existing``, or whose key is new."""
    high_water_marks = existing.groupBy(*keys).agg(F.max(version_col).alias("_mark"))
    is_newer = (
        col(version_col) >= col("_mark")
        if or_equal
        else col(version_col) > col("_mark")
    )
    return (
        lookup_join(incoming, high_water_marks, keys)
        .where(col("_mark").isNull() | is_newer)
        .select(*incoming.columns)
    )
