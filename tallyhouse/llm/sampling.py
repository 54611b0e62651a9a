"""Deterministic, size-bounded sampling of labelled rows for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tallyhouse.sources.scratch import materialize

UNIFORM_RESOLUTION = 1 << 53


def deterministic_uniform(*columns: str | Column) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is independent of partitioning and task retries."""
    return pmod(xxhash64(*columns), lit(UNIFORM_RESOLUTION)) / UNIFORM_RESOLUTION


def bounded_sample(
    df: DataFrame, max_rows: int, population: Column | None = None
) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows, materialized once to shared scratch storage. Duplicates count once.

    Each row is sampled with probability ``max_rows / population``, where ``population`` defaults to the row count. It
    can vary by row to produce a class-balanced sample.
    """
    sample_key = deterministic_uniform(*df.columns) * (
        lit(df.count()) if population is None else population
    )
    sampled = materialize(
        df.withColumn("_draw", sample_key).where(col("_draw") < max_rows).distinct()
    )
    cutoff_row = (
        sampled.select("_draw")
        .orderBy("_draw")
        .limit(max_rows + 1)
        .offset(max_rows)
        .first()
    )
    return (
        sampled.where(col("_draw") < cutoff_row[0]) if cutoff_row else sampled
    ).drop("_draw")
