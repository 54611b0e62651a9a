"""Partitioning helpers for stages that are compute-heavy relative to their input size."""

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 500_000


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows across all cores. AQE only considers byte size and would coalesce them into a few tasks."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *keys)


def estimate_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that uses all cores and limits each task to about ``ROWS_PER_TASK`` rows."""
    return max(spark.sparkContext.defaultParallelism, -(-n_rows // ROWS_PER_TASK))
