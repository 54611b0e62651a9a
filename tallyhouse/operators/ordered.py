"""Running totals, running products, gap filling and ranks over groups of any size.

A plain window sorts a whole group in one task. These operators split each group into blocks, process the blocks in
parallel, and combine the results using per-block summaries. The group-level window sees only one row per block.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    exp,
    isnotnull,
    last,
    lit,
    log,
    max_by,
    min_by,
    monotonically_increasing_id,
    rint,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.functions import ColumnLike
from tallyhouse.functions.exact import null_to_zero
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    block: Column | None,
    order: Sequence[ColumnLike],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a cumulative sum per key, including the current row, for each entry in ``totals``.

    ``block`` must be non-decreasing in ``order`` and have few rows per value. If it is None, blocks come from range
    partitioning, as in ``number_rows``. Keys and blocks must not be null.
    """
    with_blocks = _with_block_column(df, keys, block, order)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        with_blocks.groupBy(*keys, "_block")
        .agg(*[F.sum(value).alias(name) for name, value in totals.items()])
        .select(
            *keys,
            "_block",
            *[
                null_to_zero(F.sum(name).over(preceding_window)).alias(
                    f"_before_{name}"
                )
                for name in totals
            ],
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        with_blocks.withColumns(
            {name: F.sum(value).over(running_window) for name, value in totals.items()}
        )
        .join(offsets, [*keys, "_block"])
        .select(
            *df.columns,
            *[(col(name) + col(f"_before_{name}")).alias(name) for name in totals],
        )
    )


def running_product(
    df: DataFrame,
    keys: Sequence[str],
    block: Column | None,
    order: Sequence[ColumnLike],
    factor_col: str,
    output_col: str,
) -> DataFrame:
    """Add the cumulative product of ``factor_col`` per key, including the current row, using ``running_totals``.

    Sums log magnitudes and counts zeros and negative factors separately, so the result stays correct even if an
    intermediate product overflows or underflows a double. Null factors are treated as 1.
    """
    factor = coalesce(col(factor_col).cast("double"), lit(1.0))
    is_zero = (factor == 0).cast("int")
    is_negative = (factor < 0).cast("int")
    totals = {
        "_log": null_to_zero(log(F.abs(factor))),
        "_zeros": is_zero,
        "_flips": is_negative,
    }
    product = when(col("_zeros") > 0, 0.0).otherwise(
        (1 - col("_flips") % 2 * 2) * exp("_log")
    )
    return (
        running_totals(df, keys, block, order, totals)
        .withColumn(output_col, product)
        .drop(*totals)
    )


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    block: Column | None,
    order: Sequence[str],
    forward: Mapping[str, str] | None = None,
    backward: Mapping[str, str] | None = None,
) -> DataFrame:
    """Forward-fill and backward-fill nulls within each key, using blocks as in ``running_totals``.

    ``forward`` and ``backward`` map output columns to source columns. Forward fill takes the last non-null value at or
    before each row; backward fill takes the first at or after it. ``order`` is ascending and must have no nulls or ties.
    """
    with_blocks = _with_block_column(df, keys, block, order)
    boundary_aggs = []
    carryover_exprs = []
    fill_exprs = {}
    for column_map, direction, boundary_fn in (
        (forward, asc, max_by),
        (backward, desc, min_by),
    ):
        preceding_window = (
            Window.partitionBy(*keys)
            .orderBy(direction("_block"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        block_window = Window.partitionBy(*keys, "_block").orderBy(
            *map(direction, order)
        )
        for output_col, source_col in (column_map or {}).items():
            boundary_col = f"_edge_{len(boundary_aggs)}"
            boundary_aggs.append(
                boundary_fn(
                    source_col, when(isnotnull(source_col), struct(*order))
                ).alias(boundary_col)
            )
            carryover_exprs.append(
                last(boundary_col, ignorenulls=True)
                .over(preceding_window)
                .alias(boundary_col)
            )
            in_block_value = last(source_col, ignorenulls=True).over(
                block_window.rowsBetween(Window.unboundedPreceding, 0)
            )
            fill_exprs[output_col] = coalesce(in_block_value, boundary_col)
    carryovers = (
        with_blocks.groupBy(*keys, "_block")
        .agg(*boundary_aggs)
        .select(*keys, "_block", *carryover_exprs)
    )
    return (
        with_blocks.join(carryovers, [*keys, "_block"])
        .withColumns(fill_exprs)
        .select(*dict.fromkeys([*df.columns, *fill_exprs]))
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike], output_col: str
) -> DataFrame:
    """Add a 1-based row number per key, for orderings with no natural blocks. ``order`` must have no ties.

    Range partitioning gives evenly sized blocks regardless of the value distribution. Its bounds are sampled, so the
    sorted rows are materialized once to give all downstream steps the same ranges.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {"_range": spark_partition_id(), "_position": monotonically_increasing_id()}
        )
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(count("*").alias("rows"), F.min("_position").alias("start"))
        .select(
            *keys,
            "_range",
            (
                null_to_zero(F.sum("rows").over(preceding_window)) + 1 - col("start")
            ).alias("_shift"),
        )
    )
    with_offsets = lookup_join(partitioned, offsets, [*keys, "_range"], "inner")
    return with_offsets.select(
        *df.columns, (col("_position") + col("_shift")).alias(output_col)
    )


def average_rank(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    descending: bool = False,
) -> DataFrame:
    """Rank rows within each key by a numeric column, assigning ties their average rank."""
    sort_value = -col(value_col) if descending else col(value_col)
    value_counts = df.groupBy(*keys, value_col).agg(count("*").alias("tied"))
    cumulative_counts = running_totals(
        value_counts, keys, rint(sort_value), [sort_value], {"last_place": col("tied")}
    )
    ranks = cumulative_counts.select(
        *keys, value_col, (col("last_place") - (col("tied") - 1) / 2).alias(output_col)
    )
    return lookup_join(df, ranks, [*keys, value_col], "inner").select(
        *df.columns, output_col
    )


def _with_block_column(
    df: DataFrame,
    keys: Sequence[str],
    block: Column | None,
    order: Sequence[ColumnLike],
) -> DataFrame:
    if block is None:
        return materialize(
            df.repartitionByRange(*keys, *order).withColumn(
                "_block", spark_partition_id()
            )
        )
    return df.withColumn("_block", block)
