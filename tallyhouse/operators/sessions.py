"""Forward-fill sparse daily rows to one row per trading session."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lead,
    row_number,
    sequence,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize


def forward_fill_sessions(
    sparse_df: DataFrame, sessions: DataFrame, entity_cols: Sequence[str], date_col: str
) -> DataFrame:
    """Forward-fill each entity's row over the symbol's sessions, until its next row or the last session.

    ``sparse_df`` has at most one row per symbol, entity and date. ``sessions`` has one row per symbol and date, plus
    any session attributes. ``is_own_day`` is true for original rows and false for filled rows.

    Sessions are numbered, and each row is exploded into a range of session numbers within its entity's hash partition.
    This avoids skew from large symbols and keeps the cost independent of the calendar length.
    """
    attribute_cols = [
        name for name in sessions.columns if name not in ("symbol", date_col)
    ]
    symbol_window = Window.partitionBy("symbol")
    index_cols = {
        "_session": row_number().over(symbol_window.orderBy(date_col)),
        "_last": count("*").over(symbol_window),
    }
    calendar = materialize(sessions.withColumns(index_cols))

    numbered = lookup_join(
        sparse_df,
        calendar.drop(*attribute_cols).withColumnRenamed("_session", "_own"),
        ["symbol", date_col],
        "inner",
    )
    next_row_session = lead("_own").over(
        Window.partitionBy("symbol", *entity_cols).orderBy(date_col)
    )
    fill_ranges = numbered.withColumn(
        "_last", coalesce(next_row_session - 1, col("_last").cast("int"))
    ).drop(date_col)
    dense_df = fill_ranges.withColumn("_session", explode(sequence("_own", "_last")))
    return lookup_join(
        dense_df, calendar.drop("_last"), ["symbol", "_session"], "inner"
    ).select(
        *sparse_df.drop(date_col).columns,
        date_col,
        *attribute_cols,
        (col("_session") == col("_own")).alias("is_own_day")
    )
