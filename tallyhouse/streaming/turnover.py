"""Daily turnover in tumbling event-time windows aligned to local midnight.

A stream of deduplicated fills updates the windows of the open days, and each batch upserts the windows it changed. The
watermark evicts a day's windows when the day closes. Fills that arrive after that are added to the stored totals.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, to_date, window

from tallyhouse.defaults import UTC_OFFSET_SECONDS
from tallyhouse.functions import named
from tallyhouse.functions.clock import to_instant, to_local_time
from tallyhouse.functions.exact import sum_if
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Table, Warehouse
from tallyhouse.streaming.fills import OPEN_DAYS, is_ahead_of_watermark

COUNTED_FILLS = Table("live_turnover_fills", dated_by="trade_date", daily_folders=True)
LIVE_TURNOVER = Table("live_turnover", key=("trade_date", "asset_class"))

TURNOVER_SCHEMA = "trade_date date, asset_class string, fill_count bigint, buy_value bigint, sell_value bigint"
SECONDS_PER_DAY = 86_400


def turnover_aggregates() -> dict[str, Column]:
    """Return aggregate expressions for deduplicated fills: the fill count and the net value per side."""
    side_totals = {
        f"{side.lower()}_value": sum_if(col("side") == side, "net_value")
        for side in ("Buy", "Sell")
    }
    return {"fill_count": count("*"), **side_totals}


def add_fills_to_totals(
    existing_totals: DataFrame, fills: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Add the ``turnover_aggregates`` of new fills to ``existing_totals``, returning only the keys in ``fills``."""
    aggregates = turnover_aggregates()
    deltas = fills.groupBy(*key_cols).agg(*named(aggregates))
    combined_df = deltas.unionByName(
        existing_totals.join(deltas, key_cols, "left_semi")
    )
    return combined_df.groupBy(*key_cols).agg(
        *[F.sum(name).alias(name) for name in aggregates]
    )


def read_stored_turnover(warehouse: Warehouse) -> DataFrame:
    """Read the stored daily totals, or return an empty DataFrame if there are none yet."""
    return warehouse.read_or_empty(
        LIVE_TURNOVER, like=warehouse.no_rows(TURNOVER_SCHEMA)
    )


def with_daily_window_totals(fills: DataFrame) -> DataFrame:
    """Union a stream of deduplicated fills with its updated window totals, which have a non-null ``fill_count``."""
    aggregates = turnover_aggregates()
    daily_window = window(
        "traded_at",
        "1 day",
        startTime=f"{-UTC_OFFSET_SECONDS % SECONDS_PER_DAY} seconds",
    )
    totals = (
        fills.withColumn("traded_at", to_instant("ts"))
        .withWatermark("traded_at", f"{OPEN_DAYS} days")
        .groupBy(daily_window, "asset_class")
        .agg(*named(aggregates))
        .select(
            to_date(to_local_time("window.start")).alias("trade_date"),
            "asset_class",
            *aggregates,
        )
    )
    return totals.unionByName(
        fills.select(*LIVE_TURNOVER.key, "side", "net_value"), allowMissingColumns=True
    )


def store_turnover(warehouse: Warehouse, batch: DataFrame, label: str) -> None:
    """Upsert the open days' totals from a ``with_daily_window_totals`` batch and add its late fills to closed days."""
    existing_totals = read_stored_turnover(warehouse)
    is_window_total = isnotnull("fill_count")
    updates = materialize(
        batch.where(
            is_window_total
            == is_ahead_of_watermark(
                existing_totals.agg(F.max("trade_date")).first()[0]
            )
        )
    )
    if not updates.isEmpty():
        corrected_totals = add_fills_to_totals(
            existing_totals, updates.where(~is_window_total), list(LIVE_TURNOVER.key)
        )
        warehouse.replace(
            LIVE_TURNOVER,
            updates.where(is_window_total)
            .select(*existing_totals.columns)
            .union(corrected_totals),
            label=label,
        )
