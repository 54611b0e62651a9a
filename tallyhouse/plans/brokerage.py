"""Daily brokerage pipeline: compute market share and managed turnover from landed trade pages and market sheets."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tallyhouse.brokerage import loading, market, turnover
from tallyhouse.brokerage.tables import (
    CLEAN_FILLS,
    MANAGED_TURNOVER,
    MARKET_SHARE,
    MARKET_SHEETS,
)
from tallyhouse.defaults import RUN_DATE
from tallyhouse.plans.stages import Run
from tallyhouse.sources.tables import COMPANIES
from tallyhouse.sources.warehouse import Warehouse


def brokerage_daily_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Load market sheets and trade pages, refresh the fills and both turnover tables, and return daily totals."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    run = Run(warehouse, "brokerage_daily_run", run_date)
    run.stages(
        market_sheets=partial(loading.load_market_sheets, warehouse),
        late_fills=partial(loading.merge_late_fills, warehouse, run_date),
    )
    sheets = warehouse.read(MARKET_SHEETS)
    run.stages(
        clean_fills=partial(
            loading.ingest_fills, warehouse, market.get_instrument_titles(sheets)
        )
    )
    fills = warehouse.read(CLEAN_FILLS)
    companies = warehouse.read(COMPANIES)
    run.stages(
        market_share=lambda: warehouse.replace(
            MARKET_SHARE, turnover.broker_market_share(fills, sheets)
        ),
        managed_turnover=lambda: warehouse.overwrite(
            MANAGED_TURNOVER, turnover.managed_turnover(fills, companies)
        ),
    )
    return _build_summary(
        fills, warehouse.read(MARKET_SHARE), warehouse.read(MANAGED_TURNOVER)
    )


def _build_summary(
    fills: DataFrame, market_share: DataFrame, managed_turnover: DataFrame
) -> DataFrame:
    is_total = col("asset_class") == turnover.TOTAL
    daily_turnover = managed_turnover.groupBy("trade_date").agg(
        *[
            total.alias(f"{name}_value")
            for name, total in turnover.sum_by_asset_class("broker_value").items()
        ],
        F.max(when(is_total, col("managed_value"))).alias("managed_value"),
    )
    return (
        fills.groupBy("trade_date")
        .agg(count("*").alias("fill_count"))
        .join(daily_turnover, "trade_date")
        .join(
            market_share.where(is_total).select(
                "trade_date", "market_value", "share_pct"
            ),
            "trade_date",
            "left",
        )
    )
