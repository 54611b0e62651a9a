"""Daily brokerage customer pipeline: merge late fills, then refresh holdings, cash balances and sales lists."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, lit, to_date

from tallyhouse.brokerage import cash, fills, fund_sales, loading, market, positions
from tallyhouse.brokerage.tables import (
    CASH_BALANCES,
    CURRENT_HOLDINGS,
    HOLDINGS_HISTORY,
    IDLE_CASH,
    PROSPECTS,
)
from tallyhouse.defaults import RUN_DATE
from tallyhouse.functions import named
from tallyhouse.plans.stages import Run
from tallyhouse.sources.revisions import read_current
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import COMPANIES, FILLS, MARKET_WATCH
from tallyhouse.sources.warehouse import Warehouse


def customer_daily_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_date: date = RUN_DATE
) -> DataFrame:
    """Merge late fills, refresh holdings and cash, rebuild the idle-cash and sales lists, and summarize each account.

    Late fills are merged first because they can trigger an account refresh or make an idle account active. Records
    without amounts do not count as fills and have neither effect.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    run = Run(warehouse, "customer_daily_run", run_date)
    run.stages(late_fills=partial(loading.merge_late_fills, warehouse, run_date))
    valid_fills = warehouse.read(FILLS).where(fills.has_amounts())
    companies = warehouse.read(COMPANIES)

    def refresh_holdings() -> None:
        titles = materialize(
            market.get_instrument_titles(
                market.get_daily_sheets(warehouse.read(MARKET_WATCH))
            )
        )
        accounts_to_refresh = {
            CURRENT_HOLDINGS: materialize(
                positions.get_client_symbol_traders(valid_fills, companies)
            ),
            HOLDINGS_HISTORY: positions.get_fixed_income_traders(
                fills.classify_fills(valid_fills, titles)
            ),
        }
        loading.refresh_holdings(warehouse, accounts_to_refresh)

    run.stages(
        holdings=refresh_holdings,
        cash=partial(loading.refresh_cash, warehouse, valid_fills),
    )
    balances = read_current(warehouse, CASH_BALANCES)
    history = read_current(warehouse, HOLDINGS_HISTORY)
    run.stages(
        idle_cash=lambda: warehouse.overwrite(
            IDLE_CASH, cash.idle_cash(balances, run_date)
        ),
        prospects=lambda: warehouse.overwrite(
            PROSPECTS, fund_sales.prospects(history, companies)
        ),
    )
    return _build_summary(warehouse, valid_fills)


def _build_summary(warehouse: Warehouse, valid_fills: DataFrame) -> DataFrame:
    aggregations = {
        "holdings": count("*"),
        "market_value": F.sum("market_value"),
        "refreshed": bool_or("refreshed"),
    }
    holding_totals = (
        read_current(warehouse, CURRENT_HOLDINGS)
        .groupBy("account")
        .agg(*named(aggregations))
    )
    last_trade_dates = valid_fills.groupBy("account").agg(
        F.max(to_date("ts")).alias("last_trade_date")
    )
    history_days = count_distinct("position_date").alias("history_days")
    prospects = (
        warehouse.read(PROSPECTS)
        .where(col("list_name") == "full")
        .select("account", "place", "market_value")
    )
    return (
        holding_totals.join(last_trade_dates, "account", "full")
        .join(
            read_current(warehouse, HOLDINGS_HISTORY)
            .groupBy("account")
            .agg(history_days),
            "account",
            "left",
        )
        .join(
            read_current(warehouse, CASH_BALANCES).select("account", "adjusted"),
            "account",
            "left",
        )
        .join(
            warehouse.read(IDLE_CASH).select("account", lit(True).alias("is_idle")),
            "account",
            "left",
        )
        .join(
            prospects.toDF("account", "prospect_place", "rival_value"),
            "account",
            "left",
        )
        .fillna(
            {
                "holdings": 0,
                "market_value": 0,
                "history_days": 0,
                "refreshed": False,
                "is_idle": False,
            }
        )
        .select(
            "account",
            "holdings",
            "market_value",
            "history_days",
            "refreshed",
            "adjusted",
            "last_trade_date",
            "is_idle",
            "prospect_place",
            "rival_value",
        )
    )
