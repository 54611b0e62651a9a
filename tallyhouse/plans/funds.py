"""End-of-day fund pipeline: load prices, NAV notices, holdings and bond yields."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, to_date

from tallyhouse.defaults import RUN_DATE
from tallyhouse.funds import loading
from tallyhouse.funds.quotes import distinct_quotes, published_navs
from tallyhouse.funds.tables import FUND_HOLDINGS
from tallyhouse.funds.universe import get_client_funds
from tallyhouse.operators.snapshots import latest_snapshot
from tallyhouse.plans.stages import Run
from tallyhouse.sources.tables import COMPANIES, FUND_QUOTES, LANDED_FILES
from tallyhouse.sources.warehouse import Warehouse


def fund_daily_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_date: date | None = None
) -> DataFrame:
    """Load all landed fund files and return each fund's current state.

    If ``run_date`` is given, files received after it are deferred to a later run.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    run = Run(warehouse, "fund_daily_run", run_date or RUN_DATE)
    landed = warehouse.read(LANDED_FILES)
    if run_date:
        landed = landed.where(to_date("received_at") <= run_date)

    def load_quotes() -> None:
        # Load prices first so that a NAV notice can be merged into a date appended in this run.
        run.stages(prices=partial(loading.append_prices, warehouse, landed))
        run.stages(nav_notices=partial(loading.merge_nav_notices, warehouse, landed))

    run.stages(
        quotes=load_quotes,
        holdings=partial(loading.book_landed_holdings, warehouse, landed),
        bond_yields=partial(loading.load_bond_yields, warehouse, landed),
    )
    return _build_summary(
        warehouse.read(COMPANIES),
        warehouse.read(FUND_QUOTES),
        warehouse.read(FUND_HOLDINGS),
    )


def _build_summary(
    companies: DataFrame, quotes: DataFrame, holdings: DataFrame
) -> DataFrame:
    prices = (
        distinct_quotes(quotes, "close_price")
        .groupBy(col("symbol").alias("fund"))
        .agg(
            count("*").alias("quote_days"),
            F.max("quote_date").alias("last_quote_date"),
            max_by("close_price", "quote_date").alias("last_close"),
        )
    )
    holding_totals = (
        latest_snapshot(holdings, ["fund"], "holding_date")
        .groupBy("fund")
        .agg(
            count("*").alias("holdings"), F.sum("market_value").alias("holdings_value")
        )
    )
    return (
        get_client_funds(companies)
        .join(prices, "fund", "left")
        .join(published_navs(quotes).drop("units"), "fund", "left")
        .join(holding_totals, "fund", "left")
        .fillna(0, ["quote_days", "holdings", "holdings_value"])
    )
