"""Fund and bond jobs. Each takes a SparkSession, the input data directory and an optional warehouse directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.brokerage.market import get_latest_sheet, get_daily_sheets
from tallyhouse.defaults import HOLIDAYS, RUN_DATE
from tallyhouse.functions.jalali import Holidays
from tallyhouse.funds import (
    bonds,
    limits,
    loading,
    portfolio,
    price_path,
    quotes,
    returns,
    tables,
    universe,
    yields,
)
from tallyhouse.funds.price_path import PricePlan
from tallyhouse.funds.valuation import compute_daily_valuation
from tallyhouse.office.calendar import load_holidays, store_holidays
from tallyhouse.operators.joins import flag_matches
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import (
    COMPANIES,
    FUND_QUOTES,
    LANDED_FILES,
    MARKET_WATCH,
    POSITIONS,
)
from tallyhouse.sources.warehouse import Warehouse


def _read_current_assets(warehouse: Warehouse) -> DataFrame:
    return portfolio.get_current_assets(
        warehouse.read(COMPANIES), warehouse.read(POSITIONS)
    )


def _read_current_securities(warehouse: Warehouse) -> DataFrame:
    return portfolio.get_current_securities(
        warehouse.read(COMPANIES), warehouse.read(POSITIONS)
    )


def _read_fixed_income_returns(warehouse: Warehouse) -> DataFrame:
    trailing = returns.trailing_returns(
        warehouse.read(FUND_QUOTES), warehouse.read(COMPANIES)
    )
    return returns.fixed_income_returns(
        trailing,
        universe.build_fund_universe(get_latest_sheet(warehouse.read(MARKET_WATCH))),
    )


def _read_bond_liquidity(warehouse: Warehouse) -> DataFrame:
    lines = materialize(
        bonds.parse_yield_lines(
            bonds.get_daily_yield_downloads(warehouse.read(LANDED_FILES))
        )
    )
    return bonds.compute_bond_liquidity(
        bonds.bond_yields(lines), get_daily_sheets(warehouse.read(MARKET_WATCH))
    )


def fund_universe(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    type_overrides: dict | None = None,
) -> DataFrame:
    """Classify the exchange-traded funds in the latest market sheet. ``type_overrides`` maps symbols to types."""
    sheet = get_latest_sheet(
        Warehouse(spark, data_dir, warehouse_dir).read(MARKET_WATCH)
    )
    return universe.build_fund_universe(sheet, type_overrides)


def fund_price_append(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append new daily quotes from the downloaded price histories and return the appended rows."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return loading.append_prices(warehouse, warehouse.read(LANDED_FILES))


def fund_nav_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge landed NAV notices into the quotes and return every quote's NAV and units with an ``updated`` flag."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    notices = loading.merge_nav_notices(warehouse, warehouse.read(LANDED_FILES))
    merged = quotes.distinct_quotes(
        warehouse.read(FUND_QUOTES), "nav_statistical", "units"
    )
    return flag_matches(merged, notices, quotes.QUOTE, "updated")


def bond_yields_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the three scraped yield sheets into one table."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    loading.load_bond_yields(warehouse, warehouse.read(LANDED_FILES))
    return warehouse.read(tables.BOND_YIELDS)


def fund_holdings(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert each fund's daily holdings and total value."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    loading.upsert_fund_holdings(warehouse, warehouse.read(POSITIONS))
    return warehouse.read(tables.FUND_HOLDINGS).drop("taken_at")


def fund_daily_valuation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Value each fund's holdings at the close of every market day, and compound the daily returns."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return compute_daily_valuation(
        warehouse.read(COMPANIES),
        warehouse.read(POSITIONS),
        warehouse.read(MARKET_WATCH),
    )


def nav_premium(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the history of the gap between each fund's net asset values and its price."""
    return quotes.nav_premium(
        Warehouse(spark, data_dir, warehouse_dir).read(FUND_QUOTES)
    )


def latest_nav_premium(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each fund's latest gap between NAV and price, along with its widest historical gap."""
    return quotes.latest_nav_premium(
        Warehouse(spark, data_dir, warehouse_dir).read(FUND_QUOTES)
    )


def trailing_returns(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    target_pct: float = returns.TARGET_PCT,
) -> DataFrame:
    """Compute each fund's returns over seven trailing horizons, and their gap to a target."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return returns.trailing_returns(
        warehouse.read(FUND_QUOTES), warehouse.read(COMPANIES), target_pct
    )


def fund_rank(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank the fixed-income funds by compound annual return at each horizon."""
    return returns.fund_rank(
        _read_fixed_income_returns(Warehouse(spark, data_dir, warehouse_dir))
    )


def best_worst_funds(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the best- and worst-performing fixed-income funds at each horizon."""
    return returns.best_worst_funds(
        _read_fixed_income_returns(Warehouse(spark, data_dir, warehouse_dir))
    )


def periodic_returns(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute each fund's latest daily, weekly, monthly, quarterly and half-yearly returns."""
    return returns.periodic_returns(
        Warehouse(spark, data_dir, warehouse_dir).read(FUND_QUOTES)
    )


def target_price_path(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    start: date = PricePlan.start,
    target_pct: float = PricePlan.target_pct,
    share_before: float = PricePlan.share_before,
    days_before: int = PricePlan.days_before,
    share_after: float = PricePlan.share_after,
    days_after: int = PricePlan.days_after,
    holidays: Holidays = HOLIDAYS,
) -> DataFrame:
    """Project each fund's prices for one year at a target yield and compare them with its actual prices."""
    plan = PricePlan(
        start, target_pct, share_before, days_before, share_after, days_after
    )
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    prices = warehouse.read(FUND_QUOTES).where(col("quote_date") >= start)
    return price_path.build_target_price_path(
        prices, plan.for_all(prices), load_holidays(warehouse, holidays)
    )


def price_plan_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    plans: DataFrame | None = None,
    holidays: Holidays | None = None,
) -> DataFrame:
    """Store per-fund price plans and movable holidays, rebuild all schedules and return a monthly summary.

    ``plans`` contains a symbol and the ``target_price_path`` settings, and is upserted by symbol.
    ``holidays`` overwrites the entire stored list. Omitting either argument leaves its stored data unchanged.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    prices = warehouse.read(FUND_QUOTES)
    if holidays is not None:
        store_holidays(warehouse, holidays)
    incoming_plans = (
        PricePlan().for_all(prices).limit(0)
        if plans is None
        else price_path.normalize_plans(plans)
    )
    warehouse.replace(tables.PRICE_PLANS, incoming_plans)
    stored_plans = warehouse.read(tables.PRICE_PLANS)
    schedules = price_path.build_target_price_path(
        prices, stored_plans, load_holidays(warehouse)
    )
    warehouse.replace(
        tables.PRICE_SCHEDULES, schedules, scope=stored_plans.select("symbol")
    )
    return price_path.aggregate_monthly_targets(
        warehouse.read(tables.PRICE_SCHEDULES), stored_plans
    )


def asset_mix(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute each fund's allocation across deposits, stocks, corporate bonds and government bonds."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return portfolio.compute_asset_mix(
        warehouse.read(COMPANIES), _read_current_assets(warehouse)
    )


def asset_tree(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Break each fund down into individual holdings and banks, with subtotals at every level."""
    return portfolio.build_asset_tree(
        materialize(_read_current_assets(Warehouse(spark, data_dir, warehouse_dir)))
    )


def reconcile_nav(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare each fund's booked assets with its published NAV times its units."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return portfolio.reconcile_nav(
        warehouse.read(COMPANIES),
        _read_current_assets(warehouse),
        warehouse.read(FUND_QUOTES),
    )


def limit_compliance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check every fund against its investment limits."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return limits.check_limit_compliance(
        warehouse.read(COMPANIES), materialize(_read_current_assets(warehouse))
    )


def allocate_inflow(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    inflows: DataFrame | None = None,
) -> DataFrame:
    """Allocate each fund's inflow across asset classes. Without ``inflows``, every fund uses the default amount."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    companies = warehouse.read(COMPANIES)
    planned_inflows = (
        limits.build_uniform_inflows(companies) if inflows is None else inflows
    )
    return limits.allocate_inflow(
        companies, _read_current_assets(warehouse), planned_inflows
    )


def deposit_yield(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute each fund's effective deposit rate, per bank and overall."""
    return yields.compute_deposit_yield(
        Warehouse(spark, data_dir, warehouse_dir).read(COMPANIES)
    )


def class_yield(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the expected return of each fund's stocks, government bonds and corporate bonds."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return yields.compute_class_yield(
        warehouse.read(COMPANIES), _read_current_securities(warehouse)
    )


def portfolio_yield(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute each fund's overall expected return."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return yields.compute_portfolio_yield(
        warehouse.read(COMPANIES), _read_current_securities(warehouse)
    )


def bond_screen(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Screen bonds by yield, issuer, time to maturity and liquidity."""
    return bonds.build_bond_screen(
        _read_bond_liquidity(Warehouse(spark, data_dir, warehouse_dir)), run_date
    )


def benchmark_yields(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare each fund's deposit rate with the yields of the most liquid bonds."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return yields.compute_benchmark_yields(
        warehouse.read(COMPANIES), _read_bond_liquidity(warehouse)
    )
