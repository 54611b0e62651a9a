"""Brokerage jobs. Each takes a Spark session, the input data directory and an optional warehouse directory."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnull

from tallyhouse.brokerage import (
    accounts,
    cash,
    directory,
    fills,
    fund_sales,
    loading,
    market,
    positions,
    tables,
    turnover,
)
from tallyhouse.defaults import HOLIDAYS, RUN_DATE
from tallyhouse.functions.jalali import Holidays
from tallyhouse.office.calendar import load_holidays
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import run_concurrently
from tallyhouse.sources.landed import filter_files_by_kind, filter_files_with_owner
from tallyhouse.sources.revisions import read_current, upsert
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import (
    COMPANIES,
    FILLS,
    LANDED_FILES,
    MARKET_WATCH,
    POSITIONS,
    SHARE_REGISTER,
)
from tallyhouse.sources.warehouse import Warehouse

RECORD_COLUMNS = (
    "file_id",
    "record_no",
    "account",
    "ts",
    "trade_no",
    "symbol",
    "isin",
    "side",
    "volume",
    "price",
    "net_value",
    "commission",
    "is_bond",
    "branch",
)


def _read_market_sheets(warehouse: Warehouse) -> DataFrame:
    return market.get_daily_sheets(warehouse.read(MARKET_WATCH))


def _read_instrument_titles(warehouse: Warehouse) -> DataFrame:
    return materialize(market.get_instrument_titles(_read_market_sheets(warehouse)))


def _read_classified_fills(warehouse: Warehouse) -> DataFrame:
    return fills.classify_fills(
        warehouse.read(FILLS), _read_instrument_titles(warehouse)
    )


def market_sheet_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load each day's latest complete market sheet, with normalized names and fund and bond flags."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    loading.load_market_sheets(warehouse)
    return warehouse.read(tables.MARKET_SHEETS)


def market_day_gaps(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
    holidays: Holidays = HOLIDAYS,
) -> DataFrame:
    """List the dates that need a backfill because their market sheet is missing or failed to download."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    market_holidays = load_holidays(warehouse, holidays)
    return market.market_day_gaps(
        warehouse.read(MARKET_WATCH),
        warehouse.read(FILLS),
        run_date,
        holidays=market_holidays,
    )


def fill_pages_read(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse the feed's trade pages, store valid records, quarantine the rest, and return all records."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    records = loading.load_trade_pages(
        warehouse, filter_files_by_kind(warehouse.read(LANDED_FILES), "feed_fills")
    )
    return records.dropna(subset=["record_no"]).select(
        *RECORD_COLUMNS, isnull("problem").alias("is_valid")
    )


def fills_ingest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store deduplicated fills by trade date, with each instrument's title and asset class."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    loading.ingest_fills(warehouse, _read_instrument_titles(warehouse))
    return warehouse.read(tables.CLEAN_FILLS).drop("deliveries")


def fills_late_reload(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Merge late-arriving fills from the last 30 days into the stored fills and return daily control totals."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    added = loading.merge_late_fills(warehouse, run_date)
    return fills.compute_reload_totals(warehouse.read(FILLS), added)


def positions_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain each account's current holdings, refreshing accounts that recently traded a client's symbol."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    accounts_to_refresh = positions.get_client_symbol_traders(
        warehouse.read(FILLS), warehouse.read(COMPANIES)
    )
    loading.refresh_holdings(warehouse, {tables.CURRENT_HOLDINGS: accounts_to_refresh})
    holdings = read_current(warehouse, tables.CURRENT_HOLDINGS)
    return holdings.select(
        "account", "symbol", "volume", "market_value", "taken_at", "refreshed"
    )


def fixed_income_positions_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert landed snapshots into the daily holdings history for accounts that recently traded a fund or bond."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    accounts_to_refresh = positions.get_fixed_income_traders(
        _read_classified_fills(warehouse)
    )
    loading.refresh_holdings(warehouse, {tables.HOLDINGS_HISTORY: accounts_to_refresh})
    return (
        read_current(warehouse, tables.HOLDINGS_HISTORY)
        .groupBy(*positions.ACCOUNT_DAY)
        .agg(
            count("*").alias("holdings"),
            F.sum("market_value").alias("market_value"),
            bool_or("refreshed").alias("refreshed"),
        )
    )


def cash_balances_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert every trading account's latest cash balances. An older page never overwrites a newer balance."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    loading.refresh_cash(warehouse, warehouse.read(FILLS))
    return read_current(warehouse, tables.CASH_BALANCES)


def idle_cash(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
    min_idle_days: int = cash.IDLE_DAYS,
) -> DataFrame:
    """Find accounts that hold withdrawable cash but have stopped trading."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    records = cash.parse_balance_records(
        filter_files_with_owner(warehouse.read(LANDED_FILES), "feed_balance")
    )
    balances = cash.cash_balances(
        cash.reported_balances(records), warehouse.read(FILLS)
    )
    return cash.idle_cash(balances, run_date, min_idle_days)


def feed_dimensions_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the feed's five dimension tables, with one row per Id, and return their exploded fields."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    raw_records = directory.parse_directory_records(
        filter_files_by_kind(warehouse.read(LANDED_FILES), "feed_directory")
    )
    records = materialize(
        directory.get_latest_records(
            loading.parse_and_quarantine_pages(warehouse, "feed_directory", raw_records)
        )
    )

    def load_dimension(dimension: str) -> DataFrame:
        table = tables.DIRECTORY[dimension]
        warehouse.replace_older(
            table, records.where(col("dimension") == dimension), "origin"
        )
        return warehouse.read(table)

    dimension_dfs = run_concurrently(
        spark,
        *[partial(load_dimension, dimension) for dimension in directory.DIMENSIONS],
    )
    return directory.explode_record_fields(reduce(DataFrame.unionByName, dimension_dfs))


def broker_market_share(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the brokerage's daily market share, per asset class and in total."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    warehouse.replace(
        tables.MARKET_SHARE,
        turnover.broker_market_share(
            _read_classified_fills(warehouse), _read_market_sheets(warehouse)
        ),
    )
    return warehouse.read(tables.MARKET_SHARE)


def managed_turnover(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the managed accounts' share of daily turnover, per asset class and in total."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    managed_share = turnover.managed_turnover(
        _read_classified_fills(warehouse), warehouse.read(COMPANIES)
    )
    warehouse.overwrite(tables.MANAGED_TURNOVER, managed_share)
    return warehouse.read(tables.MANAGED_TURNOVER)


def share_deviation(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    start: date | None = date(RUN_DATE.year, 1, 1),
    end: date | None = None,
) -> DataFrame:
    """Compute the deviation of each day's market share and managed share from their long-run means."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    classified_fills = _read_classified_fills(warehouse)
    market_share = turnover.broker_market_share(
        classified_fills, _read_market_sheets(warehouse)
    )
    managed_share = turnover.managed_turnover(
        classified_fills, warehouse.read(COMPANIES)
    )
    return turnover.compute_share_deviation(market_share, managed_share, start, end)


def managed_customer_turnover(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate managed turnover by day, customer and asset class."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    customers = positions.get_latest_customer_names(warehouse.read(POSITIONS))
    return turnover.compute_managed_customer_turnover(
        _read_classified_fills(warehouse), warehouse.read(COMPANIES), customers
    )


def round_trip_profit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert each account's realized profit, recomputing only accounts whose fill checksum is new or has changed."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    raw_fills = warehouse.read(FILLS)
    accounts_to_refresh = fills.compute_account_checksums(raw_fills)
    if warehouse.exists(tables.ROUND_TRIPS):
        accounts_to_refresh = materialize(
            accounts_to_refresh.join(
                read_current(warehouse, tables.ROUND_TRIPS),
                accounts_to_refresh.columns,
                "left_anti",
            )
        )
        raw_fills = lookup_join(raw_fills, accounts_to_refresh, "account", "left_semi")
    profit = accounts.round_trip_profit(fills.deduplicate_fills(raw_fills, "ts"))
    upsert(warehouse, tables.ROUND_TRIPS, profit.join(accounts_to_refresh, "account"))
    return read_current(warehouse, tables.ROUND_TRIPS).drop("checksum")


def account_daily(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarize each account's trading per instrument and day, and store the underlying fills for drill-down."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    warehouse.overwrite(
        tables.ACCOUNT_FILLS, fills.deduplicate_fills(warehouse.read(FILLS), "ts")
    )
    return accounts.build_account_daily_summary(
        warehouse.read(tables.ACCOUNT_FILLS),
        warehouse.read(POSITIONS),
        warehouse.read(SHARE_REGISTER),
    )


def net_unit_flow(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute customers' daily net purchases of each fund's units."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return fund_sales.compute_net_unit_flow(
        fills.deduplicate_fills(warehouse.read(FILLS)), warehouse.read(COMPANIES)
    )


def top_unit_holders(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    places: int = 20,
) -> DataFrame:
    """Find each fund's largest unit holders among the brokerage's accounts."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return fund_sales.get_top_unit_holders(
        warehouse.read(POSITIONS), warehouse.read(COMPANIES), places
    )


def prospects(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find customers with large holdings in competitor funds."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return fund_sales.prospects(warehouse.read(POSITIONS), warehouse.read(COMPANIES))


def competitor_funds(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find the top competitor funds by market value of customer holdings."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return fund_sales.get_top_competitor_funds(
        warehouse.read(POSITIONS), warehouse.read(COMPANIES)
    )
