"""Jobs for listed companies. Each takes a SparkSession, an input data directory and an optional warehouse directory."""

from datetime import date
from functools import reduce
from operator import ge, le

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.defaults import RUN_DATE
from tallyhouse.registry import (
    brokers,
    coverage,
    dormancy,
    holders,
    identity,
    loading,
    profit,
    tables,
    traders,
    uploads,
)
from tallyhouse.registry.facts import aggregate_holder_days
from tallyhouse.registry.reconciliation import unexplained_changes
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import (
    BROKER_ALIASES,
    COMPANIES,
    FILLS,
    LANDED_FILES,
    PRIVATE_REGISTER,
    SHARE_REGISTER,
    TRADES,
)
from tallyhouse.sources.warehouse import Table, Warehouse


def _read_since(warehouse: Warehouse, table: Table, since: date | None) -> DataFrame:
    return _filter_rows(warehouse.read(table), table.dated_by, since)


def _filter_rows(
    df: DataFrame,
    date_col: str,
    start: date | None = None,
    end: date | None = None,
    **filters,
) -> DataFrame:
    """Filter by an inclusive date range and column equality. Bounds and values that are None are ignored."""
    conditions = [
        col(name) == value for name, value in filters.items() if value is not None
    ]
    conditions += [
        compare(col(date_col), bound)
        for compare, bound in ((ge, start), (le, end))
        if bound
    ]
    return reduce(DataFrame.where, conditions, df)


def _load_station_brokers(warehouse: Warehouse, since: date | None = None) -> DataFrame:
    return materialize(
        brokers.map_stations_to_brokers(
            _read_since(warehouse, TRADES, since), warehouse.read(BROKER_ALIASES)
        )
    )


def daily_upload_validate(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate every daily upload without loading it, and quarantine the rejected ones."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    parsed_uploads = uploads.read_uploads(warehouse.read(LANDED_FILES))
    loading.quarantine_rejected_uploads(warehouse, parsed_uploads)
    return parsed_uploads.verdicts.drop("days")


def daily_upload_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load accepted uploads into the trades and register tables, and return control totals per symbol and day."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    loading.load_uploads(warehouse)
    return uploads.compute_loaded_day_totals(
        warehouse.read(TRADES),
        warehouse.read(SHARE_REGISTER),
        warehouse.read(tables.UPLOADED_DAYS),
    )


def reconcile_register(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the uploads, then find holders whose change in registered shares does not match their trades."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    loading.load_uploads(warehouse)
    return unexplained_changes(warehouse.read(TRADES), warehouse.read(SHARE_REGISTER))


def trader_daily(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    since: date | None = None,
) -> DataFrame:
    """Write each holder's daily buy and sell totals and closing shares, optionally only ``since`` a date."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    daily = traders.trader_daily(
        _read_since(warehouse, TRADES, since),
        _read_since(warehouse, SHARE_REGISTER, since),
    )
    warehouse.replace(tables.TRADER_DAILY, daily)
    return warehouse.read(tables.TRADER_DAILY)


def holder_flow(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the daily holder entries and exits for each symbol."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    daily = traders.with_closing_shares(
        aggregate_holder_days(warehouse.read(TRADES)), warehouse.read(SHARE_REGISTER)
    )
    warehouse.replace(tables.HOLDER_FLOW, traders.holder_flow(daily))
    return warehouse.read(tables.HOLDER_FLOW)


def holder_flow_members(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List each day's entering and exiting holders with their name, station, volumes and closing shares."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return traders.get_holder_flow_members(
        traders.trader_daily(warehouse.read(TRADES), warehouse.read(SHARE_REGISTER))
    )


def station_daily(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    since: date | None = None,
) -> DataFrame:
    """Write each station's daily volumes and mean prices, optionally only ``since`` a date."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    warehouse.replace(
        tables.STATION_DAILY,
        brokers.station_daily(_read_since(warehouse, TRADES, since)),
    )
    return warehouse.read(tables.STATION_DAILY)


def broker_daily(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    since: date | None = None,
) -> DataFrame:
    """Write each broker's daily volumes, mean prices and stations, optionally only ``since`` a date."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    stations = brokers.station_daily(_read_since(warehouse, TRADES, since))
    warehouse.replace(
        tables.BROKER_DAILY,
        brokers.broker_daily(stations, _load_station_brokers(warehouse, since)),
    )
    return warehouse.read(tables.BROKER_DAILY)


def broker_station_tree(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each broker's daily metrics with a nested breakdown by station."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return brokers.build_broker_station_tree(
        brokers.station_daily(warehouse.read(TRADES)), _load_station_brokers(warehouse)
    )


def register_last_brokers(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    house_broker: str = brokers.HOUSE_BROKER,
) -> DataFrame:
    """Write the register enriched with the station and broker of each holder's last buy and sell."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    enriched = brokers.register_last_brokers(
        warehouse.read(SHARE_REGISTER),
        warehouse.read(TRADES),
        _load_station_brokers(warehouse),
        house_broker,
    )
    warehouse.replace(tables.REGISTER_BROKERS, enriched)
    return warehouse.read(tables.REGISTER_BROKERS)


def dormant_holders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the holders who have not traded for 3, 6, 12, 18 or 24 months, and add them to the history table."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    register = warehouse.read(SHARE_REGISTER)
    dormant = dormancy.dormant_holders(register, warehouse.read(TRADES))
    warehouse.replace(tables.DORMANT_HOLDERS, dormant, scope=register.select("symbol"))
    loading.keep_dormant_history(warehouse, SHARE_REGISTER)
    return warehouse.read(tables.DORMANT_HOLDERS)


def holding_age_buckets(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
    bucket_days: int = 100,
) -> DataFrame:
    """Bucket current holders by days since their last trade, and write the holder-level rows for drill-down."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    ages = holders.holding_ages(
        warehouse.read(SHARE_REGISTER), warehouse.read(TRADES), run_date, bucket_days
    )
    warehouse.overwrite(tables.HOLDING_AGES, ages)
    return holders.aggregate_holding_age_buckets(warehouse.read(tables.HOLDING_AGES))


def ownership(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    symbol: str | None = None,
    holder: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Rank each snapshot's holders with their ownership percentage, optionally for one symbol, holder or period."""
    register = Warehouse(spark, data_dir, warehouse_dir).read(SHARE_REGISTER)
    ranked = holders.compute_ownership(
        _filter_rows(register, "report_date", start, end, symbol=symbol)
    )
    return _filter_rows(ranked, "report_date", holder=holder)


def holder_profile(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the latest record of every past and present holder."""
    return holders.build_holder_profiles(
        Warehouse(spark, data_dir, warehouse_dir).read(SHARE_REGISTER)
    )


def balance_history(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    symbol: str | None = None,
    holder: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return each holder's shares per report date since their first, optionally for one symbol, holder or period."""
    register = Warehouse(spark, data_dir, warehouse_dir).read(SHARE_REGISTER)
    history = holders.build_balance_history(
        _filter_rows(register, "report_date", end=end, symbol=symbol), holder
    )
    return _filter_rows(history, "report_date", start)


def group_ownership(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sum the holdings of declared holder groups."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return holders.compute_group_ownership(
        warehouse.read(COMPANIES), warehouse.read(SHARE_REGISTER)
    )


def approx_holding_quantiles(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the median and upper quantiles of holding size for every snapshot."""
    return holders.approx_holding_quantiles(
        Warehouse(spark, data_dir, warehouse_dir).read(SHARE_REGISTER)
    )


def holder_identity_clusters(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster holder codes that share national or legal IDs into parties."""
    return identity.cluster_holder_identities(
        Warehouse(spark, data_dir, warehouse_dir).read(SHARE_REGISTER)
    )


def top_participants(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    places: int = 10,
) -> DataFrame:
    """Find the top buyers and sellers per symbol and day, among holders and brokers."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return traders.get_top_participants(
        warehouse.read(TRADES), _load_station_brokers(warehouse), places
    )


def party_directory(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the parties that appear in each company's trades or private register."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return traders.build_party_directory(
        warehouse.read(TRADES), warehouse.read(PRIVATE_REGISTER)
    )


def trade_statement(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    symbol: str | None = None,
    holder: str | None = None,
) -> DataFrame:
    """Return each holder's trade statement, newest first, optionally for one symbol or holder."""
    trades = Warehouse(spark, data_dir, warehouse_dir).read(TRADES)
    return traders.build_trade_statement(
        _filter_rows(trades, "trade_date", symbol=symbol), holder
    )


def trader_activity(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    symbol: str | None = None,
    holder: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Compute each trader's running mean prices per trading session, optionally for one symbol, holder or period."""
    trades = _filter_rows(
        Warehouse(spark, data_dir, warehouse_dir).read(TRADES),
        "trade_date",
        end=end,
        symbol=symbol,
    )
    return _filter_rows(
        traders.compute_trader_activity(trades, holder), "trade_date", start
    )


def intermediary_activity(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute each broker's and station's net position for every trading session."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return brokers.compute_intermediary_activity(
        warehouse.read(TRADES), _load_station_brokers(warehouse)
    )


def approx_active_traders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct trader count per Jalali month, by symbol and market-wide."""
    return traders.approx_active_traders(
        Warehouse(spark, data_dir, warehouse_dir).read(TRADES)
    )


def trader_pnl(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    symbol: str | None = None,
    holder: str | None = None,
) -> DataFrame:
    """Compute every trader's all-time mark-to-market P&L, optionally for one symbol or holder."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    inputs = (
        _filter_rows(warehouse.read(table), table.dated_by, symbol=symbol)
        for table in (TRADES, SHARE_REGISTER)
    )
    return profit.compute_trader_pnl(*inputs, holder)


def trader_pnl_windows(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Compute every trader's mark-to-market P&L over the trailing 1, 2, 3, 6 and 12 months."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return profit.compute_trader_pnl_windows(
        warehouse.read(TRADES), warehouse.read(SHARE_REGISTER), run_date
    )


def data_coverage(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report which days are loaded for each symbol and for the brokerage."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return coverage.compute_data_coverage(
        warehouse.read(TRADES), warehouse.read(SHARE_REGISTER), warehouse.read(FILLS)
    )
