"""Daily registry pipeline: load the uploads, then refresh the six derived tables."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallyhouse.defaults import RUN_DATE
from tallyhouse.functions.exact import null_to_zero
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.stages import Run
from tallyhouse.registry import brokers, dormancy, traders
from tallyhouse.registry.facts import SESSION_KEY, report_dates
from tallyhouse.registry.loading import keep_dormant_history, load_uploads
from tallyhouse.registry.tables import (
    BROKER_DAILY,
    DORMANT_HOLDERS,
    HOLDER_FLOW,
    REPORT_DATES,
    STATION_DAILY,
    TRADER_DAILY,
    TRADING_MONTHS,
    UPLOADED_DAYS,
)
from tallyhouse.research import continuation
from tallyhouse.research.tables import MARKET_FEATURES, SESSION_CALENDARS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import BROKER_ALIASES, SHARE_REGISTER, TRADES
from tallyhouse.sources.warehouse import Table, Warehouse, collect_distinct_days

# A derived table's commit is labelled with this prefix and the version of the latest load it includes.
LOAD_LABEL_PREFIX = "load-"


@dataclass(frozen=True)
class DerivedTable:
    """A table whose rows for each symbol and date are computed from the same date in its source tables."""

    table: Table
    sources: tuple[Table, ...]
    build: Callable[..., DataFrame]


def _build_broker_daily(
    stations: DataFrame, trades: DataFrame, aliases: DataFrame
) -> DataFrame:
    return brokers.broker_daily(
        stations, materialize(brokers.map_stations_to_brokers(trades, aliases))
    )


DERIVED_TRADER_DAILY = DerivedTable(
    TRADER_DAILY, (TRADES, SHARE_REGISTER), traders.trader_daily
)
DERIVED_STATION_DAILY = DerivedTable(STATION_DAILY, (TRADES,), brokers.station_daily)
DERIVED_BROKER_DAILY = DerivedTable(
    BROKER_DAILY, (STATION_DAILY, TRADES, BROKER_ALIASES), _build_broker_daily
)
DERIVED_REPORT_DATES = DerivedTable(REPORT_DATES, (SHARE_REGISTER,), report_dates)
DERIVED_TABLES = (
    TRADER_DAILY,
    STATION_DAILY,
    BROKER_DAILY,
    DORMANT_HOLDERS,
    HOLDER_FLOW,
    MARKET_FEATURES,
)


def _get_refresh_backlog(
    warehouse: Warehouse, table: Table, rebuild: bool
) -> tuple[DataFrame | None, str]:
    """Return the symbol-days loaded since the last refresh (None for a full refresh) and the next commit label."""
    labels = [
        commit.label
        for commit in warehouse.commits(table)
        if commit.label.startswith(LOAD_LABEL_PREFIX)
    ]
    label = f"{LOAD_LABEL_PREFIX}{warehouse.commits(UPLOADED_DAYS)[-1].version}"
    if rebuild or not labels:
        # A write that reuses an existing commit label would be skipped.
        return None, "" if label in labels else label
    return (
        warehouse.read(
            UPLOADED_DAYS, after_version=int(labels[-1].removeprefix(LOAD_LABEL_PREFIX))
        ),
        label,
    )


def _read_changed_days(
    warehouse: Warehouse, source: Table, backlog: DataFrame, days: list[date]
) -> DataFrame:
    if source is BROKER_ALIASES:
        return warehouse.read(source)
    sessions = backlog.withColumnRenamed("business_date", source.dated_by)
    return lookup_join(warehouse.read(source, days), sessions, source.key, "left_semi")


def refresh(warehouse: Warehouse, derived: DerivedTable, rebuild: bool = False) -> None:
    """Refresh a derived table incrementally, or in full on its first refresh or when ``rebuild`` is set."""
    backlog, label = _get_refresh_backlog(warehouse, derived.table, rebuild)
    if backlog is None:
        warehouse.overwrite(
            derived.table, derived.build(*map(warehouse.read, derived.sources)), label
        )
    elif days := collect_distinct_days(backlog, "business_date"):
        source_dfs = (
            _read_changed_days(warehouse, source, backlog, days)
            for source in derived.sources
        )
        warehouse.replace(derived.table, derived.build(*source_dfs), label=label)


def refresh_trading_months(warehouse: Warehouse, rebuild: bool = False) -> None:
    """Record which holders traded on each changed day, replacing that day's stored activity."""
    backlog, label = _get_refresh_backlog(warehouse, TRADING_MONTHS, rebuild)
    if backlog is None:
        warehouse.overwrite(
            TRADING_MONTHS, dormancy.trading_months(warehouse.read(TRADES)), label
        )
    elif days := collect_distinct_days(backlog, "business_date"):
        existing = warehouse.read(TRADING_MONTHS, {day.replace(day=1) for day in days})
        sessions = backlog.withColumnRenamed("business_date", "trade_date")
        updated = dormancy.update_trading_months(
            existing, sessions, _read_changed_days(warehouse, TRADES, backlog, days)
        )
        warehouse.replace(TRADING_MONTHS, updated, label=label)


def refresh_dormant(warehouse: Warehouse, rebuild: bool = False) -> None:
    """Recompute dormant holders for each changed symbol, reading one snapshot per period and no trades."""
    backlog, label = _get_refresh_backlog(warehouse, DORMANT_HOLDERS, rebuild)

    def find_dormant_holders(dates: DataFrame) -> DataFrame:
        periods = materialize(dormancy.build_dormancy_periods(dates))
        snapshots = warehouse.read(
            SHARE_REGISTER, collect_distinct_days(periods, "report_date")
        )
        activity = warehouse.read(
            TRADING_MONTHS,
            collect_distinct_days(dormancy.explode_period_months(periods), "month"),
        )
        return dormancy.find_dormant_in_periods(periods, snapshots, activity)

    if backlog is None:
        warehouse.overwrite(
            DORMANT_HOLDERS, find_dormant_holders(warehouse.read(REPORT_DATES)), label
        )
    elif not backlog.isEmpty():
        symbols = backlog.select("symbol").distinct()
        symbol_dates = lookup_join(
            warehouse.read(REPORT_DATES), symbols, "symbol", "left_semi"
        )
        warehouse.replace(
            DORMANT_HOLDERS, find_dormant_holders(symbol_dates), symbols, label
        )


def refresh_sessions(warehouse: Warehouse, rebuild: bool = False) -> None:
    """Recompute holder flow, features and forecasts for each changed symbol from its earliest changed day onward.

    A rebuild reads the stored ``trader_daily``, which must be refreshed first.
    """
    backlog, label = _get_refresh_backlog(warehouse, SESSION_CALENDARS, rebuild)
    if backlog is None:
        continuation.rebuild(warehouse, label, warehouse.read(TRADER_DAILY))
    elif not backlog.isEmpty():
        stored_version = lit(continuation.STORED_VERSION)
        changes = backlog.select(
            "symbol", "business_date", stored_version, stored_version
        ).toDF(*SESSION_KEY, "step", "version")
        continuation.publish(warehouse, continuation.restate(warehouse, changes), label)


def registry_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
    rebuild: bool = False,
) -> DataFrame:
    """Load the uploads, refresh the six derived tables, and return their row counts per symbol and session.

    Pass ``rebuild`` after a change made outside the uploads, such as an edit to the broker aliases.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    run = Run(warehouse, "registry_refresh", run_date)
    run.stages(load_uploads=partial(load_uploads, warehouse))

    def build_refresh_stages(*tables: DerivedTable) -> dict[str, Callable[[], None]]:
        return {
            derived.table.name: partial(refresh, warehouse, derived, rebuild)
            for derived in tables
        }

    run.stages(
        **build_refresh_stages(
            DERIVED_TRADER_DAILY, DERIVED_STATION_DAILY, DERIVED_REPORT_DATES
        ),
        trading_months=partial(refresh_trading_months, warehouse, rebuild),
    )
    run.stages(
        **build_refresh_stages(DERIVED_BROKER_DAILY),
        holder_flow=partial(refresh_sessions, warehouse, rebuild),
        dormant_holders=partial(refresh_dormant, warehouse, rebuild),
    )
    run.stages(dormant_history=partial(keep_dormant_history, warehouse, REPORT_DATES))
    return _build_summary(warehouse)


def _build_summary(warehouse: Warehouse) -> DataFrame:
    sessions = warehouse.read(HOLDER_FLOW).join(
        warehouse.read(MARKET_FEATURES).select(*SESSION_KEY, "mean50_ratio"),
        list(SESSION_KEY),
    )
    tables_by_count_col = {
        "trader_rows": TRADER_DAILY,
        "station_rows": STATION_DAILY,
        "broker_rows": BROKER_DAILY,
    }
    for name, table in tables_by_count_col.items():
        sessions = sessions.join(
            warehouse.read(table).groupBy(*SESSION_KEY).agg(count("*").alias(name)),
            list(SESSION_KEY),
        )
    return lookup_join(
        sessions, warehouse.read(DORMANT_HOLDERS).groupBy("symbol").count(), "symbol"
    ).select(
        *SESSION_KEY,
        *tables_by_count_col,
        "newcomers",
        "leavers",
        null_to_zero("count").alias("dormant_rows"),
        "mean50_ratio",
    )
