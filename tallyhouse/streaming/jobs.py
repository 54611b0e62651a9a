"""Streaming jobs that process all available data, stop, and return the table they maintain.

Each job processes the new files in ``inbox`` or, without one, backfills from the stored table in several ``batches``.
To run a stream continuously, use the same stateful step and batch handler with ``arrivals.create_warehouse_writer``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.brokerage.fills import FILL_KEY
from tallyhouse.brokerage.market import get_instrument_titles, get_daily_sheets
from tallyhouse.ledger.holders import get_opening_balances
from tallyhouse.sources.revisions import read_current
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import (
    FILLS,
    LEDGER_REQUESTS,
    MARKET_WATCH,
    POSITIONS,
    PRIVATE_REGISTER,
)
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import (
    fills,
    intraday,
    landing,
    positions,
    sheets,
    transfers,
    turnover,
)
from tallyhouse.streaming.arrivals import (
    BACKFILL_BATCHES,
    StreamSpec,
    catch_up,
    run_until_caught_up,
    read_appends,
)


def _load_instrument_titles(warehouse: Warehouse) -> DataFrame:
    return materialize(
        get_instrument_titles(get_daily_sheets(warehouse.read(MARKET_WATCH)))
    )


def stream_fills(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    inbox: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Append each polled fill exactly once, enriched with its instrument's title."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    handler = partial(
        fills.append_new_fills,
        warehouse,
        fills.LIVE_FILLS,
        fills.SKIPPED_DELIVERIES,
        _load_instrument_titles(warehouse),
    )
    catch_up(
        warehouse,
        StreamSpec("fills", FILLS, "loaded_at", handler, fills.with_first_sightings),
        inbox,
        batches,
    )
    return warehouse.read(fills.LIVE_FILLS).select(*FILL_KEY, "title", "is_fund")


def stream_daily_turnover(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    inbox: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Maintain daily turnover per asset class, including late-arriving fills.

    One stream deduplicates and stores the fills, and a second aggregates its output in daily windows.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    handler = partial(
        fills.append_new_fills,
        warehouse,
        turnover.COUNTED_FILLS,
        None,
        _load_instrument_titles(warehouse),
    )
    catch_up(
        warehouse,
        StreamSpec("turnover", FILLS, "loaded_at", handler, fills.with_first_sightings),
        inbox,
        batches,
    )
    if warehouse.exists(turnover.COUNTED_FILLS):
        windowed_df = turnover.with_daily_window_totals(
            read_appends(warehouse, turnover.COUNTED_FILLS)
        )
        run_until_caught_up(
            windowed_df,
            warehouse,
            "turnover_windows",
            partial(turnover.store_turnover, warehouse),
        )
    return turnover.read_stored_turnover(warehouse)


def stream_same_day_turnover(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    inbox: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Maintain intraday turnover per instrument for the dealing desk."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    handler = partial(intraday.add_same_day_turnover, warehouse)
    catch_up(
        warehouse, StreamSpec("same_day", FILLS, "loaded_at", handler), inbox, batches
    )
    return warehouse.read(intraday.SAME_DAY_TURNOVER)


def stream_latest_positions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    inbox: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Maintain each account's current holdings. A newer snapshot replaces all of the account's rows."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    handler = partial(positions.upsert_holdings, warehouse)
    catch_up(
        warehouse,
        StreamSpec(
            "positions", POSITIONS, "taken_at", handler, positions.changed_holdings
        ),
        inbox,
        batches,
    )
    holdings = read_current(warehouse, positions.LIVE_HOLDINGS)
    return holdings.select("account", "symbol", "taken_at", "volume", "market_value")


def stream_transfer_ledger(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    inbox: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Maintain live share balances from transfer requests that arrive in order."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    transfers.initialize_balances(
        warehouse, get_opening_balances(warehouse.read(PRIVATE_REGISTER))
    )
    handler = partial(transfers.settle_transfers, warehouse)
    catch_up(
        warehouse,
        StreamSpec("transfers", LEDGER_REQUESTS, "requested_at", handler),
        inbox,
        batches,
    )
    return read_current(warehouse, transfers.LIVE_BALANCES)


def stream_market_sheets(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    folder: str,
    files_per_batch: int = landing.FILES_PER_BATCH,
) -> DataFrame:
    """Ingest new CSV market sheets from a landing directory and return the outcome of every file processed so far."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    lines = landing.read_sheet_stream(warehouse, folder, files_per_batch)
    run_until_caught_up(
        lines,
        warehouse,
        landing.stream_name("sheets", folder),
        partial(sheets.load_sheets, warehouse),
    )
    return sheets.build_file_report(warehouse)
