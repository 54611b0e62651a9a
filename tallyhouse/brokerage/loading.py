"""Idempotent load steps that update the brokerage's warehouse tables."""

from collections.abc import Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date

from tallyhouse.brokerage import cash, fills, market, positions
from tallyhouse.brokerage.tables import (
    CASH_BALANCES,
    CLEAN_FILLS,
    FILL_RECORDS,
    FILLS_WITHOUT_AMOUNTS,
    LOADED_SHEETS,
    MARKET_SHEETS,
    PROCESSED_HOLDINGS_PAGES,
    PROCESSED_BALANCE_PAGES,
    PROCESSED_TRADE_PAGES,
    REPORTED_BALANCES,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.snapshots import filter_newer_than
from tallyhouse.session import run_concurrently
from tallyhouse.sources import revisions
from tallyhouse.sources.feed import get_rejected_records, get_valid_records
from tallyhouse.sources.landed import (
    filter_files_by_units,
    filter_files_by_kind,
    filter_files_with_owner,
    get_quarantine_table,
    get_unprocessed_files,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import FILLS, LANDED_FILES, MARKET_WATCH, POSITIONS
from tallyhouse.sources.warehouse import Table, Warehouse, collect_distinct_days


def load_market_sheets(warehouse: Warehouse) -> None:
    """Overwrite each date whose latest complete sheet is new. Dates with only failed downloads are left unchanged."""
    downloads = warehouse.read(MARKET_WATCH)
    latest_sheets = market.sheet_days(downloads).dropna()
    new_sheets = materialize(
        latest_sheets.subtract(
            warehouse.read_or_empty(LOADED_SHEETS, like=latest_sheets)
        )
    )
    affected_downloads = downloads.where(
        col("sheet_date").isin(collect_distinct_days(new_sheets, "sheet_date"))
    )
    warehouse.replace(
        MARKET_SHEETS, market.get_sheet_rows(affected_downloads, new_sheets)
    )
    warehouse.replace(LOADED_SHEETS, new_sheets)


def parse_and_quarantine_pages(
    warehouse: Warehouse, kind: str, records: DataFrame
) -> DataFrame:
    """Materialize records so pages are parsed once, quarantine invalid pages and records, and return all records."""
    records = materialize(records)
    warehouse.replace(get_quarantine_table(kind), get_rejected_records(records))
    return records


def load_trade_pages(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Parse trade pages, store valid records, quarantine the rest, and return all records."""
    records = parse_and_quarantine_pages(
        warehouse, "feed_fills", fills.trade_records(files)
    )
    warehouse.replace(
        FILL_RECORDS,
        get_valid_records(records).withColumn("received_on", to_date("received_at")),
    )
    return records


def load_new_trade_pages(warehouse: Warehouse) -> None:
    """Run ``load_trade_pages`` on landed pages that have not been fully processed yet."""
    files = get_unprocessed_files(
        warehouse,
        PROCESSED_TRADE_PAGES,
        filter_files_by_kind(warehouse.read(LANDED_FILES), "feed_fills"),
    )
    if not warehouse.exists(PROCESSED_TRADE_PAGES) or not files.isEmpty():
        load_trade_pages(warehouse, files)
        warehouse.append(PROCESSED_TRADE_PAGES, files.select("file_id"))


def filter_holdings_pages(landed_files: DataFrame, accounts: DataFrame) -> DataFrame:
    """Filter landed files to the holdings pages of the given accounts."""
    account_keys = accounts.select(col("account").alias("ref_key"))
    return lookup_join(
        filter_files_with_owner(landed_files, "feed_assets"),
        account_keys,
        "ref_key",
        "left_semi",
    )


def read_holdings_pages(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    """Parse holdings pages into snapshots, quarantining malformed pages."""
    return positions.build_landed_snapshots(
        parse_and_quarantine_pages(
            warehouse, "feed_assets", positions.asset_records(pages)
        )
    )


def merge_late_fills(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Append landed fills from the last 30 days that are not yet stored, in a single commit, and return them."""
    load_new_trade_pages(warehouse)
    late_fills = materialize(
        fills.find_late_fills(
            warehouse.read(FILL_RECORDS), warehouse.read(FILLS), run_date
        )
    )
    warehouse.append(FILLS, late_fills)
    return late_fills


def ingest_fills(warehouse: Warehouse, titles: DataFrame) -> None:
    """Sync the clean fills table with the raw fills, rewriting only stale dates."""
    raw_fills = fills_to_process = warehouse.read(FILLS)
    if warehouse.exists(CLEAN_FILLS):
        stale_dates = collect_distinct_days(
            fills.find_stale_dates(raw_fills, titles, warehouse.read(CLEAN_FILLS)),
            "trade_date",
        )
        fills_to_process = raw_fills.where(to_date("ts").isin(stale_dates))
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(
            CLEAN_FILLS, fills.classify_fills(fills_to_process, titles, "ts", "branch")
        ),
        lambda: warehouse.overwrite(
            FILLS_WITHOUT_AMOUNTS, raw_fills.where(~fills.has_amounts())
        ),
    )


def refresh_holdings(
    warehouse: Warehouse, accounts_by_table: Mapping[Table, DataFrame]
) -> None:
    """Upsert stored snapshots and the given accounts' landed snapshots into each table, where newer than its rows.

    Reprocessing a page cannot change a table, so pages already processed for that table are skipped.
    """
    files = filter_files_by_kind(warehouse.read(LANDED_FILES), "feed_assets")

    def get_unprocessed_pages(table: Table, accounts: DataFrame) -> DataFrame:
        pages = filter_holdings_pages(files, accounts).select("file_id", "received_at")
        processed_pages = warehouse.read_or_empty(
            PROCESSED_HOLDINGS_PAGES[table], like=pages
        )
        return materialize(pages.join(processed_pages, "file_id", "left_anti"))

    new_pages = run_concurrently(
        warehouse.spark,
        *[partial(get_unprocessed_pages, *entry) for entry in accounts_by_table.items()]
    )
    landed_snapshots = read_holdings_pages(
        warehouse, filter_files_by_units(files, reduce(DataFrame.union, new_pages))
    )

    def refresh_table(table: Table, pages: DataFrame) -> None:
        table_snapshots = lookup_join(landed_snapshots, pages, "file_id", "left_semi")
        merged_snapshots = positions.merge_snapshots(
            warehouse.read(POSITIONS), table_snapshots, table.key
        )
        revisions.upsert_newer(warehouse, table, merged_snapshots, "taken_at")
        warehouse.append(PROCESSED_HOLDINGS_PAGES[table], pages.select("file_id"))

    run_concurrently(
        warehouse.spark,
        *[partial(refresh_table, *entry) for entry in zip(accounts_by_table, new_pages)]
    )


def load_new_balance_pages(warehouse: Warehouse) -> None:
    """Upsert each account's latest reported balances from pages that have not been fully processed yet."""
    files = get_unprocessed_files(
        warehouse,
        PROCESSED_BALANCE_PAGES,
        filter_files_with_owner(warehouse.read(LANDED_FILES), "feed_balance"),
    )
    if not warehouse.exists(PROCESSED_BALANCE_PAGES) or not files.isEmpty():
        records = parse_and_quarantine_pages(
            warehouse, "feed_balance", cash.parse_balance_records(files)
        )
        revisions.upsert_newer(
            warehouse, REPORTED_BALANCES, cash.reported_balances(records), "page"
        )
        warehouse.append(PROCESSED_BALANCE_PAGES, files.select("file_id"))


def refresh_cash(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Upsert accounts whose balances or last trade have changed. An older page never overwrites a newer balance."""
    load_new_balance_pages(warehouse)
    balances = cash.cash_balances(
        revisions.read_current(warehouse, REPORTED_BALANCES), deliveries
    )
    if warehouse.exists(CASH_BALANCES):
        existing = revisions.read_current(warehouse, CASH_BALANCES)
        balances = filter_newer_than(
            balances, existing, CASH_BALANCES.key, "balance_at", or_equal=True
        ).subtract(existing)
    revisions.upsert(warehouse, CASH_BALANCES, balances)
