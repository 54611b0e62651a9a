"""Idempotent incremental loads for the fund tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date

from tallyhouse.brokerage.loading import read_holdings_pages
from tallyhouse.brokerage.positions import ACCOUNT_DAY, merge_snapshots
from tallyhouse.funds import bonds, portfolio, quotes
from tallyhouse.funds.tables import (
    BOND_YIELDS,
    FUND_HOLDINGS,
    PROCESSED_FUND_PAGES,
    PROCESSED_NOTICE_FILES,
    PROCESSED_PRICE_FILES,
    PROCESSED_YIELD_FILES,
    EFFECTIVE_NAV_NOTICES,
)
from tallyhouse.funds.universe import get_client_funds
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.snapshots import filter_newer_than
from tallyhouse.session import run_concurrently
from tallyhouse.sources.landed import (
    filter_files_by_units,
    filter_files_by_kind,
    filter_files_with_owner,
    get_quarantine_table,
    get_rejected_lines,
    get_unprocessed_files,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import COMPANIES, FUND_QUOTES, POSITIONS
from tallyhouse.sources.warehouse import Warehouse, collect_distinct_days


def append_prices(warehouse: Warehouse, landed: DataFrame) -> DataFrame:
    """Append new daily quotes from unprocessed price histories in a single commit and return the appended rows."""
    unprocessed_files = get_unprocessed_files(
        warehouse,
        PROCESSED_PRICE_FILES,
        filter_files_with_owner(landed, "price_history"),
    )
    lines = materialize(quotes.price_lines(unprocessed_files))
    new_quotes, _ = run_concurrently(
        warehouse.spark,
        lambda: materialize(quotes.new_quotes(lines, warehouse.read(FUND_QUOTES))),
        lambda: warehouse.replace(
            get_quarantine_table("price_history"), get_rejected_lines(lines)
        ),
    )
    warehouse.append(FUND_QUOTES, new_quotes)
    warehouse.append(PROCESSED_PRICE_FILES, unprocessed_files.select("file_id"))
    return new_quotes


def merge_nav_notices(warehouse: Warehouse, landed: DataFrame) -> DataFrame:
    """Merge unprocessed NAV notices into their matching quotes and return the effective notice for each quote.

    A notice that arrives before its quote is quarantined and retried on later runs. An out-of-order notice is ignored
    if a newer one for the same quote has been applied. Only quotes for the notices' dates are read.
    """
    files = filter_files_with_owner(landed, "nav_notice")
    quarantine_table = get_quarantine_table("nav_notice")
    unprocessed_files = get_unprocessed_files(warehouse, PROCESSED_NOTICE_FILES, files)
    pending_notices = quotes.nav_notices(unprocessed_files)
    if warehouse.exists(quarantine_table):
        retry_notices = warehouse.read(quarantine_table).where(
            col("problem") == quotes.NO_SUCH_QUOTE
        )
        pending_notices = pending_notices.unionByName(
            retry_notices.drop("problem")
        ).distinct()
    pending_notices = materialize(pending_notices)
    stored_quotes = warehouse.read(
        FUND_QUOTES,
        collect_distinct_days(
            pending_notices.dropna(subset=["quote_date"]), "quote_date"
        ),
    )
    checked_notices = quotes.check_notices(pending_notices, stored_quotes)
    latest_notices = quotes.latest_notices(checked_notices)
    newer_notices = materialize(
        filter_newer_than(
            latest_notices,
            warehouse.read_or_empty(EFFECTIVE_NAV_NOTICES, latest_notices),
            quotes.QUOTE,
            "file",
        )
    )

    # Write order matters: each write prevents a rerun from repeating the preceding ones.
    warehouse.replace(FUND_QUOTES, quotes.noticed_quotes(stored_quotes, newer_notices))
    warehouse.replace(EFFECTIVE_NAV_NOTICES, newer_notices)
    warehouse.replace(
        quarantine_table,
        checked_notices.dropna(subset=["problem"]),
        scope=pending_notices.select("file_id"),
    )
    warehouse.append(PROCESSED_NOTICE_FILES, unprocessed_files.select("file_id"))
    return warehouse.read(EFFECTIVE_NAV_NOTICES)


def load_bond_yields(warehouse: Warehouse, landed: DataFrame) -> None:
    """Overwrite the yields for each day with an unprocessed file. Files for other days are not parsed."""
    sheets = filter_files_by_kind(
        landed, *bonds.OTC_KINDS, bonds.EXCHANGE_KIND
    ).withColumn("day", to_date("received_at"))
    unprocessed_files = get_unprocessed_files(warehouse, PROCESSED_YIELD_FILES, sheets)
    days = collect_distinct_days(unprocessed_files, "day")
    if not days and warehouse.exists(BOND_YIELDS):
        return
    downloads = bonds.get_daily_yield_downloads(sheets.where(col("day").isin(days)))
    lines = materialize(bonds.parse_yield_lines(downloads))
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(
            BOND_YIELDS,
            bonds.bond_yields(lines),
            scope=downloads.select(*BOND_YIELDS.key),
        ),
        lambda: warehouse.replace(
            get_quarantine_table("yields"), get_rejected_lines(lines)
        ),
    )
    warehouse.append(PROCESSED_YIELD_FILES, unprocessed_files.select("file_id"))


def upsert_fund_holdings(warehouse: Warehouse, snapshots: DataFrame) -> None:
    """Upsert the latest snapshot for each fund and day, unless a newer one is already stored."""
    incoming_holdings = portfolio.fund_holdings(warehouse.read(COMPANIES), snapshots)
    warehouse.replace_older(FUND_HOLDINGS, incoming_holdings, "taken_at")


def book_landed_holdings(warehouse: Warehouse, landed: DataFrame) -> None:
    """Upsert the funds' daily holdings from stored snapshots and any newer landed snapshots.

    A page is skipped once it has been processed for every fund that uses its account.
    """
    companies = warehouse.read(COMPANIES)
    files = filter_files_with_owner(landed, "feed_assets")
    fund_accounts = get_client_funds(companies, "account").withColumnRenamed(
        "account", "ref_key"
    )
    pages = lookup_join(files, fund_accounts, "ref_key", "inner").select(
        "fund", "file_id", "received_at"
    )
    unprocessed_pages = materialize(
        pages.subtract(warehouse.read_or_empty(PROCESSED_FUND_PAGES, like=pages))
    )
    incoming_snapshots = read_holdings_pages(
        warehouse, filter_files_by_units(files, unprocessed_pages)
    )
    stored_snapshots = portfolio.filter_fund_positions(
        companies, warehouse.read(POSITIONS)
    )
    upsert_fund_holdings(
        warehouse,
        materialize(merge_snapshots(stored_snapshots, incoming_snapshots, ACCOUNT_DAY)),
    )
    warehouse.append(PROCESSED_FUND_PAGES, unprocessed_pages)
