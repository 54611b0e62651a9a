"""Warehouse tables written by the brokerage jobs."""

from tallyhouse.brokerage.directory import DIMENSIONS
from tallyhouse.brokerage.positions import ACCOUNT_DAY
from tallyhouse.sources.warehouse import Table

# The effective market sheet for each day, and the feed's valid trade records with all twenty fields.
MARKET_SHEETS = Table("market_sheets", key=("sheet_date",), dated_by="sheet_date")
FILL_RECORDS = Table(
    "fill_records",
    key=("received_on", "file_id"),
    dated_by="received_on",
    daily_folders=True,
)

# Load tracking: the source download of each stored sheet, and the IDs of the processed trade and balance pages.
LOADED_SHEETS = Table("loaded_market_sheets", key=("sheet_date",))
PROCESSED_TRADE_PAGES = Table("read_trade_pages")
PROCESSED_BALANCE_PAGES = Table("read_balance_pages")

# Deduplicated fills with title and asset class, fills rejected for missing amounts, and daily aggregates.
CLEAN_FILLS = Table(
    "clean_fills", key=("trade_date",), dated_by="trade_date", daily_folders=True
)
FILLS_WITHOUT_AMOUNTS = Table("fills_without_amounts")
MARKET_SHARE = Table("broker_market_share", key=("trade_date",))
MANAGED_TURNOVER = Table("managed_turnover")

# Per-account state, written and read through ``revisions``.
CURRENT_HOLDINGS = Table("current_holdings", key=("account",))
HOLDINGS_HISTORY = Table("holdings_history", key=ACCOUNT_DAY, dated_by="position_date")
REPORTED_BALANCES = Table("reported_balances", key=("account",))
CASH_BALANCES = Table("cash_balances", key=("account",))
ROUND_TRIPS = Table("round_trip_profit", key=("account",))

# IDs of the pages already processed for each holdings table.
PROCESSED_HOLDINGS_PAGES = {
    table: Table(f"{table.name}_pages")
    for table in (CURRENT_HOLDINGS, HOLDINGS_HISTORY)
}

# Lead lists for the sales desk.
IDLE_CASH = Table("idle_cash")
PROSPECTS = Table("prospects")

# Fill-level detail for each row of account_daily.
ACCOUNT_FILLS = Table("account_daily_fills", dated_by="trade_date")

# One dimension table for each of the feed's reference lists.
DIRECTORY = {
    name: Table(f"directory_{name.lower()}", key=("record_id",)) for name in DIMENSIONS
}
