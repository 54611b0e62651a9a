"""Output table definitions for the fund jobs."""

from tallyhouse.sources.warehouse import Table

FUND_HOLDINGS = Table(
    "fund_holdings", key=("fund", "holding_date"), dated_by="holding_date"
)
BOND_YIELDS = Table("bond_yields", key=("yield_date", "market"), dated_by="yield_date")

# IDs of the files each load has already processed.
PROCESSED_PRICE_FILES = Table("read_price_files")
PROCESSED_YIELD_FILES = Table("read_yield_files")
PROCESSED_NOTICE_FILES = Table("read_notice_files")
# Holdings pages already processed for each fund.
PROCESSED_FUND_PAGES = Table("read_fund_pages")

# The NAV notice currently applied to each quote.
EFFECTIVE_NAV_NOTICES = Table(
    "standing_nav_notices", key=("symbol", "quote_date"), dated_by="quote_date"
)

# Per-fund price plans and the daily price schedules derived from them.
PRICE_PLANS = Table("price_plans", key=("symbol",))
PRICE_SCHEDULES = Table("price_schedules", key=("symbol",))
