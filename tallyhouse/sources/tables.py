"""Source table definitions. Schemas are declared explicitly, never inferred."""

from tallyhouse.sources.warehouse import Table

# One row per exchange trade of a listed company, with both sides. Duplicates share symbol, trade_date and ticket.
TRADES = Table(
    "trades",
    key=("symbol", "trade_date"),
    dated_by="trade_date",
    daily_folders=True,
    schema="""
        symbol string, trade_date date, ticket bigint, volume bigint, price bigint,
        buyer string, buyer_first_name string, buyer_last_name string, buyer_national_id string,
        buyer_issue_place string, buyer_station string,
        seller string, seller_first_name string, seller_last_name string, seller_national_id string,
        seller_issue_place string, seller_station string,
        uploaded_at timestamp_ntz""",
)

# One row per holder in a listed company's full snapshot on a report date. Holders missing from it own no shares.
SHARE_REGISTER = Table(
    "share_register",
    key=("symbol", "report_date"),
    dated_by="report_date",
    daily_folders=True,
    schema="""
        symbol string, report_date date, holder string, shares bigint, full_name string, first_name string,
        last_name string, father_name string, national_id string, legal_id string, birth_date string,
        issue_place string""",
)

# Substrings used to match a station name to a broker.
BROKER_ALIASES = Table(
    "broker_aliases", key=("broker",), schema="broker string, alias string, ordinal int"
)

# One document per client (listed, private, fund or manager), with its manually maintained settings.
COMPANIES = Table(
    "companies",
    key=("symbol",),
    schema="""
        symbol string, kind string, title string, issued_shares bigint, fiscal_id string,
        account string, maker_account string, reserve_account string, pays_out boolean, watched boolean,
        holder_groups array<struct<group_name: string, members: array<string>>>,
        deposits array<struct<bank: string, deposit_no: string, balance: bigint, rate_pct: double, payout: string,
                              start_date: date>>,
        asset_rates array<struct<rate_date: date, title: string, rate_pct: double>>,
        managed_accounts array<struct<account: string, customer: string>>""",
)

# One row per holder in an unlisted company's full snapshot, entered manually.
PRIVATE_REGISTER = Table(
    "private_register",
    key=("symbol", "snapshot_date"),
    dated_by="snapshot_date",
    schema="""
        symbol string, snapshot_date date, national_id string, full_name string, father_name string, phone string,
        shares bigint, birth_date string, issue_place string, exchange_code string""",
)

# One row per share, rights or meeting request entered by a clerk, before validation.
LEDGER_REQUESTS = Table(
    "ledger_requests",
    schema="""
        request_id bigint, symbol string, requested_at timestamp_ntz, kind string, party string, counterparty string,
        quantity bigint, amount bigint, ref_id bigint, full_name string, choice string""",
)

# One row per delivery of a fill (one side of a trade made through the brokerage). Most fills have duplicates.
FILLS = Table(
    "fills",
    schema="""
        account string, ts timestamp_ntz, trade_no bigint, symbol string, isin string, side string, volume bigint,
        price bigint, net_value bigint, commission bigint, is_bond boolean, branch_id string, branch string,
        station_type string, page_no int, loaded_at timestamp_ntz""",
)

# One row per instrument per download of the market-wide daily sheet.
MARKET_WATCH = Table(
    "market_watch",
    key=("sheet_date", "fetched_at"),
    schema="""
        symbol string, sheet_date date, fetched_at timestamp_ntz, title string, volume bigint, traded_value bigint,
        close_price bigint""",
)

# One row per instrument in a full snapshot of a brokerage account's holdings.
POSITIONS = Table(
    "positions",
    schema="""
        account string, taken_at timestamp_ntz, customer string, symbol string, isin string, title string,
        volume bigint, market_value bigint""",
)

# One row per fund per trading day.
FUND_QUOTES = Table(
    "fund_quotes",
    key=("symbol", "quote_date"),
    dated_by="quote_date",
    schema="""
        symbol string, quote_date date, open_price bigint, high_price bigint, low_price bigint, close_price bigint,
        final_price bigint, traded_value bigint, volume bigint, trade_count bigint, nav bigint,
        nav_statistical bigint, units bigint""",
)

# One row per sales invoice. Only cancellations have subject_code, refers_to and copy_of; source files may omit them.
INVOICES = Table(
    "invoices",
    key=("invoice_id",),
    dated_by="issued_at",
    schema="""
        invoice_id bigint, title string, seller_id string, buyer_id string, buyer_type int, invoice_kind int,
        invoice_pattern int, sold_at timestamp_ntz, issued_at timestamp_ntz,
        invoice_lines array<struct<product: string, description: string, quantity: bigint, gross: bigint,
                                   discount: bigint, tax_pct: int, cash: bigint>>,
        serial_no bigint, tax_id string, submit_json string, inquiry_json string,
        withdrawal string, withdrawal_at timestamp_ntz, subject_code int, refers_to string, copy_of bigint""",
)

# One row per raw landed file. ref_key is the symbol or account that the file belongs to.
LANDED_FILES = Table(
    "landed_files",
    key=("file_id",),
    schema="file_id bigint, kind string, ref_key string, ref_note string, received_at timestamp_ntz, body binary",
)

SOURCE_TABLES = (
    TRADES,
    SHARE_REGISTER,
    BROKER_ALIASES,
    COMPANIES,
    PRIVATE_REGISTER,
    LEDGER_REQUESTS,
    FILLS,
    MARKET_WATCH,
    POSITIONS,
    FUND_QUOTES,
    INVOICES,
    LANDED_FILES,
)
