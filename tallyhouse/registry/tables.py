"""Output table definitions for the registry jobs."""

from tallyhouse.registry.dormancy import MONTH_KEY
from tallyhouse.registry.facts import SESSION_KEY
from tallyhouse.sources.warehouse import Table

# Rejected uploads with their validation status, and the source upload of each loaded symbol-day.
REJECTED_UPLOADS = Table("refused_uploads", key=("symbol", "received_at"))
UPLOADED_DAYS = Table("uploaded_days", key=("symbol", "business_date"))
# IDs of the upload files that have been fully processed by a load.
PROCESSED_UPLOAD_FILES = Table("read_upload_files")

# Files in the daily run's landing directory, IDs of those it has processed, and what each upload published.
INBOX_FILES = Table("registry_inbox_files")
PUBLISHED_FILES = Table("published_upload_files")
PUBLICATIONS = Table("upload_publications", key=("symbol", "received_at"))

# Derived from the trades and the register by the jobs of the same names.
TRADER_DAILY = Table("trader_daily", key=SESSION_KEY, dated_by="trade_date")
STATION_DAILY = Table("station_daily", key=SESSION_KEY, dated_by="trade_date")
BROKER_DAILY = Table("broker_daily", key=SESSION_KEY, dated_by="trade_date")
HOLDER_FLOW = Table("holder_flow", key=SESSION_KEY, dated_by="trade_date")
DORMANT_HOLDERS = Table("dormant_holders", key=("symbol", "as_of", "period_months"))
REGISTER_BROKERS = Table(
    "register_last_brokers", key=("symbol", "report_date"), dated_by="report_date"
)

# Each holder's first trade date per symbol.
FIRST_TRADES = Table("first_trades", key=SESSION_KEY, dated_by="trade_date")

# Inputs to the daily run's dormancy detection: snapshot dates and each holder's trading days.
REPORT_DATES = Table("report_dates", key=("symbol", "report_date"))
TRADING_MONTHS = Table("trading_months", key=MONTH_KEY, dated_by="month")

# History of dormant_holders results by as-of date.
DORMANT_HISTORY = Table(
    "dormant_holder_history", key=DORMANT_HOLDERS.key, dated_by="as_of"
)

# Holder-level detail for each bucket of holding_age_buckets.
HOLDING_AGES = Table("holding_ages")
