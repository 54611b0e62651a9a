"""Customer cash balances."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, lit, struct, to_date

from tallyhouse.functions.text import parse_integer
from tallyhouse.operators.snapshots import first_per_key
from tallyhouse.sources.feed import read_records

# Maps each output column to its source element in a Remain record.
BALANCE_ELEMENTS = {
    "adjusted": "AdjustedRemain",
    "blocked": "BlockedRemain",
    "credit": "Credit",
    "current_cash": "CurrentRemain",
}
IDLE_DAYS = 60


def parse_balance_records(files: DataFrame) -> DataFrame:
    """Parse Remain records from balance pages, leaving values as strings."""
    return read_records(files, ["Remain"], BALANCE_ELEMENTS)


def reported_balances(records: DataFrame) -> DataFrame:
    """Return each account's latest parsed balance record with its source ``page``. Later pages compare as greater."""
    balances = records.where(col("record_no") == 1).select(
        col("ref_key").alias("account"),
        struct("received_at", "file_id").alias("page"),
        *[parse_integer(name).alias(name) for name in BALANCE_ELEMENTS],
    )
    return first_per_key(balances, ["account"], [desc("page")])


def cash_balances(balances: DataFrame, fills: DataFrame) -> DataFrame:
    """Join ``reported_balances`` to each account's last trade time and branch, dropping accounts with no trades."""
    latest_balances = balances.select(
        "account", col("page.received_at").alias("balance_at"), *BALANCE_ELEMENTS
    )
    last_fill = F.max(struct("ts", "trade_no", "loaded_at", "branch"))
    last_trades = fills.groupBy("account").agg(
        last_fill["ts"].alias("last_trade_at"), last_fill["branch"].alias("branch")
    )
    return latest_balances.join(last_trades, "account")


def idle_cash(
    balances: DataFrame, as_of: date, min_idle_days: int = IDLE_DAYS
) -> DataFrame:
    """Filter ``cash_balances`` to accounts with withdrawable cash and no trades for at least ``min_idle_days``."""
    last_trade_date = to_date("last_trade_at")
    return balances.select(
        "account",
        "adjusted",
        last_trade_date.alias("last_trade_date"),
        datediff(lit(as_of), last_trade_date).alias("idle_days"),
        "branch",
    ).where((col("adjusted") > 0) & (col("idle_days") >= min_idle_days))
