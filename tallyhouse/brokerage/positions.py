"""Account holdings. A snapshot is the set of rows sharing account and taken_at, and covers the whole account."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, to_date

from tallyhouse.functions.instruments import to_feed_symbol
from tallyhouse.functions.text import parse_integer
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.snapshots import first_per_key, latest_snapshot
from tallyhouse.sources.feed import read_records
from tallyhouse.sources.scratch import materialize

ACCOUNT_DAY = ("account", "position_date")

# Maps each output column to its source element in an Asset record.
ASSET_ELEMENTS = {
    "customer": "CustomerTitle",
    "symbol": "Symbol",
    "isin": "ISIN",
    "title": "MarketInstrumentTitle",
    "volume": "Volume",
    "market_value": "VolumeInPrice",
}


def get_latest_snapshots(positions: DataFrame, *columns: str) -> DataFrame:
    """Return distinct account, taken_at, symbol and ``columns`` from each account's latest snapshot."""
    latest_df = latest_snapshot(positions, ["account"], "taken_at")
    return latest_df.select("account", "taken_at", "symbol", *columns).distinct()


def get_daily_snapshots(positions: DataFrame, *columns: str) -> DataFrame:
    """Return distinct account, position_date, symbol and ``columns`` from each account's last snapshot per day."""
    dated_df = positions.withColumn("position_date", to_date("taken_at"))
    return (
        latest_snapshot(dated_df, ACCOUNT_DAY, "taken_at")
        .select(*ACCOUNT_DAY, "symbol", *columns)
        .distinct()
    )


def get_latest_customer_names(positions: DataFrame) -> DataFrame:
    """Return the latest customer name for each account, breaking ties by ascending name."""
    names_df = (
        positions.dropna(subset=["customer"])
        .groupBy("account", "customer")
        .agg(F.max("taken_at").alias("seen_at"))
    )
    return first_per_key(names_df, ["account"], [desc("seen_at"), "customer"]).select(
        "account", "customer"
    )


def asset_records(files: DataFrame) -> DataFrame:
    """Read the Asset records from holdings pages as string columns."""
    return read_records(files, ["Asset"], ASSET_ELEMENTS)


def build_landed_snapshots(records: DataFrame) -> DataFrame:
    """Build a snapshot as of received_at from each page's ``asset_records``, keeping the first valid row per symbol."""
    valid_df = records.withColumns(
        {name: parse_integer(name) for name in ("volume", "market_value")}
    ).dropna(subset=["symbol", "volume", "market_value"])
    return first_per_key(valid_df, ["file_id", "symbol"], ["record_no"]).select(
        "file_id",
        col("ref_key").alias("account"),
        col("received_at").alias("taken_at"),
        *ASSET_ELEMENTS
    )


def merge_snapshots(
    positions: DataFrame, landed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge stored and landed snapshots, keeping the latest per ``keys`` (account or ``ACCOUNT_DAY``).

    A landed snapshot replaces the stored one only if it is strictly newer. Landed rows are flagged ``refreshed``.
    """
    stored_df = positions.withColumns({"is_stored": lit(True), "file_id": lit(0)})
    combined_df = stored_df.unionByName(landed.withColumn("is_stored", lit(False)))
    dated_df = combined_df.withColumn("position_date", to_date("taken_at"))
    latest_df = latest_snapshot(dated_df, keys, "taken_at", "is_stored", "file_id")
    return latest_df.select(
        *positions.columns, "position_date", (~col("is_stored")).alias("refreshed")
    ).distinct()


def _filter_latest_trade_date(rows: DataFrame) -> DataFrame:
    return rows.where(col("trade_date") == rows.select(F.max("trade_date")).scalar())


def get_client_symbol_traders(fills: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the accounts that traded any client company's symbol on the latest trade date in ``fills``."""
    latest_fills = _filter_latest_trade_date(
        fills.select("account", "symbol", to_date("ts").alias("trade_date"))
    )
    client_symbols = companies.select(to_feed_symbol("symbol").alias("symbol"))
    return (
        lookup_join(latest_fills, client_symbols, "symbol", "left_semi")
        .select("account")
        .distinct()
    )


def get_fixed_income_traders(classified_fills: DataFrame) -> DataFrame:
    """Return the accounts that traded a fund or bond on the latest date with any such trade."""
    fixed_income_fills = classified_fills.where(col("asset_class").isin("fund", "bond"))
    last_trade_dates = materialize(
        fixed_income_fills.groupBy("account").agg(
            F.max("trade_date").alias("trade_date")
        )
    )
    return _filter_latest_trade_date(last_trade_dates).select("account")
