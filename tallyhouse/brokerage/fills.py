"""Fills: one side of a trade made through the brokerage. The feed is polled, so most are delivered several times."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    lit,
    struct,
    to_date,
    when,
    xxhash64,
)

from tallyhouse.functions import instruments
from tallyhouse.functions.exact import null_to_zero, to_wide_decimal
from tallyhouse.functions.text import base_symbol, parse_integer, parse_local_time
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.feed import read_records

# Deduplication key: raw rows that match on these columns are the same fill.
FILL_KEY = [
    "account",
    "trade_date",
    "trade_no",
    "symbol",
    "side",
    "volume",
    "price",
    "net_value",
    "commission",
]

REQUIRED_FIELDS = (
    "account",
    "ts",
    "trade_no",
    "symbol",
    "side",
    "volume",
    "price",
    "net_value",
    "is_bond",
)
RELOAD_DAYS = 30

# Mappings from output columns to the twenty source elements of a Trade record.
TEXT_ELEMENTS = {
    "account": "TradeCode",
    "ts": "TradeDate",
    "symbol": "TradeSymbol",
    "isin": "MarketInstrumentISIN",
    "side": "TradeType",
    "is_bond": "InstrumentCategory",
    "branch_id": "BranchID",
    "branch": "BranchTitle",
    "station_type": "TradeStationType",
}
INTEGER_ELEMENTS = {
    "trade_no": "TradeNumber",
    "volume": "Volume",
    "price": "Price",
    "net_value": "NetPrice",
    "commission": "TotalCommission",
    "added_value_tax": "AddedValueTax",
    "bond_dividend": "BondDividend",
    "discount": "Discount",
    "transfer_tax": "TransferTax",
    "broker_fee": "TradeItemBroker",
    "exchange_fee": "TradeItemExchange",
}


def has_amounts() -> Column:
    """Return a predicate for non-null volume and net value, both of which a fill needs to be counted."""
    return col("volume").isNotNull() & col("net_value").isNotNull()


def keyed_deliveries(fills: DataFrame) -> DataFrame:
    """Drop raw fills with missing amounts and derive the ``FILL_KEY`` columns. Null commissions default to 0."""
    return fills.where(has_amounts()).withColumns(
        {"trade_date": to_date("ts"), "commission": null_to_zero("commission")}
    )


def deduplicate_fills(fills: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate fills, counting their ``deliveries`` and taking ``extra_columns`` from the earliest loaded row."""
    first_loaded = F.min(struct(*dict.fromkeys(("loaded_at", "ts", *extra_columns))))
    return (
        keyed_deliveries(fills)
        .groupBy(*FILL_KEY)
        .agg(
            count("*").alias("deliveries"),
            *[first_loaded[name].alias(name) for name in extra_columns],
        )
    )


def compute_account_checksums(fills: DataFrame) -> DataFrame:
    """Compute a ``checksum`` per account that changes when any of its raw fills is added, removed or modified."""
    checksum = F.sum(to_wide_decimal(xxhash64(*FILL_KEY, "ts", "loaded_at")))
    return keyed_deliveries(fills).groupBy("account").agg(checksum.alias("checksum"))


def with_title(rows: DataFrame, titles: DataFrame) -> DataFrame:
    """Add each row's ``base_symbol`` and look up its ``title`` in the output of ``get_instrument_titles``."""
    joined = lookup_join(
        rows.withColumn("base_symbol", base_symbol("symbol")), titles, "base_symbol"
    )
    return joined.select(*rows.columns, "base_symbol", "title")


def with_asset_class(rows: DataFrame, titles: DataFrame) -> DataFrame:
    """Apply ``with_title`` and add ``asset_class``. Requires the ``symbol`` and ``is_bond`` columns."""
    asset_class = instruments.trading_class("is_bond", instruments.is_fund("title"))
    return with_title(rows, titles).withColumn("asset_class", asset_class)


def classify_fills(
    fills: DataFrame, titles: DataFrame, *extra_columns: str
) -> DataFrame:
    """Deduplicate fills and add each instrument's title and asset class."""
    return with_asset_class(
        deduplicate_fills(fills, "is_bond", *extra_columns), titles
    ).drop("is_bond")


def find_stale_dates(
    fills: DataFrame, titles: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return the trade dates whose stored ``classify_fills`` output is missing a delivery or has an outdated title."""
    grain = ["trade_date", "symbol"]
    expected = with_title(
        keyed_deliveries(fills).groupBy(*grain).agg(count("*").alias("deliveries")),
        titles,
    )
    actual = stored.groupBy(*grain, "title").agg(
        F.sum("deliveries").alias("deliveries")
    )
    return (
        expected.select(*actual.columns)
        .subtract(actual)
        .select("trade_date")
        .distinct()
    )


def trade_records(files: DataFrame) -> DataFrame:
    """Parse feed pages into typed Trade records, setting ``problem`` when a required field is missing.

    Values that cannot be cast become null, never 0.
    """
    side, category = col("side"), col("is_bond")
    records = read_records(
        files.select("file_id", "received_at", "body"),
        ["Trade"],
        TEXT_ELEMENTS | INTEGER_ELEMENTS,
    )
    records = records.drop("record_type").withColumns(
        {
            "ts": parse_local_time("ts"),
            "side": when(side.isin("Buy", "Sell"), side),
            "is_bond": when(category.isin("true", "false"), category == "true"),
            **{name: parse_integer(name) for name in INTEGER_ELEMENTS},
        }
    )
    null_checks = [when(col(name).isNull(), f"bad_{name}") for name in REQUIRED_FIELDS]
    return records.withColumn("problem", coalesce("problem", *null_checks))


def find_late_fills(
    valid_records: DataFrame,
    stored: DataFrame,
    as_of: date,
    reload_days: int = RELOAD_DAYS,
) -> DataFrame:
    """Return deduplicated valid records in the reload window that are missing from ``stored``, using its schema."""
    in_window = to_date("ts").between(date_sub(lit(as_of), reload_days - 1), lit(as_of))
    incoming = valid_records.where(in_window).withColumns(
        {"loaded_at": col("received_at"), "page_no": lit(0)}
    )
    non_key_columns = [name for name in stored.columns if name not in FILL_KEY]
    existing = deduplicate_fills(stored.where(in_window))
    return (
        deduplicate_fills(incoming, *non_key_columns)
        .join(existing, FILL_KEY, "left_anti")
        .select(*stored.columns)
    )


def compute_reload_totals(merged: DataFrame, added: DataFrame) -> DataFrame:
    """Compute daily control totals after a merge: existing and added fill counts, and combined volume and net value."""
    fills_by_date = deduplicate_fills(merged).groupBy("trade_date")
    added_counts = added.groupBy(to_date("ts").alias("trade_date")).agg(
        count("*").alias("added")
    )
    return (
        fills_by_date.agg(
            count("*").alias("fills"),
            F.sum("volume").alias("volume"),
            F.sum("net_value").alias("net_value"),
        )
        .join(added_counts, "trade_date", "left")
        .select(
            "trade_date",
            (col("fills") - null_to_zero("added")).alias("stored_fills"),
            null_to_zero("added").alias("added_fills"),
            "volume",
            "net_value",
        )
    )
