"""Bond yields parsed from three scraped sheets, and bond liquidity metrics."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    datediff,
    desc,
    lit,
    max_by,
    to_date,
    when,
)

from tallyhouse.functions import instruments, jalali
from tallyhouse.functions.exact import null_to_zero, int_divide
from tallyhouse.functions.text import normalize_persian, parse_percent
from tallyhouse.operators.snapshots import first_per_key, latest_snapshot
from tallyhouse.sources.landed import filter_files_by_kind, read_delimited

# Positional column layouts. None skips a field: the row number in the two OTC sheets, the price in the exchange sheet.
OTC_KINDS = ("yields_zero", "yields_coupon")
OTC_LAYOUT = (None, "symbol", "maturity", "ytm_pct", "simple_pct")
EXCHANGE_KIND = "yields_exchange"
EXCHANGE_LAYOUT = ("symbol", None, "ytm_pct")

LIQUIDITY_DAYS = 30


def _yield_date_and_market_columns() -> dict[str, Column]:
    market = when(col("kind") == EXCHANGE_KIND, "exchange").otherwise("otc")
    return {"yield_date": to_date("received_at"), "market": market}


def get_daily_yield_downloads(landed: DataFrame) -> DataFrame:
    """Return the pages of the latest download per sheet and day, adding yield_date and market."""
    files = filter_files_by_kind(landed, *OTC_KINDS, EXCHANGE_KIND).withColumns(
        _yield_date_and_market_columns()
    )
    return latest_snapshot(files, ["kind", "yield_date"], "received_at")


def parse_yield_lines(downloads: DataFrame) -> DataFrame:
    """Parse the three sheets into a common typed schema, with the rejection reason for invalid rows in ``problem``."""
    raw_df = read_delimited(
        filter_files_by_kind(downloads, *OTC_KINDS), OTC_LAYOUT
    ).unionByName(
        read_delimited(filter_files_by_kind(downloads, EXCHANGE_KIND), EXCHANGE_LAYOUT),
        allowMissingColumns=True,
    )
    parsed_df = raw_df.withColumns(
        {
            "symbol": normalize_persian("symbol"),
            "has_coupon": col("kind") == "yields_coupon",
            "ytm_pct": parse_percent("ytm_pct"),
            "simple_pct": parse_percent("simple_pct"),
            "maturity": jalali.parse("maturity", "/"),
        }
    )
    return parsed_df.withColumn(
        "problem",
        when(col("symbol").isNull(), "no_symbol")
        .when(col("ytm_pct").isNull(), "bad_yield")
        .when((col("market") == "exchange") & (col("ytm_pct") <= 0), "not_traded"),
    )


def bond_yields(lines: DataFrame) -> DataFrame:
    """Deduplicate valid yields by day, market and symbol, keeping the last line of the last file if pages overlap."""
    key_cols = ["yield_date", "market", "symbol"]
    latest_df = first_per_key(
        lines.where(col("problem").isNull()),
        key_cols,
        [desc("file_id"), desc("line_no")],
    )
    return latest_df.select(
        *key_cols, "has_coupon", "ytm_pct", "simple_pct", "maturity"
    )


def compute_bond_liquidity(yields: DataFrame, sheets: DataFrame) -> DataFrame:
    """Enrich the latest day's ``bond_yields`` with issuer class and volumes from the past month's market sheets."""
    latest_date = yields.select(F.max("yield_date")).scalar()
    liquidity_df = (
        sheets.where(col("sheet_date") > date_sub(latest_date, LIQUIDITY_DAYS))
        .groupBy("symbol")
        .agg(
            count("*").alias("sheet_days"),
            max_by("volume", "sheet_date").alias("last_volume"),
            F.sum("volume").alias("total_volume"),
        )
    )
    return (
        yields.where(col("yield_date") == latest_date)
        .join(liquidity_df, "symbol", "left")
        .fillna(0, ["sheet_days", "last_volume", "total_volume"])
        .withColumn("issuer_class", instruments.issuer_class("symbol"))
    )


def build_bond_screen(bonds: DataFrame, as_of: date) -> DataFrame:
    """Build a bond screen of yield, issuer, time to maturity and liquidity from ``compute_bond_liquidity`` output."""
    return bonds.select(
        "market",
        "symbol",
        "issuer_class",
        "ytm_pct",
        datediff("maturity", lit(as_of)).alias("days_to_maturity"),
        "sheet_days",
        "last_volume",
        null_to_zero(int_divide("total_volume", "sheet_days")).alias("mean_volume"),
    )
