"""Daily market-wide sheets. A sheet is a single download, identified by sheet_date and fetched_at."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    date_sub,
    desc,
    lit,
    to_date,
    when,
)

from tallyhouse.defaults import HOLIDAYS
from tallyhouse.functions import instruments, jalali
from tallyhouse.functions.text import base_symbol, normalize_persian
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.snapshots import first_per_key

# A download with this many rows or fewer is treated as failed.
FAILED_SHEET_ROWS = 10


def sheet_days(market_watch: DataFrame) -> DataFrame:
    """Return each sheet date with the ``fetched_at`` of its latest complete sheet, or null if all downloads failed."""
    return (
        market_watch.groupBy("sheet_date", "fetched_at")
        .agg(count_distinct("symbol").alias("rows"))
        .groupBy("sheet_date")
        .agg(
            F.max(when(col("rows") > FAILED_SHEET_ROWS, col("fetched_at"))).alias(
                "fetched_at"
            )
        )
    )


def get_daily_sheets(market_watch: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each date's latest complete sheet, deduplicated, with normalized names and fund and bond flags."""
    return get_sheet_rows(market_watch, sheet_days(market_watch), *extra_columns)


def get_latest_sheet(market_watch: DataFrame) -> DataFrame:
    """Return the ``get_daily_sheets`` rows for the latest date that has a complete sheet."""
    return get_sheet_rows(
        market_watch,
        sheet_days(market_watch).dropna().orderBy(desc("sheet_date")).limit(1),
    )


def get_sheet_rows(
    market_watch: DataFrame, sheet_keys: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the cleaned rows matching ``sheet_keys`` on sheet_date and fetched_at, including any ``extra_columns``."""
    sheet_rows = lookup_join(
        market_watch, sheet_keys, ["sheet_date", "fetched_at"], "left_semi"
    )
    title = normalize_persian("title")
    return sheet_rows.dropDuplicates(
        ["sheet_date", "symbol", "title", "volume", "traded_value"]
    ).select(
        "sheet_date",
        normalize_persian("symbol").alias("symbol"),
        jalali.to_number("sheet_date").alias("jalali_date"),
        title.alias("title"),
        "volume",
        "traded_value",
        instruments.is_fund(title).alias("is_fund"),
        instruments.is_bond(title).alias("is_bond"),
        *extra_columns,
    )


def get_instrument_titles(sheets: DataFrame) -> DataFrame:
    """Return each base symbol's title from its latest daily sheet, breaking ties by the smallest symbol."""
    latest_titles = sheets.groupBy("symbol", "title").agg(
        F.max("sheet_date").alias("sheet_date")
    )
    candidates = latest_titles.withColumn("base_symbol", base_symbol("symbol"))
    return first_per_key(
        candidates, ["base_symbol"], [desc("sheet_date"), "symbol"]
    ).select("base_symbol", "title")


def market_day_gaps(
    market_watch: DataFrame,
    fills: DataFrame,
    as_of: date,
    lookback_days: int = 365,
    holidays: jalali.Holidays = HOLIDAYS,
) -> DataFrame:
    """Return dates with no complete sheet that are workdays in the lookback window or have brokerage fills."""
    workdays = (
        fills.sparkSession.range(lookback_days, numPartitions=1)
        .select(
            date_sub(lit(as_of), col("id").cast("int")).alias("gap_date"),
            lit(False).alias("has_fills"),
        )
        .where(jalali.is_workday("gap_date", holidays))
    )
    expected_dates = (
        workdays.union(fills.select(to_date("ts"), lit(True)))
        .groupBy("gap_date")
        .agg(bool_or("has_fills").alias("has_fills"))
    )
    return (
        expected_dates.join(
            sheet_days(market_watch), col("gap_date") == col("sheet_date"), "left"
        )
        .where(col("fetched_at").isNull())
        .select(
            "gap_date",
            jalali.to_text("gap_date").alias("jalali_date"),
            when(col("sheet_date").isNull(), "absent")
            .otherwise("short")
            .alias("reason"),
            "has_fills",
        )
    )
