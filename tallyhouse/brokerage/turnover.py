"""The brokerage's daily share of market turnover, and the managed accounts' share of brokerage turnover."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from tallyhouse.functions import instruments
from tallyhouse.functions.exact import (
    UNITS_PER_PERCENT,
    to_millions,
    null_to_zero,
    to_percent_units,
    rounded_percent,
    rounded_ratio,
    sum_if,
    to_wide_decimal,
)
from tallyhouse.operators.joins import lookup_join

ASSET_CLASSES = ("stock", "fund", "bond")
TOTAL = "total"


def sum_by_asset_class(value: Column | str) -> dict[str, Column]:
    """Return aggregate expressions that sum ``value`` per asset class, giving 0 for a class with no rows."""
    return {name: sum_if(col("asset_class") == name, value) for name in ASSET_CLASSES}


def _aggregate_daily_by_class(df: DataFrame, **measures: Column | str) -> DataFrame:
    """Sum each measure into four rows per trade_date: one per asset class and one for the total."""
    sums = {
        name: sum_by_asset_class(value) | {TOTAL: null_to_zero(F.sum(value))}
        for name, value in measures.items()
    }
    class_structs = [
        struct(
            lit(asset_class).alias("asset_class"),
            *[sums[name][asset_class].alias(name) for name in measures],
        )
        for asset_class in (*ASSET_CLASSES, TOTAL)
    ]
    return (
        df.groupBy("trade_date")
        .agg(array(*class_structs).alias("lines"))
        .select("trade_date", inline("lines"))
    )


def managed_accounts(companies: DataFrame) -> DataFrame:
    """Return one row per managed account, with the listed customer name that sorts first."""
    accounts_df = companies.select(inline("managed_accounts")).dropna(
        subset=["account"]
    )
    return accounts_df.groupBy("account").agg(
        F.min("customer").alias("listed_customer"), lit(True).alias("is_managed")
    )


def broker_market_share(fills: DataFrame, sheets: DataFrame) -> DataFrame:
    """Compute the classified fills' value as a percentage of market turnover, for dates present in both inputs."""
    market_df = sheets.select(
        col("sheet_date").alias("trade_date"),
        instruments.trading_class("is_bond", "is_fund").alias("asset_class"),
        "traded_value",
    )
    return (
        _aggregate_daily_by_class(fills, broker_value="net_value")
        .join(
            _aggregate_daily_by_class(market_df, market_value="traded_value"),
            ["trade_date", "asset_class"],
        )
        .withColumn("share_pct", rounded_percent("broker_value", "market_value"))
    )


def managed_turnover(fills: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute the managed accounts' fraction of the classified fills' value, per day and asset class."""
    flagged_df = lookup_join(fills, managed_accounts(companies), "account")
    daily_df = _aggregate_daily_by_class(
        flagged_df,
        managed_value=when(col("is_managed"), col("net_value")),
        broker_value="net_value",
    )
    return daily_df.withColumn(
        "managed_ratio", try_divide("managed_value", "broker_value")
    )


def compute_share_deviation(
    market_share: DataFrame,
    managed_share: DataFrame,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Compute the deviation of daily market and managed shares from their all-time means, within a date range."""

    def build_share_report(
        name: str, df: DataFrame, part_col: str, total_col: str, share: Column
    ) -> DataFrame:
        return df.select(
            lit(name).alias("report"),
            "trade_date",
            "asset_class",
            to_millions(part_col).alias("part_millions"),
            to_millions(total_col).alias("whole_millions"),
            null_to_zero(share).alias("share_pct"),
        )

    shares_df = build_share_report(
        "market", market_share, "broker_value", "market_value", col("share_pct")
    ).union(
        build_share_report(
            "managed",
            managed_share,
            "managed_value",
            "broker_value",
            col("managed_ratio") * 100,
        )
    )
    series_window = Window.partitionBy("report", "asset_class")
    share_units = to_percent_units("share_pct")
    totals_df = shares_df.withColumns(
        {
            "days": count("*").over(series_window),
            "total": F.sum(share_units).over(series_window),
        }
    )
    deviation = rounded_ratio(
        share_units * col("days") - col("total"),
        to_wide_decimal("days") * UNITS_PER_PERCENT,
        2,
    )
    return (
        totals_df.select(*shares_df.columns, deviation.alias("deviation"))
        .where(col("trade_date") >= start if start else lit(True))
        .where(col("trade_date") <= end if end else lit(True))
        .withColumn("largest_deviation", F.max(F.abs("deviation")).over(series_window))
    )


def compute_managed_customer_turnover(
    fills: DataFrame, companies: DataFrame, customers: DataFrame
) -> DataFrame:
    """Sum daily managed turnover by customer and asset class, preferring the feed's customer name to the manager's."""
    customer_name = coalesce("customer", "listed_customer", lit("unknown"))
    names_df = (
        managed_accounts(companies)
        .join(customers, "account", "left")
        .select("account", customer_name.alias("customer"))
    )
    return (
        lookup_join(fills, names_df, "account", "inner")
        .groupBy("trade_date", "customer")
        .agg(
            *[
                total.alias(f"{asset_class}_value")
                for asset_class, total in sum_by_asset_class("net_value").items()
            ]
        )
    )
