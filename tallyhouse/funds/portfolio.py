"""Fund portfolios: brokerage account holdings and bank deposits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count,
    inline,
    lit,
    try_divide,
    when,
)

from tallyhouse.brokerage.positions import get_daily_snapshots, get_latest_snapshots
from tallyhouse.functions.exact import (
    null_to_zero,
    rounded_percent,
    sum_if,
    truncated_percent,
    to_wide_decimal,
)
from tallyhouse.functions.instruments import holding_class
from tallyhouse.functions.text import or_blank
from tallyhouse.funds.quotes import published_navs
from tallyhouse.funds.universe import get_client_funds
from tallyhouse.operators.joins import lookup_join

PORTFOLIO_CLASSES = ("bank", "stock", "corporate", "government")


def filter_fund_positions(companies: DataFrame, positions: DataFrame) -> DataFrame:
    """Filter positions to fund accounts. These are a small subset, so filter before selecting snapshots."""
    return lookup_join(
        positions, get_client_funds(companies, "account"), "account", "left_semi"
    )


def fund_holdings(companies: DataFrame, positions: DataFrame) -> DataFrame:
    """Return each fund's end-of-day holdings per snapshot date, with unit price, asset class and total fund value."""
    holdings = get_daily_snapshots(
        filter_fund_positions(companies, positions),
        "taken_at",
        "title",
        "volume",
        "market_value",
    )
    account_totals = holdings.groupBy("account", "position_date").agg(
        F.sum("market_value").alias("fund_value")
    )
    fund_totals = account_totals.join(get_client_funds(companies, "account"), "account")
    return lookup_join(
        holdings, fund_totals, ["account", "position_date"], "inner"
    ).select(
        "fund",
        col("position_date").alias("holding_date"),
        "symbol",
        "title",
        holding_class("symbol").alias("asset_class"),
        "volume",
        "market_value",
        try_divide("market_value", "volume").alias("unit_price"),
        "fund_value",
        "taken_at",
    )


def get_current_securities(companies: DataFrame, positions: DataFrame) -> DataFrame:
    """Return each fund's latest holdings as fund, asset_class, item (the symbol), title and held_value."""
    holdings = get_latest_snapshots(
        filter_fund_positions(companies, positions), "title", "market_value"
    )
    return lookup_join(
        holdings, get_client_funds(companies, "account"), "account", "inner"
    ).select(
        "fund",
        holding_class("symbol").alias("asset_class"),
        col("symbol").alias("item"),
        "title",
        col("market_value").alias("held_value"),
    )


def deposits(companies: DataFrame) -> DataFrame:
    """Return one row per fund deposit. Identical deposits are not deduplicated."""
    return get_client_funds(companies, "deposits").select(
        "fund", inline(array_compact("deposits"))
    )


def get_current_assets(companies: DataFrame, positions: DataFrame) -> DataFrame:
    """Union ``get_current_securities`` with deposits, which use asset class 'bank' and the bank name as the item."""
    bank_deposits = deposits(companies).select(
        "fund", lit("bank"), or_blank("bank"), null_to_zero("balance")
    )
    return (
        get_current_securities(companies, positions).drop("title").union(bank_deposits)
    )


def pivot_class_values(companies: DataFrame, assets: DataFrame) -> DataFrame:
    """Return one row per fund, with a value column for each of the ``PORTFOLIO_CLASSES`` and their ``total``."""
    class_totals = assets.groupBy("fund").agg(
        *[
            sum_if(col("asset_class") == name, "held_value").alias(name)
            for name in PORTFOLIO_CLASSES
        ],
        F.sum("held_value").alias("total"),
    )
    return get_client_funds(companies).join(class_totals, "fund", "left").fillna(0)


def compute_asset_mix(companies: DataFrame, assets: DataFrame) -> DataFrame:
    """Compute each fund's value and percentage per asset class, including classes with no holdings."""
    class_values = pivot_class_values(companies, assets).unpivot(
        ["fund", "total"], None, "asset_class", "held_value"
    )
    return class_values.select(
        "fund",
        "asset_class",
        "held_value",
        rounded_percent("held_value", "total", 1).alias("pct"),
    )


def build_asset_tree(assets: DataFrame) -> DataFrame:
    """Roll up ``get_current_assets`` by fund, family, asset class and item, with each row's percentage of the fund."""
    levels = ["fund", "family", "asset_class", "item"]
    asset_class = col("asset_class")
    family = (
        when(asset_class == "bank", "deposits")
        .when(asset_class == "stock", "stocks")
        .otherwise("bonds")
    )
    nodes = (
        assets.withColumn("family", family)
        .groupingSets([levels[: depth + 1] for depth in range(len(levels))], *levels)
        .agg(count("*").alias("assets"), F.sum("held_value").alias("held_value"))
    )
    level = coalesce(*[when(col(name).isNotNull(), name) for name in reversed(levels)])
    return lookup_join(
        nodes, assets.groupBy("fund").agg(F.sum("held_value").alias("total")), "fund"
    ).select(
        *levels,
        level.alias("level"),
        "assets",
        "held_value",
        truncated_percent("held_value", "total").alias("pct"),
    )


def reconcile_nav(
    companies: DataFrame, assets: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Compare each fund's booked assets with its latest published NAV times its units."""
    published_value = to_wide_decimal("nav_statistical") * col("units")
    return (
        pivot_class_values(companies, assets)
        .join(published_navs(quotes), "fund", "left")
        .select(
            "fund",
            col("total").alias("booked_value"),
            "nav_date",
            published_value.alias("published_value"),
            (col("total") - published_value).alias("difference"),
        )
    )
