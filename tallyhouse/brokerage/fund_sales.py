"""Reports for fund sales teams on customers who buy and hold fund units through the brokerage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    sort_array,
)

from tallyhouse.brokerage.positions import get_daily_snapshots, get_latest_snapshots
from tallyhouse.functions.exact import sum_if
from tallyhouse.functions.instruments import to_feed_symbol
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import number_rows
from tallyhouse.operators.snapshots import first_per_key, top_overall, top_per_key
from tallyhouse.sources.scratch import materialize

# Minimum holding value, in rials, for a customer to appear on the full prospect list and on the dashboard.
FULL_LIST_MIN_VALUE = 500_000_000
DASHBOARD_MIN_VALUE = 1_500_000_000
DASHBOARD_TOP_N = 15


def _filter_fund_units(
    df: DataFrame, companies: DataFrame, excluded_account_col: str
) -> DataFrame:
    """Filter to fund unit rows and add ``fund``, excluding each fund's account given in ``excluded_account_col``."""
    funds = companies.where(col("kind") == "fund").select(
        col("symbol").alias("fund"),
        to_feed_symbol("symbol").alias("symbol"),
        excluded_account_col,
    )
    return lookup_join(df, funds, "symbol", "inner").where(
        ~col("account").eqNullSafe(col(excluded_account_col))
    )


def compute_net_unit_flow(fills: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute each fund's daily bought, sold and net units from deduplicated fills, excluding its market maker."""
    bought, sold = (sum_if(col("side") == side, "volume") for side in ("Buy", "Sell"))
    return (
        _filter_fund_units(fills, companies, "maker_account")
        .groupBy("fund", "trade_date")
        .agg(
            bought.alias("bought"),
            sold.alias("sold"),
            (bought - sold).alias("net_units"),
        )
    )


def get_top_unit_holders(
    positions: DataFrame, companies: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return each fund's largest holders by their latest snapshot, excluding the reserve account for unissued units."""
    holdings = _filter_fund_units(
        get_latest_snapshots(positions, "customer", "volume"),
        companies,
        "reserve_account",
    )
    top_holders = top_per_key(holdings, ["fund"], [desc("volume"), "account"], top_n)
    return top_holders.select(
        "fund", "place", "account", "customer", "volume", "taken_at"
    )


def get_competitor_holdings(positions: DataFrame, companies: DataFrame) -> DataFrame:
    """Return daily holdings in competitor (``watched``) funds, with a ``fund`` column."""
    competitors = companies.where("watched").select(
        col("symbol").alias("fund"), to_feed_symbol("symbol").alias("symbol")
    )
    return lookup_join(
        get_daily_snapshots(positions, "customer", "market_value"),
        competitors,
        "symbol",
        "inner",
    )


def prospects(
    positions: DataFrame,
    companies: DataFrame,
    full_list_min_value: int = FULL_LIST_MIN_VALUE,
    dashboard_min_value: int = DASHBOARD_MIN_VALUE,
) -> DataFrame:
    """Rank large holders of competitor funds in a full list and a top-N dashboard list without client accounts."""
    holdings = materialize(
        get_competitor_holdings(positions, companies).where(
            col("market_value") >= min(full_list_min_value, dashboard_min_value)
        )
    )
    client_accounts = companies.select(
        explode(array("account", "reserve_account")).alias("account")
    )
    order = [desc("market_value"), "account"]
    full_list = number_rows(
        _get_large_holders(holdings, "full", full_list_min_value),
        ["list_name"],
        order,
        "place",
    )
    non_clients = _get_large_holders(holdings, "dashboard", dashboard_min_value).join(
        client_accounts, "account", "left_anti"
    )
    return full_list.unionByName(
        top_overall(non_clients, order, DASHBOARD_TOP_N)
    ).select(
        "list_name",
        "account",
        "place",
        "customer",
        "position_date",
        "holdings",
        "market_value",
        "symbols",
    )


def _get_large_holders(
    holdings: DataFrame, list_name: str, min_value: int
) -> DataFrame:
    daily_totals = (
        holdings.where(col("market_value") >= min_value)
        .groupBy("account", "position_date")
        .agg(
            F.min("customer").alias("customer"),
            count("*").alias("holdings"),
            F.sum("market_value").alias("market_value"),
            sort_array(collect_list("symbol")).alias("symbols"),
        )
    )
    return first_per_key(daily_totals, ["account"], [desc("position_date")]).withColumn(
        "list_name", lit(list_name)
    )


def get_top_competitor_funds(
    positions: DataFrame, companies: DataFrame, top_n: int = DASHBOARD_TOP_N
) -> DataFrame:
    """Return the top competitor funds by value of customer holdings, using each fund's latest position date."""
    daily_totals = (
        get_competitor_holdings(positions, companies)
        .groupBy("fund", "position_date")
        .agg(count("*").alias("accounts"), F.sum("market_value").alias("market_value"))
    )
    latest_totals = first_per_key(daily_totals, ["fund"], [desc("position_date")])
    return top_overall(latest_totals, [desc("market_value"), "fund"], top_n).select(
        "place", *daily_totals.columns
    )
