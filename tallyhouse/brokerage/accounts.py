"""Trading results per brokerage account."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    max_by,
    sort_array,
    substr,
    try_divide,
    when,
)

from tallyhouse.brokerage.positions import (
    get_latest_customer_names,
    get_daily_snapshots,
)
from tallyhouse.functions import named
from tallyhouse.functions.exact import mean_price, null_to_zero, sum_if
from tallyhouse.functions.text import base_symbol, padded_id
from tallyhouse.operators.joins import asof_join, lookup_join
from tallyhouse.operators.ordered import running_totals
from tallyhouse.registry.facts import holdings, report_dates, get_snapshot_rows
from tallyhouse.sources.scratch import materialize

# An account number is a prefix followed by the national ID. Firm accounts use this prefix.
FIRM_PREFIX = "7002"


def round_trip_profit(fills: DataFrame) -> DataFrame:
    """Compute each account's realized profit from round trips that closed a position to exactly zero.

    ``fills`` must be deduplicated and include ``ts``. Cost and proceeds are running totals, so the last row at which
    a position is flat contains the totals for all of its round trips.
    """
    is_buy = col("side") == "Buy"
    position_keys = ["account", "base_symbol"]
    running_positions = running_totals(
        fills.withColumn("base_symbol", base_symbol("symbol")),
        keys=position_keys,
        block=None,
        order=["ts", "trade_no", "side", "volume", "net_value"],
        totals={
            "step": lit(1),
            "held": when(is_buy, col("volume")).otherwise(-col("volume")),
            "cost": when(is_buy, col("net_value")).otherwise(0),
            "proceeds": when(is_buy, 0).otherwise(col("net_value")),
        },
    )
    flat_step = when(col("held") == 0, col("step"))
    round_trip_totals = running_positions.groupBy(*position_keys).agg(
        count(flat_step).alias("trips"),
        *[max_by(name, flat_step).alias(name) for name in ("cost", "proceeds")],
    )
    profit = col("proceeds") - col("cost")
    return (
        round_trip_totals.groupBy("account")
        .agg(
            *[
                null_to_zero(F.sum(name)).alias(name)
                for name in ("trips", "cost", "proceeds")
            ],
            sort_array(collect_list(when(col("trips") > 0, col("base_symbol")))).alias(
                "symbols"
            ),
        )
        .select(
            "account",
            "trips",
            "cost",
            "proceeds",
            profit.alias("profit"),
            null_to_zero(try_divide(profit * 100.0, "cost")).alias("profit_pct"),
            "symbols",
        )
    )


def build_account_daily_summary(
    fills: DataFrame, positions: DataFrame, register: DataFrame
) -> DataFrame:
    """Aggregate deduplicated fills by instrument, date and account, and join the broker and share register balances."""
    grain = ["symbol", "trade_date", "account"]
    measures = {}
    for side in ("Buy", "Sell"):
        volume, value, commission = (
            sum_if(col("side") == side, name)
            for name in ("volume", "net_value", "commission")
        )
        side_aggs = {
            "volume": volume,
            "value": value,
            "commission": commission,
            "price": mean_price(value, volume),
        }
        measures |= {f"{side.lower()}_{name}": expr for name, expr in side_aggs.items()}
    daily_totals = (
        fills.groupBy(*grain)
        .agg(*named(measures))
        .withColumn("company", base_symbol("symbol"))
        .withColumn("national_id", substr("account", lit(len(FIRM_PREFIX) + 1)))
    )
    broker_balances = get_daily_snapshots(positions, "volume").withColumnsRenamed(
        {"position_date": "trade_date", "volume": "broker_balance"}
    )
    snapshot_dates = materialize(_get_as_of_snapshot_dates(fills, register))
    with_dates = lookup_join(
        daily_totals.join(broker_balances, grain, "left"),
        snapshot_dates,
        ["company", "trade_date"],
    )
    with_balances = with_dates.join(
        _aggregate_register_holdings(register, snapshot_dates),
        ["company", "report_date", "national_id"],
        "left",
    )
    return lookup_join(
        with_balances, get_latest_customer_names(positions), "account"
    ).select(
        *grain,
        *measures,
        null_to_zero("broker_balance").alias("broker_balance"),
        null_to_zero("register_balance").alias("register_balance"),
        coalesce("customer", "last_name", lit("unknown")).alias("customer"),
        col("account").startswith(FIRM_PREFIX).alias("is_firm"),
    )


def _get_as_of_snapshot_dates(fills: DataFrame, register: DataFrame) -> DataFrame:
    """Return the latest register snapshot date as of each company's trade dates."""
    symbol_dates = fills.select("symbol", "trade_date").distinct()
    company_dates = symbol_dates.select(
        base_symbol("symbol").alias("company"), "trade_date"
    ).distinct()
    snapshot_dates = report_dates(register).select(
        col("symbol").alias("company"),
        col("report_date").alias("trade_date"),
        "report_date",
    )
    return asof_join(company_dates, snapshot_dates, ["company"], "trade_date").dropna()


def _aggregate_register_holdings(
    register: DataFrame, snapshot_dates: DataFrame
) -> DataFrame:
    snapshot_keys = snapshot_dates.select(
        col("company").alias("symbol"), "report_date"
    ).distinct()
    return (
        holdings(get_snapshot_rows(register, snapshot_keys), "national_id", "last_name")
        .groupBy(
            col("symbol").alias("company"),
            "report_date",
            padded_id("national_id").alias("national_id"),
        )
        .agg(
            F.sum("shares").alias("register_balance"),
            F.min("last_name").alias("last_name"),
        )
    )
