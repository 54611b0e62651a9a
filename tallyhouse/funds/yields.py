"""Expected yields on fund deposits and securities."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    inline,
    map_from_entries,
    struct,
    when,
)

from tallyhouse.functions import ColumnLike
from tallyhouse.functions.exact import (
    UNITS_PER_PERCENT,
    null_to_zero,
    to_percent_units,
    rounded_ratio,
    truncated_ratio,
    to_wide_decimal,
)
from tallyhouse.functions.rates import effective_deposit_rate
from tallyhouse.functions.text import or_blank
from tallyhouse.funds.portfolio import deposits
from tallyhouse.funds.universe import get_client_funds
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.snapshots import top_per_key

BENCHMARK_BONDS = 10


def _weighted_rate(
    rate_pct: ColumnLike, weight: ColumnLike | int
) -> tuple[Column, Column]:
    """Return the integer numerator and denominator aggregates of a weighted mean rate, so it is rounded only once."""
    return (
        F.sum(to_percent_units(rate_pct) * to_wide_decimal(weight)),
        F.sum(to_wide_decimal(weight)) * UNITS_PER_PERCENT,
    )


def _effective_rate() -> Column:
    return effective_deposit_rate(null_to_zero("rate_pct"), "payout")


def _get_latest_rates(companies: DataFrame) -> DataFrame:
    """Return the latest rate per fund and title (highest on ties), flagging those on the fund's latest rate sheet."""
    asset_rates = (
        get_client_funds(companies, "asset_rates")
        .select("fund", inline("asset_rates"))
        .dropna()
    )
    latest_rates = asset_rates.groupBy("fund", "title").agg(
        F.max(struct("rate_date", "rate_pct")).alias("entry")
    )
    on_last_sheet = col("entry.rate_date") == F.max("entry.rate_date").over(
        Window.partitionBy("fund")
    )
    return latest_rates.select(
        "fund", "title", "entry.rate_pct", on_last_sheet.alias("on_last_sheet")
    )


def compute_deposit_yield(companies: DataFrame) -> DataFrame:
    """Compute each fund's balance-weighted effective deposit rate, per bank and overall."""
    return (
        deposits(companies)
        .dropna(subset=["balance"])
        .fillna({"bank": ""})
        .groupingSets([("fund", "bank"), ("fund",)], "fund", "bank")
        .agg(
            count("*").alias("deposits"),
            F.sum("balance").alias("total"),
            rounded_ratio(*_weighted_rate(_effective_rate(), "balance"), 2).alias(
                "effective_pct"
            ),
        )
        .select(
            "fund",
            when(col("bank").isNull(), "total").otherwise("bank").alias("row_kind"),
            or_blank("bank").alias("bank"),
            "deposits",
            col("total").alias("balance"),
            "effective_pct",
        )
    )


def compute_class_yield(companies: DataFrame, securities: DataFrame) -> DataFrame:
    """Compute the value-weighted yield per fund and asset class from ``get_current_securities`` rows.

    Each holding uses its latest known rate, or 0 if it has none.
    """
    return (
        lookup_join(securities, _get_latest_rates(companies), ["fund", "title"])
        .groupBy("fund", "asset_class")
        .agg(
            count("*").alias("holdings"),
            count_if(col("rate_pct").isNull()).alias("unrated"),
            F.sum("held_value").alias("held_value"),
            rounded_ratio(
                *_weighted_rate(null_to_zero("rate_pct"), "held_value"), 2
            ).alias("yield_pct"),
        )
    )


def compute_portfolio_yield(companies: DataFrame, securities: DataFrame) -> DataFrame:
    """Compute each fund's overall yield on securities and deposits. Securities use only its latest rate sheet."""
    securities_with_rates = lookup_join(
        securities,
        _get_latest_rates(companies).where("on_last_sheet"),
        ["fund", "title"],
    )
    assets = securities_with_rates.select(
        "fund", "held_value", null_to_zero("rate_pct").alias("rate_pct")
    ).union(
        deposits(companies).select("fund", null_to_zero("balance"), _effective_rate())
    )
    totals = assets.groupBy("fund").agg(
        F.sum("held_value").alias("total_value"),
        truncated_ratio(*_weighted_rate("rate_pct", "held_value"), 2).alias(
            "yield_pct"
        ),
    )
    return (
        get_client_funds(companies)
        .join(totals, "fund", "left")
        .fillna({"total_value": 0})
    )


def compute_benchmark_yields(
    companies: DataFrame, bonds: DataFrame, top_n: int = BENCHMARK_BONDS
) -> DataFrame:
    """Compare each fund's nominal deposit rate with the mean yield of the ``top_n`` most liquid bonds per issuer class.

    ``bonds`` is the output of ``compute_bond_liquidity``.
    """
    liquidity_order = [
        desc(col("total_volume") / col("sheet_days")),
        "symbol",
        "market",
    ]
    market_yields = (
        top_per_key(
            bonds.where(col("sheet_days") > 0), ["issuer_class"], liquidity_order, top_n
        )
        .groupBy("issuer_class")
        .agg(rounded_ratio(*_weighted_rate("ytm_pct", 1), 1).alias("mean_pct"))
        .agg(map_from_entries(collect_list(struct("issuer_class", "mean_pct"))))
    )
    deposit_rates = (
        deposits(companies)
        .dropna(subset=["balance", "rate_pct"])
        .groupBy("fund")
        .agg(
            truncated_ratio(*_weighted_rate("rate_pct", "balance"), 1).alias("bank_pct")
        )
    )
    funds = (
        get_client_funds(companies)
        .join(deposit_rates, "fund", "left")
        .withColumn("going", market_yields.scalar())
    )
    issuer_yield_columns = [
        col("going")[issuer].alias(f"{issuer}_pct")
        for issuer in ("government", "corporate")
    ]
    return funds.select("fund", "bank_pct", *issuer_yield_columns)
