"""Investment limit compliance checks and inflow allocation."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_divide,
)

from tallyhouse.functions.exact import (
    null_to_zero,
    int_divide,
    truncated_percent,
    to_wide_decimal,
)
from tallyhouse.funds.portfolio import PORTFOLIO_CLASSES, pivot_class_values
from tallyhouse.funds.universe import get_client_funds
from tallyhouse.operators.joins import lookup_join

# Limits and caps are in basis points of the fund's total, which keeps every comparison exact.
TOTAL_BASIS_POINTS = 10_000


@dataclass(frozen=True)
class Limit:
    """Bounds on the combined weight of asset classes or, if ``per_item``, on each stock or bank within them."""

    classes: tuple[str, ...]
    minimum: int | None = None
    maximum: int | None = None
    per_item: bool = False


# Regulatory limits for a fixed-income fund.
LIMITS = {
    "all_stocks": Limit(("stock",), maximum=1_000),
    "one_stock": Limit(("stock",), maximum=300, per_item=True),
    "all_bonds": Limit(("government", "corporate"), minimum=4_000),
    "government": Limit(("government",), minimum=2_500, maximum=3_000),
    "corporate": Limit(("corporate",)),
    "all_deposits": Limit(("bank",), maximum=4_000),
    "one_bank": Limit(("bank",), maximum=1_330, per_item=True),
}

# Maximum weight of each asset class when allocating an inflow. Corporate bonds are uncapped.
INFLOW_CAPS = {"bank": 4_000, "stock": 1_000, "government": 3_500}

DEFAULT_INFLOW = 200_000_000_000
DEFAULT_RETURNS_PCT = {
    "stock": 35.0,
    "bank": 27.0,
    "government": 25.0,
    "corporate": 23.0,
}


def check_limit_compliance(
    companies: DataFrame, assets: DataFrame, limits: Mapping[str, Limit] = LIMITS
) -> DataFrame:
    """Check each fund against each limit and compute the purchase (or sale, if negative) needed to reach each bound."""
    funds = pivot_class_values(companies, assets).where(col("total") > 0)
    item_values = assets.groupBy("fund", "asset_class", "item").agg(
        F.sum("held_value").alias("held_value")
    )
    exposures = (
        funds.unpivot(["fund", "total"], None, "asset_class", "held_value")
        .withColumns({"item": lit(""), "per_item": lit(False)})
        .unionByName(
            lookup_join(
                item_values,
                funds.select("fund", "total", lit(True).alias("per_item")),
                "fund",
                "inner",
            )
        )
    )
    limit = col("limit")
    limit_exposures = (
        exposures.withColumn(
            "limit",
            explode(array(*[_limit_to_struct(*entry) for entry in limits.items()])),
        )
        .where(
            array_contains(limit["classes"], col("asset_class"))
            & (limit["per_item"] == col("per_item"))
        )
        .groupBy(
            "fund",
            "total",
            "item",
            "limit.limit_name",
            "limit.minimum",
            "limit.maximum",
        )
        .agg(F.sum("held_value").alias("held_value"))
    )
    gap_to_bound = {
        bound: to_wide_decimal("total") * col(bound)
        - to_wide_decimal("held_value") * TOTAL_BASIS_POINTS
        for bound in ("maximum", "minimum")
    }
    return limit_exposures.select(
        "fund",
        "limit_name",
        "item",
        "held_value",
        truncated_percent("held_value", "total").alias("weight_pct"),
        coalesce(
            (gap_to_bound["maximum"] < 0) | (gap_to_bound["minimum"] > 0), lit(False)
        ).alias("breach"),
        # Buying x also increases the total, so solve (held_value + x) / (total + x) = bound.
        int_divide(gap_to_bound["maximum"], TOTAL_BASIS_POINTS - col("maximum")).alias(
            "to_max"
        ),
        int_divide(gap_to_bound["minimum"], TOTAL_BASIS_POINTS - col("minimum")).alias(
            "to_min"
        ),
    )


def _limit_to_struct(name: str, limit: Limit) -> Column:
    return struct(
        lit(name).alias("limit_name"),
        lit(list(limit.classes)).alias("classes"),
        lit(limit.per_item).alias("per_item"),
        lit(limit.minimum).cast("int").alias("minimum"),
        lit(limit.maximum).cast("int").alias("maximum"),
    )


def build_uniform_inflows(
    companies: DataFrame,
    inflow: int = DEFAULT_INFLOW,
    returns_pct: Mapping[str, float] = DEFAULT_RETURNS_PCT,
) -> DataFrame:
    """Build the input for ``allocate_inflow`` with the same inflow and expected returns for every fund."""
    expected_returns = {
        f"{name}_pct": lit(returns_pct[name]) for name in PORTFOLIO_CLASSES
    }
    return get_client_funds(companies).withColumns(
        {"inflow": lit(inflow).cast("bigint"), **expected_returns}
    )


def allocate_inflow(
    companies: DataFrame,
    assets: DataFrame,
    inflows: DataFrame,
    caps: Mapping[str, int] = INFLOW_CAPS,
) -> DataFrame:
    """Allocate each fund's inflow to asset classes in descending order of expected return, up to their caps.

    The conservative strategy allocates to stocks last.
    ``inflows`` has one row per fund: fund, inflow, and the expected bank_pct, stock_pct, corporate_pct, government_pct.
    """
    total_after_inflow = col("total") + col("inflow")
    class_structs = [
        struct(
            lit(name).alias("asset_class"),
            col(name).alias("value_before"),
            col(f"{name}_pct").alias("expected_pct"),
            lit(caps.get(name)).cast("int").alias("cap"),
        )
        for name in PORTFOLIO_CLASSES
    ]
    headroom = int_divide(
        to_wide_decimal(total_after_inflow) * col("cap"), TOTAL_BASIS_POINTS
    ) - col("value_before")
    candidates = (
        pivot_class_values(companies, assets)
        .join(inflows, "fund")
        .select("fund", "total", "inflow", inline(array(*class_structs)))
        .withColumn("room", greatest(coalesce(headroom, "inflow"), lit(0)))
        .withColumn("strategy", explode(lit(["normal", "conservative"])))
    )
    is_deprioritized = (col("strategy") == "conservative") & (
        col("asset_class") == "stock"
    )
    preceding_window = (
        Window.partitionBy("fund", "strategy")
        .orderBy(is_deprioritized, desc("expected_pct"), "asset_class")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_inflow = greatest(
        col("inflow") - null_to_zero(F.sum("room").over(preceding_window)), lit(0)
    )
    return candidates.withColumn("allotted", least("room", remaining_inflow)).select(
        "fund",
        "strategy",
        "asset_class",
        "value_before",
        "allotted",
        try_divide(col("value_before") + col("allotted"), total_after_inflow).alias(
            "weight_after"
        ),
    )
