"""Daily mark-to-market valuation of fund holdings and compounded returns.

Holdings and prices are not available for every day. Both are forward-filled across gaps and backfilled for the days
before the first observation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    to_date,
    try_divide,
    when,
    year,
)

from tallyhouse.brokerage.market import get_daily_sheets
from tallyhouse.functions import named
from tallyhouse.functions.exact import sum_if, to_wide_decimal
from tallyhouse.functions.instruments import to_feed_symbol
from tallyhouse.funds.universe import get_client_funds
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import fill_gaps, running_product
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import collect_distinct_days

DAY = "value_date"


def compute_daily_valuation(
    companies: DataFrame, positions: DataFrame, market_watch: DataFrame
) -> DataFrame:
    """Value each fund that has a snapshot, returning one row per fund and day with an effective market sheet.

    ``carried``, ``backfilled`` and ``unpriced`` count the holdings valued at an earlier close, a later close or, if no
    close exists, the snapshot's market value. ``day_factor`` is the current value of the previous day's holdings divided
    by their previous value, so trades do not count as returns. ``growth`` is the cumulative product of ``day_factor``.
    """
    fund_positions = lookup_join(
        positions, get_client_funds(companies, "account"), "account", "inner"
    )
    sheets = get_daily_sheets(market_watch, "close_price")
    valid_close = when(col("close_price") > 0, col("close_price"))
    holdings, closes = run_concurrently(
        companies.sparkSession,
        lambda: materialize(
            fund_positions.select(
                "fund", "taken_at", "symbol", "volume", "market_value"
            ).distinct()
        ),
        lambda: materialize(
            sheets.select(to_feed_symbol("symbol"), "sheet_date", valid_close).toDF(
                "symbol", DAY, "close"
            )
        ),
    )
    date_spine = explode(
        lit(collect_distinct_days(closes, DAY)).cast("array<date>")
    ).alias(DAY)

    # Value each day's as-of snapshot, plus the previous day's snapshot if it differs.
    snapshots = _get_as_of_snapshot_times(holdings, date_spine)
    snapshots_to_value = snapshots.withColumn(
        "taken_at", explode(array_distinct(array_compact(array("own", "previous"))))
    )
    priced_holdings = lookup_join(
        snapshots_to_value.join(holdings, ["fund", "taken_at"]),
        _get_nearest_closes(holdings, closes, date_spine),
        ["symbol", DAY],
    )

    is_current = col("taken_at") == col("own")
    price = coalesce("earlier_close", "later_close")
    holding_value = coalesce(to_wide_decimal("volume") * price, "market_value")
    fallback_counts = {
        "carried": count_if(is_current & isnull("close") & isnotnull("earlier_close")),
        "backfilled": count_if(
            is_current & isnull("earlier_close") & price.isNotNull()
        ),
        "unpriced": count_if(is_current & price.isNull()),
    }
    valuations = priced_holdings.groupBy("fund", DAY, "own").agg(
        *named(fallback_counts),
        sum_if(is_current, holding_value).cast("bigint").alias("fund_value"),
        sum_if(col("taken_at") == col("previous"), holding_value)
        .cast("double")
        .alias("untraded_value"),
    )
    day_factor = coalesce(
        try_divide("untraded_value", _lag_by_fund("fund_value")), lit(1.0)
    )
    daily_returns = (
        valuations.withColumn("day_factor", day_factor)
        .drop("untraded_value")
        .withColumnRenamed("own", "taken_at")
    )
    return running_product(
        materialize(daily_returns), ["fund"], year(DAY), [DAY], "day_factor", "growth"
    )


def _lag_by_fund(column: str) -> Column:
    return lag(column).over(Window.partitionBy("fund").orderBy(DAY))


def _get_as_of_snapshot_times(holdings: DataFrame, date_spine: Column) -> DataFrame:
    """Return the as-of snapshot timestamp per fund and market day (``own``) and the prior day's (``previous``)."""
    snapshot_times = holdings.select("fund", to_date("taken_at").alias(DAY), "taken_at")
    market_days = (
        holdings.select("fund")
        .distinct()
        .select("fund", date_spine, lit(True).alias("is_market_day"))
    )
    timeline = (
        snapshot_times.unionByName(market_days, allowMissingColumns=True)
        .groupBy("fund", DAY)
        .agg(
            F.min("taken_at").alias("first"),
            F.max("taken_at").alias("last"),
            F.max("is_market_day").alias("counts"),
        )
    )
    filled = fill_gaps(
        timeline,
        ["fund"],
        year(DAY),
        [DAY],
        forward={"latest": "last"},
        backward={"next": "first"},
    )
    as_of_times = filled.where("counts").select(
        "fund", DAY, coalesce("latest", "next").alias("own")
    )
    return as_of_times.withColumn("previous", _lag_by_fund("own"))


def _get_nearest_closes(
    holdings: DataFrame, closes: DataFrame, date_spine: Column
) -> DataFrame:
    """Return the ``close`` for each held symbol and market day, with its forward-filled and backfilled values."""
    symbol_days = (
        holdings.select("symbol")
        .distinct()
        .select("symbol", date_spine)
        .join(closes, ["symbol", DAY], "left")
    )
    return fill_gaps(
        symbol_days,
        ["symbol"],
        year(DAY),
        [DAY],
        forward={"earlier_close": "close"},
        backward={"later_close": "close"},
    )
