"""Mark-to-market profit and loss (P&L) per trader.

Outlay is the buy value plus opening shares valued at the opening session's volume-weighted average price (VWAP).
Proceeds are the sell value plus closing shares valued at the last session's VWAP. Opening shares are derived by
subtracting net purchases from the register's closing balance.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    date_sub,
    explode,
    greatest,
    lag,
    lit,
    rint,
    row_number,
    signum,
    sort_array,
    struct,
    try_divide,
    when,
)

from tallyhouse.defaults import DAYS_PER_MONTH
from tallyhouse.functions import mixed
from tallyhouse.functions.exact import MILLION, to_millions, int_divide, sum_if
from tallyhouse.operators.joins import lookup_join
from tallyhouse.registry.facts import (
    SESSION_KEY,
    aggregate_holder_days,
    holdings,
    filter_by_holder,
    compute_session_totals,
    side_totals,
    get_snapshot_rows,
    explode_trade_legs,
)
from tallyhouse.sources.scratch import materialize

PROFIT_MONTHS = (1, 2, 3, 6, 12)
MAX_STATIONS_LISTED = 4

# Trading fees in rials per million rials of value.
FEES_PER_MILLION = {"buy": 3_632, "sell": 8_800}

TRADER_KEY = ["symbol", "holder"]
SIDE_TOTAL_COLUMNS = ("buy_volume", "sell_volume", "buy_value", "sell_value")
PNL_COLUMNS = (
    "bought",
    "sold",
    "opening_shares",
    "closing_shares",
    "profit_millions",
    "profit_pct",
)


def compute_trader_pnl(
    trades: DataFrame, register: DataFrame, holder: str | None = None
) -> DataFrame:
    """Compute each trader's all-time gross P&L per symbol, with their fees (not deducted) and first few stations."""
    marks = _compute_mark_prices(trades)
    station_rank = row_number().over(
        Window.partitionBy(*TRADER_KEY).orderBy(asc_nulls_last("station"))
    )
    stations = sort_array(collect_list("listed")).alias("stations")
    totals = (
        filter_by_holder(
            explode_trade_legs(filter_by_holder(trades, holder), "holder", "station"),
            holder,
        )
        .groupBy(*TRADER_KEY, "station")
        .agg(*side_totals())
        .withColumn("listed", when(station_rank <= MAX_STATIONS_LISTED, col("station")))
        .groupBy(*TRADER_KEY)
        .agg(*[F.sum(name).alias(name) for name in SIDE_TOTAL_COLUMNS], stations)
    )
    with_opening_mark = lookup_join(
        totals, marks.groupBy("symbol").agg(F.min("mark").alias("opening")), "symbol"
    )
    fees = [
        int_divide(col(f"{side}_value") * rate, MILLION * MILLION).alias(
            f"{side}_fee_millions"
        )
        for side, rate in FEES_PER_MILLION.items()
    ]
    return _with_profit(
        with_opening_mark, marks, filter_by_holder(register, holder)
    ).select(*TRADER_KEY, *PNL_COLUMNS, *fees, "stations")


def compute_trader_pnl_windows(
    trades: DataFrame,
    register: DataFrame,
    as_of: date,
    periods: Sequence[int] = PROFIT_MONTHS,
) -> DataFrame:
    """Compute each trader's P&L over trailing periods given in months, starting no earlier than their first trade.

    A period is omitted if it covers no more sessions than the next shorter one.
    """
    marks = _compute_mark_prices(trades)
    period_months = explode(lit(list(periods)))
    in_period = col("trade_date") >= date_sub(
        lit(as_of), col("period_months") * DAYS_PER_MONTH
    )
    period_starts = (
        marks.withColumn("period_months", period_months)
        .where(in_period)
        .groupBy("symbol", "period_months")
        .agg(F.min("trade_date").alias("start"))
        .withColumn(
            "shorter_start",
            lag("start").over(Window.partitionBy("symbol").orderBy("period_months")),
        )
    )
    totals = (
        aggregate_holder_days(trades)
        .withColumn("period_months", period_months)
        .groupBy(*TRADER_KEY, "period_months")
        .agg(
            F.min("trade_date").alias("first_trade"),
            *[sum_if(in_period, name).alias(name) for name in SIDE_TOTAL_COLUMNS],
        )
    )
    period_totals = (
        lookup_join(totals, period_starts, ["symbol", "period_months"], "inner")
        .withColumn("trade_date", greatest("start", "first_trade"))
        .where(
            col("shorter_start").isNull() | (col("trade_date") < col("shorter_start"))
        )
    )
    with_opening_mark = lookup_join(
        period_totals, marks.withColumnRenamed("mark", "opening"), SESSION_KEY
    )
    return (
        _with_profit(with_opening_mark, marks, register)
        .withColumn(
            "profit_pct", when(col("breaks_even"), 0).otherwise(col("profit_pct"))
        )
        .select(*TRADER_KEY, "period_months", *PNL_COLUMNS)
    )


def _compute_mark_prices(trades: DataFrame) -> DataFrame:
    """Compute each session's exact VWAP as the ``price`` field of a ``mark`` struct that sorts by date."""
    price = mixed.from_fraction(col("value"), col("volume")).alias("price")
    return materialize(
        compute_session_totals(trades).select(
            *SESSION_KEY, struct("trade_date", price).alias("mark")
        )
    )


def _with_profit(totals: DataFrame, marks: DataFrame, register: DataFrame) -> DataFrame:
    """Add ``PNL_COLUMNS`` to side totals, which must already include their ``opening`` mark."""
    closing_marks = marks.groupBy("symbol").agg(
        F.max("mark").alias("closing"), F.max("trade_date").alias("report_date")
    )
    closing_shares = holdings(
        get_snapshot_rows(register, closing_marks.drop("closing"))
    ).select(*TRADER_KEY, col("shares").alias("closing_shares"))
    positions = (
        lookup_join(totals, closing_marks, "symbol")
        .join(closing_shares, TRADER_KEY, "left")
        .fillna({"closing_shares": 0})
        .withColumnsRenamed({"buy_volume": "bought", "sell_volume": "sold"})
        .withColumn(
            "opening_shares", col("closing_shares") - col("bought") + col("sold")
        )
    )

    def compute_total_value(shares_col: str, mark_col: str, cash_col: str) -> Column:
        return mixed.multiply_add(
            col(f"{mark_col}.price"), col(shares_col), plus=col(cash_col)
        )

    outlay = col("outlay")
    proceeds = col("proceeds")
    valuations = positions.withColumns(
        {
            "outlay": compute_total_value("opening_shares", "opening", "buy_value"),
            "proceeds": compute_total_value("closing_shares", "closing", "sell_value"),
        }
    )
    return _with_profit_pct(valuations).withColumns(
        {
            "profit_millions": to_millions(
                mixed.truncated_difference(proceeds, outlay)
            ),
            "breaks_even": mixed.compare(proceeds, outlay) == 0,
        }
    )


def _with_profit_pct(df: DataFrame) -> DataFrame:
    """Add ``profit_pct``, truncated toward zero.

    Two long division steps find the nearest whole percentage, and a comparison then determines whether the exact
    value is above or below it.
    """
    outlay, scaled_proceeds, nearest_pct, product = map(
        col, ("outlay", "hundredfold", "nearest", "multiple")
    )
    df = df.withColumns(
        {
            "hundredfold": mixed.multiply_add(col("proceeds"), 100),
            "divisor": mixed.to_approx_double(outlay),
            "nearest": lit(0),
        }
    )
    remainder = (
        mixed.to_approx_double(scaled_proceeds, minus=product["whole"])
        - product["part"] / product["of"]
    )
    for dividend in (mixed.to_approx_double(scaled_proceeds), remainder):
        df = df.withColumn(
            "nearest",
            nearest_pct + rint(try_divide(dividend, "divisor")).try_cast("bigint"),
        )
        df = df.withColumn("multiple", mixed.multiply_add(outlay, nearest_pct))
    residual_sign = mixed.compare(scaled_proceeds, product) * signum("divisor").cast(
        "int"
    )
    return df.withColumn("lean", residual_sign).withColumn(
        "profit_pct", mixed.truncate_toward_zero(nearest_pct - 100, col("lean"))
    )
