"""Dormant holder detection that avoids rescanning the trade history.

Dormancy depends only on the days each holder traded, which are stored as one integer bitmask per month. A new or
corrected day clears and sets a single bit, so if a correction removes a holder's last trade, the previous one takes
its place. From the register, only the report dates and one snapshot per period are needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_or,
    bitwise_not,
    call_function,
    col,
    date_add,
    date_sub,
    dayofmonth,
    explode,
    length,
    lit,
    months_between,
    sequence,
    trunc,
    when,
)

from tallyhouse.defaults import DAYS_PER_MONTH
from tallyhouse.operators.joins import lookup_join
from tallyhouse.registry.facts import SESSION_KEY, explode_sides, holdings, report_dates
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import collect_distinct_days

DORMANCY_MONTHS = (3, 6, 12, 18, 24)
MONTH_KEY = ("symbol", "month")


def dormant_holders(
    register: DataFrame, trades: DataFrame, months: Sequence[int] = DORMANCY_MONTHS
) -> DataFrame:
    """Return the holders in the last snapshot before each period who did not trade the symbol during that period."""
    periods = materialize(build_dormancy_periods(report_dates(register), months))
    snapshots = register.where(
        col("report_date").isin(collect_distinct_days(periods, "report_date"))
    )
    return find_dormant_in_periods(periods, snapshots, trading_months(trades))


def build_dormancy_periods(
    dates: DataFrame, months: Sequence[int] = DORMANCY_MONTHS
) -> DataFrame:
    """Build periods from ``cutoff`` to ``as_of`` (the symbol's latest report date), with the last prior report date."""
    return (
        dates.withColumn(
            "as_of", F.max("report_date").over(Window.partitionBy("symbol"))
        )
        .withColumn("period_months", explode(lit(list(months))))
        .withColumn("cutoff", date_sub("as_of", col("period_months") * DAYS_PER_MONTH))
        .where(col("report_date") < col("cutoff"))
        .groupBy("symbol", "as_of", "period_months", "cutoff")
        .agg(F.max("report_date").alias("report_date"))
    )


def explode_period_months(periods: DataFrame) -> DataFrame:
    """Return one row per symbol and calendar ``month`` overlapping any of its periods, with the symbol's ``as_of``."""
    spans = periods.groupBy("symbol", "as_of").agg(
        trunc(F.min("cutoff"), "month").alias("first")
    )
    offset = explode(
        sequence(lit(0), months_between(trunc("as_of", "month"), "first").cast("int"))
    )
    return spans.withColumn("offset", offset).select(
        "symbol", "as_of", add_months("first", "offset").alias("month")
    )


def find_dormant_in_periods(
    periods: DataFrame, register: DataFrame, activity: DataFrame
) -> DataFrame:
    """Find dormant holders for ``build_dormancy_periods`` output, using its snapshots and ``trading_months`` rows."""
    as_of_mask = when(
        col("month") == trunc("as_of", "month"), 2 * _day_bitmask("as_of") - 1
    ).otherwise(-1)
    last_trades = (
        lookup_join(activity, explode_period_months(periods), MONTH_KEY, "inner")
        .withColumn("days", col("days").bitwiseAND(as_of_mask))
        .where(col("days") != 0)
        .groupBy("symbol", "holder")
        .agg(F.max(date_add("month", length(F.bin("days")) - 1)).alias("last_trade"))
    )
    snapshots = lookup_join(register, periods, ["symbol", "report_date"], "inner")
    return (
        holdings(snapshots, "full_name", "as_of", "period_months", "cutoff")
        .join(last_trades, ["symbol", "holder"], "left")
        .where(col("last_trade").isNull() | (col("last_trade") < col("cutoff")))
        .withColumnRenamed("report_date", "snapshot_date")
        .select(
            "symbol",
            "period_months",
            "holder",
            "as_of",
            "snapshot_date",
            "full_name",
            "shares",
        )
    )


def trading_months(trades: DataFrame) -> DataFrame:
    """Build a ``days`` bitmask of trading days per symbol, ``month`` and holder. The lowest bit is day 1."""
    return _aggregate_monthly_bitmasks(
        trades.select(*SESSION_KEY, explode_sides("holder")), "holder"
    )


def update_trading_months(
    activity: DataFrame, sessions: DataFrame, trades: DataFrame
) -> DataFrame:
    """Return ``trading_months`` for the affected months after replacing the trades of ``sessions`` with ``trades``."""
    clear_masks = _aggregate_monthly_bitmasks(sessions).withColumnRenamed(
        "days", "withdrawn"
    )
    other_days = col("days").bitwiseAND(bitwise_not("withdrawn")).alias("days")
    retained = (
        lookup_join(activity, clear_masks, MONTH_KEY, "inner")
        .select(*MONTH_KEY, "holder", other_days)
        .where(col("days") != 0)
    )
    return (
        retained.unionByName(trading_months(trades))
        .groupBy(*MONTH_KEY, "holder")
        .agg(bit_or("days").alias("days"))
    )


def _aggregate_monthly_bitmasks(sessions: DataFrame, *keys: str) -> DataFrame:
    by_month = sessions.groupBy(
        "symbol", trunc("trade_date", "month").alias("month"), *keys
    )
    return by_month.agg(bit_or(_day_bitmask("trade_date")).alias("days"))


def _day_bitmask(date_col: str) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), dayofmonth(date_col) - 1)
