"""Deduplicated trades and register rows, aggregated to the grains that the reports build on.

Columns are selected before deduplication so that only those are read and shuffled. Data is aggregated to one row per
day before any window function, which bounds window size by the number of days regardless of symbol or holder skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, concat_ws, inline, lit, struct

from tallyhouse.functions.exact import sum_if, to_wide_decimal
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import collect_distinct_days

SESSION_KEY = ("symbol", "trade_date")
SIDES = {"buy": "buyer", "sell": "seller"}


def deduplicate_trades(trades: DataFrame, *columns: str | Column) -> DataFrame:
    """Return distinct trades with their symbol, date, ticket, volume, price and any extra columns."""
    return trades.select(*SESSION_KEY, "ticket", "volume", "price", *columns).distinct()


def filter_by_holder(df: DataFrame, holder: str | None) -> DataFrame:
    """Filter to one holder, matching either the buyer or the seller for trades. If None, return all rows."""
    columns = ["holder"] if "holder" in df.columns else list(SIDES.values())
    return (
        df
        if holder is None
        else df.where((col(columns[0]) == holder) | (col(columns[-1]) == holder))
    )


def party_name(party: str) -> Column:
    """Concatenate the first and last name of a trade's 'buyer' or 'seller', skipping nulls."""
    return concat_ws(" ", f"{party}_first_name", f"{party}_last_name")


def _party_detail(party: str, field: str) -> Column:
    if field == "holder":
        return col(party)
    return party_name(party) if field == "full_name" else col(f"{party}_{field}")


def explode_sides(*fields: str) -> Column:
    """Explode a trade into one row per ``side`` with the party's fields (holder, full_name, station or issue_place)."""
    legs = [
        struct(
            lit(side).alias("side"),
            *[_party_detail(party, field).alias(field) for field in fields],
        )
        for side, party in SIDES.items()
    ]
    return inline(array(*legs))


def explode_trade_legs(trades: DataFrame, *fields: str) -> DataFrame:
    """Return a buy leg and a sell leg for each distinct trade. See ``explode_sides`` for the supported ``fields``."""
    suffixes = {"holder": [""], "full_name": ["_first_name", "_last_name"]}
    columns = [
        party + suffix
        for party in SIDES.values()
        for name in fields
        for suffix in suffixes.get(name, [f"_{name}"])
    ]
    return deduplicate_trades(trades, *columns).select(
        *SESSION_KEY, "ticket", "volume", "price", explode_sides(*fields)
    )


def traded_value() -> Column:
    """Return volume times price, using a wide decimal to avoid overflow."""
    return to_wide_decimal("volume") * col("price")


def side_totals() -> list[Column]:
    """Return buy_volume, sell_volume, buy_value and sell_value aggregates over legs. A side with no legs sums to 0."""
    return [
        sum_if(col("side") == side, amount).alias(f"{side}_{measure}")
        for measure, amount in (("volume", col("volume")), ("value", traded_value()))
        for side in SIDES
    ]


def compute_session_totals(trades: DataFrame) -> DataFrame:
    """Compute volume, value and the high, low and unweighted mean price per symbol and trade date."""
    return (
        deduplicate_trades(trades)
        .groupBy(*SESSION_KEY)
        .agg(
            F.sum("volume").alias("volume"),
            F.sum(traded_value()).alias("value"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            avg("price").alias("plain_mean_price"),
        )
    )


def aggregate_holder_days(trades: DataFrame) -> DataFrame:
    """Compute ``side_totals`` per symbol, trade date and holder."""
    return (
        explode_trade_legs(trades, "holder")
        .groupBy(*SESSION_KEY, "holder")
        .agg(*side_totals())
    )


def holdings(register: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate the register by snapshot, holder and any extra columns, keeping the largest share count."""
    return register.groupBy("symbol", "report_date", "holder", *columns).agg(
        F.max("shares").alias("shares")
    )


def get_snapshot_rows(register: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Join the register to ``snapshots`` on (symbol, report_date), pruning all other dates from the scan."""
    snapshots = materialize(snapshots)
    pruned = register.where(
        col("report_date").isin(collect_distinct_days(snapshots, "report_date"))
    )
    return lookup_join(pruned, snapshots, ["symbol", "report_date"], "inner")


def get_latest_snapshot_rows(register: DataFrame) -> DataFrame:
    """Return the rows of each symbol's latest snapshot."""
    return get_snapshot_rows(
        register,
        register.groupBy("symbol").agg(F.max("report_date").alias("report_date")),
    )


def report_dates(register: DataFrame) -> DataFrame:
    """Return the distinct snapshot dates for each symbol."""
    return register.select("symbol", "report_date").distinct()
