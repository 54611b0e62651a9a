"""Reconcile the register against trades. Gifts, inheritances, new shares and errors show up as discrepancies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, inline, lag, lead, lit, struct, year

from tallyhouse.functions import named
from tallyhouse.functions.exact import sum_if
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import fill_gaps
from tallyhouse.operators.partitions import estimate_partition_count
from tallyhouse.registry.facts import SESSION_KEY, report_dates, explode_trade_legs
from tallyhouse.sources.scratch import materialize

SNAPSHOT_KEY = ["symbol", "report_date"]


def unexplained_changes(trades: DataFrame, register: DataFrame) -> DataFrame:
    """Return the holders whose change in shares since the symbol's previous snapshot differs from their net trades.

    Trades count from the day after the previous snapshot, regardless of the gap, so a missing snapshot causes no false
    positives. Holdings and trades become entries keyed by the snapshot they affect and are netted in one aggregation.

    The grouping keys are nearly unique, so an aggregation keeps its task's entire input in memory. The data is
    therefore repartitioned based on row count first, which keeps per-task memory constant as the history grows.
    """
    spark = register.sparkSession
    n_holdings = register.count()
    n_trades = trades.count()
    window = Window.partitionBy("symbol").orderBy("report_date")
    previous_date, next_date = (
        offset_fn("report_date").over(window) for offset_fn in (lag, lead)
    )
    snapshots = materialize(
        report_dates(register).withColumns(
            {"previous_date": previous_date, "next_date": next_date}
        )
    )

    balance_entries = [
        struct(col(date_col).alias("report_date"), lit(entry_type).alias("entry"))
        for entry_type, date_col in (
            ("closing", "report_date"),
            ("opening", "next_date"),
        )
    ]
    holdings = register.select(*SNAPSHOT_KEY, "holder", "shares").repartition(
        estimate_partition_count(spark, n_holdings), *SNAPSHOT_KEY, "holder"
    )
    legs = explode_trade_legs(
        trades.repartition(
            estimate_partition_count(spark, n_trades), *SESSION_KEY, "ticket"
        ),
        "holder",
    )
    snapshot_holdings = lookup_join(
        holdings.distinct(), snapshots, SNAPSHOT_KEY, "inner"
    )
    snapshot_legs = lookup_join(
        legs, _match_closing_snapshots(trades, snapshots), SESSION_KEY, "inner"
    )
    entries = snapshot_holdings.select(
        "symbol",
        "holder",
        col("shares").alias("volume"),
        inline(array(*balance_entries)),
    ).union(snapshot_legs.select("symbol", "holder", "volume", "report_date", "side"))
    entries = entries.repartition(
        estimate_partition_count(spark, 2 * (n_holdings + n_trades)),
        *SNAPSHOT_KEY,
        "holder"
    )

    entry_types = {
        "shares_before": "opening",
        "bought": "buy",
        "sold": "sell",
        "shares": "closing",
    }
    sums = {
        name: sum_if(col("entry") == entry_type, "volume")
        for name, entry_type in entry_types.items()
    }
    sums["unexplained"] = (
        sums["shares"] - sums["shares_before"] - sums["bought"] + sums["sold"]
    )
    discrepancies = (
        entries.groupBy(*SNAPSHOT_KEY, "holder")
        .agg(*named(sums))
        .where(col("unexplained") != 0)
    )
    with_previous_date = lookup_join(
        discrepancies, snapshots.dropna(subset=["previous_date"]), SNAPSHOT_KEY, "inner"
    )
    return with_previous_date.select(*SNAPSHOT_KEY, "holder", "previous_date", *sums)


def _match_closing_snapshots(trades: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Match each trading session to the first ``report_date`` on or after it."""
    snapshot_dates = snapshots.select(
        *SNAPSHOT_KEY, col("report_date").alias("trade_date")
    )
    all_dates = (
        trades.select(*SESSION_KEY)
        .distinct()
        .join(snapshot_dates, list(SESSION_KEY), "full")
    )
    return fill_gaps(
        all_dates,
        ["symbol"],
        year("trade_date"),
        ["trade_date"],
        backward={"report_date": "report_date"},
    )
