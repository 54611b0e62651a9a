"""Ownership reports built from share register snapshots."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    inline,
    lit,
    percentile_approx,
    pmod,
    when,
)

from tallyhouse.functions import jalali
from tallyhouse.functions.exact import null_to_zero, rounded_percent, truncated_percent
from tallyhouse.functions.text import normalize_persian, or_blank, padded_id
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import number_rows
from tallyhouse.operators.sessions import forward_fill_sessions
from tallyhouse.operators.snapshots import first_per_key
from tallyhouse.registry.facts import (
    SIDES,
    explode_sides,
    holdings,
    get_latest_snapshot_rows,
    report_dates,
)

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 1_000


def get_latest_report_dates(register: DataFrame) -> DataFrame:
    """Return each symbol's latest snapshot date as ``as_of``."""
    return register.groupBy("symbol").agg(F.max("report_date").alias("as_of"))


def compute_ownership(register: DataFrame) -> DataFrame:
    """Rank the holders in each snapshot by shares and compute their ownership percentage."""
    snapshot_key = ["symbol", "report_date"]
    ranked = number_rows(
        holdings(register, "full_name"),
        snapshot_key,
        [desc("shares"), "holder"],
        "size_rank",
    )
    totals = ranked.groupBy(*snapshot_key).agg(F.sum("shares").alias("total"))
    return lookup_join(ranked, totals, snapshot_key).select(
        *snapshot_key,
        "holder",
        "full_name",
        "shares",
        "size_rank",
        truncated_percent("shares", "total").alias("pct"),
    )


def build_holder_profiles(register: DataFrame) -> DataFrame:
    """Return the latest record of each past or present holder of a symbol, flagging those in its latest snapshot."""
    latest_records = first_per_key(
        register, ["symbol", "holder"], [desc("report_date")]
    )
    is_current = col("report_date") == col("as_of")
    return lookup_join(
        latest_records, get_latest_report_dates(register), "symbol"
    ).select(
        "symbol",
        "holder",
        col("report_date").alias("last_seen"),
        *[
            normalize_persian(name).alias(name)
            for name in ("full_name", "father_name", "issue_place")
        ],
        padded_id("national_id").alias("national_id"),
        jalali.parse("birth_date").alias("born"),
        is_current.alias("is_current"),
        col("shares").alias("last_shares"),
        when(is_current, col("shares")).otherwise(0).alias("current_shares"),
    )


def build_balance_history(register: DataFrame, holder: str | None = None) -> DataFrame:
    """Return the shares of one or all holders on each report date since they first appeared, with 0 when absent."""
    filtered = register if holder is None else register.where(col("holder") == holder)
    return forward_fill_sessions(
        holdings(filtered), report_dates(register), ["holder"], "report_date"
    ).select(
        "symbol",
        "holder",
        "report_date",
        when(col("is_own_day"), col("shares")).otherwise(0).alias("shares"),
    )


def compute_group_ownership(companies: DataFrame, register: DataFrame) -> DataFrame:
    """Compute current shares for each declared holder group and its members, flagging members of multiple groups."""
    group_key = ["symbol", "issued_shares", "group_name"]
    members = (
        companies.select("symbol", "issued_shares", inline("holder_groups"))
        .select(*group_key, explode("members").alias("holder"))
        .dropna(subset=["group_name", "holder"])
        .distinct()
        .withColumn(
            "overlap", count("*").over(Window.partitionBy("symbol", "holder")) > 1
        )
    )
    return (
        members.join(
            holdings(get_latest_snapshot_rows(register)), ["symbol", "holder"], "left"
        )
        .groupingSets([(*group_key, "holder"), group_key], *group_key, "holder")
        .agg(
            null_to_zero(F.sum("shares")).alias("shares"),
            bool_or("overlap").alias("overlap"),
        )
        .select(
            "symbol",
            "group_name",
            when(col("holder").isNull(), "group").otherwise("member").alias("row_kind"),
            or_blank("holder").alias("holder"),
            "shares",
            truncated_percent("shares", "issued_shares").alias("pct"),
            "overlap",
        )
    )


def holding_ages(
    register: DataFrame, trades: DataFrame, as_of: date, bucket_days: int = 100
) -> DataFrame:
    """Compute and bucket the days since each current holder's last buy, last sell and last trade on either side.

    A holder with no trades on a side has held at least as long as anyone else, so their date defaults to the symbol's
    oldest last-trade date for that side.
    """
    last_dates = (
        trades.select("symbol", "trade_date", explode_sides("holder"))
        .groupBy("symbol", "holder")
        .agg(
            *[
                F.max(when(col("side") == side, col("trade_date"))).alias(side)
                for side in SIDES
            ],
            F.max("trade_date").alias("any"),
        )
    )
    holder_dates = (
        holdings(get_latest_snapshot_rows(register))
        .join(last_dates, ["symbol", "holder"], "left")
        .unpivot(["symbol", "holder", "shares"], [*SIDES, "any"], "side", "last_date")
    )
    oldest_dates = (
        holder_dates.groupBy("symbol", "side")
        .agg(F.min("last_date").alias("oldest"))
        .dropna()
    )
    age = datediff(lit(as_of), coalesce("last_date", "oldest"))
    return lookup_join(holder_dates, oldest_dates, ["symbol", "side"], "inner").select(
        "symbol",
        "side",
        (age - pmod(age, lit(bucket_days))).alias("bucket_start"),
        "holder",
        "shares",
        "last_date",
        age.alias("age_days"),
    )


def aggregate_holding_age_buckets(ages: DataFrame) -> DataFrame:
    """Aggregate ``holding_ages`` by bucket, with each bucket's percentage of the snapshot's shares."""
    buckets = ages.groupBy("symbol", "side", "bucket_start").agg(
        count("*").alias("holders"), F.sum("shares").alias("shares")
    )
    with_totals = buckets.withColumn(
        "total", F.sum("shares").over(Window.partitionBy("symbol", "side"))
    )
    return with_totals.select(
        *buckets.columns, rounded_percent("shares", "total").alias("pct")
    )


def approx_holding_quantiles(register: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of holding size per snapshot (0.1% rank error) without a full sort."""
    estimates = percentile_approx("shares", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        holdings(register)
        .groupBy("symbol", "report_date")
        .agg(
            count("*").alias("holders"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
            F.max("shares").alias("largest"),
        )
    )
