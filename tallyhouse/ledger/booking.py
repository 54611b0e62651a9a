"""Book changes in holdings into the register's dated snapshots.

An *entry* moves a ``quantity`` of a company's shares from ``party`` to ``counterparty`` on the ``booked_on`` date.
Newly issued shares have a null party, and a correction may have a negative quantity.

A *span* groups the snapshots within a month that share a stored base snapshot. It is identified by its ``first_day``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    to_date,
    transform,
    trunc,
    when,
)

from tallyhouse.functions.exact import null_to_zero
from tallyhouse.functions.text import or_blank
from tallyhouse.ledger.holders import (
    HOLDER_KEY,
    SNAPSHOT_KEY,
    get_latest_snapshot_dates,
)
from tallyhouse.ledger.transfers import explode_transfer_parties
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.partitions import estimate_partition_count
from tallyhouse.operators.sessions import forward_fill_sessions
from tallyhouse.operators.snapshots import first_per_key
from tallyhouse.sources.scratch import materialize

ENTRY_COLUMNS = ["symbol", "party", "counterparty", "booked_on", "quantity"]
SPAN_KEY = ["symbol", "first_day"]
BOOKING_SCHEMA = "request_id bigint, symbol string, party string, counterparty string, booked_on date, quantity bigint"


def compute_pending_bookings(
    transfers: DataFrame,
    restated_log: DataFrame,
    bookings: DataFrame,
    register: DataFrame,
) -> DataFrame:
    """Return the entries that reconcile each accepted transfer's ``bookings`` with its quantity in ``restated_log``.

    A transfer is booked on its request date or its company's latest snapshot date, whichever is later. Corrections
    use the original booking date.
    """
    booked_totals = bookings.groupBy("request_id").agg(
        F.min("booked_on").alias("first_day"), F.sum("quantity").alias("booked")
    )
    booking_date = coalesce(
        "first_day", greatest(to_date("requested_at"), "snapshot_date")
    )
    return (
        lookup_join(transfers, get_latest_snapshot_dates(register), "symbol")
        .join(
            restated_log.select("request_id", col("quantity").alias("standing")),
            "request_id",
            "left",
        )
        .join(booked_totals, "request_id", "left")
        .withColumns(
            {
                "booked_on": booking_date,
                "quantity": null_to_zero("standing") - null_to_zero("booked"),
            }
        )
        .where(col("booked").isNull() | (col("quantity") != 0))
        .select("request_id", *ENTRY_COLUMNS)
    )


def booked_snapshots(register: DataFrame, entries: DataFrame) -> DataFrame:
    """Build the snapshots that the entries add or change, from each company's earliest booking date onward.

    A snapshot for a new date is based on the previous one. It has one row per holder, including their details, plus
    each distinct row without a national ID.

    Holders are deduplicated and joined once per span, and exploded to daily rows only after the last shuffle. The
    output is evenly range-partitioned by date, ready to be written.
    """
    spans = materialize(_build_spans(_find_affected_days(register, entries)))
    stored_snapshots = register.withColumnRenamed("snapshot_date", "base_date")
    base_rows = lookup_join(
        stored_snapshots, spans.drop("days"), ["symbol", "base_date"], "inner"
    )
    deduplicated_holders = first_per_key(
        base_rows.dropna(subset=["national_id"]),
        [*SPAN_KEY, "national_id"],
        [desc("shares"), "full_name"],
    )
    movements = forward_fill_sessions(
        _aggregate_span_movements(entries, spans),
        spans.select(*SPAN_KEY),
        ["national_id"],
        "first_day",
    )
    updated_holders = deduplicated_holders.join(
        movements, [*SPAN_KEY, "national_id"], "full"
    ).withColumns(
        {
            "shares": null_to_zero("shares") + null_to_zero("moved"),
            "full_name": or_blank("full_name"),
            "to_come": when(col("is_own_day"), col("to_come")),
        }
    )
    span_rows = updated_holders.unionByName(
        base_rows.where(col("national_id").isNull()).distinct(),
        allowMissingColumns=True,
    )
    span_rows = materialize(
        lookup_join(span_rows, spans.drop("base_date"), SPAN_KEY, "inner")
    )
    num_partitions = estimate_partition_count(
        span_rows.sparkSession, span_rows.agg(F.sum(size("days"))).first()[0] or 0
    )
    return (
        span_rows.repartitionByRange(
            num_partitions, "first_day", *HOLDER_KEY, "full_name"
        )
        .select("*", posexplode("days").alias("place", "snapshot_date"))
        .where(
            col("base_date").isNotNull() | (col("snapshot_date") >= col("first_move"))
        )
        .withColumn("shares", col("shares") - null_to_zero(get("to_come", "place")))
        .select(*register.columns)
    )


def apply_entries(balances: DataFrame, entries: DataFrame, sign: int = 1) -> DataFrame:
    """Apply entries or transfers to each holder's ``shares``, or reverse them if ``sign`` is -1."""
    net_changes = (
        entries.select("symbol", explode_transfer_parties())
        .groupBy(*HOLDER_KEY)
        .agg(F.sum("signed_quantity").alias("net"))
    )
    return balances.join(net_changes, HOLDER_KEY, "left").select(
        *HOLDER_KEY, (col("shares") + null_to_zero("net") * sign).alias("shares")
    )


def _build_spans(affected_days: DataFrame) -> DataFrame:
    """Group the output of ``_find_affected_days`` into spans, each with its ``base_date`` and sorted ``days``."""
    return (
        affected_days.groupBy("symbol", "base_date", trunc("snapshot_date", "month"))
        .agg(
            F.min("snapshot_date").alias("first_day"),
            sort_array(collect_list("snapshot_date")).alias("days"),
        )
        .select(*SPAN_KEY, "base_date", "days")
    )


def _aggregate_span_movements(entries: DataFrame, spans: DataFrame) -> DataFrame:
    """Aggregate each holder's share movements for every span in which they have entries.

    ``moved`` is the cumulative net change at the end of the span. ``to_come`` holds the net change remaining in the
    span after each of its days.
    """

    def sum_changes_after(day: Column) -> Column:
        later_changes = F.filter("changes", lambda change: change["booked_on"] > day)
        return aggregate(
            later_changes,
            lit(0).cast("bigint"),
            lambda acc, change: acc + change["moved"],
        )

    daily_changes = (
        entries.select("symbol", "booked_on", explode_transfer_parties())
        .dropna(subset=["national_id"])
        .groupBy(*HOLDER_KEY, "booked_on")
        .agg(F.sum("signed_quantity").alias("moved"))
    )
    cumulative_window = Window.partitionBy(*HOLDER_KEY).orderBy("first_day")
    return (
        lookup_join(
            daily_changes,
            spans.withColumn("booked_on", explode("days")),
            ["symbol", "booked_on"],
            "inner",
        )
        .groupBy(*HOLDER_KEY, "first_day", "days")
        .agg(
            F.sum("moved").alias("moved"),
            collect_list(struct("booked_on", "moved")).alias("changes"),
        )
        .select(
            *HOLDER_KEY,
            "first_day",
            F.sum("moved").over(cumulative_window).alias("moved"),
            F.min(array_min("changes.booked_on"))
            .over(cumulative_window)
            .alias("first_move"),
            transform("days", sum_changes_after).alias("to_come"),
        )
    )


def _find_affected_days(register: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the key of each snapshot to write, with the ``base_date`` of the stored snapshot it is based on."""
    stored_dates = register.select(
        *SNAPSHOT_KEY,
        col("snapshot_date").alias("base_date"),
        lit(False).alias("is_booked"),
    )
    cumulative_window = Window.partitionBy("symbol").orderBy("snapshot_date")
    return (
        stored_dates.union(entries.select("symbol", "booked_on", lit(None), lit(True)))
        .groupBy(*SNAPSHOT_KEY)
        .agg(*[F.max(name).alias(name) for name in ("base_date", "is_booked")])
        .withColumns(
            {
                name: F.max(name).over(cumulative_window)
                for name in ("base_date", "is_booked")
            }
        )
        .where("is_booked")
        .drop("is_booked")
    )
