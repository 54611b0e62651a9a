"""Maintain live share balances for unlisted companies, rejecting incoming transfers that would overdraw a balance."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, to_date

from tallyhouse.functions.exact import sum_if
from tallyhouse.ledger.holders import HOLDER_KEY
from tallyhouse.ledger.transfers import (
    decide_transfers,
    build_statement_lines,
    get_transfer_requests,
)
from tallyhouse.operators.replay import accepted
from tallyhouse.sources.revisions import read_current, upsert
from tallyhouse.sources.warehouse import Table, Warehouse, collect_distinct_days

LIVE_BALANCES = Table("live_share_balances", key=tuple(HOLDER_KEY))

# Every processed request with its status. Requests that were not accepted serve as the rejection log.
LIVE_DECISIONS = Table("live_transfer_decisions", dated_by="requested_on")


def initialize_balances(warehouse: Warehouse, opening_balances: DataFrame) -> None:
    """Seed the balance table with the opening balances if it does not exist yet."""
    if warehouse.exists(LIVE_BALANCES):
        return
    zero = lit(0).cast("bigint")
    balances = opening_balances.select(
        *HOLDER_KEY,
        col("shares").alias("opening_shares"),
        zero.alias("bought"),
        zero.alias("sold"),
        "shares"
    )
    upsert(warehouse, LIVE_BALANCES, balances)


def settle_transfers(warehouse: Warehouse, batch: DataFrame, label: str) -> None:
    """Validate a batch's new transfer requests against the live balances, then apply the accepted ones.

    Decisions are committed first and balances are derived from the stored decisions, so a batch replayed after a
    failure is neither validated nor applied twice. Duplicates of a request share its timestamp, so only the decisions
    for the batch's dates are read.
    """
    balances = read_current(warehouse, LIVE_BALANCES)
    new_requests = get_transfer_requests(batch).withColumn(
        "requested_on", to_date("requested_at")
    )
    days = collect_distinct_days(new_requests, "requested_on")
    if not warehouse.has_commit(LIVE_DECISIONS, label):
        if warehouse.exists(LIVE_DECISIONS):
            new_requests = new_requests.join(
                warehouse.read(LIVE_DECISIONS, days), "request_id", "left_anti"
            )
        warehouse.append(
            LIVE_DECISIONS,
            decide_transfers(new_requests, balances).withColumn("batch", lit(label)),
            label,
        )

    quantity = col("signed_quantity")
    balance_deltas = (
        build_statement_lines(
            accepted(warehouse.read(LIVE_DECISIONS, days)).where(col("batch") == label)
        )
        .groupBy(*HOLDER_KEY)
        .agg(
            sum_if(quantity > 0, quantity).alias("came"),
            sum_if(quantity < 0, -quantity).alias("went"),
        )
    )
    updated_balances = balances.join(balance_deltas, HOLDER_KEY).withColumns(
        {
            "bought": col("bought") + col("came"),
            "sold": col("sold") + col("went"),
            "shares": col("shares") + col("came") - col("went"),
        }
    )
    upsert(warehouse, LIVE_BALANCES, updated_balances.select(*balances.columns), label)
