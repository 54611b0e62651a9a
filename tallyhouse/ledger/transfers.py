"""Share transfers: a party sells shares to a counterparty, provided the seller has a sufficient balance."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct, to_date, when

from tallyhouse.functions.exact import int_divide
from tallyhouse.ledger.holders import HOLDER_KEY
from tallyhouse.ledger.requests import (
    lookup_for_both_parties,
    has_invalid_quantity,
    get_requests_by_kind,
)
from tallyhouse.operators.balances import settle_transfers, with_balance_changes
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.replay import ACCEPTED, WAVE_LENGTH

TRANSFER = "transfer"
TRANSFER_COLUMNS = (
    "request_id",
    "symbol",
    "requested_at",
    "party",
    "counterparty",
    "quantity",
    "amount",
)


def get_transfer_requests(requests: DataFrame) -> DataFrame:
    """Return the deduplicated transfer requests with the ``TRANSFER_COLUMNS``."""
    return get_requests_by_kind(
        requests, [TRANSFER], "party", "counterparty", "quantity", "amount"
    ).drop("kind")


def decide_transfers(
    transfers: DataFrame, opening_balances: DataFrame, wave_length: int = WAVE_LENGTH
) -> DataFrame:
    """Add a ``status`` column to the transfers.

    A transfer can be rejected as bad_quantity, unknown_party or insufficient. Rejected transfers do not change
    balances or block later transfers.
    """
    return settle_transfers(
        _to_movements(transfers, opening_balances), "symbol", wave_length
    ).select(*transfers.columns, "status")


def decide_transfers_with_balances(
    transfers: DataFrame, opening_balances: DataFrame, wave_length: int = WAVE_LENGTH
) -> DataFrame:
    """Like ``decide_transfers``, but also add the seller_shares and buyer_shares after each accepted transfer."""
    movements = with_balance_changes(
        settle_transfers(
            _to_movements(transfers, opening_balances), "symbol", wave_length
        ),
        "symbol",
    )
    is_accepted = col("status") == ACCEPTED
    return movements.select(
        *transfers.columns,
        "status",
        when(is_accepted, col("opening") + col("giver_change")).alias("seller_shares"),
        when(is_accepted, col("counterparty_shares") + col("taker_change")).alias(
            "buyer_shares"
        ),
    )


def _to_movements(transfers: DataFrame, opening_balances: DataFrame) -> DataFrame:
    has_unknown_party = (
        col("party_shares").isNull() | col("counterparty_shares").isNull()
    )
    return lookup_for_both_parties(
        transfers, opening_balances, "symbol", "shares"
    ).select(
        *transfers.columns,
        col("party").alias("giver"),
        col("counterparty").alias("taker"),
        col("quantity").alias("cover"),
        col("party_shares").alias("opening"),
        "counterparty_shares",
        when(has_invalid_quantity(), "bad_quantity")
        .when(has_unknown_party, "unknown_party")
        .alias("status"),
    )


def explode_transfer_parties() -> Column:
    """Explode a transfer into a seller row and a buyer row, each with other_party and signed_quantity."""
    party_structs = [
        struct(
            col(holder_col).alias("national_id"),
            col(other_col).alias("other_party"),
            (col("quantity") * sign).alias("signed_quantity"),
        )
        for holder_col, other_col, sign in (
            ("party", "counterparty", -1),
            ("counterparty", "party", 1),
        )
    ]
    return inline(array(*party_structs))


def build_statement_lines(transfers: DataFrame) -> DataFrame:
    """Return two lines per transfer: one for the seller, with a negative quantity, and one for the buyer."""
    return transfers.select(
        "symbol", "request_id", "requested_at", "amount", explode_transfer_parties()
    )


def build_holder_statements(transfers: DataFrame, holders: DataFrame) -> DataFrame:
    """Return statement lines enriched with the other party's name from ``holders`` and the price per share."""
    name_lookup = holders.select(
        "symbol",
        col("national_id").alias("other_party"),
        col("full_name").alias("other_name"),
    )
    return lookup_join(
        build_statement_lines(transfers), name_lookup, ["symbol", "other_party"]
    ).select(
        *HOLDER_KEY,
        "request_id",
        "requested_at",
        "signed_quantity",
        int_divide("amount", F.abs("signed_quantity")).alias("price"),
        "amount",
        "other_party",
        "other_name",
    )


def daily_balances(transfers: DataFrame, opening_balances: DataFrame) -> DataFrame:
    """Return each holder's end-of-day share balance for every day on which they have a transfer."""
    running_total_window = Window.partitionBy(*HOLDER_KEY).orderBy("balance_date")
    return (
        build_statement_lines(transfers)
        .groupBy(*HOLDER_KEY, to_date("requested_at").alias("balance_date"))
        .agg(F.sum("signed_quantity").alias("change"))
        .join(opening_balances, HOLDER_KEY)
        .select(
            *HOLDER_KEY,
            "balance_date",
            "change",
            (col("shares") + F.sum("change").over(running_total_window)).alias(
                "shares"
            ),
        )
    )
