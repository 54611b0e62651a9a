"""Settle transfers between accounts in order, rejecting those with an insufficient balance.

A transfer's outcome can depend on which earlier transfers were rejected, but usually does not. Running totals first
accept transfers that the sender's opening balance covers even if all their earlier debits succeed, then reject those
that fail even if every pending transfer resolves in the sender's favour. Only the remainder is replayed sequentially.

The debit and credit legs are range-partitioned once into evenly sized blocks. Each transfer keeps both block IDs, so
running totals are computed per block without another global sort, however many transfers one holder has.
"""

from operator import ge, gt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.functions.exact import to_wide_decimal
from tallyhouse.functions.text import or_blank
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import running_totals
from tallyhouse.operators.replay import (
    ACCEPTED,
    REQUEST_ORDER,
    WAVE_LENGTH,
    ReplayRule,
    cell,
    replay,
    with_cells,
)
from tallyhouse.sources.scratch import materialize

INSUFFICIENT = "insufficient"
NOT_STANDING = "not_standing"
SIDES = ("giver", "taker")
ACCOUNT_KEY = ("in_book", "holder")


def settle_transfers(
    moves: DataFrame, book_col: str, wave_length: int = WAVE_LENGTH
) -> DataFrame:
    """Set each null ``status`` to accepted, insufficient or not_standing.

    A transfer moves a positive ``quantity`` from the sender (``giver``) to the recipient (``taker``); either may be
    null. ``cover`` is the balance the sender needs at that point (0 skips the check), and ``opening`` is the sender's
    balance before all transfers.

    An optional ``movement`` ID links a transfer to its reversals. A reversal (``undoes``) requires the movement to be
    in effect, and ``stands`` says whether it was initially. Adds ``giver_block`` and ``taker_block`` to every row.
    """
    reversal_defaults = {
        "movement": lit(None).cast("bigint"),
        "undoes": lit(False),
        "stands": lit(False),
    }
    partitioned = _assign_range_blocks(moves, book_col)
    with_defaults = (
        partitioned
        if "movement" in moves.columns
        else partitioned.withColumns(reversal_defaults)
    )
    screened = materialize(_accept_covered_transfers(with_defaults, book_col))
    remaining = _flag_dependent_parties(
        materialize(_reject_insufficient_transfers(screened, book_col)), book_col
    )
    empty_state = moves.select(
        book_col, lit("").alias("cell"), lit(0).cast("bigint").alias("value")
    ).limit(0)
    replayed = replay(
        remaining,
        ReplayRule(book_col, "status string", _with_transfer_cells, _apply_transfer),
        empty_state,
        wave_length,
    )
    return (
        screened.where(isnotnull("status"))
        .select(*partitioned.columns)
        .union(replayed.select(*partitioned.columns))
    )


def with_balance_changes(settled_transfers: DataFrame, book_col: str) -> DataFrame:
    """Add ``giver_change`` and ``taker_change``: each party's cumulative net change just after the transfer."""
    is_noop = (col("status") != ACCEPTED) | (col("giver") == col("taker"))
    change = (
        when(is_noop, 0)
        .when(col("is_credit"), col("quantity"))
        .otherwise(-col("quantity"))
    )
    with_totals = running_totals(
        _explode_legs(settled_transfers, book_col),
        ACCOUNT_KEY,
        col("block"),
        REQUEST_ORDER,
        {"change": change},
    )
    return with_totals.groupBy(*settled_transfers.columns).agg(
        *_pivot_by_side("change")
    )


def _account_key_columns(book_col: str, side: str) -> list[Column]:
    """Return the non-null ``ACCOUNT_KEY`` columns for one side of a transfer."""
    return [
        or_blank(col(book_col).cast("string")).alias("in_book"),
        or_blank(cell("holder", side)).alias("holder"),
    ]


def _explode_legs(moves: DataFrame, book_col: str) -> DataFrame:
    """Explode each transfer into a debit and a credit leg, with ``ACCOUNT_KEY``, ``block`` and ``is_credit``."""
    leg_structs = [
        struct(
            *_account_key_columns(book_col, side),
            col(f"{side}_block").alias("block"),
            lit(side == "taker").alias("is_credit"),
        )
        for side in SIDES
    ]
    return moves.select("*", inline(array(*leg_structs)))


def _pivot_by_side(name: str) -> list[Column]:
    """Return aggregates that pivot a column from a transfer's two legs into one column per side."""
    value_by_side = {
        side: when(col("is_credit") == (side == "taker"), col(name)) for side in SIDES
    }
    return [
        F.max(value).alias(f"{side}_{name}") for side, value in value_by_side.items()
    ]


def _assign_range_blocks(moves: DataFrame, book_col: str) -> DataFrame:
    """Assign each leg a block by range partitioning. The bounds are sampled, so the result is materialized."""
    legs = _explode_legs(
        moves.withColumns({f"{side}_block": lit(0) for side in SIDES}), book_col
    )
    partitioned = legs.repartitionByRange(*ACCOUNT_KEY, *REQUEST_ORDER).withColumn(
        "block", spark_partition_id()
    )
    return materialize(
        partitioned.groupBy(*moves.columns).agg(*_pivot_by_side("block"))
    )


def _accept_covered_transfers(moves: DataFrame, book_col: str) -> DataFrame:
    totals = {
        "asked": to_wide_decimal(
            when(col("status").isNull(), col("quantity")).otherwise(0)
        )
    }
    debits = moves.select("*", *_account_key_columns(book_col, "giver"))
    with_totals = running_totals(
        debits, ACCOUNT_KEY, col("giver_block"), REQUEST_ORDER, totals
    )
    can_accept = col("movement").isNull() & (
        (col("cover") == 0) | (col("asked") <= col("opening"))
    )
    return with_totals.withColumn(
        "status", coalesce("status", when(can_accept, ACCEPTED))
    ).select(*moves.columns)


def _reject_insufficient_transfers(moves: DataFrame, book_col: str) -> DataFrame:
    """Reject pending transfers that even the sender's best-case balance cannot cover.

    Returns only the previously pending transfers, with ``sure``: the sender's balance counting accepted transfers only.
    """
    is_pending = col("status").isNull()
    is_credit = col("is_credit")
    quantity = col("quantity")
    legs = _explode_legs(
        moves.where(is_pending | (col("status") == ACCEPTED)), book_col
    )
    totals = {
        "settled": when(is_pending, 0)
        .when(is_credit, to_wide_decimal(quantity))
        .otherwise(-to_wide_decimal(quantity)),
        "hoped": when(is_pending & is_credit, to_wide_decimal(quantity)).otherwise(0),
    }
    with_totals = running_totals(
        legs, ACCOUNT_KEY, col("block"), [*REQUEST_ORDER, "is_credit"], totals
    )
    settled_balance = col("opening") + col("settled")
    is_insufficient = ~col("undoes") & (
        col("cover") > greatest(settled_balance + col("hoped"), lit(0))
    )
    checked_debits = with_totals.where(is_pending & ~is_credit).withColumn(
        "status", when(is_insufficient, INSUFFICIENT)
    )
    return checked_debits.select(*moves.columns, settled_balance.alias("sure"))


def _flag_dependent_parties(transfers: DataFrame, book_col: str) -> DataFrame:
    """Flag parties whose balance is still needed. A party links lanes only up to its last pending balance check."""
    sort_key = struct(*REQUEST_ORDER)
    last_checks = (
        transfers.where(isnull("status") & (col("cover") > 0))
        .groupBy(book_col, "giver")
        .agg(F.max(sort_key))
    )
    for side, compare in (("giver", ge), ("taker", gt)):
        joined = lookup_join(
            transfers, last_checks.toDF(book_col, side, "last_doubt"), [book_col, side]
        )
        transfers = joined.withColumn(
            f"{side}_matters", compare(col("last_doubt"), sort_key)
        ).drop("last_doubt")
    return transfers


def _with_transfer_cells(moves: DataFrame, _: DataFrame) -> DataFrame:
    party_cells = (
        when(col(f"{side}_matters"), cell("holder", side))
        for side in ("giver", "taker")
    )
    return with_cells(moves, *party_cells, cell("movement", "movement"))


def _apply_transfer(move: dict, cells: dict) -> dict:
    """Validate one transfer, update ``cells`` if it is accepted, and return its status.

    A holder's cell stores their net change from replayed transfers. A movement's cell is 1 while it is in effect.
    """
    sender_key = f"holder:{move['giver']}"
    recipient_key = f"holder:{move['taker']}"
    movement_key = f"movement:{move['movement']}"
    if move["undoes"] and not cells.get(movement_key, move["stands"]):
        return {"status": NOT_STANDING}
    if move["cover"] and move["sure"] + cells.get(sender_key, 0) < move["cover"]:
        return {"status": INSUFFICIENT}
    if move["giver_matters"]:
        cells[sender_key] = cells.get(sender_key, 0) - move["quantity"]
    if move["taker_matters"]:
        cells[recipient_key] = cells.get(recipient_key, 0) + move["quantity"]
    if move["movement"] is not None:
        cells[movement_key] = int(not move["undoes"])
    return {"status": ACCEPTED}
