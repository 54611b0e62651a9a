"""Amending and cancelling past transfers, which restates every balance from the transfer's day on."""

from bisect import bisect_left
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    max_by,
    sort_array,
    struct,
    to_date,
    when,
)

from tallyhouse.ledger.requests import requests_of_kind
from tallyhouse.ledger.transfers import TRANSFER_COLUMNS
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.range_tree import RangeTree
from tallyhouse.operators.replay import (
    ACCEPTED,
    REQUEST_ORDER,
    WAVE_LENGTH,
    Rule,
    cell,
    replay,
    with_cells,
)

CHANGES = ["amend", "cancel"]


class Timeline:
    """A holder's end-of-day balances. Checking and shifting all from some day on takes logarithmic time."""

    def __init__(self, days: list[dict]):
        self._dates = [day["balance_date"] for day in days]
        self._shares = RangeTree([day["shares"] for day in days])

    def lowest_from(self, day: date) -> int:
        """The lowest balance at the end of a day or of any later one."""
        return self._shares.minimum(bisect_left(self._dates, day), len(self._dates))

    def shift_from(self, day: date, shares: int) -> None:
        """Add shares on a day, and so to every later balance."""
        self._shares.add(bisect_left(self._dates, day), len(self._dates), shares)

    def closing(self) -> int:
        """The balance after all transfers."""
        return self.lowest_from(self._dates[-1])

    def days(self) -> list[dict]:
        """The balances as they now stand."""
        return [
            {"balance_date": day, "shares": shares}
            for day, shares in zip(self._dates, self._shares.values())
        ]


def _touching(changes: DataFrame, _: DataFrame) -> DataFrame:
    return with_cells(
        changes,
        cell("holder", "party"),
        cell("holder", "counterparty"),
        cell("transfer", "ref_id"),
    )


def _restate(change: dict, cells: dict[str, Timeline | int]) -> dict:
    """A transfer's cell holds its quantity, 0 once cancelled, and a holder's their ``Timeline``."""
    transfer = f"transfer:{change['ref_id']}"
    day = change["transfer_date"]
    if not (standing := cells.get(transfer, change["standing"])):
        return {"status": "unknown_transfer"}
    is_amendment = change["kind"] == "amend"
    quantity = (change["quantity"] or 0) if is_amendment else 0
    if is_amendment and quantity <= 0:
        return {"status": "bad_quantity"}

    extra = 0 if change["party"] == change["counterparty"] else quantity - standing
    seller, buyer = (
        cells[f"holder:{change[side]}"] for side in ("party", "counterparty")
    )
    if seller.lowest_from(day) < extra or buyer.lowest_from(day) < -extra:
        return {"status": "overdraws"}
    seller.shift_from(day, -extra)
    buyer.shift_from(day, extra)
    cells[transfer] = quantity
    return {
        "status": ACCEPTED,
        "seller_shares": seller.closing(),
        "buyer_shares": buyer.closing(),
    }


CHANGE_RULE = Rule(
    "symbol",
    "status string, seller_shares bigint, buyer_shares bigint",
    _touching,
    _restate,
    opens=lambda value: Timeline(value["days"]) if value["days"] else value["quantity"],
    closes=lambda value: (
        {"quantity": value} if isinstance(value, int) else {"days": value.days()}
    ),
)


def decide_changes(
    requests: DataFrame,
    transfers: DataFrame,
    balances: DataFrame,
    wave_length: int = WAVE_LENGTH,
) -> DataFrame:
    """Give each amend or cancel request its status and, if it is accepted, both parties' closing balances.

    ``transfers`` are the standing ones, and ``balances`` their ``daily_balances``. A change is refused as
    unknown_transfer, as bad_quantity, or because it overdraws a party at the end of the transfer's day or a later one.
    """
    targets = transfers.select(
        "symbol",
        col("request_id").alias("ref_id"),
        "party",
        "counterparty",
        to_date("requested_at").alias("transfer_date"),
        col("quantity").alias("standing"),
    )
    changes = requests_of_kind(requests, CHANGES, "ref_id", "quantity")
    screened = lookup(changes, targets, ["symbol", "ref_id"]).withColumn(
        "status", when(col("transfer_date").isNull(), "unknown_transfer")
    )
    days = sort_array(collect_list(struct("balance_date", "shares"))).alias("days")
    history = struct(lit(None).cast("bigint").alias("quantity"), days)
    state = balances.groupBy("symbol", cell("holder", "national_id").alias("cell")).agg(
        history.alias("value")
    )
    return replay(screened, CHANGE_RULE, state, wave_length).drop("standing")


def restated_log(transfers: DataFrame, changes: DataFrame) -> DataFrame:
    """The transfers as the accepted changes leave them: amended ones at their last quantity, cancelled ones gone."""
    last = max_by(struct("kind", "quantity"), struct(*REQUEST_ORDER))
    last_changes = (
        changes.groupBy("ref_id")
        .agg(last.alias("change"))
        .withColumnRenamed("ref_id", "request_id")
    )
    return (
        transfers.join(last_changes, "request_id", "left")
        .where(~col("change.kind").eqNullSafe("cancel"))
        .withColumn("quantity", coalesce("change.quantity", "quantity"))
        .select(*TRANSFER_COLUMNS)
    )
