"""Maintain the persisted state of holders and their shares. Every step is idempotent."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.ledger import (
    booking,
    holder_list,
    holders,
    restatement,
    tables,
    transfers,
)
from tallyhouse.ledger.journals import decide_new_requests, post, get_unposted_rows
from tallyhouse.operators.joins import flag_matches
from tallyhouse.operators.replay import accepted, refused
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import LEDGER_REQUESTS, PRIVATE_REGISTER, SHARE_REGISTER
from tallyhouse.sources.warehouse import Warehouse


def edit_holders(warehouse: Warehouse) -> DataFrame:
    """Process new holder additions, renames and deletions, post them to the register and return the updated list."""
    register = warehouse.read(PRIVATE_REGISTER)
    opening_holders = materialize(holder_list.build_opening_list(register))

    def decide(new_requests: DataFrame) -> DataFrame:
        transfer_requests = warehouse.read(LEDGER_REQUESTS).where(
            col("kind") == transfers.TRANSFER
        )
        return holder_list.decide_edits(
            new_requests.unionByName(transfer_requests), register, opening_holders
        )

    decisions = decide_new_requests(
        warehouse, tables.HOLDER_EDITS, holder_list.EDIT_KINDS, decide
    )
    updated_holders = holder_list.apply_edits_to_list(
        opening_holders, accepted(get_unposted_rows(warehouse, tables.HOLDER_EDITS))
    ).drop("added")
    post(
        warehouse,
        tables.HOLDER_EDITS,
        lambda snapshots, edits: holder_list.apply_edits_to_snapshots(
            snapshots, accepted(edits)
        ),
    )
    derived_tables = {tables.REFUSED_HOLDER_EDITS: refused(decisions)}
    if warehouse.exists(tables.ALLOTMENTS):
        derived_tables[tables.ALLOTMENTS] = holder_list.with_listed_names(
            warehouse.read(tables.ALLOTMENTS), updated_holders
        )
    warehouse.overwrite_all(derived_tables)
    additions = (
        accepted(decisions)
        .where(col("kind") == holder_list.ADD)
        .withColumnRenamed("party", "national_id")
    )
    return flag_matches(updated_holders, additions, holders.HOLDER_KEY, "added")


def decide_transfers(
    warehouse: Warehouse, opening: DataFrame | None = None
) -> DataFrame:
    """Accept or reject new transfers against the latest snapshot plus unbooked entries, and return all decisions.

    Pass ``opening`` to reuse a materialised result of ``read_opening_balances``.
    """

    def decide(new_requests: DataFrame) -> DataFrame:
        balances = opening or read_opening_balances(warehouse)
        if warehouse.exists(tables.CLOSINGS):
            balances = booking.apply_entries(balances, issued_shares(warehouse))
        if warehouse.exists(tables.TRANSFER_DECISIONS):
            balances = booking.apply_entries(balances, read_transfer_log(warehouse))
        balances = balances if balances is opening else materialize(balances)
        return transfers.decide_transfers_with_balances(
            transfers.get_transfer_requests(new_requests), balances
        )

    return decide_new_requests(
        warehouse, tables.TRANSFER_DECISIONS, [transfers.TRANSFER], decide
    )


def decide_changes(warehouse: Warehouse) -> DataFrame:
    """Accept or reject new amendments and cancellations of processed transfers, and return all decisions."""

    def decide(new_requests: DataFrame) -> DataFrame:
        transfer_log = read_transfer_log(warehouse)
        return restatement.decide_changes(
            new_requests, transfer_log, compute_daily_balances(warehouse, transfer_log)
        )

    return decide_new_requests(
        warehouse, tables.CHANGE_DECISIONS, restatement.CHANGE_KINDS, decide
    )


def publish_transfers(warehouse: Warehouse, opening: DataFrame | None = None) -> None:
    """Write the daily balances, statements and rejected requests for the original transfers, before restatement."""
    decisions = warehouse.read(tables.TRANSFER_DECISIONS)
    warehouse.overwrite_all(
        {
            tables.SHARE_BALANCES: compute_daily_balances(
                warehouse, accepted(decisions), opening
            ),
            tables.SHARE_STATEMENTS: transfers.build_statement_lines(
                accepted(decisions)
            ),
            tables.REFUSED_TRANSFERS: refused(decisions).drop(
                "seller_shares", "buyer_shares"
            ),
        }
    )


def publish_changes(warehouse: Warehouse, opening: DataFrame | None = None) -> None:
    """Write the restated transfer log, restated daily balances and rejected changes."""
    transfer_log = read_transfer_log(warehouse)
    changes = warehouse.read(tables.CHANGE_DECISIONS)
    warehouse.overwrite_all(
        {
            tables.RESTATED_TRANSFERS: transfer_log,
            tables.RESTATED_BALANCES: compute_daily_balances(
                warehouse, transfer_log, opening
            ),
            tables.REFUSED_CHANGES: refused(changes).drop(
                "seller_shares", "buyer_shares"
            ),
        }
    )


def book_transfers(warehouse: Warehouse) -> None:
    """Book pending entries from the restated transfer log into the register."""
    post_entries(warehouse)
    accepted_transfers = accepted(warehouse.read(tables.TRANSFER_DECISIONS))
    pending_bookings = booking.compute_pending_bookings(
        accepted_transfers,
        read_transfer_log(warehouse),
        read_bookings(warehouse),
        warehouse.read(PRIVATE_REGISTER),
    )
    warehouse.append(tables.BOOKINGS, pending_bookings)
    post_entries(warehouse)


def read_exchange_records(warehouse: Warehouse) -> DataFrame:
    """Return the latest record for each ID in the exchange register."""
    return materialize(
        holders.get_latest_exchange_records(warehouse.read(SHARE_REGISTER))
    )


def sync_identity(warehouse: Warehouse, records: DataFrame | None = None) -> DataFrame:
    """Sync personal details from the exchange register and return the private register with a ``matched`` flag.

    Each company's snapshots are rewritten only from the earliest changed snapshot onward. Pass ``records`` to reuse
    the result of ``read_exchange_records``.
    """
    register = warehouse.read(PRIVATE_REGISTER)
    records = records or read_exchange_records(warehouse)
    unsynced_companies = materialize(holders.find_unsynced_companies(register, records))
    if not unsynced_companies.isEmpty():
        is_before_first_change = (col("snapshot_date") < col("since")).eqNullSafe(True)
        stale_snapshots = register.join(
            unsynced_companies,
            col("symbol").eqNullSafe(col("company")) & ~is_before_first_change,
            "left_semi",
        )
        warehouse.replace(
            PRIVATE_REGISTER, holders.sync_identity(stale_snapshots, records)
        )
    return holders.sync_identity(warehouse.read(PRIVATE_REGISTER), records)


def post_entries(warehouse: Warehouse) -> None:
    """Post any unposted bookings and rights issue closings to the register."""

    def build_closing_snapshots(register: DataFrame, closings: DataFrame) -> DataFrame:
        return booking.booked_snapshots(register, _closings_to_entries(closings))

    post(warehouse, tables.BOOKINGS, booking.booked_snapshots, arranged=True)
    post(warehouse, tables.CLOSINGS, build_closing_snapshots, arranged=True)


def read_opening_balances(warehouse: Warehouse) -> DataFrame:
    """Post pending entries, then return current holders' balances with all booked transfers and closings backed out."""
    post_entries(warehouse)
    balances = holders.get_opening_balances(warehouse.read(PRIVATE_REGISTER))
    if not warehouse.exists(tables.BOOKINGS) and not warehouse.exists(tables.CLOSINGS):
        return balances
    entries = (
        read_bookings(warehouse)
        .select(*booking.ENTRY_COLUMNS)
        .union(issued_shares(warehouse))
    )
    return booking.apply_entries(balances, entries, sign=-1)


def read_transfer_log(warehouse: Warehouse) -> DataFrame:
    """Return the accepted transfers with all accepted amendments and cancellations applied."""
    accepted_transfers = accepted(warehouse.read(tables.TRANSFER_DECISIONS)).select(
        *transfers.TRANSFER_COLUMNS
    )
    if not warehouse.exists(tables.CHANGE_DECISIONS):
        return accepted_transfers
    return restatement.restate_transfer_log(
        accepted_transfers, accepted(warehouse.read(tables.CHANGE_DECISIONS))
    )


def compute_daily_balances(
    warehouse: Warehouse, transfer_log: DataFrame, opening: DataFrame | None = None
) -> DataFrame:
    """Compute holders' end-of-day balances from a transfer log. New shares count from their issue's closing date."""
    issuance_entries = (
        issued_shares(warehouse)
        .withColumnRenamed("booked_on", "requested_at")
        .where(col("quantity") > 0)
    )
    entries = transfer_log.unionByName(issuance_entries, allowMissingColumns=True)
    return transfers.daily_balances(
        entries, opening or read_opening_balances(warehouse)
    )


def read_bookings(warehouse: Warehouse) -> DataFrame:
    """Return the ledger entries for all booked transfers and their corrections."""
    return warehouse.read_or_empty(
        tables.BOOKINGS, like=warehouse.no_rows(booking.BOOKING_SCHEMA)
    )


def issued_shares(warehouse: Warehouse) -> DataFrame:
    """Return the ledger entries for shares added by closed rights issues."""
    if not warehouse.exists(tables.CLOSINGS):
        return warehouse.no_rows(booking.BOOKING_SCHEMA).select(*booking.ENTRY_COLUMNS)
    return _closings_to_entries(warehouse.read(tables.CLOSINGS))


def _closings_to_entries(closings: DataFrame) -> DataFrame:
    null_party = lit(None).cast("string")
    new_shares = col("shares") - col("shares_before")
    return closings.select(
        "symbol", null_party, "national_id", "snapshot_date", new_shares
    ).toDF(*booking.ENTRY_COLUMNS)
