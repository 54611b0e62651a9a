"""Exactly-once request processing and register updates.

Decisions are written to an append-only journal. Those that affect the register are *posted* to it in a second commit,
whose label records the last journal version applied. If a run fails between the two commits, the next run resumes from
that version, so nothing is posted twice.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.sources.tables import LEDGER_REQUESTS, PRIVATE_REGISTER
from tallyhouse.sources.warehouse import Table, Warehouse


def decide_new_requests(
    warehouse: Warehouse,
    journal: Table,
    kinds: list[str],
    decide: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run ``decide`` on unprocessed requests of the given kinds, append to the journal and return all decisions."""
    requests = warehouse.read(LEDGER_REQUESTS)
    new_requests = requests.where(requests["kind"].isin(kinds))
    if warehouse.exists(journal):
        new_requests = new_requests.join(
            warehouse.read(journal), "request_id", "left_anti"
        )
    if not warehouse.exists(journal) or not new_requests.isEmpty():
        warehouse.append(journal, decide(new_requests))
    return warehouse.read(journal)


def get_unposted_rows(warehouse: Warehouse, journal: Table) -> DataFrame:
    """Return the journal rows that have not been posted to the register yet."""
    label_parts = (
        commit.label.rpartition("-") for commit in warehouse.commits(PRIVATE_REGISTER)
    )
    last_posted_version = max(
        (int(version) for name, _, version in label_parts if name == journal.name),
        default=0,
    )
    return warehouse.read(journal, after_version=last_posted_version)


def post(
    warehouse: Warehouse,
    journal: Table,
    build_snapshots: Callable[[DataFrame, DataFrame], DataFrame],
    arranged: bool = False,
) -> None:
    """Post any unposted journal rows by writing ``build_snapshots(register, unposted_rows)`` to the register.

    ``arranged`` indicates whether the resulting snapshots are already arranged by date.
    """
    if (
        warehouse.exists(journal)
        and not (unposted_rows := get_unposted_rows(warehouse, journal)).isEmpty()
    ):
        label = f"{journal.name}-{warehouse.commits(journal)[-1].version}"
        updated_snapshots = build_snapshots(
            warehouse.read(PRIVATE_REGISTER), unposted_rows
        )
        warehouse.replace(
            PRIVATE_REGISTER, updated_snapshots, label=label, arranged=arranged
        )
