"""Maintain the persisted state of rights issues."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, lit

from tallyhouse.ledger import rights, shares, tables
from tallyhouse.ledger.holders import get_current_holders
from tallyhouse.ledger.journals import decide_new_requests
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.replay import refused
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import LEDGER_REQUESTS, PRIVATE_REGISTER
from tallyhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RightsLedger:
    """The current holders, all allotments and the decision on every rights request."""

    holders: DataFrame
    allotments: DataFrame
    decisions: DataFrame

    def balances(self) -> DataFrame:
        """Return the rights balances of active issues."""
        return rights.rights_balances(self.allotments, self.decisions)

    def movements(self) -> DataFrame:
        """Return the transfers and payments still in effect for active issues."""
        return rights.get_active_movements(self.decisions)


def allot_new_issues(warehouse: Warehouse, holders: DataFrame) -> DataFrame:
    """Write allotments for issues that have none, and return all allotments. Later snapshots never change them."""
    allotments = rights.allocate_rights(holders, warehouse.read(LEDGER_REQUESTS))
    warehouse.append_missing(tables.ALLOTMENTS, allotments)
    return warehouse.read(tables.ALLOTMENTS)


def open_book(warehouse: Warehouse) -> RightsLedger:
    """Allot new issues, process new rights requests and return the ledger. Previous decisions are preserved."""
    shares.post_entries(warehouse)
    register = warehouse.read(PRIVATE_REGISTER)
    journal = tables.RIGHTS_DECISIONS
    holders = materialize(get_current_holders(register))
    allotments = allot_new_issues(warehouse, holders)

    def decide_requests(_: DataFrame) -> DataFrame:
        # Pass all requests, since a new reversal may reference an old one.
        previous_decisions = (
            warehouse.read(journal) if warehouse.exists(journal) else None
        )
        return rights.decide_movements(
            warehouse.read(LEDGER_REQUESTS), allotments, register, previous_decisions
        )

    request_kinds = [rights.TRANSFER, rights.PAYMENT, rights.REVERSE]
    return RightsLedger(
        holders,
        allotments,
        decide_new_requests(warehouse, journal, request_kinds, decide_requests),
    )


def filter_open_issues(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Filter out rows whose issue_id belongs to a closed issue."""
    if not warehouse.exists(tables.CLOSINGS):
        return df
    return lookup_join(
        df,
        warehouse.read(tables.CLOSINGS).select("issue_id").distinct(),
        "issue_id",
        "left_anti",
    )


def publish(warehouse: Warehouse, ledger: RightsLedger) -> None:
    """Write balances, rejected requests, issues and active movements. The last two include the issue's ``state``."""
    issues = ledger.allotments.select(*rights.ISSUE_COLUMNS).distinct()
    closed_issue_ids = (
        warehouse.read_or_empty(tables.CLOSINGS, like=issues)
        .select("issue_id")
        .distinct()
    )
    issue_states = (
        issues.join(
            closed_issue_ids.withColumn("closed", lit("closed")), "issue_id", "left"
        )
        .join(
            rights.get_withdrawn_issues(ledger.decisions).withColumn(
                "withdrawn", lit("withdrawn")
            ),
            "issue_id",
            "left",
        )
        .select(
            *rights.ISSUE_COLUMNS,
            coalesce("closed", "withdrawn", lit("open")).alias("state")
        )
    )
    movements = lookup_join(
        ledger.movements(), issue_states.select("issue_id", "state"), "issue_id"
    )
    warehouse.overwrite_all(
        {
            tables.ISSUES: issue_states,
            tables.RIGHTS_MOVEMENTS: movements,
            tables.RIGHTS_BALANCES: ledger.balances(),
            tables.REFUSED_RIGHTS_REQUESTS: refused(ledger.decisions),
        }
    )


def close_issues(warehouse: Warehouse, closed_on: date) -> DataFrame:
    """Close each company's latest active issue unless it has unmatched holders, and return the outcome per holder.

    Each closing is written once, dated ``closed_on`` or the company's latest snapshot date, whichever is later. It is
    then posted to the register exactly once, so reruns neither double-count shares nor overwrite later changes.
    """
    ledger = open_book(warehouse)
    latest_issues, balances = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            rights.get_latest_active_issues(ledger.allotments, ledger.decisions)
        ),
        lambda: materialize(ledger.balances()),
    )
    open_issues = filter_open_issues(warehouse, latest_issues)
    unmatched_holders = materialize(
        rights.find_unmatched_holders(open_issues, balances, ledger.holders)
    )
    closing_holdings = rights.compute_closing_holdings(
        open_issues.join(unmatched_holders, "issue_id", "left_anti"),
        balances,
        ledger.holders,
    )
    warehouse.append(
        tables.CLOSINGS,
        closing_holdings.withColumn(
            "snapshot_date", greatest("snapshot_date", lit(closed_on))
        ),
    )

    closings = lookup_join(
        warehouse.read(tables.CLOSINGS), latest_issues, "issue_id", "left_semi"
    )
    run_concurrently(
        warehouse.spark,
        lambda: shares.post_entries(warehouse),
        lambda: publish(warehouse, ledger),
    )
    outcomes = closings.withColumn("status", lit("closed")).unionByName(
        unmatched_holders.withColumn("status", lit("unmatched")),
        allowMissingColumns=True,
    )
    return outcomes.select(
        "symbol", "national_id", "issue_id", "status", "shares_before", "shares", "pct"
    )
