"""Ledger job entry points. Each takes a SparkSession, a source data directory and an optional warehouse directory."""

import secrets
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.defaults import RUN_DATE
from tallyhouse.functions.text import mask_phone
from tallyhouse.ledger import (
    holders,
    issues,
    meetings,
    privacy,
    rights,
    shares,
    tables,
    transfers,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.replay import accepted
from tallyhouse.session import run_concurrently
from tallyhouse.sources.exports import new_export_path, read_export, write_export
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import (
    COMPANIES,
    LEDGER_REQUESTS,
    PRIVATE_REGISTER,
    SHARE_REGISTER,
)
from tallyhouse.sources.warehouse import Warehouse

DECISION_COLUMNS = ("request_id", "symbol", "status", "seller_shares", "buyer_shares")


def apply_transfers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Process new share transfers in order and write daily balances, holder statements and rejected requests."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    opening_balances = materialize(shares.read_opening_balances(warehouse))
    decisions = shares.decide_transfers(warehouse, opening_balances)
    shares.publish_transfers(warehouse, opening_balances)
    return decisions.select(*DECISION_COLUMNS)


def transfer_statement(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the accepted transfers for each holder of an unlisted company, with sales as negative quantities."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    decisions = shares.decide_transfers(warehouse)
    return transfers.build_holder_statements(
        accepted(decisions),
        holders.get_current_holders(warehouse.read(PRIVATE_REGISTER)),
    )


def restate_transfers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Process new amendments and cancellations and write the restated transfer log, balances and rejected requests."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    shares.decide_transfers(warehouse)
    decisions = shares.decide_changes(warehouse)
    shares.publish_changes(warehouse)
    return decisions.select(*DECISION_COLUMNS)


def book_transfers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Book accepted transfers and their corrections into the register and return the snapshots for all booking dates."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    shares.decide_transfers(warehouse)
    shares.decide_changes(warehouse)
    shares.book_transfers(warehouse)
    booking_dates = (
        shares.read_bookings(warehouse)
        .select("symbol", col("booked_on").alias("snapshot_date"))
        .distinct()
    )
    register = warehouse.read(PRIVATE_REGISTER)
    totals = register.groupBy(*holders.SNAPSHOT_KEY).agg(
        F.sum("shares").alias("total_shares")
    )
    booked_totals = materialize(
        totals.join(booking_dates, holders.SNAPSHOT_KEY, "left_semi")
    )
    return lookup_join(
        register.dropna(subset=["national_id"]),
        booked_totals,
        holders.SNAPSHOT_KEY,
        "inner",
    ).select(
        *holders.SNAPSHOT_KEY, "national_id", "full_name", "shares", "total_shares"
    )


def maintain_holders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Add, rename and delete holders in the register, write rejected edits and propagate names to rights allotments."""
    updated_holders = shares.edit_holders(Warehouse(spark, data_dir, warehouse_dir))
    return updated_holders.select(*holders.HOLDER_KEY, "full_name", "shares", "added")


def sync_identity(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the stored private register with personal details from the exchange register."""
    synced = shares.sync_identity(Warehouse(spark, data_dir, warehouse_dir))
    return synced.select(
        "symbol",
        "snapshot_date",
        "national_id",
        "shares",
        *holders.SYNCED_COLUMNS,
        "matched",
    )


def allocate_rights(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Allocate rights for each cash capital increase and append new issues to the issues table as open."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    current_holders = materialize(
        holders.get_current_holders(warehouse.read(PRIVATE_REGISTER))
    )
    allotments = issues.allot_new_issues(warehouse, current_holders)
    warehouse.append_missing(
        tables.ISSUES,
        allotments.select(*rights.ISSUE_COLUMNS, lit("open").alias("state")).distinct(),
    )
    return allotments.select(*rights.ACCOUNT_KEY, "shares", "rights")


def rights_ledger(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Process rights transfers, payments and reversals and write the balances, movements and rejected requests."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    issues.publish(warehouse, issues.open_book(warehouse))
    return warehouse.read(tables.RIGHTS_BALANCES)


def rights_report_export(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    portal_url: str = rights.PORTAL_URL,
    open_only: bool = False,
) -> DataFrame:
    """Export the holder sheet as CSV and JSON and active transfers and payments as CSV, then return the sheet.

    ``open_only`` excludes closed issues from the sheet, since their exercised rights are already converted to shares.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    ledger = issues.open_book(warehouse)
    balances = (
        issues.filter_open_issues(warehouse, ledger.balances())
        if open_only
        else ledger.balances()
    )
    holder_sheet = materialize(
        rights.build_holder_sheet(
            balances, ledger.movements(), ledger.allotments, ledger.holders, portal_url
        )
    )
    export_dir = new_export_path(warehouse, "rights")
    exports = (
        (holder_sheet, f"{export_dir}/holders_json", "json"),
        (holder_sheet, f"{export_dir}/holders_csv", "csv"),
        (
            ledger.movements().where(col("kind") == rights.TRANSFER),
            f"{export_dir}/transfers_csv",
            "csv",
        ),
        (
            ledger.movements().where(col("kind") == rights.PAYMENT),
            f"{export_dir}/payments_csv",
            "csv",
        ),
    )
    run_concurrently(spark, *[partial(write_export, *export) for export in exports])
    return read_export(spark, f"{export_dir}/holders_json", "json", holder_sheet.schema)


def close_rights_issue(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Convert exercised rights to shares in a new register snapshot, provided the ledger and register reconcile."""
    return issues.close_issues(Warehouse(spark, data_dir, warehouse_dir), run_date)


def meeting_attendance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write ballots and rejected sign-ins and return each meeting's attendees with their latest ballot."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    requests = warehouse.read(LEDGER_REQUESTS)
    run_concurrently(
        spark,
        lambda: warehouse.replace(tables.BALLOTS, meetings.get_daily_ballots(requests)),
        lambda: warehouse.overwrite(
            tables.REFUSED_SIGN_INS, meetings.refused_sign_ins(requests)
        ),
    )
    return meetings.build_meeting_attendance(
        meetings.get_attendees(requests),
        warehouse.read(tables.BALLOTS),
        warehouse.read(COMPANIES),
        warehouse.read(SHARE_REGISTER),
    )


def vote_tally(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Tally the share-weighted votes for each meeting."""
    requests = Warehouse(spark, data_dir, warehouse_dir).read(LEDGER_REQUESTS)
    return meetings.tally_votes(
        meetings.get_attendees(requests), meetings.get_daily_ballots(requests)
    )


def cap_table(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the current capitalisation table for each unlisted company."""
    return holders.build_cap_table(
        Warehouse(spark, data_dir, warehouse_dir).read(PRIVATE_REGISTER)
    )


def private_holder_profile(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the latest record for each current or former holder of an unlisted company."""
    return holders.build_private_holder_profile(
        Warehouse(spark, data_dir, warehouse_dir).read(PRIVATE_REGISTER)
    )


def company_stats(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    par_value: int = holders.PAR_VALUE,
) -> DataFrame:
    """Return the holder count, total shares and capital for each unlisted company."""
    return holders.company_stats(
        Warehouse(spark, data_dir, warehouse_dir).read(PRIVATE_REGISTER), par_value
    )


def investor_portfolio(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each investor's current holdings in listed and unlisted companies."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return holders.build_investor_portfolio(
        warehouse.read(SHARE_REGISTER),
        warehouse.read(PRIVATE_REGISTER),
        warehouse.read(COMPANIES),
    )


def contact_list(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    template: str = holders.NOTICE_TEMPLATE,
) -> DataFrame:
    """Write the holder contact list, with a notice for each current holder. No notices are sent."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    warehouse.overwrite(
        tables.RECIPIENTS,
        holders.build_contact_list(warehouse.read(PRIVATE_REGISTER), template),
    )
    return warehouse.read(tables.RECIPIENTS)


def protect_holder_data(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    key: bytes | None = None,
) -> DataFrame:
    """Write an encrypted copy of the private register and return it decrypted, with a masked phone column for display.

    ``key`` may be omitted only when ``warehouse_dir`` is unset, for a dry run with an ephemeral random key.
    """
    if key is None and warehouse_dir is not None:
        raise ValueError("pass the key under which the stored copy is to be encrypted")
    key = secrets.token_bytes(32) if key is None else key
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    warehouse.overwrite(
        tables.PROTECTED_REGISTER,
        privacy.encrypt_pii(warehouse.read(PRIVATE_REGISTER), key),
    )
    return privacy.decrypt_pii(warehouse.read(tables.PROTECTED_REGISTER), key).select(
        "symbol",
        "snapshot_date",
        "shares",
        "id_token",
        "name_token",
        "phone_token",
        "national_id",
        "full_name",
        "phone",
        mask_phone("phone").alias("phone_masked"),
    )
