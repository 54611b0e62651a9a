"""Idempotent steps that update the stored invoices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.invoicing import documents, numbering
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import COMPANIES, INVOICES
from tallyhouse.sources.warehouse import Table, Warehouse

# Tax documents for all valid invoices, the subset awaiting submission, and the invoices that failed validation.
TAX_DOCUMENTS = Table("tax_documents")
OUTBOX = Table("documents_to_send")
REJECTED_INVOICES = Table("refused_invoices")

REJECTED_WITHDRAWALS = Table("refused_withdrawals", key=numbering.WITHDRAWAL_KEY)
# Each seller's highest serial number, saved before deleting invoices so that serials are never reused.
SERIAL_HIGH_WATER_MARKS = Table("invoice_serial_marks")


def carry_out_withdrawals(warehouse: Warehouse) -> DataFrame:
    """Process pending withdrawals and return their outcomes. Previously rejected requests stay rejected.

    Rejections and serial high-water marks are written first. Cancellation invoices, cleared requests and deletions
    are then applied in one commit.
    """
    invoices = warehouse.read(INVOICES)
    high_water_marks = _get_serial_high_water_marks(warehouse)
    previous_rejections = (
        warehouse.read(REJECTED_WITHDRAWALS)
        if warehouse.exists(REJECTED_WITHDRAWALS)
        else None
    )
    withdrawals = numbering.decide_withdrawals(
        invoices, warehouse.read(COMPANIES), previous_rejections
    )
    rejections = withdrawals.select(*numbering.WITHDRAWAL_KEY, "reason").dropna(
        subset=["reason"]
    )
    cancellations, *_ = run_concurrently(
        warehouse.spark,
        lambda: numbering.build_cancellation_invoices(
            withdrawals, high_water_marks
        ).select(*invoices.columns),
        lambda: warehouse.replace(REJECTED_WITHDRAWALS, rejections),
        lambda: warehouse.overwrite(SERIAL_HIGH_WATER_MARKS, high_water_marks),
    )
    originals = numbering.get_cancelled_originals(withdrawals).select(*invoices.columns)
    deleted_ids = withdrawals.where(col("outcome") == "deleted").select("invoice_id")
    warehouse.replace(
        INVOICES,
        originals.unionByName(numbering.with_new_ids(cancellations, invoices)),
        scope=deleted_ids,
    )
    return numbering.build_withdrawal_outcomes(withdrawals, cancellations)


def number_invoices(warehouse: Warehouse) -> DataFrame:
    """Assign serial numbers and tax IDs to valid unnumbered invoices in one commit, and return those invoices."""
    numbered_invoices = numbering.assign_tax_ids(
        warehouse.read(INVOICES),
        warehouse.read(COMPANIES),
        _get_serial_high_water_marks(warehouse),
    )
    warehouse.replace(INVOICES, numbered_invoices)
    return numbered_invoices


def build_documents(warehouse: Warehouse) -> None:
    """Write a tax document for each valid invoice and a rejection reason for each invalid one."""
    validated_invoices = documents.validate_invoices(
        warehouse.read(INVOICES), warehouse.read(COMPANIES)
    )
    warehouse.overwrite_all(
        {
            TAX_DOCUMENTS: documents.tax_documents(validated_invoices),
            REJECTED_INVOICES: documents.refused_invoices(validated_invoices),
        }
    )


def fill_outbox(warehouse: Warehouse) -> None:
    """Overwrite the outbox with the documents the tax office has not received. Does not submit them."""
    unsent_invoices = warehouse.read(INVOICES).where(
        documents.submission_state().isNull()
    )
    warehouse.overwrite(
        OUTBOX,
        warehouse.read(TAX_DOCUMENTS).join(unsent_invoices, "invoice_id", "left_semi"),
    )


def _get_serial_high_water_marks(warehouse: Warehouse) -> DataFrame:
    current_serials = warehouse.read(INVOICES).select(
        "seller_id", col("serial_no").alias("highest")
    )
    all_serials = current_serials.unionByName(
        warehouse.read_or_empty(SERIAL_HIGH_WATER_MARKS, like=current_serials)
    )
    return all_serials.groupBy("seller_id").agg(F.max("highest").alias("highest"))
