"""Invoicing jobs. Each takes a Spark session, an input data directory and an optional warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.invoicing import documents, numbering, steps
from tallyhouse.sources.tables import COMPANIES, INVOICES
from tallyhouse.sources.warehouse import Warehouse


def build_invoices(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write tax documents for valid invoices and rejection reasons for the rest, and return statuses and totals."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    steps.build_documents(warehouse)
    return documents.build_invoice_outcomes(
        warehouse.read(steps.TAX_DOCUMENTS), warehouse.read(steps.REJECTED_INVOICES)
    )


def assign_tax_ids(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Assign serials and tax IDs to valid unnumbered invoices in one commit, and return this run's assignments."""
    numbered_invoices = steps.number_invoices(Warehouse(spark, data_dir, warehouse_dir))
    return numbered_invoices.select("invoice_id", "seller_id", "serial_no", "tax_id")


def audit_tax_ids(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate every stored tax ID."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return numbering.audit_tax_ids(warehouse.read(INVOICES), warehouse.read(COMPANIES))


def cancel_invoices(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Process pending withdrawals by deleting invoices or issuing cancellations, and record rejected requests."""
    return steps.carry_out_withdrawals(Warehouse(spark, data_dir, warehouse_dir))


def invoice_register(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Flatten the invoices into lines with the tax office's responses."""
    return documents.build_invoice_register(
        Warehouse(spark, data_dir, warehouse_dir).read(INVOICES)
    )
