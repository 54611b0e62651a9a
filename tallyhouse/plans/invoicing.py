"""Daily invoicing pipeline: process withdrawals and new invoices into documents ready for submission."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnull, when

from tallyhouse.defaults import RUN_DATE
from tallyhouse.invoicing import steps
from tallyhouse.invoicing.documents import submission_state
from tallyhouse.plans.stages import Run
from tallyhouse.sources.tables import INVOICES
from tallyhouse.sources.warehouse import Warehouse


def invoice_daily_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_date: date = RUN_DATE
) -> DataFrame:
    """Process withdrawals, number invoices, build documents, and return the state of each invoice and cancellation."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    run = Run(warehouse, "invoice_daily_run", run_date)
    for step in (
        steps.carry_out_withdrawals,
        steps.number_invoices,
        steps.build_documents,
        steps.fill_outbox,
    ):
        run.stages(**{step.__name__: partial(step, warehouse)})
    totals = warehouse.read(steps.TAX_DOCUMENTS).select("invoice_id", "header.total")
    return (
        warehouse.read(INVOICES)
        .join(totals, "invoice_id", "left")
        .select(
            coalesce("copy_of", "invoice_id").alias("invoice_id"),
            when(isnull("copy_of"), "original")
            .otherwise("cancellation")
            .alias("row_kind"),
            "seller_id",
            "serial_no",
            "tax_id",
            "total",
            coalesce(
                submission_state(),
                when(isnull("total"), "refused").otherwise("to_send"),
            ).alias("state"),
        )
    )
