"""Assign serial numbers and tax IDs, audit them, and process invoice withdrawals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    timestamp_add,
    to_date,
    unix_date,
    when,
)

from tallyhouse.functions.exact import null_to_zero, int_divide
from tallyhouse.functions.tax_id import (
    TAX_ID_PATTERN,
    make_tax_id,
    tax_check_digit,
    parse_tax_id,
)
from tallyhouse.invoicing.documents import (
    BUILT,
    CANCELLATION_SUBJECT,
    validate_invoices,
    is_accepted,
    with_fiscal_id,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import number_rows, running_totals

IDS_PER_BLOCK = 1 << 20
# Uniquely identifies a withdrawal request, since an invoice can have several over time.
WITHDRAWAL_KEY = ("invoice_id", "withdrawal", "withdrawal_at")


def _assign_serial_numbers(
    invoices: DataFrame, high_water_marks: DataFrame
) -> DataFrame:
    """Set serial_no and tax_id, continuing from each seller's ``highest`` serial. Requires a fiscal_id column."""
    return (
        lookup_join(
            number_rows(invoices, ["seller_id"], ["sold_at", "invoice_id"], "position"),
            high_water_marks,
            "seller_id",
        )
        .withColumn("serial_no", null_to_zero("highest") + col("position"))
        .withColumn("tax_id", make_tax_id("fiscal_id", "sold_at", "serial_no"))
    )


def assign_tax_ids(
    invoices: DataFrame, companies: DataFrame, high_water_marks: DataFrame
) -> DataFrame:
    """Assign serial numbers and tax IDs to valid unnumbered invoices in order of sale, and return those invoices.

    ``high_water_marks`` holds the ``highest`` serial ever assigned for each seller_id.
    """
    unnumbered_invoices = validate_invoices(
        invoices.where(col("serial_no").isNull()), companies
    )
    return _assign_serial_numbers(
        unnumbered_invoices.where(col("status") == BUILT), high_water_marks
    ).select(*invoices.columns)


def audit_tax_ids(invoices: DataFrame, companies: DataFrame) -> DataFrame:
    """Classify every stored tax ID as malformed, bad_check, mismatch or ok, and flag duplicates."""
    numbered_invoices = invoices.dropna(subset=["tax_id"])
    fiscal_id, epoch_day, serial, check_digit = parse_tax_id("tax_id")
    matches_invoice = (
        fiscal_id.eqNullSafe(col("fiscal_id"))
        & epoch_day.eqNullSafe(unix_date(to_date("sold_at")))
        & serial.eqNullSafe(col("serial_no"))
    )
    verdict = (
        when(~col("tax_id").rlike(TAX_ID_PATTERN), "malformed")
        .when(check_digit != tax_check_digit(fiscal_id, epoch_day, serial), "bad_check")
        .when(~matches_invoice, "mismatch")
        .otherwise("ok")
    )
    duplicate_tax_ids = (
        numbered_invoices.groupBy("tax_id").count().where(col("count") > 1)
    )
    return lookup_join(
        with_fiscal_id(numbered_invoices, companies), duplicate_tax_ids, "tax_id"
    ).select(
        "invoice_id",
        "tax_id",
        verdict.alias("verdict"),
        col("count").isNotNull().alias("is_shared"),
    )


def decide_withdrawals(
    invoices: DataFrame, companies: DataFrame, rejections: DataFrame | None = None
) -> DataFrame:
    """Return invoices with a pending withdrawal and its ``outcome``: deleted, cancelled, or refused with a ``reason``.

    An invoice that the tax office has accepted cannot be deleted, and only one with a tax ID can be cancelled. A request
    already in ``rejections`` stays rejected, even if the original reason no longer applies.
    """
    request_kind = col("withdrawal")
    reason = (
        when(request_kind == "delete", when(is_accepted(), "already_accepted"))
        .when(isnull("tax_id"), "no_tax_id")
        .when(isnull("withdrawal_at"), "no_time")
        .when(isnull("fiscal_id"), "unknown_seller")
    )
    withdrawals = with_fiscal_id(
        invoices.where(request_kind.isin("delete", "cancel")), companies
    ).withColumn("reason", reason)
    if rejections is not None:
        previous_rejections = rejections.select(
            struct(*WITHDRAWAL_KEY).alias("request"),
            col("reason").alias("earlier_reason"),
        )
        joined = withdrawals.withColumn("request", struct(*WITHDRAWAL_KEY)).join(
            previous_rejections, "request", "left"
        )
        withdrawals = joined.withColumn(
            "reason", coalesce("earlier_reason", "reason")
        ).select(*withdrawals.columns)
    outcome = (
        when(isnotnull("reason"), "refused")
        .when(request_kind == "delete", "deleted")
        .otherwise("cancelled")
    )
    return withdrawals.withColumn("outcome", outcome)


def get_cancelled_originals(withdrawals: DataFrame) -> DataFrame:
    """Return the cancelled invoices with their request cleared, so later runs do not cancel them again."""
    return withdrawals.where(col("outcome") == "cancelled").withColumn(
        "withdrawal", lit(None).cast("string")
    )


def build_cancellation_invoices(
    withdrawals: DataFrame, high_water_marks: DataFrame
) -> DataFrame:
    """Build a numbered cancellation invoice referencing each cancelled original. It keeps the original's invoice_id."""
    null_string = lit(None).cast("string")
    cancellations = get_cancelled_originals(withdrawals).withColumns(
        {
            "subject_code": lit(CANCELLATION_SUBJECT),
            "refers_to": col("tax_id"),
            "copy_of": col("invoice_id"),
            "sold_at": col("withdrawal_at"),
            "issued_at": timestamp_add("SECOND", lit(1), "withdrawal_at"),
            "submit_json": null_string,
            "inquiry_json": null_string,
            "withdrawal_at": lit(None).cast("timestamp_ntz"),
        }
    )
    return _assign_serial_numbers(cancellations, high_water_marks)


def with_new_ids(cancellations: DataFrame, invoices: DataFrame) -> DataFrame:
    """Assign new invoice_ids to cancellations, using descending negative IDs to avoid collisions with future input."""
    ranked_cancellations = running_totals(
        cancellations,
        [],
        int_divide("invoice_id", IDS_PER_BLOCK),
        ["invoice_id"],
        {"position": lit(1)},
    )
    min_id = invoices.select(least(F.min("invoice_id"), lit(0))).scalar()
    return ranked_cancellations.withColumn("invoice_id", min_id - col("position")).drop(
        "position"
    )


def build_withdrawal_outcomes(
    withdrawals: DataFrame, cancellations: DataFrame
) -> DataFrame:
    """Return one row per withdrawal with its outcome and the details of its cancellation invoice, if any."""
    cancellation_details = cancellations.select(
        "invoice_id",
        "subject_code",
        col("sold_at").alias("new_sold_at"),
        col("issued_at").alias("new_issued_at"),
        "refers_to",
        col("serial_no").alias("new_serial_no"),
        col("tax_id").alias("new_tax_id"),
    )
    return withdrawals.select("invoice_id", "outcome").join(
        cancellation_details, "invoice_id", "left"
    )
