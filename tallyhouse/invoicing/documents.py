"""Build tax documents and a flat invoice register. Lines stay nested in their invoice to avoid regrouping."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    lit,
    posexplode_outer,
    struct,
    to_date,
    transform,
    when,
)

from tallyhouse.functions import jalali
from tallyhouse.functions.documents import parse_json_document
from tallyhouse.functions.exact import null_to_zero, int_divide, to_wide_decimal
from tallyhouse.functions.text import or_blank
from tallyhouse.operators.joins import lookup_join

BUILT = "built"
ACCEPTED_BY_TAX_OFFICE = "SUCCESS"

# Tax office codes for the settlement method and the invoice subject.
CASH, CREDIT, MIXED = 1, 2, 3
ORIGINAL_SUBJECT, CANCELLATION_SUBJECT = 1, 3

SUBMISSION_SCHEMA = "struct<uid: string, referenceNumber: string>"
INQUIRY_SCHEMA = (
    "struct<status: string, data: struct<error: array<struct<message: string>>>>"
)

AMOUNT_COLUMNS = ("gross", "discount", "net", "tax", "total", "cash")
TOTAL_COLUMNS = (*AMOUNT_COLUMNS, "settlement", "paid_tax", "credit")


def with_fiscal_id(invoices: DataFrame, companies: DataFrame) -> DataFrame:
    """Add the seller's fiscal_id, which is null if the seller is unknown or cannot issue invoices."""
    return lookup_join(
        invoices,
        companies.select(col("symbol").alias("seller_id"), "fiscal_id"),
        "seller_id",
    )


def _is_invalid_line(line: Column) -> Column:
    return (
        line["gross"].isNull()
        | line["tax_pct"].isNull()
        | (null_to_zero(line["quantity"]) <= 0)
    )


def validate_invoices(invoices: DataFrame, companies: DataFrame) -> DataFrame:
    """Add fiscal_id and a validation ``status``: unknown_seller, sold_after_issue, bad_lines or built."""
    return with_fiscal_id(invoices, companies).withColumn(
        "status",
        when(col("fiscal_id").isNull(), "unknown_seller")
        .when(col("sold_at") > col("issued_at"), "sold_after_issue")
        .when(
            (null_to_zero(array_size("invoice_lines")) == 0)
            | exists("invoice_lines", _is_invalid_line),
            "bad_lines",
        )
        .otherwise(BUILT),
    )


def _price_line(line: Column) -> Column:
    discount = null_to_zero(line["discount"])
    cash = null_to_zero(line["cash"])
    net = line["gross"] - discount
    tax = int_divide(to_wide_decimal(net) * line["tax_pct"], 100)
    return struct(
        *[
            line[name].alias(name)
            for name in ("product", "description", "quantity", "gross", "tax_pct")
        ],
        int_divide(line["gross"], line["quantity"]).alias("unit_price"),
        discount.alias("discount"),
        net.alias("net"),
        tax.alias("tax"),
        (net + tax).alias("total"),
        cash.alias("cash"),
        int_divide(to_wide_decimal(cash) * line["tax_pct"], 100).alias("cash_tax"),
    )


def tax_documents(validated_invoices: DataFrame) -> DataFrame:
    """Build a tax document for each valid invoice, with a ``header``, ``body`` and upfront ``payments``."""
    amount_totals = {
        name: aggregate(
            col("body")[name], lit(0).cast("bigint"), lambda acc, x: acc + x
        )
        for name in AMOUNT_COLUMNS
    }
    cash = col("cash")
    tax = col("tax")
    total = col("total")
    paid_tax = when(cash == 0, 0).otherwise(tax)
    priced_invoices = (
        validated_invoices.where(col("status") == BUILT)
        .withColumn("body", transform("invoice_lines", _price_line))
        .withColumns(amount_totals)
        .withColumns(
            {
                "settlement": when(cash == 0, CREDIT)
                .when(cash + tax == total, CASH)
                .otherwise(MIXED),
                "paid_tax": paid_tax,
                "credit": total - cash - paid_tax,
                "subject_code": coalesce("subject_code", lit(ORIGINAL_SUBJECT)),
            }
        )
    )
    header = struct(
        "title",
        "tax_id",
        "serial_no",
        "subject_code",
        "refers_to",
        "invoice_kind",
        "invoice_pattern",
        "sold_at",
        "issued_at",
        "seller_id",
        "fiscal_id",
        "buyer_id",
        "buyer_type",
        *TOTAL_COLUMNS,
    )
    payments = array_compact(array(when(cash != 0, struct("cash", "paid_tax"))))
    return priced_invoices.select(
        "invoice_id", header.alias("header"), "body", payments.alias("payments")
    )


def refused_invoices(validated_invoices: DataFrame) -> DataFrame:
    """Return the invoices that failed validation, with the rejection reason as their status."""
    return validated_invoices.where(col("status") != BUILT).select(
        "invoice_id", "seller_id", "title", "status"
    )


def build_invoice_outcomes(
    documents: DataFrame, rejected_invoices: DataFrame
) -> DataFrame:
    """Return one row per invoice with its status and, if it was built, its totals, unit prices and cash taxes."""
    built_outcomes = documents.select(
        "invoice_id",
        lit(BUILT).alias("status"),
        *[f"header.{name}" for name in TOTAL_COLUMNS],
        col("body.unit_price").alias("unit_prices"),
        col("body.cash_tax").alias("cash_taxes"),
    )
    return built_outcomes.unionByName(
        rejected_invoices.select("invoice_id", "status"), allowMissingColumns=True
    )


def is_accepted() -> Column:
    """Return whether the tax office has accepted an invoice."""
    return parse_json_document("inquiry_json", INQUIRY_SCHEMA)["status"].eqNullSafe(
        ACCEPTED_BY_TAX_OFFICE
    )


def submission_state() -> Column:
    """Return 'accepted' or 'sent' for an invoice the tax office has received, otherwise null."""
    is_sent = (
        parse_json_document("submit_json", SUBMISSION_SCHEMA)["referenceNumber"] != ""
    )
    return when(is_accepted(), "accepted").when(is_sent, "sent")


def build_invoice_register(invoices: DataFrame) -> DataFrame:
    """Return one row per invoice line with the tax office's responses. An invoice with no lines gets line_no 0."""
    error_messages = transform(
        col("inquiry.data.error.message"), lambda message: concat(message, lit("\n"))
    )
    response_columns = {
        "uid": col("submission.uid"),
        "reference_number": col("submission.referenceNumber"),
        "status": col("inquiry.status"),
        "error_text": array_join(error_messages, ""),
    }
    return (
        invoices.withColumn(
            "submission", parse_json_document("submit_json", SUBMISSION_SCHEMA)
        )
        .withColumn("inquiry", parse_json_document("inquiry_json", INQUIRY_SCHEMA))
        .withColumns(
            {name: or_blank(column) for name, column in response_columns.items()}
        )
        .withColumn("issued_jalali", jalali.to_text(to_date("issued_at"), "-"))
        .select("*", posexplode_outer("invoice_lines").alias("index", "line"))
        .select(
            "invoice_id",
            null_to_zero(col("index") + 1).alias("line_no"),
            "title",
            "seller_id",
            "tax_id",
            "issued_jalali",
            "line.product",
            "line.description",
            "line.gross",
            *response_columns,
        )
    )
