"""Reports on the manually maintained share register of unlisted companies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, struct, trim, when

from tallyhouse.functions.exact import null_to_zero, truncated_percent, to_wide_decimal
from tallyhouse.functions.text import (
    ascii_digits,
    blank_to_null,
    fill_template,
    or_blank,
    padded_id,
    format_persian_number,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.snapshots import first_per_key
from tallyhouse.sources.scratch import materialize

HOLDER_KEY = ["symbol", "national_id"]
SNAPSHOT_KEY = ["symbol", "snapshot_date"]
PAR_VALUE = 10_000
NOTICE_TEMPLATE = "{name}: {n}"

# Maps each synced private register column to its source column in the exchange register.
SYNCED_COLUMNS = {
    "birth_date": "birth_date",
    "issue_place": "issue_place",
    "father_name": "father_name",
    "exchange_code": "holder",
}


def get_latest_snapshot_dates(register: DataFrame) -> DataFrame:
    """Return each company's latest ``snapshot_date``."""
    return register.groupBy("symbol").agg(F.max("snapshot_date").alias("snapshot_date"))


def get_latest_snapshots(register: DataFrame) -> DataFrame:
    """Return all rows of each company's latest snapshot. Dates are computed first to avoid shuffling older rows."""
    return lookup_join(
        register,
        materialize(get_latest_snapshot_dates(register)),
        SNAPSHOT_KEY,
        "left_semi",
    ).select(*register.columns)


def get_current_holders(register: DataFrame) -> DataFrame:
    """Return one row per national ID in each company's latest snapshot, keeping the row with the most shares."""
    rows_with_id = get_latest_snapshots(register).dropna(subset=["national_id"])
    return first_per_key(rows_with_id, HOLDER_KEY, [desc("shares"), "full_name"])


def get_opening_balances(register: DataFrame) -> DataFrame:
    """Return the opening balances for transfers: the shares of each holder in ``get_current_holders``."""
    rows_with_id = get_latest_snapshots(register).dropna(subset=["national_id"])
    return rows_with_id.groupBy(*HOLDER_KEY).agg(F.max("shares").alias("shares"))


def build_cap_table(register: DataFrame) -> DataFrame:
    """Return each company's current holders and ownership percentages.

    An ID with different name spellings keeps one row per spelling, for manual review.
    """
    latest_rows = get_latest_snapshots(register).fillna("", ["national_id", "phone"])
    holders = first_per_key(
        latest_rows, [*HOLDER_KEY, "full_name"], [desc("shares"), desc("phone")]
    )
    totals = holders.groupBy("symbol").agg(F.sum("shares").alias("total"))
    return lookup_join(holders, totals, "symbol").select(
        *HOLDER_KEY,
        "full_name",
        "snapshot_date",
        "phone",
        "shares",
        truncated_percent("shares", "total").alias("pct"),
    )


def build_private_holder_profile(register: DataFrame) -> DataFrame:
    """Return the latest record for each company's past and present holders, with an ``is_current`` flag."""
    detail_columns = ["full_name", "father_name", "phone"]
    sort_order = [desc("snapshot_date"), desc("shares"), *detail_columns]
    latest_records = first_per_key(
        register.dropna(subset=["national_id"]), HOLDER_KEY, sort_order
    )
    latest_dates = register.groupBy("symbol").agg(F.max("snapshot_date").alias("as_of"))
    return lookup_join(latest_records, latest_dates, "symbol").select(
        *HOLDER_KEY,
        col("snapshot_date").alias("last_seen"),
        *detail_columns,
        col("shares").alias("last_shares"),
        (col("snapshot_date") == col("as_of")).alias("is_current"),
    )


def company_stats(register: DataFrame, par_value: int = PAR_VALUE) -> DataFrame:
    """Return each company's holder count, total shares and capital at par value."""
    return (
        get_latest_snapshots(register)
        .groupBy("symbol", "snapshot_date", or_blank("national_id"))
        .agg(F.max("shares").alias("shares"))
        .groupBy("symbol", "snapshot_date")
        .agg(count("*").alias("holders"), F.sum("shares").alias("total_shares"))
        .withColumn("capital", to_wide_decimal("total_shares") * par_value)
    )


def build_investor_portfolio(
    exchange_register: DataFrame, private_register: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return each investor's current shares in every company they have ever held, with 0 for exited positions."""
    company_key = ["register_kind", "symbol"]
    # Listed shares are summed across holder codes. The private register has no codes, so only the largest row counts.
    holdings = exchange_register.select(
        lit("listed").alias("register_kind"),
        "symbol",
        "national_id",
        "holder",
        "report_date",
        "shares",
    ).union(
        private_register.select(
            lit("private"), "symbol", "national_id", lit(""), "snapshot_date", "shares"
        )
    )
    latest_dates = holdings.groupBy(*company_key).agg(
        F.max("report_date").alias("as_of")
    )
    company_details = latest_dates.join(
        companies.select("symbol", "issued_shares"), "symbol", "left"
    )
    group_columns = ["national_id", *company_key, "as_of", "issued_shares"]
    return (
        lookup_join(
            holdings.dropna(subset=["national_id"]), company_details, company_key
        )
        .withColumn("national_id", padded_id("national_id"))
        .groupBy(*group_columns, "holder")
        .agg(
            F.max(when(col("report_date") == col("as_of"), col("shares"))).alias(
                "shares"
            )
        )
        .groupBy(*group_columns)
        .agg(null_to_zero(F.sum("shares")).alias("shares"))
        .select(
            "national_id",
            *company_key,
            "as_of",
            "shares",
            null_to_zero("issued_shares").alias("issued_shares"),
            format_persian_number("shares").alias("shares_text"),
        )
    )


def build_contact_list(
    register: DataFrame, template: str = NOTICE_TEMPLATE
) -> DataFrame:
    """Return each holder's latest phone number, plus a notice for those who still hold shares.

    In ``template``, {name} is the holder's name and {n} is the number of companies they hold shares in.
    """
    normalized_register = register.withColumn(
        "phone", blank_to_null(trim(ascii_digits("phone")))
    )
    contacts = first_per_key(
        normalized_register.dropna(subset=["national_id", "phone"]),
        ["national_id"],
        [desc("snapshot_date"), "symbol", "phone", "full_name"],
    )
    company_counts = (
        get_opening_balances(register)
        .where(col("shares") > 0)
        .groupBy("national_id")
        .count()
    )
    return contacts.join(company_counts, "national_id", "left").select(
        "national_id",
        "full_name",
        "phone",
        null_to_zero("count").alias("companies_held"),
        when(
            col("count") > 0, fill_template(template, name="full_name", n="count")
        ).alias("notice"),
    )


def get_latest_exchange_records(exchange_register: DataFrame) -> DataFrame:
    """Return the latest exchange register row per ``padded_id``. These are the only rows ``sync_identity`` needs."""
    return first_per_key(
        exchange_register.withColumn("padded_id", padded_id("legal_id")).dropna(
            subset=["padded_id"]
        ),
        ["padded_id"],
        [desc("report_date"), "symbol", "holder"],
    ).select("padded_id", "legal_id", "report_date", "symbol", *SYNCED_COLUMNS.values())


def find_unsynced_companies(
    private_register: DataFrame, exchange_register: DataFrame
) -> DataFrame:
    """Return each ``company`` that ``sync_identity`` would change, with the earliest affected date as ``since``."""
    identity_details = struct(*SYNCED_COLUMNS)
    variants = private_register.groupBy(*HOLDER_KEY, *SYNCED_COLUMNS).agg(
        F.min("snapshot_date").alias("since")
    )
    changed_variants = sync_identity(
        variants.withColumn("before", identity_details), exchange_register
    ).where(identity_details != col("before"))
    return changed_variants.groupBy(col("symbol").alias("company")).agg(
        F.min("since").alias("since")
    )


def sync_identity(
    private_register: DataFrame, exchange_register: DataFrame
) -> DataFrame:
    """Update each private row's details from the latest exchange record for its ID, and add a ``matched`` flag."""
    keyed_register = private_register.withColumn("padded_id", padded_id("national_id"))
    exchange_records = get_latest_exchange_records(exchange_register).select(
        "padded_id", struct(*SYNCED_COLUMNS.values()).alias("record")
    )
    return (
        lookup_join(keyed_register, exchange_records, "padded_id")
        .withColumns(
            {
                name: coalesce(col("record")[source], name)
                for name, source in SYNCED_COLUMNS.items()
            }
        )
        .select(*private_register.columns, col("record").isNotNull().alias("matched"))
    )
