"""Company accounting exports: a journal, a chart of accounts and a list of persons per fiscal year."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_distinct,
    exists,
    lit,
    substring_index,
)

from tallyhouse.functions.exact import null_to_zero
from tallyhouse.functions.text import parse_integer
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.snapshots import first_per_key
from tallyhouse.sources.landed import (
    filter_files_by_kind,
    get_latest_files,
    filter_files_with_owner,
    read_delimited,
)

BOOK_KEY = ["company", "fiscal_year"]
LEDGER_ACCOUNT_KEY = [*BOOK_KEY, "account_code"]

EXPORT_LAYOUTS = {
    "journal": ("account_code", "debit", "credit"),
    "chart": ("account_code", "account_name"),
    "persons": ("code", "account_name", "mobile"),
}

# Bank accounts share this root code. Persons with a code >= FIRST_PERSONAL_CODE get a PERSONAL_PREFIX sub-account.
BANK_ACCOUNT_ROOT = "100"
FIRST_PERSONAL_CODE = 30_000
PERSONAL_PREFIX = "110-03-"

EXCLUDED_PREFIXES = ("100-03-",)


def get_latest_complete_exports(landed_files: DataFrame, *kinds: str) -> DataFrame:
    """Return the latest export of each kind for every (company, fiscal_year) that has all the given kinds."""
    files = filter_files_with_owner(landed_files, *kinds).withColumns(
        {"company": col("ref_key"), "fiscal_year": col("ref_note")}
    )
    complete_books = (
        files.groupBy(*BOOK_KEY)
        .agg(count_distinct("kind").alias("kinds"))
        .where(col("kinds") == len(kinds))
    )
    return lookup_join(
        get_latest_files(files, [*BOOK_KEY, "kind"]),
        complete_books,
        BOOK_KEY,
        "left_semi",
    )


def read_export_lines(exports: DataFrame, kind: str) -> DataFrame:
    """Read exports of one kind as string columns, along with ``BOOK_KEY`` and ``line_no``."""
    return read_delimited(
        filter_files_by_kind(exports, kind), EXPORT_LAYOUTS[kind]
    ).select(*BOOK_KEY, "line_no", *EXPORT_LAYOUTS[kind])


def parse_chart_of_accounts(exports: DataFrame) -> DataFrame:
    """Parse the chart exports and deduplicate by account, keeping the first line."""
    lines = read_export_lines(exports, "chart").dropna(subset=["account_code"])
    return first_per_key(lines, LEDGER_ACCOUNT_KEY, ["line_no"]).drop("line_no")


def compute_bank_balances(
    books: DataFrame,
    journal: DataFrame,
    chart: DataFrame,
    excluded_prefixes: Sequence[str] = EXCLUDED_PREFIXES,
) -> DataFrame:
    """Compute one year's debits minus credits per bank account, plus company totals that omit excluded accounts."""
    debit, credit = (null_to_zero(parse_integer(name)) for name in ("debit", "credit"))
    prefixes = lit(list(excluded_prefixes)).cast("array<string>")
    account_balances = (
        journal.where(substring_index("account_code", "-", 1) == BANK_ACCOUNT_ROOT)
        .groupBy(*LEDGER_ACCOUNT_KEY)
        .agg(F.sum(debit - credit).alias("balance"))
        .join(chart, LEDGER_ACCOUNT_KEY)
        .select(
            "company",
            lit("account").alias("row_kind"),
            "account_code",
            col("account_name").alias("bank"),
            "balance",
            (
                ~exists(prefixes, lambda prefix: col("account_code").startswith(prefix))
            ).alias("counted"),
        )
    )
    included_totals = (
        account_balances.where("counted")
        .groupBy("company")
        .agg(F.sum("balance").alias("balance"))
    )
    company_totals = (
        books.select("company").distinct().join(included_totals, "company", "left")
    )
    return account_balances.union(
        company_totals.select(
            "company",
            lit("total"),
            lit(""),
            lit(""),
            null_to_zero("balance"),
            col("balance").isNotNull(),
        )
    )


def find_missing_personal_accounts(persons: DataFrame, chart: DataFrame) -> DataFrame:
    """Return the sub-accounts of eligible persons that are missing from the chart of accounts."""
    eligible_persons = persons.withColumns(
        {
            "person_code": parse_integer("code"),
            "account_code": concat(lit(PERSONAL_PREFIX), "code"),
        }
    ).where(col("person_code") >= FIRST_PERSONAL_CODE)
    missing_accounts = first_per_key(
        eligible_persons, LEDGER_ACCOUNT_KEY, ["line_no"]
    ).join(chart, LEDGER_ACCOUNT_KEY, "left_anti")
    return missing_accounts.select(
        *LEDGER_ACCOUNT_KEY, "person_code", "account_name", "mobile"
    )
