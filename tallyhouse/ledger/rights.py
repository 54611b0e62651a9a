"""Rights issues: allocating, trading and exercising pre-emptive rights, and closing the issue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, desc, lit, struct, when

from tallyhouse.functions.exact import (
    null_to_zero,
    int_divide,
    sum_if,
    truncated_percent,
    to_wide_decimal,
)
from tallyhouse.functions.text import or_blank
from tallyhouse.ledger.holders import HOLDER_KEY
from tallyhouse.ledger.requests import has_invalid_quantity, get_requests_by_kind
from tallyhouse.operators.balances import INSUFFICIENT, settle_transfers
from tallyhouse.operators.joins import flag_matches, lookup_join
from tallyhouse.operators.replay import ACCEPTED, REQUEST_ORDER, WAVE_LENGTH, accepted
from tallyhouse.operators.snapshots import first_per_key
from tallyhouse.sources.scratch import materialize

# Reserved accounts for fractional rights and for the pool of unused rights.
FRACTIONAL_RIGHTS_ACCOUNT = "99"
POOL_ACCOUNT = "pool"

TRANSFER = "rights_transfer"
PAYMENT = "rights_payment"
REVERSE = "reverse"
WITHDRAW = "withdraw_issue"
PORTAL_URL = "https://portal.example/rights/"

ISSUE_COLUMNS = ["issue_id", "symbol", "issued_at", "new_total", "new_capital"]
ACCOUNT_KEY = ["issue_id", "national_id", "symbol"]
MOVEMENT_COLUMNS = [
    "request_id",
    "symbol",
    "requested_at",
    "kind",
    "issue_id",
    "party",
    "counterparty",
    "quantity",
    "amount",
]


def allocate_rights(holders: DataFrame, requests: DataFrame) -> DataFrame:
    """Allocate the rights for each cash capital increase to current holders pro rata.

    Allotments are truncated to whole rights, and the remainder goes to ``FRACTIONAL_RIGHTS_ACCOUNT``.
    """
    totals = holders.groupBy("symbol").agg(F.sum("shares").alias("total"))
    issues = (
        get_requests_by_kind(
            requests.where(col("choice") == "cash"),
            ["capital_increase"],
            "quantity",
            "amount",
        )
        .drop("kind")
        .toDF(*ISSUE_COLUMNS)
        .join(totals, "symbol")
        .where((col("total") > 0) & (col("new_total") > col("total")))
    )
    new_shares = col("new_total") - col("total")
    is_fractional_account = col("national_id") == FRACTIONAL_RIGHTS_ACCOUNT
    pro_rata = lookup_join(holders, issues, "symbol", "inner").withColumn(
        "rights", int_divide(to_wide_decimal("shares") * new_shares, "total")
    )
    remainders = pro_rata.groupBy(*ISSUE_COLUMNS, "total").agg(
        lit(FRACTIONAL_RIGHTS_ACCOUNT).alias("national_id"),
        F.max(when(is_fractional_account, col("full_name"))).alias("full_name"),
        sum_if(is_fractional_account, "shares").alias("shares"),
        (new_shares - sum_if(~is_fractional_account, "rights")).alias("rights"),
    )
    return (
        pro_rata.where(~is_fractional_account)
        .select(*remainders.columns)
        .union(remainders)
        .drop("total")
    )


def _required_rights() -> Column:
    """Return the minimum balance required in the debited account. The pool is exempt unless it is exercising rights."""
    kind = col("kind")
    party = col("party")
    counterparty = col("counterparty")
    needs_balance_check = (
        when(kind == TRANSFER, party != POOL_ACCOUNT)
        .when(kind == REVERSE, (counterparty != POOL_ACCOUNT) & (counterparty != party))
        .otherwise(True)
    )
    return when(needs_balance_check, col("quantity")).otherwise(0)


def decide_movements(
    requests: DataFrame,
    allotments: DataFrame,
    register: DataFrame,
    prior_decisions: DataFrame | None = None,
    wave_length: int = WAVE_LENGTH,
) -> DataFrame:
    """Assign a status to each rights transfer, payment and reversal not already in ``prior_decisions``.

    A reversal inherits the parties and quantity of the original movement. A reversal that references an issue gets the
    kind ``WITHDRAW``, and later requests for that issue are rejected.
    """
    prevalidated = materialize(_prevalidate_movements(requests, allotments, register))
    prior_decisions = (
        prevalidated.limit(0) if prior_decisions is None else prior_decisions
    )
    new_requests = prevalidated.join(prior_decisions, "request_id", "left_anti")
    active_movements = _exclude_reversed(accepted(prior_decisions))

    is_reversal = col("kind") == REVERSE
    party = col("party")
    counterparty = col("counterparty")
    flagged_requests = flag_matches(
        new_requests, active_movements, ["movement_id"], "stands"
    )
    movements = flag_matches(
        flagged_requests, new_requests.where(is_reversal), ["movement_id"], "is_undone"
    ).withColumns(
        {
            "giver": when(is_reversal, counterparty).otherwise(party),
            "taker": when(is_reversal, party).otherwise(counterparty),
            "cover": _required_rights(),
            "movement": when(col("is_undone"), col("movement_id")),
            "undoes": is_reversal,
        }
    )
    opening_balances = _compute_balances(allotments, active_movements).select(
        "issue_id", col("national_id").alias("giver"), "remaining"
    )
    movements = lookup_join(
        movements, opening_balances, ["issue_id", "giver"]
    ).withColumn("opening", null_to_zero("remaining"))
    status = (
        when(col("status") != INSUFFICIENT, col("status"))
        .when(is_reversal, "already_used")
        .otherwise("no_cover")
    )
    return (
        settle_transfers(movements, "issue_id", wave_length)
        .withColumn("status", status)
        .select(*prevalidated.columns)
    )


def _prevalidate_movements(
    requests: DataFrame, allotments: DataFrame, register: DataFrame
) -> DataFrame:
    """Assign the statuses that do not depend on balances, leaving the status null for all other requests."""
    movements = (
        get_requests_by_kind(
            requests,
            [TRANSFER, PAYMENT],
            "ref_id",
            "party",
            "counterparty",
            "quantity",
            "amount",
        )
        .withColumnRenamed("ref_id", "issue_id")
        .withColumn("movement_id", col("request_id"))
        .withColumn("counterparty", when(col("kind") == TRANSFER, col("counterparty")))
    )
    reversals = get_requests_by_kind(requests, [REVERSE], "ref_id")
    # If a reversal's ref_id matches no movement, it may reference an issue instead.
    resolved_reversals = lookup_join(
        reversals.withColumnRenamed("ref_id", "movement_id"),
        movements.drop("request_id", "requested_at").withColumnRenamed(
            "kind", "undone_kind"
        ),
        ["symbol", "movement_id"],
    ).withColumn(
        "issue_id",
        when(col("undone_kind").isNull(), col("movement_id")).otherwise(
            col("issue_id")
        ),
    )

    # An issue is active until the first reversal that references it.
    sort_key = struct(*REQUEST_ORDER)
    withdrawals = reversals.groupBy("symbol", col("ref_id").alias("issue_id")).agg(
        F.min(sort_key).alias("withdrawn")
    )
    issues = allotments.select(
        "symbol", "issue_id", lit(True).alias("is_issue")
    ).distinct()
    enriched = flag_matches(
        movements.unionByName(resolved_reversals, allowMissingColumns=True),
        register.withColumnRenamed("national_id", "counterparty"),
        ["symbol", "counterparty"],
        "is_registered",
    )
    enriched = lookup_join(
        enriched,
        issues.join(withdrawals, ["symbol", "issue_id"], "left"),
        ["symbol", "issue_id"],
    )
    is_valid_recipient = col("is_registered") | or_blank("counterparty").isin(
        POOL_ACCOUNT, FRACTIONAL_RIGHTS_ACCOUNT
    )
    status = (
        when(sort_key == col("withdrawn"), ACCEPTED)
        .when(col("is_issue").isNull() | (sort_key > col("withdrawn")), "no_live_issue")
        .when(has_invalid_quantity(), "bad_quantity")
        .when(
            col("party").isNull() | ((col("kind") == TRANSFER) & ~is_valid_recipient),
            "unknown_party",
        )
    )
    kind = when(sort_key == col("withdrawn"), WITHDRAW).otherwise(col("kind"))
    return enriched.withColumns({"status": status, "kind": kind}).select(
        *MOVEMENT_COLUMNS, "movement_id", "status"
    )


def _exclude_reversed(accepted_requests: DataFrame) -> DataFrame:
    return accepted_requests.where(col("kind").isin(TRANSFER, PAYMENT)).join(
        accepted_requests.where(col("kind") == REVERSE), "movement_id", "left_anti"
    )


def _compute_balances(allotments: DataFrame, movements: DataFrame) -> DataFrame:
    debit_type = when(col("kind") == TRANSFER, "given").otherwise("exercised")
    entries = (
        allotments.select(
            *ACCOUNT_KEY,
            lit("allotted").alias("entry"),
            col("rights").alias("quantity"),
        )
        .union(movements.select("issue_id", "party", "symbol", debit_type, "quantity"))
        .union(
            movements.select(
                "issue_id", "counterparty", "symbol", lit("received"), "quantity"
            ).dropna()
        )
    )
    entry_types = ("allotted", "received", "given", "exercised")
    agg_exprs = [
        sum_if(col("entry") == entry_type, "quantity").alias(entry_type)
        for entry_type in entry_types
    ]
    remaining = col("allotted") + col("received") - col("given") - col("exercised")
    return (
        entries.groupBy(*ACCOUNT_KEY).agg(*agg_exprs).withColumn("remaining", remaining)
    )


def get_withdrawn_issues(decisions: DataFrame) -> DataFrame:
    """Return the IDs of issues withdrawn by a reversal."""
    return decisions.where(col("kind") == WITHDRAW).select("issue_id")


def get_active_movements(decisions: DataFrame) -> DataFrame:
    """Return accepted transfers and payments, excluding reversed movements and withdrawn issues."""
    unreversed = _exclude_reversed(accepted(decisions))
    return lookup_join(
        unreversed, get_withdrawn_issues(decisions), "issue_id", "left_anti"
    ).select(*MOVEMENT_COLUMNS)


def rights_balances(allotments: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the allotted, received, given, exercised and remaining rights per holder and non-withdrawn issue."""
    active_allotments = lookup_join(
        allotments, get_withdrawn_issues(decisions), "issue_id", "left_anti"
    )
    return _compute_balances(active_allotments, get_active_movements(decisions))


def build_holder_sheet(
    balances: DataFrame,
    movements: DataFrame,
    allotments: DataFrame,
    holders: DataFrame,
    portal_url: str = PORTAL_URL,
) -> DataFrame:
    """Build a report of each holder's rights balance, payments, projected shares and portal link.

    ``shares`` is the holding at allotment time, so exercised rights are not double-counted after the issue closes.
    """
    payments = (
        movements.where(col("kind") == PAYMENT)
        .groupBy("issue_id", col("party").alias("national_id"))
        .agg(count("*").alias("payments"), F.sum("amount").alias("paid"))
    )
    return (
        balances.where(
            ~col("national_id").isin(FRACTIONAL_RIGHTS_ACCOUNT, POOL_ACCOUNT)
        )
        .join(payments, ["issue_id", "national_id"], "left")
        .join(allotments.select(*ACCOUNT_KEY, "shares"), ACCOUNT_KEY, "left")
        .join(holders.select(*HOLDER_KEY, "full_name"), HOLDER_KEY, "left")
        .fillna(0, ["shares", "payments", "paid"])
        .select(
            *ACCOUNT_KEY,
            "full_name",
            "shares",
            "remaining",
            "exercised",
            "payments",
            "paid",
            (col("shares") + col("exercised")).alias("projected_shares"),
            concat(lit(portal_url), "symbol", lit("/"), "national_id").alias("link"),
        )
    )


def get_latest_active_issues(allotments: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the symbol and issue_id of each company's latest non-withdrawn issue."""
    active_issues = (
        allotments.select(*ISSUE_COLUMNS)
        .distinct()
        .join(get_withdrawn_issues(decisions), "issue_id", "left_anti")
    )
    return first_per_key(
        active_issues, ["symbol"], [desc("issued_at"), desc("issue_id")]
    ).select("symbol", "issue_id")


def find_unmatched_holders(
    issues: DataFrame, balances: DataFrame, holders: DataFrame
) -> DataFrame:
    """Return rights holders in ``issues`` who are not current shareholders. Any such holder blocks their issue from closing."""
    rights_holders = lookup_join(
        balances.where(
            ~col("national_id").isin(FRACTIONAL_RIGHTS_ACCOUNT, POOL_ACCOUNT)
        ),
        issues,
        "issue_id",
        "left_semi",
    )
    return rights_holders.join(holders, HOLDER_KEY, "left_anti").select(*ACCOUNT_KEY)


def compute_closing_holdings(
    issues: DataFrame, balances: DataFrame, holders: DataFrame
) -> DataFrame:
    """Return the holders' register rows with exercised rights added to shares, plus shares_before and the updated pct."""
    updated_holdings = (
        lookup_join(holders, issues, "symbol", "inner")
        .join(balances.select(*ACCOUNT_KEY, "exercised"), ACCOUNT_KEY, "left")
        .withColumns(
            {
                "shares_before": col("shares"),
                "shares": col("shares") + null_to_zero("exercised"),
            }
        )
    )
    totals = updated_holdings.groupBy("symbol").agg(F.sum("shares").alias("total"))
    return lookup_join(updated_holdings, totals, "symbol").select(
        *holders.columns,
        "issue_id",
        "shares_before",
        truncated_percent("shares", "total").alias("pct"),
    )
