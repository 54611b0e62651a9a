"""Instrument classification by symbol or normalized title."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, when

from tallyhouse.functions import ColumnLike, as_column
from tallyhouse.functions.text import contains_any

# Title keywords that identify funds, exchange-traded funds and bonds.
FUND_KEYWORD = "صندوق"
TRADED_FUND_KEYWORDS = ("صندوق س", "ص.س.")
BOND_KEYWORDS = (
    "صکوک",
    "اجاره",
    "مرابحه",
    "گام",
    "گواهی اعتبار مولد",
    "تامین مالی",
    "اسنادخزانه",
    "خرید دین",
    "منفعت",
    "مشارکت",
    "امتیازتسهیلات مسکن",
)

# Symbol stems that identify government debt.
GOVERNMENT_STEMS = ("اخزا", "اراد", "افاد")

# Fund types and the LIKE patterns for their titles. The first matching rule takes precedence.
FUND_TYPE_RULES = (
    ("equity", ("%بخشی%",)),
    ("property", ("%املاک%", "%مستغلات%", "%زمین و ساختمان%")),
    ("equity", ("%درسهام%",)),
    ("fixed_income", ("%درآمد ثابت%", "%-د")),
    ("equity", ("%-م",)),
    ("fixed_income", ("%-ثابت%",)),
    ("equity", ("%-س",)),
    ("fund_of_funds", ("%صندوق در صندوق%",)),
    ("commodity", ("%طلا%", "%زعفران%")),
    ("venture", ("%جسورانه%",)),
)


def is_fund(title: ColumnLike) -> Column:
    """Return whether a normalized title identifies a fund; false for null."""
    return coalesce(as_column(title).contains(FUND_KEYWORD), lit(False))


def is_traded_fund(title: ColumnLike) -> Column:
    """Return whether a normalized title identifies an exchange-traded fund."""
    return contains_any(title, TRADED_FUND_KEYWORDS)


def is_bond(title: ColumnLike) -> Column:
    """Return whether a normalized title identifies a debt instrument."""
    return contains_any(title, BOND_KEYWORDS)


def fund_type(title: ColumnLike) -> Column:
    """Derive the fund type from a normalized title, returning 'not_fund' if no rule matches."""
    matches = [
        when(as_column(title).like(pattern), name)
        for name, patterns in FUND_TYPE_RULES
        for pattern in patterns
    ]
    return coalesce(*matches, lit("not_fund"))


def trading_class(bond_flag: ColumnLike, fund_flag: ColumnLike) -> Column:
    """Return the asset class used for turnover, in order of precedence: bond, fund, stock."""
    return (
        when(as_column(bond_flag), "bond")
        .when(as_column(fund_flag), "fund")
        .otherwise("stock")
    )


def issuer_class(symbol: ColumnLike) -> Column:
    """Classify a bond symbol as 'government' or 'corporate'."""
    return when(contains_any(symbol, GOVERNMENT_STEMS), "government").otherwise(
        "corporate"
    )


def holding_class(symbol: ColumnLike) -> Column:
    """Classify a feed symbol as stock, government or corporate. Only bonds have a digit before the final board digit."""
    return when(
        as_column(symbol).rlike(r"(?s)\p{Nd}."), issuer_class(symbol)
    ).otherwise("stock")


def to_feed_symbol(symbol: ColumnLike) -> Column:
    """Convert a company symbol to the brokerage feed format by appending the main board digit."""
    return concat(symbol, lit("1"))
