"""Exact integer arithmetic.

Rial amounts are large and reports truncate, so even a tiny floating-point error can change the last digit.
Products therefore use 38-digit decimals and ratios use integer division.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    nullif,
    rint,
    signum,
    try_mod,
    when,
)

from tallyhouse.functions import ColumnLike, as_column

MILLION = 1_000_000

# Fixed-point scale factor for weighting or averaging percentages as integers.
UNITS_PER_PERCENT = 10**12


def to_wide_decimal(number: ColumnLike | int) -> Column:
    """Cast an integer to decimal(38,0) to avoid 64-bit overflow in sums and products."""
    return as_column(number).cast("decimal(38,0)")


def int_divide(dividend: ColumnLike, divisor: ColumnLike | int) -> Column:
    """Divide integers, truncating toward zero; null if the divisor is 0."""
    return call_function("div", as_column(dividend), nullif(as_column(divisor), lit(0)))


def null_to_zero(number: ColumnLike) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def sum_if(condition: Column, value: ColumnLike) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if there are none."""
    return null_to_zero(F.sum(when(condition, as_column(value))))


def mean_price(value: ColumnLike, volume: ColumnLike) -> Column:
    """Divide value by volume, truncating to whole rials; 0 if the volume is 0 or null."""
    return null_to_zero(int_divide(value, volume))


def to_millions(amount: ColumnLike) -> Column:
    """Convert an amount to whole millions, truncating toward zero."""
    return int_divide(amount, MILLION)


def to_percent_units(percent: ColumnLike) -> Column:
    """Scale a double percentage by ``UNITS_PER_PERCENT``, rounding to recover the decimal value originally entered."""
    return to_wide_decimal(rint(as_column(percent) * float(UNITS_PER_PERCENT)))


def truncated_ratio(
    numerator: ColumnLike, denominator: ColumnLike, places: int
) -> Column:
    """Divide two integers, truncating toward zero to ``places`` decimals; null if the denominator is 0."""
    return (
        int_divide(
            to_wide_decimal(numerator) * 10**places, to_wide_decimal(denominator)
        )
        / 10**places
    )


def rounded_ratio(
    numerator: ColumnLike, denominator: ColumnLike, places: int
) -> Column:
    """Divide two integers, rounding half to even to ``places`` decimals; null if the denominator is 0."""
    doubled = to_wide_decimal(numerator) * (2 * 10**places)
    divisor = to_wide_decimal(denominator)
    # Represent any nonzero remainder as a signed 0.25 (a sticky bit) so that near ties are not rounded as exact ties.
    sticky_offset = signum(try_mod(doubled, divisor)) * signum(divisor) / 4
    return (
        rint(int_divide(doubled, divisor) / 2 + sticky_offset).cast("bigint")
        / 10**places
    )


def truncated_percent(part: ColumnLike, total: ColumnLike, places: int = 2) -> Column:
    """Return ``part`` as a percentage of ``total``, truncated; null if ``total`` is 0."""
    return truncated_ratio(to_wide_decimal(part) * 100, total, places)


def rounded_percent(part: ColumnLike, total: ColumnLike, places: int = 2) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half to even; null if ``total`` is 0."""
    return rounded_ratio(to_wide_decimal(part) * 100, total, places)
