"""Exact fractions as mixed numbers: a 38-digit integer ``whole`` plus ``part`` / ``of``, with 0 <= part < of.

Converting two amounts to a common denominator multiplies them by both denominators, which quickly overflows. Here
only the ``part`` numerators, which fit in 64 bits, are ever multiplied by a denominator.
"""

from pyspark.sql import Column
from pyspark.sql.functions import pmod, signum, struct, when

from tallyhouse.functions.exact import int_divide, to_wide_decimal


def from_fraction(
    numerator: Column, denominator: Column, plus: Column | int = 0
) -> Column:
    """Return ``plus`` + ``numerator`` / ``denominator`` as a mixed number. The denominator must be positive."""
    remainder = pmod(numerator, denominator).cast("bigint")
    whole = to_wide_decimal(plus) + int_divide(numerator - remainder, denominator)
    return struct(
        whole.alias("whole"), remainder.alias("part"), denominator.alias("of")
    )


def multiply_add(
    number: Column, factor: Column | int, plus: Column | int = 0
) -> Column:
    """Return ``plus`` + ``number`` * ``factor`` as a mixed number."""
    return from_fraction(
        to_wide_decimal(number["part"]) * factor,
        number["of"],
        number["whole"] * factor + plus,
    )


def compare(left: Column, right: Column) -> Column:
    """Return the sign of ``left`` - ``right`` as -1, 0 or 1."""
    whole_diff = left["whole"] - right["whole"]
    return signum(
        when(whole_diff != 0, whole_diff).otherwise(_cross_difference(left, right))
    ).cast("int")


def truncated_difference(left: Column, right: Column) -> Column:
    """Return ``left`` - ``right``, truncated toward zero."""
    return truncate_toward_zero(
        left["whole"] - right["whole"],
        signum(_cross_difference(left, right)).cast("int"),
    )


def truncate_toward_zero(whole: Column, fraction_sign: Column) -> Column:
    """Truncate the sum of ``whole`` and a fraction with magnitude below 1 and sign ``fraction_sign``."""
    return whole + when(signum(whole) == -fraction_sign, fraction_sign).otherwise(0)


def to_approx_double(number: Column, minus: Column | int = 0) -> Column:
    """Approximate ``number`` - ``minus`` as a double, for an initial estimate that exact comparisons then correct."""
    whole = number["whole"] - minus
    borrow = (whole < 0).cast("int")
    return (whole + borrow).cast("double") + (
        number["part"] - borrow * number["of"]
    ) / number["of"]


def _cross_difference(left: Column, right: Column) -> Column:
    return (
        to_wide_decimal(left["part"]) * right["of"]
        - to_wide_decimal(right["part"]) * left["of"]
    )
