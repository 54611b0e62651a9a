"""Invoice tax IDs: a fiscal ID, the epoch day and serial number in hexadecimal, and a Verhoeff check digit.

See J. Verhoeff, *Error Detecting Decimal Codes*, 1969.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    conv,
    lit,
    reverse,
    split,
    substring,
    to_date,
    transform,
    unix_date,
    upper,
    when,
)

from tallyhouse.functions import ColumnLike
from tallyhouse.functions.text import zero_pad

TAX_ID_PATTERN = r"\A[A-Z0-9]{6}[0-9A-F]{15}[0-9]\z"

# Verhoeff's digit permutation, applied once per position, and the inverses in the dihedral group of order 10.
PERMUTATION = [1, 5, 7, 6, 2, 8, 3, 0, 9, 4]
INVERSES = [0, 4, 3, 2, 1, 5, 6, 7, 8, 9]


def _dihedral_product(left: int, right: int) -> int:
    rotation = (left + right if left < 5 else left - right) % 5
    return rotation if (left < 5) == (right < 5) else rotation + 5


def _permute_digit(digit: int, times: int) -> int:
    return digit if times == 0 else _permute_digit(PERMUTATION[digit], times - 1)


_PRODUCTS = [
    _dihedral_product(left, right) for left in range(10) for right in range(10)
]
_PERMUTATION_POWERS = [
    _permute_digit(digit, times) for times in range(8) for digit in range(10)
]


def check_digit(digits: ColumnLike) -> Column:
    """Return the Verhoeff check digit of a decimal string, as a string."""
    products, powers, inverses = (
        lit(np.array(table, np.int32))
        for table in (_PRODUCTS, _PERMUTATION_POWERS, INVERSES)
    )
    permuted = transform(
        split(reverse(digits), ""),
        lambda digit, index: powers[(index + 1) % 8 * 10 + F.ascii(digit) - ord("0")],
    )
    product = aggregate(permuted, lit(0), lambda acc, digit: products[acc * 10 + digit])
    return inverses[product].cast("string")


def tax_check_digit(
    fiscal_id: ColumnLike, epoch_day: ColumnLike, serial: ColumnLike
) -> Column:
    """Compute the check digit over a tax ID's parts in decimal, replacing fiscal ID letters with their code points."""
    codes = transform(
        split(fiscal_id, ""),
        lambda char: when(char.between("0", "9"), char).otherwise(
            F.ascii(char).cast("string")
        ),
    )
    return check_digit(
        concat(array_join(codes, ""), zero_pad(epoch_day, 6), zero_pad(serial, 12))
    )


def make_tax_id(
    fiscal_id: ColumnLike, sold_at: ColumnLike, serial: ColumnLike
) -> Column:
    """Build an invoice tax ID from the seller's fiscal ID, the sale timestamp and the serial number."""
    epoch_day = unix_date(to_date(sold_at))
    return concat(
        upper(fiscal_id),
        zero_pad(F.hex(epoch_day), 5),
        zero_pad(F.hex(serial), 10),
        tax_check_digit(fiscal_id, epoch_day, serial),
    )


def parse_tax_id(tax_id: ColumnLike) -> tuple[Column, Column, Column, Column]:
    """Split a tax ID matching ``TAX_ID_PATTERN`` into its fiscal ID, epoch day, serial number and check digit."""
    epoch_day, serial = (
        conv(substring(tax_id, *span), 16, 10).try_cast("bigint")
        for span in ((7, 5), (12, 10))
    )
    return substring(tax_id, 1, 6), epoch_day, serial, substring(tax_id, 22, 1)
