"""Normalization, parsing and formatting of Persian text, identifiers and numeric strings."""

import operator
from collections.abc import Iterable
from functools import reduce
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_number,
    greatest,
    length,
    lit,
    lpad,
    nullif,
    regexp_replace,
    regexp_substr,
    replace,
    translate,
    trim,
    when,
)

from tallyhouse.functions import ColumnLike, as_column

# Maps Arabic yeh, alef maksura and kaf to their Persian equivalents.
PERSIAN_LETTERS = {"ي": "ی", "ى": "ی", "ك": "ک"}

ASCII_DIGITS = "0123456789"
PERSIAN_DIGITS = "۰۱۲۳۴۵۶۷۸۹"
NATIONAL_ID_LENGTH = 10


def normalize_persian(text: ColumnLike) -> Column:
    """Replace Arabic letter variants with their Persian equivalents so that both spellings compare equal."""
    for arabic, persian in PERSIAN_LETTERS.items():
        text = replace(text, lit(arabic), lit(persian))
    return text


def base_symbol(symbol: ColumnLike) -> Column:
    """Normalize a symbol and keep only its letters, dropping board and series digits."""
    return regexp_replace(normalize_persian(symbol), r"\P{L}+", "")


def tidy(text: ColumnLike) -> Column:
    """Collapse repeated spaces and trim both ends. Zero-width non-joiners are preserved."""
    return trim(regexp_replace(text, " {2,}", " "))


def or_blank(text: ColumnLike) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def blank_to_null(text: ColumnLike) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def zero_pad(value: ColumnLike, width: int) -> Column:
    """Left-pad with zeros to ``width``. Unlike ``lpad``, this never truncates a longer value."""
    text = as_column(value).cast("string")
    return lpad(text, greatest(length(text), lit(width)), lit("0"))


def padded_id(national_id: ColumnLike) -> Column:
    """Restore the leading zeros that the exchange's files drop from a national ID."""
    return zero_pad(national_id, NATIONAL_ID_LENGTH)


def ascii_digits(text: ColumnLike) -> Column:
    """Convert Persian digits to ASCII digits."""
    return translate(text, PERSIAN_DIGITS, ASCII_DIGITS)


def format_persian_number(number: ColumnLike) -> Column:
    """Format an integer with Persian digits and comma thousands separators."""
    return translate(format_number(number, 0), ASCII_DIGITS, PERSIAN_DIGITS)


def has_digit(text: ColumnLike) -> Column:
    """Return whether the text contains any Unicode decimal digit."""
    return as_column(text).rlike(r"\p{Nd}")


def contains_any(text: ColumnLike, substrings: Iterable[str]) -> Column:
    """Return whether the text contains any of the substrings, ignoring word boundaries."""
    return reduce(
        operator.or_, (as_column(text).contains(substring) for substring in substrings)
    )


def parse_integer(text: ColumnLike) -> Column:
    """Parse ASCII digits with an optional leading minus as a bigint; null on invalid input or 64-bit overflow."""
    return regexp_substr(text, lit(r"\A-?[0-9]+\z")).try_cast("bigint")


def parse_percent(text: ColumnLike) -> Column:
    """Parse a percentage such as ``23/5%`` or ``23.5`` as a double; null if it is not numeric."""
    number = regexp_substr(
        translate(text, "/%", "."), lit(r"\A-?[0-9]+(?:\.[0-9]+)?\z")
    )
    return number.try_cast("double")


def parse_local_time(text: ColumnLike) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` as a timestamp without time zone; null for other formats or invalid times."""
    pattern = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
    return regexp_substr(text, lit(pattern)).try_cast("timestamp_ntz")


def mask_phone(phone: ColumnLike) -> Column:
    """Mask all but the first and last three characters. Numbers that this would expose entirely are fully masked."""
    masked = concat(F.substring(phone, 1, 3), lit("xxxxx"), F.substring(phone, -3, 3))
    return when(length(phone) < 7, "xxxxx").otherwise(masked)


def fill_template(template: str, **fields: ColumnLike) -> Column:
    """Substitute column values for a template's ``{name}`` placeholders. Braces inside the values are preserved."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if name is None:
            continue
        if name not in fields:
            raise ValueError(
                f"the template names {{{name}}}, but only {sorted(fields)} are available"
            )
        parts.append(as_column(fields[name]).cast("string"))
    return concat(*parts)
