"""Jalali calendar functions using integer arithmetic, based on the 33-year cycle with eight leap years.

Months 1-6 have 31 days, 7-11 have 30, and 12 has 29 or, in a leap year, 30.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    date_from_unix_date,
    dayofweek,
    floor,
    format_string,
    greatest,
    least,
    substring,
    unix_date,
    when,
)

from tallyhouse.functions import ColumnLike, as_column

CYCLE_YEARS = 33
CYCLE_DAYS = 12_053
DAYS_BEFORE_1970 = 492_268
# Later years extend past the Gregorian year 9999.
LAST_YEAR = 9_377

# Each holiday is a recurring Jalali (month, day) or, for lunar holidays, a specific (year, month, day).
Holidays = Sequence[Sequence[int]]


def _cycle_position(date_col: ColumnLike) -> Column:
    """Return the time since the Jalali epoch, scaled so that a day is 33 units and a mean year is 12,053."""
    return (unix_date(date_col).cast("bigint") + DAYS_BEFORE_1970) * CYCLE_YEARS + 3


def _days_before_month(month_no: Column) -> Column:
    return least((month_no - 1) * 31, (month_no - 1) * 30 + 6)


def _days_into_year(date_col: ColumnLike) -> Column:
    return floor(_cycle_position(date_col) % CYCLE_DAYS / CYCLE_YEARS).cast("int")


def year(date_col: ColumnLike) -> Column:
    """Return the Jalali year of a date."""
    return floor(_cycle_position(date_col) / CYCLE_DAYS).cast("int") + 1


def month(date_col: ColumnLike) -> Column:
    """Return the Jalali month of a date (1-12)."""
    elapsed_days = _days_into_year(date_col)
    return floor(greatest(elapsed_days / 31, (elapsed_days - 6) / 30)).cast("int") + 1


def day_of_month(date_col: ColumnLike) -> Column:
    """Return the day of the Jalali month (1-31)."""
    return _days_into_year(date_col) - _days_before_month(month(date_col)) + 1


def quarter(date_col: ColumnLike) -> Column:
    """Return the Jalali quarter of a date (1-4)."""
    return ceil(month(date_col) / 3).cast("int")


def weekday(date_col: ColumnLike) -> Column:
    """Return the day of the week, from Saturday (0) to Friday (6)."""
    return dayofweek(date_col) % 7


def week(date_col: ColumnLike) -> Column:
    """Return the week of the Jalali year. Week 1 starts on the first day of the year, later weeks on Saturday."""
    return (
        floor((_days_into_year(date_col) - weekday(date_col) + 6) / 7).cast("int") + 1
    )


def month_length(year_no: Column, month_no: Column) -> Column:
    """Return the number of days in a Jalali month."""
    is_leap = (year_no * 25 + 11) % CYCLE_YEARS < 8
    return when(month_no <= 6, 31).when((month_no <= 11) | is_leap, 30).otherwise(29)


def is_workday(date_col: ColumnLike, holidays: Holidays) -> Column:
    """Return whether a date is a business day: Saturday to Wednesday, excluding ``holidays``."""
    holiday_keys = [
        reduce(lambda acc, part: acc * 100 + part, holiday) for holiday in holidays
    ]
    is_holiday = (month(date_col) * 100 + day_of_month(date_col)).isin(
        [key for key in holiday_keys if key < 10_000]
    )
    if full_date_keys := [key for key in holiday_keys if key >= 10_000]:
        is_holiday |= to_number(date_col).isin(full_date_keys)
    return (weekday(date_col) < 5) & ~is_holiday


def to_number(date_col: ColumnLike) -> Column:
    """Convert a date to a Jalali yyyymmdd integer."""
    return year(date_col) * 10_000 + month(date_col) * 100 + day_of_month(date_col)


def to_text(date_col: ColumnLike, separator: str = "/") -> Column:
    """Format a date as Jalali yyyy/mm/dd, with a configurable separator."""
    text = format_string(
        separator.join(["%04d", "%02d", "%02d"]),
        year(date_col),
        month(date_col),
        day_of_month(date_col),
    )
    return when(as_column(date_col).isNotNull(), text)


def make_date(year_no: Column, month_no: Column, day_no: Column) -> Column:
    """Build a date from a Jalali year, month and day, which are assumed to be valid."""
    days_before_year = (year_no - 1) * 365 + floor((year_no * 8 + 21) / CYCLE_YEARS)
    epoch_day = (
        days_before_year + _days_before_month(month_no) + day_no - 1 - DAYS_BEFORE_1970
    )
    return date_from_unix_date(epoch_day.cast("int"))


def parse(text: ColumnLike, separator: str = "") -> Column:
    """Parse a Jalali yyyymmdd string, with ``separator`` between the parts, into a date; null if invalid."""
    text = as_column(text)
    separator_len = len(separator)
    year_no = substring(text, 1, 4).try_cast("int")
    month_no = substring(text, 5 + separator_len, 2).try_cast("int")
    day_no = substring(text, 7 + 2 * separator_len, 2).try_cast("int")
    is_valid = (
        text.rlike(rf"\A[0-9]{{4}}\Q{separator}\E[0-9]{{2}}\Q{separator}\E[0-9]{{2}}\z")
        & year_no.between(1, LAST_YEAR)
        & month_no.between(1, 12)
        & day_no.between(1, month_length(year_no, month_no))
    )
    return when(is_valid, make_date(year_no, month_no, day_no))


def month_index(date_col: ColumnLike) -> Column:
    """Return a sequential index for a date's Jalali month, continuous across years."""
    return year(date_col) * 12 + month(date_col) - 1


def date_in_month(index: Column, day_no: Column) -> Column:
    """Build a date from a ``month_index`` and a day number, clamped to the last day of the month."""
    year_no = floor(index / 12)
    month_no = index % 12 + 1
    return make_date(year_no, month_no, least(day_no, month_length(year_no, month_no)))
