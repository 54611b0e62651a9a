"""Conversions between instants and the local timestamps stored in tables, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    timestamp_add,
    timestamp_diff,
    timestamp_micros,
    unix_micros,
)

from tallyhouse.defaults import UTC_OFFSET_SECONDS
from tallyhouse.functions import ColumnLike, as_column


def _local_epoch() -> Column:
    return timestamp_add(
        "SECOND", lit(UTC_OFFSET_SECONDS), lit("1970-01-01").cast("timestamp_ntz")
    )


def to_instant(local_time: ColumnLike) -> Column:
    """Convert a local timestamp to an instant. A date is treated as local midnight."""
    local_ts = as_column(local_time).cast("timestamp_ntz")
    return timestamp_micros(timestamp_diff("MICROSECOND", _local_epoch(), local_ts))


def to_local_time(instant: ColumnLike) -> Column:
    """Convert an instant to a local timestamp without time zone."""
    return timestamp_add("MICROSECOND", unix_micros(instant), _local_epoch())
