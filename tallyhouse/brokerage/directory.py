"""Dimension data from the feed: branches, customers, firms, instruments and last prices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, map_filter, struct

from tallyhouse.operators.snapshots import first_per_key
from tallyhouse.sources.feed import read_records

DIMENSIONS = ("Branch", "Customer", "Firm", "Instrument", "LastPrice")


def parse_directory_records(files: DataFrame) -> DataFrame:
    """Parse records from directory pages. ``fields`` remains a map because the feed has no fixed schema for them."""
    return read_records(files, DIMENSIONS)


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the most recently received record, in full, for each dimension and Id."""
    keyed_records = records.select(
        col("record_type").alias("dimension"),
        col("fields")["Id"].alias("record_id"),
        map_filter("fields", lambda name, _: name != "Id").alias("fields"),
        struct("received_at", "file_id", "record_no").alias("origin"),
    )
    return first_per_key(
        keyed_records.dropna(subset=["record_id"]),
        ["dimension", "record_id"],
        [desc("origin")],
    )


def explode_record_fields(records: DataFrame) -> DataFrame:
    """Explode the ``fields`` map into one row per record and field."""
    return records.select(
        "dimension", "record_id", explode("fields").alias("field_name", "field_value")
    )
