"""Maintain the market table from downloaded sheets that may arrive out of order, and log each file's outcome."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    isnull,
    lit,
    struct,
    when,
)

from tallyhouse.brokerage.market import FAILED_SHEET_ROWS, get_sheet_rows
from tallyhouse.functions import named
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.imports import SHEET_HEADERS, parse_sheet_records
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Table, Warehouse

LIVE_SHEETS = Table("live_market_sheets", key=("sheet_date",), dated_by="sheet_date")
SHEET_LOG = Table("market_sheet_files", key=("file",))

SHEET_KEY = ["sheet_date", "fetched_at"]
STANDING = "standing"
LOG_SCHEMA = "file string, sheet_date date, fetched_at timestamp_ntz, records long, instruments long, outcome string"
TOTALS_INPUT_SCHEMA = "sheet_date date, is_fund boolean, is_bond boolean, close_price long, volume long, traded_value long"


def read_sheet_log(warehouse: Warehouse) -> DataFrame:
    """Read the log of processed files, each with its ``outcome``: misnamed, short, superseded or standing (current)."""
    return warehouse.read_or_empty(SHEET_LOG, like=warehouse.no_rows(LOG_SCHEMA))


def load_sheets(warehouse: Warehouse, lines: DataFrame, label: str) -> None:
    """Classify a batch's files along with earlier files for their dates, and replace dates with a new current sheet.

    The log is committed last, so a batch replayed after a failure produces the same outcomes.
    """
    records = parse_sheet_records(lines)
    instrument_count = count_distinct(
        when(col("is_record"), struct(*SHEET_HEADERS))
    ).alias("instruments")
    new_files = records.groupBy("file", *SHEET_KEY).agg(
        count_if("is_record").alias("records"), instrument_count
    )
    existing_files = (
        read_sheet_log(warehouse)
        .drop("outcome")
        .join(new_files, "sheet_date", "left_semi")
    )

    is_complete = col("instruments") > FAILED_SHEET_ROWS
    download_order = struct("fetched_at", "file")
    outcome = (
        when(isnull("sheet_date"), "misnamed")
        .when(~is_complete, "short")
        .when(
            download_order
            < F.max(when(is_complete, download_order)).over(
                Window.partitionBy("sheet_date")
            ),
            "superseded",
        )
        .otherwise(STANDING)
    )
    classified_files = materialize(
        new_files.unionByName(existing_files).withColumn("outcome", outcome)
    )
    current_files = classified_files.where(col("outcome") == STANDING)
    current_records = lookup_join(
        records.where("is_record"), current_files, "file", "left_semi"
    )
    warehouse.replace(
        LIVE_SHEETS,
        get_sheet_rows(current_records, current_files, "close_price"),
        label=label,
    )
    warehouse.replace(SHEET_LOG, classified_files, label=label)


def build_file_report(warehouse: Warehouse) -> DataFrame:
    """Return the file log with the market table's daily totals joined to each date's current file."""
    aggregates = {
        "funds": count_if("is_fund"),
        "bonds": count_if("is_bond"),
        "unpriced": count_if(isnull("close_price")),
        "volume": F.sum("volume"),
        "traded_value": F.sum("traded_value"),
    }
    market_df = warehouse.read_or_empty(
        LIVE_SHEETS, like=warehouse.no_rows(TOTALS_INPUT_SCHEMA)
    )
    daily_totals = market_df.groupBy("sheet_date").agg(
        lit(STANDING).alias("outcome"), *named(aggregates)
    )
    report = read_sheet_log(warehouse).join(
        daily_totals, ["sheet_date", "outcome"], "left"
    )
    return report.select(*SHEET_KEY, "records", "instruments", "outcome", *aggregates)
