"""Batch and streaming readers that load raw files into the source table schemas."""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    exists,
    get,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    shiftrightunsigned,
    struct,
    transform,
    trim,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.functions import jalali
from tallyhouse.functions.clock import to_local_time
from tallyhouse.functions.text import (
    ascii_digits,
    blank_to_null,
    normalize_persian,
    or_blank,
    parse_integer,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Table

Reader = DataFrameReader | DataStreamReader

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Timestamp in a file path: yyyyMMddTHHmmss, with optional fractional seconds.
TIMESTAMP_PATTERN = (
    r"([0-9]{4})([0-9]{2})([0-9]{2})T([0-9]{2})([0-9]{2})([0-9]{2}(?:\.[0-9]+)?)"
)

# Maps output columns to market sheet headers. Only close_price is optional; unlisted columns are dropped.
SHEET_HEADERS = {
    "symbol": "نماد",
    "title": "نام",
    "volume": "حجم",
    "traded_value": "ارزش",
    "close_price": "قیمت پایانی - مقدار",
}
SHEET_TEXT_COLUMNS = ("symbol", "title")
MAX_SHEET_COLUMNS = 48


def landed_files(reader: Reader, input_dir: str) -> DataFrame:
    """Read landed files from ``kind=<kind>/[ref_key=<key>/][ref_note=<note>/][received_at=<ts>/][file_id=<number>/]``.

    received_at defaults to the file's modification time. Both files of an upload must share a received_at partition.
    file_id defaults to a hash of the path and received_at, so it is stable as long as neither changes.
    """
    files_df = (
        reader.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
        .load(input_dir)
    )
    received_at = _parse_timestamp_or_mtime(
        _extract_partition_value("received_at"), "modificationTime"
    )
    generated_id = shiftrightunsigned(xxhash64("path", received_at), 1)
    return files_df.select(
        coalesce(
            parse_integer(_extract_partition_value("file_id")), generated_id
        ).alias("file_id"),
        *[
            _extract_partition_value(name).alias(name)
            for name in ("kind", "ref_key", "ref_note")
        ],
        received_at.alias("received_at"),
        col("content").alias("body"),
    ).dropna(subset=["kind"])


def read_sheet_lines(reader: Reader, input_dir: str) -> DataFrame:
    """Read CSV market sheets as one ``fields`` array per line, with the source ``file``, sheet_date and fetched_at.

    File names contain the sheet date, as yyyy-MM-dd or Jalali yyyymmdd, and the download timestamp, for example
    ``2024-04-06_20240406T150000.csv``. If the timestamp is missing, the file's modification time is used.
    """
    schema = ", ".join(f"field_{index} string" for index in range(MAX_SHEET_COLUMNS))
    lines_df = reader.csv(
        input_dir, schema, escape='"', multiLine=True, recursiveFileLookup=True
    )
    file_name = col("_metadata.file_name")
    gregorian_date = regexp_substr(
        file_name, lit("[0-9]{4}-[0-9]{2}-[0-9]{2}")
    ).try_cast("date")
    return lines_df.select(
        col("_metadata.file_path").alias("file"),
        coalesce(
            gregorian_date, jalali.parse(regexp_substr(file_name, lit("[0-9]{8}(?!T)")))
        ).alias("sheet_date"),
        _parse_timestamp_or_mtime(file_name, "_metadata.file_modification_time").alias(
            "fetched_at"
        ),
        array(*map(or_blank, lines_df.columns)).alias("fields"),
    )


def parse_sheet_records(lines_df: DataFrame) -> DataFrame:
    """Parse the output of ``read_sheet_lines`` into market_watch columns, using each file's own header row.

    Lines must still be in file order. ``is_record`` is true for lines after the first header row, which may be
    preceded by title lines. Text is left unchanged. Numbers may contain Persian digits and commas; invalid numbers
    become null.
    """
    lines_df = materialize(lines_df.withColumn("line", monotonically_increasing_id()))
    normalized_fields = transform(
        "fields", lambda field: trim(normalize_persian(field))
    )
    positions = (
        array_position(normalized_fields, header).cast("int").alias(name)
        for name, header in SHEET_HEADERS.items()
    )
    has_required_headers = (
        least(*(col("places")[name] for name in SHEET_HEADERS if name != "close_price"))
        > 0
    )
    headers_df = (
        lines_df.where(
            exists("fields", lambda field: trim(field) == SHEET_HEADERS["symbol"])
        )
        .withColumn("places", struct(*positions))
        .where(has_required_headers)
        .groupBy("file")
        .agg(
            F.min("line").alias("header_line"), min_by("places", "line").alias("places")
        )
    )

    def parse_column(name: str) -> Column:
        text = get("fields", col("places")[name] - 1)
        return (
            text
            if name in SHEET_TEXT_COLUMNS
            else parse_integer(replace(ascii_digits(text), lit(",")))
        ).alias(name)

    is_record = coalesce(col("line") > col("header_line"), lit(False)).alias(
        "is_record"
    )
    joined_df = lookup_join(lines_df, headers_df, "file")
    return joined_df.select(
        "file", "sheet_date", "fetched_at", is_record, *map(parse_column, SHEET_HEADERS)
    )


def read_documents(spark: SparkSession, input_dir: str, table: Table) -> DataFrame:
    """Read a table exported as JSON Lines, failing on any document that does not match the schema."""
    return spark.read.schema(table.schema).json(input_dir, mode="FAILFAST")


def _extract_partition_value(name: str) -> Column:
    return blank_to_null(regexp_extract("path", f"/{name}=([^/]*)/", 1))


def _parse_timestamp_or_mtime(text: Column, mtime_col: str) -> Column:
    timestamp_text = regexp_replace(
        regexp_substr(text, lit(TIMESTAMP_PATTERN)),
        TIMESTAMP_PATTERN,
        "$1-$2-$3 $4:$5:$6",
    )
    return coalesce(timestamp_text.try_cast("timestamp_ntz"), to_local_time(mtime_col))
