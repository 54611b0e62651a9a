"""Filter landed files and parse line-based text formats."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    decode,
    desc,
    get,
    lit,
    make_valid_utf8,
    posexplode,
    split,
)

from tallyhouse.functions import ColumnLike
from tallyhouse.functions.text import blank_to_null
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.snapshots import first_per_key
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Table, Warehouse


def get_quarantine_table(source: str) -> Table:
    """Return the table for a source's rejected records. Reprocessing a file replaces its entries."""
    return Table(f"quarantine_{source}", key=("file_id",))


def get_unprocessed_files(
    warehouse: Warehouse,
    log_table: Table,
    files_df: DataFrame,
    unit: Sequence[str] = ("file_id",),
) -> DataFrame:
    """Return all files of each unit that has a file_id missing from ``log_table``.

    ``unit`` lists the key columns that group files into a processing unit, whose files share the same received_at.
    Units are selected from metadata only, and the scan then skips files received before the earliest selected unit.
    """
    if not warehouse.exists(log_table):
        return files_df
    unprocessed_df = materialize(
        files_df.drop("body").join(warehouse.read(log_table), "file_id", "left_anti")
    )
    return filter_files_by_units(files_df, unprocessed_df, unit)


def filter_files_by_units(
    files_df: DataFrame, units_df: DataFrame, unit: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Return the files of the units in ``units_df``. The scan skips files received before the earliest unit."""
    min_received_at = lit(
        units_df.agg(F.min("received_at").cast("string")).first()[0]
    ).cast("timestamp_ntz")
    return lookup_join(
        files_df.where(col("received_at") >= min_received_at),
        units_df,
        unit,
        "left_semi",
    ).select(*files_df.columns)


def filter_files_by_kind(files_df: DataFrame, *kinds: str) -> DataFrame:
    """Return the landed files of the given kinds."""
    return files_df.where(col("kind").isin(*kinds))


def filter_files_with_owner(files_df: DataFrame, *kinds: str) -> DataFrame:
    """Return the files of the given kinds that have a non-null ref_key (symbol or account)."""
    return filter_files_by_kind(files_df, *kinds).where(col("ref_key").isNotNull())


def get_latest_files(files_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest file received for each key, selected without reading or sorting file bodies."""
    latest_df = first_per_key(
        files_df.drop("body"), keys, [desc("received_at"), desc("file_id")]
    )
    return lookup_join(files_df, latest_df, "file_id", "left_semi")


def split_lines(text: ColumnLike) -> Column:
    """Split text on LF or CRLF line endings, dropping empty lines."""
    return array_remove(split(text, r"\r?\n"), "")


def split_body_lines(latin1: bool = False) -> Column:
    """Split a file's body into non-empty lines. Invalid UTF-8 bytes affect only the field that contains them."""
    text = (
        decode("body", "ISO-8859-1")
        if latin1
        else make_valid_utf8(col("body").cast("string"))
    )
    return split_lines(text)


def read_lines(files_df: DataFrame, latin1: bool = False) -> DataFrame:
    """Return one row per non-empty ``line`` of each file, with a 1-based ``line_no`` and the file metadata."""
    lines_df = files_df.select(
        "*", posexplode(split_body_lines(latin1)).alias("line_no", "line")
    ).drop("body")
    return lines_df.withColumn("line_no", col("line_no") + 1)


def read_delimited(
    files_df: DataFrame, field_names: Sequence[str | None], latin1: bool = False
) -> DataFrame:
    """Read comma-delimited files that have a header line and no quoting.

    ``field_names`` lists the fields by position, with ``None`` for those to skip. Fields are read as strings; empty
    or missing fields become null.
    """
    lines_df = (
        read_lines(files_df, latin1)
        .where(col("line_no") > 1)
        .withColumn("_fields", split("line", ","))
    )
    fields = {
        name: blank_to_null(get("_fields", index))
        for index, name in enumerate(field_names)
        if name
    }
    return lines_df.withColumns(fields).drop("_fields")


def get_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return quarantine entries for the lines with ``problem`` set."""
    rejected_df = lines_df.where(col("problem").isNotNull())
    return rejected_df.select(
        "file_id", "kind", "ref_key", "received_at", "line_no", "line", "problem"
    )
