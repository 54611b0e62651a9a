"""Merge-on-read tables for data where few keys change at a time, such as per-account state.

An upsert only appends its rows with a higher ``revision``, so its cost is independent of table size. Reads filter out
rows superseded by a later revision of the same key. That lookup covers only the keys updated since the last compaction
(``fold``), and its scan uses file statistics to skip all other files. Keys must not be null.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.functions.exact import null_to_zero
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.snapshots import filter_newer_than
from tallyhouse.sources.warehouse import Table, Warehouse

REVISION_COLUMN = "revision"


def upsert(
    warehouse: Warehouse, table: Table, rows: DataFrame, label: str = ""
) -> None:
    """Insert or replace all rows for each key in ``rows``."""
    warehouse.append(
        table,
        rows.withColumn(REVISION_COLUMN, lit(len(warehouse.commits(table)))),
        label,
    )


def upsert_newer(
    warehouse: Warehouse, table: Table, rows: DataFrame, time_col: str
) -> None:
    """Upsert only the keys that are new or have a later ``time_col`` value than their stored rows."""
    if warehouse.exists(table):
        rows = filter_newer_than(rows, warehouse.read(table), table.key, time_col)
    upsert(warehouse, table, rows)


def read_current(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return the rows of the latest revision of each key."""
    rows = warehouse.read(table)
    if len(warehouse.commits(table)) == 1:
        return rows.drop(REVISION_COLUMN)
    latest_revisions_df = (
        rows.where(col(REVISION_COLUMN) > 0)
        .groupBy(*table.key)
        .agg(F.max(REVISION_COLUMN).alias("_last"))
    )
    current_df = lookup_join(rows, latest_revisions_df, table.key).where(
        null_to_zero(REVISION_COLUMN) == null_to_zero("_last")
    )
    return current_df.select(*rows.drop(REVISION_COLUMN).columns)


def fold(warehouse: Warehouse, table: Table) -> None:
    """Compact the table by rewriting it with only its current rows."""
    warehouse.overwrite(
        table, read_current(warehouse, table).withColumn(REVISION_COLUMN, lit(0))
    )
