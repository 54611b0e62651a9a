"""Warehouse maintenance jobs: ad hoc file ingestion and table compaction."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, isnull

from tallyhouse.sources import imports, revisions
from tallyhouse.sources.tables import SOURCE_TABLES, LANDED_FILES, MARKET_WATCH
from tallyhouse.sources.warehouse import Table, Warehouse
from tallyhouse.streaming import landing
from tallyhouse.streaming.arrivals import run_until_caught_up

MARKET_SHEET_QUARANTINE = Table("quarantine_market_sheets")


def land_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, *, folder: str
) -> DataFrame:
    """Ingest a landing folder's new files into the landed files table and return the file count per kind."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    landing.land_new_files(warehouse, folder, LANDED_FILES)
    return warehouse.read(LANDED_FILES).groupBy("kind").count()


def import_market_sheets(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, *, folder: str
) -> DataFrame:
    """Ingest a folder's new CSV market sheets into the market watch table and return the quarantined rows."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)

    def process_batch(lines: DataFrame, label: str) -> None:
        records = (
            imports.parse_sheet_records(lines)
            .where("is_record")
            .select(*MARKET_WATCH.columns().names)
        )
        is_malformed = greatest(
            *map(isnull, records.drop("close_price").columns), col("symbol") == ""
        )
        warehouse.append_missing(MARKET_WATCH, records.where(~is_malformed))
        warehouse.append(MARKET_SHEET_QUARANTINE, records.where(is_malformed), label)

    stream_name = landing.stream_name("downloads", folder)
    run_until_caught_up(
        landing.read_sheet_stream(warehouse, folder),
        warehouse,
        stream_name,
        process_batch,
    )
    return warehouse.read_or_empty(
        MARKET_SHEET_QUARANTINE, like=warehouse.read(MARKET_WATCH)
    )


def import_documents(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    table: str,
    folder: str,
) -> DataFrame:
    """Upsert JSON documents, such as edited companies or broker aliases, into a source table by its key."""
    targets = {target.name: target for target in SOURCE_TABLES if target.key}
    if table not in targets:
        raise ValueError(f"documents can be imported into {', '.join(targets)}")
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    warehouse.replace(
        targets[table], imports.read_documents(spark, folder, targets[table])
    )
    return warehouse.read(targets[table])


def compact_tables(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    max_versions: int = 16,
) -> DataFrame:
    """Compact the versions accumulated by appends and upserts, and return each table's oldest version still in use.

    Run only while no other job is writing to the warehouse. Nothing is deleted: the ``rows`` and ``kept`` folders of
    older versions may be removed once no reader has them open.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    oldest_versions = []
    for table in warehouse.written_tables():
        version_counts = Counter(
            part.folder for part in warehouse.contents(table).parts
        )
        if max(version_counts.values(), default=0) > max_versions:
            compact = (
                revisions.fold
                if revisions.REVISION_COLUMN in warehouse.read(table).columns
                else Warehouse.compact
            )
            compact(warehouse, table)
        oldest_versions.append(
            (
                table.name,
                min(
                    (part.version for part in warehouse.contents(table).parts),
                    default=None,
                ),
            )
        )
    return spark.createDataFrame(
        oldest_versions, "table string, oldest_version_in_use int"
    )
