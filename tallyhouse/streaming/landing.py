"""Checkpointed ingestion from landing directories. Each file is read once, by the first run that discovers it."""

import zlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources import imports
from tallyhouse.sources.warehouse import Table, Warehouse
from tallyhouse.streaming.arrivals import create_file_stream_reader, run_until_caught_up

FILES_PER_BATCH = 1000


def stream_name(prefix: str, folder: str) -> str:
    """Build a stream name from a hash of the path, so that each directory has its own checkpoint."""
    return f"{prefix}_{zlib.crc32(folder.rstrip('/').encode()):08x}"


def read_sheet_stream(
    warehouse: Warehouse, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the CSV lines of the market sheets in a landing directory."""
    reader = create_file_stream_reader(warehouse.spark).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return imports.read_sheet_lines(reader, folder)


def land_new_files(warehouse: Warehouse, folder: str, table: Table) -> None:
    """Append the files that have arrived in ``folder`` since the last call to a landing table."""
    name = stream_name(table.name, folder)
    with _small_file_settings(warehouse.spark):
        files_df = imports.landed_files(
            create_file_stream_reader(warehouse.spark), folder
        )
        run_until_caught_up(
            files_df,
            warehouse,
            name,
            lambda batch, label: warehouse.append(table, batch, label),
        )


@contextmanager
def _small_file_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily tune the session for reading many small files.

    By default, Spark starts one task per listed path and one per 32 files, however small they are. There are no reader
    options for this, so the session config is overridden while the block runs. The settings affect only performance.
    """
    overrides = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            4 * spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": "128k",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
