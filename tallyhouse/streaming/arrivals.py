"""Helpers for streaming from an inbox directory and backfilling streams from stored history."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tallyhouse.sources.folders import Folder
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.warehouse import VERSION_COLUMN, Table, Warehouse

BatchHandler = Callable[[DataFrame, str], None]

BACKFILL_BATCHES = 3


@dataclass(frozen=True)
class StreamSpec:
    """A stream's source table, arrival-time column, batch handler and optional stateful step run before the handler."""

    name: str
    table: Table
    arrival_time: str
    handle: BatchHandler
    stateful: Callable[[DataFrame], DataFrame] | None = None


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a reader for new files of any age. By default, Spark skips files over a week older than the newest."""
    return spark.readStream.option("maxFileAge", "36500d")


def read_inbox(spark: SparkSession, inbox: str, table: Table) -> DataFrame:
    """Stream the Parquet files in ``inbox`` using a source table's schema."""
    return create_file_stream_reader(spark).schema(table.schema).parquet(inbox)


def read_appends(warehouse: Warehouse, table: Table) -> DataFrame:
    """Stream the rows that an upstream query has appended to a table. That query must not be running.

    Only labelled commits are read, which excludes files from failed writes and copies made by compaction.
    """
    append_versions = {
        commit.version for commit in warehouse.commits(table) if commit.label
    }
    latest_version = max(append_versions, default=0)
    version_col = col(VERSION_COLUMN)
    reader = create_file_stream_reader(warehouse.spark).schema(
        warehouse.read(table).withColumn(VERSION_COLUMN, lit(0)).schema
    )
    df = reader.parquet(
        (warehouse.root / table.name / "rows").path, recursiveFileLookup=True
    )
    return df.where(
        (version_col <= latest_version)
        & ~version_col.isin(list(set(range(latest_version)) - append_versions))
    ).drop(VERSION_COLUMN)


def create_warehouse_writer(
    stream_df: DataFrame, warehouse: Warehouse, name: str, handler: BatchHandler
) -> DataStreamWriter:
    """Create a writer that passes each batch and its commit label to ``handler``. Set a trigger and start it."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch, f"{name}-{batch_id}")

    checkpoint = warehouse.root / "streams" / name / "checkpoint"
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint.path)
        .foreachBatch(process_batch)
    )


def run_until_caught_up(
    stream_df: DataFrame, warehouse: Warehouse, name: str, handler: BatchHandler
) -> None:
    """Run a stream through ``create_warehouse_writer`` until all available data has been processed."""
    create_warehouse_writer(stream_df, warehouse, name, handler).trigger(
        availableNow=True
    ).start().awaitTermination()


def catch_up(
    warehouse: Warehouse,
    spec: StreamSpec,
    inbox: str | None = None,
    num_batches: int = BACKFILL_BATCHES,
) -> None:
    """Process the files added to ``inbox`` since the stream last ran, then stop.

    Without an inbox, the stream is backfilled: the stored table is split by arrival time into ``num_batches`` roughly
    equal batches, which are written in order to ``streams/<name>/inbox`` in the warehouse, and the stream restarts
    from its checkpoint for each. A checkpoint is tied to one inbox, so files that arrive after a backfill must go to
    that directory too. Subsequent backfills write only the rows missing from the inbox.
    """
    inbox_path = inbox or (warehouse.root / "streams" / spec.name / "inbox").path

    def run_stream() -> None:
        df = read_inbox(warehouse.spark, inbox_path, spec.table)
        run_until_caught_up(
            spec.stateful(df) if spec.stateful else df,
            warehouse,
            spec.name,
            spec.handle,
        )

    if inbox:
        run_stream()
        return
    pending_df = warehouse.read(spec.table)
    if Folder(warehouse.spark, inbox_path).names():
        run_stream()
        inbox_df = warehouse.spark.read.schema(spec.table.schema).parquet(inbox_path)
        pending_df = materialize(pending_df.exceptAll(inbox_df))
    for batch in split_by_time(pending_df, spec.arrival_time, num_batches):
        batch.write.mode("append").parquet(inbox_path)
        run_stream()


def split_by_time(df: DataFrame, time_col: str, num_splits: int) -> list[DataFrame]:
    """Split ``df`` into at most ``num_splits`` consecutive time ranges with similar row counts. Ties stay together."""
    quantiles = percentile_approx(
        time_col, [index / num_splits for index in range(num_splits)]
    ).cast("array<string>")
    boundaries = sorted(set(df.select(quantiles).first()[0] or []))[1:]
    splits = []
    for boundary in boundaries:
        is_earlier = col(time_col) < lit(boundary).cast("timestamp_ntz")
        splits.append(df.where(is_earlier))
        df = df.where(~is_earlier)
    return [*splits, df]
