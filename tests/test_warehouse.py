from pathlib import Path

import pytest

from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.tables import TRADES
from tallyhouse.sources.warehouse import Table, Warehouse
from tests.rows import day, make_trade
from tests.support import tuples

UNDATED_TABLE = Table("plain", key=("symbol", "on"))
DATED_TABLE = Table("dated", key=("symbol", "on"), dated_by="on")
DAILY_PARTITIONED_TABLE = Table(
    "daily", key=("symbol", "on"), dated_by="on", daily_folders=True
)
MUTABLE_DATE_TABLE = Table("movable", key=("symbol",), dated_by="on")


@pytest.fixture
def warehouse(spark, make_data, warehouse_dir):
    return Warehouse(
        spark,
        make_data(trades=[make_trade(1, "a", "b"), make_trade(2, "a", "b")]),
        warehouse_dir,
    )


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(
        [(symbol, day(day_num), value) for symbol, day_num, value in records],
        "symbol string, on date, v int",
    )


def values(df):
    return [value for (value,) in tuples(df.select("v"))]


@pytest.mark.parametrize(
    "table",
    [UNDATED_TABLE, DATED_TABLE, DAILY_PARTITIONED_TABLE],
    ids=lambda table: table.name,
)
def test_replace_delete_and_compact(warehouse, rows, table):
    warehouse.replace(
        table, rows(("a", 1, 1), ("a", 1, 2), ("a", 40, 3), ("b", 1, 4), (None, 1, 5))
    )
    snapshot_df = warehouse.read(table)
    warehouse.replace(table, rows(("a", 1, 6), (None, 1, 7)))
    warehouse.append(table, rows(("a", 1, 8)))
    warehouse.append_missing(table, rows(("b", 1, 0), ("c", 1, 9)))
    assert values(warehouse.read(table)) == [3, 4, 6, 7, 8, 9]
    assert values(warehouse.read(table, after_version=2)) == [8, 9]

    warehouse.replace(
        table, rows(("a", 2, 10)), scope=rows(("a", 0, 0)).select("symbol")
    )
    warehouse.replace(table, rows(), scope=rows(("b", 1, 0)).drop("v"))
    assert values(warehouse.read(table)) == [7, 9, 10]
    warehouse.compact(table)
    assert values(warehouse.read(table)) == [7, 9, 10]
    assert all("table_version=7" in path for path in warehouse.read(table).inputFiles())
    assert values(snapshot_df) == [1, 2, 3, 4, 5]


def test_read_scans_only_live_rows_and_write_rewrites_only_affected_partitions(
    spark, warehouse, rows
):
    warehouse.replace(DATED_TABLE, rows(("a", 1, 0), ("b", 1, 20), ("a", 40, 30)))
    unaffected_files = warehouse.read(DATED_TABLE, [day(40)]).inputFiles()
    for value in range(1, 11):
        warehouse.replace(DATED_TABLE, rows(("a", 1, value)))
    live_df = warehouse.read(DATED_TABLE)
    assert (
        values(live_df)
        == values(spark.read.parquet(*live_df.inputFiles()))
        == [10, 20, 30]
    )
    assert "Join" not in live_df._jdf.queryExecution().executedPlan().toString()
    assert warehouse.read(DATED_TABLE, [day(40)]).inputFiles() == unaffected_files


def test_row_can_change_partition_when_date_is_not_in_key(warehouse, rows):
    warehouse.replace(
        MUTABLE_DATE_TABLE,
        rows(("a", 1, 1), (None, 40, 2), ("b", 70, 3), ("c", 100, 4), ("d", 1, 5)),
    )
    unaffected_files = warehouse.read(MUTABLE_DATE_TABLE, [day(100)]).inputFiles()
    warehouse.replace(
        MUTABLE_DATE_TABLE,
        rows(("a", 130, 6), (None, 130, 7)),
        scope=rows(("b", 0, 0)).select("symbol"),
    )
    assert values(warehouse.read(MUTABLE_DATE_TABLE)) == [4, 5, 6, 7]
    assert (
        warehouse.read(MUTABLE_DATE_TABLE, [day(100)]).inputFiles() == unaffected_files
    )


def test_read_filters_dated_table_by_day(warehouse, rows):
    warehouse.replace(DATED_TABLE, rows(("a", 1, 1), ("a", 40, 2), ("a", 41, 3)))
    warehouse.replace(DATED_TABLE, rows(("a", 40, 4)))
    assert values(warehouse.read(DATED_TABLE, [day(40)])) == [4]
    with pytest.raises(ValueError, match="not dated"):
        warehouse.read(UNDATED_TABLE, [day(40)])


def test_uncommitted_write_is_not_visible(warehouse, rows, stop_before_commit):
    warehouse.append(UNDATED_TABLE, rows(("a", 1, 1)))
    stop_before_commit("plain")
    with pytest.raises(InterruptedError):
        warehouse.overwrite(UNDATED_TABLE, rows(("a", 1, 2)))
    warehouse.append(UNDATED_TABLE, rows(("a", 1, 3)))
    assert values(warehouse.read(UNDATED_TABLE)) == [1, 3]


def test_append_is_idempotent_per_label(warehouse, rows):
    for value in (1, 2):
        warehouse.append(UNDATED_TABLE, rows(("a", 1, value)), label="batch-0")
    assert values(warehouse.read(UNDATED_TABLE)) == [1]


def test_empty_table_preserves_schema(warehouse, rows):
    warehouse.overwrite(DATED_TABLE, rows())
    assert (
        warehouse.read(DATED_TABLE).dtypes == rows().dtypes
        and warehouse.read(DATED_TABLE).isEmpty()
    )


def test_replace_does_not_modify_source_files(warehouse):
    source_bytes = Path(warehouse.data_dir, "trades.parquet").read_bytes()
    first_day_df = warehouse.read(TRADES, [day(1)])
    warehouse.replace(
        TRADES, first_day_df.withColumn("volume", first_day_df.volume * 2)
    )
    assert tuples(warehouse.read(TRADES).select("trade_date", "volume")) == [
        (day(1), 20),
        (day(2), 10),
    ]
    assert Path(warehouse.data_dir, "trades.parquet").read_bytes() == source_bytes


def test_intermediate_results_and_default_warehouse_use_checkpoint_dir(spark, rows):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(rows(("a", 1, 1))).inputFiles()
    )
    assert Warehouse(spark, "unused").root.path.startswith(checkpoint_dir)


def test_scratch_scope_removes_only_its_own_intermediate_results(spark, rows):
    unscoped_df = materialize(rows(("a", 1, 1)))
    with scratch_scope():
        (scoped_df,) = run_concurrently(spark, lambda: materialize(unscoped_df))
    assert not any(
        Path(path.removeprefix("file://")).exists() for path in scoped_df.inputFiles()
    )
    assert values(unscoped_df) == [1]
