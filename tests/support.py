"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.tables import SOURCE_TABLES

Rows = DataFrame | pa.Table | Iterable[tuple]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the source tables registered as views."""
    connection = duckdb.connect()
    for table in SOURCE_TABLES:
        connection.execute(
            f"CREATE VIEW {table.name} AS SELECT * FROM '{data_dir}/{table.name}.parquet'"
        )
    return connection


def load(data_dir: str, table_name: str) -> list[dict]:
    """Read a source table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the source table's schema. Missing columns are null."""
    ddl = next(table.schema for table in SOURCE_TABLES if table.name == table_name)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(ddl))), path
    )


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all source tables to a directory. Tables omitted from ``tables`` are written empty."""
    for table_name, rows in (
        {table.name: [] for table in SOURCE_TABLES} | tables
    ).items():
        write_table(data_dir / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)


def tuples(rows: Rows) -> list[tuple]:
    """Convert rows to tuples and sort them deterministically."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    normalized_rows = [
        tuple(int(value) if isinstance(value, Decimal) else value for value in row)
        for row in rows
    ]
    return sorted(
        normalized_rows,
        key=lambda row: [(value is not None, _to_sortable(value)) for value in row],
    )


def _to_sortable(value):
    return repr(value) if isinstance(value, (list, dict)) else value


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that two results are equal as multisets, comparing floats within 1e-9 and other values exactly."""
    if isinstance(expected, pa.Table):
        assert list(actual.schema.names) == expected.column_names
    actual = tuples(actual)
    expected = tuples(expected)
    for got, wanted in zip(actual, expected):
        assert (
            got == wanted
            or len(got) == len(wanted)
            and all(map(_is_close, got, wanted))
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def count_rows_in_all_files(warehouse_dir: str, table_name: str) -> int:
    """Count rows across all Parquet files of a warehouse table, including superseded files."""
    return sum(
        pq.read_metadata(path).num_rows
        for path in Path(warehouse_dir, table_name).rglob("*.parquet")
    )
