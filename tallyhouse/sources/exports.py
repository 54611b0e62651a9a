"""Export reports as CSV, JSON or Parquet for consumers outside Spark."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json
from pyspark.sql.types import ArrayType, MapType, StructType

from tallyhouse.sources.warehouse import Warehouse

# These options preserve leading and trailing whitespace, quotes, line breaks and the distinction between '' and null.
_WRITE_OPTIONS = {
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {"ignoreNullFields": False},
    "parquet": {},
}
_READ_OPTIONS = {
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "nullValue": "\0",
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
    "parquet": {},
}
FORMATS = tuple(_WRITE_OPTIONS)


def new_export_path(warehouse: Warehouse, name: str) -> str:
    """Return a unique export directory path in the warehouse."""
    return (warehouse.root / "exports" / f"{name}-{uuid.uuid4().hex}").path


def write_export(rows: DataFrame, path: str, file_format: str) -> None:
    """Write rows to a directory that must not exist yet. For CSV, nested columns are serialised as JSON."""
    if file_format == "csv":
        nested_cols = [
            field.name
            for field in rows.schema
            if isinstance(field.dataType, ArrayType | MapType | StructType)
        ]
        rows = rows.withColumns({name: to_json(name) for name in nested_cols})
    rows.write.format(file_format).options(**_WRITE_OPTIONS[file_format]).save(path)


def read_export(
    spark: SparkSession, path: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read an export back with the schema that it was written with."""
    return (
        spark.read.format(file_format)
        .schema(schema)
        .options(**_READ_OPTIONS[file_format])
        .load(path)
    )
