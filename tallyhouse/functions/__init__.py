"""Column expressions. All use only Spark built-in functions and run in the JVM."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

ColumnLike = Column | str


def as_column(value: ColumnLike | int | float) -> Column:
    """Convert a value to a Column, treating a string as a column name and a number as a literal."""
    return col(value) if isinstance(value, str) else lit(value)


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]
