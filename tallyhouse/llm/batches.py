"""Helpers for running NumPy code on full texts inside Spark tasks with bounded memory."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    inline,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * SLICE_BYTES


def sanitize_text(column: str | Column = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD so Python can decode the text."""
    return coalesce(make_valid_utf8(column), lit(""))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size unless it is already configured.

    Default batches hold tens of megabytes and are copied several times as they pass through Python.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def map_texts(
    make_row_fn: Callable[[], Callable[..., Any]],
    result_ddl: str,
    text_col: str | Column,
    *extra_cols: Column,
) -> Column:
    """Apply a function to each row's text and ``extra_cols``, returning a column of type ``result_ddl``.

    ``make_row_fn`` runs once per task and returns the per-row function. Rows are processed in slices of about one
    megabyte of text.
    """
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        row_fn = make_row_fn()
        for batch in batches:
            slice_ids = (
                np.cumsum(pc.binary_length(batch.field(0)).to_numpy(), dtype=np.int64)
                // SLICE_BYTES
            )
            for start, stop in pairwise(
                [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(batch)]
            ):
                columns = [column.to_pylist() for column in batch[start:stop].flatten()]
                yield pa.array(list(map(row_fn, *columns)), arrow_type)

    arguments = (
        column.alias(f"argument_{index}")
        for index, column in enumerate((sanitize_text(text_col), *extra_cols))
    )
    return arrow_udf(map_batches, result_type)(struct(*arguments))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any with the same names.

    Uses a generator to evaluate the struct exactly once. A projection would be inlined into every expression using it.
    """
    fields = inline(array(struct_col.alias("record")))
    passthrough_cols = df.drop(*df.select(fields).columns).columns
    return df.select(
        *(f"`{name.replace('`', '``')}`" for name in passthrough_cols), fields
    )


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group spans batches. The caller must bound the group size."""
    pending = None
    for batch in batches:
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        keys = combined[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield combined[:last_group_start]
        pending = combined[last_group_start:]
    if pending is not None:
        yield pending
