"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.folders import Folder, ScratchFolder

_scope: ContextVar[list[ScratchFolder]] = ContextVar("scratch_scope")


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """The folder that the cluster names in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to the checkpoint directory and read them back, so they are computed only once.

    Parquet is used instead of ``checkpoint()`` because downstream steps then benefit from column pruning, and are
    planned from the actual data size instead of an estimate that multiplies with every join.
    """
    spark = rows.sparkSession
    folder = ScratchFolder(get_checkpoint_folder(spark))
    _scope.get([]).append(folder)
    rows.write.mode("append").parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialised inside the block on exit. Intended for long-running applications."""
    folders = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()
