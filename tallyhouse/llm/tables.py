"""Read corpus tables and locate tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``, which can be on any file system that Spark supports."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.

    Only the driver needs access to the file.
    """
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
