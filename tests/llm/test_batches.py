import pyarrow as pa
from pyspark.sql.functions import arrow_udf, col, rpad

from tallyhouse.llm.batches import (
    BATCH_BYTES,
    BATCH_SETTING,
    limit_arrow_batch_size,
    map_texts,
    rebatch_by_key,
)
from tests.support import settings


def test_arrow_batch_size_is_limited_unless_overridden_by_session(spark):
    def get_batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    docs_df = spark.range(100, numPartitions=1).select(
        rpad(col("id").cast("string"), 100_000, "x").alias("text")
    )

    def get_max_batch_bytes() -> int:
        limit_arrow_batch_size(spark)
        sizes_df = docs_df.select(
            map_texts(lambda: len, "int", "text"),
            arrow_udf(get_batch_bytes, "long")("text"),
        )
        lengths, sizes = zip(*sizes_df.collect())
        assert lengths == (100_000,) * 100
        return max(sizes)

    assert get_max_batch_bytes() < 1.1 * BATCH_BYTES
    with settings(spark, {BATCH_SETTING: "64m"}):
        assert get_max_batch_bytes() > 4 * BATCH_BYTES


def test_rebatch_by_key_does_not_split_groups():
    batches = (pa.record_batch({"key": keys}) for keys in ([1, 2], [2], [2, 3, 4], [5]))
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1],
        [2, 2, 2, 3],
        [4],
        [5],
    ]
