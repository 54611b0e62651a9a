import math
import random

import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.top_k import quantize, search
from tests.support import assert_same_rows, connect_duckdb, tuples

SPARSE_VECTOR_SCHEMA = "id bigint, weights map<bigint, bigint>"


def reference_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(w * vec.get(dim, 0) for dim, w in query.items()), vec_id)
            for vec_id, vec in candidates
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize(
    "largest, block_rows, k", [(2, 40, 7), (3000, 8192, 3), (10**8, 90, 500)]
)
def test_sparse_search_matches_brute_force_with_ties_and_duplicates(
    spark, largest, block_rows, k
):
    rng = random.Random(largest)
    vectors = [
        {rng.randrange(30) << 33: rng.randint(-largest, largest) for _ in range(n % 6)}
        for n in range(140)
    ]
    rows = list(enumerate(vectors + [vectors[5]] * 70, -20))
    queries_df, candidates_df = (
        spark.createDataFrame(data, SPARSE_VECTOR_SCHEMA) for data in (rows[::2], rows)
    )
    assert_same_rows(
        search(queries_df, candidates_df, k, block_rows),
        reference_top_k(rows[::2], rows, k),
    )


def test_drops_invalid_vectors_and_duplicate_rows(spark):
    vectors = [
        [0.5, -0.01],
        None,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [],
        [0.0, 0.0, 1.0],
        [1e30],
    ]
    rows = [
        (vec_id, vector, "clash")
        for vec_id, vector in [*enumerate(vectors), (0, vectors[0]), (None, [1.0])]
    ]
    sparse_df = quantize(
        spark.createDataFrame(
            rows, "vec_id int, embedding array<float>, weights string"
        ),
        64,
    )
    assert sorted(sparse_df.collect()) == [
        (0, {0: 32, 1: -1}),
        (5, {}),
        (6, {2: 64}),
        (7, {0: 2**63 - 1}),
    ]
    assert tuples(search(sparse_df.where("id = 0"), sparse_df, 20)) == [
        (0, 1, 7, 2**63 - 1),
        (0, 2, 5, 0),
        (0, 3, 6, 0),
    ]


def test_search_returns_no_rows_without_valid_query_candidate_pairs(spark):
    df = spark.createDataFrame(
        [(1, {1: 1}), (2, None), (3, {1: None})], SPARSE_VECTOR_SCHEMA
    )
    for queries_df, candidates_df in ((df, df), (df, df.limit(0)), (df.limit(0), df)):
        assert search(queries_df, candidates_df, 5).count() == 0


def test_nearest_vectors_job_matches_reference_sql(spark, data_dir):
    connection = connect_duckdb(data_dir)
    connection.execute(
        f"CREATE VIEW embeddings AS SELECT * FROM '{data_dir}/embeddings.parquet'"
    )
    assert_same_rows(
        jobs.nearest_vectors(spark, data_dir),
        connection.sql(jobs.NEAREST_VECTORS_SQL).to_arrow_table(),
    )
