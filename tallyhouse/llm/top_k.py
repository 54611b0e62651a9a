"""Exact top-k inner product search with term-at-a-time scoring.

Queries and candidates are hash-partitioned into blocks of bounded size, and each block pair is one unit of work. Within
a pair, candidates are loaded into an inverted index, each query term adds its weighted postings to a dense score array,
and a partial sort selects the block's top k. Only those results are shuffled and merged per query.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    map_entries,
    map_from_entries,
    map_values,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
)

from tallyhouse.llm.arrays import expand_ranges, run_start_mask
from tallyhouse.sources.scratch import materialize

BLOCK_ROWS = 8192
QUERY_BATCH_SIZE = 64
INT64_INFO = np.iinfo(np.int64)

Postings = dict[int, tuple[np.ndarray, np.ndarray]]


def quantize(
    vectors: DataFrame,
    scale: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Quantize dense vectors into sparse rows: ``id`` and a ``weights`` map from index to non-zero floor(scale * x).

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are deduplicated after
    quantization. Weights are clamped to the int64 range.
    """
    is_finite = forall(vector_column, lambda x: F.abs(x) < math.inf)
    quantized = transform(vector_column, lambda x: floor(x.cast("double") * scale))
    df = vectors.where(col(id_column).isNotNull() & is_finite)
    df = df.select(
        col(id_column).cast("long").alias("id"), quantized.alias("whole")
    ).distinct()
    entries = transform(
        "whole", lambda weight, term: struct(term.alias("term"), weight.alias("weight"))
    )
    return df.select(
        "id",
        map_from_entries(F.filter(entries, lambda entry: entry["weight"] != 0)).alias(
            "weights"
        ),
    )


def search(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return up to ``k`` top candidates per query by inner product: ``query_id``, ``rank``, ``id`` and ``score``.

    Both inputs have an ``id`` and ``weights``, a map from integer terms to integer weights. Candidates with the query's
    id are excluded, those with no shared terms score 0, and ties go to the smaller id. Rows with a null id, map or
    weight are dropped. Queries with the same id are ranked together. Scores are clamped to the int64 range.
    ``block_rows`` trades task memory against row replication and does not affect the results.
    """
    queries, candidates = (
        materialize(_drop_incomplete_rows(df)) for df in (queries, candidates)
    )
    n_query_blocks, n_candidate_blocks = (
        max(math.ceil(df.count() / block_rows), 1) for df in (queries, candidates)
    )

    def group_by_block_pair(
        df: DataFrame,
        block_column: str,
        n_blocks: int,
        other_block_column: str,
        n_other_blocks: int,
    ):
        bucketed = df.withColumn(
            block_column, pmod(F.hash("id", map_entries("weights")), lit(n_blocks))
        )
        replicated = bucketed.withColumn(
            other_block_column, explode(sequence(lit(0), lit(n_other_blocks - 1)))
        )
        # Block pairs are compute-heavy for their size, so repartition explicitly to stop AQE from coalescing them.
        return replicated.repartition(n_partitions, "query_block", "block").groupBy(
            "query_block", "block"
        )

    def search_block_pair(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        hits = np.concatenate(
            [np.zeros((3, 0), np.int64), *_block_top_k(query_rows, candidate_rows, k)],
            axis=1,
        )
        return pa.table(list(hits), ["query_id", "id", "score"])

    n_partitions = 4 * min(
        n_query_blocks * n_candidate_blocks,
        4 * queries.sparkSession.sparkContext.defaultParallelism,
    )
    hits = (
        group_by_block_pair(
            queries, "query_block", n_query_blocks, "block", n_candidate_blocks
        )
        .cogroup(
            group_by_block_pair(
                candidates, "block", n_candidate_blocks, "query_block", n_query_blocks
            )
        )
        .applyInArrow(search_block_pair, "query_id long, id long, score long")
    )
    return hits.select("query_id", _rank_by_score().alias("rank"), "id", "score").where(
        col("rank") <= k
    )


def _drop_incomplete_rows(df: DataFrame) -> DataFrame:
    return (
        df.select("id", "weights")
        .dropna()
        .where(forall(map_values("weights"), isnotnull))
    )


def _rank_by_score() -> Column:
    return row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )


def _block_top_k(
    queries: pa.Table, candidates: pa.Table, k: int
) -> Iterator[np.ndarray]:
    candidates = candidates.sort_by("id")
    ids = candidates["id"].to_numpy()
    candidate_postings, max_candidate_norm = _build_inverted_index(candidates)
    for start in range(0, len(queries), QUERY_BATCH_SIZE):
        batch = queries.slice(start, QUERY_BATCH_SIZE)
        query_postings, max_query_norm = _build_inverted_index(batch)
        scores = np.zeros(
            (len(ids), len(batch)),
            _select_accumulator_dtype(max_candidate_norm * max_query_norm),
        )
        for term in query_postings.keys() & candidate_postings.keys():
            (candidate_idx, candidate_weights), (query_idx, query_weights) = (
                candidate_postings[term],
                query_postings[term],
            )
            dense_query_weights = np.zeros(len(batch), scores.dtype)
            dense_query_weights[query_idx] = query_weights.astype(scores.dtype)
            scores[candidate_idx] += np.multiply.outer(
                candidate_weights.astype(scores.dtype), dense_query_weights
            )
        if scores.dtype == object:
            scores = scores.clip(INT64_INFO.min, INT64_INFO.max).astype(np.int64)
        for query_id, query_scores in zip(
            batch["id"].to_pylist(), np.ascontiguousarray(scores.T)
        ):
            eligible_idx = np.flatnonzero(ids != query_id)
            top_idx = eligible_idx[_top_k_indices(query_scores[eligible_idx], k)]
            yield np.stack(
                [np.full(len(top_idx), query_id), ids[top_idx], query_scores[top_idx]]
            )


def _build_inverted_index(table: pa.Table) -> tuple[Postings, float]:
    """Return each term's posting list (row indices and weights) and the maximum row L2 norm (at least 1)."""
    weight_maps = table["weights"].combine_chunks()
    offsets = weight_maps.offsets.to_numpy()
    row_idx, entry_idx = expand_ranges(offsets[:-1], offsets[1:])
    order = np.argsort(weight_maps.keys.to_numpy()[entry_idx], kind="stable")
    row_idx = row_idx[order]
    terms = weight_maps.keys.to_numpy()[entry_idx[order]]
    weights = weight_maps.items.to_numpy()[entry_idx[order]]
    starts = np.flatnonzero(run_start_mask(terms))
    posting_lists = zip(np.split(row_idx, starts[1:]), np.split(weights, starts[1:]))
    max_norm = math.sqrt(
        np.bincount(row_idx, weights.astype(float) ** 2).max(initial=1)
    )
    return dict(zip(terms[starts].tolist(), posting_lists)), max_norm


def _select_accumulator_dtype(bound: float) -> type:
    """Return the narrowest dtype that fits every partial sum, given the product of the two norms as an upper bound."""
    return next(
        (
            dtype
            for dtype in (np.int16, np.int32, np.int64)
            if bound * 1.001 < np.iinfo(dtype).max
        ),
        object,
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the unsorted indices of the ``k`` highest scores, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    threshold = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > threshold), np.flatnonzero(scores == threshold)]
    )[:k]
