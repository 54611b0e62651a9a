import math

import numpy as np
import pytest

from tallyhouse.llm import jobs, similar_vectors
from tallyhouse.llm.cosine import (
    VectorBlock,
    may_link,
    pack_leading_coordinates,
    normalize_rows,
)
from tallyhouse.llm.similar_vectors import (
    TILE_KEY,
    Spectrum,
    compute_principal_axes,
    similar_vector_classes,
)
from tests.llm.corpus import run_duckdb_query
from tests.support import assert_same_rows, tuples

SCHEMA = "vec_id bigint, embedding array<double>"


def reference_similar_vectors(vectors: np.ndarray, threshold: float) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    ids = np.arange(len(vectors))
    labels = ids
    while (
        (new_labels := np.where(adjacency, labels, len(ids)).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return list(
        zip(
            *(
                column.tolist()
                for column in (ids, adjacency.sum(axis=1) - 1, labels, labels == ids)
            )
        )
    )


def table(spark, vectors: np.ndarray):
    return spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)


@pytest.fixture
def compared(monkeypatch):
    """Record the tile count and output row count of each `_compare` call."""
    counts = []
    original_compare = similar_vectors._compare

    def spy_compare(tiles, *args):
        counts.extend(
            [
                tiles.select(*TILE_KEY).distinct().count(),
                original_compare(tiles, *args).count(),
            ]
        )
        return original_compare(tiles, *args)

    monkeypatch.setattr(similar_vectors, "_compare", spy_compare)
    return counts


@pytest.mark.parametrize(
    "size, threshold, block_rows", [(70, 0.95, 16_384), (70, 0.9, 300), (5, 0.99, 100)]
)
def test_classes_match_brute_force_near_threshold(spark, size, threshold, block_rows):
    rng = np.random.default_rng(size)
    centroids = rng.normal(size=(300, size))
    neighbors = centroids[rng.integers(60, size=900)] + rng.normal(
        size=(900, size)
    ) * math.sqrt(1 / threshold - 1)
    vectors = rng.permutation(
        np.concatenate(
            [
                centroids,
                neighbors,
                neighbors[:40],
                neighbors[:9] * 3,
                np.repeat(neighbors[:1], 500, 0),
            ]
        )
    )
    assert_same_rows(
        similar_vector_classes(table(spark, vectors), threshold, block_rows),
        reference_similar_vectors(vectors, threshold),
    )


def test_counts_links_in_dense_cluster_without_materializing_pairs(spark, compared):
    vectors = 1 + np.random.default_rng(0).normal(size=(1800, 20)) / 100
    assert tuples(
        similar_vector_classes(table(spark, vectors), block_rows=600)
    ) == reference_similar_vectors(vectors, 0.95)
    assert compared == [6, 3 * 1800]


@pytest.mark.parametrize("block_rows, n_screened", [(5000, 1), (1500, 3)])
def test_splits_tile_containing_dense_cluster(spark, compared, block_rows, n_screened):
    vectors = 1 + np.random.default_rng(0).normal(size=(1800, 20)) / 4
    assert tuples(
        similar_vector_classes(table(spark, vectors), block_rows=block_rows)
    ) == reference_similar_vectors(vectors, 0.95)
    assert compared[0] > n_screened


def test_prunes_tiles_for_distant_blocks(spark, compared):
    angles = np.linspace(0, math.pi, 400)
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    assert tuples(
        similar_vector_classes(table(spark, vectors), 0.9999, 20)
    ) == reference_similar_vectors(vectors, 0.9999)
    assert compared[0] < 60


def test_leading_principal_axes_prune_most_unrelated_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(400, 128)) * np.geomspace(0.001, 1, 128)
    vectors[399] = vectors[7] * 1.5
    block = VectorBlock(
        vectors,
        compute_principal_axes(
            table(spark, vectors).selectExpr("embedding AS vector")
        ).axes,
    )
    block.as_rows = block.as_rows[:1]
    assert [
        indices.tolist()
        for indices in block.hopeful(np.arange(200), np.arange(200, 400), 0.95)
    ] == [[7], [399]]


def test_shuffles_full_vectors_only_for_candidates(spark, monkeypatch):
    vectors = np.random.default_rng(0).normal(size=(3000, 64))
    vectors[-10:] = vectors[:10] + vectors[10:20] / 10
    row_counts = []
    original_compare = similar_vectors._compare

    def spy_compare(tiles, *args):
        row_counts.append(tiles.count())
        return original_compare(tiles, *args)

    monkeypatch.setattr(similar_vectors, "_compare", spy_compare)
    assert tuples(
        similar_vector_classes(table(spark, vectors), block_rows=300)
    ) == reference_similar_vectors(vectors, 0.95)
    assert 20 <= row_counts[0] < 30


@pytest.mark.parametrize("threshold", [-1.0, 0.5, 0.95, 0.9999, 1.0])
@pytest.mark.parametrize(
    "head_size, tail_scale", [(1, 1.0), (24, 1.0), (24, 0.01), (24, 0.0), (64, 1.0)]
)
def test_quantized_prefilter_keeps_pairs_exactly_at_threshold(
    threshold, head_size, tail_scale
):
    rng = np.random.default_rng(head_size)
    scales = np.where(np.arange(64) < head_size, 1, tail_scale)
    left = normalize_rows(rng.normal(size=(400, 64)) * scales)
    orthogonal = rng.normal(size=(400, 64)) * np.where(
        np.arange(400)[:, None] % 2, scales, 1
    )
    orthogonal = normalize_rows(
        orthogonal - left * (orthogonal * left).sum(axis=1, keepdims=True)
    )
    right = threshold * left + math.sqrt(1 - threshold**2) * orthogonal
    for pair in np.stack([left, right], axis=1):
        assert may_link(
            pack_leading_coordinates(pair[:, :head_size]), range(2), range(2), threshold
        ).all()


def test_head_size_grows_with_flatter_spectra_and_lower_thresholds():
    flat = np.full(256, 1 / 256)
    steep = 0.1 * 0.9 ** np.arange(256)
    cases = [(steep, 0.95), (flat, 0.99), (flat, 0.95), (flat, 0.5)]
    assert [
        Spectrum(np.eye(256), variance_ratios).head_size(threshold)
        for variance_ratios, threshold in cases
    ] == [16, 22, 104, 256]


def test_handles_edge_case_vectors_ids_and_column_collisions(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [3.0, None, 4.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    long_vector = [0.0] * 1500 + [1.0]
    valid_vectors = [
        [3.0, 4.0],
        [3e300, 4e300],
        [3e-300, 4e-300],
        [3.0, 4.0, 0.0],
        [4.0, 3.0],
        long_vector,
        [0.01, *long_vector[1:]],
    ]
    rows = [
        *enumerate(valid_vectors),
        (0, valid_vectors[0]),
        (None, valid_vectors[0]),
        (None, [-1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS kept", "2 AS vector", "3 AS digest"
    )
    expected = [(n, 5, 0, n == 0) for n in (None, 0, 0, 1, 2, 4)] + [
        (5, 1, 5, True),
        (6, 1, 5, False),
    ]
    expected += [(n, 0, n, True) for n in (None, 3, *range(10, 26))]
    assert_same_rows(similar_vector_classes(vectors_df), expected)
    assert similar_vector_classes(vectors_df.limit(0)).count() == 0


@pytest.mark.parametrize(
    "threshold, n_links", [(0.96, 1), (math.nextafter(0.96, 1), 0)]
)
def test_threshold_is_inclusive_in_double_precision(threshold, n_links):
    block = VectorBlock(np.array([[3, 4], [4, 3]], np.float32), np.eye(2))
    assert (
        sum(
            is_link.sum()
            for _, _, is_link in block.links(range(2), range(2), threshold)
        )
        == n_links
    )


def test_job_matches_reference_sql(spark, data_dir):
    expected = run_duckdb_query(
        data_dir, "embeddings", jobs.EMBEDDING_CLASSES_SQL.replace("0.95", "0.4")
    )
    assert not all(expected["kept"].to_pylist())
    assert_same_rows(jobs.embedding_classes(spark, data_dir, threshold=0.4), expected)
