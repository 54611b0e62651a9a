import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyhouse.llm import jobs, near_duplicates, sketches
from tallyhouse.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from tallyhouse.llm.sketches import SimilarityConfig
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    make_documents_df_from_bytes,
    words,
)
from tests.support import assert_same_rows, load, settings, tuples


def reference_near_duplicates(
    docs: list[tuple[int, str | None]], shingle_size: int
) -> list[tuple]:
    shingle_sets = {}
    inverted_index = defaultdict(list)
    classes = {}
    for doc_id, text in docs:
        tokens = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingles = (
            {
                tuple(tokens[i : i + shingle_size])
                for i in range(max(len(tokens) - shingle_size + 1, 1))
            }
            if tokens
            else set()
        )
        shingle_sets[doc_id], classes[doc_id] = shingles, {doc_id}
        for other_id, overlap in Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        ).items():
            if (
                100 * overlap
                >= 80 * (len(shingles) + len(shingle_sets[other_id]) - overlap)
                and other_id not in classes[doc_id]
            ):
                merged = classes[doc_id] | classes[other_id]
                classes.update(dict.fromkeys(merged, merged))
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(classes[doc_id]),
            min(classes[doc_id]) == doc_id,
        )
        for doc_id in shingle_sets
    ]


def replace_random_words(
    original: list[str], n_edits: int, rng: random.Random
) -> list[str]:
    edit_positions = set(rng.sample(range(len(original)), n_edits))
    return [
        f"edit{rng.random()}" if i in edit_positions else word
        for i, word in enumerate(original)
    ]


def test_classes_match_brute_force_with_small_tiles_and_no_broadcast(
    spark, monkeypatch
):
    rng = random.Random(0)
    numbers = [str(n) for n in range(103)]
    chain = [words(2, 120)]
    for _ in range(25):
        chain.append(replace_random_words(chain[-1], 2, rng))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "A b",
        "a\tB",
        "É b",
        "é b",
        *[prose(3)] * 150,
        *map(" ".join, chain),
    ]
    texts += [
        " ".join(replace_random_words(words(1, 100), rng.randrange(1, 6), rng))
        for _ in range(200)
    ]
    texts += [
        " ".join(replace_random_words(words(4, 30_000), n_edits, rng))
        for n_edits in (0, 800, 950)
    ]
    texts += [f"{prose(5, 60)} {prose(100 + n, 12)}" for n in range(60)]
    texts += [" ".join(numbers), " ".join(numbers[:83]), " ".join(numbers[21:])]
    rng.shuffle(texts)
    monkeypatch.setattr(near_duplicates, "MAX_FILTER_BITS", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = near_duplicate_classes(
            make_documents_df(spark, texts, "digest", "node", "kept"),
            SimilarityConfig(4),
            block_rows=16,
        )
        assert_same_rows(
            result_df, reference_near_duplicates(list(enumerate(texts)), 4)
        )


def test_frequent_passage_avoids_tiling_without_missing_duplicates(spark, monkeypatch):
    tiled_bucket_counts = []
    original_outsider_tiles = near_duplicates._outsider_tiles

    def spy_outsider_tiles(mixed_buckets, *args):
        tiled_bucket_counts.append(mixed_buckets.where("outsiders > 16").count())
        return original_outsider_tiles(mixed_buckets, *args)

    monkeypatch.setattr(near_duplicates, "_outsider_tiles", spy_outsider_tiles)
    texts = [f"{prose(0, 60)} {prose(n, 14)}" for n in range(1, 400)]
    texts += [f"{text} again" for text in texts[:40]]
    result_df = near_duplicate_classes(make_documents_df(spark, texts), block_rows=16)
    assert_same_rows(result_df, reference_near_duplicates(list(enumerate(texts)), 5))
    assert tiled_bucket_counts == [0]


def test_verifies_templated_pages_without_shuffling_text_per_pair(spark, monkeypatch):
    row_counts = []
    original_meet = near_duplicates._meet
    rng = random.Random(0)
    template = words(0, 1000)
    monkeypatch.setattr(
        near_duplicates,
        "_meet",
        lambda df, config: row_counts.append(df.count()) or original_meet(df, config),
    )
    texts = [" ".join(replace_random_words(template, 14, rng)) for _ in range(160)]
    expected = reference_near_duplicates(list(enumerate(texts)), 5)
    assert_same_rows(near_duplicate_classes(make_documents_df(spark, texts)), expected)
    assert (
        1
        < sum(is_kept for *_, is_kept in expected)
        < len(texts)
        < row_counts[0]
        < 10 * len(texts)
    )


def test_shingle_sets_are_exact_across_chunks_and_reindexing(monkeypatch):
    monkeypatch.setattr(sketches, "CHARS_AT_ONCE", 50)
    rng = random.Random(0)
    unique_tokens = [str(n) for n in range(9000)]
    token_lists = [
        unique_tokens,
        replace_random_words(unique_tokens, 300, rng),
        ["1", "2"],
        [],
        ["1", "2"],
        ["1"],
        ["1"] * 40,
    ]
    expected = [
        {tuple(tokens[i : i + 9]) for i in range(max(len(tokens) - 8, 1))} - {()}
        for tokens in token_lists
    ]
    actual = [
        set(shingles.tolist())
        for shingles in SimilarityConfig(9).shingle_sets(
            " \n".join(tokens) for tokens in token_lists
        )
    ]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_peak_memory_is_a_small_multiple_of_long_text_size():
    config = SimilarityConfig()
    text = prose(0, 400_000)
    tracemalloc.start()
    assert config.summarizer()(text)[0] > 399_000 and config.links(text, text)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 7 * 2 * len(text)


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    docs = make_documents_df_from_bytes(
        spark,
        [prose(0).encode() + suffix for suffix in (b" caf\xe9", b" \xff caf\xe9")],
    )
    assert tuples(near_duplicate_classes(docs)) == [(0, 57, 0, True), (1, 58, 0, False)]


def test_keeps_one_row_per_class_with_null_or_duplicate_ids(spark):
    rows = [
        (7, prose(0)),
        (7, prose(0)),
        (9, prose(0) + " more"),
        (None, prose(0)),
        (None, prose(1)),
        (None, prose(1)),
    ]
    rows += [(7, prose(2)), (3, None), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr(
        "*", "1 AS leads", "2 AS row"
    )
    assert tuples(drop_near_duplicates(docs)) == tuples(
        (*rows[n], 1, 2) for n in (0, 4, 6, 7, 8, 9)
    )


def test_keeps_smallest_id_among_many_duplicates_without_broadcast(spark, monkeypatch):
    rows = [(doc_id, prose(0)) for doc_id in (*range(5, 200), 9, 9, None)]
    rows += [
        (1, prose(1)),
        (1, prose(1)),
        (2, prose(1)),
        (None, prose(2)),
        (3, prose(2) + " more"),
        (4, prose(3)),
    ]
    monkeypatch.setattr(near_duplicates, "MAX_FILTER_BITS", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated = tuples(
            drop_near_duplicates(
                spark.createDataFrame(rows, "doc_id bigint, text string")
            )
        )
    assert deduplicated == [
        (1, prose(1)),
        (3, prose(2) + " more"),
        (4, prose(3)),
        (5, prose(0)),
    ]


@pytest.mark.parametrize(
    "length, standard_error", [(60, 0.006), (600, 0.006), (9000, 0.013)]
)
def test_sketches_estimate_high_similarities_without_false_negatives(
    length, standard_error
):
    config = SimilarityConfig(1)
    rng = random.Random(length)
    errors = []
    summarize = config.summarizer()
    for trial in range(150):
        original = [f"{trial}-{n}" for n in range(length)]
        n_edits = rng.randrange(length // 4)
        pair = summarize(" ".join(original)), summarize(
            " ".join(replace_random_words(original, n_edits, rng))
        )
        (size, bands, sketch), (other_size, other_bands, other_sketch) = pair
        hamming_distance = np.array(
            [(int.from_bytes(sketch) ^ int.from_bytes(other_sketch)).bit_count()]
        )
        sizes = np.array([[size], [other_size]])
        similarity = (length - n_edits) / (length + n_edits)
        if similarity >= 0.8:
            assert (
                config.may_link(hamming_distance, sizes)[0]
                and (bands == other_bands).any()
            )
            errors.append(config.estimate(hamming_distance, sizes)[0] - similarity)
        elif similarity < 0.65:
            assert not config.may_link(hamming_distance, sizes)[0]
    assert np.sqrt(np.mean(np.square(errors))) < standard_error


def test_job_matches_brute_force(spark, data_dir):
    docs = [(doc["doc_id"], doc["text"]) for doc in load(data_dir, "documents")]
    assert_same_rows(
        jobs.duplicate_classes(spark, data_dir), reference_near_duplicates(docs, 4)
    )
