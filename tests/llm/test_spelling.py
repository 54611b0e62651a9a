import random
import re
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import edits, jobs
from tallyhouse.llm.bloom import build_filters, passing
from tallyhouse.llm.edits import ShardingConfig
from tallyhouse.llm.spelling import count_words, group_variants, extract_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_documents_df_from_bytes,
)
from tests.support import assert_same_rows, load, tuples

VOCABULARY_SCHEMA = "word string, n bigint"


def is_within_one_edit(word: str, other: str) -> bool:
    shorter, longer = sorted((word, other), key=len)
    if len(longer) - len(shorter) > 1 or word == other:
        return False
    mismatch_index = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return (
        longer[mismatch_index + 1 :]
        == shorter[mismatch_index + (len(shorter) == len(longer)) :]
    )


def reference_spelling_corrections(
    counts: dict[str, int], min_frequency_ratio: int = 10
) -> list[tuple]:
    neighbors = {
        word: [other for other in counts if is_within_one_edit(word, other)]
        for word in counts
    }
    best = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    corrections = {
        word: form
        for word, form in best.items()
        if counts[form] >= min_frequency_ratio * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    empty, populated = build_filters(
        spark.range(50_000).selectExpr("1 AS filter", "id AS key"), [0, 24 * 50_000]
    )
    empty_hits, hits = (
        passing(bloom, np.arange(1_050_000, dtype=np.uint64))
        for bloom in (empty, populated)
    )
    assert not len(empty_hits)
    assert (
        hits[:50_000].tolist() == list(range(50_000)) and 0 < len(hits) - 50_000 < 200
    )


@pytest.mark.parametrize(
    "sharding",
    [ShardingConfig(), ShardingConfig(1, 60, 250)],
    ids=["default", "leaky_filters_in_passes"],
)
def test_group_variants_matches_brute_force_with_ties_and_chains(spark, sharding):
    rng = random.Random(0)
    words = ["".join(rng.choices("ab\0é￮😀", k=rng.randrange(6))) for _ in range(900)]
    words += [
        "a" * length + suffix for length in range(61, 67) for suffix in ("", "b", "c")
    ]
    counts = {word: 3 ** rng.randrange(9) for word in words}
    variants_df = group_variants(
        spark.createDataFrame(list(counts.items()), VOCABULARY_SCHEMA), 3, sharding
    )
    assert_same_rows(variants_df, reference_spelling_corrections(counts, 3))


def test_shuffles_only_bloom_positives_and_bounds_broadcast_size(spark, monkeypatch):
    rng = random.Random(1)
    probe_stats = []
    original_probe = edits._probe
    words = [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randrange(9, 11)))
        for _ in range(3000)
    ]
    words += [word[:-1] for word in words[:50]]

    def probe_spy(vocabulary, shards):
        positives_df = original_probe(vocabulary, shards)
        probe_stats.append(
            (sum(len(shard.bloom) for shard in shards), positives_df.count())
        )
        return positives_df

    monkeypatch.setattr(edits, "_probe", probe_spy)
    pairs_df = edits.find_single_edit_pairs(
        spark.createDataFrame(zip(words), "word string"), ShardingConfig(24, 500, 2000)
    )
    broadcast_sizes, positive_counts = zip(*probe_stats)
    assert pairs_df.count() == 50 and sum(positive_counts) < 150
    assert len(broadcast_sizes) == 2 and max(broadcast_sizes) < 1.1 * 3 * 2000


def test_group_variants_handles_long_chains_long_words_and_edge_case_rows(spark):
    long_word = "".join(random.Random(2).choices("xyz", k=300_000))
    counts = {"q" * n: 10**n for n in range(1, 19)} | {
        long_word: 50,
        long_word[:-9] + long_word[-8:]: 2,
        long_word[:-1] + "w": 6,
    }
    rows = [*counts.items(), (long_word, 10), (None, 5), ("qr", None), ("qs", 0)]
    vocabulary_df = spark.createDataFrame(rows, VOCABULARY_SCHEMA).selectExpr(
        "*", "1 AS form", "2 AS hash"
    )
    assert_same_rows(
        group_variants(vocabulary_df),
        reference_spelling_corrections(counts | {long_word: 60}),
    )
    assert group_variants(vocabulary_df.limit(0)).count() == 0


def test_extracts_whole_words_and_lowercases_only_ascii(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ÉCOLIERS, Écoliers; écoliers short short",
        "wordiest9wordiest",
        "lengthy " * 200_000,
    ]
    docs_df = make_documents_df(spark, texts, "word", "run").unionByName(
        make_documents_df_from_bytes(spark, [b"wordiest\xe9abc"] * 2), True
    )
    assert tuples(count_words(extract_words(docs_df))) == [
        ("lengthy", 200_000),
        ("wordiest", 4),
        ("Écoliers", 2),
    ]


def test_spelling_variants_job_matches_brute_force(spark, data_dir):
    texts = (
        row["text"].encode().lower().decode()
        for row in load(data_dir, "documents")
        if row["text"]
    )
    counts = Counter(
        word
        for text in texts
        for word in re.findall("[a-z\xc0-\xff]+", text)
        if len(word) >= 11
    )
    expected = reference_spelling_corrections(
        {word: n for word, n in counts.items() if n >= 2}
    )
    assert_same_rows(jobs.spelling_variants(spark, data_dir, min_length=11), expected)
