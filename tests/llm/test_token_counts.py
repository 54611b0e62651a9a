import random
from collections import Counter

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tallyhouse.llm import jobs
from tallyhouse.llm.tables import BYTE_RANKS, resolve_tokenizer_file
from tallyhouse.llm.token_counts import count_field_tokens, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    get_physical_plan,
    prose,
)
from tests.support import load

SECTIONED_DOCS_SCHEMA = "doc_id int, text string, sections array<struct<name: string, start: int, end: int>>"


@pytest.fixture(scope="module")
def other_library():
    """Return a Hugging Face reference tokenizer that uses the same vocabulary and reports its own offsets."""
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file("byte_bpe_50k.json")))
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    return tokenizer


def reference_section_token_counts(offsets, bounds, rule):
    counts = Counter()
    crossing_counts = Counter()
    shares = Counter()
    for start, end in offsets:
        overlaps = Counter(
            i
            for pos in range(start, end)
            for i, (a, b) in enumerate(bounds)
            if a <= pos < b
        )
        if overlaps:
            section = {
                "first": min(overlaps),
                "last": max(overlaps),
                "largest_overlap": overlaps.most_common(1)[0][0],
            }[rule]
            counts[section] += 1
            crossing_counts[section] += len(overlaps) > 1
            shares.update({i: size / overlaps.total() for i, size in overlaps.items()})
    return [
        (counts[i], crossing_counts[i], pytest.approx(shares[i]))
        for i in range(len(bounds))
    ]


@pytest.mark.parametrize("rule", ["largest_overlap", "first", "last"])
def test_assignment_rules_match_character_level_reference(spark, other_library, rule):
    rng, rows = random.Random(1), []
    for doc_id in range(150):
        text = "".join(
            rng.choices(
                [
                    "the",
                    " international",
                    " ",
                    "\n\n",
                    "é",
                    "😀",
                    "<|endoftext|>",
                    "'s",
                ],
                k=12,
            )
        )
        boundaries = sorted(rng.choices(range(len(text) + 1), k=14))
        rows.append(
            (
                doc_id,
                text,
                [
                    ("part", a, b)
                    for a, b in zip(boundaries, boundaries[1:])
                    if rng.random() < 0.8
                ],
            )
        )
    docs_df = spark.createDataFrame(rows, SECTIONED_DOCS_SCHEMA)
    counts_df = count_tokens(
        docs_df, resolve_tokenizer_file(BYTE_RANKS), col("sections"), rule=rule
    )
    for (_, text, sections), row in zip(rows, collect_sorted(counts_df), strict=True):
        offsets = other_library.encode(text).offsets
        actual = [
            (section["n_tokens"], section["n_crossing"], section["token_share"])
            for section in row["sections"]
        ]
        assert actual == reference_section_token_counts(
            offsets, [section[1:] for section in sections], rule
        )
        assert (
            row["n_tokens"]
            == len(offsets)
            == row["n_unassigned"] + sum(count for count, _, _ in actual)
        )


def test_line_token_counts_sum_to_total_for_edge_case_and_long_texts(
    spark, other_library
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n\n\nb\n",
        "x",
        prose(0, 50_000),
        *(" " * n + "x" for n in (256, 257, 258, 513, 1_100_000)),
    ]
    counts_df = count_tokens(
        make_documents_df(spark, texts, "n_tokens", "sections"),
        resolve_tokenizer_file(BYTE_RANKS),
    )
    assert "Exchange" not in get_physical_plan(counts_df)
    for row in collect_sorted(counts_df):
        text = row["text"] or ""
        assert (
            "".join(text[line["start"] : line["end"]] for line in row["sections"])
            == text
        )
        assert (
            sum(line["n_tokens"] for line in row["sections"])
            == row["n_tokens"]
            == len(other_library.encode(text))
        )


def test_handles_null_unordered_and_overlapping_sections(spark):
    malformed_sections = [
        ("c", 6, None),
        None,
        ("a", None, 7),
        ("b", 2, 4),
        ("d", 50, 99),
    ]
    docs_df = spark.createDataFrame(
        [(0, "one two three", malformed_sections), (1, "one two", None)],
        SECTIONED_DOCS_SCHEMA,
    )
    first, second = collect_sorted(
        count_tokens(docs_df, resolve_tokenizer_file(BYTE_RANKS), col("sections"))
    )
    expected = [("a", 0, 7, 2), ("b", 7, 7, 0), ("c", 7, 13, 1), ("d", 13, 13, 0)]
    assert [tuple(section.values())[:4] for section in first["sections"]] == expected
    assert (second["sections"], second["n_unassigned"]) == ([], 2)


def test_token_spanning_two_fields_is_counted_once(spark):
    df = spark.createDataFrame(
        [(0, "the inter", None, "national")], "doc_id int, a string, b string, c string"
    )
    (row,) = collect_sorted(
        count_field_tokens(
            df, resolve_tokenizer_file(BYTE_RANKS), ["a", "b", "c"], separator=""
        )
    )
    actual = [
        (field["name"], field["n_tokens"], field["n_crossing"])
        for field in row["sections"]
    ]
    assert actual == [("a", 1, 0), ("b", 0, 0), ("c", 1, 1)]


def test_line_token_counts_job_matches_document_totals(spark, data_dir, other_library):
    totals = Counter()
    for row in collect_sorted(jobs.line_token_counts(spark, data_dir)):
        totals[row["doc_id"]] += row["n_tokens"]
    docs = load(data_dir, "documents")
    assert totals == {
        doc["doc_id"]: len(other_library.encode(doc["text"] or "")) for doc in docs
    }
