import random
import re

import numpy as np
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.arrays import mix64
from tallyhouse.llm.decontamination import drop_contaminated, find_leaks
from tallyhouse.llm.tiling import greedy_string_tiling
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    get_physical_plan,
    prose,
    words,
)
from tests.support import load

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_greedy_tiling(item: list, text: list, min_match: int) -> list[tuple]:
    item, text, tiles = list(item), list(text), []
    while True:
        best_match = 0, 0, 0
        for item_start in range(len(item)):
            for text_start in range(len(text)):
                pairs = [*zip(item[item_start:], text[text_start:]), (0, 1)]
                length = next(
                    n
                    for n, (left, right) in enumerate(pairs)
                    if left != right or left is None
                )
                best_match = max(best_match, (length, -item_start, -text_start))
        length, item_start, text_start = map(abs, best_match)
        if length < min_match:
            return tiles
        item[item_start : item_start + length] = text[
            text_start : text_start + length
        ] = [None] * length
        tiles.append((item_start, text_start, length))


def test_tiling_matches_brute_force_on_repetitive_sequences():
    rng = random.Random(0)
    for _ in range(400):
        alphabet, min_match = range(rng.randint(1, 4)), rng.randint(1, 4)
        item, text = (
            mix64(np.array(rng.choices(alphabet, k=rng.randrange(25)), np.uint64))
            for _ in range(2)
        )
        assert greedy_string_tiling(item, text, min_match) == reference_greedy_tiling(
            item.tolist(), text.tolist(), min_match
        )


@pytest.mark.parametrize("shard_words", [60, 1_000_000])
def test_seed_prefilter_has_no_false_negatives(spark, shard_words):
    rng = random.Random(1)
    items, texts = (
        [rng.choices("abc", k=rng.randint(1, max_len)) for _ in range(n)]
        for n, max_len in ((15, 20), (40, 30))
    )
    benchmark_df = spark.createDataFrame(
        [(n, " ".join(item)) for n, item in enumerate(items)], ITEMS_SCHEMA
    )
    results = collect_sorted(
        find_leaks(
            make_documents_df(spark, map(" ".join, texts)),
            benchmark_df,
            shard_words=shard_words,
        )
    )
    for text, row in zip(texts, results, strict=True):
        coverages = [
            sum(
                tile[2]
                for tile in reference_greedy_tiling(item, text, min(len(item), 4))
            )
            / len(item)
            for item in items
        ]
        expected = [
            (n, coverage) for n, coverage in enumerate(coverages) if coverage >= 0.5
        ]
        assert [
            (leak["item_id"], leak["coverage"]) for leak in row["leaks"]
        ] == expected


def test_detects_reordered_edited_and_embedded_items_and_keeps_clean_documents(spark):
    item = words(0, 40)
    reordered = " FILLER ".join(
        ", ".join(item[start : start + 5]).upper() for start in range(35, -1, -5)
    )
    edited = " ".join("other" if i % 8 == 7 else word for i, word in enumerate(item))
    contaminated = [
        f"😀 {' '.join(item)}.",
        reordered,
        edited,
        f"{prose(1, 200_000)} {' '.join(item)}",
        "la " * 100_000,
    ]
    clean = [*EDGE_CASE_TEXTS, prose(2), prose(2), " ".join(item[:10] * 9)]
    rows = [
        (1, " ".join(item)),
        (1, " ".join(item)),
        (2, None),
        (3, "?!"),
        (None, "la " * 500),
    ]
    docs_df = make_documents_df(spark, contaminated + clean, "leaks", "row")
    benchmark_df = spark.createDataFrame(rows, ITEMS_SCHEMA)

    leaks_per_doc = [
        row["leaks"] for row in collect_sorted(find_leaks(docs_df, benchmark_df))
    ]
    coverages = [[leak["coverage"] for leak in leaks] for leaks in leaks_per_doc]
    assert coverages == [[1], [1], [0.875], [1], [1]] + [[]] * len(clean)
    assert leaks_per_doc[0][0]["tiles"] == [
        {"start": 2, "end": len(contaminated[0]) - 1, "item_word": 0, "n_words": 40}
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert collect_sorted(clean_df) == collect_sorted(docs_df)[
        len(contaminated) :
    ] and "Exchange" not in get_physical_plan(clean_df)
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == docs_df.count()


def test_short_items_require_full_match_and_cjk_text_matches_by_character(spark):
    question = "长江流经哪些省份，最后注入哪片海域？"
    texts = [
        "So: Define HARMONIC mean.",
        "define harmonic; mean, or not",
        "define the harmonic mean",
    ]
    texts += [
        f"请回答{question}谢谢",
        "最后注入哪片海域以及长江流经哪些省份",
        "长江很长",
    ]
    benchmark_df = spark.createDataFrame(
        [(0, "Define harmonic mean"), (1, question)], ITEMS_SCHEMA
    )
    results = collect_sorted(find_leaks(make_documents_df(spark, texts), benchmark_df))
    assert [[leak["item_id"] for leak in row["leaks"]] for row in results] == [
        [0],
        [0],
        [],
        [1],
        [1],
        [],
    ]


def test_job_flags_documents_containing_benchmark_items(spark, data_dir):
    def normalize(text: str | None) -> str:
        return " ".join(re.findall(r"\w+", (text or "").casefold()))

    items = [normalize(item["text"]) for item in load(data_dir, "benchmark")]
    texts = {
        doc["doc_id"]: normalize(doc["text"]) for doc in load(data_dir, "documents")
    }
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = {
        row["doc_id"]
        for row in collect_sorted(jobs.benchmark_leaks(spark, data_dir))
        if row["contaminated"]
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(exact_match_ids)
    )
