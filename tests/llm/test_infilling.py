import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyhouse.llm import jobs
from tallyhouse.llm.boundaries import (
    CHUNK_SIZE,
    ArrayContainer,
    BitmapContainer,
    BoundarySet,
    RunContainer,
)
from tallyhouse.llm.infilling import (
    InfillingConfig,
    fill_in_middle,
    restore_text,
    find_unit_boundaries,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_duckdb_query,
    make_documents_df,
    collect_sorted,
    get_physical_plan,
    prose,
    make_documents_df_from_bytes,
)
from tests.support import assert_same_rows

UNIT_PATTERNS = {
    "code_point": r"(?s).",
    "word": r"(?a)\S+\s*|\s+",
    "line": r"[^\n]*\n|[^\n]+",
}
ADDED_COLUMNS = ("n", "form", "prefix_chars", "middle_chars", "output")


def reference_infilling(doc_id: int, text: str, config: InfillingConfig) -> tuple:
    units = re.findall(UNIT_PATTERNS[config.unit], text)
    digest = hashlib.sha256(f"{config.seed}:{doc_id}".encode())
    draws = [int(digest.hexdigest()[i : i + 8], 16) for i in range(0, 32, 8)]
    if (
        not text
        or any(marker in text for marker in config.markers)
        or draws[2] % 100 >= config.percent
    ):
        return len(units), "plain", None, None, text
    low, high = sorted(draw % (len(units) + 1) for draw in draws[:2])
    parts = ["".join(part) for part in (units[:low], units[high:], units[low:high])]
    form = "spm" if draws[3] % 100 < config.suffix_first_percent else "psm"
    marked_parts = {
        letter: marker + part
        for letter, marker, part in zip("psm", config.markers, parts)
    }
    return (
        len(units),
        form,
        len(parts[0]),
        len(parts[2]),
        "".join(map(marked_parts.get, form)),
    )


def test_select_returns_every_member_for_all_container_types():
    rng = np.random.default_rng(0)
    offsets = np.arange(CHUNK_SIZE)
    chunks = [
        rng.random(CHUNK_SIZE) < 0.01,
        offsets < 0,
        rng.random(CHUNK_SIZE) < 0.3,
        offsets % 900 < 70,
        offsets >= 0,
    ]
    chunks.append(rng.random(333) < 0.5)
    members = np.flatnonzero(np.concatenate(chunks))
    boundaries = BoundarySet(chunks)
    expected_types = [
        ArrayContainer,
        BitmapContainer,
        RunContainer,
        RunContainer,
        BitmapContainer,
    ]
    assert [type(container) for container in boundaries.containers] == expected_types
    assert [
        boundaries.select(rank) for rank in range(len(boundaries))
    ] == members.tolist()
    with pytest.raises(IndexError):
        boundaries.select(len(members))


@pytest.mark.parametrize(
    "size", [0, 1, CHUNK_SIZE - 1, CHUNK_SIZE, CHUNK_SIZE + 1, 2 * CHUNK_SIZE]
)
def test_boundaries_include_start_and_end_for_any_chunk_alignment(size):
    boundaries = find_unit_boundaries(b"x" * size, "line")
    assert [boundaries.select(rank) for rank in range(len(boundaries))] == sorted(
        {0, size}
    )


@pytest.mark.parametrize(
    "infilling",
    [
        InfillingConfig(),
        InfillingConfig("word", 100, 50, 7),
        InfillingConfig("line", markers=("«pre»", "«suf»", "«mid»")),
    ],
)
def test_examples_match_reference_and_round_trip(spark, infilling):
    rng = random.Random(0)
    fragments = ["a", "<", "P", "M>", "é", "中", "😀", " ", "\n", "́", "\0"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a <S> b",
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(400)),
    ]
    texts += [prose(1, 60_000, "de"), "中文\n" * 100_000, "x" * 300_000]
    examples = fill_in_middle(
        make_documents_df(spark, texts, "form", "n", "cuts"), infilling
    )
    rows = collect_sorted(
        examples.withColumn("back", restore_text(col("output"), col("form"), infilling))
    )
    for doc_id, (text, row) in enumerate(zip(texts, rows, strict=True)):
        assert tuple(row[name] for name in ADDED_COLUMNS) == reference_infilling(
            doc_id, text or "", infilling
        )
        assert (row["text"], row["back"], row["cuts"]) == (text, text or "", "clash")
    assert (
        "Exchange" not in get_physical_plan(examples)
        and get_physical_plan(examples).count("ArrowEvalPython") == 1
    )


def test_handles_null_ids_duplicates_invalid_utf8_and_empty_input(spark):
    docs = spark.createDataFrame(
        [(None, "abc"), (3, "abcdef"), (3, "abcdef")], "doc_id long, text string"
    )
    expected = [reference_infilling(3, "abcdef", InfillingConfig())] * 2 + [
        (3, "plain", None, None, "abc")
    ]
    assert_same_rows(fill_in_middle(docs).select(*ADDED_COLUMNS), expected)
    invalid_utf8_df = fill_in_middle(
        make_documents_df_from_bytes(spark, [b"caf\xe9 au lait"])
    )
    assert_same_rows(
        invalid_utf8_df.select(*ADDED_COLUMNS),
        [reference_infilling(0, "caf� au lait", InfillingConfig())],
    )
    assert fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize(
    "markers", [("<P>", "<P>", "<M>"), ("|p|", "|s|", "|m|"), ("", "<S>", "<M>")]
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError):
        InfillingConfig(markers=markers)


def test_job_matches_reference_sql(spark, data_dir):
    expected = run_duckdb_query(data_dir, "documents", jobs.INFILLING_DIGESTS_SQL)
    assert_same_rows(jobs.infilling_digests(spark, data_dir), expected)
