import inspect
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyhouse.llm import jobs
from tallyhouse.llm.pieces import decode_pieces
from tallyhouse.llm.tables import PIECE_MODEL, resolve_tokenizer_file
from tests.llm.corpus import (
    SYLLABLES,
    collect_sorted,
    prose,
    make_documents_df_from_bytes,
)
from tests.support import tuples

# Fake token for testing.
TOKEN = "9c1e07b4a85d3f62e0b7c4918ad35f26071be4c8"


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    clean_rows = [
        (n, prose(n, 80, lang), lang) for n, lang in enumerate([*SYLLABLES] * 15)
    ]
    clean_rows += [
        (50, prose(50, 40_000), None),
        (51, f'{prose(51)} token = "{TOKEN}"', "en"),
    ]
    rejected_rows = [
        (60, None, "en"),
        (61, "", None),
        (62, "1 2 3", "de"),
        clean_rows[0],
        (63, clean_rows[1][1], "de"),
    ]
    rejected_rows += [
        (None, f"{clean_rows[2][1]} eau", "fr"),
        (65, f"{prose(65)} {prose(99, 30)}", "en"),
    ]
    docs = spark.createDataFrame(
        clean_rows + rejected_rows, "doc_id bigint, text string, lang string"
    )
    docs = docs.selectExpr(
        "*", "string(NULL) AS source", "bigint(NULL) AS n_chars", "1 AS ids", "1 AS row"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark = spark.createDataFrame(
        [(0, prose(99, 30))], "item_id bigint, text string"
    )
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")

    rows = collect_sorted(
        decode_pieces(
            corpus_pipeline.run(spark, str(tmp_path)),
            resolve_tokenizer_file(PIECE_MODEL),
        )
    )
    expected = [(n, text.replace(TOKEN, "[SECRET]"), True) for n, text, _ in clean_rows]
    assert [
        (row["doc_id"], row["decoded"], row["is_lossless"]) for row in rows
    ] == expected


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", [2, 2, 3, 4]),
        ("near_dedup", [0, 1, 2, 3, 4]),
        *(
            (name, [0, 1, 2, 2, 3, 4])
            for name in ("decontamination", "secret_scan", "sentencepiece")
        ),
    ],
)
def test_each_stage_handles_null_empty_duplicate_invalid_utf8_and_long_texts(
    spark, data_dir, name, kept
):
    docs = make_documents_df_from_bytes(
        spark,
        [
            None,
            b"",
            prose(0).encode(),
            b"caf\xe9 " + prose(1).encode(),
            prose(2, 60_000).encode(),
        ],
    )
    extra_columns = (
        "if(doc_id < 4, 'en', NULL) AS lang",
        "string(NULL) AS source",
        "bigint(NULL) AS n_chars",
        "1 AS digest",
    )
    input_df = docs.union(docs.where("doc_id = 2")).selectExpr("*", *extra_columns)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, input_df, data_dir)
    assert [
        doc_id for doc_id, _ in tuples(result_df.selectExpr("doc_id", "hash(*)"))
    ] == kept


def test_pipeline_and_all_jobs_handle_empty_tables(spark, data_dir, tmp_path):
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        pq.write_table(
            pq.read_schema(f"{data_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    module_functions = [
        job
        for name, job in inspect.getmembers(jobs, inspect.isfunction)
        if job.__module__ == jobs.__name__
    ]
    entry_points = [
        corpus_pipeline.run,
        *(job for job in module_functions if not job.__name__.startswith("_")),
    ]
    with ThreadPoolExecutor(4) as pool:
        assert (
            list(
                pool.map(lambda job: job(spark, str(tmp_path)).collect(), entry_points)
            )
            == [[]] * 15
        )
