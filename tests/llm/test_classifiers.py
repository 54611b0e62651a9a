import math
import random
import re
import tracemalloc
import zlib
from collections import Counter
from dataclasses import replace
from functools import reduce

import numpy as np
import pytest
from pyspark.sql.functions import col, greatest, lit, when

from tallyhouse.llm import jobs, language
from tallyhouse.llm.arrays import hash_ngrams, word_hashes
from tallyhouse.llm.ftrl import FtrlConfig, logits_to_probabilities
from tallyhouse.llm.language import (
    fit_temperature,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tallyhouse.llm.quality import score_quality, train_quality_model
from tallyhouse.llm.sampling import bounded_sample
from tallyhouse.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    collect_sorted,
    get_physical_plan,
    prose,
    make_documents_df_from_bytes,
    words,
)
from tests.support import load, tuples


def test_ftrl_update_matches_published_algorithm():
    ftrl = FtrlConfig(alpha=0.5, beta=1, l1=0.2, l2=0.3)
    rng = random.Random(0)
    state = np.zeros((5, 2, 1))
    z = [0.0] * 5
    n = [0.0] * 5
    for _ in range(200):
        example, label = {
            i: rng.random() for i in rng.sample(range(5), 3)
        }, rng.randrange(2)
        ftrl.update(
            state,
            np.array(list(example)),
            np.array(list(example.values())),
            np.array([label]),
        )
        inverse_rates = {i: (1 + math.sqrt(n[i])) / 0.5 + 0.3 for i in example}
        w = {
            i: (
                0
                if abs(z[i]) <= 0.2
                else -(z[i] - math.copysign(0.2, z[i])) / inverse_rates[i]
            )
            for i in example
        }
        error = 1 / (1 + math.exp(-sum(w[i] * x for i, x in example.items()))) - label
        for i, x in example.items():
            z[i] += (
                error * x
                - (math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])) / 0.5 * w[i]
            )
            n[i] += (error * x) ** 2
    assert state[:, :, 0] == pytest.approx(np.array([z, n]).T)


def test_sharded_training_yields_same_sparse_model_regardless_of_partitioning(spark):
    def vectorize(text: str) -> tuple:
        return np.array([int(text) % 3, 3 + int(text)]), np.ones(2)

    rows = [(str(n), [float(n % 3 == c) for c in range(3)]) for n in range(400)]
    train_df = spark.createDataFrame(rows, "text string, target array<float>")
    ftrl = FtrlConfig(l1=1, shard_rows=100)
    weights, repartitioned_weights = (
        ftrl.fit(train_df.repartition(n), lambda: vectorize, 403, 3) for n in (1, 5)
    )
    assert weights == pytest.approx(repartitioned_weights) and weights[:3].argmax(
        axis=1
    ).tolist() == [0, 1, 2]
    assert not weights[3:].any()


def test_sample_is_bounded_deterministic_and_robust_to_duplicates(spark):
    df = spark.range(3000).select(greatest("id", lit(1000)).alias("id"))
    sample = tuples(bounded_sample(df, 100, population=lit(200)))
    assert len(set(sample)) == len(sample) == 100
    assert sample == tuples(bounded_sample(df.repartition(3), 100, population=lit(200)))


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 4)) * 2
    assert fit_temperature(
        3 * logits, rng.multinomial(1, logits_to_probabilities(logits))
    ) == pytest.approx(3, rel=0.1)


def test_quality_model_generalizes_and_scores_edge_cases(spark):
    def make_text(n: int) -> str:
        return [
            " ### ".join(words(n, 40)),
            f"{words(n, 1)[0]} " * 40,
            prose(n),
            prose(n),
        ][n % 4]

    labels = [
        *((n, int(n % 4 > 1)) for n in range(80)),
        (2, 1),
        (3, None),
        (None, 0),
        (999, 1),
        (120, 0),
    ]
    docs_df = make_documents_df(
        spark,
        [*map(make_text, range(120)), *EDGE_CASE_TEXTS, prose(0, 100_000)],
        "score",
        "quality",
        "features",
    )
    scored_df = score_quality(
        docs_df,
        train_quality_model(
            docs_df, spark.createDataFrame(labels, "doc_id long, quality int")
        ),
    )
    scores = [row["score"] for row in collect_sorted(scored_df)]
    assert [score > 0.5 for score in scores[80:120]] == [
        n % 4 > 1 for n in range(80, 120)
    ]
    assert (
        all(0 <= score <= 1 for score in scores)
        and scores[120] == scores[121]
        and scores[-1] > 0.5
    )
    assert "Exchange" not in get_physical_plan(scored_df)


def test_language_identification_handles_unseen_and_edge_case_texts(spark):
    rows = [(prose(n, 30, lang), lang) for n in range(40) for lang in SYLLABLES]
    rows += [rows[0]] * 60 + [(None, "xx"), ("123", "yy"), (prose(0), None)]
    model = train_language_model(
        spark.createDataFrame(rows, "text string, lang string")
    )
    mostly_french = f"{prose(1, 500)} {prose(1, 100_000, 'fr')}"
    texts = [
        *(prose(99, 8, lang).upper() for lang in SYLLABLES),
        mostly_french,
        None,
        "",
        "12 !!",
    ]
    docs_df = make_documents_df(spark, texts, "score", "lang_pred")
    predictions = collect_sorted(identify_languages(docs_df, model))
    assert [row["lang_pred"] for row in predictions] == [
        *SYLLABLES,
        "fr",
        "und",
        "und",
        "und",
    ]
    assert all(0.5 < row["score"] <= 1 for row in predictions[:4]) and all(
        row["score"] == 0 for row in predictions[4:]
    )
    assert (
        collect_sorted(filter_by_language(docs_df, model))
        == collect_sorted(docs_df)[:4]
    )
    assert (
        collect_sorted(filter_by_language(docs_df, model, wanted=["de"]))
        == collect_sorted(docs_df)[1:2]
    )
    assert get_physical_plan(filter_by_language(docs_df, model)).count("apply(") == 1


def test_quality_scores_match_reference_dot_product_and_handle_invalid_utf8(spark):
    texts = [
        prose(0).encode(),
        b"buy buy buy now !!! buy now buy now",
        b"caf\xe9 ### ok",
        b"",
    ]
    docs_df = make_documents_df_from_bytes(spark, texts)
    weights = train_quality_model(
        docs_df, docs_df.selectExpr("doc_id", "int(doc_id = 0) AS quality"), buckets=997
    )
    for text, row in zip(
        texts, collect_sorted(score_quality(docs_df, weights).drop("text"))
    ):
        tokens = [
            word.encode()
            for word in re.findall(r"\w+|[^\w\s]+", text.decode(errors="replace"))
        ]
        counts = Counter()
        for size, i in (
            (size, i) for size in (1, 2) for i in range(len(tokens) - size + 1)
        ):
            counts[
                int(hash_ngrams(word_hashes(tokens[i : i + size]), size)[0]) % 997
            ] += 1
            counts[size] += tokens[i : i + size] == tokens[i + size : i + 2 * size]
        logit = weights[997, 0] + sum(
            weights[bucket, 0] * math.sqrt(n / counts.total())
            for bucket, n in counts.items()
        )
        assert row["score"] == pytest.approx(1 / (1 + math.exp(-logit)), rel=1e-5)


def reference_ngram_counts(text: str) -> Counter:
    normalized = " ".join(
        [
            "",
            *"".join(char if char.isalpha() else " " for char in text.lower()).split(),
            "",
        ]
    )
    ngrams = (
        normalized[i : i + size]
        for size in range(1, 5)
        for i in range(len(normalized) - size + 1)
    )
    return Counter(
        reduce(lambda acc, char: (acc + ord(char)) * 0x9E3779B1 % 2**32, ngram, 0) >> 14
        for ngram in ngrams
    )


@pytest.mark.parametrize("chars_at_once", [1, 7, 1000])
def test_char_ngram_counts_match_reference_regardless_of_chunk_size(
    monkeypatch, chars_at_once
):
    monkeypatch.setattr(language, "CHARS_AT_ONCE", chars_at_once)
    hasher = language.CharNgramHasher()
    for text in (
        *EDGE_CASE_TEXTS[1:],
        f"{prose(0, 9, 'de').upper()} ............. a1b",
    ):
        assert dict(zip(*hasher.counts(text))) == reference_ngram_counts(text)


def test_ngram_counting_has_bounded_peak_memory_on_long_text():
    hasher = language.CharNgramHasher()
    text = prose(0, 1000) * 3000
    tracemalloc.start()
    hasher.counts(text)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 3 * len(text)


def test_model_with_hundreds_of_languages_is_bounded_and_matches_reference_scores(
    spark,
):
    def make_text(lang: int, seed: int) -> str:
        letters = random.Random(lang).sample(
            [chr(code) for code in range(0x100, 0x240)], 8
        )
        return "".join(random.Random(seed).choices([*letters, " "], k=150))

    rows = [
        (make_text(lang, seed).encode() + b"\xff", f"l{lang:03}")
        for lang in range(300)
        for seed in range(3)
    ]
    train_df = spark.createDataFrame(rows, "text binary, lang string").withColumn(
        "text", col("text").cast("string")
    )
    model = train_language_model(train_df, max_weights=30_000)
    assert len(model.weights) <= 30_000 + 300
    test_df = make_documents_df(spark, [make_text(lang, 9) for lang in range(300)])
    predictions = collect_sorted(identify_languages(test_df, model))
    assert tuple(row["lang_pred"] for row in predictions) == model.languages

    features = {
        bucket: (1 + math.log(n)) * model.idf[bucket]
        for bucket, n in reference_ngram_counts(make_text(0, 9)).items()
    }
    features = {
        bucket: value / math.hypot(*features.values())
        for bucket, value in features.items()
    } | {language.BUCKETS: 1}
    logits = [0.0] * 300
    for bucket, value in features.items():
        for weight_index in range(*model.support.offsets[bucket : bucket + 2]):
            logits[model.support.outputs[weight_index]] += (
                value * model.weights[weight_index] / model.temperature
            )
    assert predictions[0]["score"] == pytest.approx(
        math.exp(logits[0]) / sum(map(math.exp, logits)), rel=1e-4
    )

    tied_df = identify_languages(
        test_df, replace(model, weights=0 * model.weights)
    ).select("lang_pred", "score")
    assert tuples(tied_df.distinct()) == [("l000", 1 / 300)]


@pytest.mark.parametrize("lang, expected", [("en", ("en", 1.0)), (None, ("und", 0.0))])
def test_training_handles_one_or_zero_languages(spark, lang, expected):
    docs_df = spark.createDataFrame([(prose(0), lang)], "text string, lang string")
    model = train_language_model(docs_df)
    assert (
        identify_languages(docs_df, model).first()[2:] == expected
        and filter_by_language(docs_df, model).count() == 1
    )


@pytest.mark.parametrize(
    "job, table, truth, guess, remainder, folds",
    [
        (jobs.quality_scores, "labels", "quality", "predicted", 0, 5),
        (jobs.document_languages, "documents", "lang", "lang_pred", 1, 3),
    ],
)
def test_held_out_rows_are_predicted_and_excluded_from_training(
    spark, data_dir, tmp_path, job, table, truth, guess, remainder, folds
):
    labels = {
        row["doc_id"]: row[truth]
        for row in load(data_dir, table)
        if row[truth] is not None
    }
    predictions = collect_sorted(job(spark, data_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % folds == remainder)
        for row in predictions
    )
    is_correct = [
        row[guess] == labels[row["doc_id"]]
        for row in predictions
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0

    is_held_out = col("doc_id").isin(
        [row["doc_id"] for row in predictions if row["held_out"]]
    )
    for name in ("documents", "labels"):
        df = read_table(spark, data_dir, name)
        df = (
            df.withColumn(truth, when(~is_held_out, col(truth)))
            if name == table
            else df
        )
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert collect_sorted(job(spark, str(tmp_path))) == predictions
