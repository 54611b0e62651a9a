"""All addresses, numbers and dates in this module are synthetic test data."""

import hashlib
import math
import random
import re

import pytest
import regex
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, sin, struct

from tallyhouse.llm import jobs, pii
from tallyhouse.llm.pii import BASE_KINDS, find_pii, redact_pii, train_pii_model
from tallyhouse.llm.starter_pii import generate_starter_annotations
from tallyhouse.llm.trees import fit_boosted_trees
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TECHNICAL_TEXTS,
    make_documents_df,
    collect_sorted,
    get_physical_plan,
    prose,
    make_documents_df_from_bytes,
    reference_ensemble_score,
)
from tests.support import load


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_terms = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    ]
    return 14 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_base_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def follows_cue(before: str, cue_pattern: str) -> bool:
    """Return whether one of the last three words is a cue followed only by alphabetic words."""
    words = re.findall(r"(?a)\w+", before.lower().replace("e-mail", "email"))[-3:]
    return any(
        re.fullmatch(cue_pattern, word) and all(map(str.isalpha, words[i + 1 :]))
        for i, word in enumerate(words)
    )


def reference_features(kind: str, before: str, value: str, after: str) -> list[float]:
    digit_groups = re.findall("[0-9]+", value)
    lengths = [
        len(value),
        len(digit_groups[0]) if digit_groups else 0,
        len(value) - len(value.rstrip("0123456789")),
    ]
    punctuation_counts = [
        *map(value.count, ".- :"),
        value.count("(") + value.count("["),
    ]
    counts = [
        len(extract_digits(value)),
        len(digit_groups),
        sum(map(str.isalpha, value)),
        *punctuation_counts,
    ]
    has_address_marker = any(
        marker in value.lower() for marker in ("@", "(at", "[at")
    ) or re.search(r"(?ai)\bdot\b|\w::", value)
    is_in_identifier = re.search(r"(?a)(://\S*|\w[/.#-])\Z", before) or re.match(
        r"(?a)[/.-]\w", after
    )
    is_quantity = re.match(rf"(?ai)%|({pii.UNITS})\b", after.removeprefix(" "))
    has_adjacent_digits = any(
        re.match("[ ().-]{1,2}[0-9]", context) for context in (before[::-1], after)
    )
    cue_flags = follows_cue(before, pii.GENERATORS[kind].cues), follows_cue(
        before, pii.NON_PII_CUES
    )
    flags = (
        has_address_marker,
        re.search(pii.INVALID_DIGIT_GROUPING, value),
        is_card(value),
        *cue_flags,
        is_in_identifier,
        is_quantity,
    )
    return [
        *(kind == name for name in pii.GENERATORS),
        *lengths,
        *counts,
        *map(bool, flags),
        has_adjacent_digits,
    ]


def reference_spans(text: str, model: pii.PiiModel) -> list[tuple]:
    """Return (kind, start, end, score) for all spans, resolving nested candidates by pairwise comparison."""
    slope, trees, intercept = re.search(
        r"-\((\S+)D \* \((.*)\) \+ (\S+)D\)+$", model.probability_sql
    ).groups()
    spans = [(*span, 1.0) for span in reference_base_spans(text)]
    for kind, rule in pii.GENERATORS.items():
        pattern = (
            rule.pattern.replace("(?iU)", "(?i)")
            if "(?iU)" in rule.pattern
            else f"(?a){rule.pattern}"
        )
        for start, end in (match.span() for match in regex.finditer(pattern, text)):
            features = reference_features(
                kind, text[:start][-40:], text[start:end], text[end:][:40]
            )
            score = 1 / (
                1
                + math.exp(
                    -float(slope) * reference_ensemble_score(trees, features)
                    - float(intercept)
                )
            )
            spans += [(kind, start, end, score)] * (score >= model.thresholds[kind])

    def suppresses(outer: tuple, inner: tuple) -> bool:
        has_priority = (outer[3], -pii.KINDS.index(outer[0])) > (
            inner[3],
            -pii.KINDS.index(inner[0]),
        )
        return (
            outer[1] <= inner[1]
            and inner[2] <= outer[2]
            and (outer[1:3] != inner[1:3] or has_priority)
        )

    selected_spans = [
        span
        for span in spans
        if span[0] in BASE_KINDS or not any(suppresses(other, span) for other in spans)
    ]
    return sorted(selected_spans, key=lambda span: (span[1], pii.KINDS.index(span[0])))


def get_base_spans(row: dict) -> list[tuple]:
    return [
        (span["kind"], span["start"], span["end"])
        for span in row["pii"]
        if span["kind"] in BASE_KINDS
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_pii_model(generate_starter_annotations(spark))


def test_base_spans_match_reference_patterns(spark, model):
    rng = random.Random(0)
    fragments = [
        *"..@+-_  (😀é\n1",
        "a@b.c",
        "4111111111111111",
        "1.2.3",
        "0000000000255",
        "256",
        "+1 (202) 555-0100",
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(1500)),
    ]
    result_df = find_pii(make_documents_df(spark, texts, "pii", "candidate"), model)
    assert [get_base_spans(row) for row in collect_sorted(result_df)] == [
        reference_base_spans(text) for text in texts
    ]
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))


def test_features_and_model_spans_match_reference(spark, model):
    texts = [
        *(row.text for row in generate_starter_annotations(spark, 1200).collect()),
        *TECHNICAL_TEXTS,
    ]
    texts += [
        separator.join(texts[i : i + 6])
        for separator in (" ", " 😀\n")
        for i in range(0, 600, 6)
    ]
    rows = collect_sorted(
        find_pii(make_documents_df(spark, texts), model).withColumn(
            "candidates", pii._candidates(col("text"))
        )
    )
    assert {span["kind"] for row in rows for span in row["pii"]} >= set(pii.GENERATORS)
    for text, row in zip(texts, rows, strict=True):
        for candidate in row["candidates"]:
            assert candidate["features"] == reference_features(
                candidate["kind"],
                candidate["before"],
                candidate["value"],
                candidate["after"],
            ), candidate
        expected = [
            (*span, pytest.approx(score))
            for *span, score in reference_spans(text, model)
        ]
        assert [tuple(span.values()) for span in row["pii"]] == expected, text


def test_handles_long_character_runs_and_many_matches(spark, model):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + " @",
        "1 " * 20_000,
        "a@b" + ".c" * 100_000,
        "é a@b.cd " * 20_000,
    ]
    rows = collect_sorted(redact_pii(make_documents_df(spark, texts), model))
    assert [len(get_base_spans(row)) for row in rows] == [0, 0, 0, 1, 20_000]
    assert rows[-1]["redacted"] == "é [EMAIL] " * 20_000


def test_redacts_additional_pii_by_format_and_context(spark, model):
    redacted = {
        "Call me on 020 7946 0000 today": "Call me on [LOCAL_PHONE] today",
        "reach jo [at] example [dot] org now": "reach [EMAIL_VARIANT] now",
        "her SSN is 078-05-1120.": "her SSN is [NATIONAL_ID].",
        "born on 1984-03-12 in town": "born on [BIRTH_DATE] in town",
        "card 4111 1111 1111 1112 failed": "card [ACCOUNT_NUMBER] failed",
        "from 2001:db8::8a2e:370:7334 again": "from [DEVICE_ADDRESS] again",
        "\ufeff😀 +1 (202) 555-0100\ufeff or 192.0.2.1": "\ufeff😀 [PHONE]\ufeff or [IP]",
        "(seen at 198.51.100.27)": "(seen at [IP])",
        "or (202) 555-0100 198.51.100.27 @": "or [LOCAL_PHONE] [IP] @",
        "to renée.roy@example.org": "to [EMAIL_VARIANT]",
    }
    unchanged = [
        None,
        "",
        prose(0),
        "order 2025550100 shipped",
        "published 1984-03-12",
        "at 12:30:45",
        "1 250 000 USD",
    ]
    unchanged += [*TECHNICAL_TEXTS, "  day\n0 2021-06-30\n1 2021-07-01 09:15:00"]
    rows = collect_sorted(
        redact_pii(make_documents_df(spark, [*redacted, *unchanged], "redacted"), model)
    )
    assert [row["redacted"] for row in rows] == [*redacted.values(), *unchanged]


def test_invalid_utf8_does_not_affect_surrounding_text(spark, model):
    redacted = redact_pii(
        make_documents_df_from_bytes(spark, [b"caf\xe9 to jo@example.org end"]), model
    ).select("redacted")
    assert redacted.first()[0] == "caf\ufffd to [EMAIL] end"


def test_recall_and_false_positive_rate_on_held_out_annotations(spark, model):
    rows = find_pii(
        generate_starter_annotations(spark, 10_000).offset(8000), model
    ).collect()
    true_positives = [
        any(pred.start <= span.start < span.end <= pred.end for pred in row.pii)
        for row in rows
        for span in row.spans
    ]
    false_positives = [
        any(pred.kind not in BASE_KINDS for pred in row.pii)
        for row in rows
        if not row.spans
    ]
    assert sum(true_positives) >= 0.97 * len(true_positives) and sum(
        false_positives
    ) <= 0.05 * len(false_positives)


def test_tree_sql_matches_fitted_model(spark):
    features = array(sin("id") / 1e5, col("id") % 7).alias("features")
    train_df = spark.range(300, numPartitions=1).select(
        features, (F.hash("id") % 3 == 0).cast("double").alias("label")
    )
    vectors_df = train_df.withColumns(
        {"candidate": struct("features"), "features": array_to_vector("features")}
    )
    gbt_model = GBTClassifier(
        maxIter=3, maxDepth=3, stepSize=0.3, minInstancesPerNode=5, seed=1
    ).fit(vectors_df)
    abs_error = F.abs(
        vector_to_array("rawPrediction")[1] - expr(fit_boosted_trees(train_df, 3, 3))
    )
    assert gbt_model.transform(vectors_df).agg(F.max(abs_error)).first()[0] < 1e-12


def test_job_counts_and_hashes_base_spans(spark, data_dir, model, monkeypatch):
    monkeypatch.setattr(jobs, "train_pii_model", lambda _: model)
    results = {
        row["doc_id"]: row
        for row in collect_sorted(jobs.personal_data(spark, data_dir))
    }
    for doc in load(data_dir, "documents"):
        row, spans = results[doc["doc_id"]], [
            ":".join(map(str, span)) for span in reference_base_spans(doc["text"])
        ]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)
            for kind in BASE_KINDS
        )
        assert set(spans) <= set(row["spans"].split(","))
        assert bool(row["spans"]) == bool(
            spans or re.search("[0-9]{16}", doc["text"] or "")
        )
