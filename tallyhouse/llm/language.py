"""Language identification: multinomial logistic regression on TF-IDF character n-grams, with calibrated scores."""

import json
import sys
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    desc,
    from_json,
    lit,
    shiftright,
    struct,
)

from tallyhouse.llm.batches import map_texts, sanitize_text, with_struct_fields
from tallyhouse.llm.ftrl import (
    FtrlConfig,
    SparseVector,
    Support,
    normalize_with_intercept,
)
from tallyhouse.llm.sampling import bounded_sample, deterministic_uniform
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.snapshots import top_per_key
from tallyhouse.sources.scratch import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
HASH_MULTIPLIER = 0x9E3779B1
MAX_EXAMPLES = 20_000
MAX_WEIGHTS = 2_000_000
CHARS_AT_ONCE = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier: labels, IDF per n-gram bucket, sparse weights and calibration temperature."""

    languages: tuple[str, ...]
    idf: np.ndarray
    support: Support
    weights: np.ndarray
    temperature: float = 1.0


def train_language_model(
    docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    ftrl: FtrlConfig = FtrlConfig(),
    max_weights: int = MAX_WEIGHTS,
    holdout_fraction: float = 0.2,
    min_texts_for_holdout: int = 10,
) -> LanguageModel:
    """Train a classifier for any number of languages on documents with a ``lang`` and a letter in their ``text``.

    Document frequencies use all such documents. Weights are fitted on a stratified sample of at most ``max_examples``
    distinct texts, balanced across languages as far as their data allows. To bound the model size, each language has
    weights only for the most frequent n-grams in its own examples, up to an equal share of ``max_weights``.

    ``holdout_fraction`` of the sample is held out for temperature calibration. Languages with fewer than
    ``min_texts_for_holdout`` texts are exempt, because they need every example for training.
    """
    labelled = docs.dropna(subset=["lang"]).select(
        sanitize_text().alias("text"), sanitize_text("lang").alias("lang")
    )
    labelled = labelled.where(col("text").rlike(r"\p{L}"))
    sizes = materialize(labelled.groupBy("lang").agg(count("*").alias("size")))
    n_languages, n_texts = sizes.agg(count("*"), F.sum("size")).first()
    sample = bounded_sample(
        lookup_join(labelled, sizes, "lang"),
        max_examples,
        population=col("size") * n_languages,
    )
    languages = tuple(
        sorted(lang for (lang,) in sample.select("lang").distinct().collect())
    )
    if not languages:
        empty = np.zeros(0, np.int64)
        return LanguageModel(
            (),
            np.ones(BUCKETS, np.float32),
            Support.of(empty, empty, BUCKETS + 1, 0),
            empty,
        )

    label_index = (
        array_position(
            from_json(lit(json.dumps(languages)), "array<string>"), col("lang")
        )
        - 1
    )
    is_holdout = (deterministic_uniform("text") < holdout_fraction) & (
        col("size") >= min_texts_for_holdout
    )
    examples = sample.where(~is_holdout).select(
        "text", array(label_index).alias("target")
    )
    idf = _compute_idf(labelled, n_texts)
    support = _select_support(examples, len(languages), max_weights)
    weights = ftrl.fit_sparse(examples, lambda: CharNgramHasher(idf).vector, support)
    model = LanguageModel(languages, idf, support, weights)

    logits = _map_logits(docs, model, "array<float>", list).alias("logits")
    holdout = (
        sample.where(is_holdout)
        .select(logits, label_index.alias("truth"))
        .toArrow()
        .drop_null()
    )
    logits = (
        holdout["logits"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(languages))
    )
    targets = holdout["truth"].to_numpy()[:, None] == np.arange(len(languages))
    return replace(model, temperature=fit_temperature(logits, targets))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most probable language as ``lang_pred`` (ties broken by name) and its probability as ``score``.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model has no languages. Long
    texts are processed in chunks without truncation. Duplicate rows are kept, existing columns with the same names are
    overwritten, and empty input returns an empty DataFrame.
    """
    undetermined = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    return with_struct_fields(
        docs, coalesce(_predict_language(docs, model), undetermined)
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Keep documents in a ``wanted`` language (any by default) that score at least ``min_score``, adding no columns.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.where(sanitize_text().rlike(r"\p{L}"))
    languages = list(model.languages if wanted is None else wanted)
    prediction = _predict_language(docs, model)
    return docs.where(
        prediction["lang_pred"].isin(languages) & (prediction["score"] >= min_score)
    )


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the temperature that minimizes cross-entropy, or 1 if there are no rows or only one class.

    Targets are Laplace-smoothed; otherwise a perfectly classified sample would push the probabilities to 0 and 1.
    """
    n_rows, n_classes = targets.shape
    if not n_rows or n_classes == 1:
        return 1.0
    smoothed = (targets * n_rows + 1) / (n_rows + n_classes)

    def cross_entropy(temperature: float) -> float:
        scaled = logits / temperature
        return (
            np.logaddexp.reduce(scaled, axis=1) - (smoothed * scaled).sum(axis=1)
        ).mean()

    return float(min(np.geomspace(1 / 16, 16, 161), key=cross_entropy))


class CharNgramHasher:
    """Feature hasher for character n-grams. Lowercases the text and collapses each run of non-letters to a space."""

    def __init__(self, idf: np.ndarray | None = None):
        self.idf = idf
        self.is_letter = np.strings.isalpha(
            np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
        )

    def counts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-empty hash buckets and their counts."""
        return reduce(
            _merge_counts,
            (np.unique(chunk, return_counts=True) for chunk in self._buckets(text)),
        )

    def _buckets(self, text: str) -> Iterator[np.ndarray]:
        """Yield n-gram buckets chunk by chunk, carrying over trailing characters for n-grams that span chunks."""
        padded, overlap = f" {text.lower()} ", np.zeros(0, np.uint32)
        for start in range(0, len(padded), CHARS_AT_ONCE):
            codes = np.frombuffer(
                padded[start : start + CHARS_AT_ONCE].encode("utf-32-le"), "<u4"
            )
            is_letter = self.is_letter.take(codes)
            follows_letter = np.append(
                not start or padded[start - 1].isalpha(), is_letter[:-1]
            )
            codes = np.concatenate(
                [
                    overlap,
                    np.where(is_letter, codes, ord(" "))[is_letter | follows_letter],
                ]
            )
            ngram_hashes = [codes * HASH_MULTIPLIER]
            for offset in range(1, MAX_NGRAM_LENGTH):
                ngram_hashes.append(
                    (ngram_hashes[-1][:-1] + codes[offset:]) * HASH_MULTIPLIER
                )
            new_hashes = [
                hashes[max(len(overlap) - offset, 0) :]
                for offset, hashes in enumerate(ngram_hashes)
            ]
            yield np.concatenate(new_hashes) >> (32 - BUCKET_BITS)
            overlap = codes[1 - MAX_NGRAM_LENGTH :]

    def vector(self, text: str) -> SparseVector:
        """Return the L2-normalized TF-IDF vector, using sublinear term frequency."""
        buckets, counts = self.counts(text)
        return normalize_with_intercept(
            buckets,
            (1 + np.log(counts, dtype=np.float32)) * self.idf.take(buckets),
            intercept=BUCKETS,
        )


def _merge_counts(
    *parts: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    totals = sum(np.bincount(buckets, counts, BUCKETS) for buckets, counts in parts)
    return np.flatnonzero(totals), totals[totals > 0].astype(np.int64)


def _select_support(examples: DataFrame, n_languages: int, max_weights: int) -> Support:
    """Select each language's features: its intercept and the buckets with the highest document frequency."""

    def count_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = CharNgramHasher()
        for batch in batches:
            offsets = batch["target"].flatten().to_numpy() * BUCKETS
            cells = [
                hasher.counts(text.as_py())[0] + offset
                for text, offset in zip(batch["text"], offsets)
            ]
            yield pa.record_batch(
                list(np.unique(np.concatenate(cells), return_counts=True)),
                ["cell", "texts"],
            )

    counts = (
        examples.mapInArrow(count_in_batches, "cell long, texts long")
        .groupBy("cell")
        .sum("texts")
    )
    candidates = counts.withColumn("language", shiftright("cell", BUCKET_BITS))
    top_cells = top_per_key(
        candidates,
        ["language"],
        [desc("sum(texts)"), "cell"],
        max_weights // n_languages,
    )
    languages, buckets = np.divmod(
        top_cells.select("cell").toArrow()["cell"].to_numpy(), BUCKETS
    )
    features = np.append(buckets, [BUCKETS] * n_languages)
    outputs = np.append(languages, np.arange(n_languages))
    return Support.of(features, outputs, BUCKETS + 1, n_languages)


def _compute_idf(labelled: DataFrame, n_texts: int) -> np.ndarray:
    def count_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hasher = CharNgramHasher()
        doc_counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                doc_counts[hasher.counts(text.as_py())[0]] += 1
        yield pa.record_batch(
            {"bucket": np.flatnonzero(doc_counts), "texts": doc_counts[doc_counts > 0]}
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_in_partition, "bucket long, texts long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_frequencies = np.bincount(
        totals["bucket"].to_numpy(), totals["texts"].to_numpy(), BUCKETS
    )
    return (1 + np.log((1 + n_texts) / (1 + doc_frequencies))).astype(np.float32)


def _map_logits(
    docs: DataFrame,
    model: LanguageModel,
    schema: str,
    convert: Callable[[np.ndarray], Any],
) -> Column:
    """Apply ``convert`` to each text's temperature-scaled logits. Texts without letters return null."""
    model_params = model.idf, tuple(model.support), model.weights / model.temperature
    broadcast = docs.sparkSession.sparkContext.broadcast(model_params)

    def make_scorer() -> Callable[[str], Any]:
        hasher = CharNgramHasher(broadcast.value[0])
        support = Support(*broadcast.value[1])
        weights = broadcast.value[2]

        def score_text(text: str) -> Any:
            indices, values = hasher.vector(text)
            cells, values = support.spread(indices, values)
            # Even a text without letters has two features: the intercept and a single space.
            return (
                convert(support.logits(cells, values * weights.take(cells)))
                if len(indices) > 2
                else None
            )

        return score_text

    return map_texts(make_scorer, schema, "text")


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    languages = model.languages

    def get_top_prediction(logits: np.ndarray) -> tuple[str, float] | None:
        return (
            (languages[logits.argmax()], 1 / np.exp(logits - logits.max()).sum())
            if languages
            else None
        )

    return _map_logits(
        docs, model, "struct<lang_pred: string, score: double>", get_top_prediction
    )
