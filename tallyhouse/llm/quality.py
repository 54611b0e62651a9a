"""Text quality classifier using logistic regression on hashed word n-grams."""

import re
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col

from tallyhouse.llm.arrays import hash_ngrams, word_hashes
from tallyhouse.llm.batches import map_texts
from tallyhouse.llm.ftrl import (
    FtrlConfig,
    SparseVector,
    dot,
    logits_to_probabilities,
    normalize_with_intercept,
)
from tallyhouse.llm.sampling import bounded_sample
from tallyhouse.sources.scratch import materialize

# Punctuation runs are separate tokens and case is preserved, because both help distinguish prose from low-quality text.
WORD = re.compile(r"\w+|[^\w\s]+")
NGRAM_LENGTHS = (1, 2)
BUCKETS = 1 << 18
MAX_EXAMPLES = 20_000


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    buckets: int = BUCKETS,
    ftrl: FtrlConfig = FtrlConfig(),
) -> np.ndarray:
    """Train model weights on at most ``max_examples`` documents from ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Null labels and labels with no matching document are ignored. If an id has several texts, the lexicographically
    greatest is used. A text with several labels counts once, with the mean label. With no training examples, every text
    scores 0.5. The sampled labels are broadcast to avoid shuffling the corpus.
    """
    targets = (
        labels.where(col("quality").between(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
    )
    labelled = docs.select("doc_id", "text").join(
        broadcast(bounded_sample(targets, max_examples)), "doc_id"
    )
    deduplicated = labelled.groupBy("doc_id", "quality").agg(
        F.max("text").alias("text")
    )
    examples = materialize(
        deduplicated.groupBy("text").agg(array(avg("quality")).alias("target"))
    )
    return ftrl.fit(
        examples, lambda: partial(word_features, buckets=buckets), buckets + 1, 1
    )


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add a ``score`` column with the probability that the text is high quality.

    Text that is null or has no tokens is scored by the intercept alone. Text is never truncated. Duplicate rows are
    preserved, an existing ``score`` column is overwritten, and empty input gives empty output.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(weights)

    def score_text(text: str) -> float:
        return float(
            logits_to_probabilities(
                dot(
                    word_features(text, len(broadcast_weights.value) - 1),
                    broadcast_weights.value,
                ).astype(float)
            )[0]
        )

    return docs.withColumn("score", map_texts(lambda: score_text, "double", "text"))


def word_features(text: str, buckets: int) -> SparseVector:
    """Return the square roots of the relative frequencies of a text's hashed n-grams.

    An n-gram that immediately repeats is also counted in a shared repetition bucket, so the model can detect repetition
    regardless of which words are repeated.
    """
    token_hashes = word_hashes(" ".join(WORD.findall(text)).encode().split())
    feature_hashes = []
    for length in NGRAM_LENGTHS:
        ngrams = hash_ngrams(token_hashes, length)
        feature_hashes += ngrams, np.full(
            np.count_nonzero(ngrams[length:] == ngrams[:-length]), length, np.uint64
        )
    indices, counts = np.unique(
        (np.concatenate(feature_hashes) % buckets).astype(np.int32), return_counts=True
    )
    return normalize_with_intercept(indices, np.sqrt(counts), intercept=buckets)
