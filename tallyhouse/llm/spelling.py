"""Group rare spelling variants under a frequent word at edit distance 1."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    length,
    lit,
    min_by,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from tallyhouse.functions.exact import null_to_zero, to_wide_decimal
from tallyhouse.llm.batches import sanitize_text
from tallyhouse.llm.edits import ShardingConfig, find_single_edit_pairs
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize

# The ASCII letters and the upper quarter of Latin-1.
LETTER = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH = 7
MIN_COUNT = 2
DOMINANCE_RATIO = 10


def extract_words(
    docs: DataFrame, min_length: int = MIN_LENGTH, letter_pattern: str = LETTER
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every maximal run of at least ``min_length`` letters, lowercasing A-Z.

    ``letter_pattern`` is a regex character class. Texts are not truncated and rows are not deduplicated. Null or empty
    texts yield no words, and an invalid UTF-8 byte acts as a word boundary. Other columns are ignored.
    """
    runs = regexp_extract_all(
        sanitize_text(), lit(f"{letter_pattern}{{{max(min_length, 1)},}}+"), 0
    )
    lowercased = translate("run", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", explode(runs).alias("run")).select(
        "doc_id", lowercased.alias("word")
    )


def count_words(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return each ``word`` that meets the length and frequency thresholds, with its count ``n``.

    Counts are partially aggregated before the shuffle.
    """
    counts = (
        occurrences.where(length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    return counts.where(col("n") >= min_count)


def group_variants(
    vocabulary: DataFrame,
    dominance_ratio: int = DOMINANCE_RATIO,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Map each ``word`` with a count ``n`` to its canonical spelling.

    Returns one row per word with ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. ``n_near`` counts the
    neighbours that differ by one inserted, deleted or substituted code point. ``form`` is the most frequent neighbour
    (ties broken by code point order) if its count is at least ``dominance_ratio`` times the word's, otherwise null.
    ``root`` is the end of the chain of forms, or the word itself if it has no form.

    Duplicate words are merged by summing their counts. Rows without a word or a positive count are dropped, and other
    columns are ignored. Words may be empty or of any length. Empty input produces an empty result.
    """
    if dominance_ratio < 2:
        raise ValueError("a form must be at least twice as frequent as its variants")
    valid_rows = vocabulary.where(col("word").isNotNull() & (col("n") > 0))
    words = materialize(
        valid_rows.groupBy(sanitize_text("word").alias("word")).agg(
            F.sum("n").alias("n")
        )
    )

    edges = [
        struct(f"{src}.word", col(dst).alias("near"))
        for src, dst in (("one", "other"), ("other", "one"))
    ]
    top_neighbour = min_by("near", struct(-col("near.n"), "near.word"))
    neighbours = find_single_edit_pairs(words, sharding).select(inline(array(*edges)))
    neighbour_stats = neighbours.groupBy("word").agg(
        count("*").alias("n_near"), top_neighbour.alias("best")
    )
    form = when(col("best.n") >= to_wide_decimal("n") * dominance_ratio, col("best"))
    forms = materialize(
        words.join(neighbour_stats, "word", "left").select(
            "word",
            form["word"].alias("form"),
            "n",
            null_to_zero("n_near").alias("n_near"),
            form["n"].alias("form_n"),
        )
    )
    with_roots = forms.join(
        _resolve_roots(forms.dropna(subset=["form"]), dominance_ratio), "word", "left"
    )
    return with_roots.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _resolve_roots(variants: DataFrame, dominance_ratio: int) -> DataFrame:
    """Resolve roots by pointer jumping. Each hop multiplies the count, so the maximum count bounds the chain length."""
    max_count = variants.agg(F.max("form_n")).first()[0] or 0
    roots = variants.select("word", col("form").alias("root"))
    hops = 1
    while dominance_ratio ** (hops + 1) <= max_count:
        joined = lookup_join(roots, roots.toDF("root", "further"), "root")
        roots = materialize(
            joined.select("word", coalesce("further", "root").alias("root"))
        )
        hops = 2 * hops
    return roots
