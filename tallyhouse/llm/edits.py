"""Find word pairs at edit distance 1 without pairwise comparison or shuffling every candidate edit.

The hash of each edit is derived from the word's polynomial hash in constant time. These hashes are probed against
broadcast Bloom filters of the vocabulary, one or more per word length. Only the positives are shuffled, as a few
numbers each, and joined to the vocabulary, where each edit is applied and verified.

Insertions are found as deletions from the longer word, and substitutions only try greater code points, so every pair
is generated exactly once.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_set,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    overlay,
    shiftrightunsigned,
    struct,
)

from tallyhouse.llm.arrays import GOLDEN_GAMMA
from tallyhouse.llm.bloom import build_filters, passing
from tallyhouse.operators.partitions import spread
from tallyhouse.sources.scratch import materialize

# Longer words are rare, so they share the filters for this length.
MAX_SHARD_WORD_LENGTH = 64
LETTER_BATCH_SIZE = 1 << 18
BLOOM_POSITIVES_SCHEMA = pa.schema(
    {"id": pa.int64(), "place": pa.int64(), "letter": pa.string(), "hash": pa.int64()}
)


class ShardingConfig(NamedTuple):
    """Size limits of about ``shard_words`` words per filter and ``pass_words`` per broadcast (3 and 48 MB by default).

    Larger vocabularies take multiple passes, each over words of the relevant lengths. These settings do not affect
    the results.
    """

    bits_per_word: int = 24
    shard_words: int = 1_000_000
    pass_words: int = 16_000_000


class Shard(NamedTuple):
    """The Bloom filter and alphabet for one hash partition of the words of a given length."""

    length: int
    part: int
    n_parts: int
    bloom: bytes
    alphabet: str

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that belong to this shard and pass its Bloom filter."""
        indices = np.flatnonzero((hashes >> 32) % self.n_parts == self.part)
        return indices[passing(self.bloom, hashes[indices])]


class Letters(NamedTuple):
    """Per-letter arrays of word index, position, code point, hash weight, prefix hash and repeated-letter flag."""

    word: np.ndarray
    place: np.ndarray
    code: np.ndarray
    weight: np.ndarray
    before: np.ndarray
    is_repeat: np.ndarray

    def where(self, mask: np.ndarray) -> "Letters":
        """Filter the letters by a boolean mask."""
        return Letters(*(values[mask] for values in self))


def find_single_edit_pairs(
    vocabulary: DataFrame, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Return each pair of rows whose ``word`` values differ by one code point, once, as structs ``one`` and ``other``.

    The words must be distinct, valid UTF-8 and not null.
    """
    words = materialize(
        vocabulary.select(
            monotonically_increasing_id().alias("id"),
            least(F.length("word"), lit(MAX_SHARD_WORD_LENGTH)).alias("length"),
            arrow_udf(hash_words, "long")("word").alias("hash"),
            struct("*").alias("entry"),
        )
    )
    positives = words.sparkSession.createDataFrame(BLOOM_POSITIVES_SCHEMA.empty_table())
    for shards in _iter_shard_batches(words, sharding):
        positives = positives.union(_probe(words, shards))
    edited_word = overlay("one.word", "letter", (col("place") + 1).cast("int"), 1)
    return (
        positives.join(words.select("hash", col("entry").alias("other")), "hash")
        .join(words.select("id", col("entry").alias("one")), "id")
        .where(edited_word == col("other.word"))
        .select("one", "other")
    )


def hash_words(words: pa.Array) -> pa.Array:
    """Return a 64-bit polynomial hash of each word's code points."""
    hashes = np.zeros(len(words), np.uint64)
    for letters in _iter_letter_batches(words):
        np.add.at(hashes, letters.word, letters.code * letters.weight)
    return pa.array(hashes.view(np.int64))


def _iter_shard_batches(
    words: DataFrame, sharding: ShardingConfig
) -> Iterator[list[Shard]]:
    """Yield shards in order of word length, in batches that each fit in one broadcast."""
    shard_sizes = {}
    for length, count in sorted(words.groupBy("length").count().collect()):
        n_parts = -(-count // min(sharding.shard_words, sharding.pass_words))
        for part in range(n_parts):
            if sum(shard_sizes.values()) + count / n_parts > sharding.pass_words:
                yield _build_shards(words, shard_sizes, sharding.bits_per_word)
                shard_sizes = {}
            shard_sizes[length, part, n_parts] = count / n_parts
    if shard_sizes:
        yield _build_shards(words, shard_sizes, sharding.bits_per_word)


def _build_shards(
    words: DataFrame, shard_sizes: dict[tuple[int, int, int], float], bits_per_word: int
) -> list[Shard]:
    """Build the shards for one pass, given the expected word count for each ``(length, part, n_parts)``."""
    filter_layout = {
        length: [index - part, n_parts]
        for index, (length, part, n_parts) in enumerate(shard_sizes)
    }
    layout_col = map_from_arrays(
        lit(list(filter_layout)), lit(list(filter_layout.values()))
    )[col("length")]
    key_cols = {
        "filter": layout_col[0] + shiftrightunsigned("hash", 32) % layout_col[1],
        "key": col("hash"),
    }
    in_pass = col("length").isin(*filter_layout) & col("filter").between(
        0, len(shard_sizes) - 1
    )
    words_in_pass = words.withColumns(key_cols).where(in_pass)
    bloom_filters = build_filters(
        words_in_pass, [count * bits_per_word for count in shard_sizes.values()]
    )
    letters = words_in_pass.select("length", "entry.word").mapInArrow(
        _letters_by_length, "length long, letter string"
    )
    alphabets = dict(
        letters.groupBy("length").agg(array_join(collect_set("letter"), "")).collect()
    )
    return [
        Shard(*key, bloom, alphabets.get(key[0], ""))
        for key, bloom in zip(shard_sizes, bloom_filters)
    ]


def _letters_by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    alphabets = defaultdict(set)
    for batch in batches:
        for length, word in zip(*batch.to_pydict().values()):
            alphabets[length].update(word)
    if rows := [
        {"length": length, "letter": letter}
        for length, letters in alphabets.items()
        for letter in letters
    ]:
        yield pa.RecordBatch.from_pylist(rows)


def _probe(words: DataFrame, shards: list[Shard]) -> DataFrame:
    """Return the edits that pass a Bloom filter: word ``id``, position (``place``), new ``letter`` and new ``hash``."""
    shards_bc = words.sparkSession.sparkContext.broadcast(list(map(tuple, shards)))

    def probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if hit_batches := list(
                _probe_edit_candidates(batch, list(map(Shard._make, shards_bc.value)))
            ):
                yield pa.concat_batches(hit_batches)

    source_lengths = {
        shard.length + n_deleted for shard in shards for n_deleted in (0, 1)
    }
    source_words = spread(
        words.where(col("length").isin(*source_lengths)).select(
            "id", "hash", "entry.word", "length"
        ),
        "id",
    )
    sorted_words = source_words.sortWithinPartitions("length")
    positives = materialize(
        sorted_words.mapInArrow(
            probe_batches, "id long, place long, letter string, hash long"
        )
    )
    shards_bc.destroy()
    return positives


def _probe_edit_candidates(
    words: pa.RecordBatch, shards: list[Shard]
) -> Iterator[pa.RecordBatch]:
    ids = words["id"].to_numpy()
    hashes = words["hash"].to_numpy().view(np.uint64)
    word_lengths = pc.utf8_length(words["word"]).to_numpy()
    for letters in _iter_letter_batches(words["word"]):
        for shard in shards:
            for edited, replacement, new_hashes, indices in _generate_edits(
                letters, hashes, word_lengths[letters.word], shard
            ):
                if len(hits := shard.passing(new_hashes)):
                    hit_cols = (
                        ids[edited.word[indices[hits]]],
                        edited.place[indices[hits]],
                        pa.repeat(replacement, len(hits)),
                    )
                    yield pa.record_batch(
                        [*hit_cols, new_hashes[hits].view(np.int64)],
                        schema=BLOOM_POSITIVES_SCHEMA,
                    )


def _generate_edits(
    letters: Letters, hashes: np.ndarray, word_lengths: np.ndarray, shard: Shard
) -> Iterator[tuple]:
    """Yield (letters, replacement, new hashes, letter indices) for edits that produce words of the shard's length."""
    # Deleting any letter in a run of repeats produces the same word, so only try the first.
    deleted = letters.where(
        (np.minimum(word_lengths - 1, MAX_SHARD_WORD_LENGTH) == shard.length)
        & ~letters.is_repeat
    )
    suffix_hashes = (
        hashes[deleted.word] - deleted.before - deleted.code * deleted.weight
    )
    yield deleted, "", deleted.before + suffix_hashes * pow(
        GOLDEN_GAMMA, -1, 1 << 64
    ), np.arange(len(suffix_hashes))

    replaced = letters.where(
        np.minimum(word_lengths, MAX_SHARD_WORD_LENGTH) == shard.length
    )
    base_hashes = hashes[replaced.word] - replaced.code * replaced.weight
    for letter in shard.alphabet if len(base_hashes) else ():
        indices = np.flatnonzero(replaced.code < ord(letter))
        yield replaced, letter, base_hashes[indices] + replaced.weight[indices] * ord(
            letter
        ), indices


def _iter_letter_batches(words: pa.Array) -> Iterator[Letters]:
    """Yield the words' letters in order, in batches of bounded size even if one word has millions of letters."""
    code_points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4")
    word_offsets = np.cumulative_sum(
        pc.utf8_length(words).to_numpy(), dtype=np.int64, include_initial=True
    )
    running_hashes = np.zeros(len(words), np.uint64)
    for batch_start in range(0, len(code_points), LETTER_BATCH_SIZE):
        indices = np.arange(
            batch_start, min(batch_start + LETTER_BATCH_SIZE, len(code_points))
        )
        word_indices = np.searchsorted(word_offsets, indices, "right") - 1
        positions = indices - word_offsets[word_indices]
        codes = code_points[indices].astype(np.uint64)
        weights = np.uint64(GOLDEN_GAMMA) ** (positions + 1).astype(np.uint64)
        prefix_sums = np.cumulative_sum(codes * weights, include_initial=True)
        prefix_hashes = (
            running_hashes[word_indices]
            + prefix_sums[:-1]
            - prefix_sums[np.maximum(word_offsets[word_indices] - batch_start, 0)]
        )
        yield Letters(
            word_indices,
            positions,
            codes,
            weights,
            prefix_hashes,
            (positions > 0) & (code_points[indices] == code_points[indices - 1]),
        )
        np.add.at(running_hashes, word_indices, codes * weights)
