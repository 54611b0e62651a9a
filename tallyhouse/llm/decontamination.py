"""Detect benchmark items in documents, even when they are edited, fragmented or reordered.

Each word n-gram is a seed. The benchmark's seeds are broadcast in bounded-size shards and hash-joined map-side to each
document's seeds. The number of item words covered by matching seeds is an upper bound on tile coverage, so only items
that could reach the threshold are tiled. The corpus is never shuffled, so frequent phrases cannot become hot keys.
"""

import math
import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    concat,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    hash_ngrams,
    expand_ranges,
    run_start_mask,
    word_hashes,
)
from tallyhouse.llm.batches import map_texts
from tallyhouse.llm.tiling import greedy_string_tiling
from tallyhouse.sources.scratch import materialize

# Scripts written without spaces: Thai, Lao, Myanmar, Khmer, kana and Han ideographs.
UNSPACED_SCRIPT_RANGES = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
WORD = re.compile(rf"[^\W{UNSPACED_SCRIPT_RANGES}]+|\w")
MIN_MATCH = 4
MIN_COVERAGE = 0.5
# A shard uses 24 bytes per word in each Python process.
SHARD_WORDS = 4_000_000

LEAKS_SCHEMA = """array<struct<item_id: bigint, coverage: double,
    tiles: array<struct<start: int, end: int, item_word: int, n_words: int>>>>"""


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = MIN_COVERAGE,
    min_match: int = MIN_MATCH,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Add a ``leaks`` column of benchmark items (``item_id``, ``text``) whose tile coverage meets ``min_coverage``.

    Words are case-insensitive alphanumeric sequences, or single characters in scripts without spaces. A tile is a
    sequence of at least ``min_match`` words common to both texts. Shorter items match wherever they occur in full, so
    exclude items such as "yes". Leaks are sorted by item ID and include their ``coverage`` and ``tiles``. Each tile
    holds its code point span in the document, its starting word index in the item and its length in words.

    Texts and items are never truncated, and those that are null or contain no words match nothing. Duplicate items
    count once, duplicate documents are preserved, an existing ``leaks`` column is replaced, and empty input produces
    empty output. Every ``shard_words`` words of the benchmark require one pass over the documents.
    """
    df, leaks = _with_leaks(docs, benchmark, min_coverage, min_match, shard_words)
    passthrough_cols = [
        col("row")[name].alias(name) for name in docs.drop("leaks").columns
    ]
    return df.select(*passthrough_cols, array_sort(leaks).alias("leaks"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = MIN_COVERAGE,
    min_match: int = MIN_MATCH,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Drop the documents in which ``find_leaks`` detects a leak, leaving the rest unchanged."""
    df, leaks = _with_leaks(docs, benchmark, min_coverage, min_match, shard_words)
    return df.where(size(leaks) == 0).select("row.*")


def _with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float,
    min_match: int,
    shard_words: int,
) -> tuple[DataFrame, Column]:
    df, leaks, shard_bc = (
        docs.select(struct("*").alias("row")),
        array().cast(LEAKS_SCHEMA),
        None,
    )
    for shard in _build_shards(benchmark, min_match, shard_words):
        if shard_bc:
            # Materialize the previous pass so only one shard is in memory at a time.
            df = materialize(df.select("row", leaks.alias("leaks")))
            leaks = col("leaks")
            shard_bc.destroy()
        shard_bc = docs.sparkSession.sparkContext.broadcast(shard)
        shard_leaks = map_texts(
            lambda shard_bc=shard_bc: _BenchmarkIndex(
                *shard_bc.value, min_coverage, min_match
            ).leaks,
            LEAKS_SCHEMA,
            "row.text",
        )
        leaks = concat(leaks, shard_leaks)
    return df, leaks


def _hash_tokens(text: str) -> np.ndarray:
    return word_hashes(" ".join(WORD.findall(text)).casefold().encode().split())


def _build_shards(
    benchmark: DataFrame, min_match: int, shard_words: int
) -> Iterator[tuple]:
    """Yield each shard's item IDs, item offsets, flattened tokens, sorted seeds and seed positions."""
    tokens = map_texts(
        lambda: lambda text: _hash_tokens(text).view(np.int64), "array<bigint>", "text"
    )
    items = materialize(
        benchmark.select(col("item_id").cast("long"), tokens.alias("tokens")).distinct()
    )
    n_shards = math.ceil(
        (items.agg(F.sum(size("tokens"))).first()[0] or 0) / shard_words
    )
    for shard_id in range(n_shards):
        shard = items.where(
            pmod(xxhash64("item_id", "tokens"), lit(n_shards)) == shard_id
        ).toArrow()
        token_lists = shard["tokens"].combine_chunks()
        words = token_lists.flatten().to_numpy().view(np.uint64)
        offsets = np.cumulative_sum(
            token_lists.value_lengths().to_numpy(), include_initial=True
        )
        widths = np.diff(offsets).clip(1, min_match)
        item_indices, positions = expand_ranges(offsets[:-1], offsets[1:] - widths + 1)
        seeds = np.zeros(len(positions), np.uint64)
        for width in np.unique(widths[item_indices]):
            seeds[widths[item_indices] == width] = hash_ngrams(words, width)[
                positions[widths[item_indices] == width]
            ]
        order = np.argsort(seeds)
        if len(seeds):
            yield shard["item_id"].to_pylist(), offsets, words, seeds[order], positions[
                order
            ]


class _BenchmarkIndex:
    def __init__(
        self,
        item_ids,
        offsets,
        words,
        seeds,
        positions,
        min_coverage: float,
        min_match: int,
    ):
        self.item_ids = item_ids
        self.offsets = offsets
        self.words = words
        self.seeds = seeds
        self.places = positions
        self.min_coverage = min_coverage
        self.min_match = min_match
        self.widths = set(np.minimum(np.diff(offsets), min_match).tolist()) - {0}

    def leaks(self, text: str) -> list[tuple]:
        doc_tokens, matches, spans = _hash_tokens(text), [], None
        for item in self._candidates(doc_tokens):
            item_tokens = self.words[self.offsets[item] : self.offsets[item + 1]]
            tiles = greedy_string_tiling(
                item_tokens, doc_tokens, min(self.min_match, len(item_tokens))
            )
            coverage = sum(length for _, _, length in tiles) / len(item_tokens)
            if coverage >= self.min_coverage:
                spans = spans or [word.span() for word in WORD.finditer(text)]
                tile_spans = [
                    (
                        spans[doc_start][0],
                        spans[doc_start + length - 1][1],
                        item_start,
                        length,
                    )
                    for item_start, doc_start, length in tiles
                ]
                matches.append((self.item_ids[item], coverage, sorted(tile_spans)))
        return matches

    def _candidates(self, doc_tokens: np.ndarray) -> list[int]:
        """Return the indices of items whose matching seeds may cover enough words to reach ``min_coverage``."""
        doc_seeds = np.concatenate(
            [hash_ngrams(doc_tokens, width) for width in self.widths]
        )
        matched_seeds = doc_seeds[
            self.seeds.take(np.searchsorted(self.seeds, doc_seeds), mode="clip")
            == doc_seeds
        ]
        if not len(matched_seeds):
            return []
        matched_seeds = np.unique(matched_seeds)
        seed_indices = expand_ranges(
            np.searchsorted(self.seeds, matched_seeds),
            np.searchsorted(self.seeds, matched_seeds, "right"),
        )[1]
        positions = np.sort(self.places[seed_indices])
        items = np.searchsorted(self.offsets, positions, "right") - 1
        group_starts = np.flatnonzero(run_start_mask(items))
        max_covered = np.add.reduceat(
            np.append(np.minimum(np.diff(positions), self.min_match), self.min_match),
            group_starts,
        )
        items = items[group_starts]
        return items[
            max_covered / (self.offsets[items + 1] - self.offsets[items])
            >= self.min_coverage
        ].tolist()
