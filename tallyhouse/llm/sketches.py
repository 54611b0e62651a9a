"""MinHash LSH bands and odd sketches over word shingles.

An odd sketch compresses a MinHash sample into a bitmap by flipping one bit per element. Shared elements cancel when two
bitmaps are XORed, so the popcount estimates the size of the samples' symmetric difference. The estimate is more
accurate for more similar samples. See M. Mitzenmacher, R. Pagh and N. Pham, *Efficient estimation for high similarities
using odd sketches*, WWW 2014.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, count, pairwise

import numpy as np

from tallyhouse.llm.arrays import (
    dense_ranks,
    hash_ngrams,
    mix64,
    run_start_mask,
    word_hashes,
)

SUMMARY_SCHEMA = "struct<n_shingles: bigint, bands: array<bigint>, sketch: binary>"
SPACE = re.compile(r"\s", re.ASCII)
CHARS_AT_ONCE = 1 << 18
SHINGLE_BATCH_SIZE = 2048
# Sketch error allowed, in standard deviations, before a candidate pair is pruned.
TOLERANCE = 5


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Texts are linked if their shingle sets have at least ``percent`` Jaccard similarity.

    Text is split into words on ASCII whitespace, and only A-Z is lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle. A pair with similarity s collides in at least one of the ``bands`` with probability
    1 - (1 - s^band_rows)^bands. With the defaults, the false negative rate is 3 in a million at 0.8 and 1 in 100
    million at 0.85. The odd sketch compresses the ``samples`` smallest hashes (bottom-k MinHash) into ``sketch_bits``
    bits, which must be a multiple of 64.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 5
    samples: int = 2048
    sketch_bits: int = 2048

    def links(self, text: str, other: str) -> bool:
        """Return whether two texts meet the similarity threshold, using their full shingle sets."""
        left, right = self.shingle_sets([text, other])
        return bool(
            self.is_link(
                len(np.intersect1d(left, right, assume_unique=True)),
                len(left) + len(right),
            )
        )

    def is_link(
        self, intersection_size: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether two sets meet the threshold, given their intersection size and the sum of their sizes."""
        return (intersection_size > 0) & (
            100 * intersection_size >= self.percent * (total_size - intersection_size)
        )

    def shingle_sets(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Encode each text's distinct shingles as integer ids. The ids are not hashes, so they cannot collide."""
        vocabulary = defaultdict(count(1).__next__)
        sequences = []
        for text in texts:
            word_ids = np.concatenate(
                [
                    np.fromiter(map(vocabulary.__getitem__, batch), np.int32)
                    for batch in _iter_word_batches(text)
                ]
            )
            padding = max(self.shingle_words - len(word_ids), 0) if len(word_ids) else 0
            sequences.append(np.append(word_ids, np.zeros(padding, np.int32)))
        word_ids = np.concatenate(sequences)
        base = len(vocabulary) + 1
        shingles, bound = word_ids.astype(np.int64), base
        for offset in range(1, self.shingle_words):
            if bound * base >> 63:
                shingles, bound = dense_ranks(shingles), len(shingles)
            shingles, bound = shingles[:-1] * base + word_ids[offset:], bound * base
        text_ranges = pairwise(accumulate(map(len, sequences), initial=0))
        sorted_shingles = (
            np.sort(shingles[start : max(stop - self.shingle_words + 1, start)])
            for start, stop in text_ranges
        )
        return [ids[run_start_mask(ids)] for ids in sorted_shingles]

    def shingle_hashes(self, text: str) -> np.ndarray:
        """Return the distinct 64-bit hashes of a text's shingles in ascending order."""
        token_hashes = np.concatenate(list(map(word_hashes, _iter_word_batches(text))))
        hashes = np.sort(
            hash_ngrams(token_hashes, min(self.shingle_words, len(token_hashes)))
        )
        return hashes[run_start_mask(hashes)]

    def summarizer(self) -> Callable[[str], tuple]:
        """Return a function that computes a text's shingle count, LSH band keys and odd sketch."""
        seeds = mix64(np.arange(1, 1 + self.bands * self.band_rows, dtype=np.uint64))
        masks = (seeds >> 32).astype(np.uint32)[:, None]
        multipliers = (seeds | 1).astype(np.uint32)[:, None]

        def summarize(text: str) -> tuple:
            hashes = self.shingle_hashes(text)
            if not len(hashes):
                return 0, [], None
            batches = np.split(
                hashes.astype(np.uint32),
                range(SHINGLE_BATCH_SIZE, len(hashes), SHINGLE_BATCH_SIZE),
            )
            signature = np.min(
                [((batch ^ masks) * multipliers).min(axis=1) for batch in batches],
                axis=0,
            )
            bands = (
                mix64(signature + seeds).reshape(self.bands, self.band_rows).sum(axis=1)
            )
            sample = hashes[: self.samples]
            flip_counts = np.bincount(
                (sample % self.sketch_bits).astype(np.int64), minlength=self.sketch_bits
            )
            return (
                len(hashes),
                bands.view(np.int64),
                np.packbits(flip_counts & 1).tobytes(),
            )

        return summarize

    def estimate(self, hamming_distances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Estimate each pair's Jaccard similarity from sketch Hamming distances and a (2, n) array of set sizes."""
        half_bits = self.sketch_bits / 2
        symmetric_diff_size = -half_bits * np.log1p(
            -np.minimum(hamming_distances, half_bits - 1) / half_bits
        )
        sample_sizes = np.minimum(sizes, self.samples)
        intersection_size = (
            (sample_sizes.sum(axis=0) - symmetric_diff_size)
            / 2
            / (sample_sizes / sizes).min(axis=0)
        ).clip(0, sizes.min(axis=0))
        return intersection_size / (sizes.sum(axis=0) - intersection_size)

    def may_link(self, hamming_distances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return whether each pair could meet the threshold, with at most a 1 in a million false negative rate."""
        min_overlap = -(-self.percent * sizes.sum(axis=0) // (100 + self.percent))
        sample_sizes = np.minimum(sizes, self.samples)
        sample_rate = sample_sizes / sizes
        overlap_ratio = np.minimum(min_overlap / sizes, 1)
        # The number of shared shingles in each sample is hypergeometric. The samples' overlap is the smaller count.
        sample_overlap = (
            min_overlap * sample_rate
            - TOLERANCE
            * np.sqrt(
                sample_sizes * overlap_ratio * (1 - overlap_ratio) * (1 - sample_rate)
            )
        ).min(axis=0)
        symmetric_diff_size = np.maximum(
            sample_sizes.sum(axis=0) - 2 * sample_overlap, 0
        )
        load = 4 * symmetric_diff_size / self.sketch_bits
        expected = -self.sketch_bits / 2 * np.expm1(-load / 2)
        stddev = np.sqrt(
            self.sketch_bits / 4 * np.maximum(1 - np.exp(-load) * (1 + load), 0)
        )
        return (min_overlap <= sizes.min(axis=0)) & (
            hamming_distances
            <= np.minimum(symmetric_diff_size, expected + TOLERANCE * stddev)
        )


def _iter_word_batches(text: str) -> Iterator[list[bytes]]:
    """Yield words in batches of about ``CHARS_AT_ONCE`` characters to limit the memory overhead of Python objects."""
    start = 0
    while space := SPACE.search(text, start + CHARS_AT_ONCE):
        yield text[start : space.start()].encode().lower().split()
        start = space.end()
    yield text[start:].encode().lower().split()
