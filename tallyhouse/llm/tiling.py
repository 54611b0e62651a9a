"""Greedy string tiling with Karp-Rabin rolling hashes.

See M. J. Wise, *String similarity via greedy string tiling and running Karp-Rabin matching*, 1993.
"""

from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np

from tallyhouse.llm.arrays import GOLDEN_GAMMA

BASE = GOLDEN_GAMMA
INVERSE_BASE = pow(BASE, -1, 1 << 64)


def greedy_string_tiling(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Return the tiles (pattern start, text start, length) matched between two sequences of 64-bit tokens.

    Repeatedly marks the longest match between unmarked tokens, down to ``min_match`` tokens, so no token is used twice
    and tiles can match in any order. Ties are broken by the earliest start in the pattern, then in the text. Matching
    pairs are never enumerated, so repetitive texts add no extra cost.
    """
    pattern_seq = _MarkedSequence(pattern)
    text_seq = _MarkedSequence(text)
    tiles = []
    length = min(len(pattern), len(text)) + 1
    while length := _longest_match_length(pattern_seq, text_seq, min_match, length - 1):
        tiles += _mark_matches(pattern_seq, text_seq, length)
    return tiles


class _MarkedSequence:
    """A sequence that tracks marked tokens and uses prefix sums to hash any window in constant time."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.marks = np.zeros(len(tokens), bool)
        self.prefixes = np.cumulative_sum(
            tokens * np.cumprod(np.full_like(tokens, BASE)), include_initial=True
        )
        self.unshift = np.cumprod(np.full_like(tokens, INVERSE_BASE))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of all unmarked windows of the given length."""
        cumulative_marks = np.cumulative_sum(self.marks, include_initial=True)
        starts = np.flatnonzero(cumulative_marks[length:] == cumulative_marks[:-length])
        return (
            starts,
            (self.prefixes[starts + length] - self.prefixes[starts])
            * self.unshift[starts],
        )

    def is_free(self, start: int, length: int) -> bool:
        """Return whether a window is still unmarked.

        Existing tiles are at least as long as the window, so any overlapping tile covers one of its endpoints.
        """
        return not (self.marks[start] or self.marks[start + length - 1])


def _longest_match_length(
    pattern_seq: _MarkedSequence,
    text_seq: _MarkedSequence,
    min_length: int,
    max_length: int,
) -> int:
    """Binary search the range for the longest length at which two unmarked windows share a hash, or return 0."""
    best_length, length = 0, max_length
    while min_length <= max_length:
        pattern_hashes = pattern_seq.windows(length)[1]
        if (
            len(pattern_hashes)
            and np.isin(text_seq.windows(length)[1], pattern_hashes).any()
        ):
            best_length, min_length = length, length + 1
        else:
            max_length = length - 1
        length = (min_length + max_length) // 2
    return best_length


def _mark_matches(
    pattern_seq: _MarkedSequence, text_seq: _MarkedSequence, length: int
) -> Iterator[tuple[int, int, int]]:
    (pattern_starts, pattern_hashes), (text_starts, text_hashes) = pattern_seq.windows(
        length
    ), text_seq.windows(length)
    is_candidate = np.isin(text_hashes, pattern_hashes)
    text_starts_by_hash = defaultdict(deque)
    for text_start, window_hash in zip(
        text_starts[is_candidate].tolist(), text_hashes[is_candidate].tolist()
    ):
        text_starts_by_hash[window_hash].append(text_start)
    for pattern_start, window_hash in zip(
        pattern_starts.tolist(), pattern_hashes.tolist()
    ):
        queue = text_starts_by_hash[window_hash]
        window = pattern_seq.tokens[pattern_start : pattern_start + length]
        while queue and not text_seq.is_free(queue[0], length):
            queue.popleft()
        for text_start in queue if pattern_seq.is_free(pattern_start, length) else ():
            if text_seq.is_free(text_start, length) and np.array_equal(
                window, text_seq.tokens[text_start : text_start + length]
            ):
                pattern_seq.marks[pattern_start : pattern_start + length] = (
                    text_seq.marks[text_start : text_start + length]
                ) = True
                yield pattern_start, text_start, length
                break
