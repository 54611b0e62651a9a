"""SentencePiece normalization that tracks the source offset of each normalized byte."""

import re
from collections.abc import Sequence

import numpy as np

from tallyhouse.llm.arrays import run_start_mask

SPACE = ord(" ")
SPACE_SYMBOL = "\N{LOWER ONE EIGHTH BLOCK}".encode()


class CharacterMap:
    """A model's precompiled normalization rules: a size header, a double-array trie, and null-terminated replacements."""

    def __init__(self, charsmap: bytes):
        trie_end = 4 + int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap[4:trie_end], "<u4").astype(np.int64)
        self.labels = units & 0x800000FF
        self.has_leaf = units & 0x100 != 0
        self.offsets = (units >> 10) << ((units & 0x200) >> 6)
        self.values = units & 0x7FFFFFFF
        self.replacements = charsmap[trie_end:]

    def longest_rules(
        self, codes: np.ndarray, starts: np.ndarray
    ) -> dict[int, tuple[int, bytes]]:
        """Map each matching start offset to its longest rule's length and replacement, via vectorized trie traversal."""
        matches, depth = {}, 0
        nodes = np.repeat(self.offsets[:1], len(starts))
        while len(nodes):
            next_codes = codes[starts + depth]
            nodes = nodes ^ next_codes
            has_transition = self.labels[nodes] == next_codes
            starts = starts[has_transition]
            nodes = nodes[has_transition]
            depth = depth + 1
            is_match = self.has_leaf[nodes]
            nodes = nodes ^ self.offsets[nodes]
            for start, offset in zip(
                starts[is_match].tolist(), self.values[nodes[is_match]].tolist()
            ):
                matches[start] = (
                    depth,
                    self.replacements[offset : self.replacements.index(0, offset)],
                )
            has_more = starts + depth < len(codes)
            starts, nodes = starts[has_more], nodes[has_more]
        return matches


class Normalizer:
    """Applies a model's ``normalizer_spec``. User-defined ``symbols`` are never rewritten."""

    def __init__(
        self, spec, symbols: Sequence[str] = (), space_as_suffix: bool = False
    ):
        self.character_map = CharacterMap(spec.precompiled_charsmap)
        self.squeezes = spec.remove_extra_whitespaces
        self.space = SPACE_SYMBOL if spec.escape_whitespaces else b" "
        self.prefix = (
            self.space if spec.add_dummy_prefix and not space_as_suffix else b""
        )
        self.suffix = self.space if spec.add_dummy_prefix and space_as_suffix else b""
        symbol_pattern = "|".join(
            map(re.escape, sorted(symbols, key=len, reverse=True))
        )
        self.symbols = (
            re.compile(f"(?=({symbol_pattern}))".encode()) if symbols else None
        )

    def normalize(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalized text and the ``source`` offset of each of its bytes, plus the end offset."""
        text, starts, sizes = self._rewrite(source)
        codes = np.frombuffer(text, np.uint8)
        offsets = np.repeat(starts, sizes)
        if self.squeezes:
            starts = starts[(sizes != 1) | ~np.isin(starts, offsets[codes == SPACE])]
            codes, offsets = _collapse_spaces(codes, offsets)
        if not len(starts):
            return b"", np.zeros(1, np.int32)

        text = self.prefix + codes.tobytes().replace(b" ", self.space)
        end = len(source)
        widths = np.where(codes == SPACE, len(self.space), 1)
        offsets = np.concatenate(
            [np.full(len(self.prefix), starts[0]), np.repeat(offsets, widths)]
        )
        length = len(text)
        while self.squeezes and text.endswith(self.space, 0, length):
            length -= len(self.space)
            end = offsets[length]
        offsets = np.concatenate(
            [offsets[:length], np.full(len(self.suffix) + 1, end)], dtype=np.int32
        )
        return text[:length] + self.suffix, offsets

    def _rewrite(self, source: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Scan left to right, applying the longest matching rule or copying one character if none matches.

        Return the rewritten text and, for each step, its source offset and output length in bytes.
        """
        codes = np.frombuffer(source, np.uint8)
        is_start = codes & 0xC0 != 0x80
        rules = self.character_map.longest_rules(codes, np.flatnonzero(is_start))
        if self.symbols:
            rules |= {
                match.start(): (len(match[1]), match[1])
                for match in self.symbols.finditer(source)
            }
        parts, replacement_sizes, position = [], {}, 0
        for start, (length, replacement) in sorted(rules.items()):
            if start >= position:
                parts += source[position:start], replacement
                replacement_sizes[start], position = len(replacement), start + length
                is_start[start + 1 : position] = False
        starts = np.flatnonzero(is_start)
        sizes = np.diff(starts, append=len(source))
        sizes[np.searchsorted(starts, np.fromiter(replacement_sizes, np.int64))] = list(
            replacement_sizes.values()
        )
        return b"".join([*parts, source[position:]]), starts, sizes


def _collapse_spaces(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Strip leading spaces and collapse each remaining run to the spaces emitted by its first rewrite step."""
    is_space = codes == SPACE
    run_start = np.maximum.accumulate(
        np.where(run_start_mask(is_space), np.arange(len(codes)), 0)
    )
    keep_mask = ~is_space | (run_start > 0) & (offsets == offsets[run_start])
    return codes[keep_mask], offsets[keep_mask]
