"""Compute per-section or per-field token counts that sum to the document total.

Encoding sections separately gives incorrect counts because tokens can cross section boundaries. Instead, each document
is encoded once and its tokens' character spans are interval-joined to its sections. Both are in the same row, so the
join is a merge of two sorted lists and needs no shuffle.
"""

import base64
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    lit,
    split,
    struct,
    transform,
    zip_with,
)

from tallyhouse.llm.arrays import expand_ranges, run_start_mask
from tallyhouse.llm.batches import map_texts, sanitize_text, with_struct_fields
from tallyhouse.llm.spans import bind, prefix_scan

# The GPT-2 split pattern. Consuming whitespace in blocks gives the same matches and avoids stack overflow on long runs.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{256})*\s+(?!\S)|\s+"""

# Sort keys for assigning a token to one of the sections it overlaps. The lowest key wins; ties go to the earliest.
CROSSING_RULES = {
    "largest_overlap": lambda section_idx, overlap: -overlap,
    "first": lambda section_idx, overlap: section_idx,
    "last": lambda section_idx, overlap: -section_idx,
}

COUNTS_SCHEMA = """struct<n_tokens: bigint, n_unassigned: bigint, sections: array<
    struct<name: string, start: int, end: int, n_tokens: bigint, n_crossing: bigint, token_share: double>>>"""


def count_tokens(
    docs: DataFrame,
    ranks_file: str | Path,
    sections: Column | None = None,
    text: str | Column = "text",
    rule: str = "largest_overlap",
    split_pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Tokenize each text with a byte-level vocabulary and add ``n_tokens``, ``sections`` and ``n_unassigned``.

    ``sections`` is an array of (``name``, ``start``, ``end``) with code point offsets and defaults to the text's lines.
    Sections are returned sorted by start, each with:

    - ``n_tokens``: the tokens assigned to it by ``rule``. Section counts plus ``n_unassigned`` sum to the text's total.
    - ``n_crossing``: how many of those tokens also overlap another section.
    - ``token_share``: its fractional count when crossing tokens are instead prorated by character overlap.

    Null bounds default to the start or end of the text, and all bounds are clamped to the text. Where sections overlap,
    the shared characters belong to the earlier one. Null sections are dropped. A null or empty text has no tokens.
    Special tokens are treated as ordinary text.
    """
    if rule not in CROSSING_RULES:
        raise ValueError(f"rule must be one of {', '.join(CROSSING_RULES)}")
    ranks_bytes = Path(ranks_file).read_bytes()
    docs = with_struct_fields(
        docs,
        struct(
            (line_sections(text) if sections is None else sections).alias("sections")
        ),
    )
    return with_struct_fields(
        docs,
        map_texts(
            lambda: _TokenCounter(ranks_bytes, split_pattern, rule),
            COUNTS_SCHEMA,
            text,
            col("sections"),
        ),
    )


def count_field_tokens(
    df: DataFrame,
    ranks_file: str | Path,
    fields: Sequence[str],
    separator: str = "\n",
    **options,
) -> DataFrame:
    """Concatenate ``fields`` and run ``count_tokens`` with one section per field. Null fields are treated as empty."""
    values = [sanitize_text(field) for field in fields]
    sections = []
    start = lit(0)
    for field, value in zip(fields, values):
        sections.append(_section_struct(lit(field), start, start + F.length(value)))
        start = start + F.length(value) + len(separator)
    return count_tokens(
        df, ranks_file, array(*sections), concat_ws(separator, *values), **options
    )


def line_sections(text: str | Column = "text") -> Column:
    """Return one section named ``line`` per line, including its line break. An empty text has one empty line."""

    def build_sections(lengths: Column) -> Column:
        return zip_with(
            lengths,
            prefix_scan(lengths),
            lambda length, end: _section_struct(lit("line"), end - length, end),
        )

    return bind(
        transform(split(sanitize_text(text), "\n"), lambda line: F.length(line) + 1),
        build_sections,
    )


def _section_struct(name: Column, start: Column, end: Column) -> Column:
    return struct(name.alias("name"), start.alias("start"), end.alias("end"))


class _TokenCounter:
    def __init__(self, ranks_bytes: bytes, split_pattern: str, rule: str):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks_bytes.splitlines())
        }
        self.encoding = tiktoken.Encoding(
            "counts", pat_str=split_pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self.widths = np.zeros(self.encoding.n_vocab, np.int64)
        self.widths[list(ranks.values())] = [len(token) for token in ranks]
        self.preference = CROSSING_RULES[rule]

    def __call__(self, text: str, sections: list[dict] | None) -> tuple:
        token_starts, token_ends = self._token_spans(text)
        names, starts, ends = _make_sections_disjoint(sections or [], len(text))

        token_idx, section_idx = expand_ranges(
            np.searchsorted(ends, token_starts, "right"),
            np.searchsorted(starts, token_ends),
        )
        overlap = np.minimum(token_ends[token_idx], ends[section_idx]) - np.maximum(
            token_starts[token_idx], starts[section_idx]
        )
        token_idx = token_idx[overlap > 0]
        section_idx = section_idx[overlap > 0]
        overlap = overlap[overlap > 0]

        assignments = np.lexsort((self.preference(section_idx, overlap), token_idx))[
            run_start_mask(token_idx)
        ]
        is_crossing = np.bincount(token_idx)[token_idx[assignments]] > 1
        token_counts = np.bincount(section_idx[assignments], minlength=len(names))
        crossing_counts = np.bincount(
            section_idx[assignments[is_crossing]], minlength=len(names)
        )
        shares = np.bincount(
            section_idx,
            overlap / np.bincount(token_idx, overlap)[token_idx],
            len(names),
        )
        columns = (
            values.tolist()
            for values in (starts, ends, token_counts, crossing_counts, shares)
        )
        return (
            len(token_starts),
            len(token_starts) - len(assignments),
            list(zip(names, *columns)),
        )

    def _token_spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's character span. A character split across tokens is included in all of their spans."""
        byte_lengths = self.widths[
            self.encoding.encode_to_numpy(text, disallowed_special=())
        ]
        byte_ends = np.cumsum(byte_lengths)
        byte_to_char = (
            np.cumsum(np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80) - 1
        )
        return byte_to_char[byte_ends - byte_lengths], byte_to_char[byte_ends - 1] + 1


def _make_sections_disjoint(
    sections: list[dict | None], text_length: int
) -> tuple[list[str], np.ndarray, np.ndarray]:
    sorted_sections = sorted(
        filter(None, sections), key=lambda section: section["start"] or 0
    )
    bounds = [
        (
            section["start"] or 0,
            text_length if section["end"] is None else section["end"],
        )
        for section in sorted_sections
    ]
    monotonic_bounds = np.maximum.accumulate(
        np.array(bounds, np.int64).ravel().clip(0, text_length)
    )
    return (
        [section["name"] for section in sorted_sections],
        monotonic_bounds[0::2],
        monotonic_bounds[1::2],
    )
