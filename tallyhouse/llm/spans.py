"""Find text spans, extract their context and redact them using only Spark SQL functions.

Each text's spans are stored in an array in the same row, so no shuffle is needed. Offsets are zero-based code point
positions with exclusive ends. Runtime is near-linear even for long texts with many matches.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    concat,
    decode,
    encode,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

CONTEXT_CHARS = 40
BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of once per reference and array element."""
    return transform(array(value), lambda bound: func(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the cumulative sum or maximum of an array of counts, doubling the stride at each step."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(counts: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(counts) + 1).cast("int")), counts, scan_step
        )

    return bind(values.cast("array<int>"), scan)


def apply_if_nonempty(values: Column, func: Callable[[Column], Column]) -> Column:
    """Return the array ``func(values)``, short-circuiting to an empty array if there are no values."""
    return bind(
        values, lambda items: when(size(items) > 0, func(items)).otherwise(array())
    )


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as (``start``, ``end``, ``value``) structs.

    The pattern must not match the empty string.
    """

    def build_span(value: Column, end: Column) -> Column:
        return struct(
            (end - length(value)).alias("start"), end.alias("end"), value.alias("value")
        )

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        segment_lengths = zip_with(
            gaps, values, lambda gap, value: length(gap) + length(value)
        )
        return zip_with(values, prefix_scan(segment_lengths), build_span)

    return apply_if_nonempty(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def with_context(text: Column, spans: Column) -> Column:
    """Add ``before`` and ``after`` fields containing the text surrounding each span."""

    def add_context(encoded: Column, span: Column) -> Column:
        before = _substring_utf32(
            encoded, greatest(span["start"] - CONTEXT_CHARS, lit(0)), span["start"]
        )
        after = _substring_utf32(encoded, span["end"], span["end"] + CONTEXT_CHARS)
        return span.withField("before", before).withField("after", after)

    def add_context_to_all(matches: Column) -> Column:
        return bind(
            _encode_utf32(text),
            lambda encoded: transform(matches, lambda span: add_context(encoded, span)),
        )

    return apply_if_nonempty(spans, add_context_to_all)


def transform_with_prior_max_end(
    spans: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(span, prior_max_end)`` to each span, passing the maximum end offset of the preceding spans.

    ``spans`` must be sorted by start and already bound (see ``bind``).
    """
    max_ends = concat(array(lit(0)), prefix_scan(spans["end"], greatest))
    return zip_with(spans, F.slice(max_ends, 1, size(spans)), func)


def redact(text: Column, spans: Column, label: Callable[[Column], Column]) -> Column:
    """Replace each span with its label. Spans must be sorted by start; overlapping spans share the first label."""

    def replace_spans(matches: Column, encoded: Column) -> Column:
        def build_segment(span: Column, prior_max_end: Column) -> Column:
            return when(
                span["start"] >= prior_max_end,
                concat(
                    _substring_utf32(encoded, prior_max_end, span["start"]), label(span)
                ),
            )

        suffix = _substring_utf32(encoded, array_max(matches["end"]), length(text))
        return concat(
            array_join(transform_with_prior_max_end(matches, build_segment), ""), suffix
        )

    def replace_if_nonempty(matches: Column) -> Column:
        return when(
            size(matches) > 0,
            bind(_encode_utf32(text), lambda encoded: replace_spans(matches, encoded)),
        ).otherwise(text)

    return bind(spans, replace_if_nonempty)


def count_matches(text: Column, pattern: str) -> Column:
    """Count the matches of a pattern in the text."""
    return regexp_count(text, lit(pattern))


def _encode_utf32(text: Column) -> Column:
    """Encode the text as fixed-width UTF-32, so offsets can be accessed without scanning from the start."""
    return encode(text, "UTF-32")


def _substring_utf32(encoded: Column, start: Column, end: Column) -> Column:
    # The decoder strips one leading byte order mark, so prepend one to preserve any that belongs to the text.
    return decode(
        concat(
            lit(BYTE_ORDER_MARK), substring(encoded, start * 4 + 1, (end - start) * 4)
        ),
        "UTF-32",
    )
