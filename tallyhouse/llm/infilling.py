"""Fill-in-the-middle examples: a text's middle is moved to its end, so that a model learns to write between two parts.

The byte offsets at which a text may be cut form a ``BoundarySet``, from which two draws select the cuts. Only those
offsets come back from Python; the text is sliced where it lies, and nothing is shuffled. See M. Bavarian et al.,
*Efficient training of language models to fill in the middle*, 2022.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import permutations, product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    greatest,
    length,
    lit,
    sha2,
    struct,
    substring,
    substring_index,
    when,
)

from tallyhouse.functions import named
from tallyhouse.llm.batches import map_texts, sanitize_text, with_struct_fields
from tallyhouse.llm.boundaries import CHUNK_SIZE, BoundarySet
from tallyhouse.llm.spans import bind

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))

# Whether a unit begins at a byte of UTF-8, given the byte before. A word or a line includes the white space after it.
UNIT_STARTS = {
    "code_point": lambda before, at: at & 0xC0 != 0x80,
    "word": lambda before, at: IS_SPACE[before] & ~IS_SPACE[at],
    "line": lambda before, at: before == ord("\n"),
}


@dataclass(frozen=True)
class InfillingConfig:
    """``percent`` of the texts are cut between two ``unit``s, and ``suffix_first_percent`` of those end first.

    ``markers`` announce the prefix, the suffix and the middle. All draws come from the SHA-256 of ``<seed>:<doc_id>``,
    so a retried task repeats them and another seed gives another epoch.
    """

    unit: str = "code_point"
    percent: int = 90
    suffix_first_percent: int = 20
    seed: int = 1
    markers: tuple[str, str, str] = ("<P>", "<S>", "<M>")

    def __post_init__(self):
        if self.unit not in UNIT_STARTS:
            raise ValueError(f"unit must be one of {', '.join(UNIT_STARTS)}")
        is_nested = any(one in other for one, other in permutations(self.markers, 2))
        pairs = product(self.markers, repeat=2)
        if is_nested or any(
            one.endswith(other[:size])
            for one, other in pairs
            for size in range(1, len(other))
        ):
            raise ValueError(
                "markers that can overlap each other could not be found again"
            )


def fill_in_middle(
    docs: DataFrame, infilling: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Add each text's ``n`` units, its ``form``, the ``output``, and ``prefix_chars`` and ``middle_chars``.

    The form ``psm`` has prefix, suffix and middle, each after its marker, and ``spm`` swaps the first two. A text stays
    ``plain``, with null lengths, if it is not drawn, is null or empty, holds a marker, or has a null ``doc_id``. Two
    equal cuts give an empty middle. Rows that repeat an id get the same draws, and all stay. A text of any length is
    cut whole, with U+FFFD for bytes that are not UTF-8. Columns of the added names are replaced. No rows give no rows.
    """
    text = sanitize_text()
    digest = sha2(concat(lit(f"{infilling.seed}:"), col("doc_id").cast("string")), 256)
    first, second, chance, order = (
        conv(substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)
    )
    has_marker = greatest(*(text.contains(marker) for marker in infilling.markers))
    layout = when(order % 100 < infilling.suffix_first_percent, SUFFIX_FIRST).otherwise(
        PREFIX_FIRST
    )
    form = when(
        (text != "") & ~has_marker & (chance % 100 < infilling.percent), layout
    ).otherwise(PLAIN)
    select_cuts = partial(_select_cuts, infilling.unit)
    cuts = map_texts(
        lambda: select_cuts,
        "struct<n: bigint, start: int, stop: int>",
        "text",
        first,
        second,
    )
    plan = struct(text.alias("text"), form.alias("form"), cuts.alias("cuts"))
    return with_struct_fields(docs, bind(plan, partial(_format_fim_example, infilling)))


def restore_text(
    output: Column, form: Column, infilling: InfillingConfig = InfillingConfig()
) -> Column:
    """The text that an ``output`` was made from."""

    def announced_by(marker: str) -> Column:
        part = substring_index(output, marker, -1)
        for other in infilling.markers:
            part = part if other == marker else substring_index(part, other, 1)
        return part

    prefix, suffix, middle = map(announced_by, infilling.markers)
    return when(form == PLAIN, output).otherwise(concat(prefix, middle, suffix))


def find_unit_boundaries(text: bytes, unit: str) -> BoundarySet:
    """The byte offsets before, between and after the units of a UTF-8 text."""
    padded = np.frombuffer(b"\0" + text + b"\0", np.uint8)

    def chunks() -> Iterator[np.ndarray]:
        for start in range(0, len(text) + 1, CHUNK_SIZE):
            window = padded[start : start + CHUNK_SIZE + 1]
            marks = UNIT_STARTS[unit](window[:-1], window[1:])
            marks[0] |= start == 0
            marks[-1] |= start + CHUNK_SIZE > len(text)
            yield marks

    return BoundarySet(chunks())


def _select_cuts(unit: str, text: str, *draws: int | None) -> tuple[int, ...]:
    boundaries = find_unit_boundaries(text.encode(), unit)
    return len(boundaries) - 1, *sorted(
        boundaries.select((draw or 0) % len(boundaries)) for draw in draws
    )


def _format_fim_example(infilling: InfillingConfig, plan: Column) -> Column:
    encoded = plan["text"].cast("binary")
    form = plan["form"]
    start = plan["cuts"]["start"]
    stop = plan["cuts"]["stop"]
    extents = (lit(0), start), (stop, length(encoded)), (start, stop)
    parts = [
        substring(encoded, begin + 1, end - begin).cast("string")
        for begin, end in extents
    ]
    prefix, suffix, middle = (
        concat(lit(marker), part) for marker, part in zip(infilling.markers, parts)
    )
    output = (
        when(form == PREFIX_FIRST, concat(prefix, suffix, middle))
        .when(form == SUFFIX_FIRST, concat(suffix, prefix, middle))
        .otherwise(plan["text"])
    )
    prefix_chars, _, middle_chars = (
        when(form != PLAIN, length(part)).cast("long") for part in parts
    )
    lengths = {"prefix_chars": prefix_chars, "middle_chars": middle_chars}
    return struct(
        *named({"n": plan["cuts"]["n"], "form": form, **lengths, "output": output})
    )
