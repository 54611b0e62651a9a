"""Filling text templates with random characters in SQL, for the examples that the scanners start out with.

``<d4>`` in a template stands for four characters from the alphabet ``d``. The draw depends only on the row's ``id``.
"""

import json
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    from_json,
    length,
    lit,
    pmod,
    size,
    split,
    substring,
    transform,
    xxhash64,
)

ALPHABETS = {
    "d": string.digits,
    "n": "23456789",
    "l": string.ascii_lowercase,
    "U": string.ascii_uppercase,
    "C": string.ascii_uppercase + string.digits,
    "h": string.digits + "abcdef",
    "H": string.digits + "ABCDEF",
    "m": string.ascii_letters + string.digits,
    "b": string.ascii_letters + string.digits + "+/",
    "p": string.ascii_letters + string.digits + "!#$%*?@^_&;,()+~",
}
# While a template is filled, one private-use character stands for each character still to be drawn.
PLACEHOLDERS = {name: chr(0xE000 + place) for place, name in enumerate(ALPHABETS)}


def value_for_family(values: Sequence, value_type: str) -> Column:
    """The value of the row's family. Rows take turns among as many families as there are values."""
    return from_json(lit(json.dumps(values)), f"array<{value_type}>")[
        (col("id") % len(values)).cast("int")
    ]


def render_templates(families: Sequence[Sequence[str]], name: str) -> Column:
    """A column ``name`` with one of the templates of the row's family, filled in."""

    def draw(count: Column, *salt: Column) -> Column:
        return pmod(xxhash64("id", lit(name), *salt), count).cast("int")

    def character(own: Column, place: Column) -> Column:
        return coalesce(
            substring(alphabets[own], draw(length(alphabets[own]), place) + 1, 1), own
        )

    by_placeholder = {
        PLACEHOLDERS[key]: alphabet for key, alphabet in ALPHABETS.items()
    }
    alphabets = from_json(lit(json.dumps(by_placeholder)), "map<string, string>")
    options = value_for_family(
        [
            [_expand_placeholders(template) for template in family]
            for family in families
        ],
        "array<string>",
    )
    return array_join(
        transform(split(options[draw(size(options))], ""), character), ""
    ).alias(name)


def _expand_placeholders(template: str) -> str:
    return re.sub(
        r"<(\w)(\d+)>", lambda match: PLACEHOLDERS[match[1]] * int(match[2]), template
    )
