"""Parsing of JSON documents that may be truncated or contain type mismatches."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, try_parse_json, try_variant_get

from tallyhouse.functions import ColumnLike


def parse_json_document(text: ColumnLike, schema: str) -> Column:
    """Parse one JSON object into the struct type ``schema``.

    Returns null unless the entire string is valid JSON, unlike ``from_json``, which returns partial results for
    malformed input. A field of the wrong type becomes null without affecting the other fields.
    """
    # The parser stops after the first value, so wrap the text in an outer object to force it to consume all input.
    wrapped = try_parse_json(concat(lit('{"document":'), text, lit(',"end":0}')))
    return try_variant_get(wrapped, "$.document", schema)
