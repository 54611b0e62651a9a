"""Parse the brokerage feed's XML pages, where Envelope/Body/Response/Result holds records with one element per field.

Pages are parsed with Expat on the executors. ``from_xml`` is slower, accepts pages that are malformed after the root
element, drops blank text and keeps the last occurrence of a duplicate element.
"""

from collections.abc import Collection, Iterator, Mapping
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MALFORMED_XML = "malformed_xml"
ROWS_PER_BATCH = 10_000


def read_records(
    files_df: DataFrame,
    record_types: Collection[str],
    column_tags: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per record of the given types, with its file metadata, record_type and a 1-based record_no.

    ``column_tags`` maps each output string column to its XML element; if omitted, all elements go into the ``fields``
    map. Missing, empty or nil elements become null. A malformed page yields a single row with only the file metadata
    and ``problem`` set.
    """
    fields_ddl = (
        "fields map<string, string>"
        if column_tags is None
        else ", ".join(f"{name} string" for name in column_tags)
    )
    record_schema = StructType.fromDDL(
        f"problem string, record_no int, record_type string, {fields_ddl}"
    )
    row_type = pa.struct(to_arrow_schema(record_schema))

    def parse_page(body: bytes) -> Iterator[tuple]:
        try:
            results = ElementTree.fromstring(body).iterfind(
                "{*}Body/{*}Response/{*}Result/*"
            )
        except (ElementTree.ParseError, LookupError, ValueError):
            yield MALFORMED_XML, *[None] * (len(record_schema) - 1)
            return
        for record_no, record in enumerate(
            (
                element
                for element in results
                if _strip_namespace(element.tag) in record_types
            ),
            1,
        ):
            fields = _fields(record)
            yield None, record_no, _strip_namespace(record.tag), *(
                map(fields.get, column_tags.values()) if column_tags else [fields]
            )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_indices, rows = [], []
            for index, body in enumerate(batch["body"]):
                rows += parse_page(body.as_py())
                file_indices += [index] * (len(rows) - len(file_indices))
                if len(rows) >= ROWS_PER_BATCH or index == batch.num_rows - 1:
                    file_metadata = batch.drop_columns("body").take(
                        pa.array(file_indices, pa.int32())
                    )
                    columns = file_metadata.columns + pa.array(rows, row_type).flatten()
                    yield pa.record_batch(
                        columns, names=file_metadata.schema.names + record_schema.names
                    )
                    file_indices, rows = [], []

    return files_df.mapInArrow(
        parse_batches,
        StructType(files_df.drop("body").schema.fields + record_schema.fields),
    )


def get_valid_records(records_df: DataFrame) -> DataFrame:
    """Return the records whose ``problem`` is null."""
    return records_df.where(col("problem").isNull()).drop("problem")


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return the rows to quarantine: malformed pages and records with ``problem`` set."""
    return records_df.where(col("problem").isNotNull())


def _fields(record: ElementTree.Element) -> dict[str, str | None]:
    """Map child element names to their text, keeping the first occurrence of a duplicate name."""
    return {
        _strip_namespace(element.tag): (
            None if element.attrib and _is_nil(element) else element.text or None
        )
        for element in reversed(record)
    }


def _is_nil(element: ElementTree.Element) -> bool:
    return any(
        _strip_namespace(name) == "nil" and value == "true"
        for name, value in element.items()
    )


def _strip_namespace(qualified_name: str) -> str:
    return qualified_name.rpartition("}")[2]
