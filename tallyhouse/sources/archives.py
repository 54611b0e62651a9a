"""Read delimited text from ZIP archives."""

import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# Spark reads thousands of chunks at a time, so each has to be small.
CHUNK_CHARACTERS = 1 << 14
BATCH_CHARACTERS = 1 << 22
CHUNK_SCHEMA = "file_id bigint, header string, text string, is_broken boolean"

_ARROW_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "header": pa.string(),
        "text": pa.string(),
        "is_broken": pa.bool_(),
    }
)

# Exceptions the standard library raises for corrupt, empty or encrypted archives, and for invalid UTF-8.
_ARCHIVE_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    IndexError,
    RuntimeError,
    ValueError,
)


def unzip_chunks(
    files_df: DataFrame, chunk_characters: int = CHUNK_CHARACTERS
) -> DataFrame:
    """Decompress the first member of each archive into chunks of whole lines, each with the member's ``header`` line.

    Spark cannot read ZIP, so this step runs in Python; splitting and casting the lines is left to the JVM. Members
    are streamed rather than fully loaded into memory. Every file yields at least one row. If an archive is unreadable
    or contains invalid UTF-8, its last row has ``is_broken`` set.
    """

    def decompress_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks, buffered_characters = [], 0
        for batch in batches:
            for file_id, body in zip(batch["file_id"], batch["body"]):
                for chunk in _read_member_chunks(body.as_py(), chunk_characters):
                    chunks.append({"file_id": file_id.as_py(), **chunk})
                    buffered_characters += len(chunk["header"]) + len(chunk["text"])
                    if buffered_characters >= BATCH_CHARACTERS:
                        yield pa.RecordBatch.from_pylist(chunks, _ARROW_SCHEMA)
                        chunks, buffered_characters = [], 0
        yield pa.RecordBatch.from_pylist(chunks, _ARROW_SCHEMA)

    return files_df.select("file_id", "body").mapInArrow(
        decompress_batches, CHUNK_SCHEMA
    )


def _read_member_chunks(body: bytes, chunk_characters: int) -> Iterator[dict]:
    try:
        with zipfile.ZipFile(io.BytesIO(body)) as archive, archive.open(
            archive.infolist()[0]
        ) as member:
            stream = io.TextIOWrapper(member, encoding="utf-8-sig", newline="\n")
            header = next(filter(None, (line.rstrip("\r\n") for line in stream)), "")
            while True:
                text = "".join(stream.readlines(chunk_characters))
                yield {"header": header, "text": text, "is_broken": False}
                if len(text) < chunk_characters:
                    return
    except _ARCHIVE_READ_ERRORS:
        yield {"header": "", "text": "", "is_broken": True}
