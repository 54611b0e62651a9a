"""SentencePiece encoding and decoding, with each token's byte span in the original text.

Normalization runs outside the library so that source offsets can be tracked. The library only segments the normalized
bytes, and token boundaries are then mapped back to the source. No shuffle is needed, and the model is serialized in the
task closure.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import sentencepiece.sentencepiece_model_pb2
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tallyhouse.llm.batches import map_texts, with_struct_fields
from tallyhouse.llm.normalizer import Normalizer

ENCODING_SCHEMA = "struct<ids: array<int>, starts: array<int>, ends: array<int>>"


def encode_pieces(
    docs: DataFrame,
    model_file: str | Path,
    add_start: bool = False,
    add_end: bool = True,
) -> DataFrame:
    """Add token ``ids`` matching the sentencepiece library, and the ``starts`` and ``ends`` of their UTF-8 byte spans.

    Spans are contiguous. If one character produces multiple tokens, the last gets its span and the others get empty
    spans, as do the BOS and EOS tokens. A null or empty text yields only the requested BOS and EOS ids.
    """
    model = Path(model_file).read_bytes()
    return with_struct_fields(
        docs,
        map_texts(lambda: _Encoder(model, add_start, add_end), ENCODING_SCHEMA, "text"),
    )


def decode_pieces(df: DataFrame, model_file: str | Path) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, which is null if the array is null or has a null or out-of-range id."""
    model = Path(model_file).read_bytes()

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)

        def decode_ids(ids: pa.Array | None) -> str | None:
            if ids is None or ids.null_count:
                return None
            ids = ids.to_numpy()
            return (
                processor.decode(ids.tolist())
                if ((ids >= 0) & (ids < processor.piece_size())).all()
                else None
            )

        for batch in batches:
            yield pa.array([decode_ids(ids.values) for ids in batch], pa.string())

    return df.withColumn("decoded", arrow_udf(decode, "string")("ids"))


def round_trip_pieces(docs: DataFrame, model_file: str | Path) -> DataFrame:
    """Combine ``encode_pieces`` and ``decode_pieces`` in one UDF to avoid serializing the ids back to Python."""
    model = Path(model_file).read_bytes()
    schema = f"{ENCODING_SCHEMA.removesuffix('>')}, decoded: string>"
    return with_struct_fields(
        docs, map_texts(lambda: _Encoder(model, False, True).round_trip, schema, "text")
    )


class _Encoder:
    def __init__(self, model: bytes, add_start: bool, add_end: bool):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.opening = np.array([self.processor.bos_id()] * add_start, np.int32)
        self.closing = np.array([self.processor.eos_id()] * add_end, np.int32)

        proto = sentencepiece.sentencepiece_model_pb2.ModelProto.FromString(model)
        self.widths = np.array(
            [
                1 if piece.type == piece.BYTE else len(piece.piece.encode())
                for piece in proto.pieces
            ]
        )
        symbols = [
            piece.piece for piece in proto.pieces if piece.type == piece.USER_DEFINED
        ]
        spec = proto.normalizer_spec
        self.normalizer = Normalizer(
            spec, symbols, proto.trainer_spec.treat_whitespace_as_suffix
        )
        spec.precompiled_charsmap = b""
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = (
            spec.escape_whitespaces
        ) = False
        self.segmenter = sentencepiece.SentencePieceProcessor(
            model_proto=proto.SerializeToString()
        )

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        normalized, offsets = self.normalizer.normalize(text.encode())
        ids = self.segmenter.encode_as_numpy(normalized)
        if (ids == self.segmenter.unk_id()).any():
            widths = np.array(
                [
                    len(piece.encode())
                    for piece in self.segmenter.encode_as_pieces(normalized.decode())
                ]
            )
        else:
            widths = self.widths[ids]
        bounds = offsets[
            np.cumsum(np.pad(widths, (len(self.opening) + 1, len(self.closing))))
        ]
        return (
            np.concatenate([self.opening, ids, self.closing]),
            bounds[:-1],
            bounds[1:],
        )

    def round_trip(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, str]:
        ids, starts, ends = self(text)
        return ids, starts, ends, self.processor.decode(ids)
