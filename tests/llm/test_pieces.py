import hashlib
import random

import pytest
import sentencepiece
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tallyhouse.llm import jobs
from tallyhouse.llm.pieces import decode_pieces, encode_pieces, round_trip_pieces
from tallyhouse.llm.tables import PIECE_MODEL, resolve_tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    get_physical_plan,
    prose,
)
from tests.support import load

TEXT_FRAGMENTS = [
    *"ab  \n\t▁éﬁ①Ａ\u3000\u00a0\u200b\x01¨𐍈ﷺ",
    "e\u0301",
    "ｶﾞ",
    "각",
    "<s>",
    "the ",
    "<Ｍ>",
]
RNG = random.Random(0)
TEXTS = [
    *EDGE_CASE_TEXTS,
    prose(0, 60_000),
    *("".join(RNG.choices(TEXT_FRAGMENTS, k=RNG.randrange(12))) for _ in range(600)),
]


def build_model_variant(variant: str) -> bytes:
    """Serialize the provided vocabulary with the variant's settings, since the original character map is empty."""
    model = ModelProto.FromString(resolve_tokenizer_file(PIECE_MODEL).read_bytes())
    if variant != "as_given":
        nfkc_spec = sentencepiece.SentencePieceNormalizer(
            rule_name="nmt_nfkc"
        ).serialized_normalizer_spec()
        model.normalizer_spec.precompiled_charsmap = (
            type(model.normalizer_spec).FromString(nfkc_spec).precompiled_charsmap
        )
        model.normalizer_spec.remove_extra_whitespaces = variant != "mapped"
    if variant == "suffixed_with_symbol":
        model.trainer_spec.treat_whitespace_as_suffix = True
        model.pieces.add(piece="<Ｍ>", type=ModelProto.SentencePiece.USER_DEFINED)
    if variant == "without_bytes":
        model.trainer_spec.byte_fallback = False
        del model.pieces[3:259]
    return model.SerializeToString()


@pytest.mark.parametrize(
    "variant",
    ["as_given", "mapped", "squeezed", "suffixed_with_symbol", "without_bytes"],
)
def test_ids_spans_and_decoding_match_sentencepiece(spark, tmp_path, variant):
    (tmp_path / "model").write_bytes(build_model_variant(variant))
    processor = sentencepiece.SentencePieceProcessor(model_file=str(tmp_path / "model"))
    rows = collect_sorted(
        round_trip_pieces(
            make_documents_df(spark, TEXTS, "ids", "ends", "decoded"),
            tmp_path / "model",
        )
    )
    for text, row in zip(TEXTS, rows, strict=True):
        pieces = processor.encode_as_proto(text or "").pieces
        assert row["ids"] == [*(piece.id for piece in pieces), processor.eos_id()], text
        assert list(zip(row["starts"], row["ends"]))[:-1] == [
            (piece.begin, piece.end) for piece in pieces
        ], text
        assert row["decoded"] == processor.decode(row["ids"])


def test_spans_cover_source_exactly_and_ids_round_trip(spark):
    model_path = resolve_tokenizer_file(PIECE_MODEL)
    docs = make_documents_df(spark, EDGE_CASE_TEXTS)
    decoded_df = decode_pieces(
        encode_pieces(docs.union(docs), model_path, add_start=True), model_path
    )
    assert "Exchange" not in get_physical_plan(
        decoded_df
    ) and decoded_df.count() == 2 * len(EDGE_CASE_TEXTS)
    for row in collect_sorted(decoded_df):
        source = (row["text"] or "").encode()
        assert (
            b"".join(
                source[start:end]
                for start, end in zip(row["starts"], row["ends"], strict=True)
            )
            == source
        )
        assert (row["ids"][0], row["ids"][-1], row["decoded"].encode()) == (
            1,
            2,
            source,
        )


def test_invalid_utf8_does_not_affect_surrounding_text(spark):
    # The text is corrupted on purpose.
    docs = spark.sql("SELECT string(x'61FF62') AS text")
    assert (
        round_trip_pieces(docs, resolve_tokenizer_file(PIECE_MODEL))
        .select("decoded")
        .first()[0]
        == "a\ufffdb"
    )


def test_null_and_unknown_ids_decode_to_null(spark):
    ids_df = spark.createDataFrame(
        enumerate([None, [5, None], [-1], [32_000], []]), "doc_id int, ids array<int>"
    )
    assert [
        row["decoded"]
        for row in collect_sorted(
            decode_pieces(ids_df, resolve_tokenizer_file(PIECE_MODEL))
        )
    ] == [None] * 4 + [""]


def test_job_digests_match_sentencepiece(spark, data_dir):
    processor = sentencepiece.SentencePieceProcessor(
        model_file=str(resolve_tokenizer_file(PIECE_MODEL))
    )
    results = {
        row.pop("doc_id"): row
        for row in collect_sorted(jobs.piece_digests(spark, data_dir))
    }
    for doc in load(data_dir, "documents"):
        ids = processor.encode(doc["text"] or "", add_eos=True)
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), processor.decode(ids))
        ]
        assert list(results[doc["doc_id"]].values()) == [
            len(ids),
            *digests,
            len((doc["text"] or "").encode()),
        ]
