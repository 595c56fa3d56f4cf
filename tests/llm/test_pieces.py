"""Tests for encoding, decoding and token counting against the reference SentencePiece tokenizer."""

import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from chronofleet.llm.lattice import segment_words
from chronofleet.llm.piece_encoding import decode_pieces, encode_pieces
from chronofleet.llm.pieces import PieceModel
from chronofleet.llm.token_counts import count_tokens
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    make_documents_df,
    make_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.test_plans import explain_plan

Piece = ModelProto.SentencePiece


def make_unigram_model(byte_fallback: bool) -> PieceModel:
    """Build a unigram model from a synthetic vocabulary with many tied scores."""
    proto = ModelProto()
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    proto.trainer_spec.byte_fallback = byte_fallback
    proto.normalizer_spec.remove_extra_whitespaces = not byte_fallback
    proto.pieces.add(piece="<unk>", type=Piece.UNKNOWN)
    for byte in range(256 * byte_fallback):
        proto.pieces.add(piece=f"<0x{byte:02X}>", type=Piece.BYTE)
    costs = {
        "▁": 1,
        "a": 1,
        "aa": 2,
        "aaa": 3,
        "▁a": 2,
        "e": 2,
        "t": 2,
        "h": 2,
        "th": 3,
        "he": 3,
    }
    for piece, cost in (
        costs | {"the": 6, "in": 1, "ng": 1, "i": 2, "n": 2, "g": 2}
    ).items():
        proto.pieces.add(piece=piece, score=-cost)
    return PieceModel(proto.SerializeToString())


@pytest.fixture(scope="module", params=["bpe", "unigram", "unigram without bytes"])
def model(request) -> PieceModel:
    return (
        PieceModel.load()
        if request.param == "bpe"
        else make_unigram_model(request.param == "unigram")
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    fragments = [
        " ",
        "  ",
        "a",
        "aa",
        "=",
        "-",
        "*",
        "ing",
        "th",
        "e",
        "é",
        "\n",
        "0",
        ".",
        "▁",
        "𐍈",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(400)]
    char_runs = [
        char * length
        for char in " =a"
        for length in (2, 17, 33, 65, 255, 256, 257, 700)
    ]
    return [*make_edge_case_rows(), *enumerate(texts + char_runs)]


def test_ids_and_decoded_texts_match_sentencepiece(spark, model, rows):
    tokenizer = SentencePieceProcessor(model_proto=model.serialized)

    def make_expected_row(doc_id, text):
        if text is None:
            return doc_id, None, None, None, None
        ids = tokenizer.encode(text)
        decoded = tokenizer.decode(ids) if ids else ""
        return doc_id, ids, len(ids), decoded, decoded == text

    encoded_df = encode_pieces(
        with_conflicting_columns(make_documents_df(spark, rows)),
        model,
        True,
        shard_bytes=5000,
    )
    assert sorted(collect_rows(encoded_df), key=str) == sorted(
        [make_expected_row(*row) for row in rows], key=str
    )


def test_token_counts_match_sentencepiece(spark, model, rows):
    tokenizer = SentencePieceProcessor(model_proto=model.serialized)
    counts_df = count_tokens(
        with_conflicting_columns(make_documents_df(spark, rows)), model
    )
    expected = [
        (doc_id, len(tokenizer.encode(text or "")), "_working") for doc_id, text in rows
    ]
    assert_rows_equal(counts_df.select("doc_id", "n_tokens", "_working"), expected)


def test_invalid_utf8_is_read_as_replacement_characters(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF' AS STRING) AS text")
    model = make_unigram_model(True)
    assert_rows_equal(
        encode_pieces(docs, model, verify=True).select("decoded"), [("a\ufffd",)]
    )
    assert_rows_equal(count_tokens(docs, model).select("n_tokens"), [(4,)])


def test_decoding_handles_null_special_and_invalid_ids(spark):
    model = PieceModel.load()
    the_id = model.ids[" the"]
    lead_byte_id = model.byte_ids[0xC3]
    id_sequences = [
        None,
        [],
        [1, the_id, the_id, 2],
        [the_id, lead_byte_id],
        [the_id, None, -5, 10**6],
    ]
    encoded_df = make_df(
        spark,
        [(ids, "old") for ids in id_sequences],
        piece_ids=pa.list_(pa.int32()),
        text=pa.string(),
    )
    expected_texts = [None, "", "the the", "the\ufffd", "the" + " ⁇ " * 3]
    assert_rows_equal(
        decode_pieces(encoded_df, model).select("text"),
        [(text,) for text in expected_texts],
    )


@pytest.mark.parametrize("few", [[], [(1, None), (2, "")]])
def test_tables_without_any_text(spark, few):
    model = make_unigram_model(True)
    docs = make_documents_df(spark, few)
    assert_rows_equal(
        encode_pieces(docs, model).select("n_pieces"), [(None,), (0,)][: len(few)]
    )
    assert_rows_equal(count_tokens(docs, model).select("n_tokens"), [(0,)] * len(few))


def test_lattice_plan_has_no_python_udf_or_extra_shuffle(spark):
    words_df = make_df(spark, [("the",)], word=pa.string()).repartition(2, "word")
    plan = explain_plan(segment_words(words_df, make_unigram_model(True))).split(
        "\n\n"
    )[0]
    assert plan.count(" Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_rejects_models_with_user_defined_pieces():
    proto = ModelProto.FromString(make_unigram_model(True).serialized)
    proto.pieces.add(piece="<sep>", type=Piece.USER_DEFINED)
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel(proto.SerializeToString())
