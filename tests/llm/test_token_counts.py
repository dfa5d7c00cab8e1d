"""Tests for token counts against the SentencePiece and Hugging Face unigram models with the same pieces and scores."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from feedtally.llm import queries
from feedtally.llm.token_counts import SPACE, PieceCounter, Vocabulary
from tests.compare import collect_rows


def test_token_counts_match_sentencepiece(spark, folder, texts, tokenizer_dir):
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    vocabulary = Vocabulary.from_sentencepiece(
        f"{tokenizer_dir}/{queries.COUNTING_VOCABULARY}"
    )
    model = model_pb2.ModelProto.FromString(vocabulary.model)
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece in model.pieces:
        piece.score = vocabulary.scores.get(piece.piece, 0)
    tokenizer = SentencePieceProcessor(model_proto=model.SerializeToString())

    def score_token(token_id):
        """Return the token's score. A byte-fallback character gets the unknown score once, on its first byte."""
        is_leading_byte = (
            tokenizer.is_byte(token_id)
            and tokenizer.id_to_piece(token_id)[3] not in "89AB"
        )
        return unknown_score if is_leading_byte else tokenizer.get_score(token_id)

    unknown_score = min(vocabulary.scores.values()) - 10
    token_ids_by_doc = {
        doc_id: tokenizer.encode(text or "") for doc_id, text in texts.items()
    }
    expected = sorted(
        (doc_id, len(ids), sum(map(score_token, ids)))
        for doc_id, ids in token_ids_by_doc.items()
    )
    assert collect_rows(queries.token_counts(spark, folder, tokenizer_dir)) == expected


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text(f"ab{SPACE}é", min_size=1, max_size=3),
        st.integers(-4, -1).map(float),
        min_size=1,
    ),
    st.text("ab éz", max_size=20),
    st.booleans(),
)
def test_ties_and_unknown_characters_match_huggingface_tokenizers(
    scores, text, byte_fallback
):
    vocabulary = Vocabulary(scores, byte_fallback)
    pieces = [
        ("<unk>", 0.0),
        *scores.items(),
        *((f"<0x{byte:02X}>", 0.0) for byte in range(256)),
    ]
    tokens = Unigram(pieces, 0, byte_fallback).tokenize(vocabulary.normalizer()(text))
    assert PieceCounter(vocabulary).count(text)[0] == len(tokens)


def test_tie_break_prefers_longer_last_piece_over_fewer_pieces():
    scores = {SPACE: -1.0, "a": -1.0, "bc": -1.0, f"{SPACE}ab": -2.0, "c": -1.0}
    assert PieceCounter(Vocabulary(scores)).count("abc") == (3, -3.0)
