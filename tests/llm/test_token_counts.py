"""Test token counts against reference unigram tokenizers."""

import struct
from functools import cache

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from eddyline.llm.queries import SCORED_PIECES
from eddyline.llm.token_counts import UnigramCounter, count_tokens
from eddyline.llm.vocabularies import vocabulary_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_null_safe
from tests.support import collect_sorted_rows

# Use only a few distinct scores so that ties are common.
VOCABULARIES = st.dictionaries(
    st.text("ab▁", min_size=1, max_size=4),
    st.sampled_from([-1.0, -2.0, -3.0]),
    min_size=1,
)


@cache
def published() -> tuple[sentencepiece.SentencePieceProcessor, Tokenizer]:
    model = sentencepiece.SentencePieceProcessor(
        model_file=str(vocabulary_path(SCORED_PIECES))
    )
    pieces = [(model.id_to_piece(i), model.get_score(i)) for i in range(len(model))]
    return model, Tokenizer(models.Unigram(pieces, model.unk_id(), byte_fallback=True))


def reference_token_count(text: str | None) -> int:
    model, tokenizer = published()
    return len(tokenizer.encode(model.normalize(text or "")))


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize the given pieces and scores as a SentencePiece model protobuf."""

    def serialize_piece(text: str, score: float, piece_type: int) -> bytes:
        body = b"\x0a%c%b\x15%b\x18%c" % (
            len(text.encode()),
            text.encode(),
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%b" % (len(body), body)

    return serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(*entry, 1) for entry in scores.items()
    )


@settings(max_examples=300, deadline=None)
@given(VOCABULARIES, st.text("aaabbb ?é", max_size=30))
def test_counts_match_sentencepiece_for_ties_and_unknown_characters(scores, text):
    model = sentencepiece.SentencePieceProcessor(
        model_proto=build_unigram_model(scores)
    )
    assert UnigramCounter(scores, normalizer=model).count(text)[0] == len(
        model.encode(text)
    )


def test_ties_are_broken_by_longest_final_piece():
    scores = {"▁": -1, "a": -1, "b": -1, "c": -1, "bc": -2, "▁ab": -3}
    assert UnigramCounter(scores).count("abc") == (3, -4)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_dataframe_token_counts_match_reference(spark, rows):
    counter = UnigramCounter.from_sentencepiece(vocabulary_path(SCORED_PIECES))
    actual = collect_sorted_rows(
        count_tokens(documents(spark, rows), counter).drop("score")
    )
    expected = [
        (n, len((text or "").encode()), reference_token_count(text)) for n, text in rows
    ]
    assert sort_null_safe(actual) == sort_null_safe(expected)
