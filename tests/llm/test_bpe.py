"""Test the BPE transducer against tiktoken and streaming decoding against one-shot decoding."""

import codecs
import random
import sys
from functools import cache

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from eddyline.llm import bpe
from eddyline.llm.queries import BPE_RANKS
from eddyline.llm.transducers import BpeTransducer, StreamDecoder, unpack_ids, utf8_step
from eddyline.llm.vocabularies import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    frame,
    sort_null_safe,
    generate_text,
)
from tests.support import collect_sorted_rows

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@cache
def ranks() -> dict[bytes, int]:
    return bpe.read_ranks(vocabulary_path(BPE_RANKS))


def build_encoding(mergeable_ranks, pattern=bpe.SPLIT_PATTERN) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=mergeable_ranks, special_tokens={}
    )


@cache
def published_encoding() -> tiktoken.Encoding:
    return build_encoding(ranks())


@pytest.fixture(scope="module")
def forgetful():
    return BpeTransducer(ranks(), max_transitions=50)


@settings(max_examples=300, deadline=None)
@given(st.text() | st.text(" \n\t'stelr01.=-ü東\x1c\x85", max_size=80))
def test_encoding_matches_tiktoken_with_small_transition_cache(forgetful, text):
    ids = unpack_ids(b"".join(map(forgetful.encode, bpe.make_pretokenizer()(text))))
    assert ids.tolist() == published_encoding().encode_ordinary(text)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=40),
)
def test_respects_arbitrary_merge_ranks_with_unreachable_tokens(tokens, piece):
    custom_ranks = BYTE_RANKS | {
        token.encode(): 256 + rank for rank, token in enumerate(tokens)
    }
    ids = unpack_ids(BpeTransducer(custom_ranks).encode(piece))
    assert ids.tolist() == build_encoding(custom_ranks, ".+").encode_ordinary(piece)


@pytest.mark.parametrize("character_class", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken(character_class):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    matched = bytes(
        build_encoding(BYTE_RANKS, character_class).encode_ordinary(all_chars)
    ).decode()
    assert "".join(bpe.make_pretokenizer(character_class)(all_chars)) == matched


@pytest.mark.parametrize(
    "piece", ["a" * 3000, "." * 3000, generate_text(1, 500).replace(" ", "")], ids=len
)
def test_emits_tokens_with_bounded_lookahead(forgetful, piece):
    bytes_emitted = 0
    max_token_len = max(map(len, ranks()))
    for bytes_read, ids in enumerate(forgetful.feed(piece.encode())):
        bytes_emitted += len(
            published_encoding().decode_bytes(unpack_ids(ids).tolist())
        )
        assert bytes_read - bytes_emitted <= 2 * max_token_len
    assert bytes_emitted == len(piece)


@given(
    st.lists(
        st.sampled_from(b"a\x80\x8f\x90\xa0\xbf\xc0\xc2\xe0\xe1\xed\xf0\xf4\xf5")
    ).map(bytes)
)
def test_invalid_utf8_replacement_matches_python(data):
    assert utf8_step(b"", data + b".") == (b"", (data + b".").decode(errors="replace"))


def test_decoding_is_independent_of_chunk_boundaries():
    rng = random.Random(0)
    decoder = StreamDecoder(ranks())
    ids = published_encoding().encode_ordinary("🙂 𝕏 龘ü " * 20) + rng.choices(
        range(400), k=500
    )
    expected = codecs.decode(
        published_encoding().decode_bytes([*ids, 0]), errors="replace"
    )
    for n_chunks in (1, 7, 2000):
        pending_bytes, text = b"", ""
        for chunk in np.array_split([*ids, 0], n_chunks):
            pending_bytes, decoded = decoder.feed(pending_bytes, chunk)
            text += decoded
        assert text == expected


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_dataframe_encode_decode_round_trip(spark, rows):
    encoded_df = bpe.encode(documents(spark, rows), ranks())
    texts = sort_null_safe((doc_id, text or "") for doc_id, text in rows)
    expected = [
        (doc_id, published_encoding().encode_ordinary(text)) for doc_id, text in texts
    ]
    assert sort_null_safe(collect_sorted_rows(encoded_df)) == sort_null_safe(expected)
    assert sort_null_safe(collect_sorted_rows(bpe.decode(encoded_df, ranks()))) == texts


def test_decode_handles_null_empty_and_invalid_ids(spark):
    rows = [(1, None), (2, []), (3, [97, None, -1, 999, 98]), (4, [0xC3])]
    decoded_df = bpe.decode(
        frame(spark, rows, "doc_id int, ids array<int>"), BYTE_RANKS
    )
    assert collect_sorted_rows(decoded_df) == [(1, ""), (2, ""), (3, "a���b"), (4, "�")]


def test_encode_replaces_invalid_utf8(spark):
    # The invalid byte is synthetic test data.
    docs_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    assert collect_sorted_rows(
        bpe.encode(docs_df, BYTE_RANKS, with_decoded=True), "decoded"
    ) == [("a�",)]
