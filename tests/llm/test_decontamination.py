"""Test that winnowing finds the same contamination as a brute-force sliding-window search."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eddyline.llm.decontamination import (
    WinnowingConfig,
    drop_contaminated,
    find_contamination,
    winnow,
)
from eddyline.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    frame,
    sort_null_safe,
    generate_text,
)
from tests.support import collect_sorted_rows

ITEM_SCHEMA = "item_id bigint, text string"


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(docs, items, window_size):
    windows = {}
    for item_id, words in ((item_id, split_words(text)) for item_id, text in items):
        for start in range(max(len(words) - window_size, 0) + bool(words)):
            windows.setdefault(tuple(words[start : start + window_size]), set()).add(
                item_id
            )
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in docs):
        match_mask, matched_ids = bytearray(len(words)), set()
        for size in set(map(len, windows)):
            for start in range(len(words) - size + 1):
                if ids := windows.get(tuple(words[start : start + size])):
                    match_mask[start : start + size] = b"x" * size
                    matched_ids |= ids
        spans = [run.span() for run in re.finditer(b"x+", match_mask)]
        yield doc_id, len(words), match_mask.count(b"x"), spans, sorted(
            matched_ids - {None}
        )


@settings(deadline=None)
@given(st.lists(st.text(max_size=60), min_size=1, max_size=4))
def test_tokenization_matches_reference_regex(texts):
    tokenized = TokenizedTexts(pa.array(texts), ALPHANUMERIC_TABLE)
    words = [
        word
        for i in range(len(tokenized.hashes))
        for word in tokenized.between(i, i + 1)
    ]
    assert tokenized.counts.tolist() == [len(split_words(text)) for text in texts]
    assert words == [word for text in texts for word in split_words(text)]
    assert (
        len(set(words))
        == len(set(tokenized.hashes))
        == len(set(zip(words, tokenized.hashes)))
    )


def test_fingerprints_are_sparse_and_match_per_window_fingerprints():
    words = generate_text(1, 2000).split()
    fingerprints = set(
        winnow(TokenizedTexts(pa.array([" ".join(words)]), ALPHANUMERIC_TABLE), 10, 6)[
            0
        ]
    )
    windows = pa.array(
        " ".join(words[start : start + 10]) for start in range(len(words) - 9)
    )
    assert (
        set(winnow(TokenizedTexts(windows, ALPHANUMERIC_TABLE), 10, 6)[0])
        == fingerprints
    )
    assert len(fingerprints) < 0.4 * len(words)


def test_edge_case_documents_and_benchmark_items(spark):
    question = generate_text(2, 30).split()
    items = [
        (1, " ".join(question)),
        (1, " ".join(question)),
        (10, " ".join(question[5:20])),
        (2, "A repeated"),
        (3, "東京"),
        (4, LONG_TEXT[-200:]),
        (5, None),
        (6, "..."),
        (7, "ünïcödé"),
        (None, "without an id"),
    ]
    docs = EDGE_CASE_ROWS + [
        (1, f"Before, {', '.join(question).upper()}! After."),
        (2, " ".join(question[:9])),
        (3, " ".join([*question[:10], "and", *question[20:]])),
    ]
    result_df = find_contamination(
        documents(spark, docs), frame(spark, items, ITEM_SCHEMA)
    )
    assert sort_null_safe(collect_sorted_rows(result_df)) == sort_null_safe(
        brute_force_contamination(docs, items, 10)
    )


@pytest.mark.parametrize("rule", [WinnowingConfig(), WinnowingConfig(span=7, gram=1)])
def test_repetitive_texts_and_skewed_keys_without_broadcast_joins(
    spark, as_if_large, rule
):
    rng = random.Random(3)
    items = [(n, " ".join(rng.choices("ab", k=rng.randint(6, 16)))) for n in range(12)]
    docs = [(n, " ".join(rng.choices("ab", k=rng.randint(0, 60)))) for n in range(100)]
    items.append((99, "a " * 40))
    docs += [(n, "a " * 25) for n in range(100, 160)]
    result_df = find_contamination(
        documents(spark, docs), frame(spark, items, ITEM_SCHEMA), rule
    )
    assert collect_sorted_rows(result_df) == list(
        brute_force_contamination(docs, items, rule.span)
    )


@pytest.mark.parametrize(("docs", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_empty_documents_or_benchmark_items(spark, docs, items):
    result_df = find_contamination(
        documents(spark, docs), frame(spark, items, ITEM_SCHEMA)
    )
    assert collect_sorted_rows(result_df) == list(
        brute_force_contamination(docs, items, 10)
    )


def test_drop_contaminated_filters_by_text_with_duplicate_or_null_ids(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    clean_df = drop_contaminated(
        docs_df, frame(spark, [(1, "another one"), (2, "a row without")], ITEM_SCHEMA)
    )
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        docs_df.filter("(text RLIKE 'another|without') IS NOT TRUE")
    )
