"""Test language identification on held-out texts."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from eddyline.llm.languages import (
    LanguageModel,
    LanguageTrainingConfig,
    build_codewords,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    frame,
    sort_null_safe,
    generate_text,
)
from tests.support import collect_sorted_rows

LABELLED_SCHEMA = "lang string, text string"
ALPHABETS = (
    ["aeiou", "klmnprst"],
    ["аеиоу", "клмнпрст"],
    ["あいうえお", "東京日本語文字"],
)
# Synthetic languages, several per script.
LANGUAGES = {"plain": SYLLABLES} | {
    f"made-up {n}": random.Random(n).sample(
        [c + v for v in vowels for c in consonants], 12
    )
    for n, (vowels, consonants) in enumerate(ALPHABETS * 3)
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (name, generate_text(n, 100, syllables))
        for name, syllables in LANGUAGES.items()
        for n in range(9)
    ]
    rows += [("plain", generate_text(n, 100)) for n in range(300)] + [
        ("plain", generate_text(0, 100))
    ] * 200
    rows += [(None, "no label"), ("no text", None), ("no letters", "123")]
    return fit_language_model(
        frame(spark, rows, LABELLED_SCHEMA),
        LanguageTrainingConfig(max_examples=120, steps=100),
    )


@pytest.mark.parametrize("n_classes", [2, 3, 4, 5, 6, 17, 100])
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(n_classes):
    codewords = build_codewords(n_classes)
    assert all(
        2 * np.sum(a != b) >= codewords.shape[1] for a, b in combinations(codewords, 2)
    )
    assert (np.ptp(codewords, axis=0) == 2).all()


def test_classifies_held_out_texts_and_flags_mixed_or_unknown_languages(spark, model):
    labels = [name for name in LANGUAGES for _ in range(10)]
    texts = [
        generate_text(1000 + n, 12, LANGUAGES[name]).upper()
        for n, name in enumerate(labels)
    ]
    texts += [
        " ".join(generate_text(1, 200, syllables) for syllables in LANGUAGES.values()),
        "ξένη γλώσσα",
    ]
    predictions = collect_sorted_rows(
        identify_languages(documents(spark, enumerate(texts)), model)
    )
    assert model.languages == sorted(LANGUAGES)
    assert [lang for _, lang, *_ in predictions[:-2]] == labels
    assert [ambiguous for *_, ambiguous, _ in predictions] == [False] * len(labels) + [
        True
    ] * 2


def test_decode_corrects_bit_errors(model):
    margins = 4.0 * model.code
    margins[:, : model.correctable_bits()] *= -1
    predicted, _, bit_errors = model.decode(margins)
    assert predicted.tolist() == list(range(len(LANGUAGES)))
    assert set(bit_errors) == {3}


def test_ties_are_broken_by_language_sort_order():
    model = LanguageModel(
        ["a", "b"], build_codewords(2), np.ones((2, 1)), np.zeros((4, 1))
    )
    predicted, confidence, _ = model.decode(model.margins(pa.array(["text"])))
    assert (predicted.tolist(), confidence.tolist()) == ([0], [0.5])


def test_batch_margins_match_per_text_margins(model):
    texts = ["kiso", "", "a", "ba de", " "]
    per_text_margins = np.vstack([model.margins(pa.array([text])) for text in texts])
    assert model.margins(pa.array(texts)) == pytest.approx(per_text_margins, abs=1e-5)


def test_edge_case_rows(spark, model):
    docs = [
        *EDGE_CASE_ROWS,
        (
            1,
            f"{generate_text(0, 300, LANGUAGES['made-up 1'])} {generate_text(0, 3000)}",
        ),
        (2, "🙂 ٣"),
    ]
    predictions = collect_sorted_rows(identify_languages(documents(spark, docs), model))
    undetermined = [(n, not any(map(str.isalpha, text or ""))) for n, text in docs]
    assert sort_null_safe(
        (n, lang == "und") for n, lang, *_ in predictions
    ) == sort_null_safe(undetermined)
    assert all(
        score == 0 if lang == "und" else 0 < score <= 1
        for _, lang, score, *_ in predictions
    )
    assert {lang for n, lang, *_ in predictions if n in (1, 9005)} == {"plain"}
    assert identify_languages(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([("only", "text")], ("only", 1))]
)
def test_fewer_than_two_languages(spark, rows, expected):
    model = fit_language_model(frame(spark, rows, LABELLED_SCHEMA))
    result_df = identify_languages(documents(spark, [(1, "word")]), model)
    assert collect_sorted_rows(result_df, "lang_pred", "score") == [expected]
