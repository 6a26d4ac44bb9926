"""Test the filtered similarity join against a brute-force comparison of blocks and templates."""

import random
import re

import pytest
from pyspark.sql import functions as F

from eddyline.llm import tables
from eddyline.llm.licenses import WORD_PATTERN, scan_licenses, tokenize_words
from eddyline.llm.queries import LICENSE_NAMES
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, frame, sort_null_safe
from tests.support import physical_plan, collect_sorted_rows

TEMPLATE_SCHEMA = "label string, text string"


def tokens(text: str | None) -> set[tuple]:
    words = re.findall(WORD_PATTERN, (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def brute_force_license_matches(text: str, templates, percent: int):
    return sorted(
        (
            block_index,
            label,
            len(tokens(block) & template_tokens) / len(template_tokens),
        )
        for block_index, block in enumerate(text.split("\n\n"))
        for label, template_tokens in (
            (label, tokens(template)) for label, template in set(templates)
        )
        if label
        and template_tokens
        and 100 * len(tokens(block) & template_tokens) >= percent * len(template_tokens)
    )


@pytest.mark.parametrize("percent", [50, 80])
def test_small_vocabulary_matches_brute_force_without_broadcast_joins(
    spark, as_if_large, percent
):
    rng = random.Random(percent)

    def random_text(max_words: int) -> str:
        return " ".join(rng.choices("abcd", [8, 4, 2, 1], k=rng.randint(0, max_words)))

    templates = [(f"label {n % 20}", random_text(14)) for n in range(25)]
    templates += [
        templates[0],
        (None, "a a a"),
        ("no text", None),
        ("unseen", "a a a b a x"),
    ]
    docs = [
        (n, "\n\n".join(random_text(30) + "," for _ in range(3))) for n in range(80)
    ]
    result_df = scan_licenses(
        documents(spark, docs), frame(spark, templates, TEMPLATE_SCHEMA), percent
    )
    expected = [
        (n, brute_force_license_matches(text, templates, percent)) for n, text in docs
    ]
    assert collect_sorted_rows(result_df, "doc_id", "matches") == expected
    assert 100 < sum(len(matches) for _, matches in expected) < 3000


def test_detects_notices_in_edge_case_rows_without_python_udfs(spark, monkeypatch):
    notices = {
        1: "# Use of this source code is\r\n# governed by a BSD-style\r\n# licence.",
        2: f"{LONG_TEXT}.\r\nReleased UNDER the MIT-License!\nAll rights\n\nreserved.",
        3: "under the terms of the GNU Lesser General Public License",
        4: "cc by cc, by: acc by, cc bye, mit license, MİT license",
    }
    docs = [*EDGE_CASE_ROWS, *notices.items(), (1, notices[1])]
    plans = []
    original_store = tables.stored

    def capture_plan_and_store(df, path):
        plans.append(physical_plan(df))
        return original_store(df, path)

    monkeypatch.setattr(tables, "stored", capture_plan_and_store)
    result_df = scan_licenses(documents(spark, docs), phrases=LICENSE_NAMES)
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop",
        physical_plan(result_df) + str(plans),
    )
    matches = {1: [(0, "bsd", 0.9)], 2: [(1, "mit", 1.0)], 3: [(0, "lgpl", 1.0)]}
    positions = {2: [("mit", 60_003)], 4: [("cc-by", 0), ("cc-by", 2), ("mit", 8)]}
    assert sort_null_safe(
        collect_sorted_rows(result_df, "doc_id", "n_words", "matches", "places")
    ) == sort_null_safe(
        (
            n,
            len(re.findall(WORD_PATTERN, (text or "").lower())),
            matches.get(n, []),
            positions.get(n, []),
        )
        for n, text in docs
    )


def test_tokenizer_splits_only_on_ascii_separators_and_avoids_regex_ranges(spark):
    code_points = [*range(256), 0x130, 0x2028, 0x212A, 0xFFFD, 0x1F642, 0x10FFFF]
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, *((code, f"a{chr(code)}b") for code in code_points)]
    )
    tokenized_df = docs_df.select("text", tokenize_words(F.col("text")).alias("words"))
    for text, words in collect_sorted_rows(tokenized_df):
        expected = (
            None
            if text is None
            else re.findall("[a-z0-9\x80-\U0010ffff]+", text.lower())
        )
        assert words == expected
    assert (
        "-" not in re.search(r"regexp_extract_all\(.*", physical_plan(tokenized_df))[0]
    )


@pytest.mark.parametrize(
    ("docs", "templates"), [([], [("x", "a b c")]), ([(1, "a b c")], [])]
)
def test_empty_documents_or_templates(spark, docs, templates):
    result_df = scan_licenses(
        documents(spark, docs), frame(spark, templates, TEMPLATE_SCHEMA)
    )
    assert collect_sorted_rows(result_df) == [(doc_id, 3, []) for doc_id, _ in docs]
