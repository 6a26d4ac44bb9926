"""Test corpus jobs on the stored tables against SQL, reference libraries and held-out labels."""

import hashlib
import zlib

import pytest

from eddyline.llm import queries, queries_sql
from tests.llm.corpus import query_corpus, documents
from tests.llm.test_bpe import published_encoding
from tests.llm.test_secret_scan import rule_spans
from tests.llm.test_token_counts import reference_token_count
from tests.support import assert_results_equal, physical_plan, collect_sorted_rows


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(data_dir):
    return collect_sorted_rows(
        query_corpus(data_dir, "SELECT doc_id, text FROM documents")
    )


@pytest.mark.parametrize(
    "name",
    ["benchmark_contamination", "nearest_vectors", "archive_pages", "near_duplicates"],
)
def test_job_matches_reference_sql(spark, data_dir, name):
    expected = query_corpus(data_dir, getattr(queries_sql, name.upper()))
    assert_results_equal(getattr(queries, name)(spark, data_dir), expected)


def test_license_scan_detects_named_licenses_and_notices(spark, data_dir):
    actual = queries.license_scan(spark, data_dir).toArrow()
    assert_results_equal(
        actual.drop(["labels", "score"]),
        query_corpus(data_dir, queries_sql.NAMED_LICENSES),
    )
    assert set(collect_sorted_rows(actual, "base_labels", "labels", "score")) == {
        ("", "", 0),
        ("", "all-rights-reserved", 1),
        ("apache", "apache", 1),
        ("cc-by", "cc-by,cc-by-nc", 1),
        ("gpl", "gpl", 1),
        ("mit", "mit", 1),
    }


def test_bpe_round_trip_matches_reference_tokenizer(spark, data_dir, texts):
    encoded_texts = [published_encoding().encode_ordinary(text) for _, text in texts]
    result_df = queries.bpe_round_trip(spark, data_dir)
    assert collect_sorted_rows(result_df) == [
        (doc_id, len(token_ids), sha256(",".join(map(str, token_ids))), sha256(text))
        for (doc_id, text), token_ids in zip(texts, encoded_texts)
    ]
    assert_single_scan(result_df)


def test_token_counts_match_reference_tokenizer(spark, data_dir, texts):
    result_df = queries.token_counts(spark, data_dir)
    assert collect_sorted_rows(result_df, "doc_id", "n_tokens") == [
        (n, reference_token_count(t)) for n, t in texts
    ]
    assert_single_scan(result_df)


def test_secret_spans_match_regex_rules_without_flagging_prose(spark, data_dir, texts):
    result_df = queries.secret_spans(spark, data_dir)
    for (doc_id, text), (*actual, spans) in zip(
        texts, collect_sorted_rows(result_df), strict=True
    ):
        matches = rule_spans(text, with_names=True)
        kinds = [kind for kind, _, _ in matches]
        expected_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in matches
        )
        assert actual == [
            doc_id,
            *map(kinds.count, ["assign", "access", "hex"]),
            sha256(expected_spans),
        ]
        assert spans == expected_spans or "TOKEN" in text
    assert_single_scan(result_df)


def test_assignment_span_starts_at_variable_name(spark, tmp_path):
    # These credentials are synthetic test data.
    cases = [
        ("🙂é API_Key': 'abcdef' passwd=12345", (1, 0, 0), "assign:3:20"),
        (f"token={'a' * 24}", (1, 0, 1), "assign:0:30,hex:6:30"),
        (f"AKIA{'X' * 16}TOKEN=abcdef", (1, 1, 0), "access:0:25,assign:20:32"),
        (None, (0, 0, 0), ""),
    ]
    docs_df = documents(spark, [(n, text) for n, (text, _, _) in enumerate(cases)])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_rows(
        queries.secret_spans(spark, str(tmp_path)).drop("spans")
    ) == [
        (n, *counts, sha256(expected_spans))
        for n, (_, counts, expected_spans) in enumerate(cases)
    ]


def test_language_accuracy_on_held_out_documents(spark, data_dir):
    labels = dict(
        collect_sorted_rows(
            query_corpus(data_dir, "SELECT doc_id, lang FROM documents")
        )
    )
    result_df = queries.document_languages(spark, data_dir)
    rows = collect_sorted_rows(result_df, "doc_id", "held_out", "lang_pred")
    assert [row[:2] for row in rows] == [
        (n, zlib.crc32(b"%d" % n) % 4 == 2) for n in labels
    ]
    is_correct = [lang == labels[doc_id] for doc_id, held_out, lang in rows if held_out]
    assert sum(is_correct) >= 0.97 * len(is_correct)
    assert_single_scan(result_df)


def test_toxicity_precision_and_recall_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = dict(
        collect_sorted_rows(query_corpus(data_dir, "SELECT doc_id, toxic FROM labels"))
    )
    result_df = queries.toxicity_scores(spark, data_dir)
    rows = collect_sorted_rows(result_df)
    assert all(
        held_out == (zlib.crc32(b"%d" % n) % 5 == 0) for n, held_out, _, _ in rows
    )
    assert all(predicted == (score >= 0.5) for _, _, score, predicted in rows)
    labels_and_predictions = [
        (labels[n], predicted)
        for n, held_out, _, predicted in rows
        if held_out and n in labels
    ]
    true_positives, false_negatives, false_positives = map(
        labels_and_predictions.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert true_positives >= 0.85 * (true_positives + false_negatives)
    assert true_positives >= 0.9 * (true_positives + false_positives)
    assert_single_scan(result_df)


def assert_single_scan(df):
    plan = physical_plan(df, "simple")
    assert (
        plan.count("FileScan"),
        plan.count("ArrowEvalPython"),
        plan.count("Exchange"),
    ) == (1, 1, 0)
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
