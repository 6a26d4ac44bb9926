"""Test that each pipeline stage filters or redacts its targets and preserves clean documents."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    frame,
    sort_null_safe,
    generate_text,
)
from tests.llm.test_bpe import published_encoding
from tests.support import collect_sorted_rows

CLEAN_DOCS = [(n, generate_text(n, 100 + 5 * n)) for n in range(200)]
# The insult and the credential are synthetic test data.
TOXIC_DOCS = [(-n, f"{generate_text(n, 100 + 5 * n)} grobnik") for n in range(1, 41)]
DUPLICATE_DOCS = [
    (300, CLEAN_DOCS[50][1]),
    (301, f"{CLEAN_DOCS[1][1].upper()} and more"),
]
CONTAMINATED_DOCS = [
    (400, f"{generate_text(400, 50)} {generate_text(999, 12)} {generate_text(401, 50)}")
]
SECRET_DOC_TEMPLATE = (
    f"{generate_text(500, 50)} password = {{}} {generate_text(501, 50)}"
)


def write_tables(spark, data_dir, docs, labels, items) -> str:
    documents(spark, docs).write.parquet(f"{data_dir}/documents.parquet")
    frame(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    frame(spark, items, "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_writes_expected_output(spark, tmp_path):
    docs = [
        *CLEAN_DOCS,
        *EDGE_CASE_ROWS,
        *TOXIC_DOCS,
        *DUPLICATE_DOCS,
        *CONTAMINATED_DOCS,
        (500, SECRET_DOC_TEMPLATE.format("hunter2hunter2")),
    ]
    labels = [(n, 0) for n, _ in CLEAN_DOCS[:150]] + [
        (n, 1) for n, _ in TOXIC_DOCS[10:]
    ]
    data_dir = write_tables(
        spark, tmp_path, docs, labels, [(1, generate_text(999, 30))]
    )
    tokens_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))

    retained_docs = [*CLEAN_DOCS, *set(EDGE_CASE_ROWS)]
    redacted_docs = [*retained_docs, (500, SECRET_DOC_TEMPLATE.format("[SECRET]"))]
    for stage, expected in {
        "toxicity": [row for row in docs if row not in TOXIC_DOCS],
        "near_duplicates": [*retained_docs, *CONTAMINATED_DOCS, docs[-1]],
        "decontamination": [*retained_docs, docs[-1]],
        "secrets": redacted_docs,
    }.items():
        stage_df = spark.read.parquet(f"{tmp_path}/out/{stage}")
        assert stage_df.columns == documents(spark, []).columns
        assert collect_sorted_rows(stage_df) == collect_sorted_rows(
            documents(spark, expected)
        )
    decoded = [
        (n, published_encoding().decode(ids))
        for n, _, ids in collect_sorted_rows(tokens_df)
    ]
    assert sort_null_safe(decoded) == sort_null_safe(
        (n, text or "") for n, text in redacted_docs
    )


@pytest.mark.parametrize("docs", [[], [(None, None)]], ids=["empty", "null"])
def test_empty_or_all_null_tables(spark, tmp_path, docs):
    tokens_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, docs, docs, docs)
    )
    assert collect_sorted_rows(tokens_df) == [(None, 0, [])] * len(docs)
