"""Test that the factorization machine learns term interactions a linear model cannot capture."""

import random
from dataclasses import replace

import pytest

from eddyline.llm.toxicity import (
    ToxicityTrainingConfig,
    drop_toxic,
    fit_toxicity_model,
    join_labels,
    score_toxicity,
)
from eddyline.llm.training import bounded_sample
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    frame,
    sort_null_safe,
    generate_text,
)
from tests.support import collect_sorted_rows

EXAMPLE_SCHEMA = "label int, text string"


def remark(seed: int) -> tuple[int, str]:
    """Generate a synthetic example where each adjective is toxic for only one fictional group."""
    rng = random.Random(seed)
    adjective = rng.randrange(3)
    group = rng.randrange(3)
    phrase = f"{('slimy', 'rusty', 'mouldy')[adjective]} {('zorgs', 'quibs', 'flurns')[group]}"
    return (
        int(adjective == group),
        f"{generate_text(-seed - 1, 5)} {phrase} {generate_text(seed + 10**6, 5)}",
    )


def test_learns_adjective_group_interactions(spark):
    train_df = frame(spark, map(remark, range(1500)), EXAMPLE_SCHEMA)
    test_df = documents(spark, map(remark, range(2000, 2300)))
    config = ToxicityTrainingConfig()

    def evaluate_accuracy(factors: int) -> float:
        model = fit_toxicity_model(train_df, replace(config, factors=factors))
        return score_toxicity(test_df, model).filter("predicted = doc_id").count() / 300

    assert evaluate_accuracy(config.factors) > 0.97
    assert evaluate_accuracy(0) < 0.8


def test_distinguishes_repeated_insult_from_single_occurrence(spark):
    def generate_comment(seed: int) -> tuple[int, str]:
        """Generate a synthetic example with an invented word that appears twice if toxic, else once."""
        repeated_word = "grobniks" if seed % 2 else ""
        word = ("grobnik", "grobniks", "grobnikish")[seed % 3]
        return (
            seed % 2,
            f"{generate_text(seed, 10)} {word} {generate_text(-seed - 1, 10)} {repeated_word}",
        )

    model = fit_toxicity_model(
        frame(spark, map(generate_comment, range(600)), EXAMPLE_SCHEMA)
    )
    scored_df = score_toxicity(
        documents(spark, map(generate_comment, range(1000, 1120))), model
    )
    assert scored_df.filter("predicted != doc_id").isEmpty()


def test_edge_case_rows_and_insult_at_end_of_long_text(spark):
    # The insult is synthetic test data.
    examples = [
        (int(n % 5 == 0), generate_text(n, 20 + n) + " Grobnik!" * (n % 5 == 0))
        for n in range(600)
    ]
    examples += [(None, "grobnik"), (7, "grobnik"), (0, None), examples[1]]
    model = fit_toxicity_model(frame(spark, examples, EXAMPLE_SCHEMA))
    toxic_rows = [(1, f"{LONG_TEXT} grobnik"), (2, "you GROBNIKS"), (None, "grobnik")]
    docs_df = documents(spark, EDGE_CASE_ROWS + toxic_rows)
    scored_rows = collect_sorted_rows(score_toxicity(docs_df, model))
    expected = [(n, 0) for n, _ in EDGE_CASE_ROWS] + [(n, 1) for n, _ in toxic_rows]
    assert sort_null_safe(
        (n, predicted) for n, _, predicted in scored_rows
    ) == sort_null_safe(expected)
    assert all(0 <= score <= 1 for _, score, _ in scored_rows)
    assert collect_sorted_rows(drop_toxic(docs_df, model)) == collect_sorted_rows(
        documents(spark, EDGE_CASE_ROWS)
    )
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("examples", "score"),
    [([], 0), ([(0, "a")], 0), ([(1, "a")], 1), ([(0, ""), (1, "b")], 0.5)],
)
def test_insufficient_training_data(spark, examples, score):
    model = fit_toxicity_model(frame(spark, examples, EXAMPLE_SCHEMA))
    scored_df = score_toxicity(documents(spark, [(1, "a")]), model)
    assert collect_sorted_rows(scored_df, "score", "predicted") == [
        (score, int(score >= 0.5))
    ]


def test_join_labels_handles_duplicate_invalid_and_unmatched_labels(spark):
    docs_df = documents(spark, [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (None, "e")])
    labels = [(1, 0), (1, 1), (2, 0), (2, 0), (3, None), (4, 2), (5, 1), (None, 1)]
    joined_df = join_labels(docs_df, frame(spark, labels, "doc_id int, toxic int"))
    assert collect_sorted_rows(joined_df) == [("a", 1), ("b", 0)]


def test_bounded_sample_respects_limits_and_includes_every_label(spark):
    rows = [(0, generate_text(n, 10)) for n in range(2000)] + [
        (1, f"rare {n}") for n in range(5)
    ]
    rows += [(2, "one hot text")] * 1000 + [(2, LONG_TEXT)]
    row_limited_sample = collect_sorted_rows(
        bounded_sample(frame(spark, rows, EXAMPLE_SCHEMA), 100, 10**5)
    )
    assert 90 <= len(row_limited_sample) <= 100
    assert set(rows[2000:2006]) < set(row_limited_sample)
    assert (
        collect_sorted_rows(
            bounded_sample(frame(spark, rows[::-1], EXAMPLE_SCHEMA), 100, 10**5)
        )
        == row_limited_sample
    )
    byte_limited_sample = collect_sorted_rows(
        bounded_sample(frame(spark, rows, EXAMPLE_SCHEMA), 10**4, 3000)
    )
    assert 2700 <= sum(len(text) for _, text in byte_limited_sample) <= 3000
