"""Test that the scan detects secrets and ignores benign text. All credentials are synthetic."""

import re

import numpy as np
import pytest

from eddyline.llm.character_network import CharacterNetwork, _encode_tiles
from eddyline.llm.secret_examples import FINDINGS_SCHEMA, generate_synthetic_findings
from eddyline.llm.secret_scan import (
    SecretTrainingConfig,
    fit_secret_model,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    frame,
    sort_null_safe,
    generate_text,
)
from tests.support import collect_sorted_rows

HEX = "9f86d081884c7d659a2feaa0c55ad015"
# Line templates that no regex rule matches, mapped to the secret inserted into each.
SECRETS_MISSED_BY_RULES = {
    "pasted {} by mistake": "x7Kq2ZpL9vRt4MwB8nYc3HdF6gJs1TaE",
    "postgres://admin:{}@db.invalid/main": "Tr0ub4dor&3x",
    'DB_PASS = "{}"': "zQ8!rT2#kLp9",
    'private_key: "{}"': HEX.upper(),
}
BENIGN_TEXTS = [
    "write to anna.4711@mail7.example.com today",
    "see https://docs3.example.org/manual/2024/install for more",
    "call getElementsByTagName or donaudampfschifffahrtsgesellschaft",
    "password = <your-token-here>",
    "card 4000123412341234 from 192.0.2.17",
    'token = "[SECRET]"',
]


def rule_spans(text: str, with_names: bool = False) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span(0 if with_names else 2))
        for m in re.finditer(assignment_pattern, text, re.A | re.I)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def findings(spark):
    return generate_synthetic_findings(
        documents(spark, [(n, generate_text(n, 200)) for n in range(50)]), 16_000
    )


@pytest.fixture(scope="module")
def model(findings):
    return fit_secret_model(findings.filter("pmod(hash(candidate), 4) > 0"))


def test_gradients_match_finite_differences():
    network = CharacterNetwork()
    inputs = [("key = ", "aB3xY9", " and"), ("the ", "word", "")]
    labels = np.array([1.0, 0.0])

    def compute_loss() -> float:
        logits = network.logits(inputs)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for weights, gradients in zip(
        network.weights, network.gradients(_encode_tiles(inputs)[0], labels)
    ):
        max_index = np.unravel_index(np.abs(gradients).argmax(), gradients.shape)
        base_loss = compute_loss()
        weights[max_index] += 1e-3
        assert (compute_loss() - base_loss) / 1e-3 == pytest.approx(
            gradients[max_index], rel=0.05
        )
        weights[max_index] -= 1e-3


def test_recall_and_calibration_on_held_out_findings(findings, model):
    rows = collect_sorted_rows(
        findings.filter("pmod(hash(candidate), 4) = 0").distinct()
    )
    rows = [row for row in rows if row[0] in model.thresholds]
    is_secret = np.array([row[4] for row in rows])
    probabilities = model.probabilities([row[1:4] for row in rows])
    flagged = probabilities >= [model.thresholds[row[0]] for row in rows]
    assert flagged[is_secret].mean() >= SecretTrainingConfig().recall - 0.01
    assert flagged[~is_secret].mean() <= 0.1
    assert probabilities.mean() == pytest.approx(is_secret.mean(), abs=0.03)


def test_regex_rule_edge_cases(spark, model):
    texts = [
        f"🙂é API_Key':  '{HEX}' passwd=12345 secret=token=abcdefgh",
        f"token=AKIA{'X' * 16} AKIA{'X' * 15} {'a' * 23} {'a' * 24}",
        "toKen=abcdefgh ſecret=abcdefgh token\t=abcdefgh token=token: abcdefgh",
        f"{LONG_TEXT} password: {'Ab1' * 10_000}",
    ]
    for n, spans in collect_sorted_rows(
        scan_secrets(documents(spark, enumerate(texts)), model)
    ):
        assert [s[:3] for s in spans if s[0] not in model.thresholds] == rule_spans(
            texts[n]
        )


def test_model_detects_secrets_missed_by_rules_and_ignores_benign_text(spark, model):
    lines = [
        line.format(secret) for line, secret in SECRETS_MISSED_BY_RULES.items()
    ] + BENIGN_TEXTS
    texts = [
        f"{generate_text(n, 20)} {line} {generate_text(n, 5)}"
        for n, line in enumerate(lines)
    ]
    actual = collect_sorted_rows(
        scan_secrets(documents(spark, enumerate(texts)), model)
    )
    secrets = [
        [texts[n][start:end] for _, start, end, _ in spans] for n, spans in actual
    ]
    assert secrets == [[secret] for secret in SECRETS_MISSED_BY_RULES.values()] + [
        []
    ] * len(BENIGN_TEXTS)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_rows_without_secrets(spark, model, rows):
    docs_df = documents(spark, rows)
    actual = collect_sorted_rows(scan_secrets(docs_df, model))
    assert sort_null_safe(actual) == sort_null_safe((n, []) for n, _ in rows)
    assert collect_sorted_rows(redact_secrets(docs_df, model)) == collect_sorted_rows(
        docs_df
    )


def test_overlapping_secrets_are_redacted_once(spark, model):
    docs_df = frame(
        spark,
        [(1, f'{HEX} 🙂 token = "{HEX}".', 0)],
        "doc_id int, text string, n_chars int",
    )
    redacted = '[SECRET] 🙂 token = "[SECRET]".'
    assert collect_sorted_rows(redact_secrets(docs_df, model), "text", "n_chars") == [
        (redacted, len(redacted))
    ]


def test_fit_raises_on_insufficient_training_data(spark):
    with pytest.raises(ValueError, match="too few"):
        fit_secret_model(
            frame(spark, [("random", None, None, None, None)], FINDINGS_SCHEMA)
        )
