"""Credential detection and redaction with a character-level convolutional network.

Regex patterns extract candidate spans, and the network scores each one in its context. Scores are
calibrated into probabilities on held-out findings (Platt, 1999), which are also used to choose a
threshold per candidate kind that meets the target recall. Matches of the fixed rules are always
reported, regardless of their score. Scanning requires no shuffle.
"""

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddyline.llm.character_network import (
    AFTER,
    BEFORE,
    CharacterNetwork,
    CandidateWithContext,
)
from eddyline.llm.secret_patterns import (
    CANDIDATE_PATTERNS,
    RULE_PATTERNS,
    Match,
    find_matches,
)
from eddyline.llm.tasks import apply_text_kernel
from eddyline.llm.training import bounded_sample, collect_sample, sigmoid

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, probability: double>>"
SPAN_TYPE = pa.struct(
    dict(kind=pa.string(), start=pa.int32(), end=pa.int32(), probability=pa.float64())
)
KINDS = [*RULE_PATTERNS, *CANDIDATE_PATTERNS]
CALIBRATION_SPLIT_MODULUS = 4


@dataclass(frozen=True)
class SecretTrainingConfig:
    """Training settings. The sample is capped at ``max_findings`` rows and ``max_bytes`` in total.

    ``recall`` is the minimum probability that an unseen secret from the same distribution as the
    labelled ones passes its threshold.
    """

    recall: float = 0.98
    max_findings: int = 20_000
    max_bytes: int = 2**23
    steps: int = 600


@dataclass(frozen=True)
class SecretModel:
    """A trained network, its calibration slope and intercept, and a threshold per kind."""

    network: CharacterNetwork
    calibration: np.ndarray
    thresholds: Mapping[str, float]

    def probabilities(self, candidates: Sequence[CandidateWithContext]) -> np.ndarray:
        """Return the calibrated probability that each (before, candidate, after) is a secret."""
        return sigmoid(np.polyval(self.calibration, self.network.logits(candidates)))

    def secrets(
        self, texts: pa.Array, with_names: bool = False
    ) -> Iterator[tuple[int, str, list[tuple]]]:
        """Yield the row index, text and accepted spans of each text that has candidates."""
        for row, text, matches in find_matches(texts):
            candidates = [
                (
                    text[max(start - BEFORE, 0) : start],
                    text[start:end],
                    text[end : end + AFTER],
                )
                for _, start, end, _ in matches
            ]
            spans = self._accepted(matches, self.probabilities(candidates), with_names)
            yield row, text, sorted(
                spans, key=lambda span: (span[1], KINDS.index(span[0]))
            )

    def _accepted(
        self, matches: list[Match], probabilities: np.ndarray, with_names: bool
    ) -> Iterator[tuple]:
        max_end = 0
        for (kind, start, end, match_start), probability in zip(matches, probabilities):
            if kind in RULE_PATTERNS or (
                end > max_end and probability >= self.thresholds[kind]
            ):
                max_end = max(max_end, end)
                yield kind, (
                    match_start if with_names and kind in RULE_PATTERNS else start
                ), end, probability


def _fit_platt_scaling(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that minimize logistic loss against smoothed labels."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.c_[logits, np.ones(len(logits))]
    coefficients = np.zeros(2)
    for _ in range(25):
        fitted = sigmoid(inputs @ coefficients)
        hessian = inputs.T * (fitted * (1 - fitted)) @ inputs + 1e-3 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, inputs.T @ (fitted - targets))
    return coefficients


def _threshold_for_recall(
    positive_scores: np.ndarray, recall: float, too_few: float
) -> float:
    """Return the highest threshold, capped at 0.5, that achieves ``recall`` on unseen secrets.

    The guarantee holds because a new secret is equally likely to take any rank among the known
    ones. Falls back to ``too_few`` if there are not enough scores.
    """
    rank = math.floor((len(positive_scores) + 1) * (1 - recall))
    return min(float(np.sort(positive_scores)[rank - 1]), 0.5) if rank else too_few


def fit_secret_model(
    findings: DataFrame, config: SecretTrainingConfig = SecretTrainingConfig()
) -> SecretModel:
    """Train a model on rows of ``kind``, ``before``, ``candidate``, ``after`` and ``is_secret``.

    Null texts are treated as empty, rows with a null label are dropped, and duplicates count once.
    A kind with too few secrets for its own threshold uses the threshold pooled across all kinds; if
    there are too few secrets overall, every candidate is reported. Raises ``ValueError`` if no
    findings are left to train on.
    """
    if not 0 < config.recall < 1:
        raise ValueError("recall must be between 0 and 1")
    fields = (
        F.coalesce(name, F.lit("")) for name in ("kind", "before", "candidate", "after")
    )
    serialized = findings.select(
        F.col("is_secret").cast("boolean").alias("label"),
        F.to_json(F.array(*fields)).alias("text"),
    )
    labels, texts = collect_sample(
        bounded_sample(serialized, config.max_findings, config.max_bytes)
    )
    labels = labels.to_numpy(zero_copy_only=False)
    rows = np.array([json.loads(text) for text in texts.to_pylist()], object).reshape(
        -1, 4
    )
    kinds, candidates = rows[:, 0], rows[:, 1:]
    hashes = np.array(
        [xxhash.xxh32_intdigest(candidate.encode()) for candidate in rows[:, 2]]
    )
    held_out = hashes % CALIBRATION_SPLIT_MODULUS == 0
    if held_out.all():
        raise ValueError("there are too few labelled findings")

    network = CharacterNetwork()
    network.fit(candidates[~held_out], labels[~held_out], config.steps)
    logits, labels, kinds = (
        network.logits(candidates[held_out]),
        labels[held_out],
        kinds[held_out],
    )
    calibration = _fit_platt_scaling(logits, labels)
    probabilities = sigmoid(np.polyval(calibration, logits))
    pooled_threshold = _threshold_for_recall(
        probabilities[labels], config.recall, too_few=0.0
    )
    thresholds = {
        kind: _threshold_for_recall(
            probabilities[labels & (kinds == kind)],
            config.recall,
            too_few=pooled_threshold,
        )
        for kind in CANDIDATE_PATTERNS
    }
    return SecretModel(network, calibration, thresholds)


def scan_secrets(
    docs: DataFrame, model: SecretModel, with_names: bool = False
) -> DataFrame:
    """Scan each ``text`` for secrets and return ``doc_id`` and ``spans``.

    Each span has a ``kind``, ``start``, ``end`` and ``probability``. Offsets are zero-based code
    points, with ``end`` exclusive, and cover the secret without its name. Spans are sorted by
    start, then by kind: the rules ``assign``, ``access`` and ``hex``, followed by the
    network-scored ``setting``, ``login`` and ``random``. Network-scored spans contained in an
    earlier span are dropped. If ``with_names`` is set, an ``assign`` span covers the entire rule
    match, starting at the name.

    Returns one row per input row, including duplicates and rows with a null id. Null and empty
    texts have no spans; texts and candidates are never truncated. Other columns are ignored.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = {
            row: spans for row, _, spans in model.secrets(texts, with_names)
        }
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))],
            pa.list_(SPAN_TYPE),
        )

    return docs.select(
        "doc_id", apply_text_kernel(scan_batch, SPANS_SCHEMA).alias("spans")
    )


def redacted(
    model: SecretModel, text: Column | str = "text", mask: str = "[SECRET]"
) -> Column:
    """Return ``text`` with each contiguous run of secrets replaced by ``mask``, or null if none."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        results = [None] * len(texts)
        for row, original, spans in model.secrets(texts):
            segments, offset = [], 0
            for _, start, end, _ in spans:
                if start > offset or not segments:
                    segments.append(original[offset:start])
                offset = max(offset, end)
            results[row] = mask.join([*segments, original[offset:]]) if spans else None
        return pa.array(results, pa.string())

    return apply_text_kernel(redact_batch, "string", text)


def redact_secrets(
    docs: DataFrame, model: SecretModel, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace the secrets found by :func:`scan_secrets` with ``mask``.

    All rows and columns are preserved, and rows without a secret are unchanged. If there is an
    ``n_chars`` column, it is recomputed for redacted rows.
    """
    redacted_df = docs.select(
        F.struct("*").alias("row"), redacted(model, mask=mask).alias("redacted")
    )
    updates = {"text": F.col("redacted"), "n_chars": F.length("redacted")}

    def build_output_column(name: str) -> Column:
        updated = updates.get(name, F.lit(None)).cast(docs.schema[name].dataType)
        return F.coalesce(updated, F.col("row")[name]).alias(name)

    return redacted_df.select(*map(build_output_column, docs.columns))
