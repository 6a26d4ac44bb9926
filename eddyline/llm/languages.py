"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and each bit is predicted by a binary classifier over hashed byte
n-grams. Decoding picks the codeword with the lowest loss, weighting each bit by its classifier's
accuracy on that language (Escalera, Pujol and Radeva, 2010). This tolerates a few bit errors and
detects texts that match no codeword or more than one. Inference requires no shuffle.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from eddyline.llm.tasks import apply_text_kernel, broadcast_to_workers, to_struct_array
from eddyline.llm.training import bounded_sample, collect_sample, sigmoid
from eddyline.llm.words import ALPHABETIC_TABLE, SPACE, normalize_to_bytes

UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang_pred string, score double, ambiguous boolean, bit_errors int"
NGRAM_SIZES = (2, 3, 4)
# Knuth's multiplier for hashing 32-bit values.
HASH_MULTIPLIER = np.uint32(2654435761)
# Train on snippets of this length so the classifiers also perform well on short texts.
SNIPPET_BYTES = 32
BATCH_SNIPPETS = 256
LEARNING_RATE = 0.2
MAX_HASH_BITS, MAX_WEIGHTS = 17, 2**23


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training settings. The sample is capped at ``max_examples`` texts and ``max_bytes`` in total."""

    max_examples: int = 20_000
    max_bytes: int = 2**22
    steps: int = 400


def build_codewords(n_classes: int) -> np.ndarray:
    """Build a +1/-1 code matrix with one row per class. Any two rows differ in about half their bits.

    Uses an exhaustive code for up to five classes, and Hadamard matrix columns otherwise.
    """
    if n_classes <= 5:
        splits = np.arange(1, 2 ** max(n_classes - 1, 0))
        return 1 - 2 * (splits >> np.arange(n_classes)[:, None] & 1)
    log2_order = max((n_classes - 1).bit_length(), 4)
    hadamard = reduce(np.kron, [np.array([[1, 1], [1, -1]])] * log2_order)
    codewords = np.random.default_rng(0).permutation(hadamard)[:n_classes]
    return codewords[:, np.ptp(codewords, axis=0) > 0]


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)


def _hash_ngrams(texts: pa.Array, hash_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return feature ids (weight rows) by n-gram size and position, and the offset of each text.

    Texts are lowercased and word separators collapse to one space. Id 0 is reserved for padding.
    """
    data, offsets = normalize_to_bytes(pc.utf8_lower(texts), ALPHABETIC_TABLE)
    keep_mask = np.append(True, (data[1:] != SPACE) | (data[:-1] != SPACE))
    keep_mask[offsets] = keep_mask[offsets[-1] :] = True
    offsets = np.append(
        0, np.cumsum(np.add.reduceat(keep_mask, offsets, dtype=np.int64)[:-1])
    )
    four_grams = np.ndarray(offsets[-1], "<u4", data[keep_mask], strides=(1,)).copy()
    feature_ids = np.empty((len(NGRAM_SIZES), len(four_grams)), np.int32)
    for ngram_ids, size in zip(feature_ids, NGRAM_SIZES):
        hashes = (four_grams & np.uint32(2 ** (8 * size) - 1)) * HASH_MULTIPLIER
        ngram_ids[:] = np.maximum(hashes >> (32 - hash_bits), 1)
        ngram_ids[np.maximum(offsets[1:, None] - np.arange(1, size), 0)] = 0
    return feature_ids, offsets


@dataclass(frozen=True)
class LanguageModel:
    """Fitted model. ``code`` and ``trust`` have one row per language, ``weights`` one per hash bucket."""

    languages: list[str]
    code: np.ndarray
    trust: np.ndarray
    weights: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return each classifier's log odds per text, scaling longer texts to snippet length."""
        feature_ids, offsets = _hash_ngrams(texts, len(self.weights).bit_length() - 1)
        sums = np.zeros((len(texts), self.code.shape[1]))
        chunk_size = MAX_WEIGHTS // 64 // max(self.code.shape[1], 1)
        ones = np.ones(chunk_size * len(feature_ids), np.float32)
        for total, start, end in zip(sums, offsets.tolist(), offsets[1:].tolist()):
            for pos in range(start, end, chunk_size):
                chunk_weights = self.weights.take(
                    feature_ids[:, pos : min(pos + chunk_size, end)].ravel(), axis=0
                )
                total += ones[: len(chunk_weights)] @ chunk_weights
        return sums * np.minimum(SNIPPET_BYTES / np.diff(offsets), 1)[:, None]

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the index, confidence and bit error count of the codeword with lowest weighted loss."""
        losses = np.logaddexp(0, -margins) @ (self.trust * (self.code > 0)).T
        losses += np.logaddexp(0, margins) @ (self.trust * (self.code < 0)).T
        class_ids = losses.argmin(axis=1)
        # Codewords differ in half their bits, so twice the difference in mean loss is the log odds.
        confidence = 1 / np.exp(2 * (losses.min(axis=1, keepdims=True) - losses)).sum(
            axis=1
        )
        return (
            class_ids,
            confidence,
            (margins * self.code[class_ids] <= 0).sum(axis=1, dtype=np.int32),
        )

    def correctable_bits(self) -> int:
        """Return how many bit errors the code can correct, given its minimum Hamming distance."""
        distances = (self.code.shape[1] - self.code @ self.code.T.astype(float)) // 2
        return (
            int(distances[distances > 0].min(initial=self.code.shape[1] + 1) - 1) // 2
        )


def fit_language_model(
    docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train a language classifier on ``text`` and ``lang``. The weights use at most 32 MiB.

    Rows with a null ``lang`` or no letters are ignored, and duplicates count once.
    """
    examples = docs.selectExpr("string(lang) AS label", "text")
    labels, texts = collect_sample(
        bounded_sample(examples, config.max_examples, config.max_bytes)
    )
    has_letter = _has_letter(texts)
    languages, first_indices = np.unique(
        np.array(labels.filter(has_letter).to_pylist(), object), return_index=True
    )
    codewords = build_codewords(len(languages))
    n_bits = codewords.shape[1]
    hash_bits = min((MAX_WEIGHTS // max(n_bits, 1)).bit_length() - 1, MAX_HASH_BITS)
    weights = np.zeros((2**hash_bits, n_bits), np.float32)
    if not n_bits:
        return LanguageModel(list(languages), codewords, codewords, weights)

    feature_ids, offsets = _hash_ngrams(texts.filter(has_letter), hash_bits)
    class_offsets = offsets[[*first_indices, -1]]
    rng = np.random.default_rng(0)

    def sample_snippets(class_ids: np.ndarray) -> np.ndarray:
        start = class_offsets[class_ids, None]
        size = np.diff(class_offsets)[class_ids, None]
        positions = start + (rng.integers(size) + np.arange(SNIPPET_BYTES)) % size
        return np.hstack(feature_ids[:, positions])

    sum_squared_grads = np.full_like(weights, 1e-2)
    for _ in range(config.steps):
        targets = rng.integers(len(languages), size=BATCH_SNIPPETS)
        batch = sample_snippets(targets)
        errors = sigmoid(weights[batch].sum(axis=1)) - (codewords[targets] > 0)
        active_ids, inverse = np.unique(batch.ravel(), return_inverse=True)
        grads = np.stack(
            [np.bincount(inverse, error.repeat(batch.shape[1])) for error in errors.T],
            1,
        )
        sum_squared_grads[active_ids] += grads**2
        weights[active_ids] -= (
            LEARNING_RATE * grads / np.sqrt(sum_squared_grads[active_ids])
        )
        weights[0] = 0

    accuracy = np.array(
        [
            np.mean(
                weights[sample_snippets(np.full(BATCH_SNIPPETS, i))].sum(axis=1)
                * codeword
                >= 0,
                axis=0,
            )
            for i, codeword in enumerate(codewords)
        ]
    ).clip(1 / BATCH_SNIPPETS)
    return LanguageModel(
        list(languages), codewords, accuracy / accuracy.sum(axis=1)[:, None], weights
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_confidence: float = 0.8
) -> DataFrame:
    """Classify each ``text``, returning ``doc_id``, ``lang_pred``, ``score``, ``ambiguous`` and ``bit_errors``.

    ``score`` ranges from 0 to 1. A prediction is ambiguous if its score is below ``min_confidence``
    or it has more bit errors than the code can correct. Ties go to the language that sorts first.

    Returns one row per input row, including duplicates and rows with a null id. Texts are never
    truncated. Null texts and texts with no letters are labelled ``und`` and ambiguous, with score 0,
    as is every text if the model has no languages. Other columns are ignored.
    """
    broadcast_model = broadcast_to_workers(docs.sparkSession, model)
    max_bit_errors = model.correctable_bits()

    def kernel(texts: pa.Array) -> pa.Array:
        languages = broadcast_model.value.languages
        class_ids = np.full(len(texts), len(languages))
        scores = np.zeros(len(texts))
        bit_errors = np.zeros(len(texts), np.int32)
        is_valid = _has_letter(texts) & bool(languages)
        if is_valid.any():
            margins = broadcast_model.value.margins(texts.filter(is_valid))
            class_ids[is_valid], scores[is_valid], bit_errors[is_valid] = (
                broadcast_model.value.decode(margins)
            )
        return to_struct_array(
            lang_pred=pa.array([*languages, UNDETERMINED]).take(class_ids),
            score=scores,
            ambiguous=~is_valid
            | (scores < min_confidence)
            | (bit_errors > max_bit_errors),
            bit_errors=bit_errors,
        )

    predictions = docs.select(
        "doc_id", apply_text_kernel(kernel, PREDICTION_SCHEMA).alias("predicted")
    )
    return predictions.select("doc_id", "predicted.*")
