"""Toxicity scoring with a factorization machine (Rendle, 2010) over hashed terms.

Each term has a linear weight and a latent vector, and every pair of terms in a text contributes the
dot product of their vectors. This captures interactions, such as an insult co-occurring with the
mention of a group.

Terms are words and their four- to eight-byte prefixes, which act as stems. A repeated term adds a
separate feature to distinguish sustained abuse from an isolated word. Spark counts terms in a
bounded sample, and the model keeps those with the highest information gain plus the most frequent
ones, which may matter only in interactions. Long texts are split into overlapping passages and take
the maximum passage score, so length alone does not make a text toxic. Scoring requires no shuffle.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddyline.llm.tables import scratch
from eddyline.llm.tasks import to_list_array, apply_text_kernel
from eddyline.llm.training import bounded_sample, sigmoid
from eddyline.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts, hash_bytes
from eddyline.operators.joins import lookup_join

STEM_BYTES = range(4, 9)
TERM_BITS = 36
PASSAGE_WORDS, OVERLAP_WORDS = 512, 32
BATCH_ROWS = 128
WEIGHT_RATE, FACTOR_RATE = 0.5, 0.05
# Prior scale for the weight of a term that is not predictive on its own.
MIN_PRIOR_SCALE = 0.1
EXPECTED_DISCRIMINATIVE_TERMS = 20


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training settings. The sample is capped at ``max_examples`` texts and ``max_bytes`` in total.

    The vocabulary has up to ``telling_terms`` discriminative and ``common_terms`` frequent terms,
    each with ``factors`` latent factors. ``lasso`` is the L1 penalty on weights and
    ``factor_ridge`` the L2 penalty on factors; both are divided by the square root of the number
    of examples.
    """

    max_examples: int = 20_000
    max_bytes: int = 2**26
    telling_terms: int = 2048
    common_terms: int = 512
    factors: int = 8
    steps: int = 600
    lasso: float = 0.01
    factor_ridge: float = 0.5


def _words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(pc.utf8_lower(texts), ALPHANUMERIC_TABLE)


def _extract_terms(
    words: TokenizedTexts, word_indices: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (group, term) pairs as two arrays, given each word's group id."""
    starts = words.starts[word_indices]
    lengths = (words.ends - words.starts)[word_indices]
    term_groups = [groups]
    hashes = [words.hashes[word_indices]]
    for size in STEM_BYTES:
        eligible = np.flatnonzero(lengths >= size)
        term_groups.append(groups[eligible])
        hashes.append(
            ~hash_bytes(words.data, starts[eligible], np.full(len(eligible), size))
        )
    terms = (np.concatenate(hashes) >> (64 - TERM_BITS)).view(np.int64)
    # The lowest bit marks every occurrence of a term after its first.
    pairs = np.sort(np.concatenate(term_groups) << TERM_BITS | terms & ~1)
    pairs[1:] |= pairs[1:] == pairs[:-1]
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> TERM_BITS, pairs & (2**TERM_BITS - 1)


def _extract_text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = _words(texts)
    return _extract_terms(words, np.arange(len(words.owners)), words.owners)


def _extract_passage_terms(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return passage ids, their terms, and per-text passage offsets ending with the total count."""
    words = _words(texts)
    offsets = np.append(0, np.cumsum(np.maximum(-(-words.counts // PASSAGE_WORDS), 1)))
    indices = np.arange(len(words.owners))
    ordinal, pos = np.divmod(indices - words.first[words.owners], PASSAGE_WORDS)
    passage_ids = offsets[words.owners] + ordinal
    overlap = indices[(ordinal > 0) & (pos < OVERLAP_WORDS)]
    return (
        *_extract_terms(
            words,
            np.append(indices, overlap),
            np.append(passage_ids, passage_ids[overlap] - 1),
        ),
        offsets,
    )


def _known(
    groups: np.ndarray, terms: np.ndarray, vocabulary: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the group ids and vocabulary indices of the terms found in ``vocabulary``."""
    vocab_indices = pc.index_in(terms, pa.array(vocabulary)).fill_null(-1).to_numpy()
    return groups[vocab_indices >= 0], vocab_indices[vocab_indices >= 0]


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine: a ``bias``, plus a weight and ``factors`` row per hashed term."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def _scores(self, texts: pa.Array) -> pa.Array:
        passage_ids, terms, offsets = _extract_passage_terms(texts)
        passage_ids, vocab_indices = _known(passage_ids, terms, self.terms)

        def sum_by_passage(values: np.ndarray) -> np.ndarray:
            return np.bincount(passage_ids, values[vocab_indices], offsets[-1])

        # Pairwise interactions equal (square of the sum - sum of the squares) / 2.
        margins = self.bias + sum_by_passage(
            self.weights - (self.factors**2).sum(axis=1) / 2
        )
        margins += sum(sum_by_passage(factor) ** 2 for factor in self.factors.T) / 2
        return pa.array(
            sigmoid(np.maximum.reduceat(margins, offsets[:-1])), pa.float64()
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the text is toxic, assuming balanced classes."""
        return apply_text_kernel(self._scores, "double", text)


def _log_likelihood(toxic: Column, clean: Column) -> Column:
    def x_log_x(count: Column) -> Column:
        return count * F.log(F.greatest(count, F.lit(1)))

    return x_log_x(toxic) + x_log_x(clean) - x_log_x(toxic + clean)


def _select_vocabulary(
    counts: DataFrame, n_toxic: int, n_clean: int, config: ToxicityTrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Select the model's terms and estimate a prior scale for each term's weight.

    The scale is the term's absolute log frequency ratio between the classes, shrunk to account for
    multiple comparisons.
    """
    toxic, clean = F.col("toxic"), F.col("clean")
    gain = _log_likelihood(toxic, clean) + _log_likelihood(
        n_toxic - toxic, n_clean - clean
    )
    counts = counts.withColumn(
        "gain", gain - _log_likelihood(F.lit(n_toxic), F.lit(n_clean))
    )
    discriminative = counts.orderBy(F.desc("gain"), "term").limit(config.telling_terms)
    frequent = counts.orderBy(F.desc(toxic + clean), "term").limit(config.common_terms)
    selected = (
        discriminative.union(frequent)
        .toPandas()
        .drop_duplicates("term")
        .sort_values("term")
    )

    smoothing = 2 / (n_toxic + n_clean)
    ratios = np.log(
        (selected.toxic / n_toxic + smoothing) / (selected.clean / n_clean + smoothing)
    )
    shrinkage = sigmoid(
        selected.gain + math.log(EXPECTED_DISCRIMINATIVE_TERMS / max(counts.count(), 1))
    )
    prior_scales = np.maximum(np.abs(ratios) * shrinkage, MIN_PRIOR_SCALE)
    return selected.term.to_numpy(np.int64), prior_scales.to_numpy(np.float32)


def _term_lists(texts: pa.Array) -> pa.Array:
    text_indices, terms = _extract_text_terms(texts)
    return to_list_array(terms, text_indices, len(texts))


def _presence_bits(vocabulary: np.ndarray) -> Column:
    def kernel(texts: pa.Array) -> pa.Array:
        present = np.zeros((len(texts), len(vocabulary)), bool)
        present[_known(*_extract_text_terms(texts), vocabulary)] = True
        return pa.array(map(bytes, np.packbits(present, axis=1)), pa.binary())

    return apply_text_kernel(kernel, "binary")


def _fit_adagrad(
    bits: np.ndarray,
    labels: np.ndarray,
    prior_scales: np.ndarray,
    config: ToxicityTrainingConfig,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Minimize the logistic loss with proximal AdaGrad over class-balanced mini-batches."""
    rng = np.random.default_rng(0)
    n_terms = len(prior_scales)
    bias, weights = 0.0, np.zeros(n_terms, np.float32)
    factors = rng.normal(0, 0.01, (n_terms, config.factors)).astype(np.float32)
    bias_sq_grads, (weight_sq_grads, factor_sq_grads) = 1e-6, np.full(
        (2, n_terms), 1e-6, np.float32
    )
    lasso = config.lasso / len(labels) ** 0.5 / prior_scales
    ridge = 1 / len(labels) / prior_scales**2
    factor_ridge = config.factor_ridge / len(labels) ** 0.5
    rows_by_class = [np.flatnonzero(labels == label) for label in (0, 1)]
    for _ in range(config.steps):
        batch = np.concatenate(
            [rng.choice(rows, BATCH_ROWS // 2) for rows in rows_by_class]
        )
        features = np.unpackbits(bits[batch], axis=1, count=n_terms).astype(np.float32)
        sums = features @ factors
        margins = (
            features @ (weights - (factors**2).sum(axis=1) / 2)
            + (sums**2).sum(axis=1) / 2
        )
        errors = (sigmoid(bias + margins) - labels[batch]) / BATCH_ROWS
        weight_grads = errors @ features
        bias_grad = float(errors.sum())
        factor_grads = (
            features.T @ (sums * errors[:, None]) - factors * weight_grads[:, None]
        )

        bias_sq_grads += bias_grad**2
        bias -= WEIGHT_RATE * bias_grad / bias_sq_grads**0.5
        weight_sq_grads += weight_grads**2
        rates = WEIGHT_RATE / np.sqrt(weight_sq_grads)
        weights -= rates * weight_grads
        weights = (weights - np.clip(weights, -rates * lasso, rates * lasso)) / (
            1 + rates * ridge
        )
        factor_sq_grads += (factor_grads**2).sum(axis=1) / max(config.factors, 1)
        rates = FACTOR_RATE / np.sqrt(factor_sq_grads[:, None])
        factors = (factors - rates * factor_grads) / (1 + rates * factor_ridge)
    return bias, weights, factors


def join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join ``docs`` to ``labels`` on ``doc_id``, returning ``text`` and ``toxic`` as ``label``.

    Unlabeled documents, null ids and labels other than 0 or 1 are dropped. Conflicting labels
    resolve to 1.
    """
    doc_id = F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id")
    valid = labels.select(doc_id, F.col("toxic").try_cast("int").alias("label")).where(
        "label IN (0, 1)"
    )
    deduplicated = valid.groupBy("doc_id").agg(F.max("label").alias("label"))
    joined = lookup_join(
        docs.select("doc_id", "text"), deduplicated, ["doc_id"], row_id="text"
    )
    return joined.drop("doc_id")


def fit_toxicity_model(
    examples: DataFrame, config: ToxicityTrainingConfig = ToxicityTrainingConfig()
) -> ToxicityModel:
    """Train a model on rows of ``text`` and ``label`` (1 for toxic, 0 for clean).

    Other labels and columns are ignored, and rows are deduplicated. The model scores every text 0
    if there are no toxic examples, and 1 if there are only toxic examples.
    """
    valid = examples.selectExpr("try_cast(label AS int) AS label", "text").where(
        "label IN (0, 1)"
    )
    with scratch(examples.sparkSession) as materialize:
        sample = materialize(
            bounded_sample(valid, config.max_examples, config.max_bytes)
        )
        n_toxic, n_clean = sample.selectExpr(
            "count_if(label = 1)", "count_if(label = 0)"
        ).first()
        if not (n_toxic and n_clean):
            bias = math.inf if n_toxic else -math.inf
            return ToxicityModel(
                np.zeros(0, np.int64), bias, np.zeros(0), np.zeros((0, 0))
            )

        counts = (
            sample.select(
                "label", apply_text_kernel(_term_lists, "array<bigint>").alias("terms")
            )
            .select("label", F.explode("terms").alias("term"))
            .groupBy("term")
            .agg(
                F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
            )
        )
        counts = materialize(counts.where("toxic + clean > 1"))
        vocabulary, prior_scales = _select_vocabulary(counts, n_toxic, n_clean, config)
        table = sample.select(
            "label", _presence_bits(vocabulary).alias("bits")
        ).toArrow()
    table = table.sort_by([("label", "ascending"), ("bits", "ascending")])
    bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint8).reshape(
        len(table), -1
    )
    labels = table["label"].to_numpy().astype(np.float32)
    return ToxicityModel(vocabulary, *_fit_adagrad(bits, labels, prior_scales, config))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0).

    Returns one row per input row, including duplicates and rows with null ids. A null or empty
    ``text`` scores the same as one with no known terms, and long texts are never truncated. Other
    columns are ignored.
    """
    scored = docs.select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows for which :func:`score_toxicity` predicts 0, preserving all columns."""
    return docs.where(model.score() < threshold)
