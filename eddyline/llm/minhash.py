"""MinHash signatures and sequential Bayesian candidate pruning (Satuluri and Parthasarathy, 2012)."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import xxhash

from eddyline.llm.tasks import to_struct_array
from eddyline.llm.words import (
    GOLDEN,
    NON_WHITESPACE_TABLE,
    TokenizedTexts,
    hash_ngrams,
    mix64,
)

SKETCH_SCHEMA = "n_shingles bigint, digest binary, signature binary"
# Signatures store 16 bits per minimum. Collisions can add candidate pairs but never drop one.
SIGNATURE_DTYPE = np.dtype("<u2")
MAX_BANDS = 48
SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts by Jaccard similarity of their ``shingle_words``-word shingles.

    Pairs below the ``percent`` threshold never match. A pair exactly at the threshold is missed with
    probability at most ``miss_probability``, split evenly between LSH banding and pruning; this
    drops steeply for more similar pairs. Signatures are compared ``batch`` values at a time.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_probability: float = 1e-6
    batch: int = 32

    def __post_init__(self):
        if min(self.shingle_words, self.batch) < 1:
            raise ValueError("shingle_words and batch must be at least 1")
        if not (0 < self.percent < 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "percent must lie between 0 and 100, miss_probability between 0 and 1"
            )

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The LSH band count and band size, using the largest size that ``MAX_BANDS`` allows."""

        def count_required_bands(band_size: int) -> int:
            collision_prob = (self.percent / 100) ** band_size
            return math.ceil(
                math.log(self.miss_probability / 2) / math.log1p(-collision_prob)
            )

        band_size = max(
            (n for n in range(1, 17) if count_required_bands(n) <= MAX_BANDS), default=1
        )
        return count_required_bands(band_size), band_size

    @cached_property
    def schedule(self) -> list[tuple[int, int, int]]:
        """Each batch's start, end and the minimum cumulative matches needed to avoid pruning."""
        signature_length = math.prod(self.banding)
        starts = range(0, signature_length, self.batch)
        # The last factor turns the posterior risk into a bound for a pair exactly at the threshold.
        risk = self.miss_probability / 2 / len(starts) * (1 - self.percent / 100)
        ends = [min(start + self.batch, signature_length) for start in starts]
        min_matches = [
            int(np.sum(posterior_tails(end, self.percent / 100) < risk)) for end in ends
        ]
        return list(zip(starts, ends, min_matches))


def posterior_tails(n_compared: int, threshold: float) -> np.ndarray:
    """Return P(similarity >= ``threshold``) for each match count from 0 to ``n_compared``.

    Under a uniform prior the posterior is a beta distribution, whose tail is a binomial sum.
    """
    n = n_compared + 1
    matches = np.arange(n_compared + 1)
    log_binomials = np.array([math.log(math.comb(n, k)) for k in range(n)])
    log_probs = (
        log_binomials
        + matches * math.log(threshold)
        + (n - matches) * math.log1p(-threshold)
    )
    return np.cumsum(np.exp(log_probs))


def _compute_signature(shingles: np.ndarray, multipliers: np.ndarray) -> bytes:
    odd_hashes = (shingles >> 32).astype(np.uint32) | 1
    batches = (
        odd_hashes[i : i + SHINGLE_BATCH_SIZE, None]
        for i in range(0, len(odd_hashes), SHINGLE_BATCH_SIZE)
    )
    minima = np.minimum.reduce([(batch * multipliers).min(axis=0) for batch in batches])
    return ((minima >> 1) ^ (minima >> 17)).astype(SIGNATURE_DTYPE).tobytes()


def _iter_shingle_hashes(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    words = TokenizedTexts(texts, NON_WHITESPACE_TABLE)
    ngram_hashes = hash_ngrams(words.hashes, size)
    for start, count in zip(words.first.tolist(), words.counts.tolist()):
        if count >= size:
            shingles = np.sort(ngram_hashes[start : start + count - size + 1])
            yield shingles[np.append(True, shingles[1:] != shingles[:-1])]
        else:
            yield hash_ngrams(words.hashes[start : start + count], count)


def shingle_hashes(texts: pa.Array, config: SimilarityConfig) -> pa.Array:
    """Return the hashes of each text's distinct shingles."""
    hash_sets = _iter_shingle_hashes(texts, config.shingle_words)
    return pa.array(
        [hashes.view(np.int64) for hashes in hash_sets], pa.list_(pa.int64())
    )


def sketch(texts: pa.Array, config: SimilarityConfig) -> pa.Array:
    """Return the size, digest and signature of each shingle set; the last two are null if it is empty."""
    hash_sets = list(_iter_shingle_hashes(texts, config.shingle_words))
    seeds = np.arange(1, math.prod(config.banding) + 1, dtype=np.uint64)
    multipliers = mix64(seeds * GOLDEN).astype(np.uint32) | 1

    def map_nonempty_sets(func: Callable[[np.ndarray], bytes]) -> pa.Array:
        return pa.array(
            [func(hashes) if len(hashes) else None for hashes in hash_sets], pa.binary()
        )

    return to_struct_array(
        n_shingles=np.array([len(hashes) for hashes in hash_sets]),
        digest=map_nonempty_sets(xxhash.xxh3_128_digest),
        signature=map_nonempty_sets(
            lambda hashes: _compute_signature(hashes, multipliers)
        ),
    )


def shingle_set(text: bytes, size: int) -> set[bytes]:
    """Return the set of unhashed shingles for a text with at least one word."""
    words = text.lower().split()
    return set(
        map(
            b" ".join, zip(*(words[offset:] for offset in range(min(size, len(words)))))
        )
    )


def prune_candidates(
    signatures: np.ndarray, row: int, candidates: np.ndarray, config: SimilarityConfig
) -> np.ndarray:
    """Return the ``candidates`` that pass the posterior test against ``row`` after every batch."""
    matches = np.zeros(len(candidates), np.int64)
    for start, end, min_matches in config.schedule:
        if len(candidates):
            matches += (
                signatures[candidates, start:end] == signatures[row, start:end]
            ).sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
    return candidates


def link_tile(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Merge near-duplicate components within a tile, returning fewer edges than the tile has rows.

    A tile contains texts with their ``component``, ``n_shingles`` and ``signature``. If any rows are
    flagged ``far``, only near-far pairs are compared. Pairs from different components that collide
    in an LSH band go through pruning, and the remaining ones are verified by exact Jaccard similarity.
    """
    tile = tile.sort_by("far")
    component_ids, labels = np.unique(tile["component"].to_numpy(), return_inverse=True)
    roots = np.arange(len(component_ids))
    sizes = tile["n_shingles"].to_numpy()
    signatures = np.frombuffer(
        b"".join(tile["signature"].to_pylist()), SIGNATURE_DTYPE
    ).reshape(len(tile), -1)
    multipliers = mix64(np.arange(1, config.banding[1] + 1, dtype=np.uint64))
    band_hashes = (
        (signatures.reshape(len(tile), *config.banding) @ multipliers)
        .astype(np.uint32)
        .T.copy()
    )
    texts = tile["text"].cast(pa.binary())
    n_near = len(tile) - np.sum(tile["far"].to_numpy())

    @cache
    def get_shingles(row: int) -> set[bytes]:
        return shingle_set(texts[row].as_py(), config.shingle_words)

    def is_near_duplicate(left: set[bytes], right: set[bytes]) -> bool:
        overlap = len(left) - len(left - right)
        return 100 * overlap >= config.percent * (len(left) + len(right) - overlap)

    for row in range(n_near):
        start = row + 1 if n_near == len(tile) else n_near
        is_candidate = roots[labels[start:]] != roots[labels[row]]
        is_candidate &= 100 * sizes[start:] >= config.percent * sizes[row]
        is_candidate &= 100 * sizes[row] >= config.percent * sizes[start:]
        if is_candidate.any():
            is_candidate &= (band_hashes[:, start:] == band_hashes[:, row, None]).any(
                axis=0
            )
            for candidate in prune_candidates(
                signatures, row, start + np.flatnonzero(is_candidate), config
            ).tolist():
                left_root = roots[labels[row]]
                right_root = roots[labels[candidate]]
                if left_root != right_root and is_near_duplicate(
                    get_shingles(row), get_shingles(candidate)
                ):
                    roots[roots == max(left_root, right_root)] = min(
                        left_root, right_root
                    )
    is_merged = roots != np.arange(len(component_ids))
    id_type = tile["component"].type
    edges = {"node": component_ids[is_merged], "other": component_ids[roots[is_merged]]}
    return pa.table(edges, schema=pa.schema({"node": id_type, "other": id_type}))
