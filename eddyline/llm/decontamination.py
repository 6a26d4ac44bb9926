"""Benchmark contamination detection using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each window of ``span`` words is fingerprinted by its minimum k-gram hash. Adjacent windows usually
share that minimum, so a text has few fingerprints, but two texts with a common window are
guaranteed to share its fingerprint. Documents are joined to benchmark items on fingerprint. Each
candidate is expanded to the windows that selected it, the windows are verified by exact word
comparison, and overlapping matches are merged. Hash collisions therefore cause no false positives.

Documents are scanned once and their texts are never shuffled: a size-bounded Bloom filter drops
nearly all non-matching fingerprints before the join.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddyline.llm.tables import Store, row_key, scratch, stored, without
from eddyline.llm.tasks import (
    to_list_array,
    apply_text_kernel,
    broadcast_to_workers,
    to_struct_array,
)
from eddyline.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts, hash_ngrams, mix64
from eddyline.operators.joins import lookup_join

FINGERPRINTS_SCHEMA = """n_words bigint,
    prints array<struct<fingerprint: bigint, span: int, start: int, words: array<string>>>"""
FINGERPRINT_TYPE = pa.struct(
    dict(
        fingerprint=pa.int64(),
        span=pa.int32(),
        start=pa.int32(),
        words=pa.list_(pa.string()),
    )
)
MIN_FILTER_CELLS, MAX_FILTER_CELLS = 2**16, 2**22
FILTER_BIT_SHIFTS = (32, 38, 44, 50)


@dataclass(frozen=True)
class WinnowingConfig:
    """Settings for detecting shared passages of at least ``span`` words via ``gram``-word k-grams.

    ``gram`` only affects performance: shorter k-grams give fewer fingerprints but more false candidates.
    """

    span: int = 10
    gram: int = 6

    def __post_init__(self):
        if min(self.span, self.gram) < 1:
            raise ValueError("span and gram must be at least 1")


@dataclass(frozen=True)
class _BloomFilter:
    """Blocked Bloom filter of at most 32 MiB. Each fingerprint sets four bits in one 64-bit cell."""

    cells: np.ndarray

    @classmethod
    def of(cls, fingerprints: DataFrame, n_fingerprints: int) -> Self:
        n_cells = min(
            max(1 << n_fingerprints.bit_length(), MIN_FILTER_CELLS), MAX_FILTER_CELLS
        )
        mask_sql = " | ".join(
            f"shiftleft(1L, int((fingerprint >> {n}) & 63))" for n in FILTER_BIT_SHIFTS
        )
        by_cell = fingerprints.groupBy(
            F.pmod("fingerprint", F.lit(n_cells)).alias("cell")
        )
        cell_masks = by_cell.agg(F.expr(f"bit_or({mask_sql}) AS bits")).toArrow()
        cells = np.zeros(n_cells, np.int64)
        cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
        return cls(cells)

    def may_hold(self, fingerprints: np.ndarray) -> np.ndarray:
        masks = np.bitwise_or.reduce(
            [1 << ((fingerprints >> n) & 63) for n in FILTER_BIT_SHIFTS]
        )
        return self.cells[fingerprints & (len(self.cells) - 1)] & masks == masks


def winnow(
    words: TokenizedTexts, span: int, gram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the fingerprints, with the start and end of the run of windows that selected each."""
    gram = min(gram, span)
    window_starts = words.run_starts(span)
    if not len(window_starts):
        return window_starts, window_starts, window_starts
    min_hashes = hash_ngrams(words.hashes, gram)
    for _ in range(span - gram):
        min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
    selected = min_hashes[window_starts]
    text_indices = words.owners[window_starts]
    boundaries = np.flatnonzero(
        (selected[1:] != selected[:-1]) | (text_indices[1:] != text_indices[:-1])
    )
    first = np.append(0, boundaries + 1)
    last = np.append(boundaries, len(window_starts) - 1)
    fingerprints = mix64(selected[first] + np.uint64(span)).view(np.int64)
    return fingerprints, window_starts[first], window_starts[last] + span


def _compute_fingerprints(
    config: WinnowingConfig, spans: list[int], bloom_filter: Broadcast | None = None
) -> Column:
    """Compute a document's fingerprints that pass ``bloom_filter``, or all of a benchmark item's if None."""

    def kernel(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts, ALPHANUMERIC_TABLE)
        records = []
        for span in spans:
            fingerprints, starts, ends = winnow(words, span, config.gram)
            text_indices = words.owners[starts]
            if bloom_filter:
                mask = bloom_filter.value.may_hold(fingerprints)
            else:
                mask = np.minimum(words.counts[text_indices], config.span) == span
            rows = np.column_stack(
                [values[mask] for values in (text_indices, fingerprints, starts, ends)]
            )
            for text_index, fingerprint, start, end in rows.tolist():
                offset = start - int(words.first[text_index])
                records.append(
                    (text_index, (fingerprint, span, offset, words.between(start, end)))
                )
        records.sort(key=lambda row: row[0])
        fingerprints = pa.array([row[1] for row in records], FINGERPRINT_TYPE)
        text_indices = np.array([row[0] for row in records])
        return to_struct_array(
            n_words=words.counts,
            prints=to_list_array(fingerprints, text_indices, len(texts)),
        )

    return apply_text_kernel(kernel, FINGERPRINTS_SCHEMA).alias("winnowed")


def _expand_to_windows(fingerprints: DataFrame, id_col: str) -> DataFrame:
    """Explode each fingerprint into one row per window that selected it, with the window's text."""
    shifts = F.expr("explode(sequence(0, size(words) - span))")
    return fingerprints.withColumn("shift", shifts).selectExpr(
        id_col,
        "start + shift AS start",
        "span",
        "array_join(slice(words, shift + 1, span), ' ') AS passage",
    )


def _matches(
    docs: DataFrame, benchmark: DataFrame, config: WinnowingConfig, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return document word counts and every occurrence of a benchmark window in a document."""
    winnowed = benchmark.select(
        "item_id", _compute_fingerprints(config, list(range(1, config.span + 1)))
    )
    item_fingerprints = store(winnowed.select("item_id", F.inline("winnowed.prints")))
    counts_by_span = dict(item_fingerprints.groupBy("span").count().collect())
    bloom_filter = broadcast_to_workers(
        docs.sparkSession,
        _BloomFilter.of(item_fingerprints, sum(counts_by_span.values())),
    )

    winnowed = docs.select(
        "doc_id",
        row_key(),
        _compute_fingerprints(config, sorted(counts_by_span), bloom_filter),
    )
    doc_fingerprints = store(winnowed.select("doc_id", "row_key", "winnowed.*"))
    candidates = lookup_join(
        doc_fingerprints.select("row_key", F.inline("prints")),
        item_fingerprints.select("fingerprint").distinct(),
        ["fingerprint"],
        row_id="row_key",
    )
    item_windows = (
        _expand_to_windows(item_fingerprints, "item_id")
        .select("passage", "item_id")
        .distinct()
    )
    matches = lookup_join(
        _expand_to_windows(candidates, "row_key"),
        item_windows,
        ["passage"],
        row_id="row_key",
    )
    return doc_fingerprints.drop("prints"), matches


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Find overlap between documents (``doc_id``, ``text``) and benchmark items (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Items are
    split into sliding windows of ``config.span`` words; a shorter item is a single window. Returns
    ``doc_id``, ``n_words``, ``n_hit`` (number of words covered by a matching window), ``spans``
    (zero-based, end-exclusive ranges of those words) and the sorted matching ``item_ids``.

    Returns one row per input row, including duplicates and rows with a null id. Null and empty texts
    have no words and never match; texts are never truncated. Duplicate items count once, and items
    with a null id still match but are omitted from ``item_ids``. Other columns are ignored.
    """
    word_counts, matches = _matches(docs, benchmark, config, stored)
    matched_positions = F.collect_set(F.expr("sequence(start, start + span - 1)"))
    matches_by_doc = matches.groupBy("row_key").agg(
        F.sort_array(F.array_distinct(F.flatten(matched_positions))).alias("hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    spans_sql = """zip_with(
        filter(hit, (word, i) -> get(hit, i - 1) IS DISTINCT FROM word - 1),
        filter(hit, (word, i) -> get(hit, i + 1) IS DISTINCT FROM word + 1),
        (first, last) -> named_struct('start', first, 'end', last + 1))"""
    return word_counts.join(matches_by_doc, "row_key", "left").selectExpr(
        "doc_id",
        "n_words",
        "bigint(coalesce(array_size(hit), 0)) AS n_hit",
        f"coalesce({spans_sql}, array()) AS spans",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Return the rows for which :func:`find_contamination` finds no match, keeping all columns."""
    with scratch(docs.sparkSession) as store:
        _, matches = _matches(docs, benchmark, config, store)
        return without(docs, stored(matches.select("row_key").distinct()))
