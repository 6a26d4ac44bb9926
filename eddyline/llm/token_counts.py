"""Token counting for unigram tokenizers (Kudo, 2018) without materializing the tokens.

An Aho-Corasick automaton yields vocabulary matches ordered by end position. The Viterbi recursion
over these matches stores only the best score and its token count at each position, so no lattice
or backpointers are needed.
"""

import re
from collections.abc import Mapping
from heapq import merge
from math import inf
from pathlib import Path
from typing import Self

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddyline.llm.tasks import (
    BoundedCache,
    apply_text_kernel,
    broadcast_to_workers,
    to_struct_array,
    sanitize_text,
)
from eddyline.llm.vocabularies import read_vocabulary

# SentencePiece's space marker, and the unknown-character penalty relative to the lowest score.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0
WORD_PATTERN = re.compile(f"{SPACE_MARK}*[^{SPACE_MARK}]+|{SPACE_MARK}+")


class UnigramCounter:
    """Counts the tokens in the best segmentation under ``scores``, the pieces' log probabilities.

    Follows the SentencePiece and Hugging Face unigram tokenizers: ties between paths to a position
    go to the one with the longer last piece. An out-of-vocabulary character can be consumed as
    unknown. With ``byte_fallback`` it counts as one token per UTF-8 byte; otherwise consecutive
    unknown characters are fused into one token. Scores are summed in double precision.

    Without a ``normalizer``, a space is prepended and all spaces are replaced with ``SPACE_MARK``.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        byte_fallback: bool = False,
        normalizer: sentencepiece.SentencePieceProcessor | None = None,
    ):
        if not scores or "" in scores:
            raise ValueError("the vocabulary needs pieces, and none may be empty")
        self._byte_fallback = byte_fallback
        self._normalizer = normalizer
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 0))
        self._automaton.make_automaton()
        # Words can be counted independently unless a piece or a run of unknowns can span them.
        self._word_by_word = SPACE_MARK in scores and all(
            map(WORD_PATTERN.fullmatch, scores)
        )
        self._words = BoundedCache(self._viterbi)

    @classmethod
    def from_sentencepiece(cls, path: Path | str) -> Self:
        """Load the pieces, scores, normalizer and byte fallback from a SentencePiece model file.

        BPE models are also loaded as unigram vocabularies. Their counts then reflect the
        highest-scoring segmentation, which may differ from the one produced by BPE merges.
        """
        model = sentencepiece.SentencePieceProcessor(model_proto=read_vocabulary(path))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = {model.id_to_piece(i): model.get_score(i) for i in ids}
        return cls(scores, any(map(model.is_byte, range(len(model)))), model)

    def _matches(self, text: str):
        """Iterate over (end index, (length, score, unknown bytes)) by end index, longest first."""
        matches = self._automaton.iter(text)
        if self._characters.issuperset(text):
            return matches
        unknown_matches = (
            (end, (1, self._unknown_score, len(character.encode())))
            for end, character in enumerate(text)
            if character not in self._characters
        )
        return merge(matches, unknown_matches, key=lambda match: match[0])

    def _viterbi(self, text: str) -> complex:
        """Return ``complex(score, token count)`` for the best path, so one sum totals both."""
        best_scores = [-inf] * len(text) + [0.0]
        counts = [0] * (len(text) + 1)
        last_unknown = None
        for end, (length, score, unknown_bytes) in self._matches(text):
            score += best_scores[end - length]
            if score > best_scores[end]:
                best_scores[end], counts[end] = score, counts[end - length] + 1
                if unknown_bytes:
                    is_fused = last_unknown == end - 1
                    counts[end] += (
                        unknown_bytes - 1 if self._byte_fallback else -is_fused
                    )
                    last_unknown = end
        return complex(best_scores[len(text) - 1], counts[len(text) - 1])

    def count(self, text: str) -> tuple[int, float]:
        """Return the token count and total score of ``text``."""
        if self._normalizer is not None:
            text = self._normalizer.normalize(text)
        elif text:
            text = f" {text}".replace(" ", SPACE_MARK)
        words = WORD_PATTERN.findall(text) if self._word_by_word else [text]
        total = sum(map(self._words.__getitem__, words), 0j)
        return int(total.imag), total.real


def count_tokens(docs: DataFrame, counter: UnigramCounter) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and the total ``score`` for each ``text``.

    Requires no shuffle. Returns one row per input row, including duplicates and rows with null ids.
    Null and empty texts produce zeros, and long texts are never truncated. See
    :class:`UnigramCounter` for tie-breaking rules. Other columns are ignored.
    """
    broadcast_counter = broadcast_to_workers(docs.sparkSession, counter)

    def kernel(texts: pa.Array) -> pa.Array:
        n_tokens, scores = zip(*map(broadcast_counter.value.count, texts.to_pylist()))
        return to_struct_array(n_tokens=np.array(n_tokens), score=np.array(scores))

    return docs.select(
        "doc_id",
        F.octet_length(sanitize_text()).cast("bigint").alias("n_bytes"),
        apply_text_kernel(kernel, "n_tokens bigint, score double").alias("counted"),
    ).select("doc_id", "n_bytes", "counted.*")
