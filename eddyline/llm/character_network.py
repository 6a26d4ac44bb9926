"""A small character-level CNN that classifies a candidate string and its surrounding context.

Characters are embedded and convolved, and the activations are pooled separately over the preceding
context and over the remainder. One hidden layer then combines the pooled features. Long candidates
are split into overlapping tiles and take the maximum tile score.
"""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from eddyline.llm.training import Adam, sigmoid

# Characters per tile: left context, candidate string and right context.
BEFORE, INSIDE, AFTER = 24, 40, 8
EMBEDDING = 12
FILTER_WIDTH = 5
FILTERS = 32
HIDDEN = 32
BATCH_TILES = 64
LEARNING_RATE = 0.01

CandidateWithContext = tuple[str, str, str]


def _encode_tiles(
    candidates: Sequence[CandidateWithContext],
) -> tuple[np.ndarray, np.ndarray]:
    """Return fixed-width tiles of ASCII codes and the candidate index of each tile.

    Candidate characters are offset by 128. Context is lowercased because its case is uninformative.
    """
    rows, lengths, candidate_indices = [], [], []
    for index, parts in enumerate(candidates):
        prefix, candidate, suffix = (part.encode("ascii", "replace") for part in parts)
        prefix = prefix[-BEFORE:].lower().rjust(BEFORE, b"\0")
        suffix = suffix[:AFTER].lower()
        last_start = max(len(candidate) - INSIDE, 0)
        for start in [*range(0, last_start, INSIDE - FILTER_WIDTH), last_start]:
            segment = candidate[start : start + INSIDE]
            rows.append(prefix + (segment + suffix).ljust(INSIDE + AFTER, b"\0"))
            lengths.append(len(segment))
            candidate_indices.append(index)
    tiles = (
        np.frombuffer(b"".join(rows), np.uint8)
        .reshape(-1, BEFORE + INSIDE + AFTER)
        .copy()
    )
    tiles[:, BEFORE : BEFORE + INSIDE][np.arange(INSIDE) < np.c_[lengths]] += 128
    return tiles, np.array(candidate_indices, np.int64)


class CharacterNetwork:
    """Character-level CNN with randomly initialised weights."""

    def __init__(self, seed: int = 0):
        self._random = np.random.default_rng(seed)

        def init_weights(*shape: int) -> np.ndarray:
            return self._random.normal(0, shape[0] ** -0.5, shape).astype(np.float32)

        # Give characters of the same class similar initial embeddings to improve sample efficiency.
        predicates = (str.islower, str.isupper, str.isdigit, str.isspace)
        char_classes = [
            [*(predicate(chr(code % 128)) for predicate in predicates), code >= 128]
            for code in range(256)
        ]
        self.embedding = (
            np.float32(char_classes) @ init_weights(5, EMBEDDING)
            + init_weights(EMBEDDING, 256).T
        )
        self.filters = init_weights(FILTER_WIDTH * EMBEDDING, FILTERS)
        self.hidden = init_weights(3 * FILTERS, HIDDEN)
        self.output = init_weights(HIDDEN)
        self.biases = [np.zeros(size, np.float32) for size in (FILTERS, HIDDEN, 1)]

    @property
    def weights(self) -> list[np.ndarray]:
        """All trainable parameters, in the same order as :meth:`gradients`."""
        return [self.embedding, self.filters, self.hidden, self.output, *self.biases]

    def _forward(self, tiles: np.ndarray) -> tuple[np.ndarray, ...]:
        embedded = self.embedding[tiles].reshape(len(tiles), -1)
        windows = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::EMBEDDING
        ]
        windows = windows.reshape(-1, len(self.filters))
        activations = np.maximum(windows @ self.filters + self.biases[0], 0)
        activations = activations.reshape(len(tiles), -1, FILTERS)
        context, rest = np.split(activations, [BEFORE - FILTER_WIDTH + 1], axis=1)
        pooled = np.hstack([context.max(axis=1), rest.max(axis=1), rest.mean(axis=1)])
        hidden = np.maximum(pooled @ self.hidden + self.biases[1], 0)
        return (
            windows,
            context,
            rest,
            pooled,
            hidden,
            hidden @ self.output + self.biases[2],
        )

    def gradients(self, tiles: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean logistic loss by backpropagation."""
        windows, context, rest, pooled, hidden, logits = self._forward(tiles)
        grad_logits = (sigmoid(logits) - labels) / len(tiles)
        grad_hidden = np.outer(grad_logits, self.output) * (hidden > 0)
        grad_context, grad_max, grad_mean = np.split(
            (grad_hidden @ self.hidden.T)[:, None], 3, axis=2
        )

        def max_pool_backward(
            activations: np.ndarray, grad_output: np.ndarray
        ) -> np.ndarray:
            grad_input = np.zeros_like(activations)
            np.put_along_axis(
                grad_input,
                activations.argmax(axis=1, keepdims=True),
                grad_output,
                axis=1,
            )
            return grad_input

        grad_conv = np.hstack(
            [
                max_pool_backward(context, grad_context) * (context > 0),
                (max_pool_backward(rest, grad_max) + grad_mean / rest.shape[1])
                * (rest > 0),
            ]
        ).reshape(-1, FILTERS)
        grad_windows = (grad_conv @ self.filters.T).reshape(
            len(tiles), -1, FILTER_WIDTH, EMBEDDING
        )
        grad_embedded = np.zeros((*tiles.shape, EMBEDDING), grad_windows.dtype)
        for offset in range(FILTER_WIDTH):
            grad_embedded[:, offset : offset + grad_windows.shape[1]] += grad_windows[
                :, :, offset
            ]
        columns = grad_embedded.reshape(-1, EMBEDDING).T
        return [
            np.stack(
                [np.bincount(tiles.ravel(), column, 256) for column in columns], axis=1
            ),
            windows.T @ grad_conv,
            pooled.T @ grad_hidden,
            hidden.T @ grad_logits,
            grad_conv.sum(axis=0),
            grad_hidden.sum(axis=0),
            grad_logits.sum(keepdims=True),
        ]

    def fit(
        self, candidates: Sequence[CandidateWithContext], labels: np.ndarray, steps: int
    ) -> None:
        """Train on (prefix, candidate, suffix) tuples, where label 1 is the positive class."""
        tiles, candidate_indices = _encode_tiles(candidates)
        labels = labels[candidate_indices].astype(np.float32)
        optimizer = Adam(*self.weights)
        for step in range(steps):
            batch = self._random.integers(len(tiles), size=BATCH_TILES)
            optimizer.step(
                LEARNING_RATE * (1 - step / steps),
                *self.gradients(tiles[batch], labels[batch])
            )

    def logits(self, candidates: Sequence[CandidateWithContext]) -> np.ndarray:
        """Return the maximum tile logit for each (prefix, candidate, suffix) tuple."""
        tiles, candidate_indices = _encode_tiles(candidates)
        logits = np.full(len(candidates), -np.inf)
        for start in range(0, len(tiles), BATCH_TILES):
            batch = slice(start, start + BATCH_TILES)
            np.maximum.at(
                logits, candidate_indices[batch], self._forward(tiles[batch])[-1]
            )
        return logits
