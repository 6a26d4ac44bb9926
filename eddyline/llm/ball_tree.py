"""Branch-and-bound maximum inner product search within one shard (Ram and Gray, 2012)."""

from typing import NamedTuple, Self

import numpy as np

INT64_INFO = np.iinfo(np.int64)
# Relative tolerance added to upper bounds so that rounding error never prunes a true result.
BOUND_TOLERANCE = 1e-9


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products. Integer results are exact, clipped to the int64 range."""
    if queries.dtype.kind == "f":
        # Unlike BLAS, einsum rounds a pair the same way at any position, so duplicate vectors tie.
        return np.nan_to_num(np.einsum("qd,vd->qv", queries, vectors))
    left = queries.astype(float)
    right = vectors.astype(float)
    if np.abs(left).max() * np.abs(right).max() * left.shape[1] < 2**53:
        return (left @ right.T).astype(np.int64)
    exact = queries.astype(object) @ vectors.astype(object).T
    return np.clip(exact, INT64_INFO.min, INT64_INFO.max).astype(np.int64)


class BallNode(NamedTuple):
    """Tree node whose ``rows`` lie within ``radius`` of ``centre``, with max norm ``longest``."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    longest: float
    halves: tuple[Self, ...]

    @classmethod
    def around(cls, vectors: np.ndarray, rows: np.ndarray, leaf_rows: int) -> Self:
        """Build a tree by median splits between distant pivots, so duplicates cannot unbalance it."""
        points = vectors[rows].astype(float)
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        children = ()
        if len(rows) > leaf_rows:
            left_pivot = points[distances.argmax()]
            right_pivot = points[np.linalg.norm(points - left_pivot, axis=1).argmax()]
            sorted_rows = rows[np.argsort(points @ (right_pivot - left_pivot))]
            children = tuple(
                cls.around(vectors, half, leaf_rows)
                for half in np.array_split(sorted_rows, 2)
            )
        return cls(
            rows,
            centre,
            distances.max(),
            np.linalg.norm(points, axis=1).max(),
            children,
        )

    def bounds(self, queries: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's score against any row in this node."""
        bounds = np.minimum(
            queries @ self.centre + norms * self.radius, norms * self.longest
        )
        padded_bounds = bounds + BOUND_TOLERANCE * norms * self.longest
        return np.where(np.isfinite(padded_bounds), padded_bounds, np.inf)


class TopKSearch:
    """Top-``k`` search of one shard for a batch of queries, breaking ties by lowest row index.

    ``excluded_rows`` holds the row each query must skip, or -1. Scores below a query's entry in
    ``thresholds`` are ignored. Each threshold rises to the kth best score as the search proceeds.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        queries: np.ndarray,
        excluded_rows: np.ndarray,
        thresholds: np.ndarray,
        k: int,
        leaf_rows: int,
    ):
        self._vectors = vectors
        self._queries = queries
        self._own_rows = excluded_rows
        self._points = queries.astype(float)
        self.floors = thresholds.copy()
        self.rows = np.full((len(queries), k), -1)
        self.scores = np.zeros((len(queries), k), vectors.dtype)
        self.n_scored = 0
        with np.errstate(over="ignore", invalid="ignore"):
            self._lengths = np.linalg.norm(self._points, axis=1)
            root = BallNode.around(vectors, np.arange(len(vectors)), leaf_rows)
            self._visit(
                root, np.arange(len(queries)), root.bounds(self._points, self._lengths)
            )

    def _visit(self, node: BallNode, query_idx: np.ndarray, bounds: np.ndarray) -> None:
        query_idx = query_idx[bounds >= self.floors[query_idx]]
        if len(query_idx) and node.halves:
            left, right = node.halves
            points = self._points[query_idx]
            norms = self._lengths[query_idx]
            left_bounds = left.bounds(points, norms)
            right_bounds = right.bounds(points, norms)
            # This order lets each query visit the child with the higher upper bound first.
            left_first = left_bounds >= right_bounds
            self._visit(left, query_idx[left_first], left_bounds[left_first])
            self._visit(right, query_idx, right_bounds)
            self._visit(left, query_idx[~left_first], left_bounds[~left_first])
        elif len(query_idx):
            self._score(node.rows, query_idx)

    def _score(self, rows: np.ndarray, query_idx: np.ndarray) -> None:
        scores = inner_products(self._queries[query_idx], self._vectors[rows])
        self.n_scored += scores.size
        is_candidate = (scores >= self.floors[query_idx, None]) & (
            rows != self._own_rows[query_idx, None]
        )
        has_candidates = is_candidate.any(axis=1)
        query_idx = query_idx[has_candidates]
        rows = np.hstack(
            [self.rows[query_idx], np.where(is_candidate[has_candidates], rows, -1)]
        )
        scores = np.hstack(
            [
                self.scores[query_idx],
                scores[has_candidates] * is_candidate[has_candidates],
            ]
        )
        top_k_idx = np.lexsort((-rows, scores, rows >= 0))[
            :, : -self.rows.shape[1] - 1 : -1
        ]
        self.rows[query_idx] = np.take_along_axis(rows, top_k_idx, axis=1)
        self.scores[query_idx] = np.take_along_axis(scores, top_k_idx, axis=1)
        filled_idx = query_idx[self.rows[query_idx, -1] >= 0]
        self.floors[filled_idx] = self.scores[filled_idx, -1]
