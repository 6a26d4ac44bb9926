"""Proximal Newton solver for L1-penalised logistic regression, vectorised over many small models.

Every array has one model per row. The method follows Lee, Sun and Saunders, "Proximal
Newton-type methods for minimizing composite functions" (2014). It converges in few passes over the
data and is insensitive to feature scaling.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

DAMPING = 1e-9
LASSO_SWEEPS = 30
# Buffered groups are fitted once they reach this size. The solver needs a few times more memory.
PIECE_BYTES = 2**22

# The next two limits affect only the proposed steps; margins and the objective use the true values.
# Features are clipped to this magnitude in the derivatives so that squaring them cannot overflow.
LARGEST_SLOPE = 1e100
# Derivatives exclude examples classified correctly by this margin, whose loss is below rounding
# error. Otherwise an extreme feature value in such an example would keep its weight's steps tiny.
SETTLED_MARGIN = 40.0


def _coordinate_descent(
    weights: np.ndarray,
    hessian: np.ndarray,
    linear_term: np.ndarray,
    l1_penalty: np.ndarray,
):
    """Decrease ``w'Hw / 2 - linear_term'w + l1_penalty'|w|``, starting from ``weights``.

    One coordinate descent sweep finds the active set of non-zero weights. A linear solve on that
    set then replaces the thousands of sweeps that correlated features would need. If the solution
    flips a sign, the step stops where that weight reaches zero and the rest are solved for again.
    """
    n_features = weights.shape[1]
    for j in range(n_features):
        weights[:, j] = 0.0
        residual = linear_term[:, j] - np.einsum("gi,gi->g", hessian[:, j], weights)
        weights[:, j] = (
            residual - np.clip(residual, -l1_penalty[:, j], l1_penalty[:, j])
        ) / hessian[:, j, j]
    pending = np.arange(len(weights))
    while len(pending):
        start = weights[pending]
        active = start != 0
        lhs = np.where(
            active[:, :, None] & active[:, None, :],
            hessian[pending],
            np.eye(n_features),
        )
        rhs = np.where(
            active, linear_term[pending] - l1_penalty[pending] * np.sign(start), 0.0
        )
        solution = np.linalg.solve(lhs, rhs[..., None])[..., 0]
        zero_crossing = np.where(
            solution * start < 0, start / (start - solution), np.inf
        )
        step_size = np.minimum(zero_crossing.min(axis=1, keepdims=True), 1.0)
        weights[pending] = np.where(
            zero_crossing == step_size, 0.0, start + step_size * (solution - start)
        )
        pending = pending[step_size[:, 0] < 1]
    return weights


def _solve_lasso(
    start: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, penalty: float
):
    """Minimise the L1-penalised quadratic approximation of the loss around ``start``."""
    scale = np.sqrt(np.maximum(np.einsum("gii->gi", hessian), DAMPING))
    scaled_hessian = hessian / scale[:, :, None] / scale[:, None, :] + DAMPING * np.eye(
        start.shape[1]
    )
    weights = start * scale
    l1_penalty = penalty / scale
    linear_term = np.einsum("gij,gj->gi", scaled_hessian, weights) - gradient / scale
    pending = np.arange(len(start))
    for _ in range(LASSO_SWEEPS):
        previous = weights[pending]
        weights[pending] = _coordinate_descent(
            previous.copy(),
            scaled_hessian[pending],
            linear_term[pending],
            l1_penalty[pending],
        )
        pending = pending[
            (np.abs(weights[pending] - previous) > 1e-7 * (1 + np.abs(previous))).any(
                axis=1
            )
        ]
        if not len(pending):
            break
    return np.where(
        np.isfinite(weights).all(axis=1, keepdims=True), weights / scale, start
    )


def _newton_step(
    best_weights, best_objective, trial, moments, penalty: float, tolerance: float
):
    """Evaluate the ``trial`` weights from their ``moments`` and propose the next iterate.

    ``moments`` holds the means of the loss, the gradient and the Hessian's upper triangle. A model
    has converged once the dual bound proves its objective is within ``tolerance`` of the optimum.
    """
    n_features = trial.shape[1]
    loss = moments[:, 0]
    gradient = moments[:, 1 : 1 + n_features]
    hessian = np.empty((len(trial), n_features, n_features))
    i, j = np.triu_indices(n_features)
    hessian[:, i, j] = hessian[:, j, i] = moments[:, 1 + n_features :]

    objective = loss + penalty * np.abs(trial).sum(axis=1)
    accepted = objective <= best_objective
    best_weights = np.where(accepted[:, None], trial, best_weights)
    best_objective = np.where(accepted, objective, best_objective)
    dual_scale = np.minimum(1.0, penalty / np.abs(gradient).max(axis=1))
    dual_bound = dual_scale * (loss - (trial * gradient).sum(axis=1))
    converged = best_objective <= (1 + tolerance) * dual_bound

    proposal = best_weights + 0.25 * (trial - best_weights)
    needs_step = accepted & ~converged & np.isfinite(moments).all(axis=1)
    proposal[needs_step] = _solve_lasso(
        trial[needs_step], gradient[needs_step], hessian[needs_step], penalty
    )
    return (
        best_weights,
        best_objective,
        proposal,
        converged | (proposal == trial).all(axis=1),
    )


def _compute_moments(
    features: np.ndarray,
    labels: np.ndarray,
    group_sizes: np.ndarray,
    weights: np.ndarray,
):
    """Average the loss and derivatives per contiguous group; ``features`` has a column per example."""
    signs = 2 * labels - 1
    margins = signs * np.einsum(
        "jn,jn->n", features, np.repeat(weights.T, group_sizes, axis=1)
    )
    exp_term = np.where(margins < SETTLED_MARGIN, np.exp(-np.abs(margins)), 0.0)
    residual = -signs * np.where(margins > 0, exp_term, 1.0) / (1 + exp_term)
    features = features.clip(-LARGEST_SLOPE, LARGEST_SLOPE)
    weighted_features = features * (exp_term / (1 + exp_term) ** 2)
    offsets = np.cumsum(group_sizes) - group_sizes
    sums = [np.add.reduceat(np.maximum(-margins, 0) + np.log1p(exp_term), offsets)]
    sums += [np.add.reduceat(residual * feature, offsets) for feature in features]
    pairs = zip(*np.triu_indices(len(features)))
    sums += [
        np.add.reduceat(weighted_features[i] * features[j], offsets) for i, j in pairs
    ]
    return np.stack(sums, axis=1) / group_sizes[:, None]


def _to_matrix(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
    )


def _group_starts(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.flatnonzero(rows["place"].to_numpy() == 0)


def _chunk_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield chunks of whole groups, each at most ``PIECE_BYTES`` plus one batch and one group."""
    buffer, n_bytes = [], 0
    for batch in batches:
        if n_bytes >= PIECE_BYTES and len(offsets := _group_starts(batch)):
            yield pa.Table.from_batches([*buffer, batch[: offsets[0]]])
            buffer = []
            n_bytes = 0
            batch = batch[offsets[0] :]
        buffer.append(batch)
        n_bytes += batch.nbytes
    if any(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


def fit_groups(
    batches: Iterator[pa.RecordBatch], penalty: float, tolerance: float
) -> Iterator[pa.RecordBatch]:
    """Fit one model per group, starting from zero weights.

    A group's rows must be contiguous, each with an ``example`` and its zero-based index ``place``.
    Yield the first row of each group, replacing those two columns and ``max_passes`` with the
    model's ``weights``, ``objective``, ``passes`` and ``train_accuracy``.
    """
    for chunk in _chunk_by_group(batches):
        offsets = _group_starts(chunk)
        groups = chunk.drop_columns(["place", "example"]).take(offsets)
        examples = chunk["example"].combine_chunks()
        group_sizes = np.diff(offsets, append=len(chunk))
        labels = examples.field("label").to_numpy()
        features = np.ascontiguousarray(_to_matrix(examples.field("features")).T)
        max_passes = groups["max_passes"].to_numpy()
        best_weights, trial = np.zeros((2, len(groups), len(features)))
        objective = np.full(len(groups), np.inf)
        passes = np.zeros(len(groups), np.int32)
        converged = np.zeros(len(groups), bool)
        with np.errstate(all="ignore"):
            while (pending := ~converged & (passes < max_passes)).any():
                row_mask = np.repeat(pending, group_sizes)
                moments = _compute_moments(
                    features.compress(row_mask, axis=1),
                    labels[row_mask],
                    group_sizes[pending],
                    trial[pending],
                )
                (
                    best_weights[pending],
                    objective[pending],
                    trial[pending],
                    converged[pending],
                ) = _newton_step(
                    best_weights[pending],
                    objective[pending],
                    trial[pending],
                    moments,
                    penalty,
                    tolerance,
                )
                passes += pending
            logits = np.einsum(
                "jn,jn->n", features, np.repeat(best_weights.T, group_sizes, axis=1)
            )
        n_correct = np.add.reduceat((logits > 0) == labels, offsets)
        yield from (
            groups.drop_columns("max_passes")
            .append_column("weights", _to_list_array(best_weights))
            .append_column("objective", pa.array(objective))
            .append_column("passes", pa.array(passes))
            .append_column("train_accuracy", pa.array(n_correct / group_sizes))
            .to_batches()
        )


def step_models(
    batches: Iterator[pa.RecordBatch], penalty: float, tolerance: float
) -> Iterator[pa.RecordBatch]:
    """Update ``weights``, ``objective``, ``trial`` and ``done`` from each row's ``moments``.

    A warm start that performs worse than zero weights is discarded, and the next trial is zero.
    """
    for batch in batches:
        with np.errstate(all="ignore"):
            best_weights, objective, trial, converged = _newton_step(
                _to_matrix(batch["weights"]),
                batch["objective"].to_numpy(),
                _to_matrix(batch["trial"]),
                _to_matrix(batch["moments"]),
                penalty,
                tolerance,
            )
        is_warm_start = np.isinf(batch["objective"].to_numpy()) & _to_matrix(
            batch["trial"]
        ).any(axis=1)
        needs_reset = is_warm_start & ~converged & (objective > np.log(2))
        best_weights[needs_reset], objective[needs_reset], trial[needs_reset] = (
            0.0,
            np.inf,
            0.0,
        )
        columns = dict(zip(batch.column_names, batch.columns))
        columns.update(
            weights=_to_list_array(best_weights),
            objective=objective,
            trial=_to_list_array(trial),
            done=converged,
        )
        yield pa.record_batch(columns)
