"""Sliding window kernels over one partition's sorted Arrow batches.

Input rows are sorted by series, and each carries its position within its series. The kernels slide
over all values regardless of series boundaries; the position limits a window frame's lookback.
Only one frame per column is buffered between batches.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

WANTED = "_wanted"
QUARTILES = {"q1": 0.25, "q3": 0.75}
MAX_FRAMED_VALUES = 2**20


def _quantile(sorted_frames: np.ndarray, p: float) -> np.ndarray:
    size = sorted_frames.shape[1]
    rank = min(max(p * (size + 1), 1), size)
    k = int(rank)
    lower, upper = (
        sorted_frames[:, i].astype(np.float64) for i in (k - 1, min(k, size - 1))
    )
    with np.errstate(over="ignore", invalid="ignore"):
        return lower + (rank - k) * (upper - lower)


def _to_numpy(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def _split_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to bound the memory used by each column's window frames."""
    max_rows = max(1, MAX_FRAMED_VALUES // size)
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch.slice(start, max_rows)


def add_quartiles(
    batches: Iterator[pa.RecordBatch], columns: Sequence[str], size: int
) -> Iterator[pa.RecordBatch]:
    """Replace each ``<column>_position`` with quartiles of the last ``size`` non-null values."""
    lookback = dict.fromkeys(columns, np.zeros(size, np.float32))
    for batch in _split_batches(batches, size):
        output_mask = _to_numpy(batch[WANTED])
        for column in columns:
            not_null = _to_numpy(batch[column].is_valid())
            has_full_frame = (
                not_null
                & output_mask
                & (_to_numpy(batch[f"{column}_position"]) >= size)
            )
            values = np.concatenate(
                [lookback[column], _to_numpy(batch[column])[not_null]]
            )
            lookback[column] = values[-size:]
            frames = sliding_window_view(values, size)[1:][has_full_frame[not_null]]
            frames.sort(axis=1)
            batch = batch.drop_columns(f"{column}_position")
            for name, p in QUARTILES.items():
                quartile = np.zeros(len(batch))
                quartile[has_full_frame] = _quantile(frames, p)
                batch = batch.append_column(
                    f"{column}_{name}", pa.array(quartile, mask=~has_full_frame)
                )
        yield batch.filter(output_mask)


def add_frames(
    batches: Iterator[pa.RecordBatch], columns: Sequence[str], size: int
) -> Iterator[pa.RecordBatch]:
    """Append a ``<column>_frame`` array of each column's last ``size`` values, including nulls."""
    lookback = dict.fromkeys(columns, ())
    for batch in _split_batches(batches, size):
        output_indices = np.flatnonzero(_to_numpy(batch[WANTED]))
        result = batch.take(output_indices)
        lengths = np.minimum(_to_numpy(result["position"]), size)
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        value_indices = np.arange(offsets[-1]) + np.repeat(
            output_indices + 1 - offsets[1:], lengths
        )
        for column in columns:
            values = pa.concat_arrays([*lookback[column], batch[column]])
            lookback[column] = (values[-size:],)
            frame_values = values.take(value_indices + len(values) - len(batch))
            frames = pa.ListArray.from_arrays(offsets, frame_values)
            result = result.append_column(f"{column}_frame", frames)
        yield result
