"""Helpers to run NumPy and Arrow kernels over a text column with bounded memory."""

import pickle
from collections.abc import Callable, Hashable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Small enough that a kernel's arrays stay in the CPU cache.
PIECE_BYTES = 2**18
# Spark and the Python worker each hold two copies of a text batch, all off-heap.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**21


def sanitize_text(text: Column | str = "text") -> Column:
    """Prepare kernel input: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def _chunk_texts(texts: pa.Array) -> Iterator[pa.Array]:
    """Split into chunks of whole texts, each at most ``PIECE_BYTES`` excluding its first text."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // PIECE_BYTES
    )
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(texts)]
    return (texts[start:end] for start, end in zip(boundaries, boundaries[1:]))


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: Column | str = "text",
) -> Column:
    """Apply ``kernel`` as an Arrow UDF that returns one value per text.

    The UDF is marked nondeterministic only so that Spark never copies it into a filter or a second
    projection, which would run the kernel twice. Sets the session's Arrow batch size to
    ``BATCH_BYTES`` unless it is already configured.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)

    def text_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(kernel, _chunk_texts(texts))

    return F.arrow_udf(text_kernel, result_type).asNondeterministic()(
        sanitize_text(text)
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array for use as a kernel result."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(
    values: np.ndarray | pa.Array, list_ids: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group ``values`` into lists by their parent list index. ``list_ids`` must be ascending."""
    offsets = np.searchsorted(list_ids, np.arange(n_lists + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class _PickledByValue:
    def __init__(self, value: Any):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast_to_workers(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast one copy of ``value`` per Python worker, so its caches persist across tasks."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


class BoundedCache(dict):
    """A dict that memoizes ``compute(key)`` for keys up to length ``longest``; clears when full."""

    def __init__(
        self, compute: Callable[[Any], Any], capacity: int = 300_000, longest: int = 48
    ):
        self.compute = compute
        self.capacity = capacity
        self.longest = longest

    def __missing__(self, key: Hashable) -> Any:
        value = self.compute(key)
        if len(key) <= self.longest:
            if len(self) >= self.capacity:
                self.clear()
            self[key] = value
        return value
