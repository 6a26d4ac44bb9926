"""Shared classifier utilities: bounded sampling, cross-validation folds and numerical helpers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddyline.llm.tasks import sanitize_text
from eddyline.operators.slices import deterministic_uniform

MAX_CLASSES = 1024
BUCKETS_PER_DOUBLING = 8


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``crc32(string(doc_id)) % n_folds`` equals ``fold``; false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _allocate_budget(demands: list[int], budget: int) -> list[int]:
    """Split a budget evenly across classes, redistributing unused quota (max-min fairness)."""
    quotas = [0] * len(demands)
    for n_allocated, i in enumerate(np.argsort(demands, kind="stable")):
        quotas[i] = min(demands[i], budget // (len(demands) - n_allocated))
        budget -= quotas[i]
    return quotas


def bounded_sample(examples: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Sample distinct (``label``, ``text``) rows, up to ``max_rows`` and ``max_bytes`` of text.

    Both budgets are split evenly across labels. Texts are hashed into buckets of increasing size,
    and each bucket that fits the remaining budget is selected, so the sample depends only on the
    row contents. Texts are never truncated. Null texts become empty strings, and rows with a null
    label are dropped.
    """
    # Bucket very long texts by size, so an oversized text does not exclude shorter ones.
    size_class = F.floor(F.log2(F.octet_length("text") * (16 / max_bytes) + 1))
    bucket = (
        64
        * F.floor(BUCKETS_PER_DOUBLING * F.log2(deterministic_uniform("text") + 2**-53))
        + size_class
    )
    examples = examples.filter("label IS NOT NULL").select(
        "label", sanitize_text().alias("text")
    )
    sizes = examples.filter(F.octet_length("text") <= max_bytes).select(
        "label",
        bucket.alias("lot"),
        F.xxhash64("text"),
        F.octet_length("text").alias("size"),
    )
    bucket_stats = (
        sizes.distinct()
        .groupBy("label", "lot")
        .agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    )
    label_stats = bucket_stats.groupBy("label").agg(
        F.sum("n"),
        F.sum("size"),
        F.sort_array(F.collect_list(F.struct("lot", "n", "size"))),
    )
    classes = label_stats.orderBy("label").take(MAX_CLASSES + 1)
    if len(classes) > MAX_CLASSES:
        raise ValueError(f"there are more than {MAX_CLASSES} different labels")
    row_quotas = _allocate_budget([row[1] for row in classes], max_rows)
    byte_quotas = _allocate_budget([row[2] for row in classes], max_bytes)

    selected = []
    for (label, _, _, bucket_stats), rows_left, bytes_left in zip(
        classes, row_quotas, byte_quotas
    ):
        for bucket_id, n_rows, n_bytes in bucket_stats:
            if n_rows <= rows_left and n_bytes <= bytes_left:
                rows_left = rows_left - n_rows
                bytes_left = bytes_left - n_bytes
                selected.append({"label": label, "lot": bucket_id})
    if not selected:
        return examples.limit(0)
    selected = F.broadcast(
        examples.sparkSession.createDataFrame(pa.Table.from_pylist(selected))
    )
    sampled = examples.withColumn("lot", bucket).join(
        selected, ["label", "lot"], "left_semi"
    )
    return sampled.select("label", "text").distinct()


def collect_sample(sample: DataFrame) -> tuple[pa.Array, pa.Array]:
    """Collect the labels and texts of a :func:`bounded_sample` in deterministic order."""
    table = sample.toArrow().sort_by([("label", "ascending"), ("text", "ascending")])
    return table["label"].combine_chunks(), table["text"].combine_chunks()


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates parameter arrays in place."""

    def __init__(self, *params: np.ndarray):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in params
        ]
        self._steps = 0

    def step(self, learning_rate: float, *gradients: np.ndarray) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for (param, exp_avg, exp_avg_sq), gradient in zip(
            self._state, gradients, strict=True
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient * gradient - exp_avg_sq)
            param -= learning_rate * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
