"""Test on synthetic flights that Python memory stays bounded regardless of models per task."""

import json

import numpy as np
import pyarrow as pa
import pytest

from eddyline.functions import newton
from eddyline.plans import training
from eddyline.plans.live import exchange_topics
from eddyline.sinks.topics import FLIGHTS_TO_TRAIN, MODELS
from eddyline.sources.brokers import RECORD_SCHEMA, FolderBroker
from tests.support import add_file, at, collect_sorted_rows, settings

BATCH_ROWS, ROW_BYTES = 16, 256
N_MODELS = 4
# 100 flights per tick, plus one extra flight to trigger the final tick.
FLIGHTS = [
    (
        n,
        "ATL",
        at(n // 100 * 10),
        f"1,3,AA,100,ATL,SFO,0900,{n % 2 * 30},9,{n % 2 * 30},2139",
    )
    for n in range(100 * N_MODELS + 1)
]


@pytest.fixture
def feed_dir(tmp_path):
    add_file(tmp_path, "model_changes", [])
    return add_file(tmp_path, "flight_messages", FLIGHTS)


@pytest.fixture
def small_batches_only(spark, monkeypatch):
    """Fail training if an Arrow batch exceeds the byte limit for one example per row."""
    fit_groups = newton.fit_groups

    def check_size(batch):
        if batch.nbytes > BATCH_ROWS * ROW_BYTES:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    monkeypatch.setattr(
        newton,
        "fit_groups",
        lambda batches, **kwargs: fit_groups(map(check_size, batches), **kwargs),
    )
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(BATCH_ROWS)}
    ):
        yield


@pytest.mark.parametrize("batch_rows", [1, 7, 50])
def test_chunked_fitting_does_not_split_groups(monkeypatch, batch_rows):
    rng = np.random.default_rng(0)
    group_sizes = [1, 49, 200, 1, 1, 50, 98, 30]
    table = pa.Table.from_pylist(
        [
            {
                "key": key,
                "max_passes": 2 + key,
                "place": index,
                "example": {
                    "label": index % 2,
                    "features": rng.normal(index % 2, size=3),
                },
            }
            for key, size in enumerate(group_sizes)
            for index in range(size)
        ]
    )
    (expected,) = newton.fit_groups(table.to_batches(), 0.01, 0.005)
    monkeypatch.setattr(newton, "PIECE_BYTES", 1000)
    chunks = list(newton.fit_groups(table.to_batches(batch_rows), 0.01, 0.005))
    actual = pa.Table.from_batches(chunks)
    assert len(chunks) >= 4
    exact_cols = ("key", "passes", "train_accuracy")
    assert collect_sorted_rows(actual, *exact_cols) == collect_sorted_rows(
        expected, *exact_cols
    )
    assert np.allclose(
        actual["weights"].to_pylist(), expected["weights"].to_pylist(), 1e-9, 1e-12
    )
    assert list(newton.fit_groups([], 0.01, 0.005)) == []


def test_separate_trainer_reads_examples_in_small_batches(
    spark, feed_dir, small_batches_only
):
    result = training.separate_trainer_scoring(spark, feed_dir)
    assert collect_sorted_rows(result, "seq", "model_no", "predicted") == [
        (n, n // 100, "late" if n % 2 else "on-time") for n in range(100, len(FLIGHTS))
    ]


def test_broker_trainer_reads_examples_in_small_batches(
    spark, tmp_path, small_batches_only
):
    broker = FolderBroker(str(tmp_path / "incoming"), str(tmp_path / "outgoing"))
    records = [
        (airport.encode(), line.encode(), FLIGHTS_TO_TRAIN, 0, seq, timestamp)
        for seq, airport, timestamp, line in FLIGHTS
    ]
    spark.createDataFrame(records, RECORD_SCHEMA).write.parquet(broker.incoming)
    exchange_topics(spark, broker, str(tmp_path / "jobs"))
    published = collect_sorted_rows(
        spark.read.parquet(broker.outgoing), "topic", "value"
    )
    assert [(topic, json.loads(model)["version"]) for topic, model in published] == [
        (MODELS, n + 1) for n in range(N_MODELS)
    ]


def test_retraining_reads_examples_in_small_batches(
    spark, feed_dir, small_batches_only
):
    models = training.retrain_by_key(spark, feed_dir)
    assert collect_sorted_rows(models.drop("weights")) == [
        ("ATL", n + 1, 100 * n, 100 * n + 99, 50, 1.0) for n in range(N_MODELS)
    ]


def test_online_training_reads_examples_in_small_batches(
    spark, feed_dir, small_batches_only
):
    result = training.online_predictions(spark, feed_dir)
    assert collect_sorted_rows(result, "seq", "version", "predicted") == [
        (n, n // 100, "late" if n % 2 else "on-time") for n in range(100, len(FLIGHTS))
    ]
