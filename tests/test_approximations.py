"""Tests that approximate jobs stay within their documented error bounds."""

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from eddyline.operators.evaluation import approximate_auc, exact_auc
from eddyline.plans import (
    events,
    events_sql,
    flights,
    flights_sql,
    sensors,
    sensors_sql,
)
from tests.support import collect_sorted_rows, sql


@pytest.fixture(params=["sf0.1", "odd"])
def feeds(request, data_root, odd_dir) -> str:
    return odd_dir if request.param == "odd" else str(data_root / request.param)


def assert_within_rank_error(values, estimate: float, quantile: float) -> None:
    assert np.sum(values < estimate) <= (quantile + 0.001) * len(values) + 1
    assert np.sum(values <= estimate) >= (quantile - 0.001) * len(values) - 1


def test_sensor_quartiles_within_rank_error(spark, feeds):
    readings = (
        sql(feeds, sensors_sql.SENSOR_READINGS)
        .select(["sensor", "reading"])
        .to_pandas()
    )
    result = collect_sorted_rows(sensors.sensor_quartiles_approx(spark, feeds))
    for (sensor, count, q1, q3), (expected_sensor, group) in zip(
        result, readings.dropna().groupby("sensor"), strict=True
    ):
        assert (sensor, count) == (expected_sensor, len(group))
        assert_within_rank_error(group.reading.astype(float), q1, 0.25)
        assert_within_rank_error(group.reading.astype(float), q3, 0.75)


def test_lateness_quantiles_within_rank_error(spark, feeds):
    lags = sql(feeds, events_sql.LATENESS_PER_ROW).to_pandas().groupby("feed").lag_ms
    result = collect_sorted_rows(events.lateness_quantiles_approx(spark, feeds))
    assert [row[:2] for row in result] == [
        (f, p) for f, _ in lags for p in (50, 90, 95, 97, 99)
    ]
    for feed, percentile, count, lag_ms in result:
        assert count == len(lags.get_group(feed))
        assert_within_rank_error(lags.get_group(feed), lag_ms, percentile / 100)


def test_approximate_auc_of_served_predictions_within_tolerance(spark, feeds):
    exact_rows = collect_sorted_rows(sql(feeds, flights_sql.EXACT_AUC_AS_SERVED))
    for actual, expected in zip(
        collect_sorted_rows(flights.auc_by_key_approx(spark, feeds)),
        exact_rows,
        strict=True,
    ):
        assert actual == pytest.approx(expected, abs=0.01)


def test_auc_matches_mllib_for_tied_and_near_tied_scores(spark, as_if_large):
    scored_df = spark.range(20_000).selectExpr(
        "0 AS key",
        "int(pmod(hash(id), 20000) < id) AS label",
        "CASE id % 3 WHEN 0 THEN 1D WHEN 1 THEN 1 + id * 1e-13 ELSE id * -1e9 END AS margin",
    )
    mllib_auc = BinaryClassificationEvaluator(
        rawPredictionCol="margin", numBins=0
    ).evaluate(scored_df)
    assert exact_auc(scored_df, ["key"], F.col("margin")).first().auc == pytest.approx(
        mllib_auc
    )
    estimate = approximate_auc(scored_df, ["key"], F.col("margin"), 0.01).first().auc
    assert estimate == pytest.approx(mllib_auc, abs=0.01)
