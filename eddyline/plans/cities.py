"""Lifetime totals and volume dashboards for transfers on the five city topics."""

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.functions.times import HOUR, MINUTE, epoch_micros, to_micros, time_literal
from eddyline.operators import pair_totals, volumes
from eddyline.operators.pair_totals import PAIR_KEYS
from eddyline.operators.pair_windows import ALERT_THRESHOLD
from eddyline.operators.volumes import BUCKET, CITY_BUCKET
from eddyline.session import materialize
from eddyline.sinks.series import CITY_POINT_COLUMNS
from eddyline.sources.decode import accepted, decode_account_transfers, read_accepted
from eddyline.sources.feeds import read_feed
from eddyline.streaming.cities import (
    CitySeriesIngest,
    CityVolumes,
    ExpiringTotals,
    PairTotals,
    RunningAlerts,
)
from eddyline.streaming.job import AVAILABLE_NOW, TriggerConfig

log = logging.getLogger(__name__)


def _read_account_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return accepted(
        decode_account_transfers(read_feed(spark, data_dir, "city_messages"))
    )


def _read_bucket_volumes(
    spark: SparkSession, data_dir: str, bucket: timedelta
) -> DataFrame:
    transfers = read_accepted(spark, data_dir, "city_messages")
    return volumes.aggregate_bucket_volumes(transfers, bucket).drop("n_transfers")


def valid_city_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfers whose source and target are distinct numeric account IDs."""
    transfers = pair_totals.drop_self_transfers(
        _read_account_transfers(spark, data_dir)
    )
    return transfers.select("seq", "city", "ts", *PAIR_KEYS, "amount")


def running_pair_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored transfer with the running total for its account pair."""
    totals = pair_totals.running_totals(_read_account_transfers(spark, data_dir))
    return totals.select("seq", *PAIR_KEYS, "amount", "total")


def first_threshold_crossing(
    spark: SparkSession, data_dir: str, thresholds: Sequence[int] = (6000, 8000, 10_000)
) -> DataFrame:
    """Return the first crossing and alert count per pair and threshold, for threshold tuning."""
    return pair_totals.threshold_crossings(
        _read_account_transfers(spark, data_dir), thresholds
    )


def running_laundering_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    threshold: int = ALERT_THRESHOLD,
) -> DataFrame:
    """Stream city transfers and alert on each one whose running pair total exceeds the threshold."""
    return (
        RunningAlerts(spark, output, checkpoint, threshold)
        .run(data_dir, pace)
        .alerts.read()
    )


def pair_totals_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    threshold: int = ALERT_THRESHOLD,
) -> DataFrame:
    """Stream the city topics and upsert each account pair's lifetime total into a table."""
    totals = PairTotals(spark, output, checkpoint).run(data_dir, pace).totals.read()
    return totals.withColumn("over_threshold", F.col("total") > threshold)


def running_total_with_expiry(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    idle: timedelta = HOUR,
    threshold: int = ALERT_THRESHOLD,
) -> DataFrame:
    """Compute running pair totals that reset after the ``idle`` timeout to keep state bounded."""
    job = ExpiringTotals(spark, output, checkpoint, idle, threshold)
    return job.run(data_dir, pace).totals.read()


def city_series_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Stream the city topics into the time-series table that the dashboard reads."""
    job = CitySeriesIngest(spark, output, checkpoint)
    return job.run(data_dir, pace).series.read().select(*CITY_POINT_COLUMNS)


def city_series_retention(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    now: datetime | None = None,
    retention: timedelta = HOUR,
) -> DataFrame:
    """Update the time-series table, then delete points older than the retention period.

    ``now`` defaults to the latest point's timestamp. Each run appends the number of deleted
    points to the ``retention_runs`` table.
    """
    job = CitySeriesIngest(spark, output).run(data_dir)
    series = job.series
    now_us = series.newest_us() if now is None else epoch_micros(now)
    n_removed = 0 if now_us is None else series.expire(now_us - to_micros(retention))
    log.info("removed %d expired points from %s", n_removed, series.path)
    audit_df = spark.range(1).withColumns(
        {"as_of": time_literal(now_us), "n_removed": F.lit(n_removed)}
    )
    job.table("retention_runs", "as_of timestamp, n_removed bigint").append(audit_df)
    return series.read().select(*CITY_POINT_COLUMNS)


def city_dashboard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    now: datetime | None = None,
    span: timedelta = 15 * MINUTE,
    bucket: timedelta = BUCKET,
) -> DataFrame:
    """Update the time-series table and return volume chart data for the last ``span``.

    The result has one row per city and bucket, with the forward-filled volume, stacked volume
    and legend statistics. ``now`` defaults to the latest point's timestamp.
    """
    series = CitySeriesIngest(spark, output).run(data_dir).series
    now_us = series.newest_us() if now is None else epoch_micros(now)
    start_us, end_us = (0, -1) if now_us is None else (now_us - to_micros(span), now_us)
    recent_points = series.between(series.read(), start_us, end_us)
    buckets = volumes.aggregate_bucket_volumes(
        recent_points.withColumnRenamed("measurement", "city"), bucket
    )
    return volumes.build_chart_data(buckets, start_us, end_us, bucket)


def city_volume_buckets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    bucket: timedelta = BUCKET,
) -> DataFrame:
    """Incrementally aggregate transfer volume per city and time bucket from the stream."""
    return (
        CityVolumes(spark, output, checkpoint, bucket)
        .run(data_dir, pace)
        .volumes.read()
    )


def fill_empty_buckets(
    spark: SparkSession, data_dir: str, bucket: timedelta = BUCKET
) -> DataFrame:
    """Return each city's gap-filled history, with both nullable and forward-filled volumes."""
    buckets = materialize(_read_bucket_volumes(spark, data_dir, bucket))
    first_us, last_us = buckets.selectExpr(
        "coalesce(unix_micros(min(bucket_start)), 0)",
        "coalesce(unix_micros(max(bucket_start)), -1)",
    ).first()
    return volumes.with_forward_filled_volume(
        volumes.fill_missing_buckets(buckets, first_us, last_us, bucket)
    )


def stacked_volume(
    spark: SparkSession, data_dir: str, bucket: timedelta = BUCKET
) -> DataFrame:
    """Return the cumulative volume across cities within each bucket, for a stacked chart."""
    stacked = volumes.with_stacked_volume(_read_bucket_volumes(spark, data_dir, bucket))
    return stacked.select(*CITY_BUCKET, "stack_no", "volume", "stacked_volume")


def city_total_and_average(
    spark: SparkSession, data_dir: str, bucket: timedelta = BUCKET
) -> DataFrame:
    """Return each city's all-time total and average bucket volume for the chart legend."""
    return volumes.build_legend(_read_bucket_volumes(spark, data_dir, bucket))
