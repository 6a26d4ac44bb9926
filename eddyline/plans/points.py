"""Windowed sums, amplification, derived channels and anomaly scores for keyed sensor points."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from eddyline.functions.times import SECOND, shift
from eddyline.operators import points
from eddyline.operators.anomaly import FRAME_SIZE, score_series
from eddyline.operators.joins import asof_join
from eddyline.operators.pair_windows import Sliding
from eddyline.operators.points import (
    CYCLE_STEPS,
    DOOR_OPEN_THRESHOLD,
    KEY_WEIGHTS,
    SERIES_WINDOW_KEYS,
)
from eddyline.sources.decode import read_accepted
from eddyline.sources.feeds import read_feed
from eddyline.streaming.job import AVAILABLE_NOW, TriggerConfig
from eddyline.streaming.points import (
    AmplifiedPoints,
    ArrivalSums,
    OrderedPointAnomalies,
    PointUpserts,
    SensorRollup,
)
from eddyline.streaming.watermarked import WatermarkedSums

AMPLIFIED = ["seq", "series_key", "ts", "amplitude", "amplified"]


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    accepted_points = read_accepted(spark, data_dir, "point_messages")
    return accepted_points.select("seq", "series_key", "ts", "reading")


def sensor_rollup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    size: timedelta = SECOND,
    delay: timedelta = SECOND,
) -> DataFrame:
    """Store a stream of points and their windowed sums, using ``delay`` as the watermark delay.

    A point that arrives after its window has closed is stored but excluded from the sums.
    """
    sums = (
        SensorRollup(spark, output, checkpoint, size, delay)
        .run(data_dir, pace)
        .sums.read()
    )
    return sums.select(*SERIES_WINDOW_KEYS, "total", "n_points", "first_ts")


def watermarked_point_sums(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    size: timedelta = SECOND,
    delay: timedelta = SECOND,
) -> DataFrame:
    """Stream windowed sums using Spark's native watermark, which needs no arrival ordering."""
    job = WatermarkedSums(
        spark,
        output,
        checkpoint,
        Sliding(size, size),
        delay,
        feed="point_messages",
        keys="series_key string",
        value="reading double",
        count="n_points",
    )
    return job.run(data_dir, pace).sums.read()


def tumbling_key_sum(
    spark: SparkSession, data_dir: str, size: timedelta = SECOND
) -> DataFrame:
    """Recompute tumbling-window sums per series from the stored points, including late ones."""
    window_end = shift("window_start", size).alias("window_end")
    sums = points.tumbling_sums(_points(spark, data_dir), size)
    return sums.select(*SERIES_WINDOW_KEYS, window_end, "total", "n_points", "first_ts")


def arrival_time_sums(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    size: timedelta = SECOND,
) -> DataFrame:
    """Sum a stream of points by arrival-time window, for producers with unreliable clocks."""
    sums = ArrivalSums(spark, output, checkpoint, size).run(data_dir, pace).sums.read()
    return sums.select(*SERIES_WINDOW_KEYS, "total", "n_points")


def timeseries_points_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert points by series key and timestamp, so that corrections overwrite earlier values."""
    latest_points = (
        PointUpserts(spark, output, checkpoint).run(data_dir, pace).points.read()
    )
    return latest_points.select(
        "series_key", "ts", "measurement", "reading", "last_seq"
    )


def amplify_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply each stored point by its series' gain as of the point's event time."""
    controls = read_accepted(spark, data_dir, "control_messages")
    with_gain = asof_join(
        _points(spark, data_dir), controls, ["series_key"], "ts", ["amplitude"]
    )
    return points.amplify(with_gain).select(*AMPLIFIED)


def stream_amplified_points(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    max_wait: timedelta | None = None,
) -> DataFrame:
    """Multiply each streamed point by its series' gain as of the point's arrival time.

    Points are buffered until the control stream catches up or ``max_wait`` elapses. ``max_wait``
    defaults to ten seconds for a long-running job, and zero disables buffering.
    """
    job = AmplifiedPoints(spark, output, checkpoint, pace.max_wait(max_wait))
    return job.run(data_dir, pace).points.read().select(*AMPLIFIED)


def derived_channels(
    spark: SparkSession,
    data_dir: str,
    steps: int = CYCLE_STEPS,
    door_opens_above: float = DOOR_OPEN_THRESHOLD,
) -> DataFrame:
    """Derive sawtooth, sine and on/off channels from each point's phase in its series' cycle."""
    with_phase = points.with_cycle_phase(_points(spark, data_dir), steps)
    channels = points.phase_channels(with_phase, door_opens_above)
    return channels.select("seq", "channel", "series_key", "ts", "reading")


def expand_by_weight(
    spark: SparkSession, data_dir: str, weights: Mapping[str, int] = KEY_WEIGHTS
) -> DataFrame:
    """Expand each control message arrival into ``weights[key]`` points of value 1 per key."""
    ticks = read_feed(spark, data_dir, "control_messages")
    return points.expand_ticks(ticks, weights, "arrived_at")


def point_anomaly_scores(
    spark: SparkSession, data_dir: str, frame_size: int = FRAME_SIZE
) -> DataFrame:
    """Score each stored point against a trailing window of its series, ordered by event time."""
    scored = score_series(_points(spark, data_dir), ["ts", "seq"], frame_size)
    return scored.drop("q1", "q3")


def ordered_point_anomalies(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    delay: timedelta = SECOND,
    frame_size: int = FRAME_SIZE,
) -> DataFrame:
    """Reorder a point stream by event time and score it, dropping points ``delay`` or more late."""
    job = OrderedPointAnomalies(spark, output, checkpoint, delay, frame_size)
    return job.run(data_dir, pace).scores.read()
