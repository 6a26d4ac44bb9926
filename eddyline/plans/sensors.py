"""Anomaly scores, quartiles and exports for wide-format sensor readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.functions.times import utc_date
from eddyline.operators import anomaly
from eddyline.operators.anomaly import FRAME_SIZE, SENSOR_KEYS
from eddyline.operators.frames import count_windows
from eddyline.operators.joins import lookup_join
from eddyline.operators.quartiles import approximate_quartiles, exact_quartiles
from eddyline.session import materialize, resolve_output_folder
from eddyline.sinks.search import (
    SENSOR_INDEX,
    with_bulk_entries,
    open_bulk_table,
    documents,
    parse_bulk_requests,
)
from eddyline.sinks.series import to_score_points, open_score_series_table
from eddyline.sinks.tables import store
from eddyline.sources.decode import decode_sensor_rows, unpivot_sensors
from eddyline.sources.feeds import SENSOR_CELLS, read_feed
from eddyline.streaming.job import AVAILABLE_NOW, TriggerConfig
from eddyline.streaming.sensors import SensorAnomalies, SensorSettings

READING_ID = ["seq", "sensor", "site"]
INDEX_DRY_RUN = SensorSettings(
    slide=25,
    series_enabled=False,
    search_url="http://localhost:9200",
    search_bulk_size=500,
    dry_run=True,
)


def _read_sensor_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_sensor_rows(read_feed(spark, data_dir, "sensor_rows"))


def _read_scored_readings(
    spark: SparkSession, data_dir: str, frame_size: int
) -> DataFrame:
    return anomaly.score_sensor_rows(_read_sensor_rows(spark, data_dir), frame_size)


def sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot sensor rows into typed readings. Invalid readings get a null timestamp and value."""
    readings = unpivot_sensors(_read_sensor_rows(spark, data_dir), "raw")
    return readings.select(*READING_ID, "raw", "ts", "reading")


def sensor_anomalies(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    properties: str | None = None,
) -> DataFrame:
    """Score streamed readings over a per-sensor rolling window, for charting and search indexing.

    ``properties`` is the path to a config file that sets the frame size and toggles each sink; see
    :class:`~eddyline.streaming.sensors.SensorSettings`. The ``n_processed`` table holds the number
    of readings processed per sensor.
    """
    settings = SensorSettings.from_file(properties) if properties else SensorSettings()
    job = SensorAnomalies(spark, output, checkpoint, settings).run(data_dir, pace)
    return job.scores.read().drop("released_by")


def sensor_index_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    properties: str | None = None,
) -> DataFrame:
    """Create the search index with its mapping, and load it from the sensor stream.

    ``properties`` is the path to a config file with the server, slide, bulk size and retries.
    Without it, the job is a dry run with a slide of 25 and a bulk size of 500. A normal run returns
    the latest response for each document. A dry run parses the generated requests and returns each
    document with its request ID.
    """
    settings = SensorSettings.from_file(properties) if properties else INDEX_DRY_RUN
    if not (settings.search_enabled and settings.search_url):
        raise ValueError("the properties must name a search.url")
    job = SensorAnomalies(spark, output, checkpoint, settings).run(data_dir, pace)
    if not settings.dry_run:
        return job.search_courier.replies.read()
    row_metadata = (
        job.scores.read()
        .filter("sensor = 'sensor-1'")
        .select("seq", "site", "released_by")
    )
    docs = parse_bulk_requests(job.search_courier.requests.read()).join(
        row_metadata, "seq"
    )
    return docs.select(
        *READING_ID, "released_by", "epoch_ms", "reading", "score", "request_id"
    )


def count_window(
    spark: SparkSession, data_dir: str, size: int = FRAME_SIZE, slide: int = 1
) -> DataFrame:
    """Emit each sensor's last ``size`` readings, valid or not, every ``slide`` readings."""
    sensor_rows = _read_sensor_rows(spark, data_dir).select(
        "seq", "site", "ts", *SENSOR_CELLS
    )
    wide_windows = count_windows(
        sensor_rows, ["site"], ["seq"], SENSOR_CELLS, size, slide
    )
    windows = unpivot_sensors(wide_windows, "frame")
    return windows.selectExpr(
        *SENSOR_KEYS, "position AS reading_no", "seq", "frame AS readings"
    )


def rolling_iqr(
    spark: SparkSession, data_dir: str, frame_size: int = FRAME_SIZE
) -> DataFrame:
    """Backfill the rolling quartiles and the anomaly score of every valid stored reading."""
    valid_readings = _read_scored_readings(spark, data_dir, frame_size).filter(
        "reading IS NOT NULL"
    )
    return valid_readings.select(*READING_ID, "reading", "q1", "q3", "iqr", "score")


def filter_by_score(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    score: float = 0.5,
    frame_size: int = FRAME_SIZE,
) -> DataFrame:
    """Write the readings with the given ``score`` to a separate table."""
    scored = _read_scored_readings(spark, data_dir, frame_size).select(
        *READING_ID, "ts", "reading", "score"
    )
    table_path = f"{resolve_output_folder(spark, output)}/score-{score}"
    return store(anomaly.having_score(scored, score), table_path)


def processed_per_sensor(
    spark: SparkSession, data_dir: str, frame_size: int = FRAME_SIZE
) -> DataFrame:
    """Count readings per sensor, broken down into invalid, warm-up and the three score levels."""
    return anomaly.score_counts(
        _read_scored_readings(spark, data_dir, frame_size), SENSOR_KEYS
    )


def sensor_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact first and third quartiles over each sensor's full history."""
    return exact_quartiles(sensor_readings(spark, data_dir), SENSOR_KEYS, "reading")


def sensor_quartiles_approx(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Approximate each sensor's quartiles across all sites, for histories too large to sort."""
    readings = sensor_readings(spark, data_dir)
    return approximate_quartiles(readings, ["sensor"], "reading", rank_error)


def sensor_daily_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sensor's daily readings with its all-time quartiles to show drift."""
    readings = sensor_readings(spark, data_dir).filter("reading IS NOT NULL")
    reading_date = utc_date("ts").alias("reading_date")
    counts = materialize(
        readings.groupBy(*SENSOR_KEYS, reading_date, "reading").agg(
            F.count("*").alias("n")
        )
    )
    quartiles = exact_quartiles(counts, SENSOR_KEYS, "reading", times="n").drop(
        "n_valid"
    )
    return (
        lookup_join(counts, quartiles, SENSOR_KEYS, row_id="reading")
        .groupBy(*SENSOR_KEYS, "reading_date")
        .agg(
            F.sum("n").alias("n_valid"),
            F.min("reading").cast("double").alias("low"),
            F.max("reading").cast("double").alias("high"),
            F.min("q1").alias("q1"),
            F.min("q3").alias("q3"),
            F.expr("sum(if(reading < q1, n, 0))").alias("n_below"),
            F.expr("sum(if(reading > q3, n, 0))").alias("n_above"),
        )
    )


def timeseries_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    frame_size: int = FRAME_SIZE,
) -> DataFrame:
    """Rebuild the chart's time-series table from the readings that have a value and a score."""
    series_table = open_score_series_table(spark, resolve_output_folder(spark, output))
    series_table.replace(
        to_score_points(
            anomaly.drop_unscored(_read_scored_readings(spark, data_dir, frame_size))
        )
    )
    return series_table.read().select(
        "seq", "series_key", "measurement", "site", "ts", "reading", "score"
    )


def search_documents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    index: str = SENSOR_INDEX,
    frame_size: int = FRAME_SIZE,
) -> DataFrame:
    """Export every reading, scored or not, as files for the search index's bulk loader."""
    scored = _read_scored_readings(spark, data_dir, frame_size).select(
        "seq", "sensor", "ts", "reading", "score"
    )
    docs = documents(materialize(scored), index)
    open_bulk_table(spark, resolve_output_folder(spark, output)).replace(
        with_bulk_entries(docs)
    )
    return docs
