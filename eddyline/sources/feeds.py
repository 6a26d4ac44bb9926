"""Raw feeds, stored as Parquet files or directories named ``<feed>.parquet`` in a data directory.

``seq`` is a row's sequence number in its feed's arrival order. It is unique but may have gaps.
"""

from pyspark.sql import DataFrame, SparkSession

SENSOR_CELLS = tuple(f"sensor_{number}" for number in range(1, 11))
WIDE_SENSOR_SCHEMA = ", ".join(
    f"{name} string" for name in ("date_text", *SENSOR_CELLS)
)

SCHEMAS = {
    "city_messages": "seq bigint, topic string, arrived_at timestamp, payload string",
    "transfer_messages": "seq bigint, arrived_at timestamp, payload string",
    "point_messages": "seq bigint, arrived_at timestamp, payload string",
    "control_messages": "seq bigint, arrived_at timestamp, payload string",
    "feed_events": "seq bigint, event_key string, event_time timestamp",
    "sensor_rows": f"seq bigint, site string, {WIDE_SENSOR_SCHEMA}",
    "ad_lines": "seq bigint, arrived_at timestamp, line string",
    "flight_lines": "seq bigint, line string",
    "flight_messages": "seq bigint, airport string, arrived_at timestamp, line string",
    "model_changes": "seq bigint, airport string, arrived_at timestamp, weights array<double>",
    "index_replies": (
        "seq bigint, request_id bigint, arrived_at timestamp, status_code int, "
        "causes array<string>, detail string"
    ),
    "airports": "code string, description string",
}


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read all stored rows of a feed as a batch DataFrame."""
    path = f"{data_dir}/{feed}.parquet"
    return spark.read.schema(SCHEMAS[feed]).parquet(path, recursiveFileLookup=True)


def stream_feed(
    spark: SparkSession, data_dir: str, feed: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a feed as a file stream, oldest file first.

    Rows may be unordered within a micro-batch, but must be in feed order across micro-batches.
    Without ``files_per_batch``, each micro-batch reads all new files, so historical data can have
    any file layout.
    """
    reader = spark.readStream.schema(SCHEMAS[feed])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{feed}[.]parquet", recursiveFileLookup=True)
