"""Jobs that ingest, decode and audit the raw feeds."""

from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddyline.filesystem import FileSystem
from eddyline.functions.parsing import fractional_instant, instant
from eddyline.functions.times import SECOND, floor_time, format_utc_timestamp
from eddyline.session import resolve_output_folder, scan_small_files
from eddyline.sinks.tables import Table, store
from eddyline.sinks.topics import TRANSACTIONS
from eddyline.sources.brokers import StartPosition
from eddyline.sources.decode import (
    AD_COLUMNS,
    CITY_TOPICS,
    DECODERS,
    FLIGHT_FIELDS,
    decode_controls,
    read_decoded,
)
from eddyline.sources.feeds import SCHEMAS, read_feed, stream_feed
from eddyline.sources.files import (
    TEXT_COLUMN,
    with_line_numbers,
    read_numbered_lines,
    with_file_position,
)
from eddyline.sources.sensor_csv import (
    COLUMNS,
    read_site_files,
    stream_headerless_files,
)
from eddyline.streaming.job import AVAILABLE_NOW, TriggerConfig, write_stream_to_parquet

FEED_OF_FILES = {"ads": "ad_lines", "flights": "flight_lines", "sensors": "sensor_rows"}


def _null_if_rejected(*columns: str) -> list[str]:
    return [f"if(reject_reason IS NULL, {name}, NULL) AS {name}" for name in columns]


def _with_status(decoded: DataFrame, columns: Sequence[str]) -> DataFrame:
    return decoded.selectExpr(
        "seq",
        *columns,
        "reject_reason",
        "if(reject_reason IS NULL, NULL, raw) AS raw",
        "if(reject_reason IS NULL, 'accepted', 'quarantined') AS status",
    )


def _ingest_feed(
    spark: SparkSession,
    data_dir: str,
    feed: str,
    output: str | None,
    columns: Sequence[str],
) -> DataFrame:
    """Decode a feed in one pass into typed ``accepted`` and raw ``quarantined`` partitions."""
    df = _with_status(read_decoded(spark, data_dir, feed), columns)
    return store(df, f"{resolve_output_folder(spark, output)}/{feed}", ["status"]).drop(
        "raw", "status"
    )


def topic_source(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    topics: Sequence[str] = (*CITY_TOPICS, TRANSACTIONS),
    start: StartPosition = "oldest",
) -> DataFrame:
    """Ingest raw messages from several topics into one table, partitioned by topic, for replay.

    ``start="newest"`` skips messages that exist when the job first starts. The starting offsets
    are persisted, and each later run resumes where the previous one stopped.
    """

    def read_topics(feed_reader) -> DataFrame:
        timed_messages = feed_reader("transfer_messages").withColumn(
            "topic", F.lit(TRANSACTIONS)
        )
        city_messages = feed_reader("city_messages").filter(
            F.col("topic") != TRANSACTIONS
        )
        messages = city_messages.unionByName(timed_messages).filter(
            F.col("topic").isin(*topics)
        )
        return messages.select("topic", "seq", "arrived_at", "payload")

    output = resolve_output_folder(spark, output)
    stream = read_topics(
        lambda feed: stream_feed(spark, data_dir, feed, pace.files_per_batch)
    )
    if start == "newest":
        offsets_table = Table(
            spark, f"{output}/skipped", "topic string, last_seq bigint"
        )
        backlog = read_topics(lambda feed: read_feed(spark, data_dir, feed))
        offsets_table.append(
            backlog.groupBy("topic").agg(F.max("seq").alias("last_seq")), number=0
        )
        for topic, last_seq in offsets_table.read().collect():
            stream = stream.filter(
                (F.col("topic") != topic) | (F.col("seq") > last_seq)
            )
    return write_stream_to_parquet(stream, output, checkpoint, pace, "topic")


def ingest_city_transfers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode the city topics into a table of transfers and quarantine malformed records."""
    columns = ["city", "ts", *_null_if_rejected("source", "target", "amount")]
    return _ingest_feed(spark, data_dir, "city_messages", output, columns)


def ingest_timed_transfers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode transfers that include an event timestamp and quarantine malformed records."""
    columns = _null_if_rejected("ts", "origin", "target", "amount")
    return _ingest_feed(spark, data_dir, "transfer_messages", output, columns)


def ingest_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode sensor messages into keyed points and quarantine malformed records."""
    columns = _null_if_rejected("series_key", "ts", "reading")
    return _ingest_feed(spark, data_dir, "point_messages", output, columns)


def ingest_controls(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Decode the stream of manual gain commands, quarantining typos that could fail other jobs."""
    messages = stream_feed(spark, data_dir, "control_messages", pace.files_per_batch)
    df = _with_status(
        decode_controls(messages), ["ts", *_null_if_rejected("series_key", "amplitude")]
    )
    return write_stream_to_parquet(df, output, checkpoint, pace, "status").drop(
        "raw", "status"
    )


def scan_json_ads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode JSON lines into a table of car ads and quarantine lines that are not JSON objects."""
    return _ingest_feed(
        spark, data_dir, "ad_lines", output, _null_if_rejected(*AD_COLUMNS.values())
    )


def ingest_flights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode both flight history layouts into one table and quarantine malformed records."""
    return _ingest_feed(
        spark,
        data_dir,
        "flight_lines",
        output,
        _null_if_rejected("layout", *FLIGHT_FIELDS),
    )


def scan_site_csv(
    spark: SparkSession, folder: str, crlf: bool = False, splittable: bool = False
) -> DataFrame:
    """Read wide sensor CSV files with headers, stored in one folder per site.

    ``splittable`` lets multiple tasks read one large file; no field may contain a line break.
    """
    return scan_small_files(
        spark, lambda session: read_site_files(session, folder, crlf, splittable)
    )


def follow_headerless_csv(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    checkpoint: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    crlf: bool = False,
    splittable: bool = False,
) -> DataFrame:
    """Ingest headerless sensor CSV files exactly once as they arrive in a folder."""
    df = stream_headerless_files(spark, folder, pace.files_per_batch, crlf, splittable)
    return write_stream_to_parquet(df, output, checkpoint, pace)


def import_files(
    spark: SparkSession,
    feed: Literal["ads", "flights", "sensors"],
    folder: str,
    table: str,
) -> DataFrame:
    """Overwrite a feed from a folder of text files, numbering rows by file name and position.

    For jobs to find it, ``table`` must be ``ad_lines.parquet``, ``flight_lines.parquet`` or
    ``sensor_rows.parquet`` in their data folder. Sensor files have a header and are stored in one
    folder per site; their lines are split on every comma. Returns each line with its line number
    and sequence number.
    """
    if feed not in FEED_OF_FILES:
        raise ValueError(f"the feed must be one of {list(FEED_OF_FILES)}")
    lines = read_numbered_lines(spark, folder, header_lines=int(feed == "sensors"))
    site = F.when(F.lit(feed == "sensors"), F.substring_index("file_name", "/", 1))
    lines = lines.withColumns({"feed": F.lit(feed), "site": site})
    sensor_columns = {
        name: F.get("cells", position) for position, name in enumerate(COLUMNS)
    }
    df = lines.withColumn("cells", F.split("line", ",")).withColumns(sensor_columns)
    Table(spark, table, SCHEMAS[FEED_OF_FILES[feed]]).replace(df)
    return lines.select("feed", "file_name", "line_no", "seq", "site", "line")


def append_files(
    spark: SparkSession, folder: str, data_dir: str, feed: str, crlf: bool = False
) -> DataFrame:
    """Append text files to a feed, ordered by file name and line number, and return the feed.

    ``sensor_rows`` is read from CSV files with headers, in one folder per site. The ad, flight
    history, timed transfer, point and control feeds are read as text, one row per line.
    """
    if feed not in ("sensor_rows", *TEXT_COLUMN):
        raise ValueError(f"{feed} has no plain file form")
    if feed == "sensor_rows":
        df = read_site_files(spark, folder, crlf)
    else:
        df = spark.read.text(folder).select(F.col("value").alias(TEXT_COLUMN[feed]))
    table = Table(spark, f"{data_dir}/{feed}.parquet", SCHEMAS[feed])
    FileSystem(spark, table.path).make_folder(table.path)
    last_seq = read_feed(spark, data_dir, feed).agg(F.max("seq")).first()[0]
    table.append(with_line_numbers(with_file_position(df), after=last_seq or 0))
    return read_feed(spark, data_dir, feed)


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert sensor and transfer timestamp strings into the four formats used downstream."""
    sensors = read_feed(spark, data_dir, "sensor_rows").select(
        F.lit("sensors").alias("feed"),
        "seq",
        fractional_instant(F.col("date_text")).alias("ts"),
    )
    transfers = read_feed(spark, data_dir, "transfer_messages").select(
        F.lit("transfers"), "seq", instant(F.substring_index("payload", ";", 1))
    )
    return sensors.union(transfers).withColumns(
        {
            "epoch_ms": F.unix_millis("ts"),
            "second_ts": floor_time("ts", SECOND),
            "iso_text": format_utc_timestamp("ts"),
        }
    )


def ingest_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected rows per feed, broken down by rejection reason."""
    outcome_dfs = (
        read_decoded(spark, data_dir, feed).selectExpr(
            f"'{feed}' AS feed", "coalesce(reject_reason, 'accepted') AS outcome", "seq"
        )
        for feed in DECODERS
    )
    counts = (
        reduce(DataFrame.union, outcome_dfs)
        .groupBy("feed", "outcome")
        .agg(F.count("*").alias("n_rows"), F.min("seq").alias("first_seq"))
    )
    share = F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("feed"))
    return counts.select("feed", "outcome", "n_rows", share.alias("share"), "first_seq")
