"""Line-format exports and delivery audits for documents sent to the search index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.functions.render import (
    CITY_TRANSFER_LINE,
    POINT_LINE,
    TIMED_TRANSFER_LINE,
    is_single_line,
    render,
)
from eddyline.functions.times import format_utc_timestamp
from eddyline.operators import replies
from eddyline.session import materialize, resolve_output_folder
from eddyline.sinks.series import to_city_points, format_transfer_line
from eddyline.sinks.tables import store, write_text_lines
from eddyline.sinks.topics import SENSORS, TRANSACTIONS
from eddyline.sources.decode import decode_points, read_accepted
from eddyline.sources.feeds import read_feed


def _export_lines(
    lines: DataFrame, output: str | None, partition_col: str
) -> DataFrame:
    """Write text files. Rows with line breaks would corrupt them and go to a table instead."""
    output = resolve_output_folder(lines.sparkSession, output)
    lines = materialize(lines)
    write_text_lines(
        lines.filter(is_single_line(F.col("line"))), f"{output}/lines", partition_col
    )
    store(lines.filter(~is_single_line(F.col("line"))), f"{output}/with_line_breaks")
    return lines


def export_delimited(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the cleaned transfers in each topic's delimited format for replay."""
    city_lines = read_accepted(spark, data_dir, "city_messages").select(
        F.col("city").alias("topic"), "seq", render(CITY_TRANSFER_LINE).alias("line")
    )
    timed_lines = read_accepted(spark, data_dir, "transfer_messages").select(
        F.lit(TRANSACTIONS),
        "seq",
        render(TIMED_TRANSFER_LINE, time=format_utc_timestamp("ts")),
    )
    return _export_lines(city_lines.union(timed_lines), output, "topic")


def export_series_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the city transfers in line protocol for import into a time-series database."""
    points = to_city_points(read_accepted(spark, data_dir, "city_messages"))
    lines = points.select("seq", "measurement", format_transfer_line().alias("line"))
    return _export_lines(lines, output, "measurement")


def export_point_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the cleaned points as full-precision text, then read back and decode the files.

    Points whose key contains a line break cannot be written as a single line and are skipped.
    """
    points = read_accepted(spark, data_dir, "point_messages")
    lines = points.filter(is_single_line(F.col("series_key"))).withColumns(
        {
            "topic": F.lit(SENSORS),
            "line": render(POINT_LINE, epoch_ms=F.unix_millis("ts")),
        }
    )
    exported_lines = write_text_lines(
        lines, f"{resolve_output_folder(spark, output)}/lines", "topic"
    )
    return decode_points(
        exported_lines.withColumnRenamed("line", "payload")
    ).selectExpr("unix_millis(ts) AS epoch_ms", "series_key", "reading", "raw AS line")


def _replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return replies.deduplicate_replies(read_feed(spark, data_dir, "index_replies"))


def route_sink_failures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify each search index reply as ``delivered``, ``retry``, ``drop`` or ``fail``.

    Writes the ``resubmissions`` and ``dead_letters`` tables and a single-row ``run_status`` table.
    """
    output = resolve_output_folder(spark, output)
    attempts = materialize(replies.with_attempt_number(_replies(spark, data_dir)))
    status = attempts.selectExpr(
        "if(count_if(action = 'fail') > 0, 'failed', 'succeeded') AS status",
        "count_if(action = 'fail') AS n_failed",
        "count(*) AS n_replies",
    )
    store(attempts.filter("action = 'retry'"), f"{output}/resubmissions")
    store(attempts.filter("action = 'drop'"), f"{output}/dead_letters")
    store(status, f"{output}/run_status")
    return attempts.select("seq", "request_id", "attempt_no", "action")


def delivery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's delivery outcome and whether it exceeded the retry limit."""
    return replies.resolve_request_outcomes(_replies(spark, data_dir))
