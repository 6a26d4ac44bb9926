"""Streaming jobs on keyed sensor points."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.functions.render import POINT_LINE, is_single_line, render
from eddyline.functions.times import SECOND, floor_time, shift, time_literal
from eddyline.operators.anomaly import score_series
from eddyline.operators.lateness import with_windows_missed
from eddyline.operators.points import (
    SERIES_WINDOW_KEYS,
    amplify,
    merge_partial_sums,
    tumbling_sums,
)
from eddyline.session import materialize
from eddyline.sinks.fan_out import run_parallel_writes
from eddyline.sinks.series import (
    AMPLIFIED_SENSORS,
    SENSORS,
    SUMMED_SENSORS,
    SeriesTable,
    format_point_line,
)
from eddyline.sinks.servers import Sender
from eddyline.sinks.tables import build_merge_table
from eddyline.sinks.topics import Topics, to_messages
from eddyline.sources.decode import reject_where, decode_controls, decode_points
from eddyline.streaming.delivery import DeliveryWriter
from eddyline.streaming.job import (
    BY_ARRIVAL,
    BY_SEQ,
    StreamJob,
    select_with_quarantine_columns,
)
from eddyline.streaming.state import (
    ChangelogJoiner,
    EventTimeClock,
    RollingFrameState,
    ReorderBuffer,
    release_due_rows,
)

FEED = "point_messages"
CONTROL_FEED = "control_messages"
POINT_COLUMNS = ["series_key", "ts", "reading"]
WINDOW_SUM_SCHEMA = "series_key string, window_start timestamp, total double, n_points bigint, first_ts timestamp"


def _sums_to_points(sums: DataFrame) -> DataFrame:
    return sums.withColumns(
        {"measurement": F.lit(SUMMED_SENSORS), "ts": F.col("window_start")}
    )


class SensorRollup(StreamJob):
    """Writes all points, and the sum of each window once the watermark has passed its end.

    With ``publish``, the sums are also published to a topic as point lines. With a ``sender``, they
    are sent to a time-series server using the timestamp of their first point; sums that cannot be
    serialized as a single line are written to ``unsendable``.
    """

    feeds = (FEED,)
    orders = BY_SEQ
    holds_rows_back = True

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        checkpoint: str | None = None,
        size: timedelta = SECOND,
        delay: timedelta = SECOND,
        publish: bool = False,
        sender: Sender | None = None,
    ):
        super().__init__(spark, output, checkpoint)
        self.size = size
        self.delay = delay
        self.publish = publish
        point_schema = "seq bigint, series_key string, reading double"
        self.points = SeriesTable(spark, f"{self.output}/points", point_schema)
        self.sums = SeriesTable(spark, f"{self.output}/sums", WINDOW_SUM_SCHEMA)
        self.topics = Topics(spark, self.output)
        self.courier = sender and DeliveryWriter(self, "series", sender)
        self.unsendable = self.table("unsendable", "line string, reject_reason string")
        self._clock = EventTimeClock(self, "ts")
        self._open_sums = self.state("open_sums", WINDOW_SUM_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_with_quarantine_columns(
            decode_points(stream), FEED, *POINT_COLUMNS
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        run_parallel_writes(
            self.spark,
            lambda: self.points.append(
                batch.withColumn("measurement", F.lit(SENSORS)), batch_id
            ),
            lambda: self._write_closed_windows(batch, batch_id),
        )

    def _write_closed_windows(self, batch: DataFrame, batch_id: int) -> None:
        before_us, after_us = self._clock.advance(batch_id)
        with_lateness = with_windows_missed(
            batch, "ts", self.size, self.size, self.delay
        )
        closes_at = shift("window_start", self.size + self.delay)
        partial_sums = tumbling_sums(
            with_lateness.filter("windows_missed = 0"), self.size
        )
        partial_sums = materialize(
            partial_sums.filter(closes_at > time_literal(before_us))
        )
        is_closed = closes_at <= time_literal(after_us)
        closed_sums = release_due_rows(
            self._open_sums, partial_sums, is_closed, batch_id, after_us > before_us
        )
        sums = self.sums.append_and_read(
            _sums_to_points(merge_partial_sums(closed_sums)), batch_id
        )
        if self.publish:
            line = render(
                POINT_LINE, epoch_ms=F.unix_millis("ts"), reading=F.col("total")
            )
            self.topics.append(
                to_messages(sums, SUMMED_SENSORS, F.col("series_key"), line), batch_id
            )
        if self.courier:
            self._deliver(sums, batch_id)

    def _deliver(self, sums: DataFrame, batch_id: int) -> None:
        entries = sums.selectExpr(
            "series_key", "total AS reading", "first_ts AS ts"
        ).select(
            F.concat_ws(":", "series_key", F.unix_millis("ts")).alias("entry_id"),
            format_point_line(SUMMED_SENSORS).alias("line"),
            F.when(~is_single_line(F.col("series_key")), "line_break").alias(
                "reject_reason"
            ),
        )
        self.unsendable.append(entries.filter("reject_reason IS NOT NULL"), batch_id)
        self.courier.deliver(entries.filter("reject_reason IS NULL"), batch_id)


class ArrivalSums(StreamJob):
    """Maintains sums per arrival-time window. Each batch increments the windows it affects."""

    feeds = (FEED,)

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        checkpoint: str | None,
        size: timedelta,
    ):
        super().__init__(spark, output, checkpoint)
        self.size = size
        table = SeriesTable(spark, f"{self.output}/sums", WINDOW_SUM_SCHEMA)
        merge_keys = ["measurement", "ts", *SERIES_WINDOW_KEYS]
        self.sums = build_merge_table(
            table, merge_keys, total="sum", n_points="sum", first_ts="min"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        window_start = floor_time("arrived_at", self.size)
        points = decode_points(stream).withColumn("window_start", window_start)
        partial_sum_exprs = ["reading AS total", "1L AS n_points", "ts AS first_ts"]
        return select_with_quarantine_columns(
            points, FEED, *SERIES_WINDOW_KEYS, *partial_sum_exprs
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.sums.merge(_sums_to_points(batch), batch_id)


class PointUpserts(StreamJob):
    """Upserts points by series key and timestamp, keeping the reading with the highest ``seq``."""

    feeds = (FEED,)

    def __init__(self, spark: SparkSession, output: str | None, checkpoint: str | None):
        super().__init__(spark, output, checkpoint)
        merge_keys = ["measurement", "series_key", "ts"]
        schema = "series_key string, reading double, last_seq bigint"
        table = SeriesTable(spark, f"{self.output}/points", schema)
        self.points = build_merge_table(
            table, merge_keys, reading="max_by last_seq", last_seq="max"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_with_quarantine_columns(
            decode_points(stream), FEED, *POINT_COLUMNS
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        points = batch.selectExpr(
            *POINT_COLUMNS, "seq AS last_seq", f"'{SENSORS}' AS measurement"
        )
        self.points.merge(points, batch_id)


class AmplifiedPoints(StreamJob):
    """Multiplies each point by the latest gain for its key as of the point's arrival time."""

    feeds = (FEED, CONTROL_FEED)
    orders = BY_ARRIVAL
    holds_rows_back = True

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        checkpoint: str | None,
        max_wait: timedelta | None,
    ):
        super().__init__(spark, output, checkpoint)
        output_schema = (
            "seq bigint, series_key string, amplitude double, amplified double"
        )
        self.points = SeriesTable(spark, f"{self.output}/points", output_schema)
        point_schema = "ts timestamp, reading double"
        gain_schema = "amplitude double"
        self._gains = ChangelogJoiner(
            self, self.feeds, "series_key", point_schema, gain_schema, max_wait
        )

    def prepare(self, points: DataFrame, controls: DataFrame) -> DataFrame:
        gain_columns = ["arrived_at", "series_key", "amplitude"]
        return select_with_quarantine_columns(
            decode_points(points), FEED, "arrived_at", *POINT_COLUMNS
        ).unionByName(
            select_with_quarantine_columns(
                decode_controls(controls), CONTROL_FEED, *gain_columns
            ),
            allowMissingColumns=True,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        points, controls = (batch.filter(F.col("feed") == feed) for feed in self.feeds)
        amplified = amplify(self._gains.join(points, [controls], batch_id))
        self.points.append(
            amplified.withColumn("measurement", F.lit(AMPLIFIED_SENSORS)), batch_id
        )


class OrderedPointAnomalies(StreamJob):
    """Reorders each series by event time and computes anomaly scores for its points."""

    feeds = (FEED,)
    orders = BY_SEQ
    holds_rows_back = True

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        checkpoint: str | None,
        delay: timedelta,
        frame_size: int,
    ):
        super().__init__(spark, output, checkpoint)
        point_schema = "seq bigint, series_key string, ts timestamp"
        self.scores = self.table(
            "scores", f"{point_schema}, emit_no bigint, iqr double, score float"
        )
        self._reorderer = ReorderBuffer(
            self, f"{point_schema}, reading double", "series_key", "ts", delay
        )
        self._frames = RollingFrameState(
            self, "series_key", "emit_no", ["reading"], "double", frame_size
        )
        self.frame_size = frame_size

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_with_quarantine_columns(
            decode_points(stream), FEED, *POINT_COLUMNS
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        ordered = materialize(self._reorderer.in_order(batch, batch_id))
        history = self._frames.advance(ordered, batch_id)
        self.scores.append(
            score_series(ordered, ["emit_no"], self.frame_size, history), batch_id
        )


class PointDelivery(StreamJob):
    """Sends points to a time-series server, quarantining those whose key has a line break."""

    feeds = (FEED,)

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        checkpoint: str | None,
        sender: Sender,
    ):
        super().__init__(spark, output, checkpoint)
        self.courier = DeliveryWriter(self, "series", sender)

    def prepare(self, stream: DataFrame) -> DataFrame:
        points = reject_where(
            decode_points(stream), ~is_single_line(F.col("series_key")), "line_break"
        )
        return select_with_quarantine_columns(points, FEED, *POINT_COLUMNS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        entry_columns = {
            "entry_id": F.col("seq").cast("string"),
            "line": format_point_line(SENSORS),
        }
        self.courier.deliver(batch.withColumns(entry_columns), batch_id)
