"""Streaming jobs on transfers with event timestamps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.functions.times import to_micros, time_literal
from eddyline.operators import pair_windows
from eddyline.operators.lateness import with_max_event_time
from eddyline.operators.pair_windows import ALERT_THRESHOLD, ALERT_WINDOWS, Sliding
from eddyline.sinks.topics import FRAUDS, Topics, to_messages
from eddyline.sources.decode import decode_timed_transfers
from eddyline.streaming.job import BY_SEQ, StreamJob, select_with_quarantine_columns
from eddyline.streaming.state import EventTimeClock

FEED = "transfer_messages"
WINDOW_KEY_SCHEMA = "origin bigint, target bigint, window_start timestamp"


class WindowedAlerts(StreamJob):
    """Publishes an alert when a window closes with an origin-target total above the threshold."""

    feeds = (FEED,)
    orders = BY_SEQ
    holds_rows_back = True

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        checkpoint: str | None = None,
        threshold: int = ALERT_THRESHOLD,
        windows: Sliding = ALERT_WINDOWS,
    ):
        super().__init__(spark, output, checkpoint)
        self.threshold, self.windows = threshold, windows
        self.alerts = self.table(
            "alerts",
            f"{WINDOW_KEY_SCHEMA}, total bigint, n_transfers bigint, first_ts timestamp, "
            "last_ts timestamp, alert_text string",
        )
        self.topics = Topics(spark, self.output)
        self._clock = EventTimeClock(self, "ts")
        self.in_open_windows = self.state(
            "open_windows",
            "seq bigint, ts timestamp, origin bigint, target bigint, amount bigint, "
            "open_from timestamp",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_with_quarantine_columns(
            decode_timed_transfers(stream), FEED, "ts", "origin", "target", "amount"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        buffer = self.in_open_windows
        windows = self.windows
        before_us, after_us = self._clock.advance(batch_id)
        new_transfers = pair_windows.with_open_from(batch, windows).selectExpr(
            *buffer.schema.names
        )
        if before_us // to_micros(windows.slide) == after_us // to_micros(
            windows.slide
        ):
            # No window closes in this batch, so there is nothing to aggregate or evict.
            buffer.append(new_transfers, batch_id)
            return

        first_unpublished_start = F.greatest(
            "open_from", windows.first_start(time_literal(before_us))
        )
        transfers = (
            buffer.read(before=batch_id)
            .union(new_transfers)
            .withColumn("open_from", first_unpublished_start)
        )
        first_open_start = windows.first_start(time_literal(after_us))
        buffer.replace(transfers.filter(F.col("ts") >= first_open_start), batch_id)
        totals = pair_windows.window_totals(transfers, windows)
        closed_totals = totals.filter(F.col("window_start") < first_open_start)
        self._publish(
            transfers,
            pair_windows.over_threshold(closed_totals, self.threshold),
            batch_id,
        )

    def _publish(self, transfers: DataFrame, alerts: DataFrame, batch_id: int) -> None:
        alerts = pair_windows.alerts_with_text(transfers, alerts, self.windows)
        alerts = self.alerts.append_and_read(alerts, batch_id)
        alert_id = F.concat_ws(":", "origin", "target", F.unix_seconds("window_start"))
        self.topics.append(
            to_messages(alerts, FRAUDS, alert_id, F.col("alert_text")), batch_id
        )


class MessageCount(StreamJob):
    """Counts the messages in a topic."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, output: str | None, checkpoint: str | None):
        super().__init__(spark, output, checkpoint)
        self.count = self.table("count", "n_messages bigint")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.agg(F.count("*").alias("n_messages"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.count.replace(batch, batch_id)


class OrderViolations(StreamJob):
    """Records out-of-order transfers, whose event time precedes that of an earlier arrival."""

    feeds = (FEED,)
    orders = BY_SEQ

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        checkpoint: str | None,
        windows: Sliding,
    ):
        super().__init__(spark, output, checkpoint)
        self.windows = windows
        self.violations = self.table(
            "violations",
            "seq bigint, ts timestamp, newest_ts timestamp, behind_seconds bigint, "
            "windows_missed int",
        )
        self._clock = EventTimeClock(self, "ts")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_with_quarantine_columns(
            decode_timed_transfers(stream), FEED, "ts"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        before_us, _ = self._clock.advance(batch_id)
        with_max_ts = with_max_event_time(batch, "ts", time_literal(before_us))
        self.violations.append(
            pair_windows.order_violations(with_max_ts, self.windows), batch_id
        )
