"""Streaming jobs for transfers from the five city topics."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.functions.render import RUNNING_ALERT, is_single_line, render
from eddyline.operators.pair_totals import PAIR_KEYS, session_running_totals
from eddyline.operators.pair_windows import ALERT_THRESHOLD, over_threshold
from eddyline.operators.running import key_total, running_sum
from eddyline.operators.volumes import CITY_BUCKET, aggregate_bucket_volumes
from eddyline.session import materialize
from eddyline.sinks.series import to_city_points, city_series, format_transfer_line
from eddyline.sinks.servers import Sender
from eddyline.sinks.tables import Table, build_merge_table
from eddyline.sources.decode import (
    reject_where,
    decode_account_transfers,
    decode_city_transfers,
)
from eddyline.streaming.delivery import DeliveryWriter
from eddyline.streaming.job import BY_SEQ, StreamJob, select_with_quarantine_columns
from eddyline.streaming.state import ExpiringState, LifetimeAggregates

FEED = "city_messages"


class RunningAlerts(StreamJob):
    """Alerts on every transfer that leaves its pair's lifetime total above the threshold."""

    feeds = (FEED,)
    orders = BY_SEQ
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        checkpoint: str | None = None,
        threshold: int = ALERT_THRESHOLD,
    ):
        super().__init__(spark, output, checkpoint)
        self.threshold = threshold
        self.alerts = self.table(
            "alerts",
            "seq bigint, city string, source bigint, target bigint, amount bigint, total bigint, "
            "alert_text string",
        )
        self.lines = Table(
            spark, f"{self.output}/lines", "alert_text string", file_format="text"
        )
        self._lifetime = LifetimeAggregates(PAIR_KEYS, after_batch=F.sum("amount"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        columns = ["city", *PAIR_KEYS, "source_text", "target_text", "amount"]
        return self._lifetime.attach(
            select_with_quarantine_columns(
                decode_account_transfers(stream), FEED, *columns
            )
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        totals = self._lifetime.spread(
            batch, of_batch=key_total("amount"), so_far=running_sum("amount")
        ).withColumn("total", F.expr("after_batch - of_batch + so_far"))
        flagged = over_threshold(totals, self.threshold)
        alerts = flagged.withColumn("alert_text", render(RUNNING_ALERT))
        self.lines.append(self.alerts.append_and_read(alerts, batch_id), batch_id)


class PairTotals(StreamJob):
    """Maintains a table of lifetime totals per account pair."""

    feeds = (FEED,)

    def __init__(self, spark: SparkSession, output: str | None, checkpoint: str | None):
        super().__init__(spark, output, checkpoint)
        schema = "source bigint, target bigint, total bigint, n_transfers bigint, last_seq bigint"
        table = self.table("pair_totals", schema)
        self.totals = build_merge_table(
            table, PAIR_KEYS, total="sum", n_transfers="sum", last_seq="max"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        partial_aggs = ["amount AS total", "1L AS n_transfers", "seq AS last_seq"]
        return select_with_quarantine_columns(
            decode_account_transfers(stream), FEED, *PAIR_KEYS, *partial_aggs
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.totals.merge(batch, batch_id)


class ExpiringTotals(StreamJob):
    """Computes running totals per pair, evicting state after ``idle_timeout`` of inactivity."""

    feeds = (FEED,)
    orders = (*BY_SEQ, "array(unix_micros(ts), seq)")

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        checkpoint: str | None,
        idle_timeout: timedelta,
        threshold: int,
    ):
        super().__init__(spark, output, checkpoint)
        self.idle = idle_timeout
        self.threshold = threshold
        session_schema = "seq bigint, source bigint, target bigint, run_start_seq bigint, total bigint"
        self.totals = self.table("totals", f"{session_schema}, alert boolean")
        self.live_runs = ExpiringState(
            self, f"{session_schema}, ts timestamp", PAIR_KEYS, "ts", idle_timeout
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_with_quarantine_columns(
            decode_account_transfers(stream), FEED, *PAIR_KEYS, "ts", "amount"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        open_sessions = self.live_runs.read(batch_id, keys_of=batch)
        previous_totals = open_sessions.withColumnRenamed("total", "amount")
        transfers = batch.unionByName(previous_totals, allowMissingColumns=True)
        totals = materialize(session_running_totals(transfers, self.idle))
        self.live_runs.remember(totals, batch_id)
        new_totals = totals.filter(F.col("feed") == FEED)
        self.totals.append(
            new_totals.withColumn("alert", F.col("total") > self.threshold), batch_id
        )


class CitySeriesIngest(StreamJob):
    """Stores every transfer as a point in its city's time series."""

    feeds = (FEED,)

    def __init__(
        self, spark: SparkSession, output: str | None, checkpoint: str | None = None
    ):
        super().__init__(spark, output, checkpoint)
        self.series = city_series(spark, self.output)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_with_quarantine_columns(
            decode_city_transfers(stream), FEED, "city", "ts", *PAIR_KEYS, "amount"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.series.append(to_city_points(batch), batch_id)


class CityDelivery(StreamJob):
    """Sends transfers to a time-series server.

    Transfers containing a line break are quarantined, as the line protocol cannot encode them.
    """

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
        has_line_break = ~is_single_line(F.concat(*PAIR_KEYS))
        transfers = reject_where(
            decode_city_transfers(stream), has_line_break, "line_break"
        )
        return select_with_quarantine_columns(
            transfers, FEED, "city", "ts", *PAIR_KEYS, "amount"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        entry_columns = {
            "entry_id": F.col("seq").cast("string"),
            "line": format_transfer_line(),
        }
        self.courier.deliver(to_city_points(batch).withColumns(entry_columns), batch_id)


class CityVolumes(StreamJob):
    """Maintains a table of transfer volume per city and time bucket.

    There is no watermark, so late transfers are never dropped. Spark's state grows by one small
    row per city and bucket, regardless of traffic.
    """

    feeds = (FEED,)
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        checkpoint: str | None,
        bucket: timedelta,
    ):
        super().__init__(spark, output, checkpoint)
        self.bucket = bucket
        schema = (
            "city string, bucket_start timestamp, volume bigint, n_transfers bigint"
        )
        table = self.table("volumes", schema)
        self.volumes = build_merge_table(
            table, CITY_BUCKET, volume="max_by n_transfers", n_transfers="max"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        transfers = decode_city_transfers(stream).filter("reject_reason IS NULL")
        return aggregate_bucket_volumes(transfers, self.bucket)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.volumes.merge(batch, batch_id)
