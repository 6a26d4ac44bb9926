"""Windowed sums using Spark's native watermark, for streams with no global arrival order.

These need no ``seq``, and Spark's state store keeps just one sum per key and open pane. The
trade-off is that the watermark advances once per micro-batch, so whether a late row is counted
depends on batch boundaries.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eddyline.functions.times import (
    NEVER,
    to_interval_string,
    to_micros,
    shift,
    time_literal,
)
from eddyline.operators.pair_windows import Sliding, over_threshold
from eddyline.sources.decode import DECODERS, accepted
from eddyline.streaming.job import StreamJob, select_with_quarantine_columns
from eddyline.streaming.state import EventTimeClock


class WatermarkedSums(StreamJob):
    """Writes the ``total`` of ``value`` and the ``count`` of rows per ``keys`` and closed window.

    ``keys`` and ``value`` are DDL strings for columns of the decoded ``feed``. Spark emits each
    pane when it closes, and a window is written once its last pane or a later one has been emitted.
    At end of input, the open panes are read from Spark's state store.
    """

    holds_rows_back = True
    may_end_at_once = False

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        checkpoint: str | None,
        windows: Sliding,
        delay: timedelta,
        *,
        feed: str,
        keys: str,
        value: str,
        count: str,
        threshold: int | None = None,
    ):
        super().__init__(spark, output, checkpoint)
        self.feeds = (feed,)
        self.windows = windows
        self.delay = delay
        self.threshold = threshold
        self._keys = StructType.fromDDL(keys).names
        self._count = count
        self._value, value_type = value.split()
        agg_schema = f"total {value_type}, {count} bigint"
        self.sums = self.table("sums", f"{keys}, window_start timestamp, {agg_schema}")
        self._panes = self.state("panes", f"{keys}, pane timestamp, {agg_schema}")
        self._clock = EventTimeClock(self, "pane")
        # Spark's watermark starts at the Unix epoch, so shift timestamps past it by whole panes.
        self._moved_by = -NEVER // to_micros(windows.slide) * windows.slide

    def _as_panes(self, sums: DataFrame) -> DataFrame:
        pane_start = shift("window.start", -self._moved_by)
        return sums.select(*self._keys, pane_start, *sums.columns[-2:]).toDF(
            *self._panes.schema.names
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        decoded = DECODERS[self.feeds[0]](stream)
        sums = (
            accepted(decoded)
            .withColumn("ts", shift("ts", self._moved_by))
            .withWatermark("ts", to_interval_string(self.delay))
            .groupBy(
                *self._keys, F.window("ts", to_interval_string(self.windows.slide))
            )
            .agg(F.sum(self._value).alias("sum"), F.count("*").alias("count"))
        )
        rejected = select_with_quarantine_columns(decoded, self.feeds[0]).filter(
            "reject_reason IS NOT NULL"
        )
        return self._as_panes(sums).unionByName(rejected, allowMissingColumns=True)

    def last_batch(self, prepared: DataFrame) -> DataFrame:
        if not self.quarantine.commits():
            return super().last_batch(prepared)
        state = self.spark.read.load(self._progress, "statestore")
        return self._as_panes(state.select("key.*", "value.sum", "value.count"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        windows = self.windows
        before_ts, after_ts = map(time_literal, self._clock.advance(batch_id))
        panes = self._panes.read(before=batch_id).union(
            batch.select(*self._panes.schema.names)
        )
        self._panes.replace(
            panes.filter(shift("pane", windows.size - windows.slide) > after_ts),
            batch_id,
        )
        sums = (
            panes.withColumn("last_pane", windows.steps("pane"))
            .filter((F.col("last_pane") > before_ts) & (F.col("last_pane") <= after_ts))
            .groupBy(
                *self._keys,
                shift("last_pane", windows.slide - windows.size).alias("window_start"),
            )
            .agg(F.sum("total").alias("total"), F.sum(self._count).alias(self._count))
        )
        filtered_sums = (
            sums if self.threshold is None else over_threshold(sums, self.threshold)
        )
        self.sums.append(filtered_sums, batch_id)
