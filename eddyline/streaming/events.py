"""Streaming reordering of out-of-order events."""

from datetime import timedelta
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from eddyline.sinks.console import print_rows
from eddyline.streaming.job import BY_SEQ, StreamJob
from eddyline.streaming.state import ReorderBuffer

Sink = Literal["table", "print", "discard"]

EVENT_SCHEMA = "seq bigint, event_key string, event_time timestamp"


class OrderedFeed(StreamJob):
    """Emits each key's events in event-time order to a table, the console or a no-op sink."""

    feeds = ("feed_events",)
    orders = BY_SEQ
    holds_rows_back = True

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        checkpoint: str | None,
        delay: timedelta,
        sink: Sink = "table",
    ):
        super().__init__(spark, output, checkpoint)
        self.sink = sink
        self.events = self.table("events", f"{EVENT_SCHEMA}, emit_no bigint")
        self._reorderer = ReorderBuffer(
            self, EVENT_SCHEMA, "event_key", "event_time", delay
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def process(self, batch: DataFrame, batch_id: int) -> None:
        ready_events = self._reorderer.in_order(batch, batch_id)
        if self.sink == "print":
            print_rows(ready_events.orderBy("event_time", "seq"))
        elif self.sink == "discard":
            ready_events.write.save(format="noop", mode="append")
        else:
            self.events.append(ready_events, batch_id)
