"""Shared lifecycle of streaming jobs: triggers, restarts and end-of-input handling."""

import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eddyline.filesystem import FileSystem
from eddyline.functions.times import to_interval_string
from eddyline.session import cached, resolve_output_folder
from eddyline.sinks.tables import CommitFolder, MetadataStore, Table
from eddyline.sources.decode import accepted
from eddyline.sources.feeds import stream_feed

# Sentinel id of the final batch, which flushes all buffered rows.
END_OF_INPUT = 10**12 - 1

# Sort keys. A job's batches must arrive in order by at least one of them.
BY_SEQ = ("array(seq)",)
BY_ARRIVAL = (*BY_SEQ, "array(unix_micros(arrived_at), seq)")

# Default time a long-running job buffers a row while waiting for an idle second stream.
LIVE_MAX_WAIT = timedelta(seconds=10)


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query.

    By default the query processes all available files as one micro-batch and stops. With ``every``
    it keeps running and polls for new files at that interval. With ``more_to_come``, open windows
    and buffered rows are retained for the next run instead of being flushed when the query stops.
    """

    files_per_batch: int | None = None
    every: timedelta | None = None
    more_to_come: bool = False

    @property
    def input_ends(self) -> bool:
        """Whether the currently available files are the complete input."""
        return self.every is None and not self.more_to_come

    def max_wait(self, override: timedelta | None) -> timedelta | None:
        """Return how long a row may wait for a second stream. Long-running jobs have a limit."""
        return (
            LIVE_MAX_WAIT if override is None and self.every is not None else override
        )

    def start(self, writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
        """Start a streaming query with this trigger."""
        writer = writer.option("checkpointLocation", checkpoint)
        if self.every is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=to_interval_string(self.every)).start()


AVAILABLE_NOW = TriggerConfig()


def _stop_between_batches(query: StreamingQuery) -> None:
    last_batch_id = (query.lastProgress or {}).get("batchId")
    while query.isActive and query.status["isTriggerActive"]:
        if (query.lastProgress or {}).get("batchId") != last_batch_id:
            break
        time.sleep(0.02)
    query.stop()


def await_queries(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all ``queries`` to terminate.

    If one fails or the wait is interrupted, each finishes its current batch and then stops.
    """
    started = []
    try:
        for query in queries:
            started.append(query)
        while sum(not query.awaitTermination(timeout=1) for query in started):
            continue
    finally:
        for query in started:
            _stop_between_batches(query)


def write_stream_to_parquet(
    stream: DataFrame,
    output: str | None,
    checkpoint: str | None,
    trigger: TriggerConfig,
    *partition_by: str,
) -> DataFrame:
    """Write a stream to Spark's exactly-once Parquet sink and return all rows written so far."""
    output = resolve_output_folder(stream.sparkSession, output)
    table_path = f"{output}/landed"
    writer = (
        stream.writeStream.format("parquet")
        .option("path", table_path)
        .partitionBy(*partition_by)
    )
    await_queries([trigger.start(writer, checkpoint or f"{output}/checkpoint")])
    return (
        stream.sparkSession.read.schema(stream.schema)
        .parquet(table_path)
        .select(*stream.columns)
    )


def select_with_quarantine_columns(
    decoded: DataFrame, feed: str, *columns: str
) -> DataFrame:
    """Select ``columns`` from a decoded feed, plus those needed to quarantine rejected rows."""
    raw_expr = "if(reject_reason IS NULL, NULL, raw) AS raw"
    return decoded.selectExpr(
        f"'{feed}' AS feed", "seq", *columns, raw_expr, "reject_reason"
    )


class StateTable(Table):
    """A table read only by later batches, so the end-of-input batch skips writing it."""

    def needs(self, batch_id: int) -> bool:
        return batch_id != END_OF_INPUT and super().needs(batch_id)


class StreamJob(ABC):
    """Base class for streaming queries that apply batch operators to each micro-batch.

    Every output and state table commits a batch under its id, and a batch reads state as it was
    before that id. Replays after a failure are therefore idempotent: they compute the same rows and
    write only what is still missing. Rows that cannot be decoded go to the ``quarantine`` table.
    """

    feeds: Sequence[str] = ()
    output_mode = "append"
    # Sort keys for order-sensitive jobs. A batch that is out of order on all of them fails.
    orders: Sequence[str] = ()
    # Whether results are buffered until later rows arrive, and so need a flush at end of input.
    holds_rows_back = False
    # Whether a single batch can flush its own results. Not possible if Spark's state holds them.
    may_end_at_once = True
    # Output tables that other jobs may already have written to.
    shared_tables: Sequence[str] = ()

    def __init__(self, spark: SparkSession, output: str | None, checkpoint: str | None):
        self.spark = spark
        self.output = resolve_output_folder(spark, output)
        self.checkpoint = checkpoint or f"{self.output}/checkpoint"
        self._files = FileSystem(spark, self.checkpoint)
        self._progress = f"{self.checkpoint}/query"
        self._ended = f"{self.checkpoint}/ended"
        self._ended_at_once = f"{self._ended}/with-first-batch"
        if self.is_first_run:
            self._require_unused_output()
        self.quarantine = self.table(
            "quarantine", "feed string, seq bigint, raw string, reject_reason string"
        )
        self._followed: list[Column] = []
        self._measured: Sequence = ()

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the job's streaming DataFrame from one stream per entry in ``feeds``."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process the accepted rows of one micro-batch and write the results."""

    @property
    def is_first_run(self) -> bool:
        """Whether the job has never been started with this checkpoint."""
        return not self._files.exists(self._progress)

    def table(self, name: str, schema: str, partition_by: Sequence[str] = ()) -> Table:
        """Return a table in the job's output directory."""
        return Table(self.spark, f"{self.output}/{name}", schema, partition_by)

    def state(self, name: str, schema: str) -> Table:
        """Return a state table that persists rows across batches."""
        return StateTable(self.spark, f"{self.checkpoint}/state/{name}", schema)

    def record(self, name: str) -> MetadataStore:
        """Return a metadata store that persists a few values across batches."""
        return MetadataStore(self.spark, f"{self.checkpoint}/state/{name}")

    def greatest(self, column: Column) -> Callable[[], Any]:
        """Return a getter for the maximum of ``column`` over the current batch's accepted rows.

        Call this before the job starts. A single pass computes all registered maxima and validates
        the ordering. Maxima are not computed for the end-of-input batch.
        """
        index = len(self._followed)
        self._followed.append(column)
        return lambda: self._measured[index]

    def last_batch(self, prepared: DataFrame) -> DataFrame:
        """Return the end-of-input batch, which is empty for most jobs."""
        return self.spark.createDataFrame([], prepared.schema).limit(0)

    def open_feeds(self, data_dir: str, trigger: TriggerConfig) -> list[DataFrame]:
        """Open the job's ``feeds`` in ``data_dir`` as streams."""
        return [
            stream_feed(self.spark, data_dir, feed, trigger.files_per_batch)
            for feed in self.feeds
        ]

    def start(
        self, streams: Sequence[DataFrame], trigger: TriggerConfig
    ) -> StreamingQuery:
        """Start the job in the background, on any streams that have the columns of its feeds."""
        return self._start(self.prepare(*streams), trigger)

    def run_on(
        self, streams: Sequence[DataFrame], trigger: TriggerConfig = AVAILABLE_NOW
    ) -> Self:
        """Run the job until it completes or is interrupted."""
        prepared = self.prepare(*streams)
        needs_flush = self.holds_rows_back and trigger.input_ends
        if (
            needs_flush
            and self.may_end_at_once
            and self.is_first_run
            and trigger.files_per_batch is None
        ):
            # The first batch is also the last, so nothing needs to be buffered.
            self._files.make_folder(self._ended_at_once)
        await_queries([self._start(prepared, trigger)])
        if needs_flush and not self._files.exists(self._ended_at_once):
            self._files.make_folder(self._ended)
            self.process(
                self.last_batch(prepared).drop("raw", "reject_reason"), END_OF_INPUT
            )
        return self

    def run(self, data_dir: str, trigger: TriggerConfig = AVAILABLE_NOW) -> Self:
        """Run the job on the feeds in ``data_dir``."""
        return self.run_on(self.open_feeds(data_dir, trigger), trigger)

    def _require_unused_output(self) -> None:
        """Raise if a non-shared output table already has commits.

        A new checkpoint restarts batch ids at 0, so such a table would treat new batches as replays.
        """
        for name in FileSystem(self.spark, self.output).names_in(self.output):
            table = CommitFolder(self.spark, f"{self.output}/{name}")
            if name not in self.shared_tables and table.commits():
                raise ValueError(
                    f"{table.path} belongs to another job or another checkpoint"
                )

    def _measure(self, df: DataFrame, batch_id: int) -> None:
        def sort_key_ranges(feed: str) -> Column:
            feed_filter = f"feed = '{feed}'" if "feed" in df.columns else "true"
            sort_keys = (
                F.expr(f"if({feed_filter}, {sort_expr}, NULL)")
                for sort_expr in self.orders
            )
            return F.array(*(F.array(F.min(key), F.max(key)) for key in sort_keys))

        is_accepted = (
            F.isnull("reject_reason") if "reject_reason" in df.columns else F.lit(True)
        )
        agg_exprs = [F.max(F.when(is_accepted, column)) for column in self._followed]
        agg_exprs += map(sort_key_ranges, self.feeds if self.orders else ())
        if agg_exprs:
            self._measured = df.agg(*agg_exprs).first()
        if self.orders:
            self._require_order(self._measured[len(self._followed) :], batch_id)

    def _require_order(self, ranges: Sequence, batch_id: int) -> None:
        store = self.record("positions")
        positions = store.read(before=batch_id)
        for feed, feed_ranges in zip(self.feeds, ranges):
            min_keys, max_keys = zip(*feed_ranges)
            if min_keys[0] is None:
                continue
            high_water_marks = positions.get(feed)
            if high_water_marks and all(
                key <= mark for key, mark in zip(min_keys, high_water_marks)
            ):
                raise RuntimeError(
                    f"{feed} goes back to seq {min_keys[0][0]} after {high_water_marks[0][0]}; its files must "
                    "appear in the order of their rows, or be read together from a new checkpoint"
                )
            positions[feed] = list(map(max, max_keys, high_water_marks or max_keys))
        store.write(positions, batch_id)

    def _start(self, prepared: DataFrame, trigger: TriggerConfig) -> StreamingQuery:
        self._files.make_folder(self._progress)
        writer = prepared.writeStream.outputMode(self.output_mode).foreachBatch(
            self._on_batch
        )
        return trigger.start(writer, self._progress)

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id == 0 and self._files.exists(self._ended_at_once):
            batch_id = END_OF_INPUT
        elif self._files.exists(self._ended):
            raise RuntimeError(
                "new rows came after the end of the input; see Pace.more_to_come"
            )
        with cached(batch) as df:
            if self.output_mode != "append":
                # Spark's state store advances only if the batch is consumed, even on a replay.
                df.count()
            if batch_id != END_OF_INPUT:
                self._measure(df, batch_id)
            if "reject_reason" in df.columns:
                self.quarantine.append(df.filter("reject_reason IS NOT NULL"), batch_id)
                df = accepted(df)
            self.process(df, batch_id)


def run_jobs(
    trigger: TriggerConfig, *jobs: tuple[StreamJob, Sequence[DataFrame]]
) -> None:
    """Run several jobs, each on its own streams. A job may read the output of earlier ones.

    Jobs run concurrently with a processing-time trigger, and sequentially otherwise.
    """
    if trigger.every is None:
        for job, streams in jobs:
            job.run_on(streams, trigger)
    else:
        await_queries(job.start(streams, trigger) for job, streams in jobs)
