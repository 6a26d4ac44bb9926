"""State that order-sensitive jobs persist between micro-batches.

A per-key stateful processor would route all rows of a hot key through one Python task. These
helpers instead pass the stored rows to the batch operators, which split hot keys into slices.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddyline.functions.times import FOREVER, NEVER, to_micros, shift, time_literal
from eddyline.operators.dedup import keep_last
from eddyline.operators.frames import last_values
from eddyline.operators.joins import asof_join, lookup_join
from eddyline.operators.lateness import drop_late, with_max_event_time
from eddyline.operators.running import (
    RunningAggregate,
    latest,
    with_running_aggregates,
    running_count,
)
from eddyline.session import materialize
from eddyline.sinks.tables import MergeTable, Table, build_merge_table
from eddyline.sources.decode import accepted
from eddyline.streaming.job import END_OF_INPUT, StreamJob


class LifetimeAggregates:
    """Aggregates over the full history of each key, kept in Spark's state store.

    They are combined on the map side, and a batch touches only its own keys' state. In update mode
    each of those keys emits one aggregate row, which is unioned with the stream's rows.
    """

    def __init__(self, keys: Sequence[str], **aggregates: Column):
        self.keys = list(keys)
        self.aggregates = aggregates

    def attach(self, stream: DataFrame) -> DataFrame:
        """Union the decoded ``stream`` with the aggregates of its accepted rows."""
        agg_exprs = (
            aggregate.alias(name) for name, aggregate in self.aggregates.items()
        )
        lifetime_aggs = accepted(stream).groupBy(*self.keys).agg(*agg_exprs)
        return stream.unionByName(lifetime_aggs, allowMissingColumns=True)

    def looked_up(self, batch: DataFrame) -> DataFrame:
        """Like :meth:`spread`, but uses a lookup join to avoid a sort. Keys must be non-null."""
        lifetime_aggs = batch.filter("seq IS NULL").select(*self.keys, *self.aggregates)
        rows = batch.filter("seq IS NOT NULL").drop(*self.aggregates)
        return lookup_join(rows, lifetime_aggs, self.keys)

    def spread(self, batch: DataFrame, **batch_aggs: RunningAggregate) -> DataFrame:
        """Add each key's end-of-batch aggregates and the running ``batch_aggs`` to its rows."""
        lifetime_aggs = batch.filter("seq IS NULL").select(*self.keys, *self.aggregates)
        forward_fills = {name: latest(name) for name in self.aggregates}
        rows = batch.filter("seq IS NOT NULL")
        return with_running_aggregates(
            rows, self.keys, ["seq"], lifetime_aggs, **forward_fills, **batch_aggs
        )


class EventTimeClock:
    """Tracks the maximum ``time`` seen in a stream, in epoch microseconds."""

    def __init__(self, job: StreamJob, time: Column | str, name: str = "clock"):
        self._record = job.record(name)
        self._newest_in_batch = job.greatest(F.unix_micros(time))

    def read(self, before: int | None = None) -> int:
        """Return the current clock value, or its value prior to batch ``before``."""
        return self._record.read(before).get("newest_us", NEVER)

    def advance(self, batch_id: int) -> tuple[int, int]:
        """Advance the clock and return its values before and after the batch.

        At end of input the second value is ``FOREVER``, which is later than any event time.
        """
        before_us = self.read(batch_id)
        if batch_id == END_OF_INPUT:
            return before_us, FOREVER
        batch_max_us = self._newest_in_batch()
        after_us = before_us if batch_max_us is None else max(before_us, batch_max_us)
        self._record.write({"newest_us": after_us}, batch_id)
        return before_us, after_us


class ExpiringState:
    """Stores the latest row per key, expiring it once the stream's ``time`` is ``ttl`` past it."""

    def __init__(
        self,
        job: StreamJob,
        schema: str,
        keys: Sequence[str],
        time: str,
        ttl: timedelta,
    ):
        self._keys = list(keys)
        self._time = time
        self._lifetime = ttl
        self._clock = EventTimeClock(job, time)
        self.table = job.state("unexpired", schema)

    def _alive(self, rows: DataFrame, now: int) -> DataFrame:
        unexpired = rows.filter(
            F.col(self._time) > time_literal(now - to_micros(self._lifetime))
        )
        return keep_last(
            unexpired.select(*self.table.schema.names), self._keys, [self._time, "seq"]
        )

    def read(
        self, before: int | None = None, keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Return unexpired rows, optionally prior to a batch or only for keys in ``keys_of``."""
        keys = None if keys_of is None else keys_of.select(*self._keys)
        return self._alive(self.table.read(before, keys), self._clock.read(before))

    def remember(self, rows: DataFrame, batch_id: int) -> None:
        """Store ``rows``. Compaction evicts rows that have expired by the end of the batch."""
        _, now = self._clock.advance(batch_id)
        evict_expired = partial(self._alive, now=now)
        self.table.append_or_compact(evict_expired(rows), batch_id, evict_expired)


def release_due_rows(
    buffer: Table,
    new_rows: DataFrame,
    is_due: Column,
    batch_id: int,
    clock_advanced: bool,
) -> DataFrame:
    """Return the rows of ``buffer`` and ``new_rows`` that are due, and buffer the rest.

    Unless the clock has advanced, no buffered row can be due, so the buffer need not be read or
    rewritten.
    """
    rows = new_rows.selectExpr(*buffer.schema.names)
    if clock_advanced:
        rows = buffer.read(before=batch_id).union(rows)
        buffer.replace(rows.filter(~is_due), batch_id)
    else:
        buffer.append_or_compact(rows.filter(~is_due), batch_id)
    return rows.filter(is_due)


def open_counter_table(
    open_table: Callable[[str, str], Table], name: str, key: str
) -> MergeTable:
    """Open a merge table that accumulates the counter ``name`` per string ``key``."""
    return build_merge_table(
        open_table(name, f"{key} string, {name} bigint"), [key], **{name: "sum"}
    )


class CountTrigger:
    """Buffers each key's rows until ``size`` of them have arrived."""

    def __init__(self, job: StreamJob, schema: str, key: str, size: int):
        self._key, self._size = key, size
        self._waiting = job.state("waiting", schema)

    def full_groups(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows of complete groups, with each group's last ``seq`` as ``released_by``."""
        if self._size == 1:
            return batch.withColumn("released_by", F.col("seq"))
        rows = self._waiting.read(before=batch_id).unionByName(batch)
        group_window = Window.partitionBy(
            self._key, F.expr(f"(_n - 1) DIV {self._size}")
        )
        trigger_seq = F.max(F.when(F.col("_n") % self._size == 0, F.col("seq"))).over(
            group_window
        )
        numbered = with_running_aggregates(
            rows, [self._key], ["seq"], _n=running_count()
        )
        grouped = materialize(
            numbered.withColumn("released_by", trigger_seq).drop("_n")
        )
        self._waiting.replace(grouped.filter("released_by IS NULL"), batch_id)
        return grouped.filter("released_by IS NOT NULL")


class ReorderBuffer:
    """Buffers rows until the watermark reaches them, and numbers them per key by event time."""

    def __init__(
        self, job: StreamJob, schema: str, key: str, time: str, delay: timedelta
    ):
        self._key = key
        self._time = time
        self._delay = delay
        self._clock = EventTimeClock(job, time)
        self._waiting = job.state("waiting", schema)
        self._emitted = open_counter_table(job.state, "emit_no", key)

    def in_order(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Drop late rows and return those the watermark has reached, numbered by ``emit_no``."""
        key, time = self._key, self._time
        before_us, after_us = self._clock.advance(batch_id)
        on_time = drop_late(
            with_max_event_time(batch, time, time_literal(before_us)), time, self._delay
        )
        is_due = F.col(time) <= shift(time_literal(after_us), -self._delay)
        due_rows = release_due_rows(
            self._waiting, materialize(on_time), is_due, batch_id, after_us > before_us
        )
        emitted_counts = self._emitted.read(before=batch_id, keys_of=due_rows)
        self._emitted.merge(due_rows.selectExpr(key, "1L AS emit_no"), batch_id)
        return with_running_aggregates(
            due_rows, [key], [time, "seq"], emitted_counts, emit_no=running_count()
        )


class RollingFrameState:
    """Stores the last ``size - 1`` values of each series as lookback for later window frames."""

    def __init__(
        self,
        job: StreamJob,
        key: str,
        order_by: str,
        columns: Sequence[str],
        value_type: str,
        size: int,
    ):
        value_schema = ", ".join(f"{column} {value_type}" for column in columns)
        self._recent = MergeTable(
            job.state("frames", f"{key} string, {order_by} bigint, {value_schema}"),
            [key],
            lambda rows: last_values(rows, [key], [order_by], columns, size - 1),
        )

    def advance(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Merge the batch's last values into state and return the prior history of its keys."""
        history = self._recent.read(before=batch_id, keys_of=batch)
        self._recent.merge(batch, batch_id)
        return history


class ChangelogJoiner:
    """As-of joins a stream of rows to the latest change per key from one or more changelogs.

    Any stream may be read ahead of the others. A row is buffered until every changelog has passed
    its arrival time, and changes are retained until the row stream has passed theirs. Because an
    idle changelog would stall the rows, ``max_wait`` can limit how far it is assumed to lag behind
    them. ``feeds`` lists the row feed first, followed by the changelog feeds.
    """

    def __init__(
        self,
        job: StreamJob,
        feeds: Sequence[str],
        key: str,
        row_schema: str,
        value_schema: str,
        max_wait: timedelta | None,
    ):
        common_schema = f"seq bigint, {key} string, arrived_at timestamp"
        self._key, self._max_wait = key, max_wait
        self._clocks = [
            EventTimeClock(
                job,
                F.when(F.col("feed") == feed, F.col("arrived_at")),
                f"clock_{index}",
            )
            for index, feed in enumerate(feeds)
        ]
        self.waiting = job.state("waiting", f"{common_schema}, {row_schema}")
        self._changes = job.state("changes", f"{common_schema}, {value_schema}")

    def _certain_before(self, row_clock_us: int, *change_clocks_us: int) -> int:
        idle_watermark = (
            NEVER
            if self._max_wait is None
            else row_clock_us - to_micros(self._max_wait) + 1
        )
        return max(min(change_clocks_us), idle_watermark)

    def join(
        self, rows: DataFrame, changelogs: Sequence[DataFrame], batch_id: int
    ) -> DataFrame:
        """Return the rows the changelog watermark has passed, joined to their latest change."""
        clocks_before, clocks_after = zip(
            *(clock.advance(batch_id) for clock in self._clocks)
        )
        watermark = self._certain_before(*clocks_after)

        def drop_superseded(stored_changes: DataFrame) -> DataFrame:
            is_past = F.col("arrived_at") < time_literal(
                min(clocks_after[0], watermark)
            )
            latest_changes = keep_last(
                stored_changes.filter(is_past), [self._key], ["arrived_at", "seq"]
            )
            return latest_changes.union(stored_changes.filter(~is_past))

        is_due = F.col("arrived_at") < time_literal(watermark)
        due_rows = release_due_rows(
            self.waiting,
            rows,
            is_due,
            batch_id,
            watermark > self._certain_before(*clocks_before),
        )
        change_columns = self._changes.schema.names
        new_changes = reduce(
            DataFrame.union,
            (changelog.select(*change_columns) for changelog in changelogs),
        )
        all_changes = self._changes.read(batch_id, due_rows.select(self._key)).union(
            new_changes
        )
        self._changes.append_or_compact(new_changes, batch_id, drop_superseded)
        value_columns = [
            name for name in change_columns if name not in due_rows.columns
        ]
        return asof_join(
            due_rows, all_changes, [self._key], "arrived_at", value_columns
        )
