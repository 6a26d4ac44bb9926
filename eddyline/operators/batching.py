"""Split each airport's flights into training batches."""

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddyline.functions.times import SECOND, floor_time, shift
from eddyline.operators.running import with_running_aggregates, running_count

# A buffer is flushed at a tick if it holds at least this many flights.
MIN_FLIGHTS = 100
TICK = 10 * SECOND


def with_run_number(flights: DataFrame, size: int, output_column: str) -> DataFrame:
    """Add ``output_column``, numbering each airport's consecutive ``size``-flight groups from 1."""
    numbered = with_running_aggregates(
        flights, ["airport"], ["seq"], **{output_column: running_count()}
    )
    return numbered.withColumn(
        output_column, F.expr(f"({output_column} - 1) DIV {size} + 1")
    )


def with_tick(flights: DataFrame, interval: timedelta) -> DataFrame:
    """Add ``tick_ts``, the first tick strictly after each flight's arrival."""
    return flights.withColumn(
        "tick_ts", shift(floor_time("arrived_at", interval), interval)
    )


def plan_batches(flights: DataFrame, min_flights: int) -> DataFrame:
    """Assign a ``batch_no`` per airport and tick; ``fills`` flags ticks that complete a batch.

    A batch ends at the first tick where it reaches ``min_flights``, so assignment is sequential.
    It iterates over sorted per-tick counts rather than individual flights.
    """
    counts = flights.groupBy("airport", "tick_ts").count()

    def assign_batch_numbers(
        chunks: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_airport = None
        batch_no = 1
        buffered_count = 0
        for chunk in chunks:
            batch_numbers, full_flags = [], []
            for airport, count in zip(
                chunk["airport"].to_pylist(), chunk["count"].to_pylist()
            ):
                if airport != current_airport:
                    current_airport = airport
                    batch_no = 1
                    buffered_count = 0
                elif buffered_count >= min_flights:
                    batch_no, buffered_count = batch_no + 1, 0
                buffered_count += count
                batch_numbers.append(batch_no)
                full_flags.append(buffered_count >= min_flights)
            numbered = chunk.drop_columns("count").append_column(
                "batch_no", pa.array(batch_numbers)
            )
            yield numbered.append_column("fills", pa.array(full_flags))

    sorted_counts = counts.repartition("airport").sortWithinPartitions(
        "airport", "tick_ts"
    )
    return sorted_counts.mapInArrow(
        assign_batch_numbers,
        "airport string, tick_ts timestamp, batch_no bigint, fills boolean",
    )
