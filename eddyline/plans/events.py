"""Event-time ordering and lateness analysis for out-of-order feeds."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.functions.render import EVENT, render
from eddyline.functions.times import SECOND
from eddyline.operators.lateness import (
    drop_late,
    flag_late,
    lag_quantiles,
    with_max_event_time,
)
from eddyline.operators.running import with_running_aggregates, running_count
from eddyline.session import materialize
from eddyline.sources.decode import read_accepted
from eddyline.sources.feeds import read_feed
from eddyline.streaming.events import OrderedFeed, Sink
from eddyline.streaming.job import AVAILABLE_NOW, TriggerConfig

FEED_DELAY = 30 * SECOND


def _read_events_with_max_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_max_event_time(read_feed(spark, data_dir, "feed_events"), "event_time")


def ordered_feed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    delay: timedelta = FEED_DELAY,
    sink: Sink = "table",
) -> DataFrame:
    """Sort an out-of-order stream by event time within each key.

    Events are buffered for the watermark ``delay``; later arrivals are dropped. Files do not
    preserve row order, so ``emit_no`` records the output order per key.
    """
    return (
        OrderedFeed(spark, output, checkpoint, delay, sink)
        .run(data_dir, pace)
        .events.read()
    )


def flag_late_events(
    spark: SparkSession, data_dir: str, delay: timedelta = FEED_DELAY
) -> DataFrame:
    """Add the watermark at arrival to each stored event and flag those the streaming job drops."""
    return flag_late(
        _read_events_with_max_time(spark, data_dir), "event_time", delay
    ).drop("newest_ts")


def event_time_reorder(
    spark: SparkSession, data_dir: str, delay: timedelta = FEED_DELAY
) -> DataFrame:
    """Rebuild the ordered feed from stored events, with arrival and output positions per key."""
    on_time_events = materialize(
        drop_late(_read_events_with_max_time(spark, data_dir), "event_time", delay)
    )
    with_emit_no = with_running_aggregates(
        on_time_events, ["event_key"], ["event_time", "seq"], emit_no=running_count()
    )
    with_arrival_no = with_running_aggregates(
        materialize(with_emit_no), ["event_key"], ["seq"], arrival_no=running_count()
    )
    return with_arrival_no.withColumn(
        "event_text", render(EVENT, epoch_ms=F.unix_millis("event_time"))
    )


def lateness_quantiles_approx(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (50, 90, 95, 97, 99)
) -> DataFrame:
    """Estimate lateness percentiles for each event-time feed, for tuning its watermark delay."""
    feeds = {
        "transfer_messages": (read_accepted, "ts"),
        "point_messages": (read_accepted, "ts"),
        "feed_events": (read_feed, "event_time"),
    }
    quantile_dfs = (
        lag_quantiles(reader(spark, data_dir, feed), time_col, percents).withColumn(
            "feed", F.lit(feed)
        )
        for feed, (reader, time_col) in feeds.items()
    )
    return reduce(DataFrame.union, quantile_dfs).select(
        "feed", "percent", "n_rows", "lag_ms"
    )
