"""Money laundering detection on transfers with event timestamps."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.functions.times import utc_date
from eddyline.operators import pair_windows
from eddyline.operators.pair_windows import (
    ALERT_THRESHOLD,
    ALERT_WINDOWS,
    PAIR,
    PAIR_WINDOW,
    Sliding,
)
from eddyline.session import materialize, resolve_output_folder
from eddyline.sinks.tables import store
from eddyline.sinks.topics import FRAUDS
from eddyline.sources.decode import read_accepted
from eddyline.streaming.job import AVAILABLE_NOW, TriggerConfig, run_jobs
from eddyline.streaming.transfers import MessageCount, OrderViolations, WindowedAlerts
from eddyline.streaming.watermarked import WatermarkedSums


def _read_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_accepted(spark, data_dir, "transfer_messages")


def windowed_laundering_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    threshold: int = ALERT_THRESHOLD,
    windows: Sliding = ALERT_WINDOWS,
) -> DataFrame:
    """Stream transfers and alert when an account pair's window total exceeds the threshold.

    This detects structuring, where a large sum is split into small transfers. A window closes, and
    its alerts are published to the ``frauds`` topic, as soon as any transfer's event time is at or
    after the window end. Transfers that arrive later are excluded from that window.
    """
    job = WindowedAlerts(spark, output, checkpoint, threshold, windows)
    return job.run(data_dir, pace).alerts.read()


def watermarked_laundering_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    threshold: int = ALERT_THRESHOLD,
    windows: Sliding = ALERT_WINDOWS,
    delay: timedelta = timedelta(0),
) -> DataFrame:
    """Stream windowed alerts using Spark's native watermark, which needs no arrival ordering.

    The alerts do not list their contributing transfers.
    """
    job = WatermarkedSums(
        spark,
        output,
        checkpoint,
        windows,
        delay,
        feed="transfer_messages",
        keys="origin bigint, target bigint",
        value="amount bigint",
        count="n_transfers",
        threshold=threshold,
    )
    return job.run(data_dir, pace).sums.read()


def alert_count(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Run the alert job, and count its messages with a second job that consumes their topic."""
    output = resolve_output_folder(spark, output)
    publisher = WindowedAlerts(spark, f"{output}/publisher")
    consumer = MessageCount(spark, f"{output}/consumer", None)
    run_jobs(
        pace,
        (publisher, publisher.open_feeds(data_dir, pace)),
        (consumer, [publisher.topics.subscribe(FRAUDS)]),
    )
    return consumer.count.read().agg(
        F.zeroifnull(F.max("n_messages")).alias("n_alerts")
    )


def ascending_order_violations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    windows: Sliding = ALERT_WINDOWS,
) -> DataFrame:
    """Report streamed transfers that violate the event-time order the alert job relies on."""
    return (
        OrderViolations(spark, output, checkpoint, windows)
        .run(data_dir, pace)
        .violations.read()
    )


def sliding_pair_totals(
    spark: SparkSession, data_dir: str, windows: Sliding = ALERT_WINDOWS
) -> DataFrame:
    """Sum all historical transfers, including late ones, per account pair and sliding window."""
    return pair_windows.window_totals(_read_transfers(spark, data_dir), windows).drop(
        "largest_amount"
    )


def laundering_alert_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: int = ALERT_THRESHOLD,
    windows: Sliding = ALERT_WINDOWS,
) -> DataFrame:
    """Backfill all historical alerts and write them with their transfers, partitioned by date."""
    transfers = materialize(
        _read_transfers(spark, data_dir).select("seq", "ts", *PAIR, "amount")
    )
    alerts = pair_windows.over_threshold(
        pair_windows.window_totals(transfers, windows), threshold
    )
    with_transfers = pair_windows.alerts_with_transfers(transfers, alerts, windows)
    with_date = with_transfers.withColumn("window_date", utc_date("window_start"))
    table_path = f"{resolve_output_folder(spark, output)}/alerts"
    return store(with_date, table_path, ["window_date"]).drop("window_date")


def split_transfer_alerts(
    spark: SparkSession,
    data_dir: str,
    threshold: int = ALERT_THRESHOLD,
    windows: Sliding = ALERT_WINDOWS,
) -> DataFrame:
    """Return alerts where the window total exceeds the threshold but no single transfer does."""
    totals = pair_windows.window_totals(_read_transfers(spark, data_dir), windows)
    alerts = pair_windows.over_threshold(totals, threshold)
    structuring_alerts = alerts.filter(F.col("largest_amount") <= threshold)
    return structuring_alerts.select(
        *PAIR_WINDOW, "total", "n_transfers", "largest_amount"
    )


def laundering_episodes(
    spark: SparkSession,
    data_dir: str,
    threshold: int = ALERT_THRESHOLD,
    windows: Sliding = ALERT_WINDOWS,
) -> DataFrame:
    """Merge each account pair's overlapping alerts into episodes to avoid duplicate reviews."""
    return pair_windows.episodes(_read_transfers(spark, data_dir), windows, threshold)


def alerts_missed_by_lateness(
    spark: SparkSession,
    data_dir: str,
    threshold: int = ALERT_THRESHOLD,
    windows: Sliding = ALERT_WINDOWS,
) -> DataFrame:
    """Return the windows where the streaming alerts differ from a full-history recomputation."""
    return pair_windows.lateness_verdicts(
        _read_transfers(spark, data_dir), windows, threshold
    )
