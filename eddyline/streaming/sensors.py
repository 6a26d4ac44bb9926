"""Streaming anomaly scoring of wide-format sensor rows."""

from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from eddyline.operators.anomaly import FRAME_SIZE, drop_unscored, score_sensor_rows
from eddyline.properties import PropertiesMixin
from eddyline.sinks.console import print_rows
from eddyline.sinks.fan_out import run_parallel_writes
from eddyline.sinks.search import (
    SENSOR_INDEX,
    with_bulk_entries,
    open_bulk_table,
    document_id,
    documents,
)
from eddyline.sinks.series import (
    format_score_line,
    to_score_points,
    open_score_series_table,
)
from eddyline.sinks.servers import MAX_RETRIES, SearchServer, Sender, SeriesServer
from eddyline.sources.decode import decode_sensor_rows
from eddyline.sources.feeds import SENSOR_CELLS
from eddyline.streaming.delivery import DeliveryWriter
from eddyline.streaming.job import BY_SEQ, StreamJob
from eddyline.streaming.state import CountTrigger, RollingFrameState, open_counter_table


@dataclass(frozen=True)
class SensorSettings(PropertiesMixin):
    """Settings for the sensor job. Each sink writes to a directory unless its server URL is set.

    A sensor's readings are buffered and emitted in groups of ``slide``. With ``dry_run``, server
    requests are recorded instead of being sent.
    """

    frame_size: int = FRAME_SIZE
    slide: int = 1
    series_enabled: bool = True
    series_url: str = ""
    series_user: str = ""
    series_password: str = field(default="", repr=False)
    series_database: str = "sensors"
    search_enabled: bool = True
    search_url: str = ""
    search_user: str = ""
    search_password: str = field(default="", repr=False)
    search_index: str = SENSOR_INDEX
    search_bulk_size: int = 1
    search_retries: int = MAX_RETRIES
    print_enabled: bool = False
    dry_run: bool = False

    def __post_init__(self):
        if self.slide < 1:
            raise ValueError("slide must be at least 1")

    def series_sender(self) -> Sender | None:
        """Return a sender for the time-series server, or None if no URL is configured."""
        credentials = {"user": self.series_user, "password": self.series_password}
        server = SeriesServer(
            self.series_url, self.series_database, create=True, **credentials
        )
        return Sender(server, dry_run=self.dry_run) if self.series_url else None

    def search_sender(self) -> Sender | None:
        """Return a sender for the search server, or None if no URL is configured."""
        credentials = {"user": self.search_user, "password": self.search_password}
        server = SearchServer(self.search_url, self.search_index, **credentials)
        sender = Sender(
            server, self.search_bulk_size, self.search_retries, dry_run=self.dry_run
        )
        return sender if self.search_url else None


class SensorAnomalies(StreamJob):
    """Scores every reading once and writes the scores to the enabled sinks."""

    feeds = ("sensor_rows",)
    orders = BY_SEQ

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        checkpoint: str | None,
        settings: SensorSettings,
        series_sender: Sender | None = None,
        search_sender: Sender | None = None,
    ):
        super().__init__(spark, output, checkpoint)
        self.settings = settings
        self.scores = self.table(
            "scores",
            "seq bigint, sensor string, site string, ts timestamp, reading float, iqr double, "
            "score float, released_by bigint",
        )
        self.processed = open_counter_table(self.table, "n_processed", "sensor")
        self.series = open_score_series_table(spark, self.output)
        self.bulk = open_bulk_table(spark, self.output)
        series_sender = series_sender or settings.series_sender()
        search_sender = search_sender or settings.search_sender()
        self.series_courier = series_sender and DeliveryWriter(
            self, "series", series_sender
        )
        self.search_courier = search_sender and DeliveryWriter(
            self, "search", search_sender
        )
        self._frames = RollingFrameState(
            self, "site", "seq", SENSOR_CELLS, "float", settings.frame_size
        )
        readings_schema = ", ".join(f"{column} float" for column in SENSOR_CELLS)
        row_schema = f"seq bigint, site string, ts timestamp, {readings_schema}"
        self._slide = CountTrigger(self, row_schema, "site", settings.slide)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return decode_sensor_rows(stream).select("seq", "site", "ts", *SENSOR_CELLS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        released = self._slide.full_groups(batch, batch_id)
        history = self._frames.advance(released, batch_id)
        scored = score_sensor_rows(released, self.settings.frame_size, history)
        scored = self.scores.append_and_read(scored, batch_id)
        increments = scored.selectExpr("sensor", "1L AS n_processed")
        writes = [partial(self.processed.merge, increments, batch_id)]
        if self.settings.series_enabled:
            writes.append(partial(self._write_points, scored, batch_id))
        if self.settings.search_enabled:
            writes.append(partial(self._write_documents, scored, batch_id))
        run_parallel_writes(self.spark, *writes)
        if self.settings.print_enabled:
            print_rows(scored)

    def _write_points(self, scored: DataFrame, batch_id: int) -> None:
        points = to_score_points(drop_unscored(scored))
        if self.series_courier:
            entries = points.withColumns(
                {"entry_id": document_id(), "line": format_score_line()}
            )
            self.series_courier.deliver(entries, batch_id)
        else:
            self.series.append(points, batch_id)

    def _write_documents(self, scored: DataFrame, batch_id: int) -> None:
        entries = with_bulk_entries(documents(scored, self.settings.search_index))
        if self.search_courier:
            self.search_courier.deliver(
                entries.withColumnRenamed("doc_id", "entry_id"), batch_id
            )
        else:
            self.bulk.append(entries, batch_id)
