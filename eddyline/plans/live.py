"""Jobs that integrate with external systems: message broker, time-series and search servers."""

from dataclasses import dataclass, field, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.properties import PropertiesMixin
from eddyline.session import resolve_output_folder
from eddyline.sinks.search import SENSOR_INDEX
from eddyline.sinks.series import SENSORS, SUMMED_SENSORS, parse_write_requests
from eddyline.sinks.servers import SearchServer, Sender, SeriesServer
from eddyline.sinks.topics import FLIGHTS_TO_TRAIN, FRAUDS, MODELS, PREDICTIONS
from eddyline.sources.brokers import Broker, KafkaBroker, StartPosition
from eddyline.streaming.broker import BrokerIngest, BrokerRelay
from eddyline.streaming.cities import CityDelivery, RunningAlerts
from eddyline.streaming.flights import ChangelogScoring, ModelTrainer
from eddyline.streaming.job import LIVE_MAX_WAIT, AVAILABLE_NOW, TriggerConfig, run_jobs
from eddyline.streaming.points import PointDelivery, SensorRollup
from eddyline.streaming.sensors import SensorAnomalies, SensorSettings
from eddyline.streaming.transfers import WindowedAlerts

LIVE = TriggerConfig(every=timedelta(milliseconds=100))


def exchange_topics(
    spark: SparkSession,
    broker: Broker,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Run the alert, rollup and prediction jobs on a broker's topics, and publish their results.

    Windowed alerts, point sums, predictions and new models are published to the broker. Alerts on
    running totals are written to text files, as they are without a broker. Scoring consumes the
    model topic from the earliest offset, so it uses models from this job and any other trainer.
    """
    output = resolve_output_folder(spark, output)
    # Files within an ingested batch are unordered, so they must be read in the same micro-batch.
    pace = replace(pace, files_per_batch=None)
    ingest = BrokerIngest(spark, f"{output}/feeds")
    records = ingest.subscribe(broker)
    ingest.run_on(records)

    window_alerts = WindowedAlerts(spark, f"{output}/window_alerts")
    running_alerts = RunningAlerts(spark, f"{output}/running_alerts")
    rollup = SensorRollup(spark, f"{output}/rollup", publish=True)
    scorer = ChangelogScoring(spark, f"{output}/predictions", None, LIVE_MAX_WAIT)
    trainer = ModelTrainer(spark, f"{output}/trainer")
    result_streams = [
        window_alerts.topics.subscribe(FRAUDS),
        rollup.topics.subscribe(SUMMED_SENSORS),
        scorer.topics.subscribe(PREDICTIONS),
        trainer.topics.subscribe(MODELS),
    ]
    jobs = (window_alerts, running_alerts, rollup, scorer)
    run_jobs(
        pace,
        (ingest, records),
        *((job, job.open_feeds(ingest.output, pace)) for job in jobs),
        (trainer, trainer.open_feeds(f"{ingest.output}/{FLIGHTS_TO_TRAIN}", pace)),
        (BrokerRelay(spark, f"{output}/relay", broker), result_streams),
    )


def deliver_to_servers(
    spark: SparkSession,
    data_dir: str,
    series_server: SeriesServer,
    search_server: SearchServer,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Send points and scores to a time-series server, and all readings to a search server.

    Requests hold up to 2,000 entries. Each micro-batch flushes all its entries without waiting for
    a full request, so they are sent within seconds of arrival. Returns the latest response for each
    entry.
    """
    output = resolve_output_folder(spark, output)
    point_job = PointDelivery(spark, f"{output}/points", None, Sender(series_server))
    sensor_job = SensorAnomalies(
        spark,
        f"{output}/sensors",
        None,
        SensorSettings(),
        Sender(series_server),
        Sender(search_server),
    )
    run_jobs(
        pace,
        *((job, job.open_feeds(data_dir, pace)) for job in (point_job, sensor_job)),
    )
    point_responses, score_responses, document_responses = (
        delivery.replies.read().select(
            F.lit(kind).alias("kind"), "entry_id", "n_attempts", "action"
        )
        for kind, delivery in (
            ("point", point_job.courier),
            ("score", sensor_job.series_courier),
            ("document", sensor_job.search_courier),
        )
    )
    return point_responses.union(score_responses).union(document_responses)


def exchange_with_kafka(
    spark: SparkSession,
    servers: str,
    output: str,
    start: StartPosition = "newest",
    pace: TriggerConfig = LIVE,
) -> None:
    """Run the alert, rollup and prediction jobs on a Kafka cluster's topics."""
    exchange_topics(spark, KafkaBroker(servers, start), output, pace)


def deliver_over_http(
    spark: SparkSession,
    data_dir: str,
    properties: str,
    output: str,
    pace: TriggerConfig = LIVE,
) -> DataFrame:
    """Send points and scores to a time-series server, and all readings to a search server.

    ``properties`` is the path to a config file in the ``sensor_anomalies`` format. It supplies both
    servers' URLs and credentials and the database name. Creates the database and index if missing.
    """
    settings = replace(SensorSettings.from_file(properties), search_index=SENSOR_INDEX)
    if settings.dry_run or not (settings.series_url and settings.search_url):
        raise ValueError(
            "the properties must name a series.url and a search.url, and no dry run"
        )
    series_server = settings.series_sender().server
    search_server = settings.search_sender().server
    return deliver_to_servers(
        spark, data_dir, series_server, search_server, output, pace
    )


@dataclass(frozen=True)
class SeriesStore(PropertiesMixin):
    """Time-series server settings, with separate databases for transfers and sensor sums."""

    url: str = "http://localhost:8086"
    user: str = ""
    password: str = field(default="", repr=False)
    transfers_database: str = "transfers"
    sums_database: str = SENSORS
    dry_run: bool = False

    def sender(self, database: str, precision: str) -> Sender:
        """Return a sender that creates ``database`` before writing to it."""
        credentials = {"user": self.user, "password": self.password}
        server = SeriesServer(self.url, database, precision, create=True, **credentials)
        return Sender(server, dry_run=self.dry_run)


def series_store_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    properties: str | None = None,
) -> DataFrame:
    """Create the time-series databases and load city transfers and one-second sums into them.

    ``properties`` is the path to a :class:`SeriesStore` config file. Without it, the job is a dry
    run. A normal run returns the latest response for each line. A dry run parses the generated
    requests and returns the point count and total per series and timestamp.
    """
    settings = (
        SeriesStore.from_file(properties) if properties else SeriesStore(dry_run=True)
    )
    output = resolve_output_folder(spark, output)
    jobs = (
        CityDelivery(
            spark,
            f"{output}/transfers",
            None,
            settings.sender(settings.transfers_database, "s"),
        ),
        SensorRollup(
            spark,
            f"{output}/sums",
            sender=settings.sender(settings.sums_database, "ms"),
        ),
    )
    run_jobs(pace, *((job, job.open_feeds(data_dir, pace)) for job in jobs))
    transfers_delivery, sums_delivery = (job.courier for job in jobs)
    if not settings.dry_run:
        return transfers_delivery.replies.read().union(sums_delivery.replies.read())
    return (
        parse_write_requests(
            transfers_delivery.requests.read().union(sums_delivery.requests.read())
        )
        .groupBy("series", "stamp", "time_unit")
        .agg(F.count("*").alias("n_points"), F.sum("value").alias("total"))
    )
