"""Ingest and relay jobs between a message broker and the directories that all other jobs use."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.operators.running import with_running_aggregates, running_count
from eddyline.session import materialize
from eddyline.sinks.fan_out import run_parallel_writes
from eddyline.sinks.topics import (
    FLIGHTS_TO_SCORE,
    FLIGHTS_TO_TRAIN,
    MODELS,
    SENSORS,
    TRANSACTIONS,
)
from eddyline.sources.brokers import Broker
from eddyline.sources.decode import CITY_TOPICS
from eddyline.sources.feeds import SCHEMAS
from eddyline.streaming.job import StreamJob

TOPICS_BY_FEED = {
    "city_messages": CITY_TOPICS,
    "transfer_messages": (TRANSACTIONS,),
    "point_messages": (SENSORS,),
    "flight_messages": (FLIGHTS_TO_SCORE,),
    f"{FLIGHTS_TO_TRAIN}/flight_messages": (FLIGHTS_TO_TRAIN,),
    "model_changes": (MODELS,),
}
EVENT_TOPICS = [
    topic for topics in TOPICS_BY_FEED.values() for topic in topics if topic != MODELS
]


class BrokerIngest(StreamJob):
    """Ingests broker records as feeds, so any job can use the output as its data directory.

    A broker orders records only within a partition. This job assigns a global ``seq``, ordered by
    batch, then by broker timestamp, topic, partition and offset. Training flights are written to a
    separate, nested data directory named after their topic.
    """

    def __init__(
        self, spark: SparkSession, output: str | None, checkpoint: str | None = None
    ):
        super().__init__(spark, output, checkpoint)
        self.landed = {
            feed: self.table(f"{feed}.parquet", SCHEMAS[feed.rpartition("/")[2]])
            for feed in TOPICS_BY_FEED
        }
        self._last_seq = self.state("last_seq", "seq bigint")

    def subscribe(self, broker: Broker) -> list[DataFrame]:
        """Subscribe to events from the broker's start position, and to the full model history."""
        models = broker.subscribe(self.spark, [MODELS], whole=True)
        return [broker.subscribe(self.spark, EVENT_TOPICS), models]

    def prepare(self, events: DataFrame, models: DataFrame) -> DataFrame:
        return events.unionByName(models).selectExpr(
            "topic",
            "timestamp AS arrived_at",
            "xxhash64(topic) AS topic_no",
            "`partition` AS partition_no",
            "`offset` AS offset_no",
            "string(key) AS airport",
            "string(value) AS payload",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        last_seq = self._last_seq.read(before=batch_id)
        order_by = ["arrived_at", "topic_no", "partition_no", "offset_no"]
        sequenced = materialize(
            with_running_aggregates(batch, [], order_by, last_seq, seq=running_count())
        )
        max_seq = sequenced.select("seq").union(last_seq).agg(F.max("seq").alias("seq"))
        self._last_seq.replace(max_seq, batch_id)

        # Only a tombstone (null value) deletes a model. An unparseable value is an invalid model.
        weights = F.from_json("payload", "weights array<double>")["weights"]
        weights = F.when(F.isnotnull("payload"), F.coalesce(weights, F.array()))
        records = sequenced.withColumns({"line": F.col("payload"), "weights": weights})
        writes = (
            partial(
                self.landed[feed].append,
                records.filter(F.col("topic").isin(*topics)),
                batch_id,
            )
            for feed, topics in TOPICS_BY_FEED.items()
        )
        run_parallel_writes(self.spark, *writes)


class BrokerRelay(StreamJob):
    """Forwards messages published by other jobs to a broker, with at-least-once delivery."""

    def __init__(self, spark: SparkSession, output: str | None, broker: Broker):
        super().__init__(spark, output, None)
        self.broker = broker

    def prepare(self, *streams: DataFrame) -> DataFrame:
        return reduce(DataFrame.unionByName, streams)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.broker.publish(batch)
