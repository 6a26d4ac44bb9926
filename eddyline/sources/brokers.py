"""Message brokers: Kafka, and a file-based broker with the same schema for replay and testing."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.functions.times import epoch_micros, time_literal

StartPosition = Literal["oldest", "newest"]

RECORD_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
STARTING_OFFSETS = {"oldest": "earliest", "newest": "latest"}


class Broker(Protocol):
    """Interface for subscribing and publishing to topics."""

    def subscribe(
        self, spark: SparkSession, topics: Sequence[str], whole: bool = False
    ) -> DataFrame:
        """Return a single stream of records from ``topics``, with the ``RECORD_SCHEMA`` columns.

        Reading begins at the broker's configured start position, or at the earliest record if
        ``whole`` is true.
        """

    def publish(self, messages: DataFrame) -> None:
        """Publish rows of ``topic``, ``key`` and ``value`` with at-least-once delivery."""


@dataclass(frozen=True)
class KafkaBroker:
    """A Kafka-backed broker. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath.

    ``start`` applies to the first run only; later runs resume from their checkpoint.
    """

    servers: str
    start: StartPosition = "newest"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def connection(self) -> dict[str, str]:
        """Return the connection options shared by readers and writers."""
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def subscribe(
        self, spark: SparkSession, topics: Sequence[str], whole: bool = False
    ) -> DataFrame:
        return spark.readStream.load(
            format="kafka",
            subscribe=",".join(topics),
            startingOffsets=STARTING_OFFSETS["oldest" if whole else self.start],
            **self.connection(),
        )

    def publish(self, messages: DataFrame) -> None:
        messages.write.save(format="kafka", mode="append", **self.connection())


@dataclass(frozen=True)
class FolderBroker:
    """A file-based broker that reads Parquet records from ``incoming`` and writes to ``outgoing``.

    Subscriptions start at timestamp ``since`` (inclusive), or at the earliest record if unset.
    """

    incoming: str
    outgoing: str
    since: datetime | None = None

    def subscribe(
        self, spark: SparkSession, topics: Sequence[str], whole: bool = False
    ) -> DataFrame:
        records = spark.readStream.schema(RECORD_SCHEMA).parquet(self.incoming)
        if self.since and not whole:
            records = records.filter(
                F.col("timestamp") >= time_literal(epoch_micros(self.since))
            )
        return records.filter(F.col("topic").isin(*topics))

    def publish(self, messages: DataFrame) -> None:
        messages.write.parquet(self.outgoing, mode="append")
