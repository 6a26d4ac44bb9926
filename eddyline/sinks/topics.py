"""File-backed topics, stored as a single message table partitioned by topic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.sinks.tables import Table

# Topic names.
TRANSACTIONS = "transactions"
FRAUDS = "frauds"
SENSORS = "sensors"
FLIGHTS_TO_SCORE = "raw-airline-data"
FLIGHTS_TO_TRAIN = "ml-data-input"
PREDICTIONS = "predictions"
MODELS = "onlineRegression-by-airport"

MESSAGE_SCHEMA = "key string, value string"


def to_messages(df: DataFrame, topic: str, key: Column, value: Column) -> DataFrame:
    """Convert ``df`` to the message schema expected by :class:`Topics` and Spark's Kafka sink."""
    return df.select(
        key.alias("key"), value.alias("value"), F.lit(topic).alias("topic")
    )


class Topics(Table):
    """A table of a job's published messages, stored under ``<output>/topics``."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(
            spark, f"{output}/topics", f"{MESSAGE_SCHEMA}, topic string", ["topic"]
        )

    def subscribe(self, topic: str) -> DataFrame:
        """Stream ``topic`` from its earliest message, reading only committed messages."""
        path_glob = f"{self.path}/commit=*/topic={topic}"
        stream_df = self.spark.readStream.schema(MESSAGE_SCHEMA).parquet(path_glob)
        return stream_df.withColumn("topic", F.lit(topic))
