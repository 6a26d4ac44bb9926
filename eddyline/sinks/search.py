"""Convert sensor readings to documents for a search index's bulk API."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.sinks.tables import Table

SENSOR_INDEX = "sensor-all"


def document_id() -> Column:
    """Build a deterministic document ID from the reading so that reindexing is idempotent."""
    return F.concat_ws(":", "sensor", "seq")


def documents(scored_readings: DataFrame, index: str = SENSOR_INDEX) -> DataFrame:
    """Serialize each reading to a JSON ``document``, including null fields."""
    body = F.expr("struct(epoch_ms AS timestamp, sensor, reading AS value, score)")
    return scored_readings.select(
        "seq",
        "sensor",
        F.lit(index).alias("index_name"),
        document_id().alias("doc_id"),
        F.unix_millis("ts").alias("epoch_ms"),
        "reading",
        "score",
    ).withColumn("document", F.to_json(body, {"ignoreNullFields": "false"}))


def with_bulk_entries(docs: DataFrame) -> DataFrame:
    """Combine the action and document into ``line`` so they are never split across files."""
    action = F.to_json(
        F.expr("struct(struct(index_name AS _index, doc_id AS _id) AS index)")
    )
    return docs.withColumn("line", F.concat_ws("\n", action, "document"))


def open_bulk_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the text table of bulk entries, partitioned by index name."""
    return Table(
        spark,
        f"{output_dir}/bulk",
        "line string, index_name string",
        ["index_name"],
        "text",
    )


def parse_bulk_requests(requests: DataFrame) -> DataFrame:
    """Parse recorded bulk requests into documents, each with its reading's ``seq``."""
    document_schema = "timestamp bigint, sensor string, value float, score float"
    return (
        requests.filter(F.col("url").endswith("/_bulk"))
        .select(
            "request_id", F.explode(F.split("body", '\n(?=[{]"index")')).alias("entry")
        )
        .select(
            "request_id",
            F.get_json_object(F.substring_index("entry", "\n", 1), "$.index._id").alias(
                "id"
            ),
            F.from_json(F.split("entry", "\n")[1], document_schema).alias("document"),
        )
        .selectExpr(
            "request_id", "bigint(substring_index(id, ':', -1)) AS seq", "document.*"
        )
        .withColumnsRenamed({"timestamp": "epoch_ms", "value": "reading"})
    )
