"""Streaming deduplication of car ads."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.functions.parsing import number
from eddyline.operators.dedup import deduplicate_with_ttl, with_car_key
from eddyline.operators.running import key_total, running_count
from eddyline.sources.decode import AD_COLUMNS, decode_ads
from eddyline.streaming.job import (
    BY_ARRIVAL,
    BY_SEQ,
    StreamJob,
    select_with_quarantine_columns,
)
from eddyline.streaming.state import ExpiringState, LifetimeAggregates

FEED = "ad_lines"


def _decode_ad_stream(stream: DataFrame, *columns: str) -> DataFrame:
    return select_with_quarantine_columns(
        with_car_key(decode_ads(stream)), FEED, "car", *columns
    )


class AdSplitter(StreamJob):
    """Writes each car's first ad under ``kind=unique``, later ones under ``kind=duplicates``."""

    feeds = (FEED,)
    orders = BY_SEQ
    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str | None, checkpoint: str | None):
        super().__init__(spark, output, checkpoint)
        ad_schema = ", ".join(
            ["seq bigint", *(f"{name} string" for name in AD_COLUMNS.values())]
        )
        self.ads = self.table(
            "ads", f"{ad_schema}, first_seq bigint, kind string", ["kind"]
        )
        self._cars = LifetimeAggregates(["car"], first_seq=F.min("seq"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self._cars.attach(_decode_ad_stream(stream, *AD_COLUMNS.values()))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        kind = F.expr("if(seq = first_seq, 'unique', 'duplicates')")
        self.ads.append(self._cars.looked_up(batch).withColumn("kind", kind), batch_id)

    def report(self) -> DataFrame:
        """Return one row of counts and means, computed from the outputs so it always matches them."""
        unique_ad_exprs = (
            f"if(kind = 'unique', {name}, NULL) AS {name}"
            for name in ("mileage", "price")
        )
        rejected = self.quarantine.read().selectExpr("'rejected'", "NULL", "NULL")
        lines = self.ads.read().selectExpr("kind", *unique_ad_exprs).union(rejected)
        kinds = ("rejected", "unique", "duplicates")
        return lines.agg(
            F.count("*").alias("n_lines"),
            *(F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in kinds),
            F.avg(number(F.col("mileage"))).alias("avg_mileage"),
            F.avg(number(F.col("price"))).alias("avg_price"),
        )


class AdTagger(StreamJob):
    """Tags each ad with the ``seq`` of its car's first ad and a running count of that car's ads."""

    feeds = (FEED,)
    orders = BY_SEQ
    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str | None, checkpoint: str | None):
        super().__init__(spark, output, checkpoint)
        self.tagged = self.table(
            "tagged",
            "seq bigint, unique_id string, first_seq bigint, sighting_no bigint, "
            "is_duplicate boolean",
        )
        self._cars = LifetimeAggregates(
            ["car"], first_seq=F.min("seq"), after_batch=F.count("*")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self._cars.attach(_decode_ad_stream(stream, "unique_id"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        ads = self._cars.spread(
            batch, of_batch=key_total(F.lit(1)), so_far=running_count()
        )
        tag_exprs = [
            "after_batch - of_batch + so_far AS sighting_no",
            "seq != first_seq AS is_duplicate",
        ]
        self.tagged.append(ads.selectExpr("*", *tag_exprs), batch_id)


class ExpiringAdDedup(StreamJob):
    """Deduplicates ads by car, with a state TTL of ``expiry`` from the car's last retained ad."""

    feeds = (FEED,)
    orders = BY_ARRIVAL

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        checkpoint: str | None,
        expiry: timedelta,
    ):
        super().__init__(spark, output, checkpoint)
        self.expiry = expiry
        self.kept = self.table(
            "kept", "seq bigint, arrived_at timestamp, unique_id string"
        )
        state_schema = "car string, arrived_at timestamp, seq bigint"
        self.live_cars = ExpiringState(
            self, state_schema, ["car"], "arrived_at", expiry
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _decode_ad_stream(stream, "arrived_at", "unique_id")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        deduped = deduplicate_with_ttl(
            batch, self.live_cars.read(batch_id, keys_of=batch), self.expiry
        )
        self.live_cars.remember(deduped, batch_id)
        self.kept.append(deduped, batch_id)
