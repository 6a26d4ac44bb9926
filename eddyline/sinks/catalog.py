"""Persistent catalog of deduplicated cars."""

from datetime import UTC, date, datetime, time
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.functions.times import DAY, utc_date
from eddyline.operators.dedup import CAR_KEY_COLUMNS, to_catalog_entries
from eddyline.sinks.tables import Table, build_merge_table, merged
from eddyline.sources.decode import accepted, decode_ads

SCHEMA = (
    f"first_seq bigint, {', '.join(f'{name} string' for name in CAR_KEY_COLUMNS)}, unique_id string, "
    "mileage double, price double, last_seq bigint, n_ads bigint, "
    "days array<struct<day: date, last_seq: bigint>>"
)
MERGE_RULES = {
    "first_seq": "min",
    **dict.fromkeys(["unique_id", "mileage", "price"], "min_by first_seq"),
    "last_seq": "max",
    "n_ads": "sum",
}


class CarCatalog:
    """Catalog with one entry per car, loaded incrementally by UTC day in any order.

    Each entry lists the days on which the car was seen, with the last loaded ``seq`` as each day's
    high-water mark. Load progress is therefore committed atomically with the counts and stays
    consistent after an interruption. A partially loaded day resumes from its high-water mark.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._entries = build_merge_table(
            Table(spark, path, SCHEMA), CAR_KEY_COLUMNS, **MERGE_RULES, days="union"
        )

    def read(self) -> DataFrame:
        """Return one row per car."""
        return self._entries.read().select(*self._entries.table.schema.names)

    def unfinished_days(self, raw_ads: DataFrame) -> list[tuple[date, int]]:
        """Return sorted (day, starting ``seq``) pairs for the days with unloaded ads."""
        loaded = self._entries.table.read().select(F.inline("days"))
        loaded = loaded.groupBy("day").agg(F.max("last_seq").alias("loaded"))
        source_ranges = raw_ads.groupBy(utc_date("arrived_at").alias("day")).agg(
            F.min("seq").alias("first"), F.max("seq").alias("last")
        )
        days = source_ranges.join(loaded, "day", "left").filter(
            "loaded IS NULL OR last > loaded"
        )
        return sorted(
            map(tuple, days.selectExpr("day", "coalesce(loaded + 1, first)").collect())
        )

    def load(self, raw_ads: DataFrame, days_per_batch: int = 7) -> None:
        """Upsert new ads into the catalog, with one commit per batch of days."""
        for batch in batched(self.unfinished_days(raw_ads), days_per_batch):
            days, start_seqs = map(list, zip(*batch))
            first_day, last_day = (
                datetime.combine(day, time(), UTC) for day in (days[0], days[-1])
            )
            # The range predicate lets the scan skip files from other days.
            in_range = (F.col("arrived_at") >= first_day) & (
                F.col("arrived_at") < last_day + DAY
            )
            day = utc_date("arrived_at").alias("day")
            is_new = (
                F.col("seq") >= F.map_from_arrays(F.lit(days), F.lit(start_seqs))[day]
            )
            ads = accepted(decode_ads(raw_ads.filter(in_range & is_new)))
            daily_df = merged(
                to_catalog_entries(ads, day), [*CAR_KEY_COLUMNS, "day"], MERGE_RULES
            )
            self._entries.merge(
                daily_df.withColumn("days", F.array(F.struct("day", "last_seq")))
            )
