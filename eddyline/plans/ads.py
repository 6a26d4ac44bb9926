"""Deduplication and statistics jobs for crawled car ads."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.functions.render import AD, render
from eddyline.functions.times import DAY
from eddyline.operators import dedup
from eddyline.operators.dedup import CAR_KEY_COLUMNS
from eddyline.session import resolve_output_folder
from eddyline.sinks.catalog import CarCatalog
from eddyline.sources.decode import AD_COLUMNS, read_accepted
from eddyline.sources.feeds import read_feed
from eddyline.streaming.ads import AdSplitter, AdTagger, ExpiringAdDedup
from eddyline.streaming.job import AVAILABLE_NOW, TriggerConfig


def _read_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_accepted(spark, data_dir, "ad_lines")


def dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stored ads, keeping the first ad for each car."""
    return dedup.keep_first(
        _read_ads(spark, data_dir).select("seq", *AD_COLUMNS.values()), CAR_KEY_COLUMNS
    )


def duplicates_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a report line for each duplicate ad, with the ``seq`` of that car's first ad."""
    fields_template = ", ".join(
        f"{field}={{{column}}}" for field, column in AD_COLUMNS.items()
    )
    ad_text = render(AD.format(fields=fields_template)).alias("ad_text")
    return dedup.find_duplicates(_read_ads(spark, data_dir), CAR_KEY_COLUMNS).select(
        "seq", "first_seq", ad_text
    )


def unique_ad_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean mileage and price per make and model, after deduplicating ads by car."""
    cars_df = dedup.merge_catalog_entries(
        dedup.to_catalog_entries(_read_ads(spark, data_dir))
    )
    return cars_df.groupBy("make", "model").agg(
        F.count("*").alias("n_unique"),
        F.sum(F.col("n_ads") - 1).alias("n_duplicates"),
        F.avg("mileage").alias("avg_mileage"),
        F.avg("price").alias("avg_price"),
    )


def ad_catalog_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days_per_increment: int = 7,
) -> DataFrame:
    """Incrementally merge ads into the stored car catalog, ``days_per_increment`` days at a time.

    Days already merged by a previous run are skipped.
    """
    catalog = CarCatalog(spark, f"{resolve_output_folder(spark, output)}/catalog")
    catalog.load(read_feed(spark, data_dir, "ad_lines"), days_per_increment)
    return catalog.read().drop("days")


def ad_dedup_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Split the ad stream into unique and duplicate ads, and report counts and means."""
    return AdSplitter(spark, output, checkpoint).run(data_dir, pace).report()


def stream_ad_dedup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Tag each streamed ad as new or duplicate. The deduplication state never expires."""
    return AdTagger(spark, output, checkpoint).run(data_dir, pace).tagged.read()


def ad_dedup_with_expiry(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    expiry: timedelta = 7 * DAY,
) -> DataFrame:
    """Deduplicate the ad stream with bounded state. A car is treated as new after ``expiry``."""
    return (
        ExpiringAdDedup(spark, output, checkpoint, expiry)
        .run(data_dir, pace)
        .kept.read()
    )
