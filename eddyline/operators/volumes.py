"""Transfer volume per city and time bucket, and the dashboard series derived from it."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddyline.functions.times import SECOND, floor_time, to_micros
from eddyline.operators.running import latest, with_running_aggregates
from eddyline.session import materialize

BUCKET = 10 * SECOND
CITY_BUCKET = ["city", "bucket_start"]

# City order in the stacked chart (bottom to top), and the full names shown in the legend.
STACK_ORDER = ("London", "Moscow", "NYC", "Tokyo", "SF")
DISPLAY_NAMES = {"NYC": "New York City", "SF": "San Francisco"}


def display_name() -> Column:
    """Return the legend label for ``city``."""
    name_map = F.map_from_arrays(
        F.lit(list(DISPLAY_NAMES)), F.lit(list(DISPLAY_NAMES.values()))
    )
    return F.coalesce(F.try_element_at(name_map, "city"), "city")


def aggregate_bucket_volumes(
    transfers_df: DataFrame, bucket_size: timedelta = BUCKET
) -> DataFrame:
    """Compute ``volume`` and ``n_transfers`` per city and non-empty bucket (batch or streaming)."""
    return transfers_df.groupBy(
        "city", floor_time("ts", bucket_size).alias("bucket_start")
    ).agg(F.sum("amount").alias("volume"), F.count("*").alias("n_transfers"))


def fill_missing_buckets(
    volumes_df: DataFrame, first_us: int, last_us: int, bucket_size: timedelta
) -> DataFrame:
    """Return one row per city and bucket overlapping an inclusive range of epoch microseconds.

    ``volume`` is null for empty buckets.
    """
    bucket_us = to_micros(bucket_size)
    starts_df = volumes_df.sparkSession.range(
        first_us - first_us % bucket_us, last_us + 1, bucket_us
    )
    grid_df = starts_df.select(
        F.explode(F.lit(list(STACK_ORDER))).alias("city"),
        F.timestamp_micros("id").alias("bucket_start"),
    )
    return materialize(
        grid_df.join(volumes_df.select(*CITY_BUCKET, "volume"), CITY_BUCKET, "left")
    )


def with_forward_filled_volume(filled_df: DataFrame) -> DataFrame:
    """Add ``carried_volume``, forward-filled from the city's latest non-empty bucket."""
    return with_running_aggregates(
        filled_df, ["city"], ["bucket_start"], carried_volume=latest("volume")
    )


def with_stacked_volume(volumes_df: DataFrame) -> DataFrame:
    """Add ``stack_no`` and ``stacked_volume``, the cumulative volume per bucket in stack order."""
    stack_window = Window.partitionBy("bucket_start").orderBy("stack_no")
    stack_no = F.array_position(F.lit(list(STACK_ORDER)), F.col("city")).cast("int")
    return volumes_df.withColumn("stack_no", stack_no).withColumn(
        "stacked_volume", F.sum(F.zeroifnull("volume")).over(stack_window)
    )


def build_legend(volumes_df: DataFrame) -> DataFrame:
    """Compute each city's ``total`` and ``average`` over its ``n_buckets`` non-empty buckets."""
    return volumes_df.groupBy("city").agg(
        display_name().alias("display_name"),
        F.sum("volume").alias("total"),
        F.count("volume").alias("n_buckets"),
        F.try_divide(F.sum("volume"), F.count("volume")).alias("average"),
    )


def build_chart_data(
    volumes_df: DataFrame, first_us: int, last_us: int, bucket_size: timedelta
) -> DataFrame:
    """Build the volume chart's series and legend values for a range of epoch microseconds."""
    filled_df = fill_missing_buckets(volumes_df, first_us, last_us, bucket_size)
    # Safe to broadcast: the legend has only one row per city in STACK_ORDER.
    legend_df = F.broadcast(build_legend(filled_df))
    return (
        with_stacked_volume(with_forward_filled_volume(filled_df))
        .join(legend_df, "city")
        .selectExpr(
            *CITY_BUCKET,
            "display_name",
            "volume",
            "carried_volume AS shown_volume",
            "stacked_volume",
            "total AS city_total",
            "average AS city_average",
        )
    )
