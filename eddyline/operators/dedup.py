"""Deduplicate car ads and select the first or latest row per key."""

from collections.abc import Iterator, Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddyline.functions.parsing import number
from eddyline.functions.times import NEVER, to_micros
from eddyline.operators.running import with_running_aggregates, running_min
from eddyline.operators.slices import SLICE_COLUMN, RangeSlices
from eddyline.session import materialize

# Two ads refer to the same car if these columns match exactly, using null-safe equality.
CAR_KEY_COLUMNS = ["make", "model", "year", "doors", "fuel", "transmission", "color"]


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], agg_func: str, order_by: Sequence[str]
) -> DataFrame:
    value_columns = ", ".join(name for name in df.columns if name not in keys)
    row = F.expr(f"{agg_func}(struct({value_columns}), ({', '.join(order_by)}))").alias(
        "_row"
    )
    return df.groupBy(*keys).agg(row).select(*keys, "_row.*").selectExpr(*df.columns)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("seq",)
) -> DataFrame:
    """Keep the first row per key by ``order_by``. Duplicates are dropped before the shuffle."""
    return _deduplicate_by_key(df, keys, "min_by", order_by)


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("seq",)
) -> DataFrame:
    """Keep the last row per key by ``order_by``. Older rows are dropped before the shuffle."""
    return _deduplicate_by_key(df, keys, "max_by", order_by)


def find_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all but the first row per key, adding that first row's ``seq`` as ``first_seq``."""
    return with_running_aggregates(
        df, keys, ["seq"], first_seq=running_min("seq")
    ).filter("seq != first_seq")


def with_car_key(ads: DataFrame) -> DataFrame:
    """Add ``car``, a non-null string key that uniquely identifies the advertised car."""
    return ads.withColumn("car", F.to_json(F.array(*CAR_KEY_COLUMNS)))


def to_catalog_entries(ads: DataFrame, *extra_columns: Column) -> DataFrame:
    """Convert each ad to a separate catalog entry."""
    return ads.select(
        F.col("seq").alias("first_seq"),
        *CAR_KEY_COLUMNS,
        "unique_id",
        number(F.col("mileage")).alias("mileage"),
        number(F.col("price")).alias("price"),
        F.col("seq").alias("last_seq"),
        F.expr("1L").alias("n_ads"),
        *extra_columns,
    )


def merge_catalog_entries(entries: DataFrame) -> DataFrame:
    """Merge entries into one per car, with its first ad's details, ``seq`` range and ad count."""
    details = F.min_by(F.struct("unique_id", "mileage", "price"), "first_seq")
    cars = entries.groupBy(*CAR_KEY_COLUMNS).agg(
        F.min("first_seq").alias("first_seq"),
        details.alias("_details"),
        F.max("last_seq").alias("last_seq"),
        F.sum("n_ads").alias("n_ads"),
    )
    return cars.select("first_seq", *CAR_KEY_COLUMNS, "_details.*", "last_seq", "n_ads")


def deduplicate_with_ttl(
    ads: DataFrame, last_retained: DataFrame, expiry: timedelta
) -> DataFrame:
    """Keep the ads that arrive at least ``expiry`` after the last retained ad for their ``car``.

    ``last_retained`` holds each car's last retained ad from earlier input. Deduplication is
    sequential because each decision depends on the previously retained ad. The ads are therefore
    reduced to distinct timestamps per car, which are collected into sorted arrays per slice in
    parallel. The remaining sequential work is one binary search per retained ad.
    """
    ttl_us = to_micros(expiry)

    def select_retained_timestamps(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_car, expires_at = None, NEVER
        for batch in batches:
            row_indices, retained_timestamps = [], []
            for row_index, (car, timestamp_list) in enumerate(
                zip(batch["car"].to_pylist(), batch["times"])
            ):
                if car != current_car:
                    current_car, expires_at = car, NEVER
                timestamps = timestamp_list.values.to_numpy()
                while timestamps[-1] >= expires_at:
                    row_indices.append(row_index)
                    retained_timestamps.append(
                        timestamps[timestamps.searchsorted(expires_at)]
                    )
                    expires_at = retained_timestamps[-1] + ttl_us
            retained_keys = batch.drop_columns("times").take(
                pa.array(row_indices, pa.int64())
            )
            yield retained_keys.append_column(
                "_us", pa.array(retained_timestamps, pa.int64())
            )

    if ttl_us <= 0:
        raise ValueError("expiry must be positive")
    timestamped = ads.withColumn("_us", F.unix_micros("arrived_at"))
    candidates = materialize(keep_first(timestamped, ["car", "_us"]))
    sliced = RangeSlices(candidates, ["car"], ["_us", "seq"]).assign(candidates)
    slice_timestamps = sliced.groupBy("car", SLICE_COLUMN).agg(
        F.sort_array(F.collect_list("_us")).alias("times")
    )
    previous_timestamps = last_retained.selectExpr(
        "car", "-1", "array(unix_micros(arrived_at))"
    )
    sorted_df = (
        slice_timestamps.union(previous_timestamps)
        .repartition("car")
        .sortWithinPartitions("car", SLICE_COLUMN)
    )
    retained = sorted_df.mapInArrow(
        select_retained_timestamps, f"car string, {SLICE_COLUMN} int, _us bigint"
    )
    return candidates.join(
        retained.filter(F.col(SLICE_COLUMN) >= 0), ["car", "_us"], "left_semi"
    ).drop("_us")
