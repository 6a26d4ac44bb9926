"""Operators on time series points with ``seq``, ``series_key``, ``ts`` and ``reading`` columns."""

import math
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddyline.functions.times import SECOND, floor_time
from eddyline.operators.running import with_running_aggregates, running_count

SERIES_WINDOW_KEYS = ["series_key", "window_start"]

# A series has zero amplitude until its first control message arrives.
DEFAULT_AMPLITUDE = 0.0

# Steps per cycle of the derived channels, and the phase above which the door channel reads open.
CYCLE_STEPS = 10
DOOR_OPEN_THRESHOLD = 0.4

# Number of unit-valued points generated per tick for each key.
KEY_WEIGHTS = {"light": 10, "medium": 50, "heavy": 80}


def merge_partial_sums(partial_sums_df: DataFrame) -> DataFrame:
    """Merge partial window sums into one row per key and window."""
    return partial_sums_df.groupBy(*SERIES_WINDOW_KEYS).agg(
        F.sum("total").alias("total"),
        F.sum("n_points").alias("n_points"),
        F.min("first_ts").alias("first_ts"),
    )


def tumbling_sums(
    points_df: DataFrame, size: timedelta = SECOND, time_col: str = "ts"
) -> DataFrame:
    """Compute ``total``, ``n_points`` and ``first_ts`` per key and epoch-aligned window."""
    return points_df.groupBy(
        "series_key", floor_time(time_col, size).alias("window_start")
    ).agg(
        F.sum("reading").alias("total"),
        F.count("*").alias("n_points"),
        F.min("ts").alias("first_ts"),
    )


def amplify(points_df: DataFrame) -> DataFrame:
    """Add ``amplified``, the reading times the joined ``amplitude`` (or the default if null)."""
    amplitude = F.coalesce("amplitude", F.lit(DEFAULT_AMPLITUDE))
    return points_df.withColumns(
        {"amplitude": amplitude, "amplified": F.col("reading") * amplitude}
    )


def with_cycle_phase(points_df: DataFrame, steps: int = CYCLE_STEPS) -> DataFrame:
    """Add ``phase``, which starts at 0, increases by ``1 / steps`` per point and wraps at 1."""
    numbered_df = with_running_aggregates(
        points_df, ["series_key"], ["seq"], phase=running_count()
    )
    return numbered_df.withColumn("phase", (F.col("phase") - 1) % steps / steps)


def phase_channels(
    phase_df: DataFrame, door_open_threshold: float = DOOR_OPEN_THRESHOLD
) -> DataFrame:
    """Derive sawtooth, sine and square wave channels from ``phase``, as three rows per point."""
    phase = F.col("phase")
    waveforms = {
        "temp": phase,
        "pressure": F.round(F.sin(phase * math.tau), 12),
        "door": (phase > door_open_threshold).cast("double"),
    }
    id_cols = ["seq", "series_key", "ts"]
    return phase_df.withColumns(waveforms).unpivot(
        id_cols, list(waveforms), "channel", "reading"
    )


def expand_ticks(
    ticks_df: DataFrame, weights: Mapping[str, int], time_col: str
) -> DataFrame:
    """Explode each tick into ``weights[key]`` points of value 1 per key, spaced 1 ms apart."""
    positive_weights = {key: weight for key, weight in weights.items() if weight > 0}
    weight_map = F.map_from_arrays(
        F.lit(list(positive_weights)).cast("array<string>"),
        F.lit(list(positive_weights.values())).cast("array<int>"),
    )
    return (
        ticks_df.select(
            "seq", time_col, F.explode(weight_map).alias("series_key", "_weight")
        )
        .withColumn("offset_ms", F.expr("explode(sequence(0, _weight - 1))"))
        .selectExpr(
            "seq",
            "series_key",
            "offset_ms",
            f"timestamp_micros(unix_micros({time_col}) + 1000L * offset_ms) AS ts",
            "1L AS reading",
        )
    )
