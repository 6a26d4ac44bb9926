"""Per-row event-time watermarks and late data handling.

Spark's built-in watermark advances once per micro-batch, so the rows it drops depend on batch
boundaries. Here the watermark advances with every row, so lateness depends only on the data:
live runs, restarts and backfills all produce the same result.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddyline.functions.times import floor_multiple, to_micros, shift
from eddyline.operators.joins import lookup_join
from eddyline.operators.running import (
    preceding_max,
    with_running_aggregates,
    running_min,
)
from eddyline.session import materialize

SKETCH_ACCURACY = 10_000


def with_max_event_time(
    df: DataFrame, time_col: str, prior_max_ts: Column | None = None
) -> DataFrame:
    """Add ``newest_ts``, the maximum ``time_col`` over all rows with a lower ``seq``.

    ``prior_max_ts`` is the maximum event time seen before any row in ``df``.
    """
    max_ts_df = with_running_aggregates(
        df, [], ["seq"], newest_ts=preceding_max(time_col)
    )
    if prior_max_ts is None:
        return max_ts_df
    return max_ts_df.withColumn("newest_ts", F.greatest("newest_ts", prior_max_ts))


def flag_late(
    max_ts_df: DataFrame, time_col: Column | str, delay: timedelta
) -> DataFrame:
    """Add ``watermark_ts`` (``newest_ts - delay``) and flag rows at or before it as ``is_late``."""
    watermark = shift("newest_ts", -delay)
    is_late = F.unix_micros(time_col) <= F.unix_micros(watermark)
    return max_ts_df.withColumns(
        {"watermark_ts": watermark, "is_late": is_late.eqNullSafe(True)}
    )


def drop_late(
    max_ts_df: DataFrame, time_col: Column | str, delay: timedelta
) -> DataFrame:
    """Drop rows whose event time is at or before the watermark on arrival."""
    on_time_df = flag_late(max_ts_df, time_col, delay).filter("NOT is_late")
    return on_time_df.drop("newest_ts", "watermark_ts", "is_late")


def with_windows_missed(
    df: DataFrame,
    time_col: str,
    size: timedelta,
    slide: timedelta,
    delay: timedelta = timedelta(0),
) -> DataFrame:
    """Add ``windows_missed``, the number of a row's windows that closed before it arrived.

    A window is closed by the first row with an event time at least ``delay`` past the window end.
    That row's ``seq`` is computed per window from a small aggregate and joined back, which avoids
    the full sort that an exact per-row watermark requires.
    """
    slide_us = to_micros(slide)
    n_windows = size // slide
    pane_df = df.withColumn("_pane", floor_multiple(F.unix_micros(time_col), slide_us))
    last_closed_end = floor_multiple(
        F.unix_micros(time_col) - to_micros(delay), slide_us
    ).alias("_closes")
    first_seq_df = pane_df.groupBy("_pane", last_closed_end).agg(
        F.min("seq").alias("seq")
    )

    # One row per window end, in descending order, with the first seq to reach it and its panes.
    window_ends_sql = (
        f"transform(sequence(0, {n_windows}), k -> struct("
        f"-if(k = 0, _closes, _pane + k * {slide_us}L) AS _back, "
        "if(k = 0, seq, NULL) AS seq, if(k = 0, NULL, _pane) AS _pane))"
    )
    ends_df = first_seq_df.selectExpr(f"inline({window_ends_sql})").groupBy("_back")
    ends_df = materialize(
        ends_df.agg(F.min("seq").alias("seq"), F.collect_set("_pane").alias("_panes"))
    )
    closing_seqs_df = (
        with_running_aggregates(ends_df, [], ["_back"], seq=running_min("seq"))
        .select("seq", F.explode("_panes").alias("_pane"))
        .groupBy("_pane")
        .agg(F.collect_list("seq").alias("_closed_by"))
    )
    missed_count_sql = " + ".join(
        f"if(get(_closed_by, {i}) < seq, 1, 0)" for i in range(n_windows)
    )
    joined_df = lookup_join(pane_df, closing_seqs_df, ["_pane"])
    return joined_df.withColumn("windows_missed", F.expr(missed_count_sql)).drop(
        "_pane", "_closed_by"
    )


def lag_quantiles(
    df: DataFrame, time_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return approximate percentiles of the lag, in ms, behind the running maximum event time."""
    max_ts_df = with_max_event_time(df.select("seq", time_col), time_col)
    lag_ms = (
        F.unix_micros(F.greatest("newest_ts", time_col)) - F.unix_micros(time_col)
    ) / 1000
    quantiles = F.percentile_approx(
        lag_ms, [p / 100 for p in percentiles], SKETCH_ACCURACY
    )
    return (
        max_ts_df.agg(F.count("*").alias("n_rows"), quantiles.alias("lag_ms"))
        .filter("n_rows > 0")
        .withColumn("percent", F.lit(list(percentiles)))
        .select("n_rows", F.inline(F.arrays_zip("percent", "lag_ms")))
    )
