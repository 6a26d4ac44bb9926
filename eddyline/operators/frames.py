"""Count-based sliding windows over each value and the preceding values in its series.

Spark shuffles and sorts the rows once, by series and slice. Each slice of a long series is prefixed
with lookback copies of the preceding values, so no window frame is truncated. The windows are
computed on Arrow batches, since a SQL frame of n rows re-aggregates all n for every row.

A wide row may hold values from several series, in ``columns`` of the same numeric type. Ten
sensors in one row then require shuffling and sorting one row instead of ten.
"""

from collections.abc import Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, NumericType

from eddyline.functions import frame_kernels
from eddyline.functions.frame_kernels import QUARTILES, WANTED
from eddyline.operators.running import aggregate_over_slices, running_count
from eddyline.operators.sampling import select_top_n_candidates
from eddyline.operators.slices import SLICE_COLUMN, RangeSlices

# Serialize the kernels with the tasks so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(frame_kernels)


def last_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    n: int,
) -> DataFrame:
    """Return the rows with each column's last ``n`` non-null values per key, nulling older values.

    Each such row is also among the last ``n`` rows with the same null mask. Input tasks can filter
    on that locally, so only a few rows are shuffled.
    """
    null_mask = F.expr(
        " || ".join(f"nvl2({column}, 'x', '-')" for column in columns)
    ).alias("_gaps")
    newest_first = [F.desc(name) for name in order_by]
    candidates = select_top_n_candidates(
        df.select(*keys, *order_by, *columns, null_mask),
        [*keys, "_gaps"],
        newest_first,
        n,
    )
    window_sql = (
        f"PARTITION BY {', '.join(keys)} ORDER BY {' DESC, '.join(order_by)} DESC"
    )
    value_exprs = (
        f"if(count({c}) OVER ({window_sql}) <= {n}, {c}, NULL) AS {c}" for c in columns
    )
    return candidates.selectExpr(*keys, *order_by, *value_exprs).filter(
        F.coalesce(*columns).isNotNull()
    )


def _build_slice_lookback(
    unpivoted: DataFrame, slices: RangeSlices, n: int
) -> DataFrame:
    """Return the ``n`` values immediately preceding each slice, per ``_column``.

    ``unpivoted`` holds the last ``n`` values of each slice and column, one ``_value`` per row.
    """
    series_keys = [*slices.keys, "_column"]
    tails = unpivoted.groupBy(*series_keys, SLICE_COLUMN).agg(
        F.sort_array(F.collect_list(F.struct(*slices.order, "_value"))).alias("_tail")
    )
    # A slice may be shorter than a frame, but it has at least one value, so n slices suffice.
    preceding_window = (
        Window.partitionBy(*series_keys).orderBy(SLICE_COLUMN).rowsBetween(-n, -1)
    )
    lookback = F.slice(
        F.reverse(F.flatten(F.collect_list("_tail").over(preceding_window))), 1, n
    )
    return tails.withColumn("_tail", lookback).select(
        *series_keys, SLICE_COLUMN, F.inline("_tail")
    )


def _get_preceding_values(
    df: DataFrame, slices: RangeSlices, columns: Sequence[str], n: int
) -> DataFrame:
    """Return each column's ``n`` non-null values before each slice of a split key, one per row."""
    sliced = slices.assign(slices.of_cut_keys(df))
    unpivoted = last_values(
        sliced, [*slices.keys, SLICE_COLUMN], slices.order, columns, n
    ).selectExpr("*", f"posexplode(array({', '.join(columns)})) AS (_column, _value)")
    value_exprs = (
        f"if(_column = {i}, _value, NULL) AS {name}" for i, name in enumerate(columns)
    )
    return _build_slice_lookback(
        unpivoted.filter("_value IS NOT NULL"), slices, n
    ).selectExpr(*slices.keys, SLICE_COLUMN, *slices.order, *value_exprs)


def _sort_within_slices(
    df: DataFrame, slices: RangeSlices, is_output_row: Column
) -> DataFrame:
    flagged = df.withColumn(WANTED, is_output_row.eqNullSafe(True))
    return flagged.sortWithinPartitions(*slices.keys, SLICE_COLUMN, *slices.order).drop(
        SLICE_COLUMN
    )


def rolling_quartiles(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    size: int,
    history: DataFrame | None = None,
) -> DataFrame:
    """Add ``<column>_q1`` and ``<column>_q3`` over each column's last ``size`` non-null values.

    The quantile p lies at rank p * (size + 1), type 6 in Hyndman and Fan (1996). Both quartiles
    are null until a series has ``size`` values, and where the current value is null. ``history``
    holds earlier rows that are included in window frames but not returned.
    """
    if not all(
        isinstance(df.schema[column].dataType, NumericType) for column in columns
    ):
        raise TypeError(f"{columns} must be numeric columns")
    if size < 1:
        raise ValueError("size must be at least 1")
    slices = RangeSlices(df, keys, order_by)
    inputs = slices.for_two_passes(df).withColumn(WANTED, F.lit(True))
    if history is not None:
        inputs = inputs.unionByName(history, allowMissingColumns=True)
    sliced = slices.assign(inputs)
    if slices.any_cut and size > 1:
        lookback_df = _get_preceding_values(inputs, slices, columns, size - 1)
        sliced = sliced.unionByName(lookback_df, allowMissingColumns=True)

    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_by)
    cumulative_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
    positions = {
        f"{column}_position": F.count(column).over(cumulative_window)
        for column in columns
    }
    sorted_df = _sort_within_slices(
        sliced.withColumns(positions), slices, F.col(WANTED)
    )
    output_schema = sorted_df.drop(*positions).schema
    for column in columns:
        for quartile in QUARTILES:
            output_schema.add(f"{column}_{quartile}", DoubleType())
    kernel = partial(frame_kernels.add_quartiles, columns=list(columns), size=size)
    return sorted_df.mapInArrow(kernel, output_schema).drop(WANTED)


def count_windows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    size: int,
    slide: int,
) -> DataFrame:
    """Return every ``slide``-th row per key, adding ``position`` and each ``<column>_frame``.

    A frame is an array of the last ``size`` values, oldest first and including nulls. Frames at
    the start of a series are shorter.
    """
    if size < 1 or slide < 1:
        raise ValueError("size and slide must be at least 1")
    slices = RangeSlices(df, keys, order_by)
    df, lookback_df = slices.for_two_passes(df), None
    if slices.any_cut and size > 1:
        # The struct is non-null even if its fields are null, so the lookback skips no rows.
        struct_df = df.withColumn("_row", F.struct(*columns))
        preceding_df = _get_preceding_values(struct_df, slices, ["_row"], size - 1)
        lookback_df = preceding_df.select("*", "_row.*").drop("_row")
    count = running_count()
    inputs = df.withColumns({WANTED: F.lit(True), "position": count.value})
    numbered = aggregate_over_slices(inputs, slices, {"position": count}, lookback_df)

    sorted_df = _sort_within_slices(
        numbered, slices, F.col(WANTED) & (F.col("position") % slide == 0)
    )
    output_schema = sorted_df.schema.toNullable()
    for column in columns:
        output_schema.add(f"{column}_frame", ArrayType(output_schema[column].dataType))
    kernel = partial(frame_kernels.add_frames, columns=list(columns), size=size)
    return sorted_df.mapInArrow(kernel, output_schema).drop(WANTED)
