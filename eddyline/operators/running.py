"""Running aggregates that stay parallel under key skew.

Rows are shuffled once, by key and slice. Each slice of a skewed key starts with an extra carry row
holding the aggregate of the preceding slices, so a regular window function gives the exact result
for the whole key. Carries are pre-aggregated map-side and add only one row per slice.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from eddyline.operators.slices import SLICE_COLUMN, RangeSlices

IS_INPUT = "_is_input"


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate of a key's non-null ``value``s, from its first row up to ``end``."""

    value: Column
    combine: Callable[[str], Column]
    end: int = Window.currentRow

    def of_slice(self, name: str, order_by: Sequence[str]) -> Column:
        """Aggregate an entire slice, without assuming that its rows are sorted."""
        return self.combine(name)

    def carry(self, name: str, key_window: WindowSpec) -> Column:
        """Return the partial aggregate carried into a slice from its key's other slices."""
        return self.combine(name).over(
            key_window.rowsBetween(Window.unboundedPreceding, -1)
        )


class _LastValueAggregate(RunningAggregate):
    def of_slice(self, name: str, order_by: Sequence[str]) -> Column:
        return F.max_by(name, F.when(F.col(name).isNotNull(), F.struct(*order_by)))


class _KeyTotalAggregate(RunningAggregate):
    def carry(self, name: str, key_window: WindowSpec) -> Column:
        unbounded_window = key_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(name).over(unbounded_window) - F.col(name)


def _last_non_null(name: str) -> Column:
    return F.last(name, ignorenulls=True)


def _column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def running_sum(value: Column | str) -> RunningAggregate:
    """Return the cumulative sum up to and including the current row."""
    return RunningAggregate(_column(value), F.sum)


def running_count() -> RunningAggregate:
    """Return the 1-based row number within each key, as a 64-bit integer."""
    return running_sum(F.expr("1L"))


def running_min(value: Column | str) -> RunningAggregate:
    """Return the minimum value up to and including the current row."""
    return RunningAggregate(_column(value), F.min)


def preceding_max(value: Column | str) -> RunningAggregate:
    """Return the maximum value before the current row."""
    return RunningAggregate(_column(value), F.max, end=-1)


def latest(value: Column | str) -> RunningAggregate:
    """Return the last non-null value up to and including the current row."""
    return _LastValueAggregate(_column(value), _last_non_null)


def previous_non_null(value: Column | str) -> RunningAggregate:
    """Return the last non-null value before the current row."""
    return _LastValueAggregate(_column(value), _last_non_null, end=-1)


def key_total(value: Column | str) -> RunningAggregate:
    """Return the sum of an integer column over all rows with the same key."""
    return _KeyTotalAggregate(
        F.coalesce(value, F.expr("0L")), F.sum, end=Window.unboundedFollowing
    )


def _compute_slice_carries(
    input_df: DataFrame, slices: RangeSlices, aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Build one carry row per slice of a skewed key, aggregating the key's other slices."""
    # Skip rows whose values are all null, so an as-of join avoids a scan of its large side.
    has_value = " OR ".join(f"{name} IS NOT NULL" for name in aggregates)
    slice_totals_df = (
        slices.assign(slices.of_cut_keys(input_df.filter(has_value)))
        .groupBy(*slices.keys, SLICE_COLUMN)
        .agg(
            *(
                spec.of_slice(name, slices.order).alias(name)
                for name, spec in aggregates.items()
            )
        )
    )
    key_window = Window.partitionBy(*slices.keys, "_last").orderBy(SLICE_COLUMN)
    gap_end = F.coalesce(F.lead(SLICE_COLUMN).over(key_window) - 1, "_last")
    gap_filled_df = (
        slices.with_last_slice(slice_totals_df, "_last")
        .withColumn("_covered", F.sequence(SLICE_COLUMN, gap_end))
        .select(
            *slices.keys,
            "_last",
            *aggregates,
            F.posexplode("_covered").alias("_gap", SLICE_COLUMN),
        )
        .withColumns(
            {name: F.expr(f"if(_gap = 0, {name}, NULL)") for name in aggregates}
        )
    )
    carry_cols = (
        spec.carry(name, key_window).alias(name) for name, spec in aggregates.items()
    )
    return gap_filled_df.select(*slices.keys, SLICE_COLUMN, *carry_cols)


def aggregate_over_slices(
    input_df: DataFrame,
    slices: RangeSlices,
    aggregates: Mapping[str, RunningAggregate],
    extra_df: DataFrame | None = None,
) -> DataFrame:
    """Replace each column named in ``aggregates`` with its running aggregate.

    Rows in ``extra_df`` must already have a slice. The result includes them and the carry rows.
    """
    sliced_df = slices.assign(input_df)
    if slices.any_cut:
        sliced_df = sliced_df.unionByName(
            _compute_slice_carries(input_df, slices, aggregates),
            allowMissingColumns=True,
        )
    if extra_df is not None:
        sliced_df = sliced_df.unionByName(extra_df, allowMissingColumns=True)
    slice_window = Window.partitionBy(*slices.keys, SLICE_COLUMN).orderBy(*slices.order)
    return sliced_df.withColumns(
        {
            name: spec.combine(name).over(
                slice_window.rowsBetween(Window.unboundedPreceding, spec.end)
            )
            for name, spec in aggregates.items()
        }
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    start: DataFrame | None = None,
    sparse: bool = False,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, partitioned by ``keys`` and sorted ascending by ``order_by``.

    The ``order_by`` columns must be non-null, and the last must be unique within a key. Null keys
    are grouped like any other key. ``start`` holds the state to resume from: at most one row per
    key, with the key columns and, under each aggregate's name, an initial value that is treated as
    preceding the key's first row. Set ``sparse`` when Spark can read the few rows with non-null
    values without scanning the rest.
    """
    slices = RangeSlices(df, keys, order_by)
    df = df if sparse else slices.for_two_passes(df)
    value_cols = {name: spec.value for name, spec in aggregates.items()}
    input_df = df.withColumns({**value_cols, IS_INPUT: F.lit(True)})
    if start is not None:
        input_df = input_df.unionByName(start, allowMissingColumns=True)
    return (
        aggregate_over_slices(input_df, slices, aggregates)
        .filter(IS_INPUT)
        .drop(IS_INPUT, SLICE_COLUMN)
    )
