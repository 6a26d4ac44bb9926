"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, TimestampType

from eddyline.operators.running import latest, with_running_aggregates
from eddyline.operators.slices import SLICE_COLUMN, RangeSlices
from eddyline.session import materialize

# Maximum size in bytes for broadcasting a lookup table.
BROADCAST_BYTES_CONF_KEY = "spark.eddyline.lookup.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20


def _field_size_sql(field: StructField) -> str:
    if isinstance(field.dataType, (NumericType, TimestampType)):
        return "8"
    return f"8 + coalesce(octet_length(string({field.name})), 0)"


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size of ``df`` is within the broadcast threshold.

    Size is measured in bytes rather than rows to account for very long keys.
    """
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_CONF_KEY, str(DEFAULT_BROADCAST_BYTES))
    )
    size_bytes = df.selectExpr(
        f"sum({' + '.join(map(_field_size_sql, df.schema))})"
    ).first()[0]
    return (size_bytes or 0) <= max_bytes


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_id: str = "seq",
) -> DataFrame:
    """Inner or left join a large ``df`` to a ``lookup_df`` that has few rows per key.

    A small lookup table is broadcast to avoid shuffling ``df``. Otherwise skewed keys are salted:
    their rows are distributed across slices by a hash of ``row_id``, which may be of any type, and
    the matching lookup rows are replicated to each slice.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    if any(df.schema[key].dataType != lookup_df.schema[key].dataType for key in keys):
        raise TypeError(f"{keys} must have the same types on both sides")
    lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    df = df.withColumn("_spread", F.xxhash64(row_id))
    slices = RangeSlices(df, keys, ["_spread"])
    replicated_lookup = slices.copy_to_all(lookup_df).hint("merge")
    return (
        slices.assign(df)
        .join(replicated_lookup, [*keys, SLICE_COLUMN], how)
        .drop(SLICE_COLUMN, "_spread")
    )


def asof_join(
    df: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    time_column: str,
    value_columns: Sequence[str],
) -> DataFrame:
    """Add ``value_columns`` from the key's latest change at or before each row's ``time_column``.

    Both sides must have the join keys, ``time_column`` and ``seq``, which breaks ties between
    simultaneous changes. The values are null if no change matches. The two sides are unioned into
    one timeline instead of joined, so the cost stays linear however many changes a key has.
    """
    timeline = df.withColumn("_side", F.lit(1)).unionByName(
        changes.select(
            *keys,
            time_column,
            "seq",
            F.lit(0).alias("_side"),
            F.struct(*value_columns).alias("_change"),
        ),
        allowMissingColumns=True,
    )
    forward_filled = with_running_aggregates(
        timeline,
        keys,
        [time_column, "_side", "seq"],
        sparse=True,
        _change=latest("_change"),
    )
    return forward_filled.filter("_side = 1").select(*df.columns, "_change.*")
