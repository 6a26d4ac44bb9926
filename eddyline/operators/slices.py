"""Range-partition the rows of skewed keys into slices that can be processed in parallel.

A window function or join sends all rows of a key to one task. This module uses a hash-based sample
to detect skewed keys and choose their slice boundaries. The sample only affects load balancing:
every row is processed, and any choice of boundaries gives the same result.
"""

import json
from collections.abc import Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType, TimestampType

from eddyline.session import cached, materialize

SLICE_COLUMN = "_slice"

# Keys with fewer rows than this setting are not worth splitting.
MIN_ROWS_CONF_KEY = "spark.eddyline.slices.minRows"
DEFAULT_MIN_ROWS = 16_384

# Slices grow on large inputs to cap the collected sample at MAX_SLICES * SAMPLES_PER_SLICE rows.
SAMPLES_PER_SLICE = 16
SLICES_PER_PARTITION = 16
MAX_SLICES = 65_536


def deterministic_uniform(*columns: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on ``columns``."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


class RangeSlices:
    """Slice boundaries for a DataFrame, partitioned by ``keys`` and sorted by ``order_by``.

    ``order_by`` lists numeric, date or timestamp columns, the last of which must be unique within a
    key. A key's slices are numbered consecutively in sort order. Rows with a null sort value go to
    their key's first slice. If ``keys`` is empty, all rows are treated as one key.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self.keys = list(keys)
        self.order = list(order_by)
        self._key_hash = f"xxhash64({', '.join(self.keys) or 0})"
        order_exprs = [
            (
                f"unix_micros({name})"
                if df.schema[name].dataType == TimestampType()
                else name
            )
            for name in order_by
        ]
        fields_sql = "".join(
            f", {expr} AS order_{i}" for i, expr in enumerate(order_exprs)
        )
        self._place = f"struct({self._key_hash} AS key_hash{fields_sql})"

        sort_keys_df = df.select(
            F.expr(self._place).alias("place"),
            deterministic_uniform(order_by[-1]).alias("u"),
        )
        self._place_type: StructType = sort_keys_df.schema["place"].dataType
        self._cuts = [
            boundary
            for _, key_samples in groupby(
                sorted(self._sample(sort_keys_df)), itemgetter(0)
            )
            for boundary in list(key_samples)[
                SAMPLES_PER_SLICE : -SAMPLES_PER_SLICE // 2 : SAMPLES_PER_SLICE
            ]
        ]

    @staticmethod
    def _sample(sort_keys_df: DataFrame) -> list[tuple]:
        conf = sort_keys_df.sparkSession.conf
        min_rows = int(conf.get(MIN_ROWS_CONF_KEY, str(DEFAULT_MIN_ROWS)))
        n_partitions = max(
            int(conf.get("spark.sql.shuffle.partitions")),
            sort_keys_df.sparkSession.sparkContext.defaultParallelism,
        )
        max_samples = SAMPLES_PER_SLICE * min(
            SLICES_PER_PARTITION * n_partitions, MAX_SLICES
        )
        fraction = min(1.0, SAMPLES_PER_SLICE / min_rows)
        with cached(sort_keys_df.filter(F.col("u") < fraction)) as sample_df:
            sample_size = sample_df.count()
            if sample_size <= SAMPLES_PER_SLICE:
                return []
            sampled_rows = (
                sample_df.filter(
                    deterministic_uniform("place") < max_samples / sample_size
                )
                .select("place.*")
                .collect()
            )
        return [tuple(row) for row in sampled_rows if None not in row]

    @property
    def any_cut(self) -> bool:
        """Whether any key has more than one slice."""
        return bool(self._cuts)

    def for_two_passes(self, df: DataFrame) -> DataFrame:
        """Materialize file input if skewed keys need a second pass, to avoid decoding it twice."""
        return materialize(df) if self.any_cut and df.inputFiles() else df

    def of_cut_keys(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose key has more than one slice."""
        hashes_sql = ", ".join(
            f"{key_hash}L"
            for key_hash in sorted({boundary[0] for boundary in self._cuts})
        )
        return df.filter(f"{self._key_hash} IN ({hashes_sql})")

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's slice number."""
        # Cast once here, or Spark casts the struct again at every level of the binary search.
        sort_key_sql = f"CAST({self._place} AS {self._place_type.simpleString()})"
        return self._count_cuts(df, SLICE_COLUMN, sort_key_sql, "<=")

    def with_last_slice(self, sliced_df: DataFrame, output_col: str) -> DataFrame:
        """Add the last slice number of each row's key as ``output_col``."""
        last_slice_df = self._count_cuts(
            sliced_df, output_col, self._key_hash, ".key_hash <="
        )
        # Without keys this column would be a constant, and Spark warns about windows partitioned
        # by a constant regardless of the row count.
        return last_slice_df.withColumn(
            output_col, F.greatest(output_col, SLICE_COLUMN)
        )

    def copy_to_all(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every slice of its key."""
        first_slice_df = self._count_cuts(
            df, SLICE_COLUMN, self._key_hash, ".key_hash <"
        )
        slice_range_df = self.with_last_slice(first_slice_df, "_last")
        return slice_range_df.withColumn(
            SLICE_COLUMN, F.explode(F.sequence(SLICE_COLUMN, "_last"))
        ).drop("_last")

    def _count_cuts(
        self, df: DataFrame, output_col: str, target_sql: str, comparison: str
    ) -> DataFrame:
        """Count the boundaries preceding ``target_sql`` using a binary search in generated code.

        Each search level is one projection that embeds only the boundaries it can probe.
        """
        boundaries_type = ArrayType(self._place_type).simpleString()
        df = df.selectExpr("*", f"{target_sql} AS _sought", f"0 AS {output_col}")
        for level in reversed(range(max(1, len(self._cuts).bit_length()))):
            pivots = self._cuts[2**level - 1 :: 2 ** (level + 1)]
            pivot_records = [
                dict(zip(self._place_type.names, pivot)) for pivot in pivots
            ]
            pivots_json = json.dumps(pivot_records, default=str)
            is_past_pivot = f"get(from_json('{pivots_json}', '{boundaries_type}'), {output_col}) {comparison} _sought"
            df = df.withColumn(
                output_col, F.expr(f"2 * {output_col} + if({is_past_pivot}, 1, 0)")
            )
        return df.drop("_sought")
