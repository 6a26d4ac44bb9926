"""Per-key top-N selection, sampling and train/test splits."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddyline.operators.running import key_total, with_running_aggregates, running_count

SAMPLE_SIZE = 500
TRAIN_FRACTION = Fraction(1, 5)
NUM_SALT_BUCKETS = 512


def select_top_n_candidates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return a small superset of each key's first ``n`` rows.

    Each input task emits only its local top ``n`` per key. These are reduced again per salt bucket,
    so a key's final task receives at most ``NUM_SALT_BUCKETS * n`` distinct rows, even with
    millions of input tasks.
    """
    salted_window = Window.partitionBy(*keys, "_lane").orderBy(*order_by)
    return (
        df.withColumn("_lane", F.spark_partition_id() % NUM_SALT_BUCKETS)
        .withColumn("_rank", F.dense_rank().over(salted_window))
        .filter(F.col("_rank") <= n)
        .drop("_lane", "_rank")
    )


def _rank_and_limit(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("bigint")
    )


def first_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return each key's first ``n`` rows, numbered from 1 in ``rank_col``.

    ``order_by`` must be unique within a key.
    """
    return _rank_and_limit(
        select_top_n_candidates(df, keys, order_by, n), keys, order_by, n, rank_col
    )


def lot(value_col: str, seed: int) -> Column:
    """Return the seeded hash of ``value_col`` that :func:`sample_distinct` sorts by."""
    return F.xxhash64(F.lit(seed), value_col)


def sample_distinct(
    df: DataFrame, keys: Sequence[str], value_col: str, n: int, seed: int
) -> DataFrame:
    """Uniformly sample up to ``n`` distinct ``value_col`` values per key, numbered in ``draw_no``.

    Uses bottom-k sampling, which keeps the values with the smallest seeded hashes. Duplicates do
    not bias the sample, the result is independent of input order and partitioning, and only the
    top candidates are shuffled.
    """
    order_by = ["_lot", value_col]
    hashed_df = df.select(*keys, value_col, lot(value_col, seed).alias("_lot"))
    return _rank_and_limit(
        select_top_n_candidates(hashed_df, keys, order_by, n).distinct(),
        keys,
        order_by,
        n,
        "draw_no",
    ).drop("_lot")


def split_name(
    row_number_col: str, row_count_col: str, train_fraction: Fraction = TRAIN_FRACTION
) -> Column:
    """Return ``train`` for the first ``train_fraction`` of rows (rounded down), else ``test``."""
    is_train = (
        F.col(row_number_col) * train_fraction.denominator
        <= F.col(row_count_col) * train_fraction.numerator
    )
    return F.when(is_train, "train").otherwise("test")


def train_test_split_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    train_fraction: Fraction = TRAIN_FRACTION,
) -> DataFrame:
    """Add ``row_no`` and ``split_name``: ``train`` for each key's earliest rows, else ``test``."""
    numbered_df = with_running_aggregates(
        df, keys, order_by, row_no=running_count(), _n=key_total(F.lit(1))
    )
    return numbered_df.withColumn(
        "split_name", split_name("row_no", "_n", train_fraction)
    ).drop("_n")
