"""Helpers to read corpus tables, materialize intermediate results and filter documents by key."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.filesystem import FileSystem
from eddyline.operators.joins import fits_broadcast
from eddyline.session import resolve_output_folder

Store = Callable[[DataFrame], DataFrame]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` under ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet in a new directory (shared by default) and read them back.

    Unlike a checkpoint, this supports column pruning and gives the planner size statistics.
    """
    path = resolve_output_folder(rows.sparkSession, path)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Store]:
    """Yield a variant of :func:`stored` whose temporary tables are deleted on context exit."""
    temp_dir = resolve_output_folder(spark, None)
    table_ids = count()
    try:
        yield lambda rows: stored(rows, f"{temp_dir}/{next(table_ids)}")
    finally:
        FileSystem(spark, temp_dir).remove(temp_dir)


def row_key() -> Column:
    """Build a key that only duplicate rows share, even if ``doc_id`` is null or not unique."""
    return F.concat_ws(":", F.col("doc_id").cast("string"), F.xxhash64("text")).alias(
        "row_key"
    )


def _join_on_row_key(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    keys = keys_df.select("row_key")
    return docs.join(
        F.broadcast(keys) if fits_broadcast(keys) else keys,
        row_key() == keys["row_key"],
        how,
    )


def only(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``docs`` to ``keys_df`` on ``row_key``. A small key set avoids a shuffle."""
    return _join_on_row_key(docs, keys_df, "left_semi")


def without(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` to ``keys_df`` on ``row_key``. A small key set avoids a shuffle."""
    return _join_on_row_key(docs, keys_df, "left_anti")
