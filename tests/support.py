"""Test helpers for building feeds and comparing results regardless of row order."""

import io
import math
import os
from collections.abc import Callable, Iterable, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from eddyline.operators.joins import BROADCAST_BYTES_CONF_KEY
from eddyline.operators.slices import MIN_ROWS_CONF_KEY
from eddyline.sources.feeds import SCHEMAS

START = datetime(2025, 3, 9, tzinfo=UTC)

# Force the large-input code paths: slice even keys with few rows, and disable lookup broadcasts.
LARGE_INPUT_CONF = {MIN_ROWS_CONF_KEY: "16", BROADCAST_BYTES_CONF_KEY: "-1"}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    """Temporarily set Spark session configs. They are unset on exit, not restored."""
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


def feed_table(feed: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the schema of ``feed``."""
    columns = (column.split() for column in SCHEMAS[feed].split(", "))
    schema = pa.schema([(name, ARROW_TYPES[sql_type]) for name, sql_type in columns])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def add_file(data_dir: Path, feed: str, rows: Iterable[tuple] | pa.Table) -> str:
    """Append ``rows`` to a feed as its latest Parquet file and return the data directory."""
    feed_dir = data_dir / f"{feed}.parquet"
    feed_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(feed_dir.iterdir()))
    path = feed_dir / f"part-{part_index:04d}.parquet"
    pq.write_table(rows if isinstance(rows, pa.Table) else feed_table(feed, rows), path)
    os.utime(path, (START.timestamp() + part_index,) * 2)
    return str(data_dir)


def sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            if path.stem in query:
                conn.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return conn.sql(query).to_arrow_table()


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return list(map(_normalize_value, value))
    return value


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(item) for item in value]
    return (0, 0) if value is None or value != value else (1, value)


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect a result as a sorted list of tuples, with timestamps normalized to UTC."""
    table = _to_arrow(result).select(columns) if columns else _to_arrow(result)
    return sorted(map(_normalize_value, table.to_pylist()), key=_sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return left == right or (
            len(left) == len(right) and all(map(_values_equal, left, right))
        )
    return left == right


def _type_name(data_type: pa.DataType):
    if pa.types.is_list(data_type):
        return [_type_name(data_type.value_type)]
    if pa.types.is_struct(data_type):
        return [(field.name, _type_name(field.type)) for field in data_type]
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match. Doubles use a tolerance, as summation order varies."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert _type_name(pa.struct(actual.schema)) == _type_name(
        pa.struct(expected.schema)
    )
    sort_columns = sorted(
        actual.schema.names, key=lambda name: actual[name].type == pa.float64()
    )
    actual_rows = collect_sorted_rows(actual, *sort_columns)
    expected_rows = collect_sorted_rows(expected, *sort_columns)
    assert len(actual_rows) == len(expected_rows)
    assert [
        pair for pair in zip(actual_rows, expected_rows) if not _values_equal(*pair)
    ][:3] == []


def physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of ``df.explain`` as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def read_text_lines(directory: Path, pattern: str = "**") -> list[str]:
    """Read all lines from the text part files under ``directory``, in file path order."""
    files = sorted(directory.glob(f"{pattern}/part-*.txt"))
    return [
        line for file in files for line in file.read_bytes().decode().split("\n")[:-1]
    ]


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the Spark jobs triggered by ``action``, across all threads."""

    def get_total_jobs() -> int:
        return spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()

    jobs_before = get_total_jobs()
    action()
    return get_total_jobs() - jobs_before
