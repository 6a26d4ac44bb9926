"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ba de ki lo mu na pe ri so tu va we".split()
# Names that the operators use for their output and intermediate columns.
CLASHING_NAMES = (
    "row_key row redacted n n_words n_hit spans ids decoded coded n_tokens score predicted label "
    "matches words token block digest signature node component_id kept weight lang_pred shard rank "
    "payload record_id first passage a.b"
).split()


def generate_text(seed: int, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate ``n_words`` random words of two to four syllables each."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


LONG_TEXT = generate_text(-1, 60_000)
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (9004, "?! 123"),
    (9005, LONG_TEXT),
    (9006, "x" * 20_000),
    (9007, "Ünïcödé 東京 🙂\0 İK end"),
    (9008, "a repeated row"),
    (9008, "a repeated row"),
    (9009, "one text of a reused id"),
    (9009, "another one under that id"),
    (None, "a row without an id"),
    (None, None),
]


def frame(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a two-partition DataFrame with extra columns whose names clash with operator columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_columns = (
        F.lit("extra").alias(name)
        for name in CLASHING_NAMES
        if name not in arrow_schema.names
    )
    return spark.createDataFrame(table, schema).coalesce(2).select("*", *extra_columns)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of ``(doc_id, text)`` rows using :func:`frame`."""
    return frame(spark, rows, "doc_id bigint, text string")


def sort_null_safe(rows: Iterable) -> list:
    """Sort ``rows`` by ``repr`` so that rows containing nulls can be compared."""
    return sorted(rows, key=repr)


def query_corpus(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings", "pages", "labels"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()
