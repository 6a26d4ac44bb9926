"""Read plain files as feeds, assigning ``seq`` by file name and position within the file."""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddyline.filesystem import FileSystem
from eddyline.operators.joins import lookup_join
from eddyline.session import materialize

# Maps each line-delimited text feed to its text column.
TEXT_COLUMN = {
    "ad_lines": "line",
    "flight_lines": "line",
    "transfer_messages": "payload",
    "point_messages": "payload",
    "control_messages": "payload",
}
FILE_SPLIT_COLUMNS = ["_file", "_split_start"]


def with_file_position(df: DataFrame) -> DataFrame:
    """Add file position and arrival time columns. ``df`` must come directly from a file reader.

    Each file split is read sequentially by a single task, so its rows get consecutive IDs.
    """
    return df.selectExpr(
        "*",
        "_metadata.file_modification_time AS arrived_at",
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS _file",
        "_metadata.file_block_start AS _split_start",
        "monotonically_increasing_id() AS _id",
    )


def with_line_numbers(
    df: DataFrame, after: int = 0, header_lines: int = 0
) -> DataFrame:
    """Convert file positions to ``file``, ``line_no`` and a ``seq`` starting at ``after + 1``.

    The first ``header_lines`` of each file are dropped and count only toward ``line_no``. Only the
    per-split row counts are sorted, which avoids shuffling the rows themselves.
    """
    materialized_df = materialize(df)
    split_stats = materialized_df.groupBy(*FILE_SPLIT_COLUMNS).agg(
        F.count("*").alias("_n"), F.max("_id").alias("_last_id")
    )
    file_window = Window.partitionBy("_file").orderBy("_split_start")
    data_row_count = F.expr(f"greatest(least(_n, _last_line - {header_lines}), 0)")
    split_offsets = split_stats.withColumn(
        "_last_line", F.sum("_n").over(file_window)
    ).select(
        *FILE_SPLIT_COLUMNS,
        F.expr("_last_line - _last_id").alias("line_no"),
        (
            after
            + F.sum(data_row_count).over(Window.orderBy(*FILE_SPLIT_COLUMNS))
            - F.col("_last_id")
        ).alias("seq"),
    )
    return (
        lookup_join(materialized_df, split_offsets, FILE_SPLIT_COLUMNS, row_id="_id")
        .withColumns({name: F.col("_id") + F.col(name) for name in ("line_no", "seq")})
        .filter(F.col("line_no") > header_lines)
        .withColumnRenamed("_file", "file")
        .drop("_split_start", "_id")
    )


def read_numbered_lines(
    spark: SparkSession, input_dir: str, header_lines: int = 0
) -> DataFrame:
    """Read text files recursively, adding a relative ``file_name``; see :func:`with_line_numbers`.

    File names are sorted in byte order. Lines may end in LF, CR or CRLF, and a leading byte-order
    mark is stripped from each file.
    """
    lines = spark.read.text(input_dir, recursiveFileLookup=True).withColumnRenamed(
        "value", "line"
    )
    root = urlsplit(
        FileSystem(spark, input_dir).qualified(input_dir), allow_fragments=False
    ).path
    relative_path = F.split("file", f"\\Q{root}/\\E", 2)[1]
    numbered_df = with_line_numbers(
        with_file_position(lines), header_lines=header_lines
    )
    return numbered_df.withColumn("file_name", relative_path).drop("file")
