"""Read and write wide-format sensor CSVs: a date and ten sensor columns, all read as strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.sources.feeds import SENSOR_CELLS, WIDE_SENSOR_SCHEMA

COLUMNS = ("date_text", *SENSOR_CELLS)
HEADER = ("date", *(f"Sensor-{number}" for number in range(1, 11)))

# Quoting follows RFC 4180.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
}

# Set the line separator explicitly, as auto-detection also normalizes line breaks inside fields.
LINE_END = {False: "\n", True: "\r\n"}


def read_site_files(
    spark: SparkSession, input_dir: str, crlf: bool = False, splittable: bool = False
) -> DataFrame:
    """Read the CSV files in ``input_dir/site=<name>``, skipping headers. Empty fields are null.

    Quoted fields may contain line breaks, so each file is read by a single task. Set ``splittable``
    only if there are no multiline fields; it lets multiple tasks read a large file in parallel.
    """
    df = spark.read.options(**CSV_OPTIONS, multiLine=not splittable).csv(
        input_dir,
        schema=f"{WIDE_SENSOR_SCHEMA}, site string",
        header=True,
        lineSep=LINE_END[crlf],
    )
    # Spark reads an empty site partition value as null.
    return df.select(F.coalesce("site", F.lit("")).alias("site"), *COLUMNS)


def stream_headerless_files(
    spark: SparkSession,
    input_dir: str,
    files_per_batch: int | None = None,
    crlf: bool = False,
    splittable: bool = False,
) -> DataFrame:
    """Stream headerless CSV files from ``input_dir``, parsed as in :func:`read_site_files`."""
    reader = spark.readStream.options(**CSV_OPTIONS, multiLine=not splittable)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.csv(input_dir, schema=WIDE_SENSOR_SCHEMA, lineSep=LINE_END[crlf])


def write_site_files(df: DataFrame, output_dir: str) -> None:
    """Write wide rows to a new directory in the layout expected by :func:`read_site_files`."""
    export_df = df.select(*COLUMNS, "site").toDF(*HEADER, "site")
    export_df.write.options(**CSV_OPTIONS).partitionBy("site").csv(
        output_dir, header=True
    )


def write_headerless_files(df: DataFrame, output_dir: str) -> None:
    """Append wide rows to ``output_dir`` as headerless CSV files."""
    df.select(*COLUMNS).write.options(**CSV_OPTIONS).csv(
        output_dir, mode="append", quoteAll=True
    )
