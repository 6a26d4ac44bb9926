"""Console sink for printing results to stdout."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def print_rows(df: DataFrame) -> None:
    """Print each row as a JSON line, holding one partition at a time in driver memory."""
    json_df = df.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false", "timeZone": "UTC"})
    )
    for (line,) in json_df.toLocalIterator():
        print(line)
