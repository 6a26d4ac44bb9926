"""Time-series tables and line protocol serialization for time-series servers."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.functions.render import (
    POINT_SERIES_LINE,
    SCORE_SERIES_LINE,
    TRANSFER_SERIES_LINE,
    render,
    format_series_tags,
)
from eddyline.functions.times import (
    DAY,
    FOREVER,
    HOUR,
    SECOND,
    floor_time,
    to_micros,
    time_literal,
)
from eddyline.sinks.tables import Table

# Measurement names.
SENSORS = "sensors"
SUMMED_SENSORS = "summedSensors"
AMPLIFIED_SENSORS = "amplifiedSensors"

PERIOD_FOLDERS = "commit=*/measurement=*/period_start=*"
CITY_POINT_COLUMNS = ["seq", "measurement", "ts", "source", "target", "amount"]


class SeriesTable(Table):
    """Table of points with a ``measurement``, a timestamp ``ts`` and additional ``columns``.

    Files are partitioned by measurement and period, so time-range queries can prune partitions.
    Within a file, points are sorted by ``series_key``, if present, so filters on it can skip pages.
    Unlike a time-series server, the table does not deduplicate points by tags and timestamp.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: str, period: timedelta = DAY
    ):
        schema = f"ts timestamp, {columns}, measurement string, period_start bigint"
        super().__init__(spark, path, schema, ["measurement", "period_start"])
        self.period = period

    def _period_start(self, ts: Column | str) -> Column:
        return F.unix_seconds(floor_time(ts, self.period))

    def _arrange(self, df: DataFrame) -> DataFrame:
        points = super()._arrange(
            df.withColumn("period_start", self._period_start("ts"))
        )
        tag_columns = [name for name in self.schema.names if name == "series_key"]
        return points.sortWithinPartitions(*self.partition_by, *tag_columns)

    def between(
        self, points: DataFrame, start_us: int, end_us: int = FOREVER
    ) -> DataFrame:
        """Filter this table's ``points`` to an inclusive range of epoch microseconds."""
        start = time_literal(start_us)
        end = time_literal(end_us)
        in_periods = F.col("period_start").between(
            self._period_start(start), self._period_start(end)
        )
        return points.filter(in_periods & F.col("ts").between(start, end))

    def newest_us(self) -> int | None:
        """Return the latest timestamp in epoch microseconds, scanning only the last period."""
        points = self.read()
        latest_period = points.agg(F.max("period_start")).first()[0]
        latest_points = points.filter(F.col("period_start") == latest_period)
        return latest_points.agg(F.max(F.unix_micros("ts"))).first()[0]

    def expire(self, cutoff_us: int) -> int:
        """Delete points older than ``cutoff_us`` (epoch microseconds) and return their count.

        Fully expired partitions are dropped, and only the period containing the cutoff is
        rewritten. A stream may append concurrently. If interrupted, the operation is completed by
        the next call.
        """
        self._move_in_trimmed_periods()
        cutoff_period = cutoff_us // to_micros(self.period) * (self.period // SECOND)
        commits = self.live_commits()
        is_expired = F.col("ts") < time_literal(cutoff_us)
        candidates = self.read_commits(commits).filter(
            F.col("period_start") <= cutoff_period
        )
        n_expired = candidates.filter(is_expired).count()
        if n_expired:
            commit_names = {commit.name for commit in commits}
            periods = {
                path: int(path.rpartition("=")[2])
                for path in self._files.matching(self.path, PERIOD_FOLDERS)
                if path.partition("/")[0] in commit_names
            }
            retained = self._trim(
                [path for path in periods if periods[path] == cutoff_period],
                ~is_expired,
            )
            retained |= {path for path in periods if periods[path] > cutoff_period}
            # Retain the last commit even if it is empty, as it records which batches are complete.
            retained_commits = {path.partition("/")[0] for path in retained} | {
                commits[-1].name
            }
            expired = {
                path
                for path in periods.keys() - retained
                if path.partition("/")[0] in retained_commits
            }
            for path in expired | (commit_names - retained_commits):
                self.retire(path)
        return n_expired

    def _trim(self, partitions: list[str], keep_condition: Column) -> set[str]:
        """Rewrite ``partitions`` filtered by ``keep_condition`` and return the non-empty ones."""
        if not partitions:
            return set()
        paths = [f"{self.path}/{path}" for path in partitions]
        schema = self.schema.toDDL()
        points = self.spark.read.load(
            paths, "parquet", f"{schema}, commit string", basePath=self.path
        )
        staging_dir = self._stage(
            points.filter(keep_condition)
            .write.partitionBy("commit", *self.partition_by)
            .parquet
        )
        self._files.rename(staging_dir, f"{staging_dir}-trimmed")
        trimmed_partitions = self._move_in_trimmed_periods()
        self._files.remove(f"{staging_dir}-trimmed")
        return trimmed_partitions

    def _move_in_trimmed_periods(self) -> set[str]:
        staged_paths = self._files.matching(
            self.path, f"_writing-*-trimmed/{PERIOD_FOLDERS}"
        )
        partitions = [staged_path.partition("/")[2] for staged_path in staged_paths]
        for staged_path, partition in zip(staged_paths, partitions):
            if self._files.exists(f"{self.path}/{partition}"):
                self.retire(partition)
            self._files.rename(f"{self.path}/{staged_path}", f"{self.path}/{partition}")
        return set(partitions)


def city_series(spark: SparkSession, output_dir: str) -> SeriesTable:
    """Return the time-series table of city transfers, with one measurement per city."""
    columns = "seq bigint, source string, target string, amount bigint"
    return SeriesTable(spark, f"{output_dir}/city_series", columns, HOUR)


def to_city_points(transfers: DataFrame) -> DataFrame:
    """Convert city transfers to points, truncating timestamps to the second."""
    points = transfers.withColumns(
        {"measurement": F.col("city"), "ts": floor_time("ts", SECOND)}
    )
    return points.select(*CITY_POINT_COLUMNS)


def open_score_series_table(spark: SparkSession, output_dir: str) -> SeriesTable:
    """Return the time-series table of sensor readings and their anomaly scores."""
    columns = "seq bigint, series_key string, site string, reading float, score float"
    return SeriesTable(spark, f"{output_dir}/score_series", columns)


def to_score_points(readings: DataFrame) -> DataFrame:
    """Convert scored readings to points tagged by sensor."""
    return readings.withColumns(
        {"measurement": F.lit(SENSORS), "series_key": F.col("sensor")}
    )


def format_transfer_line() -> Column:
    """Format a city point as line protocol with second precision."""
    tags = format_series_tags(source=F.col("source"), target=F.col("target"))
    return render(TRANSFER_SERIES_LINE, tags=tags, epoch_seconds=F.unix_seconds("ts"))


def format_point_line(measurement: str) -> Column:
    """Format a keyed point as line protocol with millisecond precision."""
    return render(
        POINT_SERIES_LINE,
        measurement=F.lit(measurement),
        tags=format_series_tags(key=F.col("series_key")),
        epoch_ms=F.unix_millis("ts"),
    )


def format_score_line() -> Column:
    """Format a scored point as line protocol with millisecond precision."""
    tags = format_series_tags(key=F.col("series_key"), site=F.col("site"))
    return render(SCORE_SERIES_LINE, tags=tags, epoch_ms=F.unix_millis("ts"))


def parse_write_requests(requests: DataFrame) -> DataFrame:
    """Parse recorded single-field writes into ``series``, ``value``, ``stamp``, ``time_unit``."""
    time_unit = F.regexp_extract("url", r"/write\?.*precision=(\w+)", 1).alias(
        "time_unit"
    )
    writes = requests.select(time_unit, "body").filter("time_unit != ''")
    lines = writes.select("time_unit", F.explode(F.split("body", "\n")).alias("line"))
    return (
        lines.filter("line != ''")
        .withColumn("tail", F.substring_index("line", " ", -2))
        .selectExpr(
            "left(line, length(line) - length(tail) - 1) AS series",
            "double(regexp_extract(tail, '=(.*?)i? ', 1)) AS value",
            "bigint(substring_index(tail, ' ', -1)) AS stamp",
            "time_unit",
        )
    )
