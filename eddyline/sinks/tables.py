"""File-based tables with numbered, atomic commits.

Spark may replay a micro-batch, and a batch job may fail mid-write. Each write therefore goes to a
hidden staging directory that is then renamed to ``commit=<number>``; an already committed number is
skipped. A commit is either an append or, when its name ends in ``-full<n>``, a full snapshot.
A table supports one writer at a time and requires a file system with atomic directory renames.

Data written by a previous run is never deleted. When a batch job overwrites or expires it, it is
moved to a ``_superseded`` directory next to the table, where it stays until manually cleaned up.
"""

import json
import posixpath
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eddyline.filesystem import FileSystem

Transform = Callable[[DataFrame], DataFrame]

COMMIT_NAME = re.compile(r"commit=(\d+)(?:-full(\d+))?")

# Every COMPACT_EVERY commits, compact if the table's growth ratio has reached COMPACT_AT_GROWTH.
# COMMIT_COST_BYTES estimates the fixed overhead of opening a commit, in equivalent bytes read.
COMPACT_EVERY = 16
COMPACT_AT_GROWTH = 0.25
COMMIT_COST_BYTES = 16 * 2**20

# Aggregate functions for merging rows with the same key. min_by and max_by take an ordering column.
MERGE_RULES = {
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
    "union": lambda array_col: F.array_distinct(F.flatten(F.collect_set(array_col))),
    "min_by": F.min_by,
    "max_by": F.max_by,
}


class Commit(NamedTuple):
    """A commit number and the count of full table rewrites at that number."""

    number: int
    rewrite: int = 0

    @property
    def name(self) -> str:
        return f"commit={self.number:012d}" + (
            f"-full{self.rewrite}" if self.rewrite else ""
        )


class CommitFolder:
    """Manages the commits in a directory, independent of their data format."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._files = FileSystem(spark, path)
        self._written: set[Commit] = set()

    def folder(self, commit: Commit) -> str:
        """Return the directory path of ``commit``."""
        return f"{self.path}/{commit.name}"

    def commits(self) -> list[Commit]:
        """List all commits, oldest first."""
        matches = map(COMMIT_NAME.fullmatch, self._files.names_in(self.path))
        return sorted(
            Commit(int(match[1]), int(match[2] or 0)) for match in matches if match
        )

    def live_commits(self, before: int | None = None) -> list[Commit]:
        """List the commits in the current table version, or the version preceding ``before``."""
        commits = [c for c in self.commits() if before is None or c.number < before]
        snapshot_index = max(
            (i for i, commit in enumerate(commits) if commit.rewrite), default=0
        )
        return commits[snapshot_index:]

    def next_rewrite(self) -> Commit:
        """Return a commit that supersedes all existing ones without using a new commit number."""
        latest = max(self.commits(), default=Commit(0))
        return Commit(latest.number, latest.rewrite + 1)

    def commit(self, commit: Commit, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` on a staging directory, then publish it atomically."""
        self._show(self._stage(write_fn), commit)

    def _stage(self, write_fn: Callable[[str], None]) -> str:
        staging_path = f"{self.path}/_writing-{uuid.uuid4().hex}"
        write_fn(staging_path)
        return staging_path

    def _show(self, staging_path: str, commit: Commit) -> None:
        self._files.rename(staging_path, self.folder(commit))
        self._written.add(commit)

    def retire(self, subpath: str) -> None:
        """Remove a commit directory, or one of its subdirectories, from the table.

        The directory is deleted if this instance wrote it, and otherwise moved to ``_superseded``.
        """
        if any(subpath.partition("/")[0] == commit.name for commit in self._written):
            self._files.remove(f"{self.path}/{subpath}")
        else:
            parent, name = posixpath.split(self.path.rstrip("/"))
            archive_path = posixpath.join(
                parent, "_superseded", f"{name}-{uuid.uuid4().hex}", subpath
            )
            self._files.rename(f"{self.path}/{subpath}", archive_path)

    def size(self, commits: Sequence[Commit]) -> int:
        """Return the total size of ``commits`` in bytes."""
        return sum(self._files.size(self.folder(commit)) for commit in commits)

    def superseded(self, before: int | None = None) -> list[Commit]:
        """List the commits superseded by a later full snapshot."""
        oldest_live = min(self.live_commits(before), default=Commit(0))
        return [commit for commit in self.commits() if commit < oldest_live]

    def vacuum(self, before: int | None = None) -> None:
        """Delete superseded commits, but only those written by this instance."""
        for commit in self._written.intersection(self.superseded(before)):
            self._files.remove(self.folder(commit))
            self._written.remove(commit)


class MetadataStore(CommitFolder):
    """Persists small state values across micro-batches without triggering Spark jobs."""

    def read(self, before: int | None = None) -> dict:
        """Return the current values, or the values preceding commit ``before``."""
        for commit in self.live_commits(before):
            return json.loads(
                self._files.read_text(f"{self.folder(commit)}/values.json")
            )
        return {}

    def write(self, values: dict, number: int) -> None:
        """Overwrite the values as commit ``number``, unless that commit already exists."""
        if Commit(number, 1) not in self.commits():
            self.vacuum(number)
            payload = json.dumps(values)
            self.commit(
                Commit(number, 1),
                lambda dest: self._files.write_text(f"{dest}/values.json", payload),
            )


class Table(CommitFolder):
    """A table with an explicit schema. Reads return an empty DataFrame until the first commit."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        super().__init__(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = list(partition_by)
        self.file_format = file_format
        self.merge_rules: Mapping[str, str] = {}
        self._last_number = max(self.commits(), default=Commit(-1)).number

    def empty(self) -> DataFrame:
        """Return an empty DataFrame that the optimizer can prune from unions and joins."""
        return self.spark.createDataFrame([], self.schema).limit(0)

    def read_commits(
        self, commits: Sequence[Commit], keys: DataFrame | None = None
    ) -> DataFrame:
        """Read ``commits``, optionally filtered by a null-safe semi join with ``keys``."""
        if not commits:
            return self.empty()
        df = self._load([self.folder(commit) for commit in commits], self.path)
        if keys is None:
            return df
        join_expr = " AND ".join(
            f"stored.{name} <=> wanted.{name}" for name in keys.columns
        )
        return df.alias("stored").join(
            keys.distinct().alias("wanted"), F.expr(join_expr), "semi"
        )

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally at the version preceding ``before`` or filtered to ``keys``."""
        return self.read_commits(self.live_commits(before), keys)

    def needs(self, number: int) -> bool:
        """Return whether commit ``number`` has yet to be written."""
        return number > self._last_number

    def append(self, rows: DataFrame, number: int | None = None) -> None:
        """Append ``rows`` as commit ``number`` (default: the next), unless already committed."""
        number = self._last_number + 1 if number is None else number
        if self.needs(number):
            self.commit(Commit(number), self._writer(rows))

    def append_and_read(self, rows: DataFrame, number: int) -> DataFrame:
        """Append ``rows`` and read them back so downstream outputs avoid recomputing them."""
        self.append(rows, number)
        return self.read_commits([Commit(number)])

    def replace(self, rows: DataFrame, number: int | None = None) -> None:
        """Overwrite the table with ``rows`` as commit ``number``, unless already committed.

        With ``number``, the previous version stays readable in case the batch is replayed. Without
        it, all superseded commits are removed from the table directory, and no new commit is
        published if the data is unchanged.
        """
        if number is None:
            staging_path = self._stage(self._writer(rows))
            if self.commits() and _compute_checksum(
                self._load([staging_path], staging_path)
            ) == _compute_checksum(self.read()):
                self._files.remove(staging_path)
            else:
                self._show(staging_path, self.next_rewrite())
            for commit in self.superseded():
                self.retire(commit.name)
        elif self.needs(number):
            self.vacuum(number)
            self.commit(Commit(number, 1), self._writer(rows))

    def append_or_compact(
        self,
        rows: DataFrame,
        number: int | None = None,
        compact: Transform = lambda rows: rows,
    ) -> None:
        """Append ``rows``, periodically rewriting the full table with ``compact`` instead.

        Compaction runs only after the table has grown by a fixed ratio, so its amortized cost is
        proportional to the appended data regardless of table size.
        """
        number = self._last_number + 1 if number is None else number
        commits = self.live_commits(number) if number % COMPACT_EVERY == 0 else []
        growth_bytes = self.size(commits[1:]) + COMMIT_COST_BYTES * len(commits)
        if commits and growth_bytes >= COMPACT_AT_GROWTH * self.size(commits[:1]):
            self.replace(
                compact(self.read_commits(commits).union(self._arrange(rows))), number
            )
        else:
            self.append(rows, number)

    def _arrange(self, rows: DataFrame) -> DataFrame:
        """Select and cast columns to match the table schema before writing."""
        fields = self.schema.fields
        return rows.selectExpr(
            *(f"CAST({f.name} AS {f.dataType.simpleString()})" for f in fields)
        )

    def _load(self, paths: list[str], base_path: str) -> DataFrame:
        df = self.spark.read.load(
            paths, self.file_format, self.schema, basePath=base_path
        )
        return df.selectExpr(*self.schema.names)

    def _writer(self, rows: DataFrame) -> Callable[[str], None]:
        rows = self._arrange(rows)
        for name, rule in self.merge_rules.items():
            rows = rows.withMetadata(name, {"merge": rule})
        return rows.write.format(self.file_format).partitionBy(self.partition_by).save

    def _show(self, staging_path: str, commit: Commit) -> None:
        super()._show(staging_path, commit)
        self._last_number = max(self._last_number, commit.number)


def _compute_checksum(rows: DataFrame) -> tuple:
    row_hash = F.xxhash64(*rows.columns, *map(F.isnull, rows.columns))
    return tuple(rows.agg(F.count("*"), F.sum(row_hash.cast("decimal(38, 0)"))).first())


class MergeTable:
    """A merge-on-read table with one row per key, maintained through upserts.

    ``combine`` aggregates rows to one per key and must be associative. A merge writes only the
    aggregated changes, so its cost scales with the batch rather than the table. Changes that have
    not been compacted yet are applied at read time.
    """

    def __init__(self, table: Table, keys: Sequence[str], combine: Transform):
        self.table = table
        self.keys = list(keys)
        self.combine = combine

    def merge(self, updates_df: DataFrame, number: int | None = None) -> None:
        """Upsert ``updates_df`` as commit ``number``, unless already committed."""
        self.table.append_or_compact(self.combine(updates_df), number, self.combine)

    def read(
        self, before: int | None = None, keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Return one row per key, optionally filtered to the keys present in ``keys_of``."""
        commits = self.table.live_commits(before)
        keys_df = None if keys_of is None else keys_of.select(*self.keys)
        df = self.table.read_commits(commits, keys_df)
        return self.combine(df) if len(commits) > 1 else df


def merged(rows: DataFrame, keys: Sequence[str], rules: Mapping[str, str]) -> DataFrame:
    """Aggregate by ``keys`` using each column's rule: a ``MERGE_RULES`` name and its arguments."""
    parsed_rules = {name: rule.split() for name, rule in rules.items()}
    agg_exprs = (
        MERGE_RULES[op](name, *args).alias(name)
        for name, (op, *args) in parsed_rules.items()
    )
    return rows.groupBy(*keys).agg(*agg_exprs)


def build_merge_table(table: Table, keys: Sequence[str], **rules: str) -> MergeTable:
    """Build a :class:`MergeTable` that stores ``rules`` in column metadata for readers to apply."""
    table.merge_rules = rules
    return MergeTable(table, keys, partial(merged, keys=keys, rules=rules))


def store(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back."""
    table = Table(rows.sparkSession, path, rows.schema, partition_by)
    table.replace(rows)
    return table.read()


def write_text_lines(rows: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Overwrite ``path`` with the ``line`` column as text, partitioned by ``partition_col``."""
    table = Table(
        rows.sparkSession,
        path,
        f"line string, {partition_col} string",
        [partition_col],
        "text",
    )
    table.replace(rows)
    return table.read()


def read_table(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the table at ``path``, inferring its schema and merge rules from the files.

    For a table with merge rules, apply all upserts and return one row per key.
    """
    table = CommitFolder(spark, path)
    commit_paths = [table.folder(commit) for commit in table.live_commits()]
    df = spark.read.load(commit_paths, file_format, basePath=path).drop("commit")
    rules = {
        field.name: field.metadata["merge"]
        for field in df.schema
        if "merge" in field.metadata
    }
    if not rules or len(commit_paths) == 1:
        return df
    keys = [name for name in df.columns if name not in rules]
    return merged(df, keys, rules).select(*df.columns)
