"""Test that commits are atomic and idempotent, and never delete data from other runs."""

from contextlib import nullcontext
from datetime import timedelta
from itertools import count
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eddyline.filesystem import FileSystem
from eddyline.session import materialize, get_shared_folder
from eddyline.sinks import tables
from eddyline.sinks.fan_out import run_parallel_writes
from eddyline.sinks.series import SeriesTable
from eddyline.sinks.tables import Commit, MergeTable, Table
from tests.support import collect_sorted_rows

SCHEMA = "key string, n bigint"


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: Table(spark, str(tmp_path / "table"), SCHEMA)


@pytest.fixture
def row(spark):
    return lambda key, n: spark.sql("SELECT string(?) AS key, ? AS n", [key, n])


def test_append_is_idempotent_per_commit_number(open_table, row):
    assert collect_sorted_rows(open_table().read()) == []
    open_table().append(row("a", 1), 0)
    open_table().append(row("a", 2), 0)
    open_table().append(row("b", 3), 1)
    assert collect_sorted_rows(open_table().read()) == [("a", 1), ("b", 3)]
    assert collect_sorted_rows(open_table().read(before=1)) == [("a", 1)]


def test_failed_write_leaves_table_unchanged(open_table, row):
    table = open_table()
    table.replace(row("a", 1))
    with pytest.raises(Exception, match="on purpose"):
        table.replace(
            row("b", 2).union(row("c", 3).withColumn("n", F.raise_error("on purpose")))
        )
    assert collect_sorted_rows(open_table().read()) == [("a", 1)]


def test_concurrent_writer_is_rejected(open_table, row):
    first_writer = open_table()
    second_writer = open_table()
    first_writer.append(row("a", 1))
    with pytest.raises(OSError, match="another job"):
        second_writer.append(row("b", 2))
    assert collect_sorted_rows(first_writer.read()) == [("a", 1)]


def test_cleanup_removes_only_commits_from_current_run(open_table, row):
    open_table().replace(row("earlier run", 0), 0)
    table = open_table()
    for commit_number in range(1, 5):
        table.replace(row("this run", commit_number), commit_number)
    assert table.commits() == [Commit(0, 1), Commit(3, 1), Commit(4, 1)]
    assert collect_sorted_rows(table.read(before=4)) == [("this run", 3)]


def test_replace_keeps_one_copy_and_preserves_data_from_other_runs(
    open_table, row, tmp_path
):
    def read_parquet_rows(directory):
        return collect_sorted_rows(
            pq.read_table(sorted(directory.rglob("*.parquet"))), "key", "n"
        )

    for _ in range(2):
        open_table().replace(row("a", 1))
    assert read_parquet_rows(tmp_path) == [("a", 1)]
    (tmp_path / "table/notes.txt").write_text("not the table's")
    open_table().replace(row("b", 2))
    assert read_parquet_rows(tmp_path / "table") == [("b", 2)]
    assert read_parquet_rows(tmp_path / "_superseded") == [("a", 1)]
    assert (tmp_path / "table/notes.txt").exists()


@pytest.mark.parametrize("dies_at", [None, 2, 3, 4, 5])
def test_partition_expiry_tolerates_concurrent_appends_and_crashes(
    spark, tmp_path, monkeypatch, dies_at
):
    def open_series():
        return SeriesTable(
            spark, str(tmp_path / "series"), "n int", timedelta(seconds=10)
        )

    def append_points(commit_number, *seconds):
        points_df = spark.range(1).select(F.explode(F.lit(list(seconds))).alias("n"))
        stream_sink.append(
            points_df.selectExpr("n", "timestamp(n) AS ts", "'a b' AS measurement"),
            commit_number,
        )

    def rename_with_faults(fs, source, target):
        if next(rename_counter) == dies_at:
            raise OSError("lost on purpose")
        original_rename(fs, source, target)
        if target.endswith("-trimmed"):
            monkeypatch.undo()
            append_points(3, 29)
            monkeypatch.setattr(FileSystem, "rename", rename_with_faults)

    stream_sink = open_series()
    rename_counter = count(1)
    original_rename = FileSystem.rename
    for commit_number, seconds in enumerate([(1, 2), (11, 21), (12, 24, 26, 35)]):
        append_points(commit_number, *seconds)
    unaffected_files = list(tmp_path.glob("series/*/*/period_start=30/*.parquet"))
    monkeypatch.setattr(FileSystem, "rename", rename_with_faults)
    with pytest.raises(OSError) if dies_at else nullcontext():
        assert open_series().expire(25 * 10**6) == 6
    open_series().expire(25 * 10**6)

    files = sorted((tmp_path / "series").rglob("*.parquet"))
    for points in (stream_sink.read(), pq.read_table(files)):
        assert collect_sorted_rows(points, "n") == [(26,), (29,), (35,)]
    assert set() < set(unaffected_files) < set(files)


def test_compaction_preserves_merged_rows(open_table, row, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_EVERY", 3)
    sums = MergeTable(
        open_table(), ["key"], lambda df: df.groupBy("key").agg(F.sum("n").alias("n"))
    )
    for commit_number, key in enumerate(["a", None, "a", None, "b"]):
        sums.merge(row(key, 10**commit_number), commit_number)
    sums.merge(row("replayed", 1), 1)
    assert sums.table.live_commits() == [Commit(3, 1), Commit(4)]
    assert collect_sorted_rows(sums.read()) == [(None, 1010), ("a", 101), ("b", 10_000)]
    assert collect_sorted_rows(sums.read(keys_of=row(None, 0))) == [(None, 1010)]


def test_parallel_writes_complete_before_error_is_raised(spark, open_table, row):
    with pytest.raises(ZeroDivisionError):
        run_parallel_writes(
            spark, lambda: 1 / 0, lambda: open_table().append(row("a", 1))
        )
    assert collect_sorted_rows(open_table().read()) == [("a", 1)]


def test_materialize_uses_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert materialize(session.range(3)).count() == 3
    assert list(tmp_path.glob("*/rdd-*/part-*"))


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
