"""Helpers to run a streaming job on the edge-case feeds in several batches with fault injection."""

from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from eddyline.cli import JOBS
from eddyline.sinks import tables
from eddyline.sources.feeds import SCHEMAS
from eddyline.streaming.job import TriggerConfig, StreamJob
from tests.odd_feeds import EdgeCaseFeeds
from tests.support import add_file

# Where each feed is split into files. The second stream of a join first leads and then lags.
SPLIT_FRACTIONS = (0, 0.3, 0.7, 1)
UNEVEN_SPLIT_FRACTIONS = {
    "control_messages": (0, 0.45, 0.5, 1),
    "model_changes": (0, 0.45, 0.5, 1),
}


def add_feed_part(directory: Path, part: int, *complete_feeds: str) -> None:
    """Write one of three parts of each edge-case feed. Part 0 holds all of ``complete_feeds``."""
    for feed in SCHEMAS:
        rows = list(getattr(EdgeCaseFeeds(), feed)())
        fractions = (
            (0, 1, 1, 1)
            if feed in complete_feeds
            else UNEVEN_SPLIT_FRACTIONS.get(feed, SPLIT_FRACTIONS)
        )
        start, end = (
            int(len(rows) * fraction) for fraction in fractions[part : part + 2]
        )
        add_file(directory, feed, reversed(rows[start:end]))


@contextmanager
def crashing_once():
    """Force compaction on every commit and inject two one-time failures into each job.

    The second batch fails after all its writes. The third fails between commits: the state written
    so far is committed, but an output is not.
    """
    original_on_batch = StreamJob._on_batch
    original_commit = tables.CommitFolder.commit
    crashed = set()

    def crash_or_commit(table, new_commit, write):
        parent_dir, _, table_name = table.path.rpartition("/")
        is_output = table_name != "quarantine" and not parent_dir.endswith("/state")
        if (
            new_commit.number == 2
            and is_output
            and (parent_dir, "between") not in crashed
        ):
            crashed.add((parent_dir, "between"))
            raise RuntimeError("lost on purpose")
        original_commit(table, new_commit, write)

    def on_batch_then_crash(job, batch, batch_id):
        original_on_batch(job, batch, batch_id)
        if batch_id == 1 and job.output not in crashed:
            crashed.add(job.output)
            raise RuntimeError("lost on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tables, "COMPACT_EVERY", 1)
        patch.setattr(StreamJob, "_on_batch", on_batch_then_crash)
        patch.setattr(tables.CommitFolder, "commit", crash_or_commit)
        yield


def run_interrupted(spark, job_name: str, directory: Path, *complete_feeds: str):
    """Run a job on two files, stop it, and resume on a third. Restart after injected failures."""

    def run_with_restart(trigger: TriggerConfig):
        try:
            return JOBS[job_name](
                spark,
                str(directory / "data"),
                output=str(directory / "output"),
                pace=trigger,
            )
        except StreamingQueryException as error:
            if "lost on purpose" not in str(error):
                raise
            return run_with_restart(trigger)

    for part in (0, 1):
        add_feed_part(directory / "data", part, *complete_feeds)
    run_with_restart(TriggerConfig(files_per_batch=1, more_to_come=True))
    add_feed_part(directory / "data", 2, *complete_feeds)
    return run_with_restart(TriggerConfig(files_per_batch=1))
