"""Delivery of streaming results to an external server."""

import logging

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from eddyline.operators.replies import reply_action
from eddyline.session import materialize
from eddyline.sinks import servers
from eddyline.sinks.servers import REPLY_SCHEMA, REQUEST_SCHEMA, Sender
from eddyline.streaming.job import StreamJob

# Pickle the clients by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(servers)

log = logging.getLogger(__name__)


class DeliveryError(RuntimeError):
    """Raised when delivery fails permanently for a reason other than a malformed entry."""


class DeliveryWriter:
    """Sends entries directly from the executors and logs the final reply for each.

    Malformed entries are dropped and logged with their text. Any other failure that persists after
    retries is logged with its cause in ``<name>_failures`` and fails the batch, which is resent on
    restart. Delivery is idempotent: documents have fixed ids, and a resent point overwrites the
    original. The server is set up before the first entry of each run. A dry run only writes to
    ``<name>_requests``.
    """

    def __init__(self, job: StreamJob, name: str, sender: Sender):
        self.sender = sender
        self.replies = job.table(
            f"{name}_replies", f"{REPLY_SCHEMA}, action string", ["action"]
        )
        self.failures = job.table(f"{name}_failures", REPLY_SCHEMA)
        self.requests = job.table(f"{name}_requests", REQUEST_SCHEMA)
        self._is_set_up = False

    def deliver(self, entries: DataFrame, batch_id: int) -> None:
        """Send each entry's ``line`` and log the reply under its ``entry_id``."""
        entries = entries.select("entry_id", "line")
        if self.sender.dry_run:
            self._record(entries, batch_id)
        elif self.replies.needs(batch_id):
            self._send(entries, batch_id)

    def _record(self, entries: DataFrame, batch_id: int) -> None:
        requests = entries.mapInArrow(self.sender.recorded, REQUEST_SCHEMA)
        if not self.requests.commits():
            setup_requests = pa.table(
                self.sender.requests_of(lambda sender: sender.server.set_up())
            )
            requests = entries.sparkSession.createDataFrame(
                setup_requests, REQUEST_SCHEMA
            ).union(requests)
        self.requests.append(requests, batch_id)

    def _send(self, entries: DataFrame, batch_id: int) -> None:
        if not self._is_set_up and (setup_errors := self.sender.server.set_up()):
            self._fail(f"the server could not be set up: {setup_errors}")
        self._is_set_up = True
        raw_replies = entries.mapInArrow(self.sender, REPLY_SCHEMA)
        replies = materialize(raw_replies).withColumn("action", reply_action())
        failures = replies.filter("action IN ('retry', 'fail')")
        if (failure := failures.first()) is not None:
            self.failures.append(failures)
            self._fail(f"entry {failure.entry_id} was refused: {failure.causes}")
        self.replies.append(replies, batch_id)

    @staticmethod
    def _fail(message: str) -> None:
        log.error(message)
        raise DeliveryError(message)
