"""HTTP clients for a time-series server and a search server. They run inside tasks.

A server is a callable that sends a list of entries and returns, for each, the chain of error kinds
that it was answered with: an empty list if the entry was stored.
"""

import base64
import json
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from http.client import HTTPException

import pyarrow as pa

Post = Callable[[str, bytes, Mapping[str, str]], tuple[int, bytes]]

# The error kinds that do not stop a job, and how often a refused entry is sent again.
QUEUE_FULL = "queue_full"
MALFORMED_DOCUMENT = "malformed_document"
CAUSE_OF_STATUS = {400: MALFORMED_DOCUMENT, 429: QUEUE_FULL}
MAX_RETRIES = 3

REPLY_SCHEMA = "entry_id string, n_attempts int, causes array<string>, line string"
REQUEST_SCHEMA = (
    "request_id string, method string, url string, authorized boolean, body string"
)
TIMEOUT_SECONDS = 30

# How the search server is to store sensor documents.
SENSOR_MAPPING = {
    "timestamp": "date",
    "sensor": "text",
    "value": "float",
    "score": "float",
}


def http_post(
    url: str, body: bytes, headers: Mapping[str, str], method: str = "POST"
) -> tuple[int, bytes]:
    """The status and body of the answer to a request."""
    request = urllib.request.Request(url, body, method=method)
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        with urllib.request.urlopen(request, timeout=TIMEOUT_SECONDS) as answer:
            return answer.status, answer.read()
    except urllib.error.HTTPError as refusal:
        return refusal.code, refusal.read()


def _get_status_causes(status: int) -> list[str]:
    return [] if status < 300 else [CAUSE_OF_STATUS.get(status, f"http_{status}")]


def _encode_body(lines: list[str]) -> bytes:
    return "".join(f"{line}\n" for line in lines).encode()


def _get_transport_causes(error: Exception) -> list[str]:
    reason = error.reason if isinstance(error, urllib.error.URLError) else error
    known = {TimeoutError: "timeout", ConnectionRefusedError: "connection_refused"}
    return ["transport", known.get(type(reason), type(reason).__name__)]


@dataclass(frozen=True, kw_only=True)
class _Client:
    """With a ``user``, every request carries the credentials by basic authentication."""

    user: str = ""
    password: str = field(default="", repr=False)
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    post: Post = http_post
    put: Post = field(default_factory=lambda: partial(http_post, method="PUT"))

    def _ask(
        self, call: Post, url: str, body: bytes, content_type: str
    ) -> tuple[list[str], bytes]:
        headers = {"Content-Type": content_type, **self.headers}
        if self.user:
            credentials = base64.b64encode(
                f"{self.user}:{self.password}".encode()
            ).decode()
            headers["Authorization"] = f"Basic {credentials}"
        try:
            status, answer = call(url, body, headers)
        except (OSError, HTTPException) as error:
            return _get_transport_causes(error), b""
        return _get_status_causes(status), answer


@dataclass(frozen=True)
class SeriesServer(_Client):
    """Takes points in line protocol, timed in the unit ``precision``."""

    url: str
    database: str
    precision: str = "ms"
    create: bool = False

    def set_up(self) -> list[str]:
        """If asked to ``create`` the database, do so. One that exists stays as it is."""
        if not self.create:
            return []
        statement = f"CREATE DATABASE {json.dumps(self.database, ensure_ascii=False)}"
        form = urllib.parse.urlencode({"q": statement}).encode()
        return self._ask(
            self.post, f"{self.url}/query", form, "application/x-www-form-urlencoded"
        )[0]

    def __call__(self, lines: list[str]) -> list[list[str]]:
        query = urllib.parse.urlencode(
            {"db": self.database, "precision": self.precision}
        )
        causes, _ = self._ask(
            self.post, f"{self.url}/write?{query}", _encode_body(lines), "text/plain"
        )
        if causes == [MALFORMED_DOCUMENT] and len(lines) > 1:
            # The server answers for a request as a whole, so halving it finds the bad lines.
            middle = len(lines) // 2
            return self(lines[:middle]) + self(lines[middle:])
        return [causes] * len(lines)


@dataclass(frozen=True)
class SearchServer(_Client):
    """Takes bulk entries, and answers for each of them."""

    url: str
    create_index: str = ""

    def set_up(self) -> list[str]:
        """Create the named index for sensor documents. One that exists stays as it is."""
        if not self.create_index:
            return []
        properties = {name: {"type": kind} for name, kind in SENSOR_MAPPING.items()}
        index = {
            "settings": {"number_of_shards": 1},
            "mappings": {"properties": properties},
        }
        url = f"{self.url}/{urllib.parse.quote(self.create_index, safe='')}"
        causes, answer = self._ask(
            self.put, url, json.dumps(index).encode(), "application/json"
        )
        return [] if b"already_exists" in answer else causes

    def __call__(self, lines: list[str]) -> list[list[str]]:
        url = f"{self.url}/_bulk"
        causes, answer = self._ask(
            self.post, url, _encode_body(lines), "application/x-ndjson"
        )
        if causes:
            # A request that is malformed as a whole says nothing about its documents.
            return [["http_400"] if causes == [MALFORMED_DOCUMENT] else causes] * len(
                lines
            )
        answer = json.loads(answer)
        if answer.get("errors") is False:
            return [[]] * len(lines)
        return [_get_status_causes(item["index"]["status"]) for item in answer["items"]]


@dataclass(frozen=True)
class Sender:
    """Sends a task's entries in requests of ``batch_size``, again if the server's queue is full.

    The pause before a retry starts at ``backoff_seconds`` and doubles each time. In a ``dry_run``
    nothing is sent: the requests are recorded, and count as accepted.
    """

    server: SeriesServer | SearchServer
    batch_size: int = 2000
    max_retries: int = MAX_RETRIES
    backoff_seconds: float = 0.05
    dry_run: bool = False

    def __post_init__(self):
        if self.batch_size < 1 or self.max_retries < 0:
            raise ValueError(
                "a request needs at least one entry, and retries cannot be negative"
            )

    def _send(self, lines: list[str]) -> tuple[list[int], list[list[str]]]:
        attempts = [0] * len(lines)
        causes = [[QUEUE_FULL]] * len(lines)
        for attempt in range(1 + self.max_retries):
            refused = [i for i, chain in enumerate(causes) if QUEUE_FULL in chain]
            if not refused:
                break
            if attempt:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            for i, chain in zip(
                refused, self.server([lines[i] for i in refused]), strict=True
            ):
                attempts[i], causes[i] = attempt + 1, chain
        return attempts, causes

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The last reply to each entry. Entries that were not stored keep their ``line``."""
        for batch in batches:
            for start in range(0, len(batch), self.batch_size):
                request = batch.slice(start, self.batch_size)
                lines = request["line"].to_pylist()
                attempts, causes = self._send(lines)
                unstored = [
                    line if chain else None for line, chain in zip(lines, causes)
                ]
                yield pa.record_batch(
                    {
                        "entry_id": request["entry_id"],
                        "n_attempts": pa.array(attempts, pa.int32()),
                        "causes": pa.array(causes, pa.list_(pa.string())),
                        "line": pa.array(unstored, pa.string()),
                    }
                )

    def requests_of(self, action: Callable[["Sender"], object]) -> pa.RecordBatch:
        """The requests that ``action`` makes through this sender, without sending them.

        Of the credentials, only their presence is recorded.
        """
        requests = []

        def record(method: str, url: str, body: bytes, headers: Mapping[str, str]):
            authorized = "Authorization" in headers
            requests.append((uuid.uuid4().hex, method, url, authorized, body.decode()))
            return 200, b'{"errors": false}'

        recorder = replace(
            self.server, post=partial(record, "POST"), put=partial(record, "PUT")
        )
        action(replace(self, server=recorder))
        fields = pa.struct(
            [tuple(column.split()) for column in REQUEST_SCHEMA.split(",")]
        )
        return pa.RecordBatch.from_struct_array(pa.array(requests, fields))

    def recorded(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The requests that would deliver the entries."""
        for batch in batches:
            yield self.requests_of(lambda sender: list(sender([batch])))
