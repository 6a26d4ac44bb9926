"""Read and write WARC 1.1 archives as seekable Zstandard bundles with deduplicated payloads.

An archive is a directory. ``bundles/*.warc.zst`` store the records, several per frame, and the
Parquet table ``index`` maps each record ID to its bundle, frame and offset within that frame.
Fetching a record therefore decompresses one frame, and a scan can split a bundle across tasks.

Each task attempt writes uniquely named bundles, and Spark commits index entries only for successful
attempts. Readers rely on the index, so an executor failure neither duplicates nor loses records.
Bundles are accessed through PyArrow, which must be configured for HDFS, S3 or GCS on a cluster.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.llm import seekable
from eddyline.operators.joins import lookup_join

LINE_END, BLOCK_END = b"\r\n", b"\r\n\r\n"
# The WARC 1.1 profile for revisit records identified by payload digest.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URI_CHARACTERS = "!#$%&'()*+,/:;=?@[]"

INDEX_SCHEMA = """record_id string, page_id bigint, record_type string, payload_record_id string,
    bundle string, frame bigint, offset bigint, length bigint"""
PARSED_RECORD_SCHEMA = "head binary, http_head binary, payload binary"
FRAMES_PER_TASK = 16


@dataclass(frozen=True)
class ArchiveLayout:
    """Size thresholds and compression settings for an archive.

    A frame is flushed once it reaches ``frame_bytes``, and a bundle rolls over once its file
    reaches ``bundle_bytes``. Larger frames compress better but make record lookups more expensive.
    Payloads smaller than ``min_revisit_bytes`` are not deduplicated.
    """

    frame_bytes: int = 2**20
    bundle_bytes: int = 2**30
    level: int = 3
    min_revisit_bytes: int = 100


def _record(headers: dict[str, object], block: bytes) -> bytes:
    headers = headers | {"Content-Length": len(block)}
    lines = (
        f"{name}: {value}".encode()
        for name, value in headers.items()
        if value is not None
    )
    return LINE_END.join([b"WARC/1.1", *lines]) + BLOCK_END + block + BLOCK_END


def _build_page_record(page: dict, date: str) -> bytes:
    is_revisit = page["record_type"] == "revisit"
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {page['payload_bytes']}"
    )
    headers = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", URI_CHARACTERS),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": f"<{page['payload_record_id']}>" if is_revisit else None,
        "Page-ID": page["page_id"],
        "Refers-To-Page-ID": page["first_page_id"] if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    return _record(headers, http_header.encode() + BLOCK_END + page["payload"])


def _build_warcinfo_record(bundle: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": bundle,
        "Content-Type": "application/warc-fields",
    }
    return _record(headers, b"software: eddyline\r\nformat: WARC File Format 1.1\r\n")


def _frames(batches: Iterator[pa.RecordBatch], date: str, frame_bytes: int):
    """Yield each frame's content and the index entries for its records."""
    content, entries = bytearray(), []
    row_chunks = (
        batch.slice(start, 256).to_pylist()
        for batch in batches
        for start in range(0, len(batch), 256)
    )
    for page in chain.from_iterable(row_chunks):
        record = _build_page_record(page, date)
        entry = {
            name: page[name]
            for name in ("record_id", "page_id", "record_type", "payload_record_id")
        }
        entries.append(entry | {"offset": len(content), "length": len(record)})
        content += record
        if len(content) >= frame_bytes:
            yield content, entries
            content, entries = bytearray(), []
    if entries:
        yield content, entries


def _make_bundle_writer(archive_dir: str, date: str, layout: ArchiveLayout):
    columns = (column.split() for column in INDEX_SCHEMA.split(","))
    index_schema = pa.schema(
        {name: pa.int64() if dtype == "bigint" else dtype for name, dtype in columns}
    )

    def write_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, bundles_dir = fs.FileSystem.from_uri(f"{archive_dir}/bundles")
        pending_frames = _frames(batches, date, layout.frame_bytes)
        for first_frame in pending_frames:
            bundle = f"{uuid.uuid4().hex}.warc.zst"
            with filesystem.open_output_stream(
                f"{bundles_dir}/{bundle}", compression=None
            ) as file:
                frames = [
                    seekable.write_frame(
                        file, _build_warcinfo_record(bundle, date), layout.level
                    )
                ]
                for content, entries in chain([first_frame], pending_frames):
                    location = {"bundle": bundle, "frame": len(frames)}
                    frames.append(seekable.write_frame(file, content, layout.level))
                    yield pa.RecordBatch.from_pylist(
                        [entry | location for entry in entries], index_schema
                    )
                    if file.tell() >= layout.bundle_bytes:
                        break
                seekable.write_seek_table(file, frames)

    return write_bundles


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Assign each page a record ID and type. Only digests are shuffled to find duplicates."""
    html = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    row_hash = F.md5(F.to_json(F.struct("page_id", "url", "digest")))
    record_id = F.regexp_replace(
        row_hash, "(.{8})(.{4}).(.{3}).(.{3})(.*)", "urn:uuid:$1-$2-3$3-8$4-$5"
    )
    records = (
        pages.select(F.col("page_id").cast("bigint"), "url", html.alias("payload"))
        .withColumns(
            {
                "payload_bytes": F.octet_length("payload"),
                "digest": F.sha2("payload", 256),
            }
        )
        .withColumn("record_id", record_id)
    )
    precedence = F.struct(F.isnull("page_id").alias("last"), "page_id", "record_id")
    duplicate_digests = (
        records.filter(F.col("payload_bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(precedence).alias("first"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    joined = lookup_join(
        records, duplicate_digests.drop("copies"), ["digest"], "left", row_id="page_id"
    )
    is_revisit = F.col("first.record_id") != F.col("record_id")
    return joined.withColumns(
        {
            "record_type": F.when(is_revisit, "revisit").otherwise("response"),
            "payload": F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
            "payload_record_id": F.coalesce("first.record_id", "record_id"),
            "first_page_id": F.col("first.page_id"),
        }
    ).drop("first")


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime | None = None,
    layout: ArchiveLayout = ArchiveLayout(),
) -> None:
    """Write one record per row (``page_id``, ``url``, ``html``) to a new archive.

    ``archive_dir`` must be an absolute path or URI. Among duplicate payloads, the one with the
    smallest ``page_id`` is written as a response and the rest as revisits. All records are
    timestamped with ``captured_at``, which defaults to the current time.

    A null ``html`` becomes an empty payload, and payloads are never split across frames. A null or
    empty ``url`` becomes ``about:blank``, and invalid URI characters are percent-encoded. A null
    ``page_id`` sorts last. Record IDs depend only on row content, so duplicate rows produce
    identical records. Empty input produces an empty archive. Other columns are ignored.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    filesystem, bundles_dir = fs.FileSystem.from_uri(f"{archive_dir}/bundles")
    filesystem.create_dir(bundles_dir)
    records = _plan_records(pages, layout.min_revisit_bytes)
    records.mapInArrow(
        _make_bundle_writer(archive_dir, date, layout), INDEX_SCHEMA
    ).write.parquet(f"{archive_dir}/index")


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the index, which maps each record to its location and the record storing its payload."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{archive_dir}/index")


def _split_records(
    content: bytes, offsets: list[int] | None
) -> Iterator[tuple[bytes, ...]]:
    """Yield the WARC header, HTTP header and payload of each record at ``offsets``.

    If no offsets are given, yield every record in the frame.
    """
    starts = offsets or [0]
    for start in starts:
        header = content[start : content.index(BLOCK_END, start)]
        block_start = start + len(header) + len(BLOCK_END)
        end = block_start + int(
            header.partition(LINE_END + b"Content-Length:")[2].partition(LINE_END)[0]
        )
        yield header, *content[block_start:end].split(BLOCK_END, 1)
        if not offsets and end + len(BLOCK_END) < len(content):
            starts.append(end + len(BLOCK_END))


def _make_frame_reader(archive_dir: str):
    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, bundles_dir = fs.FileSystem.from_uri(f"{archive_dir}/bundles")
        requested_frames = (row for batch in batches for row in batch.to_pylist())
        for bundle, bundle_rows in groupby(requested_frames, itemgetter("bundle")):
            with filesystem.open_input_file(f"{bundles_dir}/{bundle}") as file:
                frames = seekable.read_seek_table(file)
                for row in bundle_rows:
                    content = seekable.read_frame(file, frames[row["frame"]])
                    columns = zip(*_split_records(content, row.get("offsets")))
                    yield pa.record_batch(
                        list(columns), ["head", "http_head", "payload"]
                    )

    return read_frames


def _extract_header_field(name: str, header_column: str = "head") -> Column:
    value = F.regexp_extract(
        F.col(header_column).cast("string"), f"\r\n{name}: <?([^\r>]*)", 1
    )
    return F.nullif(value, F.lit(""))


def _read_records(frames: DataFrame, archive_dir: str) -> DataFrame:
    # The frame list is tiny, so set the partition count to stop Spark coalescing it into one task.
    num_partitions = int(frames.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = frames.repartition(
        num_partitions, "bundle", F.expr(f"frame div {FRAMES_PER_TASK}")
    )
    parsed = partitioned.sortWithinPartitions("bundle", "frame").mapInArrow(
        _make_frame_reader(archive_dir), PARSED_RECORD_SCHEMA
    )
    is_response = _extract_header_field("WARC-Type") == "response"
    digest = F.substring_index(_extract_header_field("WARC-Payload-Digest"), ":", -1)
    digest_error = F.raise_error(
        F.concat(
            F.lit("wrong payload digest in "), _extract_header_field("WARC-Record-ID")
        )
    )
    payload_size = F.when(is_response, F.octet_length("payload").cast("bigint"))
    return parsed.withColumns(
        {
            "record_id": _extract_header_field("WARC-Record-ID"),
            "record_type": _extract_header_field("WARC-Type"),
            "page_id": _extract_header_field("Page-ID").cast("bigint"),
            "url": _extract_header_field("WARC-Target-URI"),
            "captured_at": _extract_header_field("WARC-Date").cast("timestamp"),
            "payload_bytes": payload_size.otherwise(
                _extract_header_field("Content-Length", "http_head").cast("bigint")
            ),
            "payload_digest": (
                F.when(
                    is_response & (F.sha2("payload", 256) != digest), digest_error
                ).otherwise(digest)
            ),
            "refers_to_record": _extract_header_field("WARC-Refers-To"),
            "refers_to_page": _extract_header_field("Refers-To-Page-ID").cast("bigint"),
            "payload": F.when(is_response, F.col("payload")),
        }
    ).drop("head", "http_head")


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read all page records from the bundles. A corrupt frame or payload fails the read.

    A revisit has a null ``payload`` but reports the size and digest of the payload it refers to.
    """
    return _read_records(
        read_index(spark, archive_dir).select("bundle", "frame").distinct(), archive_dir
    )


def fetch_records(record_ids: DataFrame, archive_dir: str) -> DataFrame:
    """Fetch the records whose ``record_id`` is in ``record_ids``, reading only their frames.

    Unknown and null IDs are ignored, and duplicate IDs are fetched once. To get a revisit's
    payload, fetch its ``payload_record_id`` as listed by :func:`read_index`.
    """
    entries = read_index(record_ids.sparkSession, archive_dir).join(
        record_ids, "record_id", "left_semi"
    )
    offsets = F.sort_array(F.collect_list("offset")).alias("offsets")
    return _read_records(entries.groupBy("bundle", "frame").agg(offsets), archive_dir)
