"""Tests for WARC archive round trips, WARC and seekable Zstandard compliance, and partial reads."""

import hashlib
import re
import shutil
from datetime import UTC, datetime

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException

from eddyline.llm import seekable, warc
from tests.llm.corpus import LONG_TEXT, frame, sort_null_safe, generate_text
from tests.support import LARGE_INPUT_CONF, collect_sorted_rows, settings

PAGE_SCHEMA = "page_id bigint, url string, html string"
DATE = datetime(2025, 3, 9, 1, 2, 3, tzinfo=UTC)
HOT_KEY_TEXT = generate_text(0, 50)
# Synthetic inputs: a page body that mimics a WARC record, and a URL that attempts header injection.
FORGED_WARC_HEADER = "x\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
ORIGINAL_PAGES = [
    *((n, f"https://example.org/{n}", generate_text(n, 60)) for n in range(1, 40)),
    (40, "https://example.org/hot", HOT_KEY_TEXT),
    (40, "https://example.org/hot", HOT_KEY_TEXT),
    (100, None, None),
    (101, "", ""),
    (102, "https://example.org/ü\r\nWARC-Type: revisit", FORGED_WARC_HEADER),
    (103, "https://example.org/long", LONG_TEXT),
    (104, "https://example.org/small", "é" * 49 + "e"),
    (105, "https://example.org/small", "é" * 49 + "e"),
    (106, "https://example.org/enough", "é" * 50),
]
DUPLICATE_PAGES = {
    **{
        (n, "https://example.org/copy", HOT_KEY_TEXT): 40
        for n in [*range(41, 90), None]
    },
    (107, "https://example.org/enough", "é" * 50): 106,
}


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive") / "with space"
    layout = warc.ArchiveLayout(frame_bytes=2000, bundle_bytes=4000)
    with settings(spark, LARGE_INPUT_CONF):
        warc.write_archive(
            frame(spark, [*DUPLICATE_PAGES, *ORIGINAL_PAGES], PAGE_SCHEMA),
            str(archive_dir),
            DATE,
            layout,
        )
    return archive_dir


def test_round_trip_preserves_pages_and_stores_duplicates_as_revisits(spark, archive):
    def build_expected_record(page):
        payload = (page[2] or "").encode()
        original_page_id = DUPLICATE_PAGES.get(page)
        record_type, stored_payload = (
            ("revisit", None) if original_page_id else ("response", payload)
        )
        return (
            page[0],
            record_type,
            original_page_id,
            stored_payload,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
        )

    records = warc.read_archive(spark, str(archive)).toArrow()
    columns = "page_id record_type refers_to_page payload payload_bytes payload_digest".split()
    expected = map(build_expected_record, [*ORIGINAL_PAGES, *DUPLICATE_PAGES])
    assert sort_null_safe(collect_sorted_rows(records, *columns)) == sort_null_safe(
        expected
    )
    assert set(collect_sorted_rows(records, "captured_at")) == {(DATE,)}
    urls, record_ids = (
        dict(collect_sorted_rows(records, "page_id", name))
        for name in ("url", "record_id")
    )
    assert urls[100] == urls[101] == "about:blank"
    assert urls[102] == "https://example.org/%C3%BC%0D%0AWARC-Type:%20revisit"
    assert (
        dict(collect_sorted_rows(records, "page_id", "refers_to_record"))[107]
        == record_ids[106]
    )


def test_standard_zstd_reader_yields_valid_warc_records(archive):
    bundles = list(archive.glob("bundles/*.warc.zst"))
    content = b""
    assert len(bundles) > 2
    for bundle in bundles:
        assert bundle.read_bytes().endswith(bytes.fromhex("80b1ea928f"))
        reader = zstandard.ZstdDecompressor().stream_reader(
            bundle.read_bytes(), read_across_frames=True
        )
        content += reader.read()
    assert content.count(HOT_KEY_TEXT.encode()) == 2
    record_types = []
    while content:
        header = re.match(
            rb"WARC/1.1\r\nWARC-Type: (\w+).*?\r\nContent-Length: (\d+)\r\n\r\n",
            content,
            re.S,
        )
        end = header.end() + int(header[2])
        assert content[end : end + 4] == b"\r\n\r\n"
        content = content[end + 4 :]
        record_types.append(header[1])
    counts = [
        record_types.count(record_type)
        for record_type in (b"warcinfo", b"response", b"revisit")
    ]
    assert counts == [len(bundles), len(ORIGINAL_PAGES), len(DUPLICATE_PAGES)]


def test_fetch_reads_only_requested_frames_and_full_scan_detects_corruption(
    spark, archive, tmp_path
):
    archive_dir = shutil.copytree(archive, tmp_path / "damaged")
    index_df = warc.read_index(spark, str(archive_dir))
    corrupt_entry = index_df.filter("page_id = 103").first()
    bundle = archive_dir / "bundles" / corrupt_entry.bundle
    content = bytearray(bundle.read_bytes())
    seek_entry = seekable.read_seek_table(pa.BufferReader(content))[corrupt_entry.frame]
    # Simulate corruption by flipping a byte in the middle of the frame.
    content[seek_entry.start + seek_entry.size // 2] ^= 0xFF
    bundle.write_bytes(content)

    requested_df = index_df.filter(
        (index_df.bundle != corrupt_entry.bundle)
        | (index_df.frame != corrupt_entry.frame)
    )
    requested_df = requested_df.filter("page_id % 3 = 0")
    fetched_df = warc.fetch_records(requested_df.union(requested_df), str(archive_dir))
    assert collect_sorted_rows(
        fetched_df, "page_id", "record_id"
    ) == collect_sorted_rows(requested_df, "page_id", "record_id")
    with pytest.raises(PythonException, match="damaged|ZstdError"):
        warc.read_archive(spark, str(archive_dir)).collect()


def test_ignores_orphaned_bundles_from_failed_task_attempts(spark, archive, tmp_path):
    archive_dir = shutil.copytree(archive, tmp_path / "retried")
    content = next(archive_dir.glob("bundles/*")).read_bytes()
    (archive_dir / "bundles/finished-but-lost.warc.zst").write_bytes(content)
    (archive_dir / "bundles/cut-off.warc.zst").write_bytes(content[:100])
    assert warc.read_archive(spark, str(archive_dir)).count() == len(
        ORIGINAL_PAGES
    ) + len(DUPLICATE_PAGES)
    with pytest.raises(ValueError, match="seek table"):
        seekable.read_seek_table(pa.BufferReader(content[:100]))


def test_empty_input_writes_empty_archive(spark, tmp_path):
    warc.write_archive(frame(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert warc.read_archive(spark, str(tmp_path)).isEmpty()
