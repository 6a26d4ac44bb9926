"""The Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is a skippable frame, so any Zstandard reader sees only the concatenated content.
"""

import struct
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
import xxhash
import zstandard

# Magic numbers and little-endian struct formats for the seek table header, entries and footer.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HEADER, ENTRY, FOOTER = "<II", "<III", "<IBI"
CHECKSUM_FLAG = 0x80


class Frame(NamedTuple):
    """A frame's file offset and compressed size, and its content's size and checksum."""

    start: int
    size: int
    content_size: int
    checksum: int


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def write_frame(file: pa.NativeFile, content: bytes, level: int) -> Frame:
    """Compress ``content`` and append it as one frame."""
    offset = file.tell()
    size = file.write(zstandard.compress(content, level))
    return Frame(offset, size, len(content), _checksum(content))


def write_seek_table(file: pa.NativeFile, frames: Sequence[Frame]) -> None:
    """Write the seek table for ``frames`` at the end of the file."""
    table = b"".join(struct.pack(ENTRY, *frame[1:]) for frame in frames)
    table += struct.pack(FOOTER, len(frames), CHECKSUM_FLAG, SEEKABLE_MAGIC)
    file.write(struct.pack(HEADER, SKIPPABLE_MAGIC, len(table)) + table)


def read_seek_table(file: pa.NativeFile) -> list[Frame]:
    """List a file's frames, reading only the seek table at its end."""
    footer_size = struct.calcsize(FOOTER)
    footer_start = max(file.size() - footer_size, 0)
    footer = file.read_at(footer_size, footer_start).ljust(footer_size)
    n_frames, flags, magic = struct.unpack(FOOTER, footer)
    table_size = n_frames * struct.calcsize(ENTRY)
    if (flags, magic) != (CHECKSUM_FLAG, SEEKABLE_MAGIC) or table_size > footer_start:
        raise ValueError("the file does not end in a seek table with checksums")
    frames, offset = [], 0
    for entry in struct.iter_unpack(
        ENTRY, file.read_at(table_size, footer_start - table_size)
    ):
        frames.append(Frame(offset, *entry))
        offset += frames[-1].size
    return frames


def read_frame(file: pa.NativeFile, frame: Frame) -> bytes:
    """Decompress one frame and verify its checksum against the seek table."""
    content = zstandard.decompress(
        file.read_at(frame.size, frame.start), frame.content_size
    )
    if _checksum(content) != frame.checksum:
        raise ValueError(f"the frame at byte {frame.start} is damaged")
    return content
