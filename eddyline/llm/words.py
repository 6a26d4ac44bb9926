"""Vectorized tokenization and 64-bit hashing, with words stored as offsets into one byte array."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE = ord(" ")
# Longer byte strings are hashed individually instead of with vectorized operations.
MAX_VECTOR_BYTES = 32
LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, MIX_1, MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def build_normalization_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ASCII separators to spaces."""
    return bytes(
        SPACE if chr(byte) in separators else byte for byte in range(256)
    ).lower()


def _ascii_except(excluded: str) -> str:
    return "".join(chr(code) for code in range(128) if chr(code) not in excluded)


# Non-ASCII characters are always treated as word characters.
NON_WHITESPACE_TABLE = build_normalization_table(string.whitespace)
ALPHANUMERIC_TABLE = build_normalization_table(
    _ascii_except(string.ascii_letters + string.digits)
)
ALPHABETIC_TABLE = build_normalization_table(_ascii_except(string.ascii_letters))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * MIX_1
    values = (values ^ (values >> 27)) * MIX_2
    return values ^ (values >> 31)


def normalize_to_bytes(texts: pa.Array, table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Translate the texts with ``table`` and return the concatenated bytes and their offsets.

    The offsets mark the start of each text and the end of the last. Each text is padded with a
    space on both sides, and trailing padding makes it safe to read past the last text.
    """
    padded = pc.binary_join_element_wise(" ", texts.cast(pa.string()), " ", "")
    offsets = np.frombuffer(padded.buffers()[1], np.int32, len(texts) + 1).astype(
        np.int64
    )
    data = padded.buffers()[2][: offsets[-1]].to_pybytes().translate(table)
    return np.frombuffer(data + b" " * 8, np.uint8), offsets


def hash_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash the given byte ranges of a :func:`normalize_to_bytes` buffer, eight bytes at a time."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    first_blocks = uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first_blocks + lengths.astype(np.uint64) * GOLDEN)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, MAX_VECTOR_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        next_blocks = (
            uint64_view[starts[pending] + offset]
            & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ next_blocks)
        pending = pending[remaining_bytes > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Compute an order-sensitive hash for each n-gram of ``size`` consecutive hashes."""
    num_ngrams = max(len(hashes) - size + 1, 0)
    ngram_hashes = hashes[:num_ngrams].copy()
    for shift in range(1, size):
        ngram_hashes *= GOLDEN
        ngram_hashes += hashes[shift : shift + num_ngrams]
    return mix64(ngram_hashes)


class TokenizedTexts:
    """A batch of texts with globally indexed words. Text ``t`` starts at word ``first[t]``."""

    def __init__(self, texts: pa.Array, table: bytes):
        self.data, offsets = normalize_to_bytes(texts, table)
        boundaries = np.flatnonzero(np.diff(self.data != SPACE)) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        self.hashes = hash_bytes(self.data, self.starts, self.ends - self.starts)

    def run_starts(self, size: int) -> np.ndarray:
        """Return the start indices of all ``size``-word n-grams that lie within a single text."""
        end_text_indices = self.owners[size - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indices)] == end_text_indices)

    def between(self, start: int, end: int) -> list[bytes]:
        """Return the normalized words from ``start`` (inclusive) to ``end`` (exclusive)."""
        return self.data[self.starts[start] : self.ends[end - 1]].tobytes().split()
