"""Byte-level BPE encoding and decoding of DataFrames, without a shuffle."""

import base64
import re
import sys
from collections.abc import Callable, Iterator, Mapping
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddyline.llm.tasks import (
    BoundedCache,
    apply_text_kernel,
    broadcast_to_workers,
    to_struct_array,
)
from eddyline.llm.transducers import BpeTransducer, StreamDecoder, unpack_ids
from eddyline.llm.vocabularies import read_vocabulary

# Pre-tokenization regex of the GPT-2 tokenizer family. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Characters with the Unicode White_Space property.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")
DECODE_BATCH_ROWS = 256


def read_ranks(path: Path | str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file. Each line has a Base64 token and its rank, which is also its id."""
    lines = filter(None, map(bytes.split, read_vocabulary(path).splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@cache
def _build_char_ranges(test: str, last_code: int) -> str:
    """Build regex ranges of the code points up to ``last_code`` that satisfy an Arrow predicate."""
    codes = np.r_[1:0xD800, 0xE000 : last_code + 1]
    characters = pa.array(codes.astype("<u4").view("<U1"))
    codes = codes[pc.call_function(test, [characters]).to_numpy(zero_copy_only=False)]
    runs = np.split(codes, np.flatnonzero(np.diff(codes) > 1) + 1)
    return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)


def _compile_unicode_pattern(pattern: str, last_code: int) -> re.Pattern:
    """Compile ``pattern``, expanding Unicode classes into the explicit ranges that ``re`` needs."""
    class_ranges = {
        r"\p{L}": _build_char_ranges("utf8_is_alpha", last_code),
        r"\p{N}": _build_char_ranges("utf8_is_numeric", last_code),
        r"\s": WHITE_SPACE,
    }
    standalone_classes = {
        name: f"[{ranges}]" for name, ranges in class_ranges.items()
    } | {r"\S": f"[^{WHITE_SPACE}]"}
    escape_pattern = r"\\p\{\w+\}|\\."

    def expand_classes(match: re.Match) -> str:
        return standalone_classes.get(match[0]) or re.sub(
            escape_pattern, lambda m: class_ranges.get(m[0], m[0]), match[0]
        )

    return re.compile(
        re.sub(rf"\[(?:\\.|[^\]\\])*\]|{escape_pattern}", expand_classes, pattern)
    )


def make_pretokenizer(pattern: str = SPLIT_PATTERN) -> Callable[[str], list[str]]:
    """Return a function listing ``pattern`` matches. Supports Unicode letter and number classes."""
    # Classes within the Basic Multilingual Plane compile to bitmaps and are several times faster.
    bmp_regex = _compile_unicode_pattern(pattern, 0xFFFF)
    full_regex = _compile_unicode_pattern(pattern, sys.maxunicode)
    if full_regex.groups:
        raise ValueError("the pattern must have no capturing groups")
    return lambda text: (
        full_regex if NON_BMP_PATTERN.search(text) else bmp_regex
    ).findall(text)


def _decode_batch(decoder: StreamDecoder, ids: pa.ListArray) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    end_offsets = np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
    return pa.array(
        map(decoder.decode, np.split(flat_ids, end_offsets[:-1])), pa.string()
    )


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize ``text`` without special tokens, returning ``doc_id`` and the token ``ids``.

    Each match of ``pattern`` is encoded separately. The lowest-ranked pair merges first, with ties
    going to the leftmost. ``with_decoded`` adds a ``decoded`` column holding the :func:`decode`
    result, computed in the same pass.

    Returns one row per input row, including duplicates and rows with a null id. Null or empty text
    produces an empty array, and text is never truncated. Other columns are ignored.
    """
    codec_broadcast = broadcast_to_workers(
        docs.sparkSession,
        (
            BoundedCache(BpeTransducer(ranks).encode),
            StreamDecoder(ranks) if with_decoded else None,
        ),
    )
    pretokenize = make_pretokenizer(pattern)

    def encode_batch(texts: pa.Array) -> pa.Array:
        token_cache, decoder = codec_broadcast.value
        packed = [
            b"".join(map(token_cache.__getitem__, pretokenize(text)))
            for text in texts.to_pylist()
        ]
        offsets = np.cumsum([0, *map(len, packed)]) // 4
        ids = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), unpack_ids(b"".join(packed))
        )
        return (
            to_struct_array(ids=ids, decoded=_decode_batch(decoder, ids))
            if decoder
            else to_struct_array(ids=ids)
        )

    schema = "ids array<int>, decoded string" if with_decoded else "ids array<int>"
    return docs.select(
        "doc_id", apply_text_kernel(encode_batch, schema).alias("coded")
    ).select("doc_id", "coded.*")


def decode(tokens: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode each row's token ``ids``, returning ``doc_id`` and ``text``.

    Null ids, unknown ids and invalid byte sequences decode to U+FFFD. A null or empty array decodes
    to an empty string. Rows and other columns are handled as in :func:`encode`.
    """
    decoder_broadcast = broadcast_to_workers(tokens.sparkSession, StreamDecoder(ranks))

    @F.arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for start in range(0, len(ids), DECODE_BATCH_ROWS):
                yield _decode_batch(
                    decoder_broadcast.value, ids[start : start + DECODE_BATCH_ROWS]
                )

    return tokens.select("doc_id", decode_ids("ids").alias("text"))
