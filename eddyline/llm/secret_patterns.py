"""Secret detection regexes: rules that are always reported, and broader candidate patterns."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

# Maps each kind to a regex that captures the secret, and the minimum length of that capture group.
RULE_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]"""
        r"""\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
CANDIDATE_PATTERNS = {
    "setting": (
        r"""(?i:pass|pwd|secret|token|key|auth|credential)\w{0,20}["']?\x20*(?:=>|:=|[:=])"""
        r"""\x20*["'`]?([!#-&(-+\--:<-_a-~]+)""",
        6,
    ),
    "login": (r"://[^\s:/@]+:([^\s/@]+)@", 3),
    "random": (r"([A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{14,}[A-Za-z0-9+/_-]=*)", 16),
}
COMPILED_PATTERNS = {
    kind: (re.compile(p, re.ASCII), n)
    for kind, (p, n) in (RULE_PATTERNS | CANDIDATE_PATTERNS).items()
}
# Distinguishes a generated string from a long word or number.
MIXED_CHARS_PATTERN = re.compile(r"[A-Za-z][0-9]|[0-9][A-Za-z]|[a-z][A-Z]")


class Match(NamedTuple):
    """A matched span as code point offsets, with ``end`` exclusive.

    ``opening`` is the start of the full regex match, which precedes ``start`` for a named secret.
    """

    kind: str
    start: int
    end: int
    opening: int


def _find_matches_of_kind(text: str, kind: str) -> Iterator[Match]:
    pattern, min_length = COMPILED_PATTERNS[kind]
    for match in pattern.finditer(text):
        if len(match[1]) >= min_length and (
            kind != "random" or MIXED_CHARS_PATTERN.search(match[1])
        ):
            yield Match(kind, *match.span(1), match.start())


def find_matches(texts: pa.Array) -> Iterator[tuple[int, str, list[Match]]]:
    """Yield the row index, text and matches (sorted by start, then kind) of each matching text."""
    matches_by_row: dict[int, list[Match]] = {}
    for kind, (pattern, _) in COMPILED_PATTERNS.items():
        # Arrow cannot list a text's matches, but it quickly filters out texts that have none.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern.pattern)
        ).to_pylist():
            matches_by_row.setdefault(row, []).extend(
                _find_matches_of_kind(texts[row].as_py(), kind)
            )
    for row, matches in sorted(matches_by_row.items()):
        if matches:
            yield row, texts[row].as_py(), sorted(
                matches, key=lambda match: match.start
            )
