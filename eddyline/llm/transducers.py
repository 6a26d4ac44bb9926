"""State machines for :mod:`eddyline.llm.bpe`: encoding bytes to tokens and decoding to text."""

from collections.abc import Iterable, Iterator, Mapping
from math import inf

import numpy as np

from eddyline.llm.tasks import BoundedCache

# Maps each UTF-8 lead byte to its sequence length and the valid range of the second byte.
UTF8_LEADS = {
    lead: (length, second_range)
    for leads, length, second_range in (
        (range(0xC2, 0xE0), 2, range(0x80, 0xC0)),
        (range(0xE0, 0xE1), 3, range(0xA0, 0xC0)),
        (range(0xE1, 0xED), 3, range(0x80, 0xC0)),
        (range(0xED, 0xEE), 3, range(0x80, 0xA0)),
        (range(0xEE, 0xF0), 3, range(0x80, 0xC0)),
        (range(0xF0, 0xF1), 4, range(0x90, 0xC0)),
        (range(0xF1, 0xF4), 4, range(0x80, 0xC0)),
        (range(0xF4, 0xF5), 4, range(0x80, 0x90)),
    )
    for lead in leads
}
UTF8_CONTINUATION = range(0x80, 0xC0)
REPLACEMENT = "�"


class BpeTransducer:
    """Single-pass, left-to-right byte-pair encoder.

    A token sequence is the encoding of its bytes if and only if no merge would cross the boundary
    between adjacent tokens (Berglund and van der Merwe, 2023). This defines a nondeterministic
    transducer over token boundaries, which is determinized lazily: a state holds the bytes read
    since the last boundary shared by all candidate segmentations, and each transition is computed
    on first use. The maximum number of pending bytes depends on the vocabulary, not the text. The
    transition cache is cleared when it reaches ``max_transitions``, which does not affect output.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_transitions: int = 400_000):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = ranks
        self._max_transitions = max_transitions
        self._longest = max(map(len, ranks))
        self._unfinished = {token[:end] for token in ranks for end in range(len(token))}
        self._merges = BoundedCache(self._compile, longest=self._longest)
        self._forget()

    def _forget(self) -> None:
        # State ids are multiples of 256, so state + byte uniquely identifies a transition.
        self._numbers = {b"": 0}
        self._waiting = [b""]
        self._last_starts = [(0,)]
        self._transitions: dict[int, tuple[int, bytes]] = {}
        self._endings: dict[int, bytes] = {}

    def _compile(self, token: bytes) -> list[tuple[float, bytes, bytes]]:
        """Return (next merge rank, first part, last part) for each stage of merging ``token``.

        Returns an empty list if the token is unreachable by merges.
        """
        parts = [token[i : i + 1] for i in range(len(token))]
        stages = []
        while len(parts) > 1:
            pairs = enumerate(zip(parts, parts[1:]))
            rank, pos = min(
                (self.ranks.get(left + right, inf), i) for i, (left, right) in pairs
            )
            if rank == inf:
                return []
            stages.append((rank, parts[0], parts[-1]))
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return [*stages, (inf, token, token)]

    def _may_follow(self, left: bytes, right: bytes) -> bool:
        """Return whether both tokens are fully merged before any cross-boundary merge applies."""
        left_stages = self._merges[left]
        right_stages = self._merges[right]
        i = 0
        j = 0
        while True:
            (left_rank, _, tail), (right_rank, head, _) = (
                left_stages[i],
                right_stages[j],
            )
            boundary_rank = self.ranks.get(tail + head, inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank > right_rank:
                j += 1
            elif left_rank < inf:
                i += 1
            else:
                return True

    def _last_start(self, pending: bytes, starts: tuple[int, ...]) -> int:
        """Return the offset of the last token in ``pending``, given that offset for each prefix."""
        for start in range(max(len(pending) - self._longest, 0), len(pending) - 1):
            token = pending[start:]
            if token in self.ranks and self._merges[token]:
                if not start or self._may_follow(pending[starts[start] : start], token):
                    return start
        return len(pending) - 1

    def _packed(self, pending: bytes, starts: tuple[int, ...], end: int) -> bytes:
        packed = b""
        while end:
            packed = (
                self.ranks[pending[starts[end] : end]].to_bytes(4, "little") + packed
            )
            end = starts[end]
        return packed

    def _determinise(self, state: int, byte: int) -> tuple[int, bytes]:
        pending = self._waiting[state >> 8] + bytes([byte])
        starts = self._last_starts[state >> 8]
        starts += (self._last_start(pending, starts),)
        candidates = {
            end for end in range(len(pending) + 1) if pending[end:] in self._unfinished
        }
        while len(candidates) > 1:
            candidates.remove(rightmost := max(candidates))
            candidates.add(starts[rightmost])
        (boundary,) = candidates
        cache_full = len(self._transitions) >= self._max_transitions
        if cache_full:
            self._forget()
        suffix = pending[boundary:]
        if suffix not in self._numbers:
            self._numbers[suffix] = len(self._waiting) << 8
            self._waiting.append(suffix)
            self._last_starts.append(
                starts if not boundary else self._starts_of(suffix)
            )
        transition = self._numbers[suffix], self._packed(pending, starts, boundary)
        if not cache_full:
            self._transitions[state + byte] = transition
        return transition

    def _starts_of(self, pending: bytes) -> tuple[int, ...]:
        n_cached = next(
            end for end in range(len(pending), -1, -1) if self._is_built(pending[:end])
        )
        starts = self._last_starts[self._numbers[pending[:n_cached]] >> 8]
        for end in range(n_cached + 1, len(pending) + 1):
            starts += (self._last_start(pending[:end], starts),)
        return starts

    def _is_built(self, pending: bytes) -> bool:
        return self._numbers.get(pending, inf) < len(self._last_starts) << 8

    def feed(self, data: Iterable[int]) -> Iterator[bytes]:
        """Yield newly finalized ids as little-endian int32 after each byte and at end of input."""
        state = 0
        for byte in data:
            state, ids = self._transitions.get(state + byte) or self._determinise(
                state, byte
            )
            yield ids
        if state not in self._endings:
            pending = self._waiting[state >> 8]
            self._endings[state] = self._packed(
                pending, self._last_starts[state >> 8], len(pending)
            )
        yield self._endings[state]

    def encode(self, piece: str) -> bytes:
        """Encode ``piece`` to packed ids as in :meth:`feed`. A vocabulary entry is one token."""
        data = piece.encode()
        rank = self.ranks.get(data)
        return b"".join(self.feed(data)) if rank is None else rank.to_bytes(4, "little")


def unpack_ids(ids: bytes) -> np.ndarray:
    """Unpack little-endian int32 token ids into an array."""
    return np.frombuffer(ids, "<i4")


def utf8_step(pending: bytes, data: bytes) -> tuple[bytes, str]:
    """Incrementally decode ``data`` after ``pending``; return the new pending bytes and the text.

    Each maximal subpart of an invalid UTF-8 sequence is replaced with one U+FFFD.
    """
    text = ""
    for byte in data:
        if pending:
            length, second_range = UTF8_LEADS[pending[0]]
            if byte in (second_range if len(pending) == 1 else UTF8_CONTINUATION):
                pending += bytes([byte])
                if len(pending) == length:
                    pending, text = b"", text + pending.decode()
                continue
            pending, text = b"", text + REPLACEMENT
        if byte in UTF8_LEADS:
            pending = bytes([byte])
        else:
            text += chr(byte) if byte < 0x80 else REPLACEMENT
    return pending, text


class StreamDecoder:
    """Incrementally decodes token ids to text, handling characters split across tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.unknown = max(ranks.values()) + 1
        self._tokens = [REPLACEMENT.encode()] * (self.unknown + 1)
        for token, rank in ranks.items():
            self._tokens[rank] = token
        transitions = [utf8_step(b"", token) for token in self._tokens]
        self._texts = np.array([text for _, text in transitions], object)
        self._begins_character = np.array([bool(pending) for pending, _ in transitions])
        self._steps = BoundedCache(lambda key: utf8_step(key[0], self._tokens[key[1]]))

    def feed(self, pending: bytes, ids: np.ndarray) -> tuple[bytes, str]:
        """Decode token ids incrementally, like :func:`utf8_step`. Unknown ids decode to U+FFFD.

        A token's text is precomputed for the case where no bytes are pending, so the state machine
        only runs from a token that ends mid-character until no pending bytes remain.
        """
        ids = np.where((ids >= 0) & (ids < self.unknown), ids, self.unknown)
        texts, pos = self._texts[ids].tolist(), 0
        for start in [0, *np.flatnonzero(self._begins_character[ids]).tolist()]:
            pos = max(pos, start)
            while pos < len(ids) and (pending or pos == start):
                pending, texts[pos] = self._steps[pending, int(ids[pos])]
                pos += 1
        return pending, "".join(texts)

    def decode(self, ids: np.ndarray) -> str:
        """Decode a complete id sequence. An incomplete trailing character becomes U+FFFD."""
        pending, text = self.feed(b"", ids)
        return text + REPLACEMENT if pending else text
