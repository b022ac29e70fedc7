"""Incremental UTF-8 decoding of token ids, handling characters that span token boundaries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

_REPLACEMENT = "\ufffd".encode()
_CONTINUATION_RANGE = (0x80, 0xBF)
# Well-formed UTF-8 sequences per the Unicode standard: (lead byte range, continuation byte ranges).
_SEQUENCES = (
    ((0x00, 0x7F), ()),
    ((0xC2, 0xDF), (_CONTINUATION_RANGE,)),
    ((0xE0, 0xE0), ((0xA0, 0xBF), _CONTINUATION_RANGE)),
    ((0xE1, 0xEC), (_CONTINUATION_RANGE, _CONTINUATION_RANGE)),
    ((0xED, 0xED), ((0x80, 0x9F), _CONTINUATION_RANGE)),
    ((0xEE, 0xEF), (_CONTINUATION_RANGE, _CONTINUATION_RANGE)),
    ((0xF0, 0xF0), ((0x90, 0xBF), _CONTINUATION_RANGE, _CONTINUATION_RANGE)),
    ((0xF1, 0xF3), (_CONTINUATION_RANGE, _CONTINUATION_RANGE, _CONTINUATION_RANGE)),
    ((0xF4, 0xF4), ((0x80, 0x8F), _CONTINUATION_RANGE, _CONTINUATION_RANGE)),
)
_CONTINUATIONS_BY_LEAD_BYTE = {
    lead: ranges for (low, high), ranges in _SEQUENCES for lead in range(low, high + 1)
}


class Utf8StateMachine:
    """Incremental UTF-8 validator that emits complete characters and replaces ill-formed sequences with U+FFFD."""

    def __init__(self) -> None:
        self.held = bytearray()
        self._expected: tuple[tuple[int, int], ...] = ()

    def feed(self, data: bytes) -> bytes:
        """Consume ``data`` and return the completed characters, buffering any incomplete sequence."""
        output = bytearray()
        for byte in data:
            if self._expected and self._expected[0][0] <= byte <= self._expected[0][1]:
                self._expected = self._expected[1:]
            else:
                output += self.finish()
                if byte not in _CONTINUATIONS_BY_LEAD_BYTE:
                    output += _REPLACEMENT
                    continue
                self._expected = _CONTINUATIONS_BY_LEAD_BYTE[byte]
            self.held.append(byte)
            if not self._expected:
                output += self.held
                self.held.clear()
        return bytes(output)

    def finish(self) -> bytes:
        """Reset the state, returning U+FFFD if an incomplete sequence was buffered."""
        is_truncated = bool(self.held)
        self.held.clear()
        self._expected = ()
        return _REPLACEMENT if is_truncated else b""


class StreamDecoder:
    """Decodes token ids to well-formed UTF-8 in chunks of any size. Unknown ids become U+FFFD."""

    def __init__(self, ranks: Mapping[bytes, int]):
        by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = [by_id.get(rank, _REPLACEMENT) for rank in range(max(by_id) + 2)]
        self._table = pa.array(self._tokens, pa.large_binary())
        self._is_text = np.array(
            [
                bool(token) and Utf8StateMachine().feed(token) == token
                for token in self._tokens
            ]
        )
        self._machine = Utf8StateMachine()

    def feed(self, ids: Sequence[int] | np.ndarray) -> bytes:
        """Decode ``ids`` and return the completed characters.

        A token that is valid UTF-8 on its own resets the state machine, so runs of such tokens are copied in bulk.
        """
        ids = np.asarray(ids, np.int64)
        unknown_id = len(self._tokens) - 1
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        _, offsets, data = self._table.take(ids).buffers()
        offsets = np.frombuffer(offsets, np.int64)
        data = memoryview(data)
        parts, run_start = [], 0
        for i in [*np.flatnonzero(~self._is_text[ids]).tolist(), len(ids)]:
            if run_start < i:
                parts += [self._machine.finish(), data[offsets[run_start] : offsets[i]]]
            if i < len(ids):
                parts.append(self._machine.feed(self._tokens[ids[i]]))
            run_start = i + 1
        return b"".join(parts)

    def finish(self) -> bytes:
        """Flush the decoder and reset it for the next stream."""
        return self._machine.finish()
