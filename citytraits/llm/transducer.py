"""Byte-pair encoding (BPE) implemented as a lazily determinised finite-state transducer.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair re-encodes to itself.
This defines a nondeterministic transducer: each path either extends its current token, or ends the token if it
is compatible with the previous one. A deterministic state is the set of active paths, each with its pending
output. A token is emitted once it is in the common prefix of all pending outputs, so the lookahead depends on
the vocabulary, not the text. States are built on demand and cached; the cache is reset when it grows too large.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from citytraits.llm.words import concat_ranges

_MAX_TOKEN_BYTES = 255
# Sentinel appended to each piece to flush all pending tokens.
_END_SYMBOL = 256
# Two-level transition table: a symbol's high bits select a block within a state, and its low four bits a slot.
_STATE_SLOTS, _BLOCK_SLOTS = 17, 16


class Transducer:
    """BPE encoder for ``ranks``, where a token's id is its merge rank.

    A state consists of ``pending``, the bytes read since the last emitted token, and ``last_lengths``, where
    ``last_lengths[n]`` is the length of the last token in the encoding of ``pending[:n]``. Each suffix of
    ``pending`` that is a token prefix is an active path, whose pending output encodes the preceding bytes.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_states: int = 300_000):
        self._ranks, self._max_states = ranks, max_states
        self._tokens = pa.array(ranks, pa.large_binary())
        self._prefixes = {
            token[:end] for token in ranks for end in range(1, len(token) + 1)
        }
        self._forget()

    @staticmethod
    def check(ranks: Mapping[bytes, int]) -> None:
        """Raise ``ValueError`` if the vocabulary cannot be compiled into a transducer."""
        if (
            any(bytes([byte]) not in ranks for byte in range(256))
            or max(map(len, ranks)) > _MAX_TOKEN_BYTES
        ):
            raise ValueError(
                f"A vocabulary needs every single byte, and no token of over {_MAX_TOKEN_BYTES} bytes."
            )

    def encode(self, pieces: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per piece. Encoding is vectorised across pieces.

        A piece that is in the vocabulary encodes to that single token, even if no merge sequence produces it.
        """
        if len(self._states) > self._max_states:
            self._forget()
        piece_bytes = pa.array(pieces, pa.large_string()).cast(pa.large_binary())
        _, offsets, data = piece_bytes.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(piece_bytes) + 1)
        symbols = np.insert(
            np.frombuffer(data, np.uint8, offsets[-1]).astype(np.int16),
            offsets[1:],
            _END_SYMBOL,
        )
        ends = offsets[1:] + np.arange(len(piece_bytes))
        transitions = np.zeros(len(symbols), np.int32)
        transitions[ends] = (
            pc.index_in(piece_bytes, self._tokens).fill_null(-1).to_numpy() + 1
        )
        positions = (ends - np.diff(offsets))[transitions[ends] == 0]
        states = np.full(len(positions), self._states[b""])
        while len(positions):
            step_symbols = symbols.take(positions)
            transitions[positions] = step_transitions = self._moves(
                states, step_symbols
            )
            active = np.flatnonzero(step_symbols != _END_SYMBOL)
            positions = positions.take(active) + 1
            states = _take_int32(self._targets, step_transitions.take(active))
        starts = _take_int32(self._output_ends, transitions)
        counts = _take_int32(self._output_ends, transitions + 1) - starts
        emitting = np.flatnonzero(counts)
        ids = _take_int32(
            self._outputs, concat_ranges(starts.take(emitting), counts.take(emitting))
        )
        return ids, np.diff(np.cumsum(counts).take(ends), prepend=0)

    def lookahead(self) -> int:
        """Return the maximum number of pending bytes in any cached state."""
        return max(map(len, self._states))

    def _forget(self) -> None:
        """Reset the cache. Transition 0 means unset and fills block 0; the next transitions each emit one token."""
        self._table = array("i", [0] * _BLOCK_SLOTS)
        self._targets = array("i", [0] * (len(self._ranks) + 1))
        self._outputs = array("i", self._ranks.values())
        self._output_ends = array("i", [0, *range(len(self._ranks) + 1)])
        self._states, self._descriptions, self._stable = {}, {}, {}
        self._add_state(b"", b"\0")

    def _add_state(self, pending: bytes, last_lengths: bytes) -> None:
        self._states[pending] = state = len(self._table)
        self._descriptions[state] = pending, last_lengths
        self._table.extend([0] * _STATE_SLOTS)

    def _moves(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        transitions = _take_int32(
            self._table,
            _take_int32(self._table, states + (symbols >> 4)) + (symbols & 15),
        )
        for i in np.flatnonzero(transitions == 0).tolist():
            state, (high, low) = int(states[i]), divmod(
                symbol := int(symbols[i]), _BLOCK_SLOTS
            )
            if not self._table[state + high]:
                self._table[state + high] = len(self._table)
                self._table.extend([0] * _BLOCK_SLOTS)
            slot = self._table[state + high] + low
            if not self._table[slot]:
                emitted, target = self._determinise(*self._descriptions[state], symbol)
                self._table[slot] = len(self._targets)
                self._targets.append(target)
                self._outputs.extend(emitted)
                self._output_ends.append(len(self._outputs))
            transitions[i] = self._table[slot]
        return transitions

    def _determinise(
        self, pending: bytes, last_lengths: bytes, symbol: int
    ) -> tuple[list[int], int]:
        """Return the emitted token ids and the next state for a state and input symbol."""
        if symbol == _END_SYMBOL:
            return self._ids(pending, last_lengths), self._states[b""]
        buffer = pending + bytes([symbol])
        active_starts = [
            start for start in range(len(buffer)) if buffer[start:] in self._prefixes
        ]
        # Backtrack token by token until the paths converge at the end of their common output prefix.
        ends = set(active_starts)
        while len(ends) > 1:
            ends.remove(end := max(ends))
            ends.add(end - last_lengths[end])
        prefix_end = ends.pop()
        if (rest := buffer[prefix_end:]) not in self._states:
            rest_lengths = b"\0" + last_lengths[prefix_end + 1 :]
            last_length = self._last_token_length(
                rest, rest_lengths, [start - prefix_end for start in active_starts]
            )
            self._add_state(rest, rest_lengths + bytes([last_length]))
        return self._ids(buffer[:prefix_end], last_lengths), self._states[rest]

    def _last_token_length(
        self, pending: bytes, last_lengths: bytes, active_starts: list[int]
    ) -> int:
        """Return the length of the last token of ``pending``. Exactly one active path can end its token here."""
        *candidates, fallback = [
            start for start in active_starts if pending[start:] in self._ranks
        ]
        for start in candidates:
            if self._may_follow(
                pending[start - last_lengths[start] : start], pending[start:]
            ):
                return len(pending) - start
        return len(pending) - fallback

    def _ids(self, data: bytes, last_lengths: bytes) -> list[int]:
        ids, end = [], len(data)
        while end:
            ids.append(self._ranks[data[end - last_lengths[end] : end]])
            end -= last_lengths[end]
        return ids[::-1]

    def _may_follow(self, previous: bytes, token: bytes) -> bool:
        """Return whether the token pair re-encodes to itself, merging by lowest rank and then leftmost position."""
        key = self._ranks[token] << 32 | (self._ranks[previous] + 1 if previous else 0)
        if key not in self._stable:
            pair_bytes = previous + token
            get_rank = self._ranks.get
            parts = [pair_bytes[i : i + 1] for i in range(len(pair_bytes))]
            while len(parts) > 1:
                ranks = [
                    get_rank(left + right, math.inf) for left, right in pairwise(parts)
                ]
                if (min_rank := min(ranks)) == math.inf:
                    break
                i = ranks.index(min_rank)
                parts[i] += parts.pop(i + 1)
            self._stable[key] = parts == ([previous, token] if previous else [token])
        return self._stable[key]


def _take_int32(values: array, indices: np.ndarray) -> np.ndarray:
    return np.frombuffer(values, np.int32).take(indices)
