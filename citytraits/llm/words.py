"""Split a batch of texts into words using NumPy. Words are delimited by space, tab, LF, VT, FF and CR."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# The constants of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class Words:
    """Word offsets into a single buffer of the concatenated ``texts``.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at ``data[origins[t]]`` and contains the
    words from ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    def __init__(self, texts: Sequence[bytes]):
        self.data = b" ".join([b"", *texts, b" " * 8])
        codes = np.frombuffer(self.data, np.uint8)
        is_whitespace = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.origins = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word: the sum of its 8-byte chunk hashes, each salted with its position."""
        n_chunks = (self.ends - self.starts + 7) // 8
        offsets = np.repeat(self.starts, n_chunks) + 8 * concat_ranges(
            np.zeros_like(n_chunks), n_chunks
        )
        remaining_bytes = (np.repeat(self.ends, n_chunks) - offsets).astype(np.uint64)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        chunk_values = uint64_view[offsets] << 8 * (8 - np.minimum(remaining_bytes, 8))
        prefix_sums = np.cumsum(mix64(chunk_values + remaining_bytes * _GOLDEN))
        return np.diff(prefix_sums[np.cumsum(n_chunks) - 1], prepend=np.uint64(0))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the text index of each sliding window of ``width`` words within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``width`` hashes, indexed by start position."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, width):
        combined *= _GOLDEN
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ values >> 30) * _FIRST_MIX
    values = (values ^ values >> 27) * _SECOND_MIX
    return values ^ values >> 31


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
        counts.sum()
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts. ``values`` is sorted in place."""
    values.sort()
    run_starts = np.flatnonzero(run_start_mask(values))
    return values[run_starts], np.diff(run_starts, append=len(values))
