"""Locality-sensitive hashing (LSH) for edit distance, using the CGK embedding and coordinate sampling.

The embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a sequence. Each step emits the
current symbol, and a random bit determined by the step and symbol decides whether to advance. Two walks that
diverge at an edit tend to resynchronize, so a small edit distance gives a small Hamming distance.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_SAMPLED_STEPS = 3
_WALKS_PER_TRY = 8
_MAX_WALKS = 4096
_TRIALS = 600
# A search tries a window at every word, but recall trials only count windows within this distance of the true start.
_NEAR_STARTS = 2


class CgkEmbeddings:
    """Independent CGK embeddings of ``size``-symbol windows, each with the steps sampled for its hash table."""

    def __init__(self, size: int, coins: np.ndarray, weights: np.ndarray):
        self.size = size
        self.coins = coins
        self.weights = weights

    @classmethod
    def draw(cls, size: int, n_walks: int, rng: np.random.Generator) -> CgkEmbeddings:
        """Generate ``n_walks`` random walks of about ``2 * size`` steps, with samples spread across each walk."""
        n_steps = max(2 * size, _SAMPLED_STEPS)
        weights = np.zeros((n_steps, n_walks), np.uint64)
        for segment in np.array_split(np.arange(n_steps), _SAMPLED_STEPS):
            weights[rng.choice(segment, n_walks), np.arange(n_walks)] = _random_symbols(
                rng, n_walks
            )
        return cls(size, _random_symbols(rng, (n_steps, n_walks)), weights)

    @classmethod
    def for_recall(
        cls, size: int, n_edits: int, recall: float, rng: np.random.Generator
    ) -> CgkEmbeddings:
        """Generate enough walks to reach the target ``recall`` on simulated copies with ``n_edits`` random edits."""
        originals = _random_symbols(rng, (_TRIALS, size))
        copies = np.array(
            [_apply_random_edits(original, n_edits, rng) for original in originals]
        )
        unmatched, batches = np.arange(_TRIALS), []
        while not batches or len(unmatched) > (1 - recall) * _TRIALS:
            if len(batches) * _WALKS_PER_TRY >= _MAX_WALKS:
                raise ValueError(
                    f"A recall of {recall} is out of reach for {n_edits} edits in {size} words."
                )
            batches.append(cls.draw(size, _WALKS_PER_TRY, rng))
            windows = sliding_window_view(copies[unmatched], size, axis=1)
            keys = (
                batches[-1]
                .keys(windows.reshape(-1, size))
                .reshape(*windows.shape[:2], -1)
            )
            unmatched = unmatched[
                ~(keys == batches[-1].keys(originals[unmatched])[:, None]).any(
                    axis=(1, 2)
                )
            ]
        return cls(
            size,
            np.hstack([b.coins for b in batches]),
            np.hstack([b.weights for b in batches]),
        )

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return the LSH bucket per window and walk. Symbols are random 64-bit hashes; 0 pads a finished walk."""
        padded = np.pad(windows, ((0, 0), (0, 1))).ravel()
        positions = np.repeat(
            np.arange(0, len(padded), self.size + 1)[:, None],
            self.coins.shape[1],
            axis=1,
        )
        keys = np.zeros(positions.shape, np.uint64)
        for coins, weights in zip(self.coins, self.weights, strict=True):
            symbols = padded.take(positions)
            keys += symbols * weights
            positions += (symbols * coins >> 63).view(np.int64)
        return keys


def _random_symbols(
    rng: np.random.Generator, shape: int | tuple[int, ...]
) -> np.ndarray:
    return rng.integers(1 << 64, size=shape, dtype=np.uint64) | 1


def _apply_random_edits(
    original: np.ndarray, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy with random substitutions, insertions and deletions, padded with random symbols."""
    edited = original.tolist()
    for symbol, op, rel_pos in zip(
        _random_symbols(rng, n_edits).tolist(), *rng.random((2, n_edits)), strict=True
    ):
        index = int(rel_pos * len(edited))
        edited[index : index + (op < 2 / 3)] = [symbol] if op > 1 / 3 else []
    padded = _random_symbols(rng, len(original) + n_edits + 2 * _NEAR_STARTS)
    padded[_NEAR_STARTS : _NEAR_STARTS + len(edited)] = edited
    return padded[: len(original) + 2 * _NEAR_STARTS]
