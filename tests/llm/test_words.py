"""Tests for the word splitting, hashing and batching helpers shared by several operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from citytraits.llm.batches import iter_text_slices, rebatch_by_group
from citytraits.llm.words import Words, window_hashes

TEXTS = st.lists(
    st.text("ab \t\n\x0b\x1c\x00é\xa0", max_size=40).map(str.encode), max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_and_hashes_are_consistent_with_bytes_split(texts):
    words = Words(texts)
    expected = [word for text in texts for word in text.split()]
    assert [
        words.data[start:end]
        for start, end in zip(words.starts, words.ends, strict=True)
    ] == expected
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


def test_windows_respect_text_boundaries_and_hashes_are_order_sensitive():
    words = Words([b"a b a b", b"a", b"", b"b a"])
    starts, text_indices = words.windows(2)
    assert (starts.tolist(), text_indices.tolist()) == ([0, 1, 2, 5], [0, 0, 0, 3])
    ab, ba, ab_repeat, ba_repeat = window_hashes(words.hashes(), 2)[starts]
    assert ab == ab_repeat != ba == ba_repeat


def test_slices_contain_each_text_exactly_once():
    texts = ["", "x" * 2_000_000, "", "y", "z" * 600_000, "w"]
    slices = list(iter_text_slices(pa.array(texts)))
    assert len(slices) > 1
    assert all(
        chunk == [text.encode() for text in texts[start : start + len(chunk)]]
        for start, chunk in slices
    )
    assert sum(len(chunk) for _, chunk in slices) == len(texts)


def test_rebatch_does_not_split_groups_across_batches():
    keys = np.repeat(np.arange(6), [1, 7, 1, 1, 3, 2])
    table = pa.table({"key": keys, "text": ["x" * 90_000] * len(keys)})
    keys_per_batch = [
        batch["key"].to_pylist()
        for batch in rebatch_by_group(table.to_batches(4), ["key"], "text")
    ]
    assert sum(keys_per_batch, []) == keys.tolist()
    assert (
        sum(len(set(batch_keys)) for batch_keys in keys_per_batch)
        == 6
        > len(keys_per_batch)
        > 1
    )
