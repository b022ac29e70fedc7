"""Benchmark decontamination: detect full or partial, exact or near-duplicate benchmark items in documents.

Items are grouped by similar length, with one index per group. For each index, every window of that length
that passes the prefilter is hashed by ``cgk.CgkEmbeddings``, and items in the same bucket are verified against
the surrounding text by exact edit distance. An additional index covers the overlapping parts of all items,
which are matched the same way. Documents are only scanned; they are never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citytraits.execution import prepare_lookup, materialize, union_all
from citytraits.llm.batches import iter_text_slices
from citytraits.llm.cgk import CgkEmbeddings
from citytraits.llm.documents import (
    KEY,
    select_docs_with_id,
    matches_document_key,
    unused_column_prefix,
    text_or_empty,
    with_results,
)
from citytraits.llm.words import (
    Words,
    run_start_mask,
    concat_ranges,
    unique_counts,
    window_hashes,
)

_PUNCTUATION_AS_SPACE = bytes(
    code if code >= 0x80 or chr(code).isalnum() else 0x20 for code in range(256)
)
_LENGTH_CLASS_RATIO = 1.25
# CGK random walks diverge over long windows, so longer items are indexed as several windows of this many words.
_MAX_WINDOW_WORDS = 64
# Long enough that unrelated texts rarely share an n-gram of this size by chance.
_PART_WORDS = 13
_FILTER_SLOTS_PER_GRAM = 64
_WINDOWS_PER_BATCH = 256


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_rate: float = 0.2,
    recall: float = 0.99,
    block_bytes: int = 2 << 20,
    seed: int = 0,
) -> DataFrame:
    """Return a ``doc_id, version, item_id, distance`` row for each ``benchmark`` item found in a document.

    Texts are compared word by word, lowercased and with ASCII punctuation replaced by spaces. An item of n words
    matches if some passage is within ``max_edit_rate * n`` word edits of it, or if any part of it (any 13
    consecutive words) matches by the same rule. There are no false positives, and exact copies of an item or
    part are always reported; a copy at the edit limit is found with probability ``recall``.
    ``distance`` is the edit distance from the whole item to the text around the match, so it is large for excerpts.
    Texts without words match nothing. Items that share an id, including null, count as one.

    The benchmark is broadcast in blocks of about ``block_bytes`` of text, with one scan of ``docs`` per block.
    """
    if not 0 <= max_edit_rate < 0.5:
        raise ValueError(
            f"max_edit_rate must lie from 0 to below 0.5, not at {max_edit_rate}."
        )
    edit_rate = Fraction(max_edit_rate).limit_denominator(1000)
    rng = np.random.default_rng(seed)
    items = benchmark.select(
        F.col("item_id").cast("bigint").alias("item_id"), text_or_empty().alias("text")
    ).distinct()
    n_blocks = math.ceil(
        (items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1) / block_bytes
    )
    leak_dfs = []
    for block_id in range(n_blocks):
        block = (
            items.filter(F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block_id)
            .toArrow()
            .sort_by("text")
        )
        length_indexes = _build_length_indexes(block, edit_rate, recall, rng)
        index = docs.sparkSession.sparkContext.broadcast(length_indexes)
        search = partial(_search_index, index=index)
        leaks = select_docs_with_id(docs).mapInArrow(
            search, "doc_id long, version int, item_id long, distance int"
        )
        leak_dfs.append(materialize(leaks))
        index.unpersist()
    return (
        union_all(leak_dfs)
        .groupBy(*KEY, "item_id")
        .agg(F.min("distance").alias("distance"))
    )


def flag_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Add ``contaminated``, ``n_items``, and the nearest item's ``item_id`` and ``distance`` (lowest id on ties)."""
    nearest = F.min(F.struct("distance", "item_id")).alias("nearest")
    return with_results(
        docs,
        leaks.groupBy(*KEY).agg(F.count("*").alias("n_items"), nearest),
        lambda row: {
            "contaminated": row.isNotNull(),
            "n_items": F.coalesce(row["n_items"], F.lit(0)),
            "item_id": row["nearest"]["item_id"],
            "distance": row["nearest"]["distance"],
        },
    )


def drop_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop contaminated rows from ``docs``. Avoids shuffling ``docs`` if the contaminated keys can be broadcast."""
    key_col = unused_column_prefix(docs)
    contaminated_keys = prepare_lookup(
        leaks.select(F.struct(*KEY).alias(key_col)).distinct()
    )
    return docs.join(
        contaminated_keys, matches_document_key(F.col(key_col)), "left_anti"
    )


def substring_edit_distance(item: np.ndarray, text: np.ndarray) -> int:
    """Return the minimum Levenshtein distance between ``item`` and any substring of ``text``."""
    positions = np.arange(len(text) + 1)
    costs = np.zeros_like(positions)
    for length, symbol in enumerate(item, 1):
        costs[1:] = np.minimum(costs[1:] + 1, costs[:-1] + (text != symbol))
        costs[0] = length
        costs = np.minimum.accumulate(costs - positions) + positions
    return int(costs.min())


def _normalize_words(texts: list[bytes]) -> Words:
    return Words(
        [
            text.decode(errors="replace")
            .lower()
            .encode()
            .translate(_PUNCTUATION_AS_SPACE)
            for text in texts
        ]
    )


def _build_length_indexes(
    block: pa.Table, edit_rate: Fraction, recall: float, rng: np.random.Generator
) -> list:
    words = _normalize_words(block["text"].cast(pa.large_binary()).to_pylist())
    hashes = words.hashes()
    by_length = defaultdict(list)
    for item_id, start, count in zip(
        block["item_id"].to_pylist(), words.bounds, words.counts, strict=False
    ):
        if count:
            by_length[int(math.log(count, _LENGTH_CLASS_RATIO))].append(
                (item_id, hashes[start : start + count])
            )
    indexes = [
        _build_length_index(*zip(*by_length[key], strict=True), edit_rate, recall, rng)
        for key in sorted(by_length)
    ]
    if long_items := [
        (item_id, item)
        for group in by_length.values()
        for item_id, item in group
        if len(item) > _PART_WORDS
    ]:
        indexes.append(
            _build_part_index(*zip(*long_items, strict=True), edit_rate, recall, rng)
        )
    return indexes


def _build_length_index(
    item_ids: tuple,
    items: tuple[np.ndarray, ...],
    edit_rate: Fraction,
    recall: float,
    rng: np.random.Generator,
) -> SimpleNamespace:
    """Build the hash tables for one length group, and the prefilter that selects which windows to hash."""
    lengths = np.array([len(item) for item in items])
    max_edits = lengths * edit_rate.numerator // edit_rate.denominator
    window_size = int(min(lengths.min(), _MAX_WINDOW_WORDS))
    embeddings = CgkEmbeddings.for_recall(
        window_size, math.ceil((max_edits * window_size / lengths).max()), recall, rng
    )
    starts = [
        np.linspace(0, length - window_size, math.ceil(length / window_size)).astype(
            int
        )
        for length in lengths
    ]
    windows = np.vstack(
        [
            sliding_window_view(item, window_size)[offsets]
            for item, offsets in zip(items, starts, strict=True)
        ]
    )
    owners = np.repeat(
        np.arange(len(items), dtype=np.int32), [len(offsets) for offsets in starts]
    )
    return SimpleNamespace(
        whole=True,
        item_ids=item_ids,
        items=items,
        allowed=max_edits,
        # How far a match can extend past either end of a window inside it.
        slack=int((lengths + max_edits).max()) - window_size,
        # Each edit changes at most two of an item's bigrams, so a match retains at least this many.
        least_grams=int((lengths - 1 - 2 * max_edits).min()),
        **_build_hash_tables(items, embeddings, windows, owners, gram=2),
    )


def _build_part_index(
    item_ids: tuple,
    items: tuple[np.ndarray, ...],
    edit_rate: Fraction,
    recall: float,
    rng: np.random.Generator,
) -> SimpleNamespace:
    """Index all item parts, as in ``_build_length_index``. Part p starts at word ``offsets[p]`` of ``sources[p]``."""
    max_edits = math.floor(_PART_WORDS * edit_rate)
    embeddings = CgkEmbeddings.for_recall(_PART_WORDS, max_edits, recall, rng)
    parts = np.vstack([sliding_window_view(item, _PART_WORDS) for item in items])
    counts = np.array([len(item) - _PART_WORDS + 1 for item in items])
    return SimpleNamespace(
        whole=False,
        item_ids=item_ids,
        items=items,
        sources=np.repeat(np.arange(len(items)), counts),
        offsets=concat_ranges(np.zeros_like(counts), counts),
        allowed=max_edits,
        slack=max_edits,
        # Use trigrams, since this few bigrams would often match by chance. Each edit changes at most three.
        least_grams=_PART_WORDS - 2 - 3 * max_edits,
        **_build_hash_tables(
            items, embeddings, parts, np.arange(len(parts), dtype=np.int32), gram=3
        ),
    )


def _build_hash_tables(
    items: tuple[np.ndarray, ...],
    embeddings: CgkEmbeddings,
    windows: np.ndarray,
    owners: np.ndarray,
    gram: int,
) -> dict:
    """Build the windows' sorted bucket keys, each with its item or part, and an n-gram filter with n = ``gram``."""
    batch_offsets = range(0, len(windows), _WINDOWS_PER_BATCH)
    keys = np.vstack(
        [
            embeddings.keys(windows[offset : offset + _WINDOWS_PER_BATCH])
            for offset in batch_offsets
        ]
    )
    order = np.argsort(keys, axis=None)
    ngrams = np.concatenate([window_hashes(item, gram) for item in items])
    ngram_filter = np.zeros(
        1 << (len(ngrams) * _FILTER_SLOTS_PER_GRAM).bit_length(), bool
    )
    ngram_filter[ngrams.view(np.int64) & len(ngram_filter) - 1] = True
    owners = np.repeat(owners, keys.shape[1])[order]
    return {
        "walks": vars(embeddings),
        "keys": keys.ravel()[order],
        "owners": owners,
        "gram": gram,
        "known_grams": ngram_filter,
    }


def _search_index(
    batches: Iterator[pa.RecordBatch], index: Broadcast
) -> Iterator[pa.RecordBatch]:
    ngram_sizes = {group.gram for group in index.value}
    for batch in batches:
        matches = []
        for row_offset, texts in iter_text_slices(batch["text"]):
            words = _normalize_words(texts)
            hashes = np.pad(words.hashes(), (0, _MAX_WINDOW_WORDS))
            ngrams = {
                size: window_hashes(hashes, size)[: len(words.starts)].view(np.int64)
                for size in ngram_sizes
            }
            for group in index.value:
                candidates = _find_candidates(
                    group, hashes, _prefilter_window_starts(group, ngrams[group.gram])
                )
                verify = _verify_candidates if group.whole else _verify_part_candidates
                matches += [
                    (row_offset + text_idx, *leak)
                    for text_idx, *leak in verify(
                        group, hashes, words.bounds, *candidates
                    )
                ]
        if matches:
            row_indices, item_ids, distances = zip(*matches, strict=True)
            leaks = (
                batch.select(KEY)
                .take(list(row_indices))
                .append_column("item_id", pa.array(item_ids, pa.int64()))
            )
            yield leaks.append_column("distance", pa.array(distances, pa.int32()))


def _prefilter_window_starts(group: SimpleNamespace, ngrams: np.ndarray) -> np.ndarray:
    """Return the starts of windows with enough item bigrams or trigrams nearby. There are no false negatives."""
    span = group.walks["size"] + 2 * group.slack
    hit_mask = group.known_grams.take(ngrams & len(group.known_grams) - 1)
    prefix_sums = np.cumsum(
        np.pad(hit_mask, (group.slack + 1, span - group.slack - 1)), dtype=np.int32
    )
    return np.flatnonzero(prefix_sums[span:] - prefix_sums[:-span] >= group.least_grams)


def _find_candidates(
    group: SimpleNamespace, hashes: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the item (or part) indices and window starts that share a bucket, sorted by index and then start."""
    embeddings = CgkEmbeddings(**group.walks)
    windows = sliding_window_view(hashes, group.walks["size"])
    encoded_pairs = [np.empty(0, np.int64)]
    for offset in range(0, len(starts), _WINDOWS_PER_BATCH):
        batch_starts = starts[offset : offset + _WINDOWS_PER_BATCH]
        keys = embeddings.keys(windows[batch_starts])
        lower_bounds = np.searchsorted(group.keys, keys)
        hit_mask = group.keys.take(lower_bounds, mode="clip") == keys
        counts = (
            np.searchsorted(group.keys, keys[hit_mask], "right")
            - lower_bounds[hit_mask]
        )
        items = group.owners[concat_ranges(lower_bounds[hit_mask], counts)].astype(
            np.int64
        )
        encoded_pairs.append(
            unique_counts(
                items * len(hashes)
                + np.repeat(batch_starts[hit_mask.nonzero()[0]], counts)
            )[0]
        )
    return np.divmod(np.sort(np.concatenate(encoded_pairs)), len(hashes))


def _verify_candidates(
    group: SimpleNamespace,
    hashes: np.ndarray,
    bounds: np.ndarray,
    items: np.ndarray,
    starts: np.ndarray,
) -> Iterator[tuple[int, int | None, int]]:
    """Yield (text index, item id, distance) for each verified match. Nearby windows are checked as one passage."""
    text_indices = np.searchsorted(bounds, starts, "right") - 1
    margin = group.walks["size"] + group.slack
    is_run_start = (
        run_start_mask(items)
        | run_start_mask(text_indices)
        | (np.diff(starts, prepend=0) > 2 * margin)
    )
    last_starts = starts[np.roll(is_run_start, -1)]
    for item_idx, text_idx, first, last in zip(
        items[is_run_start],
        text_indices[is_run_start],
        starts[is_run_start],
        last_starts,
        strict=True,
    ):
        passage = hashes[
            max(first - margin, bounds[text_idx]) : min(
                last + 2 * margin, bounds[text_idx + 1]
            )
        ]
        if (
            distance := substring_edit_distance(group.items[item_idx], passage)
        ) <= group.allowed[item_idx]:
            yield int(text_idx), group.item_ids[item_idx], distance


def _verify_part_candidates(
    group: SimpleNamespace,
    hashes: np.ndarray,
    bounds: np.ndarray,
    parts: np.ndarray,
    starts: np.ndarray,
) -> Iterator[tuple[int, int | None, int]]:
    """Like ``_verify_candidates``, but one matching part among an item's nearby candidates is enough."""

    def get_passage(first: int, last: int, margin: int) -> np.ndarray:
        text_idx = text_indices[first]
        return hashes[
            max(starts[first] - margin, bounds[text_idx]) : min(
                starts[last] + margin, bounds[text_idx + 1]
            )
        ]

    def is_match(candidate: int) -> bool:
        part = group.items[items[candidate]][group.offsets[parts[candidate]] :][
            :_PART_WORDS
        ]
        passage = get_passage(candidate, candidate, 2 * _PART_WORDS)
        # Each missing word costs an edit. This lower bound rejects most candidates much faster than edit distance.
        missing_words = set(part.tolist()).difference(passage.tolist())
        return (
            len(missing_words) <= group.allowed
            and substring_edit_distance(part, passage) <= group.allowed
        )

    items = group.sources[parts]
    text_indices = np.searchsorted(bounds, starts, "right") - 1
    order = np.lexsort((starts, items))
    is_run_start = (
        run_start_mask(items[order])
        | run_start_mask(text_indices[order])
        | (np.diff(starts[order], prepend=0) > 2 * _PART_WORDS)
    )
    for run in np.split(order, np.flatnonzero(is_run_start))[1:]:
        if any(map(is_match, run)):
            item_idx = items[run[0]]
            passage = get_passage(run[0], run[-1], 2 * len(group.items[item_idx]))
            yield int(text_indices[run[0]]), group.item_ids[
                item_idx
            ], substring_edit_distance(group.items[item_idx], passage)
