"""Cross-document substring deduplication using super-k-mer partitioning.

A window is a run of consecutive words. Its minimiser is the lowest hash among its shorter n-grams, so equal windows
have equal minimisers and adjacent windows usually share one. A run of windows with the same minimiser (a
super-k-mer) is shuffled to that minimiser's bucket as a single string, where the windows are sorted word by word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citytraits.functions.once import bind_once
from citytraits.llm import spans
from citytraits.llm.batches import iter_text_slices, rebatch_by_group
from citytraits.llm.documents import (
    KEY,
    select_docs_with_id,
    join_documents,
    unused_column_prefix,
    text_or_empty,
    with_results,
)
from citytraits.llm.words import Words, run_start_mask, window_hashes
from citytraits.sources.folders import scratch_table

_SPAN_COLUMNS = ("first_word", "end_word", "first_byte", "end_byte")
_SPAN_SCHEMA = "doc_id long, version int, first_word int, end_word int, first_byte int, end_byte int"
_BUCKET_KEY = ("minimiser", "shard")
# Repetitive text keeps the same minimiser throughout, so runs are capped at this many windows.
_MAX_RUN_LENGTH = 1024


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, phrase: int = 16, max_bucket_windows: int = 8192
) -> DataFrame:
    """Remove from ``text`` every run of ``window`` words that also occurs in a document with a smaller id.

    Words must match exactly, but the whitespace between them may differ. Windows are matched on the original
    input, so every occurrence of a passage is kept in its first document and removed from later ones. The remaining
    text keeps its formatting; null, empty or short text is returned unchanged. Adds ``n_removed``, the
    number of words removed, and ``removed``, their possibly overlapping spans as word and UTF-8 byte offsets.

    ``phrase`` is the minimiser length in words, and buckets with more than ``max_bucket_windows`` windows
    are sharded. Neither affects the result.
    """
    extract_runs = partial(
        _extract_super_kmers, window=window, phrase=min(phrase, window)
    )
    runs = scratch_table(
        select_docs_with_id(docs).mapInArrow(
            extract_runs, f"{_SPAN_SCHEMA}, minimiser long"
        )
    )
    buckets = (
        _pack_shared_spans(docs, _shared(runs, window, max_bucket_windows))
        .repartition(*_BUCKET_KEY)
        .sortWithinPartitions(*_BUCKET_KEY)
    )
    candidates = buckets.mapInArrow(
        partial(_find_duplicate_windows, window=window),
        f"{_SPAN_SCHEMA}, digest binary",
    )
    maximal_spans = spans.drop_nested(
        _resolve_duplicate_spans(candidates), KEY, "first_word", "end_word"
    )
    spans_by_doc = maximal_spans.groupBy(*KEY).agg(
        F.sort_array(F.collect_list(F.struct(*_SPAN_COLUMNS))).alias("spans")
    )
    return with_results(
        docs, spans_by_doc, lambda result: _remove_word_spans(result["spans"])
    )


def _extract_super_kmers(
    batches: Iterator[pa.RecordBatch], window: int, phrase: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_offset, texts in iter_text_slices(batch["text"]):
            words = Words(texts)
            starts, text_indices = words.windows(window)
            minimisers = _sliding_minimum(
                window_hashes(words.hashes(), phrase), window - phrase + 1
            )[starts]
            is_run_start = run_start_mask(minimisers) | (
                (starts - words.bounds[text_indices]) % _MAX_RUN_LENGTH == 0
            )
            offsets = _span_offsets(
                words,
                text_indices[is_run_start],
                starts[is_run_start],
                starts[np.roll(is_run_start, -1)] + window,
            )
            keys = (
                batch.select(KEY).take(row_offset + text_indices[is_run_start]).columns
            )
            yield pa.record_batch(
                [*keys, *offsets, minimisers[is_run_start].view(np.int64)],
                [*KEY, *_SPAN_COLUMNS, "minimiser"],
            )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _span_offsets(
    words: Words, text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the offsets of word spans relative to their texts, with one array row for each of ``_SPAN_COLUMNS``."""
    word_offsets = np.array([starts, ends]) - words.bounds[text_indices]
    byte_offsets = (
        np.array([words.starts[starts], words.ends[ends - 1]])
        - words.origins[text_indices]
    )
    return np.concatenate([word_offsets, byte_offsets]).astype(np.int32)


def _shared(runs: DataFrame, window: int, max_bucket_windows: int) -> DataFrame:
    """Collect each document's runs that share a bucket with another document. Only these can contain duplicates."""
    n_windows = F.sum(F.col("end_word") - F.col("first_word") - window + 1)
    buckets = (
        runs.groupBy("minimiser")
        .agg(
            F.ceil(n_windows / max_bucket_windows).alias("shards"),
            (F.min("doc_id") < F.max("doc_id")).alias("shared"),
        )
        .filter("shared")
    )
    run = F.struct("minimiser", "shards", "first_word", "first_byte", "end_byte")
    return (
        runs.join(buckets.hint("merge"), "minimiser")
        .groupBy(*KEY)
        .agg(F.collect_set(run).alias("runs"))
    )


def _pack_shared_spans(docs: DataFrame, shared_runs: DataFrame) -> DataFrame:
    prefix = unused_column_prefix(docs)
    doc_runs = F.col(prefix)

    def pack_run(text_bytes: Column, run: Column) -> Column:
        return F.struct(
            run["minimiser"].alias("minimiser"),
            F.pmod(
                F.xxhash64(doc_runs["doc_id"], run["first_word"]), run["shards"]
            ).alias("shard"),
            (run["shards"] > 1).alias("split"),
            run["first_word"].alias("first_word"),
            run["first_byte"].alias("first_byte"),
            F.substring(
                text_bytes, run["first_byte"] + 1, run["end_byte"] - run["first_byte"]
            ).alias("packed"),
        )

    packed = bind_once(
        text_or_empty().cast("binary"),
        lambda text_bytes: F.transform(
            doc_runs["runs"], lambda run: pack_run(text_bytes, run)
        ),
    )
    return join_documents(docs, shared_runs, prefix, "inner").select(
        *[doc_runs[key].alias(key) for key in KEY], F.inline(packed)
    )


def _find_duplicate_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield spans of windows also found under a smaller id, plus spans and digests of those a shard cannot resolve."""
    for batch in rebatch_by_group(batches, _BUCKET_KEY, "packed"):
        words = Words(batch["packed"].to_pylist())
        tokens = words.data.split()
        starts, text_indices = words.windows(window)
        doc_ids = batch["doc_id"].to_numpy()[text_indices]
        group_ids, min_doc_ids = _group_equal_windows(tokens, starts, window, doc_ids)
        is_duplicate = doc_ids > min_doc_ids[group_ids]
        is_unresolved = (
            ~is_duplicate & batch["split"].to_numpy(zero_copy_only=False)[text_indices]
        )
        # Merge overlapping windows into one span if they are all duplicates, or all unresolved and identical.
        merge_keys = np.where(is_duplicate, -1, group_ids)
        selected = np.flatnonzero(is_duplicate | is_unresolved)
        selected = selected[np.argsort(merge_keys[selected], kind="stable")]
        is_span_start = (
            run_start_mask(merge_keys[selected])
            | run_start_mask(text_indices[selected])
            | (np.diff(starts[selected], prepend=0) >= window)
        )
        first_windows, last_windows = (
            selected[is_span_start],
            selected[np.roll(is_span_start, -1)],
        )
        source_rows = batch.select([*KEY, "first_word", "first_byte"]).take(
            text_indices[first_windows]
        )
        offsets = _span_offsets(
            words,
            text_indices[first_windows],
            starts[first_windows],
            starts[last_windows] + window,
        )
        offsets[:2] += source_rows["first_word"].to_numpy()
        offsets[2:] += source_rows["first_byte"].to_numpy()
        digests = [
            (
                hashlib.sha256(b" ".join(tokens[start : start + window])).digest()
                if needs_digest
                else None
            )
            for start, needs_digest in zip(
                starts[first_windows].tolist(),
                is_unresolved[first_windows].tolist(),
                strict=True,
            )
        ]
        columns = [
            *source_rows.select(KEY).columns,
            *offsets,
            pa.array(digests, pa.binary()),
        ]
        yield pa.record_batch(columns, [*KEY, *_SPAN_COLUMNS, "digest"])


def _group_equal_windows(
    tokens: list[bytes], starts: np.ndarray, window: int, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group equal windows by sorting on content. Return each window's group id and each group's smallest doc id."""
    word_ids = (
        pa.array(tokens, pa.large_binary()).dictionary_encode().indices.to_numpy()
    )
    windows = (
        sliding_window_view(word_ids, window)[starts]
        .view(f"S{window * word_ids.itemsize}")
        .ravel()
    )
    order = np.argsort(windows, kind="stable")
    is_group_start = run_start_mask(windows[order])
    group_ids = np.empty_like(order)
    group_ids[order] = np.cumsum(is_group_start) - 1
    return group_ids, np.minimum.reduceat(
        doc_ids[order], np.flatnonzero(is_group_start)
    )


def _resolve_duplicate_spans(candidates: DataFrame) -> DataFrame:
    """Return the spans to remove, comparing first occurrences by digest across the shards of a split bucket."""
    null_salt = F.when(F.col("digest").isNull(), F.xxhash64("doc_id", "first_word"))
    min_doc_id = F.min("doc_id").over(Window.partitionBy("digest", null_salt))
    return candidates.withColumn("first_holder", min_doc_id).filter(
        "digest IS NULL OR doc_id > first_holder"
    )


def _remove_word_spans(removed_spans: Column) -> dict[str, Column]:
    def get_remaining_segments(text_bytes: Column) -> Column:
        return spans.between(
            removed_spans["first_byte"],
            removed_spans["end_byte"],
            F.length(text_bytes),
            lambda position, size: F.substring(text_bytes, position, size).cast(
                "string"
            ),
        )

    text = F.col("text").cast("string")
    return {
        "text": F.when(removed_spans.isNull(), text).otherwise(
            F.array_join(bind_once(text.cast("binary"), get_remaining_segments), "")
        ),
        "n_removed": spans.covered_length(
            removed_spans["first_word"], removed_spans["end_word"]
        ),
        "removed": F.coalesce(removed_spans, F.array()),
    }
