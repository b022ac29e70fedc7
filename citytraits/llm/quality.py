"""Document quality rules, and host-level filtering based on each host's failure rate."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citytraits.execution import join_lookup, materialize_with_metrics
from citytraits.llm.batches import make_text_udf
from citytraits.llm.documents import (
    unused_column_prefix,
    text_or_empty,
    with_struct_fields,
)
from citytraits.llm.words import Words, run_start_mask, window_hashes

_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"
_SYMBOLS = b"#*$%&|<>"
# Whitespace and UTF-8 continuation bytes.
_UNCOUNTED_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
# Bounds on the prior's effective sample size in documents, regardless of the variance between hosts.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet. The first two are the base rules."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_100_words: int = 25
    max_dup_line_percent: int = 60
    max_mean_word_chars: int = 25
    repeat_window: int = 8


def apply_rules(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute quality metrics and flag texts that fail a base rule (``base_failed``) or any rule (``failed``).

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``),
    ``n_lines`` (non-blank lines), ``n_dup_lines`` (those that duplicate an earlier line) and ``n_repeat_words``
    (words in a window of ``repeat_window`` words that occurs more than once in the text). All metrics are 0
    for null or empty text. Rows are evaluated independently, regardless of id.
    """
    metrics_udf = make_text_udf(
        lambda texts: _compute_metrics(texts, rules.repeat_window), _METRICS_SCHEMA
    )
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    failed = (
        base_failed
        | (100 * F.col("n_symbols") > rules.max_symbols_per_100_words * n_words)
        | (100 * F.col("n_dup_lines") > rules.max_dup_line_percent * F.col("n_lines"))
        | (F.col("word_chars") > rules.max_mean_word_chars * n_words)
    )
    return with_struct_fields(docs, metrics_udf(text_or_empty())).withColumns(
        {"base_failed": base_failed, "failed": failed}
    )


def evaluate_hosts(
    scored_docs: DataFrame, source_col: str = "source", max_failure_rate: float = 0.5
) -> DataFrame:
    """Aggregate the output of ``apply_rules`` to one row per ``host``, with failure statistics and a rejection flag.

    ``host_rate`` is the posterior mean under a beta prior fitted to all hosts, so a few bad documents do not
    get a small host rejected. A host is rejected if both this and its observed rate exceed ``max_failure_rate``.
    Duplicate rows are each counted, and rows without a host are ignored.
    """
    host_counts = (
        scored_docs.select(extract_host(F.col(source_col)).alias("host"), "failed")
        .filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("n_docs"), F.count_if("failed").alias("n_failed"))
    )
    rate = F.col("n_failed") / F.col("n_docs")
    host_counts, *moments = materialize_with_metrics(
        host_counts, F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("n_docs"))
    )
    alpha, beta = fit_beta_prior(*moments)
    smoothed_rate = (F.col("n_failed") + alpha) / (F.col("n_docs") + alpha + beta)
    return host_counts.withColumns(
        {
            "host_rate": smoothed_rate,
            "host_rejected": F.least(rate, smoothed_rate) > max_failure_rate,
        }
    )


def with_host_quality(
    scored_docs: DataFrame, source_col: str = "source", max_failure_rate: float = 0.5
) -> DataFrame:
    """Add ``host``, ``host_rate``, ``host_rejected`` and ``kept`` (no rule failed and the host was not rejected).

    For rows without a host, only the rules apply. ``scored_docs`` is read twice; materialize it first if that is
    cheaper than recomputing its metrics. It is not shuffled if the host statistics can be broadcast; otherwise
    the rows of a large host are spread across many tasks to avoid skew.
    """
    prefix = unused_column_prefix(scored_docs)
    join_key, stats = f"{prefix}_host", F.col(prefix)
    host_stats = evaluate_hosts(scored_docs, source_col, max_failure_rate).select(
        F.col("host").alias(join_key),
        F.struct("n_docs", "host_rate", "host_rejected").alias(prefix),
    )
    joined = join_lookup(
        scored_docs.withColumn(join_key, extract_host(F.col(source_col))),
        host_stats,
        join_key,
        "left",
        stats["n_docs"],
    )
    is_rejected = F.coalesce(stats["host_rejected"], F.lit(False))
    new_columns = {
        "host": F.col(join_key),
        "host_rate": stats["host_rate"],
        "host_rejected": is_rejected,
        "kept": ~F.col("failed") & ~is_rejected,
    }
    return joined.withColumns(new_columns).drop(prefix, join_key)


def extract_host(source: Column) -> Column:
    """Extract the lowercase host from a URL or hostname, without ``www.``, user or port; null if there is none."""
    pattern = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)"
    return F.nullif(
        F.regexp_extract(F.lower(F.trim(source.cast("string"))), pattern, 1), F.lit("")
    )


def fit_beta_prior(
    mean: float | None, variance: float | None, mean_inverse_size: float | None
) -> tuple[float, float]:
    """Fit a beta prior for the hosts' true failure rates from their observed rates, by the method of moments.

    Sampling noise accounts for a variance of ``mean * (1 - mean) * mean_inverse_size``; only the excess
    reflects differences between hosts. Hosts are weighted equally, so a very large one cannot dominate the prior.
    """
    if mean is None:
        return 1.0, 1.0
    strength = _STRONGEST_PRIOR
    if variance is not None and 0 < mean < 1 and mean_inverse_size < 1:
        correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
            1 - mean_inverse_size
        )
        if correlation > 0:
            strength = min(max(1 / correlation - 1, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
    return mean * strength, (1 - mean) * strength


def _compute_metrics(texts: list[bytes], window: int) -> Iterator[tuple[int, ...]]:
    words = Words(texts)
    for text, n_words, n_repeated in zip(
        texts, words.counts.tolist(), _count_repeated_words(words, window), strict=True
    ):
        lines = [line for line in text.split(b"\n") if line.strip()]
        chars = text.translate(None, _UNCOUNTED_BYTES)
        n_symbols = len(chars) - len(chars.translate(None, _SYMBOLS))
        yield n_words, len(chars), n_symbols, len(lines), len(lines) - len(
            set(lines)
        ), n_repeated


def _count_repeated_words(words: Words, window: int) -> list[int]:
    starts, text_indices = words.windows(window)
    keys = window_hashes(words.hashes(), window)[starts] + text_indices.astype(
        np.uint64
    )
    order = np.argsort(keys)
    is_duplicate = ~run_start_mask(keys[order])
    repeated_indices = np.sort(order[is_duplicate | np.roll(is_duplicate, -1)])
    # Count each window's words only up to the start of the next one, to avoid double-counting overlaps.
    word_counts = np.minimum(
        np.diff(starts[repeated_indices], append=len(words.starts)), window
    )
    return (
        np.bincount(text_indices[repeated_indices], word_counts, len(words.counts))
        .astype(np.int64)
        .tolist()
    )
