"""Tests for document quality rules against a Python reference, and for host filtering on hand-computed cases."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest

from citytraits.llm.quality import apply_rules, fit_beta_prior, with_host_quality
from tests.llm.corpus import (
    make_documents,
    sort_rows,
    select_columns,
    generate_random_text,
    collect_records,
    split_words,
)

SCHEMA_WITH_SOURCE = "doc_id long, text string, source string"
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_python_reference(spark):
    rng = Random(1)
    fragments = [
        "a",
        "b",
        "é€😀",
        "#",
        "<|>",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
        "\x1c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(60)]
    texts += [generate_random_text(rng, 150, vocabulary=2) for _ in range(20)]
    texts += [
        None,
        "",
        " \n \n",
        "a " * 8,
        "a " * 9,
        "same\n" * 200_000,
        generate_random_text(rng, 19),
        generate_random_text(rng, 20),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (0, texts[1]), (None, texts[2])]
    actual = collect_records(apply_rules(make_documents(spark, rows)))
    assert select_columns(actual, "doc_id", *METRIC_COLUMNS) == sort_rows(
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in rows
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_rejects_all_documents_from_bad_host_and_smooths_small_host_rate(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("citytraits.execution.BROADCAST_BYTES", broadcast_bytes)
    rng = Random(2)
    counts_by_source = {
        f"https://site{i}.example/page": (1 + i % 3, 20) for i in range(30)
    }
    counts_by_source |= {
        "http://user@WWW.Spam.example:80/x": (45, 50),
        "small.example": (2, 3),
        None: (9, 10),
        " ": (0, 1),
    }
    rows = [
        (
            len(counts_by_source) * doc_index + source_index,
            "short" if doc_index < n_failed else generate_random_text(rng, 30),
            source,
        )
        for source_index, (source, (n_failed, n_docs)) in enumerate(
            counts_by_source.items()
        )
        for doc_index in range(n_docs)
    ]
    actual = collect_records(
        with_host_quality(apply_rules(make_documents(spark, rows, SCHEMA_WITH_SOURCE)))
    )
    assert len(actual) == len(rows)
    assert {row["host"] for row in actual if row["host_rejected"]} == {"spam.example"}
    assert all(
        row["kept"] == (row["text"] != "short" and row["host"] != "spam.example")
        for row in actual
    )
    rates = {row["host"]: row["host_rate"] for row in actual}
    assert (
        0.14 < rates["small.example"] < 0.5
        and 0.75 < rates["spam.example"] < 0.9
        and rates[None] is None
    )


def test_extended_rules_reject_symbols_duplicate_lines_and_long_words(spark):
    valid_text = generate_random_text(Random(3), 60)
    texts = [
        valid_text,
        valid_text.replace(" ", " | "),
        valid_text + "\nhello" * 5,
        valid_text.replace("w", "w" * 30),
    ]
    actual = collect_records(apply_rules(make_documents(spark, enumerate(texts))))
    assert select_columns(actual, "doc_id", "base_failed", "failed") == [
        (doc_id, False, doc_id > 0) for doc_id in range(4)
    ]


def test_fit_beta_prior_recovers_host_rate_distribution():
    rng = np.random.default_rng(4)
    sizes = rng.integers(1, 60, 50_000)
    rates = rng.binomial(sizes, rng.beta(2, 8, len(sizes))) / sizes
    assert fit_beta_prior(
        rates.mean(), rates.var(ddof=1), (1 / sizes).mean()
    ) == pytest.approx((2, 8), rel=0.05)


@pytest.mark.parametrize("rows", [[], [(1, None, "only")], [(1, "word " * 3, None)]])
def test_handles_zero_or_one_host(spark, rows):
    actual = collect_records(
        with_host_quality(apply_rules(make_documents(spark, rows, SCHEMA_WITH_SOURCE)))
    )
    assert [row["kept"] for row in actual] == [False] * len(rows)
