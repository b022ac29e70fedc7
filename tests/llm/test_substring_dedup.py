"""Tests for substring deduplication against a brute-force index of all word n-grams."""

from __future__ import annotations

from random import Random

import pytest

from citytraits.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    make_documents,
    apply_random_edits,
    sort_rows,
    select_columns,
    generate_random_text,
    collect_records,
    split_words,
)


def brute_force_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    def get_ngrams(text: str | None) -> list[str]:
        words = split_words(text)
        return [
            " ".join(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    first_doc_by_ngram, results = {}, []
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        first_doc_by_ngram |= dict.fromkeys(get_ngrams(text), doc_id)
    for doc_id, text in rows:
        duplicate_starts = [
            start
            for start, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and first_doc_by_ngram[ngram] < doc_id
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        results.append(
            (
                doc_id,
                [
                    word
                    for i, word in enumerate(split_words(text))
                    if i not in removed_indices
                ],
                len(removed_indices),
            )
        )
    return sort_rows(results)


def make_edge_case_rows() -> list[tuple]:
    rng = Random(5)
    passage = generate_random_text(rng, 70)
    long_text = generate_random_text(rng, 30_000)
    texts = [
        f"{generate_random_text(rng, prefix_length)} {passage} {generate_random_text(rng, rng.randrange(60))}"
        for prefix_length in range(0, 60, 2)
    ]
    texts += [apply_random_edits(rng, texts[0], 2) for _ in range(5)] + [
        generate_random_text(rng, 120, vocabulary=2) for _ in range(20)
    ]
    texts += [
        None,
        "",
        " ",
        passage.upper(),
        passage.replace(" ", "\r\n\t"),
        passage.replace("w", "é😀"),
    ]
    texts += [
        f"ü {texts[-1]} ü",
        "again " * 3000,
        "again " * 60,
        long_text,
        apply_random_edits(rng, long_text, 20),
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts, -3),
        (7, texts[10]),
        (7, f"other {passage}"),
        (None, passage),
        (2**62, passage),
    ]


@pytest.mark.parametrize(
    "window, phrase, bucket_windows",
    [(50, 16, 8192), (50, 4, 40), (9, 3, 10), (1, 16, 500)],
)
def test_substring_dedup_matches_brute_force(spark, window, phrase, bucket_windows):
    rows = make_edge_case_rows()
    records = collect_records(
        remove_repeated_passages(
            make_documents(spark, rows), window, phrase, bucket_windows
        )
    )
    actual = sort_rows(
        (row["doc_id"], split_words(row["text"]), row["n_removed"]) for row in records
    )
    assert actual == brute_force_substring_dedup(rows, window)


def test_preserves_whitespace_outside_removed_spans(spark):
    rows = [(1, "a b c a b c"), (2, "é\n a  b\tc \nend"), (3, None), (4, "a b")]
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_records(
            remove_repeated_passages(make_documents(spark, rows), window=3)
        )
    }
    assert select_columns(rows_by_id.values(), "doc_id", "text") == [
        (1, "a b c a b c"),
        (2, "é\n  \nend"),
        (3, None),
        (4, "a b"),
    ]
    assert rows_by_id[2]["removed"] == [
        {"first_word": 1, "end_word": 4, "first_byte": 4, "end_byte": 10}
    ]
    assert rows_by_id[1]["removed"] == []


def test_plan_reuses_doc_id_shuffle(spark, sample_tables):
    result_df = remove_repeated_passages(
        spark.read.parquet(f"{sample_tables}/documents.parquet").select(
            "doc_id", "text"
        )
    )
    result_df.collect()
    assert (
        "ReusedExchange [doc_id"
        in result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_input(spark):
    assert collect_records(remove_repeated_passages(make_documents(spark, []))) == []
