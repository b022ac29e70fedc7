"""Tests for the corpus queries and pipeline stages on sample tables."""

from __future__ import annotations

import hashlib
import html
import os
import re
import zlib
from pathlib import Path
from random import Random

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken

from citytraits.llm import __main__ as command_line
from citytraits.llm import definitions, queries, stages
from citytraits.llm.bpe import SPLIT_PATTERN, load_ranks
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.llm.corpus import (
    make_documents,
    apply_random_edits,
    passes_luhn,
    select_columns,
    generate_random_text,
    collect_records,
)

STAGES = [
    ("quality", stages.keep_good_quality),
    ("lines", stages.drop_repeated_lines),
    ("near_copies", stages.drop_near_duplicates),
    ("leaks", stages.drop_contaminated),
    ("tokens", stages.tokenise),
]
# The last three column names deliberately collide with operator output columns.
DOCUMENT_SCHEMA = "doc_id long, text string, source string, n_chars long, kept string, n_links string, n_removed string"


def sample(data_dir: Path, table: str, *columns: str) -> list[tuple]:
    return to_sorted_rows(pq.read_table(data_dir / f"{table}.parquet"), *columns)


@pytest.fixture(scope="module")
def staged(spark, pool, tmp_path_factory):
    """Run all stages on a synthetic corpus and an empty one, returning futures of (output directory, final rows)."""

    def run_pipeline(data_dir: Path, rows: list[tuple]) -> tuple[Path, list[dict]]:
        full_rows = [
            (doc_id, text, source, len(text or ""), "a", "b", "c")
            for doc_id, text, source in rows
        ]
        make_documents(spark, full_rows, DOCUMENT_SCHEMA).write.parquet(
            str(data_dir / "documents.parquet")
        )
        make_documents(
            spark, [(0, benchmark_text)], "item_id long, text string"
        ).write.parquet(str(data_dir / "benchmark.parquet"))
        return data_dir, collect_records(
            stages.run_stages(spark, data_dir, STAGES, data_dir)
        )

    rng = Random(16)
    body_a, footer, benchmark_text, body_b = (
        generate_random_text(rng, length) for length in (300, 15, 30, 100)
    )
    texts = [
        f"{body_a}\n{footer}",
        f"{body_b}\n{footer}",
        f"{body_a}\n{footer}",
        apply_random_edits(rng, body_a, 2),
        None,
    ]
    texts += [
        "too short",
        f"{generate_random_text(rng, 50)} {apply_random_edits(rng, benchmark_text, 2)}",
        generate_random_text(rng, 60).replace(" ", "### "),
    ]
    rows = [(doc_id, text, f"host{doc_id}") for doc_id, text in enumerate(texts)]
    rows += [rows[1], (None, generate_random_text(rng, 40), None)]
    return [
        pool.submit(run_pipeline, tmp_path_factory.mktemp("corpus"), corpus_rows)
        for corpus_rows in (rows, [])
    ]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.archived_pages, definitions.ARCHIVED_PAGES),
        (queries.near_duplicate_components, definitions.NEAR_DUPLICATE_COMPONENTS),
        (queries.repeated_passage_report, definitions.REPEATED_PASSAGE_REPORT),
        (queries.quality_report, definitions.QUALITY_REPORT),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
@pytest.mark.usefixtures("staged")
def test_query_matches_reference_sql(spark, sample_tables, query, sql):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(
                str(sample_tables / f"{table}.parquet")
            ).create_view(table)
        expected = connection.sql(sql).to_arrow_table()
    result_df = query(spark, sample_tables)
    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, to_sorted_rows(expected))


def test_language_detection_accuracy_on_held_out_documents(spark, sample_tables):
    languages = dict(sample(sample_tables, "documents", "doc_id", "lang"))
    actual = to_sorted_rows(
        queries.document_languages(spark, sample_tables),
        "doc_id",
        "held_out",
        "lang_pred",
    )
    assert [row[:2] for row in actual] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 3 == 1) for doc_id in languages
    ]
    assert (
        np.mean(
            [
                predicted == languages[doc_id]
                for doc_id, held_out, predicted in actual
                if held_out
            ]
        )
        > 0.98
    )


def test_page_texts_extracts_article_blocks(spark, sample_tables):
    def extract_article(page: str) -> str:
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    pages = sample(sample_tables, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert_rows_equal(queries.page_texts(spark, sample_tables), expected)


def test_contamination_report_flags_documents_containing_benchmark_items(
    spark, sample_tables
):
    benchmark_items = sample(sample_tables, "benchmark", "text")
    docs = sample(sample_tables, "documents", "doc_id", "text")
    expected = [
        (doc_id, any(item in text for (item,) in benchmark_items))
        for doc_id, text in docs
    ]
    assert (
        to_sorted_rows(
            queries.contamination_report(spark, sample_tables), "doc_id", "contaminated"
        )
        == expected
    )


def test_token_digests_match_tiktoken(spark, sample_tables):
    def compute_count_and_digests(text: str) -> tuple:
        token_ids = np.array(encoding.encode_ordinary(text), "<u4")
        return (
            len(token_ids),
            hashlib.sha256(token_ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    ranks = load_ranks(Path(os.environ["TOKENIZER_DIR"]) / queries.VOCABULARY_FILE)
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = [
        (doc_id, *compute_count_and_digests(text))
        for doc_id, text in sample(sample_tables, "documents", "doc_id", "text")
    ]
    assert to_sorted_rows(queries.token_report(spark, sample_tables)) == expected


def test_pseudonymisation_replaces_pii_and_preserves_other_text(spark, sample_tables):
    pii_pattern = (
        r"\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b|\b[A-Za-z]+\.\d\d@"
    )
    texts = dict(sample(sample_tables, "documents", "doc_id", "text"))
    actual = dict(
        to_sorted_rows(
            queries.pseudonymised_documents(spark, sample_tables), "doc_id", "text"
        )
    )
    matches = [
        (doc_id, value)
        for doc_id, text in texts.items()
        for value in re.findall(pii_pattern, text)
    ]
    invalid_cards = [
        value for _, value in matches if value.isdigit() and not passes_luhn(value)
    ]
    assert len(matches) > 50 + len(invalid_cards)
    assert [
        value for doc_id, value in matches if value in actual[doc_id]
    ] == invalid_cards
    assert all(
        re.sub(pii_pattern, "", actual[doc_id]) == re.sub(pii_pattern, "", text)
        for doc_id, text in texts.items()
    )


def test_cli_writes_job_output(spark, sample_tables, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)
    command_line.main(
        [
            "quality_report",
            "--data",
            str(sample_tables),
            "--result",
            str(tmp_path / "report.parquet"),
        ]
    )
    assert sample(tmp_path, "report", "doc_id") == sample(
        sample_tables, "documents", "doc_id"
    )


def test_pipeline_applies_each_stage_and_preserves_input_columns(staged):
    output_dir, tokenised_rows = staged[0].result()
    tables = [pq.read_table(output_dir / name) for name, _ in STAGES[:-1]]
    assert all(
        table.column_names
        == pq.read_table(output_dir / "documents.parquet").column_names
        for table in tables
    )
    assert [
        [doc_id for (doc_id,) in to_sorted_rows(table, "doc_id")] for table in tables
    ] == [
        [None, 0, 1, 1, 2, 3, 6],
        [None, 0, 1, 1, 3, 6],
        [None, 0, 1, 6],
        [None, 0, 1],
    ]
    cleaned_rows = to_sorted_rows(tables[-1], "doc_id", "text", "n_chars")
    assert [
        (text.count("\n"), len(text) - n_chars) for _, text, n_chars in cleaned_rows
    ] == [(0, 0), (1, 0), (0, 0)]
    assert (
        select_columns(tokenised_rows, "kept", "n_links", "n_removed", "lossless")
        == [("a", "b", "c", True)] * 3
    )
    assert all(row["n_tokens"] == len(row["token_ids"]) > 0 for row in tokenised_rows)


def test_drops_contaminated_document_after_line_dedup_removes_part_of_match(
    spark, tmp_path
):
    rng = Random(17)
    benchmark_text = "\n".join(
        generate_random_text(rng, length) for length in (15, 25, 6)
    )
    rows = [
        (
            doc_id,
            f"{generate_random_text(rng, 40)} {benchmark_text} {generate_random_text(rng, 40)}",
        )
        for doc_id in (0, 1)
    ] + [(2, generate_random_text(rng, 80))]
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    make_documents(
        spark, [(0, benchmark_text)], "item_id long, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    result_df = stages.run_stages(spark, tmp_path, [STAGES[1], STAGES[3]], tmp_path)
    assert [
        text.count("\n")
        for _, text in to_sorted_rows(
            pq.read_table(tmp_path / "lines"), "doc_id", "text"
        )
    ] == [2, 1, 0]
    assert to_sorted_rows(result_df, "doc_id") == [(2,)]


def test_pipeline_handles_empty_input(staged):
    assert staged[1].result()[1] == []
