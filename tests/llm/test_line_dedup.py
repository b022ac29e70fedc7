"""Tests for the suffix array against a Python sort, and for line deduplication against a brute-force search."""

from __future__ import annotations

import os
from random import Random

import pytest

from citytraits.execution import create_local_df
from citytraits.llm.documents import scratch_tables
from citytraits.llm.line_dedup import remove_repeated_lines, find_repeated_runs
from citytraits.llm.suffix_array import build_lcp_array, sort_suffixes
from tests.compare import to_sorted_rows
from tests.llm.corpus import make_documents, sort_rows, select_columns, collect_records

SEQUENCES = [
    [1, 0, 2, 0, 2, 0],
    [0, 2, 0],
    [5] * 7,
    [0, 2, 0],
    [9],
    [5, 5, 5, 5, 5, 5, 1],
]
NOTICE = "This notice is long enough to count as a copy on its own."
HANDWRITTEN_ROWS = [
    (1, f"first\n{NOTICE}\n}}\nend"),
    (2, f"second\n{NOTICE}\n}}\nother\n}}\n{NOTICE}"),
    (2, f"second\n{NOTICE}\n}}\nother\n}}\n{NOTICE}"),
    (3, f"first\n{NOTICE}\n}}\nend"),
    (3, f"own\n{NOTICE}"),
    (4, None),
    (5, ""),
    (6, "\n".join([*map(str, range(100_000)), NOTICE])),
    (None, NOTICE),
]
SHORT_FOOTER_ROWS = [
    (doc_id, f"a{doc_id}\n\nb{doc_id}\n* * *\nc{doc_id}\nAll rights reserved.")
    for doc_id in range(40)
]
SYMBOL_LINES = "\n".join(["", "—", " ", "=="] * 30)
WORD_AND_SYMBOL_ROWS = [
    (40, f"{SYMBOL_LINES}\n是\nd\n7"),
    (41, f"{SYMBOL_LINES}\ne\n7"),
    (42, f"f\n{SYMBOL_LINES}\n是"),
    (43, "是\ng"),
]


def make_random_rows() -> list[tuple]:
    rng = Random(7)
    common_lines = ["", "a", "bb", "ccc", "dddddddd"]
    docs = [
        [
            rng.choice([*common_lines, str(rng.random())])
            for _ in range(rng.randrange(1, 15))
        ]
        for _ in range(60)
    ]
    return [
        (doc_id, "\n".join(lines))
        for doc_id, lines in enumerate([*docs, *docs[:5], ["bb"] * 13])
    ]


def brute_force_line_dedup(
    rows: list[tuple], min_lines: int, min_chars: int
) -> list[tuple]:
    seen_suffixes, results = [], []
    for doc_id, text in rows:
        lines, removed_indices = text.split("\n"), set()
        for start in range(len(lines)):
            for run in (
                os.path.commonprefix([lines[start:], suffix])
                for suffix in seen_suffixes
            ):
                if (
                    len(run) >= min_lines
                    and sum(len(line) + 1 for line in run) >= min_chars
                ):
                    removed_indices.update(range(start, start + len(run)))
                    break
            seen_suffixes.append(lines[start:])
        results.append(
            (
                doc_id,
                "\n".join(
                    line for i, line in enumerate(lines) if i not in removed_indices
                ),
                len(removed_indices),
            )
        )
    return sort_rows(results)


@pytest.fixture(scope="module")
def results(spark, pool):
    def run_dedup(rows: list[tuple], *limits: int) -> list[dict]:
        return collect_records(
            remove_repeated_lines(make_documents(spark, rows), *limits)
        )

    def build_suffix_and_lcp_arrays() -> tuple[list, list]:
        rows = [
            (seq_id, offset, symbol, len(seq) - offset)
            for seq_id, seq in enumerate(SEQUENCES)
            for offset, symbol in enumerate(seq)
        ]
        suffixes_df = create_local_df(
            spark, rows, "sequence int, offset int, symbol long, length int"
        )
        with scratch_tables(spark) as materialise:
            ranked_df = sort_suffixes(suffixes_df, 3, materialise)
            lcp_df = build_lcp_array(ranked_df, materialise)
            return to_sorted_rows(
                ranked_df, "sequence", "offset", "rank"
            ), to_sorted_rows(lcp_df, "rank", "lcp_before", "lcp_after")

    def collect_repeated_runs() -> list[tuple]:
        runs_df = find_repeated_runs(make_documents(spark, HANDWRITTEN_ROWS[:4]))
        return to_sorted_rows(
            runs_df, "doc_id", "first_line", "end_line", "source_doc_id", "source_line"
        )

    return {
        (1, 6): pool.submit(run_dedup, make_random_rows(), 1, 6),
        (3, 0): pool.submit(run_dedup, make_random_rows(), 3, 0),
        "long": pool.submit(run_dedup, [(1, "\n".join(["again"] * 60_000))]),
        "by_hand": pool.submit(run_dedup, HANDWRITTEN_ROWS),
        "short": pool.submit(run_dedup, SHORT_FOOTER_ROWS + WORD_AND_SYMBOL_ROWS),
        "default": pool.submit(run_dedup, make_random_rows()),
        "runs": pool.submit(collect_repeated_runs),
        "arrays": pool.submit(build_suffix_and_lcp_arrays),
        "empty": pool.submit(run_dedup, []),
    }


def test_suffix_ranks_and_lcp_match_python_sort(results):
    ranks, lcp_rows = results["arrays"].result()
    suffix_by_position = {
        (seq_id, offset): tuple(seq[offset:])
        for seq_id, seq in enumerate(SEQUENCES)
        for offset in range(len(seq))
    }
    suffixes = sorted(suffix_by_position.values())
    assert ranks == [
        (*position, suffixes.index(suffix))
        for position, suffix in suffix_by_position.items()
    ]
    distinct = [(), *sorted(set(suffixes)), ()]
    lcps = [
        len(os.path.commonprefix(distinct[i : i + 2])) for i in range(len(distinct) - 1)
    ]
    assert lcp_rows == [
        (suffixes.index(suffix), *lcps[i : i + 2])
        for i, suffix in enumerate(distinct[1:-1])
    ]


@pytest.mark.parametrize("limits", [(1, 6), (3, 0)])
def test_line_dedup_matches_brute_force(results, limits):
    assert select_columns(
        results[limits].result(), "doc_id", "text", "n_removed"
    ) == brute_force_line_dedup(make_random_rows(), *limits)


def test_deduplicates_short_footers_but_keeps_symbol_only_runs(results):
    rows_without_footer = [
        (doc_id, text.removesuffix("\nAll rights reserved."))
        for doc_id, text in SHORT_FOOTER_ROWS[1:]
    ]
    expected = [
        SHORT_FOOTER_ROWS[0],
        *rows_without_footer,
        WORD_AND_SYMBOL_ROWS[0],
        (41, f"{SYMBOL_LINES}\ne"),
        (42, "f"),
        (43, "g"),
    ]
    assert select_columns(results["short"].result(), "doc_id", "text") == sort_rows(
        expected
    )


def test_keeps_only_first_occurrence_of_lines_with_words(results):
    first_doc_by_line = {
        line: doc_id
        for doc_id, text in reversed(make_random_rows())
        for line in text.split()
    }
    remaining_lines = [
        (line, row["doc_id"])
        for row in results["default"].result()
        for line in row["text"].split()
    ]
    assert sort_rows(remaining_lines) == sort_rows(first_doc_by_line.items())


def test_repeated_runs_are_maximal_and_reference_their_source(results):
    assert results["runs"].result() == [
        (2, 1, 3, 1, 1),
        (2, 5, 6, 1, 1),
        (3, 0, 4, 1, 0),
    ]


def test_removes_symbol_lines_only_within_runs_and_handles_edge_cases(results):
    assert select_columns(
        results["by_hand"].result(), "doc_id", "text", "n_lines", "n_removed", "n_runs"
    ) == [
        (1, HANDWRITTEN_ROWS[0][1], 4, 0, 0),
        (2, "second\nother\n}", 6, 3, 2),
        (2, "second\nother\n}", 6, 3, 2),
        (3, "", 4, 4, 1),
        (3, "own", 2, 1, 1),
        (4, None, 0, 0, 0),
        (5, "", 1, 0, 0),
        (6, "\n".join(map(str, range(100_000))), 100_001, 1, 1),
        (None, NOTICE, 1, 0, 0),
    ]


def test_long_run_of_identical_lines_keeps_first_occurrence(results):
    assert select_columns(results["long"].result(), "text", "n_removed", "n_runs") == [
        ("again", 59_999, 1)
    ]


def test_empty_input(results):
    assert results["empty"].result() == []
