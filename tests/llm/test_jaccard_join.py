"""Tests for the prefix-tree Jaccard join against a brute-force all-pairs comparison."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citytraits.llm.jaccard_join import cluster_near_duplicates
from citytraits.llm.prefix_tree import find_similar_pairs
from tests.llm.corpus import (
    make_documents,
    apply_random_edits,
    sort_rows,
    select_columns,
    generate_random_text,
    collect_records,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force_jaccard_join(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1))
            if words
        }

    sets = {
        (doc_id, text or ""): get_shingles(text)
        for doc_id, text in rows
        if doc_id is not None
    }
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if (overlap := len(sets[a] & sets[b]))
        and 100 * overlap >= threshold_pct * (len(sets[a]) + len(sets[b]) - overlap)
    ]
    component_ids = {doc_id: doc_id for doc_id, _ in sets}
    while unmerged := [
        (a, b) for (a, _), (b, _) in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    results = {
        key: (len(shingles), component_ids[key[0]], sum(key in edge for edge in edges))
        for key, shingles in sets.items()
    }
    return sort_rows(
        (doc_id, *results.get((doc_id, text or ""), (None,) * 3))
        for doc_id, text in rows
    )


def make_edge_case_rows() -> list[tuple]:
    rng = Random(6)
    base_text = generate_random_text(rng, 200)
    footer = generate_random_text(rng, 40)
    long_text = generate_random_text(rng, 20_000)
    texts = [
        apply_random_edits(rng, base_text, rng.randrange(6)) for _ in range(60)
    ] + [base_text] * 20
    texts += [
        f"{generate_random_text(rng, rng.randrange(12))} {footer}" for _ in range(40)
    ]
    texts += [
        generate_random_text(rng, rng.randrange(1, 40), vocabulary=2) for _ in range(40)
    ] + [generate_random_text(rng, 150)]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    texts += [None, None, "", " \n", "Hi", "hI", "É", "é", "a b", "a\tB\n"]
    texts += [base_text.upper(), long_text, apply_random_edits(rng, long_text, 90)]
    rng.shuffle(texts)
    return [*enumerate(texts, -5), (5, texts[10]), (6, footer), (None, base_text)]


def make_near_threshold_rows() -> list[tuple]:
    """Build long texts from a shared pool of lines, each with a variant just above or below the similarity threshold."""
    rng = Random(17)
    lines = [generate_random_text(rng, 12) for _ in range(400)]
    texts = [" ".join(rng.sample(lines, 40)) for _ in range(60)]
    texts += [" ".join(text.split()[: rng.randint(402, 414)]) for text in texts[:30]]
    texts += [
        apply_random_edits(rng, text, rng.randint(9, 12)) for text in texts[30:60]
    ]
    return list(enumerate([*lines, *texts]))


@pytest.fixture(scope="module")
def joins(spark, pool):
    def run_join(rows: list[tuple], *args, **kwargs) -> list[tuple]:
        return select_columns(
            collect_records(
                cluster_near_duplicates(make_documents(spark, rows), *args, **kwargs)
            ),
            *RESULT_COLUMNS,
        )

    boundary_rows = [
        (count, " ".join(map(str, range(count)))) for count in (20, 17, 14)
    ]
    return {
        "usual": pool.submit(run_join, make_edge_case_rows(), 4, 0.85),
        "small_tiles": pool.submit(
            run_join,
            make_edge_case_rows(),
            5,
            0.8,
            block_shingles=3000,
            common_shingles=50,
        ),
        "patchwork": pool.submit(run_join, make_near_threshold_rows(), 4, 0.85),
        "edge": pool.submit(run_join, boundary_rows, 1, 0.85),
        "empty": pool.submit(run_join, []),
    }


def test_link_counts_and_components_match_brute_force(joins):
    assert joins["usual"].result() == brute_force_jaccard_join(
        make_edge_case_rows(), 4, 85
    )


def test_matches_brute_force_with_small_blocks_and_few_common_shingles(joins):
    assert joins["small_tiles"].result() == brute_force_jaccard_join(
        make_edge_case_rows(), 5, 80
    )


def test_group_pruning_preserves_near_threshold_pairs(joins):
    assert joins["patchwork"].result() == brute_force_jaccard_join(
        make_near_threshold_rows(), 4, 85
    )


def test_similarity_threshold_is_inclusive(joins):
    assert joins["edge"].result() == [(14, 14, 14, 0), (17, 17, 17, 1), (20, 20, 17, 1)]


def test_empty_input(joins):
    assert joins["empty"].result() == []


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=2, max_size=12),
    st.integers(1, 10),
)
def test_prefix_tree_finds_all_similar_pairs(sets, threshold_tenths):
    candidate_mask = np.triu(np.ones((len(sets), len(sets)), bool), 1)
    expected = (
        np.array(
            [
                [10 * len(a & b) >= threshold_tenths * len(a | b) for b in sets]
                for a in sets
            ]
        )
        & candidate_mask
    )
    assert (
        find_similar_pairs(
            [np.array(sorted(items)) for items in sets],
            candidate_mask,
            Fraction(threshold_tenths, 10),
        )
        == expected
    ).all()
