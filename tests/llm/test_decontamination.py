"""Test benchmark leak detection against exact edit distances, and check its recall on injected leaks."""

from __future__ import annotations

from itertools import product
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from citytraits.llm.decontamination import (
    drop_leaks,
    find_leaks,
    flag_leaks,
    substring_edit_distance,
)
from tests.compare import to_sorted_rows
from tests.llm.corpus import (
    make_documents,
    apply_random_edits,
    select_columns,
    generate_random_text,
    collect_records,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def min_substring_edit_distance(item_words: list, doc_words: list) -> int:
    costs = [0] * (len(doc_words) + 1)
    for prefix_length, item_word in enumerate(item_words, 1):
        prev_costs, costs = costs, [prefix_length]
        for position, doc_word in enumerate(doc_words):
            costs.append(
                min(
                    prev_costs[position] + (item_word != doc_word),
                    prev_costs[position + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


def has_fuzzy_ngram_match(item_words: list, doc_words: list) -> bool:
    return any(
        min_substring_edit_distance(item_words[start : start + 13], doc_words) <= 2
        for start in range(len(item_words) - 12)
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2), max_size=8), st.lists(st.integers(0, 2), max_size=14)
)
def test_substring_edit_distance_matches_reference(item, text):
    assert substring_edit_distance(
        np.array(item), np.array(text)
    ) == min_substring_edit_distance(item, text)


def test_meets_recall_target_at_max_edit_distance_without_false_positives(spark):
    rng = Random(8)
    items = [
        generate_random_text(rng, length)
        for length in (5, 9, 14, 15, 20, 26, 33, 40, 47, 59, 80, 150)
    ]
    rows = []
    below_threshold = set()
    at_threshold = set()
    partial_matches = set()
    for doc_id in range(1200):
        item_id = doc_id % len(items)
        max_edits = len(items[doc_id % len(items)].split()) // 5
        edited_item = apply_random_edits(
            rng,
            items[item_id],
            rng.choice([0, max_edits, max_edits, max_edits, max_edits + 2]),
        )
        rows.append(
            (
                doc_id,
                f"{generate_random_text(rng, rng.randrange(20))} {edited_item} {generate_random_text(rng, rng.randrange(20))}",
            )
        )
        if (
            distance := min_substring_edit_distance(
                items[item_id].split(), rows[-1][1].split()
            )
        ) <= max_edits:
            (at_threshold if distance == max_edits else below_threshold).add(
                (doc_id, item_id, distance)
            )
        elif has_fuzzy_ngram_match(items[item_id].split(), rows[-1][1].split()):
            partial_matches.add((doc_id, item_id, distance))
    leaks_df = find_leaks(
        make_documents(spark, rows),
        make_documents(spark, enumerate(items), BENCHMARK_SCHEMA),
        block_bytes=2000,
    )
    detected = set(to_sorted_rows(leaks_df, "doc_id", "item_id", "distance"))
    assert (
        {leak for leak in below_threshold if leak[2] == 0}
        <= detected
        <= below_threshold | at_threshold | partial_matches
    )
    assert len(detected & at_threshold) >= 0.98 * len(at_threshold) > 400
    assert len(detected - partial_matches) >= 0.99 * len(below_threshold | at_threshold)
    assert len(detected & partial_matches) >= 0.98 * len(partial_matches) > 50


def test_detects_all_exact_excerpts_of_at_least_13_words(spark):
    rng = Random(10)
    items = [generate_random_text(rng, length).split() for length in (20, 54, 300)]
    rows = []
    expected = []
    for (item_id, item), excerpt_length in product(enumerate(items), (10, 13, 33)):
        for start in range(len(item) - excerpt_length + 1):
            padding = ["other"] * rng.choice([0, 1, 40])
            rows.append(
                (
                    len(rows),
                    " ".join(padding + item[start : start + excerpt_length] + padding),
                )
            )
            if excerpt_length >= 13:
                expected.append((rows[-1][0], item_id, len(item) - excerpt_length))
    leaks_df = find_leaks(
        make_documents(spark, rows),
        make_documents(spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA),
    )
    assert to_sorted_rows(leaks_df, "doc_id", "item_id", "distance") == expected


def test_handles_edge_case_documents_and_benchmark_items(spark):
    rng = Random(9)
    item = "Élan: " + generate_random_text(rng, 19)
    other_item = generate_random_text(rng, 20)
    midpoint = len(item) // 2
    items = [
        (1, item),
        (1, item),
        (0, item),
        (None, other_item),
        (3, None),
        (4, " ?! "),
    ]
    benchmark_df = make_documents(spark, items, BENCHMARK_SCHEMA)
    rows = [
        (1, item.upper().replace(" ", ",\n")),
        (2, f"{generate_random_text(rng, 200_000)} {item}"),
        (3, item[:midpoint]),
        (4, item[midpoint:]),
        (5, other_item),
        (5, other_item),
        (5, "clean"),
        (6, None),
        (7, ""),
        (None, item),
    ]
    docs_df = make_documents(spark, rows).coalesce(1)
    leaks_df = find_leaks(docs_df, benchmark_df)
    flagged_records = [
        row
        for row in collect_records(flag_leaks(docs_df, leaks_df))
        if row["contaminated"]
    ]
    expected_matches = [(1, 2, 0, 0), (2, 2, 0, 0), (5, 1, None, 0), (5, 1, None, 0)]
    assert (
        select_columns(flagged_records, "doc_id", "n_items", "item_id", "distance")
        == expected_matches
    )
    assert select_columns(collect_records(drop_leaks(docs_df, leaks_df)), "doc_id") == [
        (3,),
        (4,),
        (5,),
        (6,),
        (7,),
        (None,),
    ]


def test_handles_single_word_items_and_empty_inputs(spark):
    docs_df = make_documents(spark, [(1, "a b c"), (2, "c")])
    benchmark_df = make_documents(spark, [(7, "b"), (8, "b c")], BENCHMARK_SCHEMA)
    assert to_sorted_rows(find_leaks(docs_df, benchmark_df), "doc_id", "item_id") == [
        (1, 7),
        (1, 8),
    ]
    assert find_leaks(docs_df, benchmark_df.limit(0)).isEmpty()
    assert find_leaks(docs_df.limit(0), benchmark_df).isEmpty()
    assert find_leaks(make_documents(spark, [(1, None)]), benchmark_df).isEmpty()
