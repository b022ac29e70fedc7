"""Test city comparison statistics on scores with known expected results."""

from __future__ import annotations

import math

import pytest

from citytraits.execution import create_local_df, materialize
from citytraits.operators import comparison, profiles
from tests.compare import assert_rows_equal, to_sorted_rows

SCORE_SCHEMA = "city string, facet string, score double"


def summarize_scores(spark, rows: list[tuple]):
    return materialize(
        profiles.summarize(
            create_local_df(spark, rows, SCORE_SCHEMA).repartition(4), "city"
        )
    )


@pytest.fixture(scope="module")
def constant_cities(spark):
    """Summarize two cities with constant scores per facet, covering many values and group sizes across partitions."""
    base_scores = {f"facet{i}": i / 97 for i in range(1, 60)}
    rows = [
        (city, facet, base_score * factor)
        for group_size, (facet, base_score) in enumerate(base_scores.items(), start=10)
        for city, factor in [("rio", 1.0), ("zug", 0.7)] * group_size
    ]
    return summarize_scores(spark, rows)


def test_constant_scores_have_exactly_zero_stddev(constant_cities):
    assert set(to_sorted_rows(constant_cities, "stddev")) == {(0.0,)}


def test_constant_scores_yield_null_test_statistics(constant_cities):
    assert set(
        to_sorted_rows(
            comparison.run_welch_tests(constant_cities), "t_stat", "dof", "effect_size"
        )
    ) == {(None, None, None)}
    assert set(
        to_sorted_rows(
            comparison.decompose_variance(constant_cities), "eta_squared", "f_stat"
        )
    ) == {(1.0, None)}


def test_two_city_statistics_match_hand_computed_values(spark):
    scores = {"rio": (1.0, 2.0, 3.0), "zug": (4.0, 5.0, 6.0)}
    summary_df = summarize_scores(
        spark, [(city, "f", score) for city in scores for score in scores[city]]
    )
    assert_rows_equal(
        comparison.compare_to_overall_mean(summary_df),
        [("rio", "f", 3, 2.0, 3.5, -1.5), ("zug", "f", 3, 5.0, 3.5, 1.5)],
    )
    assert_rows_equal(
        comparison.compute_pairwise_distances(summary_df), [("rio", "zug", 1, 3.0)]
    )
    t_stat = -3 / math.sqrt(2 / 3)
    assert_rows_equal(
        comparison.run_welch_tests(summary_df),
        [("rio", "zug", "f", 3, 3, 2.0, 5.0, t_stat, 4.0, -3.0)],
    )
    assert_rows_equal(
        comparison.decompose_variance(summary_df), [("f", 6, 2, 13.5 / 17.5, 13.5)]
    )
