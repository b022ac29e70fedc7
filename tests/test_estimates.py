"""Test that approximate jobs match exact results within their stated error bounds."""

from __future__ import annotations

import collections
import datetime
import itertools

import numpy as np
from pyspark.sql import functions as F
from citytraits.operators import sketches
from tests.compare import query_duckdb_rows, to_sorted_rows

SCORE_SCHEMA = "screen_name string, facet string, city string, score double"
_VISITS_QUERY = "SELECT DISTINCT city_pos, CAST(received_at AS DATE), screen_name FROM message_hits WHERE NOT protected"


def is_within_tolerance(estimate: int, exact: int, scale: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * scale, 2)


def get_scores_by_group(data_dir) -> dict[tuple, np.ndarray]:
    query = (
        "SELECT city, facet, list(score ORDER BY score) FROM member_scores GROUP BY ALL"
    )
    return {
        (city, facet): np.array(scores)
        for city, facet, scores in query_duckdb_rows(data_dir, "member_scores", query)
    }


def test_daily_and_weekly_distinct_users_are_within_tolerance(runs, tables):
    users_by_city_day = collections.defaultdict(set)
    for city_pos, day, name in query_duckdb_rows(tables, "message_hits", _VISITS_QUERY):
        users_by_city_day[city_pos, day].add(name)

    def count_distinct_users(city_pos: int, last_day: datetime.date, days: int) -> int:
        window_dates = [last_day - datetime.timedelta(offset) for offset in range(days)]
        return len(
            {
                name
                for day in window_dates
                for name in users_by_city_day.get((city_pos, day), ())
            }
        )

    rows = to_sorted_rows(runs.result("approx_city_audience", tables))
    assert [row[:2] for row in rows] == sorted(users_by_city_day)
    for city_pos, day, *estimates in rows:
        for estimate, days in zip(estimates, (1, 7), strict=True):
            assert is_within_tolerance(
                estimate,
                count_distinct_users(city_pos, day, days),
                count_distinct_users(city_pos, day, days),
            )

    last_day = datetime.date(2024, 3, 20)
    daily_sketches_df = runs.stored("approx_city_audience", tables, "daily_audiences")
    for city_pos, estimate in to_sorted_rows(
        sketches.estimate_distinct_users(
            daily_sketches_df, last_day - datetime.timedelta(9), last_day
        )
    ):
        assert is_within_tolerance(
            estimate,
            count_distinct_users(city_pos, last_day, 10),
            count_distinct_users(city_pos, last_day, 10),
        )


def test_user_overlaps_are_within_tolerance(runs, tables):
    users_by_city = collections.defaultdict(set)
    for city_pos, _, name in query_duckdb_rows(tables, "message_hits", _VISITS_QUERY):
        users_by_city[city_pos].add(name)
    rows = to_sorted_rows(runs.result("approx_city_overlap", tables))
    assert [row[:2] for row in rows] == list(
        itertools.combinations(sorted(users_by_city), 2)
    )
    for a, b, approx_union, approx_intersection in rows:
        exact_union = len(users_by_city[a] | users_by_city[b])
        assert is_within_tolerance(
            approx_union, exact_union, exact_union
        ) and is_within_tolerance(
            approx_intersection, len(users_by_city[a] & users_by_city[b]), exact_union
        )


def test_user_overlaps_beyond_sketch_capacity_are_within_tolerance(spark):
    city_a_df = spark.range(0, 200_000).withColumn("city_pos", F.lit(1))
    city_b_df = spark.range(150_000, 300_000).withColumn("city_pos", F.lit(2))
    hits_df = city_a_df.union(city_b_df).withColumn(
        "screen_name", F.col("id").cast("string")
    )
    ((_, _, approx_union, approx_intersection),) = to_sorted_rows(
        sketches.estimate_user_overlaps(hits_df)
    )
    assert is_within_tolerance(approx_union, 300_000, 300_000) and is_within_tolerance(
        approx_intersection, 50_000, 300_000
    )


def test_quantiles_are_observed_scores_within_rank_error(runs, tables):
    scores_by_group = get_scores_by_group(tables)
    rows = to_sorted_rows(runs.result("approx_facet_quantiles", tables))
    assert [row[:3] for row in rows] == [
        (*group, len(scores)) for group, scores in scores_by_group.items()
    ]
    for city, facet, n, *quantiles in rows:
        for probability, quantile in zip(
            (0.1, 0.25, 0.5, 0.75, 0.9), quantiles, strict=True
        ):
            ranks = np.flatnonzero(scores_by_group[city, facet] == quantile) + 1
            assert np.abs(ranks - probability * n).min() <= 0.01 * n + 1


def test_frequent_term_counts_are_within_tolerance(runs, tables):
    query = """SELECT city, term, count(*), CAST(sum(count(*)) OVER (PARTITION BY city) AS BIGINT),
        term IN (SELECT term FROM trait_lexicon)
        FROM tokens JOIN members USING (screen_name)
        GROUP BY city, term"""
    exact = {
        row[:2]: row[2:] for row in query_duckdb_rows(tables, "tokens, members", query)
    }
    estimates = {
        row[:2]: row[2:]
        for row in to_sorted_rows(runs.result("approx_city_terms", tables))
    }
    assert {
        key for key, (count, total, _) in exact.items() if count >= 0.005 * total
    } <= estimates.keys()
    for key, (estimate, total, in_lexicon) in estimates.items():
        assert (total, in_lexicon) == exact[key][1:]
        assert (
            exact[key][0] >= 0.003 * total
            and abs(estimate - exact[key][0]) <= 0.002 * total
        )


def test_bootstrap_intervals_are_close_to_normal_approximation(runs, tables):
    scores_by_group = get_scores_by_group(tables)
    rows = to_sorted_rows(runs.result("city_mean_bootstrap", tables))
    assert [row[:2] for row in rows] == list(scores_by_group)
    for city, facet, n, mean, ci_low, ci_high in rows:
        scores = scores_by_group[city, facet]
        assert (
            n == len(scores)
            and np.isclose(mean, scores.mean())
            and scores[0] <= ci_low <= ci_high <= scores[-1]
        )
        if n >= 30:
            std_error = scores.std(ddof=1) / np.sqrt(n)
            assert np.allclose(
                [ci_low, ci_high],
                [mean - 1.96 * std_error, mean + 1.96 * std_error],
                rtol=0,
                atol=0.7 * std_error,
            )
