"""Approximate aggregations using fixed-size mergeable sketches, so shuffle cost per city is unaffected by skew."""

from __future__ import annotations

import datetime
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citytraits.execution import join_lookup
from citytraits.functions import utc
from citytraits.functions.text import tokenize
from citytraits.operators.comparison import build_city_pairs
from citytraits.operators.timelines import deduplicate_statuses

# A sketch size of 2**14 gives distinct counts a standard error of about 0.8%.
_LG_SKETCH_SIZE = 14
# A quantile's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000
# The error in a term's count is less than 0.05% of its city's token count.
_MAX_TRACKED_TERMS = 4096


def daily_audiences(box_matches: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the users per bounding box and day."""
    return box_matches.groupBy(
        "city_pos", utc.day("received_at").alias("post_day")
    ).agg(F.hll_sketch_agg(F.xxhash64("screen_name"), _LG_SKETCH_SIZE).alias("sketch"))


def estimate_distinct_users(
    daily_sketches: DataFrame, first_day: datetime.date, last_day: datetime.date
) -> DataFrame:
    """Estimate distinct users per bounding box over an inclusive date range by merging the daily sketches."""
    return (
        daily_sketches.filter(F.col("post_day").between(first_day, last_day))
        .groupBy("city_pos")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_users"))
    )


def estimate_rolling_weekly_users(daily_sketches: DataFrame) -> DataFrame:
    """For each daily sketch, estimate distinct users on that day and in the seven-day window ending on it."""
    return (
        daily_sketches.withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy("city_pos", F.date_add("post_day", F.col("lag")).alias("post_day"))
        .agg(
            F.max(F.when(F.col("lag") == 0, F.hll_sketch_estimate("sketch"))).alias(
                "day_users"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_users"),
        )
        .filter(F.col("day_users").isNotNull())
    )


def estimate_user_overlaps(box_matches: DataFrame) -> DataFrame:
    """Estimate user union and intersection sizes for each pair of bounding boxes, using one theta sketch per box."""
    user_sketches = box_matches.groupBy("city_pos").agg(
        F.theta_sketch_agg(F.xxhash64("screen_name"), _LG_SKETCH_SIZE).alias("sketch")
    )
    return build_city_pairs(user_sketches, "city_pos").select(
        F.col("a.city_pos").alias("pos_a"),
        F.col("b.city_pos").alias("pos_b"),
        F.theta_sketch_estimate(
            F.theta_union("a.sketch", "b.sketch", _LG_SKETCH_SIZE)
        ).alias("either_users"),
        F.theta_sketch_estimate(F.theta_intersection("a.sketch", "b.sketch")).alias(
            "shared_users"
        ),
    )


def estimate_quantiles(
    scores: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Compute the count and approximate score quantiles per city and facet, with one column per percentile."""
    estimates = F.percentile_approx(
        "score", [percentile / 100 for percentile in percentiles], _RANK_ACCURACY
    )
    quantile_columns = [
        estimates[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]
    return scores.groupBy("city", "facet").agg(
        F.count("*").alias("n"), *quantile_columns
    )


def estimate_frequent_terms(
    statuses: DataFrame, members: DataFrame, lexicon: DataFrame, min_share: float
) -> DataFrame:
    """Find terms that make up about ``min_share`` or more of a city's tokens, using a frequent-items sketch."""
    top_k = math.ceil(2 / min_share)
    top_terms = F.call_function(
        "approx_top_k",
        F.col("term"),
        F.lit(top_k),
        F.lit(max(8 * top_k, _MAX_TRACKED_TERMS)),
    )
    lexicon_terms = (
        lexicon.select("term").distinct().withColumn("in_lexicon", F.lit(True))
    )
    return (
        join_lookup(
            deduplicate_statuses(statuses, "text"),
            members.select("screen_name", "city"),
            "screen_name",
        )
        .select("city", F.explode(tokenize("text")).alias("term"))
        .groupBy("city")
        .agg(F.count("*").alias("n_tokens"), top_terms.alias("top"))
        .select("city", "n_tokens", F.inline("top").alias("term", "approx_count"))
        .filter(F.col("approx_count") >= min_share * F.col("n_tokens"))
        .join(lexicon_terms, "term", "left")
        .select(
            "city",
            "term",
            "approx_count",
            "n_tokens",
            F.col("in_lexicon").isNotNull().alias("in_lexicon"),
        )
    )
