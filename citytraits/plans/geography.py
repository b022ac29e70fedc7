"""Geospatial jobs that measure gazetteer quality and user overlap between cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytraits import limits
from citytraits.operators import geofence, places, responses, sketches
from citytraits.plans.inputs import Inputs
from citytraits.sources.folders import Folder, Output
from citytraits.sources.tables import DataPaths


def gazetteer_coverage(
    spark: SparkSession, data: DataPaths, *, quota: int = limits.CITY_QUOTA
) -> DataFrame:
    """Check city bounding boxes against real traffic to find malformed, unused, overlapping or below-quota ones."""
    inputs = Inputs(spark, data)
    posts_with_boxes = inputs.city_fence().with_boxes(
        inputs.posts("screen_name", "protected", "lon", "lat")
    )
    return places.count_posts_per_box(
        posts_with_boxes, inputs.table("city_boxes"), "city_pos"
    ).select(
        "city_pos",
        "city",
        geofence.well_formed().alias("well_formed"),
        "n_posts",
        (F.col("n_posts") - F.col("n_shared")).alias("n_exclusive"),
        "n_public_users",
        (F.col("n_public_users") >= quota).alias("can_fill"),
    )


def district_activity(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Count each district's posts, users, and posts shared with another district."""
    inputs = Inputs(spark, data)
    posts_with_boxes = inputs.district_fence().with_boxes(
        inputs.posts("screen_name", "protected", "lon", "lat")
    )
    district_counts = places.count_posts_per_box(
        posts_with_boxes, inputs.table("districts"), "district_id"
    )
    return district_counts.select(
        "district_id", "district", "city_pos", "n_posts", "n_users", "n_shared"
    )


def district_trait_map(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Build a trait profile for each district from the scored users with public posts there."""
    inputs = Inputs(spark, data)
    hits = inputs.district_fence("city_pos").hits(inputs.public_posts())
    means = places.compute_visitor_profiles(
        hits, inputs.current_responses("facets"), "district_id", "city_pos"
    )
    return means.select("district_id", "facet", "city_pos", "n", "mean")


def city_crowd_profile(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Build a trait profile of each city's daily active users, using only the scores available at the time."""
    inputs = Inputs(spark, data)
    hits = inputs.city_fence().hits(inputs.public_posts("received_at"))
    return places.compute_daily_visitor_profiles(
        hits, responses.filter_usable_responses(inputs.screened_responses(), "facets")
    )


def home_city(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Infer each public user's home city by most active days, and flag users first seen elsewhere."""
    inputs = Inputs(spark, data)
    return places.infer_home_boxes(
        inputs.city_fence().first_hits(inputs.public_posts("seq", "received_at"))
    )


def city_moves(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Count users who move between each pair of cities, which makes the two profiles less distinct."""
    inputs = Inputs(spark, data)
    return places.count_box_transitions(
        inputs.city_fence().first_hits(inputs.public_posts("seq"))
    )


def post_hotspots(
    spark: SparkSession, data: DataPaths, *, min_users: int = 3
) -> DataFrame:
    """Cluster adjacent dense 0.01-degree grid cells into hotspots and flag uncovered ones as candidate new boxes."""
    inputs = Inputs(spark, data)
    return places.find_hotspots(
        inputs.city_fence().with_boxes(inputs.posts("screen_name", "lon", "lat")),
        min_users,
    )


def approx_city_audience(
    spark: SparkSession, data: DataPaths, output: Output = None
) -> DataFrame:
    """Estimate each city's distinct public users per day and trailing week, to size quotas cheaply.

    Writes ``daily_audiences``, which ``sketches.estimate_distinct_users`` can query for any date range.
    """
    inputs = Inputs(spark, data)
    daily_sketches = (Folder.for_output(spark, output) / "daily_audiences").stage(
        lambda: sketches.daily_audiences(
            inputs.city_fence().hits(inputs.public_points("received_at"))
        )
    )
    return sketches.estimate_rolling_weekly_users(daily_sketches)


def approx_city_overlap(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Estimate shared public users per city pair, i.e. how many candidates the later city may lose to the earlier."""
    inputs = Inputs(spark, data)
    return sketches.estimate_user_overlaps(
        inputs.city_fence().hits(inputs.public_points())
    )
