"""Jobs that compare cities with each other, and users with their city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citytraits.functions.traits import N_TRAITS, all_facets
from citytraits.operators import comparison, neighbors, profiles, responses
from citytraits.plans.inputs import Inputs
from citytraits.sources.tables import DataPaths


def _summarize_city_scores(spark: SparkSession, data: DataPaths) -> DataFrame:
    return profiles.summarize(Inputs(spark, data).member_scores(), "city")


def city_contrast(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Compare each city's facet means with the mean across all cities."""
    return comparison.compare_to_overall_mean(_summarize_city_scores(spark, data))


def city_distances(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Compute pairwise distances between city profiles."""
    return comparison.compute_pairwise_distances(_summarize_city_scores(spark, data))


def city_pair_tests(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Test each city pair for significant differences per facet using Welch's t-test."""
    return comparison.run_welch_tests(_summarize_city_scores(spark, data))


def city_shrunk_means(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Shrink noisy city means toward the overall mean so that small and large cities are comparable."""
    return comparison.shrink_means(_summarize_city_scores(spark, data))


def facet_variance_split(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Compute the share of variance explained by city for all facets, to find those that best distinguish cities."""
    members = Inputs(spark, data).scored_members(all_facets().alias("facets"))
    return comparison.decompose_variance(
        profiles.summarize(responses.explode_facet_scores(members, "city"), "city")
    )


def user_city_percentiles(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Compute exact percentile ranks of each member's scores within their city and across the full roster."""
    return profiles.with_percentiles(Inputs(spark, data).member_scores())


def typical_users(spark: SparkSession, data: DataPaths, *, count: int = 5) -> DataFrame:
    """Find each city's most representative members: those nearest to its centroid (mean trait vector)."""
    return profiles.find_nearest_to_centroid(
        Inputs(spark, data).member_vectors(), count
    )


def similar_users(spark: SparkSession, data: DataPaths, *, count: int = 5) -> DataFrame:
    """Find the exact nearest neighbors of each user with a complete trait vector."""
    vectors = responses.trait_vectors(
        Inputs(spark, data).current_responses("facets"), "screen_name"
    )
    return neighbors.nearest_neighbors(vectors, N_TRAITS, count)
