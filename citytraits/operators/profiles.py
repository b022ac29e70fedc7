"""City profiles aggregated from user scores. ``scores`` has one row per user and facet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citytraits.execution import (
    post_join_group_key,
    join_lookup,
    prepare_lookup,
    materialize,
    salted_join,
)
from citytraits.functions import utc
from citytraits.functions.stats import euclidean, mean_vector
from citytraits.functions.traits import N_TRAITS, TRAITS
from citytraits.operators.ordering import (
    first_per_key,
    latest_per_key,
    with_running_sums,
)
from citytraits.operators.responses import RESPONSE_ORDER, explode_facet_scores

# Round computed values before ranking so that floating-point summation order cannot break a tie.
DECIMALS = 9


def summarize(scores: DataFrame, *keys: str) -> DataFrame:
    """Compute the count, sum, mean, standard deviation, min and max per key and facet.

    If all scores in a group are equal, the mean is exactly that value and the standard deviation is zero
    (null for a single score). Merging partial sums would otherwise introduce floating-point error.
    """
    min_score = F.min("score")
    max_score = F.max("score")
    return scores.groupBy(*keys, "facet").agg(
        F.count("*").alias("n"),
        F.sum("score").alias("total"),
        F.when(min_score == max_score, min_score)
        .otherwise(F.avg("score"))
        .alias("mean"),
        F.when((min_score == max_score) & (F.count("*") > 1), 0.0)
        .otherwise(F.stddev_samp("score"))
        .alias("stddev"),
        min_score.alias("min_score"),
        max_score.alias("max_score"),
    )


def compute_run_means(
    selected_users: DataFrame, scores: DataFrame, divisor: int, *keys: str
) -> DataFrame:
    """Compute one run's facet means. ``mean`` divides by the scored user count, ``fixed_mean`` by ``divisor``."""
    selected_counts = selected_users.groupBy(*keys).agg(
        F.count("*").alias("n_selected")
    )
    return (
        summarize(scores, *keys)
        .join(selected_counts, list(keys))
        .select(
            *keys,
            "facet",
            "n_selected",
            "n",
            "total",
            "mean",
            (F.col("total") / divisor).alias("fixed_mean"),
        )
    )


def compute_scorer_means(
    users: DataFrame, selected_users: DataFrame, divisor: int
) -> DataFrame:
    """Aggregate member ``outcome`` and ``traits`` by city. Only ``selected_users`` count toward ``fixed_mean``."""
    member_counts = users.groupBy("city").agg(
        F.count("*").alias("n_members"),
        F.count_if(F.col("outcome") == "error").alias("n_failed"),
    )
    fixed_mean = (
        F.sum(F.when(F.col("selected"), F.col("score")).otherwise(0.0)) / divisor
    )
    means = (
        users.join(
            selected_users.select("screen_name", F.lit(True).alias("selected")),
            "screen_name",
            "left",
        )
        .select("city", "selected", F.inline("traits"))
        .groupBy("city", "facet")
        .agg(
            F.count("*").alias("n"),
            F.avg("score").alias("mean"),
            fixed_mean.alias("fixed_mean"),
        )
    )
    return means.join(member_counts, "city").select(
        "city", "facet", "n_members", "n_failed", "n", "mean", "fixed_mean"
    )


def to_trait_maps(means: DataFrame, *keys: str) -> DataFrame:
    """Return one row per key with ``traits``, a map from facet to mean, sorted by facet."""
    entries = F.sort_array(F.collect_list(F.struct("facet", "mean")))
    return means.groupBy(*keys).agg(F.map_from_entries(entries).alias("traits"))


def to_report_lines(means: DataFrame, *keys: str) -> DataFrame:
    """Return one JSON line per city, sorted in a single partition so that the output is a single file."""
    sorted_profiles = (
        to_trait_maps(means, *keys).repartition(1).sortWithinPartitions(*keys)
    )
    return sorted_profiles.select(F.to_json(F.struct(*keys, "traits")).alias("line"))


def pivot_trait_means(users: DataFrame) -> DataFrame:
    """Average ``trait_scores`` element-wise per city, with one output column per trait."""
    mean_columns = [
        F.avg(F.col("trait_scores")[index]).alias(trait.lower())
        for index, trait in enumerate(TRAITS)
    ]
    return users.groupBy("city").agg(F.count("*").alias("n_users"), *mean_columns)


def compute_batch_means(scores: DataFrame) -> DataFrame:
    """Compute the batch mean and the cumulative mean per city, facet and ``batch``."""
    batch_stats = summarize(scores, "city", "batch").select(
        "city", "facet", "batch", "n", "total", "mean"
    )
    running_totals = with_running_sums(
        batch_stats,
        ["city", "facet"],
        ["batch"],
        n_so_far=F.col("n"),
        total_so_far=F.col("total"),
    )
    return running_totals.select(
        "city",
        "facet",
        "batch",
        F.col("n").alias("n_batch"),
        F.col("mean").alias("batch_mean"),
        "n_so_far",
        (F.col("total_so_far") / F.col("n_so_far")).alias("mean_so_far"),
    )


def compute_weekly_means(responses: DataFrame, members: DataFrame) -> DataFrame:
    """Compute weekly and previous-week means per city and facet, using each member's latest response per week."""
    weekly_responses = latest_per_key(
        responses.withColumn("week_start", utc.week_start("scored_at")),
        ["screen_name", "week_start"],
        RESPONSE_ORDER,
    )
    previous_week_window = (
        Window.partitionBy("city", "facet")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    scores = explode_facet_scores(
        weekly_responses.join(members, "screen_name"), "city", "week_start"
    )
    return summarize(scores, "city", "week_start").select(
        "city",
        "facet",
        "week_start",
        "n",
        "mean",
        F.max("mean").over(previous_week_window).alias("previous_mean"),
    )


def compute_language_means(scores: DataFrame) -> DataFrame:
    """Compute the mean per city, ``main_lang`` and facet, along with the language's mean across all cities."""
    language_window = Window.partitionBy("main_lang", "facet")
    lang_mean = F.sum("total").over(language_window) / F.sum("n").over(language_window)
    return summarize(scores, "city", "main_lang").select(
        "city", "main_lang", "facet", "n", "mean", lang_mean.alias("lang_mean")
    )


def with_percentiles(scores: DataFrame) -> DataFrame:
    """Add each score's exact percentile (the fraction of scores at or below it), within its city and overall."""
    scores = materialize(scores)
    # Rank the whole roster as an extra scope keyed by the empty string, which is never a valid city name.
    scoped_scores = scores.withColumn("scope", F.explode(F.array("city", F.lit(""))))
    keys = ["scope", "facet"]
    ranks = with_running_sums(
        scoped_scores.groupBy(*keys, "score").count(),
        keys,
        ["score"],
        rank=F.col("count"),
    )
    group_sizes = scoped_scores.groupBy(*keys).agg(F.count("*").alias("size"))
    percentile = F.col("rank") / F.col("size")
    is_overall = F.col("scope") == ""
    return (
        salted_join(scoped_scores, ranks, [*keys, "score"])
        .join(prepare_lookup(group_sizes), keys)
        .groupBy(*scores.columns)
        .agg(
            F.max(F.when(~is_overall, percentile)).alias("city_percentile"),
            F.max(F.when(is_overall, percentile)).alias("overall_percentile"),
        )
    )


def compute_city_centroids(vectors: DataFrame) -> DataFrame:
    """Compute the count (``n``) and centroid (``centre``) of each city's trait vectors."""
    return vectors.groupBy("city").agg(
        F.count("*").alias("n"), mean_vector("vector", N_TRAITS).alias("centre")
    )


def find_nearest_to_centroid(vectors: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` users per city whose trait vectors are nearest to the city centroid."""
    vectors = materialize(vectors)
    distance = F.round(euclidean(F.col("vector"), F.col("centre"), N_TRAITS), DECIMALS)
    distances = join_lookup(vectors, compute_city_centroids(vectors), "city").select(
        "screen_name", "city", distance.alias("distance")
    )
    nearest_users = first_per_key(
        distances, [post_join_group_key("city")], ["distance", "screen_name"], top_n
    )
    return nearest_users.select("screen_name", "city", "place", "distance")
