"""Statistical comparisons between cities.

All comparisons start from a ``summary`` with one row per city and facet, so their cost depends on
the number of cities and not on the number of users.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citytraits.execution import materialize
from citytraits.operators.profiles import DECIMALS


def build_city_pairs(cities: DataFrame, key: str, *join_keys: str) -> DataFrame:
    """Self-join on ``join_keys``, returning each pair of rows as structs ``a`` and ``b``, lower ``key`` first.

    Use only for reports that output a row per city pair. The join is partitioned into blocks
    so that it runs in parallel even when the join keys are absent or have low cardinality.
    """
    cities = materialize(cities)
    n_blocks = math.isqrt(cities.sparkSession.sparkContext.defaultParallelism) + 1
    block_id = F.pmod(F.hash(key), F.lit(n_blocks))
    all_block_ids = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    left = cities.select(
        *join_keys,
        F.struct("*").alias("a"),
        block_id.alias("_row"),
        all_block_ids.alias("_column"),
    )
    right = cities.select(
        *join_keys,
        F.struct("*").alias("b"),
        all_block_ids.alias("_row"),
        block_id.alias("_column"),
    )
    pairs = left.join(right, [*join_keys, "_row", "_column"]).filter(
        F.col("a")[key] < F.col("b")[key]
    )
    return pairs.select(*join_keys, "a", "b")


def compare_to_overall_mean(summary: DataFrame) -> DataFrame:
    """Compare each city's mean to the unweighted average of all city means."""
    return summary.select(
        "city",
        "facet",
        "n",
        "mean",
        F.avg("mean").over(Window.partitionBy("facet")).alias("all_cities_mean"),
    ).withColumn("diff", F.col("mean") - F.col("all_cities_mean"))


def compute_pairwise_distances(summary: DataFrame) -> DataFrame:
    """Compute the Euclidean distance between each pair of cities over their shared facets."""
    mean_diff = F.col("a.mean") - F.col("b.mean")
    return (
        build_city_pairs(summary.select("city", "facet", "mean"), "city", "facet")
        .groupBy(F.col("a.city").alias("city_a"), F.col("b.city").alias("city_b"))
        .agg(
            F.count("*").alias("n_facets"),
            F.sqrt(F.sum(mean_diff * mean_diff)).alias("distance"),
        )
    )


def run_welch_tests(summary: DataFrame) -> DataFrame:
    """Compute Welch's t-test and Cohen's d per facet for each pair of cities with at least two scores each."""
    samples = summary.filter(F.col("n") > 1).select(
        "city", "facet", "n", "mean", F.pow("stddev", 2).alias("var")
    )
    a, b = F.col("a"), F.col("b")
    mean_diff = a["mean"] - b["mean"]
    stderr_sq_a = a["var"] / a["n"]
    stderr_sq_b = b["var"] / b["n"]
    pooled_variance = ((a["n"] - 1) * a["var"] + (b["n"] - 1) * b["var"]) / (
        a["n"] + b["n"] - 2
    )
    statistics = {
        "t_stat": F.try_divide(mean_diff, F.sqrt(stderr_sq_a + stderr_sq_b)),
        "dof": F.try_divide(
            (stderr_sq_a + stderr_sq_b) ** 2,
            stderr_sq_a**2 / (a["n"] - 1) + stderr_sq_b**2 / (b["n"] - 1),
        ),
        "effect_size": F.try_divide(mean_diff, F.sqrt(pooled_variance)),
    }
    return build_city_pairs(samples, "city", "facet").select(
        a["city"].alias("city_a"),
        b["city"].alias("city_b"),
        "facet",
        a["n"].alias("n_a"),
        b["n"].alias("n_b"),
        a["mean"].alias("mean_a"),
        b["mean"].alias("mean_b"),
        *[F.round(value, DECIMALS).alias(name) for name, value in statistics.items()],
    )


def decompose_variance(summary: DataFrame) -> DataFrame:
    """Compute each facet's between-city share of variance (eta squared) and F statistic."""
    facet_stats = _with_anova_stats(summary).dropDuplicates(["facet"])
    return facet_stats.select(
        "facet",
        F.col("n_all").alias("n"),
        "n_cities",
        F.try_divide("between", F.col("between") + F.col("within")).alias(
            "eta_squared"
        ),
        F.try_divide("mean_between", "mean_within").alias("f_stat"),
    )


def shrink_means(summary: DataFrame) -> DataFrame:
    """Shrink each city's mean toward the grand mean (empirical Bayes); noisier means are shrunk more."""
    n_all = F.col("n_all")
    n_cities = F.col("n_cities")
    effective_group_size = F.try_divide(
        n_all - F.col("squared_sizes") / n_all, n_cities - 1
    )
    between_variance = F.try_divide(
        F.col("mean_between") - F.col("mean_within"), effective_group_size
    )
    reliability = F.when(
        between_variance > 0,
        between_variance / (between_variance + F.col("mean_within") / F.col("n")),
    ).otherwise(0.0)
    return (
        _with_anova_stats(summary)
        .filter((n_cities > 1) & (n_all > n_cities))
        .select(
            "city",
            "facet",
            "n",
            "mean",
            reliability.alias("trust"),
            (
                reliability * F.col("mean") + (1 - reliability) * F.col("grand_mean")
            ).alias("shrunk_mean"),
        )
    )


def _with_anova_stats(summary: DataFrame) -> DataFrame:
    """Add the one-way ANOVA sums of squares and mean squares for each facet."""
    facet_window = Window.partitionBy("facet")
    min_mean = F.min("mean").over(facet_window)
    max_mean = F.max("mean").over(facet_window)
    pooled_mean = F.sum("total").over(facet_window) / F.sum("n").over(facet_window)
    totals = {
        "n_all": F.sum("n").over(facet_window),
        "n_cities": F.count("*").over(facet_window),
        "squared_sizes": F.sum(F.pow("n", 2)).over(facet_window),
        "grand_mean": F.when(min_mean == max_mean, min_mean).otherwise(pooled_mean),
        "within": F.sum(
            (F.col("n") - 1) * F.pow(F.coalesce("stddev", F.lit(0.0)), 2)
        ).over(facet_window),
    }
    return (
        summary.withColumns(totals)
        .withColumn(
            "between",
            F.sum(F.col("n") * F.pow(F.col("mean") - F.col("grand_mean"), 2)).over(
                facet_window
            ),
        )
        .withColumn("mean_between", F.try_divide("between", F.col("n_cities") - 1))
        .withColumn(
            "mean_within", F.try_divide("within", F.col("n_all") - F.col("n_cities"))
        )
    )
