"""Classifiers that predict a user's city from facet scores or words.

A model is a table of ``city, feature, weight, offset``. Each feature contributes
``value * weight + offset`` to a city's score, so scoring is a join and scales to any model size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citytraits.execution import (
    prepare_lookup,
    materialize,
    materialize_with_count,
    repartition_by_keys,
    union_all,
)
from citytraits.functions.text import tokenize, word_bucket
from citytraits.models.linear import (
    INTERCEPT_INDEX,
    compute_gram_matrices,
    to_dense,
    to_matrix,
)
from citytraits.operators.ordering import with_place
from citytraits.operators.profiles import DECIMALS

# Shrink the within-city covariance toward its diagonal by this fraction to keep it invertible.
_SHRINKAGE = 0.05
_FACETS_PER_BLOCK = 512
_CITIES_PER_SHARD = 5000
# Feature id for a user's count of in-vocabulary words.
_KNOWN_WORDS_FEATURE = -2


def fit_discriminant(
    users: DataFrame, facets_per_block: int = _FACETS_PER_BLOCK
) -> DataFrame:
    """Fit a linear discriminant analysis of ``city`` on all ``facets``, imputing missing scores with the mean.

    Facets of one trait are correlated, and it is their differences that separate cities, so the model needs
    their covariance. This is approximated as block-diagonal, with facets assigned to blocks in name order.
    """
    city_sizes, n_cities = materialize_with_count(
        users.groupBy("city").agg(F.count("*").alias("n"))
    )
    scores = users.select("screen_name", "city", F.inline("facets"))
    n_users = users.count()
    facets, n_facets = materialize_with_count(
        with_place(
            scores.groupBy("facet").agg(F.avg("score").alias("mean")), [], ["facet"]
        ).select(
            "facet",
            "mean",
            F.floor((F.col("place") - 1) / facets_per_block)
            .cast("string")
            .alias("key"),
            ((F.col("place") - 1) % facets_per_block).cast("int").alias("index"),
        )
    )
    width = min(n_facets, facets_per_block)
    n_shards = math.ceil(n_cities / _CITIES_PER_SHARD)
    centred = scores.join(prepare_lookup(facets), "facet").withColumn(
        "value", F.col("score") - F.col("mean")
    )
    entries = F.collect_list(F.struct("index", "value")).alias("entries")
    # The outer product of a city's sum / sqrt(n) is its contribution to the between-class scatter matrix.
    cities = materialize(
        centred.groupBy("city", "key", "index")
        .agg(F.sum("value").alias("total"))
        .join(city_sizes, "city")
        .withColumn("value", F.col("total") / F.sqrt("n"))
        .groupBy("city", "n", "key")
        .agg(entries)
    )
    total = compute_gram_matrices(
        centred.groupBy("key", "screen_name").agg(entries), width
    )
    between = compute_gram_matrices(
        cities.withColumnRenamed("city", "screen_name"), width
    ).withColumnRenamed("gram", "between")

    def fit_shard(shard: pa.Table, scatter: pa.Table) -> pa.Table:
        within = (
            to_matrix(scatter["gram"][0].as_py())
            - to_matrix(scatter["between"][0].as_py())
        ) / n_users
        covariance = (1 - _SHRINKAGE) * within + np.diag(
            _SHRINKAGE * np.diag(within) + 1e-9
        )
        centroids = (
            to_dense(shard["entries"].combine_chunks(), width)
            / np.sqrt(shard["n"].to_numpy())[:, None]
        )
        weights = np.linalg.solve(covariance, centroids.T).T
        coefficients = {
            "weights": list(weights),
            "offset": -(weights * centroids).sum(axis=1) / 2,
        }
        return pa.table(
            {name: shard[name] for name in ("city", "n", "key")} | coefficients
        )

    shards = cities.withColumn(
        "shard", F.pmod(F.hash("city"), F.lit(n_shards))
    ).groupBy("key", "shard")
    scatters = total.join(between, "key").withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
    )
    matched_scatters = scatters.join(shards.count(), ["key", "shard"], "left_semi")
    schema = "city string, n bigint, key string, weights array<double>, offset double"
    fitted = materialize(
        shards.cogroup(matched_scatters.groupBy("key", "shard")).applyInArrow(
            fit_shard, schema
        )
    )
    weights = fitted.select(
        "city", "key", F.posexplode("weights").alias("index", "weight")
    )
    intercepts = fitted.groupBy("city", "n").agg(
        (F.log("n") + F.sum("offset")).alias("weight")
    )
    return _to_model_rows(
        weights.join(facets, ["key", "index"]),
        F.xxhash64("facet"),
        F.col("weight"),
        "mean",
    ).union(_to_model_rows(intercepts, F.lit(INTERCEPT_INDEX), F.col("weight")))


def predict_by_discriminant(model: DataFrame, users: DataFrame) -> DataFrame:
    """Return ``screen_name`` and ``predicted_city`` for each user, using only ``facets``."""
    features = F.transform(
        "facets",
        lambda facet: _feature_struct(F.xxhash64(facet["facet"]), facet["score"]),
    )
    return _predict_city(model, users.select("screen_name", features.alias("features")))


def build_word_sets(statuses: DataFrame) -> DataFrame:
    """Collect each user's distinct hashed tokens and languages into ``words``, dropping users with no tokens.

    Duplicate statuses or words do not change the set, so the input need not be deduplicated first.
    """
    language = F.concat(F.lit("#"), F.coalesce("lang", F.lit("")))
    words = statuses.select(
        "screen_name", F.posexplode(F.array_prepend(tokenize("text"), language))
    )
    buckets = F.collect_set(word_bucket("col")).alias("words")
    users = words.groupBy("screen_name").agg(buckets, F.max("pos").alias("last"))
    return users.filter(F.col("last") > 0).drop("last")


def fit_word_classifier(users: DataFrame, smoothing: float) -> DataFrame:
    """Fit a naive Bayes classifier that predicts ``city`` from ``words``.

    Every in-vocabulary word starts at the city's unseen-word penalty, so only observed city-word pairs need a row.
    """
    counts = materialize(
        users.select("city", F.explode("words").alias("word"))
        .groupBy("city", "word")
        .count()
    )
    n_words = counts.select("word").distinct().count()
    cities = users.groupBy("city").agg(
        F.count("*").alias("n"), F.sum(F.size("words")).alias("uses")
    )
    return union_all(
        [
            _to_model_rows(counts, F.col("word"), F.log1p(F.col("count") / smoothing)),
            _to_model_rows(
                cities,
                F.lit(_KNOWN_WORDS_FEATURE),
                F.log(smoothing / (F.col("uses") + smoothing * n_words)),
            ),
            _to_model_rows(cities, F.lit(INTERCEPT_INDEX), F.log("n")),
        ]
    )


def predict_by_words(model: DataFrame, users: DataFrame) -> DataFrame:
    """Return ``screen_name`` and ``predicted_city`` for each user, using only ``words``."""
    vocabulary = prepare_lookup(model.select("feature").distinct())
    words = users.select("screen_name", F.explode("words").alias("word"))
    by_user = words.join(vocabulary, F.col("word") == F.col("feature"), "left").groupBy(
        "screen_name"
    )
    indicators = F.transform("known", lambda word: _feature_struct(word, F.lit(1)))
    features = F.array_append(
        indicators, _feature_struct(F.lit(_KNOWN_WORDS_FEATURE), F.size("known"))
    ).alias("features")
    return _predict_city(
        model,
        by_user.agg(F.collect_list("feature").alias("known")).select(
            "screen_name", features
        ),
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count users by actual and predicted city, excluding users whose actual city is null."""
    labelled = predictions.filter(F.col("city").isNotNull())
    return labelled.groupBy("city", "predicted_city").agg(F.count("*").alias("n"))


def compute_accuracy(confusion_counts: DataFrame, training: DataFrame) -> DataFrame:
    """Compute accuracy from a confusion matrix, plus the baseline of always predicting the majority training city."""
    majority_city = training.agg(F.mode("city", deterministic=True)).first()[0]

    def fraction_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0)) / F.sum("n")

    return confusion_counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
        fraction_where(F.col("city") == F.col("predicted_city")).alias("accuracy"),
        fraction_where(F.col("city") == majority_city).alias("baseline_accuracy"),
    )


def _to_model_rows(
    df: DataFrame, feature: Column, weight: Column, mean_col: str | None = None
) -> DataFrame:
    offset = -weight * F.col(mean_col) if mean_col else F.lit(0.0)
    return df.select(
        "city",
        feature.cast("bigint").alias("feature"),
        weight.alias("weight"),
        offset.alias("offset"),
    )


def _feature_struct(feature: Column, value: Column) -> Column:
    return F.struct(
        feature.cast("bigint").alias("feature"), value.cast("double").alias("value")
    )


def _predict_city(model: DataFrame, users: DataFrame) -> DataFrame:
    """Return the highest-scoring city for each user's ``features``, breaking ties by ascending city name."""
    features = F.inline(
        F.array_append("features", _feature_struct(F.lit(INTERCEPT_INDEX), F.lit(1)))
    )
    return (
        repartition_by_keys(users, "screen_name")
        .select("screen_name", features)
        .join(prepare_lookup(model), "feature")
        .groupBy("screen_name", "city")
        .agg(
            F.round(
                F.sum(F.col("value") * F.col("weight") + F.col("offset")), DECIMALS
            ).alias("score")
        )
        .groupBy("screen_name")
        .agg(F.min(F.struct(-F.col("score"), "city"))["city"].alias("predicted_city"))
    )
