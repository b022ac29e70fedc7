"""K-means clustering and principal component analysis (PCA) of trait vectors."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citytraits.execution import create_local_df, materialize, materialize_with_count
from citytraits.functions.stats import euclidean, mean_vector
from citytraits.functions.traits import N_TRAITS, TRAITS
from citytraits.operators.profiles import compute_city_centroids

AXES_SCHEMA = (
    "axis int, trait string, loading double, centre double, variance_share double"
)

# Clustering has converged when at most this fraction of users is closer to another cluster's centroid.
_CONVERGENCE_TOLERANCE = 0.01
_MAX_ITERATIONS = 100


def cluster_users(users: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    """Run k-means on ``vector``, adding each user's cluster as ``type_id`` and the ``distance`` to its centroid."""
    users = materialize(users)
    distinct_vectors, n_vectors = materialize_with_count(
        users.groupBy("vector").count()
    )
    n_clusters = min(n_clusters, n_vectors)
    centroids: list[Sequence[float]] = [[0.0] * N_TRAITS]
    if n_clusters > 1:
        kmeans = KMeans(
            k=n_clusters, seed=seed, weightCol="count", maxIter=50, tol=1e-3
        )
        model = kmeans.fit(
            distinct_vectors.withColumn("features", array_to_vector("vector"))
        )
        centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())

    # MLlib may stop early or leave a cluster empty; refine until none is empty and few users would be reassigned.
    for _ in range(_MAX_ITERATIONS):
        clustered = users.withColumn("type_id", _nearest_centroid_index(centroids))
        cluster_means = dict(
            clustered.groupBy("type_id").agg(mean_vector("vector", N_TRAITS)).collect()
        )
        new_centroids = [
            cluster_means.get(cluster_id, centroid)
            for cluster_id, centroid in enumerate(centroids)
        ]
        clustered = clustered.withColumn(
            "distance",
            euclidean(
                F.col("vector"), F.lit(new_centroids)[F.col("type_id")], N_TRAITS
            ),
        )
        if len(cluster_means) < n_clusters:
            centroids = sorted(
                [
                    *cluster_means.values(),
                    clustered.agg(F.max_by("vector", "distance")).first()[0],
                ]
            )
            continue
        reassignment_rate = clustered.agg(
            F.avg(
                (_nearest_centroid_index(new_centroids) != F.col("type_id")).cast(
                    "double"
                )
            )
        ).first()[0]
        if (reassignment_rate or 0) <= _CONVERGENCE_TOLERANCE:
            return clustered
        centroids = new_centroids
    raise ArithmeticError(
        f"The types have not settled after {_MAX_ITERATIONS} refinements; try another seed."
    )


def type_centres(clustered: DataFrame) -> DataFrame:
    """Compute each cluster's user count and mean score for every trait."""
    means = [
        F.avg(F.col("vector")[index]).alias(trait.lower())
        for index, trait in enumerate(TRAITS)
    ]
    return clustered.groupBy("type_id").agg(F.count("*").alias("n_users"), *means)


def compute_cluster_shares(clustered: DataFrame, n_clusters: int) -> DataFrame:
    """Compute the count and share of each city's users in every cluster, including zero counts."""
    counts = F.array(
        *[
            F.count_if(F.col("type_id") == cluster_id)
            for cluster_id in range(n_clusters)
        ]
    )
    return (
        clustered.groupBy("city")
        .agg(counts.alias("counts"))
        .select("city", F.posexplode("counts").alias("type_id", "n"))
        .withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("city")))
    )


def fit_pca(users: DataFrame, n_components: int) -> DataFrame:
    """Return the loadings of the top principal components of ``vector``.

    The result is empty unless there are more than ``n_components`` distinct vectors.
    """
    vector, rows = F.col("vector"), []
    if users.select(vector).distinct().limit(n_components + 1).count() > n_components:
        lower_triangle = list(
            zip(
                *(indices.tolist() for indices in np.tril_indices(N_TRAITS)),
                strict=True,
            )
        )
        covariance_terms = F.array(
            *[
                F.covar_pop(vector[row], vector[column])
                for row, column in lower_triangle
            ]
        )
        covariance = np.zeros((N_TRAITS, N_TRAITS))
        means, covariance[np.tril_indices(N_TRAITS)] = users.agg(
            mean_vector("vector", N_TRAITS), covariance_terms
        ).first()
        variances, components = np.linalg.eigh(covariance)
        for axis in range(1, n_components + 1):
            loadings = components[:, -axis] * np.sign(
                max(components[:, -axis], key=abs)
            )
            explained_variance_ratio = max(variances[-axis], 0.0) / np.trace(covariance)
            rows += [
                (axis, *values, explained_variance_ratio)
                for values in zip(TRAITS, loadings, means, strict=True)
            ]
    return create_local_df(users.sparkSession, rows, AXES_SCHEMA)


def project_cities(users: DataFrame, components: DataFrame) -> DataFrame:
    """Project each city's centroid onto the principal components, giving one ``coordinate`` per axis."""
    trait_means = F.explode(F.map_from_arrays(F.lit(list(TRAITS)), "centre")).alias(
        "trait", "mean"
    )
    return (
        compute_city_centroids(users)
        .select("city", "n", trait_means)
        .join(components, "trait")
        .groupBy("city", "axis", "n")
        .agg(
            F.sum((F.col("mean") - F.col("centre")) * F.col("loading")).alias(
                "coordinate"
            ),
            F.max("variance_share").alias("variance_share"),
        )
    )


def _nearest_centroid_index(centroids: Sequence[Sequence[float]]) -> Column:
    """Return the index of the centroid nearest to a row's ``vector``."""
    distances = F.array(
        *[euclidean(F.col("vector"), centroid, N_TRAITS) for centroid in centroids]
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
