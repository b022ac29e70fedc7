"""Average-linkage hierarchical clustering of cities by their mean trait vectors.

Each cluster is named after its lexicographically first city. Distance ties are broken by ascending cluster name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citytraits.execution import append_and_compact, create_local_df, union_all
from citytraits.functions.stats import euclidean
from citytraits.functions.traits import N_TRAITS
from citytraits.operators.comparison import build_city_pairs
from citytraits.operators.ordering import with_place
from citytraits.operators.profiles import DECIMALS, compute_city_centroids
from citytraits.sources.folders import scratch_table

_MERGE_SCHEMA = "distance double, group_a string, group_b string, n_cities int"


def build_dendrogram(users: DataFrame) -> DataFrame:
    """Return the ordered merges that combine all cities in ``users`` into a single cluster.

    Each iteration merges all mutual nearest neighbours. A merged cluster is never closer to a third cluster
    than the nearer of its parts was, so this yields the same merges as the sequential algorithm, and sorting
    them recovers the sequential order.
    """
    singletons = [
        F.struct(F.col(side)["city"].alias("name"), F.lit(1).alias("size")).alias(side)
        for side in "ab"
    ]
    distance = euclidean(F.col("a.centre"), F.col("b.centre"), N_TRAITS)
    merge = F.struct(
        F.round(F.col("total") / F.col("a.size") / F.col("b.size"), DECIMALS).alias(
            "distance"
        ),
        F.col("a.name").alias("group_a"),
        F.col("b.name").alias("group_b"),
        (F.col("a.size") + F.col("b.size")).alias("n_cities"),
    )
    merged = F.struct(F.col("group_a").alias("name"), F.col("n_cities").alias("size"))
    pairs = scratch_table(
        build_city_pairs(compute_city_centroids(users), "city").select(
            *singletons, distance.alias("total")
        )
    )
    merges = [create_local_df(users.sparkSession, [], _MERGE_SCHEMA)]
    while not pairs.isEmpty():
        candidates = pairs.withColumn("merge", merge).withColumn(
            "group", F.explode(F.array("a.name", "b.name"))
        )
        nearest = candidates.groupBy("group").agg(F.min("merge").alias("merge"))
        mutual = scratch_table(
            nearest.groupBy("merge").count().filter("count = 2").select("merge.*")
        )
        merges = append_and_compact(merges, mutual)
        mapping = mutual.withColumn("new", merged).select(
            F.explode(F.array("group_a", "group_b")).alias("old"), "new"
        )
        for side in "ab":
            pairs = pairs.withColumn("old", F.col(side)["name"]).join(
                mapping, "old", "left"
            )
            pairs = pairs.withColumn(side, F.coalesce("new", side)).drop("old", "new")
        inter_cluster = pairs.filter("a != b").groupBy(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        pairs = scratch_table(inter_cluster.agg(F.sum("total").alias("total")))
    ordered = with_place(
        union_all(merges), [], ["distance", "group_a", "group_b"], "step"
    )
    return ordered.select(
        F.col("step").cast("int").alias("step"),
        "group_a",
        "group_b",
        "distance",
        "n_cities",
    )
