"""Exact nearest neighbors of low-dimensional vectors.

The space is recursively split at quantiles into cells with roughly equal point counts, forming a k-d tree
whose nodes are table rows. Searching a point's own cell gives an upper bound on the distance to its
neighbors. Only the other cells within that bound are then searched, so no closer point is missed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citytraits.execution import (
    broadcast_if_small,
    materialize,
    materialize_with_count,
    salted_join,
    repartition_by_keys,
)
from citytraits.functions.stats import sum_columns
from citytraits.operators.ordering import first_per_key

_POINTS_PER_CELL = 2048
_BRANCHING_FACTOR = 4
_QUERIES_PER_BLOCK = 256
# Jitter applied to coordinates when splitting, so that tied values do not all fall into one cell.
_EPSILON = 1e-9
_MATCH_SCHEMA = "screen_name string, neighbor string, distance double"


def nearest_neighbors(
    users: DataFrame, n_dims: int, k: int, cell_size: int = _POINTS_PER_CELL
) -> DataFrame:
    """Find each ``screen_name``'s ``k`` nearest neighbors by ``vector``, with rank (``place``) and ``distance``."""
    users = materialize(users.select("screen_name", "vector"))
    # The search needs only k + 1 users per distinct vector; the remaining duplicates are at distance 0 from them.
    points, n_points = materialize_with_count(
        first_per_key(users, ["vector"], ["screen_name"], k + 1, "copy")
    )
    duplicates = points.join(
        points.filter(F.col("copy") > k).select("vector"), "vector", "left_semi"
    )
    duplicate_neighbors = duplicates.filter(F.col("copy") <= k).select(
        "vector", F.col("screen_name").alias("neighbor")
    )
    duplicate_matches = (
        salted_join(users, duplicate_neighbors, ["vector"])
        .join(points, "screen_name", "left_anti")
        .select("screen_name", "neighbor", F.lit(0.0).alias("distance"))
    )
    n_cells = n_points / max(cell_size, 4 * _BRANCHING_FACTOR * k)
    depth = math.ceil(math.log(max(n_cells, 1), _BRANCHING_FACTOR))
    matches = _find_candidates(points.drop("copy"), n_dims, k, depth).unionByName(
        duplicate_matches
    )
    nearest = first_per_key(matches, ["screen_name"], ["distance", "neighbor"], k)
    return nearest.select("screen_name", "neighbor", "place", "distance")


def _find_candidates(points: DataFrame, n_dims: int, k: int, depth: int) -> DataFrame:
    """Return candidate matches that include each point's ``k`` nearest neighbors."""
    indexed_points, level_splits = _partition_into_cells(points, n_dims, depth)

    def search_own_cell(cell: pa.Table) -> pa.Table:
        return _nearest_in_cell(cell, cell, k)

    def search_other_cell(query_table: pa.Table, cell: pa.Table) -> pa.Table:
        return _nearest_in_cell(query_table, cell, k)

    cells = repartition_by_keys(indexed_points, "cell").groupBy("cell")
    local_matches = cells.applyInArrow(search_own_cell, _MATCH_SCHEMA)
    if not level_splits:
        return local_matches
    local_matches = materialize(local_matches)
    radius = F.when(F.count("*") == k, F.max("distance")).otherwise(float("inf"))
    queries = indexed_points.join(
        local_matches.groupBy("screen_name").agg(radius.alias("radius")), "screen_name"
    )
    routed_queries = repartition_by_keys(
        _route_queries_to_cells(queries, level_splits, n_dims), "cell"
    ).groupBy("cell")
    return local_matches.unionByName(
        routed_queries.cogroup(cells).applyInArrow(search_other_cell, _MATCH_SCHEMA)
    )


def _partition_into_cells(
    points: DataFrame, n_dims: int, depth: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points with their ``cell`` and, per level, each cell's highest-variance ``axis`` and its ``cuts``."""
    jitter = F.pmod(F.xxhash64("screen_name"), F.lit(1 << 20)) / (1 << 20)

    def jitter_coordinate(axis: Column | int) -> Column:
        value = F.col("vector")[axis]
        return value + (F.abs(value) + 1) * _EPSILON * jitter

    quantiles = [branch / _BRANCHING_FACTOR for branch in range(1, _BRANCHING_FACTOR)]
    candidate_splits = [
        F.struct(
            F.var_pop(jitter_coordinate(axis)).alias("spread"),
            F.lit(axis).alias("axis"),
            F.percentile_approx(jitter_coordinate(axis), quantiles, 500).alias("cuts"),
        )
        for axis in range(n_dims)
    ]
    branch = sum_columns(
        (jitter_coordinate(F.col("axis")) > F.col("cuts")[i]).cast("int")
        for i in range(_BRANCHING_FACTOR - 1)
    )
    indexed_points = points.withColumn("cell", F.lit(0).cast("bigint"))
    level_splits = []
    for level in range(depth):
        best_splits = indexed_points.groupBy("cell").agg(
            F.array_max(F.array(*candidate_splits)).alias("widest")
        )
        splits = materialize(best_splits.select("cell", "widest.axis", "widest.cuts"))
        level_splits.append(broadcast_if_small(splits, _BRANCHING_FACTOR**level))
        child_cell = (F.col("cell") * _BRANCHING_FACTOR + branch).alias("cell")
        indexed_points = materialize(
            indexed_points.join(level_splits[-1], "cell").select(
                *points.columns, child_cell
            )
        )
    return indexed_points, level_splits


def _route_queries_to_cells(
    queries: DataFrame, level_splits: list[DataFrame], n_dims: int
) -> DataFrame:
    """Route each query point down the tree to every cell within its ``radius``, excluding its own cell."""
    l1_norm = sum_columns(F.abs(F.col("vector")[axis]) for axis in range(n_dims))
    frontier = queries.withColumns(
        {
            "home": F.col("cell"),
            "cell": F.lit(0).cast("bigint"),
            "reach": F.col("radius")
            + (1 + l1_norm + F.col("radius")) * _EPSILON * (n_dims + 1),
            "gaps": F.array_repeat(F.lit(0.0), n_dims),
        }
    )
    # Per-axis distance from the point to the cell. Outer branches are unbounded on one side, where the cut is null.
    value = F.col("vector")[F.col("axis")]
    branch = F.col("branch")
    split_distance = F.greatest(
        F.get("cuts", branch - 1) - value, value - F.get("cuts", branch)
    )
    axis_distances = F.array(
        *[
            F.greatest(
                F.col("gaps")[axis], F.when(F.col("axis") == axis, split_distance)
            )
            for axis in range(n_dims)
        ]
    )
    within_radius = F.sqrt(
        sum_columns(F.pow(F.col("gaps")[axis], 2) for axis in range(n_dims))
    ) <= F.col("reach")
    for splits in level_splits:
        frontier = materialize(
            frontier.join(splits, "cell")
            .withColumn("branch", F.explode(F.lit(list(range(_BRANCHING_FACTOR)))))
            .withColumns(
                {
                    "cell": F.col("cell") * _BRANCHING_FACTOR + branch,
                    "gaps": axis_distances,
                }
            )
            .filter(within_radius)
            .select(*frontier.columns)
        )
    return frontier.filter(F.col("cell") != F.col("home")).select(
        "cell", "screen_name", "vector", "radius"
    )


def _nearest_in_cell(queries: pa.Table, cell: pa.Table, k: int) -> pa.Table:
    """Find each query's ``k`` nearest points in a cell, excluding itself and points beyond its radius, if any."""
    match_blocks = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    if queries.num_rows and cell.num_rows:
        query_coords, target_coords = (
            table["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(table.num_rows, -1)
            .T.copy()
            for table in (queries, cell)
        )
        radii = (
            np.full(queries.num_rows, np.inf)
            if queries is cell
            else queries["radius"].to_numpy()
        )
        n_nearest = min(k, cell.num_rows)
        for start in range(0, queries.num_rows, _QUERIES_PER_BLOCK):
            rows = np.arange(start, min(start + _QUERIES_PER_BLOCK, queries.num_rows))
            sq_distances = sum(
                np.square(q[rows, None] - t)
                for q, t in zip(query_coords, target_coords, strict=True)
            )
            if queries is cell:
                sq_distances[rows - start, rows] = np.inf
            nearest_indices = np.argpartition(sq_distances, n_nearest - 1, axis=1)[
                :, :n_nearest
            ]
            distances = np.sqrt(
                np.take_along_axis(sq_distances, nearest_indices, axis=1)
            )
            within_radius = distances < radii[rows, None]
            match_blocks.append(
                (
                    np.nonzero(within_radius)[0] + start,
                    nearest_indices[within_radius],
                    distances[within_radius],
                )
            )
    query_indices, neighbor_indices, match_distances = map(
        np.concatenate, zip(*match_blocks, strict=True)
    )
    return pa.table(
        {
            "screen_name": queries["screen_name"].take(query_indices),
            "neighbor": cell["screen_name"].take(neighbor_indices),
            "distance": match_distances,
        }
    )
