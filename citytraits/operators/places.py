"""Location analytics: post counts per bounding box, home cities, transitions, visitor profiles and hotspots."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citytraits.execution import materialize
from citytraits.functions import utc
from citytraits.operators.graphs import connected_components, local_connected_components
from citytraits.operators.ordering import as_of_join, with_previous
from citytraits.operators.responses import explode_facet_scores

CELLS_PER_DEGREE = 100

_TILE_SIDE = 128
_CELL_STRIDE = 1 << 32
# Offsets from a cell's id to the four of its eight neighbors that have a higher id.
_FORWARD_NEIGHBOR_OFFSETS = (1, _CELL_STRIDE - 1, _CELL_STRIDE, _CELL_STRIDE + 1)


def count_posts_per_box(
    geotagged_posts: DataFrame, boxes: DataFrame, key: str
) -> DataFrame:
    """Add post and user counts to every bounding box. ``geotagged_posts`` must have a ``boxes`` column."""
    per_user = (
        geotagged_posts.select(
            "screen_name",
            "protected",
            (F.size("boxes") > 1).alias("shared"),
            F.inline("boxes"),
        )
        .groupBy(key, "screen_name")
        .agg(
            F.count("*").alias("n_posts"),
            F.count_if("shared").alias("n_shared"),
            F.bool_or(~F.col("protected")).alias("public"),
        )
    )
    counts = per_user.groupBy(key).agg(
        F.sum("n_posts").alias("n_posts"),
        F.sum("n_shared").alias("n_shared"),
        F.count("*").alias("n_users"),
        F.count_if("public").alias("n_public_users"),
    )
    return boxes.join(counts, key, "left").fillna(0, counts.columns[1:])


def infer_home_boxes(first_box_matches: DataFrame) -> DataFrame:
    """Infer each user's home box by most active days, breaking ties by most posts, then lowest ``city_pos``."""
    user_box_stats = first_box_matches.groupBy("screen_name", "city_pos").agg(
        F.count_distinct(utc.day("received_at")).alias("n_days"),
        F.count("*").alias("n_posts"),
        F.min("seq").alias("first_seq"),
    )
    home_candidate = F.struct(F.col("city_pos").alias("home_pos"), "n_days", "n_posts")
    return (
        user_box_stats.groupBy("screen_name")
        .agg(
            F.max_by(
                home_candidate, F.struct("n_days", "n_posts", F.bitwise_not("city_pos"))
            ).alias("home"),
            F.count("*").alias("n_cities"),
            F.min_by("city_pos", "first_seq").alias("first_pos"),
        )
        .select("screen_name", "home.*", "n_cities", "first_pos")
        .withColumn("seen_away_first", F.col("first_pos") != F.col("home_pos"))
    )


def count_box_transitions(first_box_matches: DataFrame) -> DataFrame:
    """Count transitions and distinct users per pair of different boxes, based on each user's consecutive posts."""
    visits = first_box_matches.select(
        "screen_name", "seq", F.col("city_pos").alias("to_pos")
    )
    return (
        with_previous(visits, ["screen_name"], ["seq"], from_pos=F.col("to_pos"))
        .filter(F.col("from_pos") != F.col("to_pos"))
        .groupBy("from_pos", "to_pos")
        .agg(
            F.count("*").alias("n_moves"),
            F.count_distinct("screen_name").alias("n_users"),
        )
    )


def compute_visitor_profiles(
    box_matches: DataFrame, current_scores: DataFrame, *label_cols: str
) -> DataFrame:
    """Compute the mean score per box and facet over the distinct users who posted there."""
    visitors = (
        box_matches.select(*label_cols, "screen_name")
        .distinct()
        .join(current_scores, "screen_name")
    )
    return _mean_scores(visitors, *label_cols)


def compute_daily_visitor_profiles(
    box_matches: DataFrame, responses: DataFrame
) -> DataFrame:
    """Compute the mean score per box, day and facet, using scores as of each user's first post there that day."""
    first_visits = box_matches.groupBy(
        "screen_name", "city_pos", utc.day("received_at").alias("post_day")
    ).agg(F.min("received_at").alias("at"))
    versions = responses.distinct().withColumnRenamed("scored_at", "at")
    scored = as_of_join(
        first_visits, versions, "screen_name", "at", "response_id", "facets"
    )
    return _mean_scores(scored, "city_pos", "post_day")


def find_hotspots(geotagged_posts: DataFrame, min_users: int) -> DataFrame:
    """Cluster adjacent grid cells with at least ``min_users`` users each. Posts must have a ``boxes`` column."""
    x, y = (
        F.floor(F.col(axis) * CELLS_PER_DEGREE).cast("int") for axis in ("lon", "lat")
    )
    user_cell_stats = materialize(
        geotagged_posts.filter("abs(lon) <= 180 and abs(lat) <= 90")
        .groupBy(x.alias("x"), y.alias("y"), "screen_name")
        .agg(
            F.count("*").alias("n_posts"),
            F.bool_or(F.size("boxes") > 0).alias("covered"),
        )
    )
    dense_cells = (
        user_cell_stats.groupBy("x", "y").count().filter(F.col("count") >= min_users)
    )
    regions = materialize(label_regions(dense_cells.select("x", "y")))
    region_bounds = regions.groupBy("region").agg(
        F.min("x").alias("cell_x"),
        F.min_by("y", _cell_id()).alias("cell_y"),
        F.count("*").alias("n_cells"),
        (F.min("x") / CELLS_PER_DEGREE).alias("west"),
        (F.min("y") / CELLS_PER_DEGREE).alias("south"),
        ((F.max("x") + 1) / CELLS_PER_DEGREE).alias("east"),
        ((F.max("y") + 1) / CELLS_PER_DEGREE).alias("north"),
    )
    region_activity = (
        user_cell_stats.join(regions, ["x", "y"])
        .groupBy("region")
        .agg(
            F.sum("n_posts").alias("n_posts"),
            F.count_distinct("screen_name").alias("n_users"),
            (~F.bool_or("covered")).alias("uncovered"),
        )
    )
    return region_bounds.join(region_activity, "region").select(
        "cell_x",
        "cell_y",
        "n_cells",
        "n_posts",
        "n_users",
        "west",
        "south",
        "east",
        "north",
        "uncovered",
    )


def label_regions(cells: DataFrame, tile_side: int = _TILE_SIDE) -> DataFrame:
    """Assign the same ``region`` to grid cells ``x, y`` connected by sides or corners (8-connectivity).

    Regions are first labeled locally within fixed-size square tiles. The distributed connected
    components step then runs on the much smaller graph of regions that touch across tile borders.
    """
    tile_cols = [
        F.floor(F.col(axis) / tile_side).alias(f"tile_{axis}") for axis in ("x", "y")
    ]
    local_labels = materialize(
        cells.select("x", "y", _cell_id().alias("cell"), *tile_cols)
        .groupBy("tile_x", "tile_y")
        .applyInArrow(_label_tile, "x int, y int, cell bigint, region bigint")
    )
    on_border = [
        F.pmod(axis, F.lit(tile_side)).isin(0, tile_side - 1) for axis in ("x", "y")
    ]
    border_cells = local_labels.filter(on_border[0] | on_border[1])
    neighbor_id = F.explode(
        F.array(*[F.col("cell") + offset for offset in _FORWARD_NEIGHBOR_OFFSETS])
    )
    region_edges = border_cells.select(
        F.col("region").alias("a"), neighbor_id.alias("cell")
    ).join(border_cells.select(F.col("region").alias("b"), "cell"), "cell")
    roots = connected_components(region_edges).withColumnRenamed("node", "region")
    return local_labels.join(roots, "region", "left").select(
        "x", "y", F.coalesce("root", "region").alias("region")
    )


def _cell_id() -> Column:
    """Encode a cell as a single integer id that preserves ``(x, y)`` sort order."""
    return F.col("x") * _CELL_STRIDE + F.col("y")


def _label_tile(tile: pa.Table) -> pa.Table:
    """Label each cell in a tile with the smallest cell id in its connected component."""
    cells = tile["cell"].to_pylist()
    cell_set = set(cells)
    roots = local_connected_components(
        (cell, cell + offset)
        for cell in cells
        for offset in _FORWARD_NEIGHBOR_OFFSETS
        if cell + offset in cell_set
    )
    return tile.select(["x", "y", "cell"]).append_column(
        "region", pa.array([roots.get(cell, cell) for cell in cells])
    )


def _mean_scores(users: DataFrame, *keys: str) -> DataFrame:
    scores = explode_facet_scores(users, *keys)
    return scores.groupBy(*keys, "facet").agg(
        F.count("*").alias("n"), F.avg("score").alias("mean")
    )
