"""Point-in-bounding-box spatial join, implemented as an equi-join on grid cells.

The grid has multiple resolution levels. Each box is indexed under every cell it intersects at the level
matching its size, and each point is tested against the boxes in its cell at every level in use. This bounds
the index row count and keeps continent-sized boxes from slowing down lookups for block-sized ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citytraits.execution import BROADCAST_BYTES, materialize

_EDGES = ("west", "south", "east", "north")
_CELL = ["_cell_x", "_cell_y"]
# Cell width ratio between consecutive levels, and the maximum side length of a box in cells of its level.
_LEVEL_RATIO, _CELLS_PER_SIDE = 8, 4
_MIN_CELL_SIZE = 1e-6
_INDEX_ROW_BYTES = 112


def _clamp_coordinate(name: str, limit: int) -> Column:
    """Clamp out-of-range coordinates to the border cells; the exact bounds check still runs afterwards."""
    return F.least(F.greatest(F.col(name), F.lit(-limit)), F.lit(limit))


def _cell_index(name: str, limit: int) -> Column:
    return F.floor(_clamp_coordinate(name, limit) / F.pow(_LEVEL_RATIO, "_level"))


def _with_grid_cells(points: DataFrame, level: Column) -> DataFrame:
    located_points = points.filter("lon is not null and lat is not null").withColumn(
        "_level", level
    )
    return located_points.withColumns(
        {"_cell_x": _cell_index("lon", 180), "_cell_y": _cell_index("lat", 90)}
    )


def _is_in_bounds(west: Column, south: Column, east: Column, north: Column) -> Column:
    return F.col("lon").between(west, east) & F.col("lat").between(south, north)


def well_formed() -> Column:
    """Check that a box's bounds are non-null, correctly ordered and within longitude/latitude range."""
    west, south, east, north = map(F.col, _EDGES)
    is_valid = (
        west.between(-180, east)
        & (east <= 180)
        & south.between(-90, north)
        & (north <= 90)
    )
    return F.coalesce(is_valid, F.lit(False))


class Geofence:
    """A spatial index of bounding boxes for matching batch or streaming points with ``lon`` and ``lat``.

    Bounds are inclusive, boxes do not wrap at the antimeridian, and a box with inverted bounds matches nothing.
    ``labels`` are the box columns to include in the output; the first is the box identifier and sort key.
    If the estimated index size exceeds ``broadcast_bytes``, a shuffle join is used instead of a broadcast join.
    """

    def __init__(
        self,
        boxes: DataFrame,
        labels: Sequence[str],
        broadcast_bytes: int = BROADCAST_BYTES,
    ):
        self._labels = list(labels)
        width = _clamp_coordinate("east", 180) - _clamp_coordinate("west", 180)
        height = _clamp_coordinate("north", 90) - _clamp_coordinate("south", 90)
        cell_size = F.greatest(
            width / _CELLS_PER_SIDE, height / _CELLS_PER_SIDE, F.lit(_MIN_CELL_SIZE)
        )
        boxes = boxes.filter(
            "west <= east and south <= north and not isnan(east) and not isnan(north)"
        ).select(
            *labels,
            *_EDGES,
            F.ceil(F.log(float(_LEVEL_RATIO), cell_size)).cast("int").alias("_level"),
        )
        row_bytes = F.octet_length(F.struct(*labels).cast("string")) + _INDEX_ROW_BYTES
        levels, total_bytes = boxes.agg(
            F.collect_set("_level"), F.sum(row_bytes)
        ).first()
        self._levels = sorted(levels) or [0]
        self._small = (total_bytes or 0) * (_CELLS_PER_SIDE + 1) ** 2 <= broadcast_bytes
        self._index = boxes.withColumn(
            "_cell_x",
            F.explode(F.sequence(_cell_index("west", 180), _cell_index("east", 180))),
        ).withColumn(
            "_cell_y",
            F.explode(F.sequence(_cell_index("south", 90), _cell_index("north", 90))),
        )

    def candidates(self, points: DataFrame) -> DataFrame:
        """Return one row per point-box pair that shares a grid cell."""
        located_points = _with_grid_cells(points, F.explode(F.lit(self._levels)))
        return located_points.join(self._side(self._index), [*_CELL, "_level"])

    def hits(self, points: DataFrame) -> DataFrame:
        """Return one row per point-box pair where the box contains the point."""
        return (
            self.candidates(points)
            .filter(_is_in_bounds(*map(F.col, _EDGES)))
            .select(*points.columns, *self._labels)
        )

    def with_boxes(self, points: DataFrame) -> DataFrame:
        """Return points with non-null coordinates, adding ``boxes``: the sorted labels of all containing boxes."""
        box_struct = F.struct(F.struct(*self._labels).alias("label"), *_EDGES)
        located_points, labels_per_level = points, []
        for i, level in enumerate(self._levels):
            candidates_col = f"_nearby{i}"
            cells = (
                self._index.filter(F.col("_level") == level)
                .groupBy(*_CELL)
                .agg(F.collect_list(box_struct).alias(candidates_col))
            )
            located_points = _with_grid_cells(located_points, F.lit(level)).join(
                self._side(cells), _CELL, "left"
            )
            labels_per_level.append(
                F.filter(
                    candidates_col,
                    lambda box: _is_in_bounds(*(box[edge] for edge in _EDGES)),
                )["label"]
            )
        matched_labels = F.concat(
            *[F.coalesce(labels, F.array()) for labels in labels_per_level]
        )
        return located_points.select(
            *points.columns, F.sort_array(matched_labels).alias("boxes")
        )

    def first_hits(self, points: DataFrame) -> DataFrame:
        """Return one row per matched point, with the labels of its first containing box in sort order."""
        return self.with_boxes(points).select(
            *points.columns, F.inline(F.slice("boxes", 1, 1))
        )

    def _side(self, index: DataFrame) -> DataFrame:
        # When both join inputs are plain shuffles, adaptive query execution splits partitions skewed by dense cells.
        return F.broadcast(index) if self._small else materialize(index).hint("merge")
