"""Test distributed operators against plain Python reference implementations, using skewed keys and edge cases."""

from __future__ import annotations

import collections
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from citytraits.execution import BROADCAST_BYTES, BROADCAST_ROWS, create_local_df
from citytraits.operators import graphs, neighbors, ordering, places
from citytraits.operators.geofence import Geofence
from tests.compare import assert_rows_equal, to_sorted_rows


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    """Return sorted (key, time, value) rows. The hot key spans all partitions and has a long run of nulls."""
    rng = random.Random(1)
    keys = ["hot"] * 900 + [rng.choice(["a", "b", "x", "y"]) for _ in range(60)]
    values = [
        None if 200 < time < 850 or rng.random() < 0.3 else rng.randrange(9)
        for time in range(len(keys))
    ]
    return sorted(zip(keys, itertools.count(), values))


def group_by_key(events: list[tuple]) -> list[list[tuple]]:
    return [list(rows) for _, rows in itertools.groupby(events, lambda row: row[0])]


def make_events_df(spark, events: list[tuple]):
    return create_local_df(
        spark, events, "key string, time bigint, value bigint"
    ).repartition(4)


def find_connected_components(edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_running_sums_accumulate_across_partitions(spark, events):
    value = F.coalesce("value", F.lit(0))
    result_df = ordering.with_running_sums(
        make_events_df(spark, events), ["key"], ["time"], place=F.lit(1), total=value
    )
    expected = [
        (*row, row_number, sum(prev_row[2] or 0 for prev_row in rows[:row_number]))
        for rows in group_by_key(events)
        for row_number, row in enumerate(rows, start=1)
    ]
    assert_rows_equal(result_df, expected)


def test_row_numbers_are_global_without_partition_key(spark, events):
    numbered_df = ordering.with_place(make_events_df(spark, events), [], ["time"])
    assert to_sorted_rows(numbered_df, "time", "place") == [
        (time, time + 1) for time in range(len(events))
    ]


def test_previous_value_propagates_across_all_null_partitions(spark, events):
    expected = [
        (
            *row,
            next(
                (
                    prev_row[2]
                    for prev_row in reversed(rows[:index])
                    if prev_row[2] is not None
                ),
                None,
            ),
        )
        for rows in group_by_key(events)
        for index, row in enumerate(rows)
    ]
    assert_rows_equal(
        ordering.with_previous(
            make_events_df(spark, events), ["key"], ["time"], before=F.col("value")
        ),
        expected,
    )


@pytest.mark.parametrize("limit", [3, 1100])
def test_first_per_key_below_and_above_map_side_limit(spark, limit):
    df = spark.range(0, 3000, 1, 4).withColumn(
        "key", F.least(F.col("id") % 10, F.lit(2))
    )
    ids = [
        [n for n in range(2999, -1, -1) if min(n % 10, 2) == key][:limit]
        for key in range(3)
    ]
    expected = [
        (n, key, rank) for key in range(3) for rank, n in enumerate(ids[key], start=1)
    ]
    assert_rows_equal(
        ordering.first_per_key(df, ["key"], [F.desc("id")], limit), expected
    )


def test_as_of_join_selects_latest_version_at_or_before_query_time(spark):
    rng = random.Random(2)
    versions = [
        (rng.choice("aab"), rng.randrange(5, 30), tiebreaker, f"v{tiebreaker}")
        for tiebreaker in range(80)
    ]
    queries = [(key, time) for key in "abc" for time in range(35)]
    joined_df = ordering.as_of_join(
        create_local_df(spark, queries, "key string, time int"),
        create_local_df(spark, versions, "key string, time int, tie int, value string"),
        *("key", "time", "tie", "value"),
    )

    def get_value_as_of(key: str, time: int) -> str | None:
        return max(
            (row for row in versions if row[0] == key and row[1] <= time),
            default=[None],
        )[-1]

    assert_rows_equal(
        joined_df, [(*query, get_value_as_of(*query)) for query in queries]
    )


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, 0])
def test_geofence_matches_brute_force(spark, broadcast_bytes):
    rng = random.Random(3)
    squares = [
        (
            rng.randrange(-20, 20) / 4,
            rng.randrange(-20, 20) / 4,
            rng.choice([0, 0.25, 1, 6]),
        )
        for _ in range(60)
    ]
    boxes = [(x, y, x + side, y + side) for x, y, side in squares]
    boxes += [(-math.inf, -1.0, math.inf, 0.0), (175.0, 85.0, 300.0, 99.0)]
    boxes += [(3.0, 0.0, 2.0, 1.0), (0.0, 0.0, math.nan, 1.0)]
    points = [
        (rng.randrange(-24, 48) / 4, rng.randrange(-24, 48) / 4) for _ in range(400)
    ]
    points += [(250.0, 95.0), (1e300, 0.0)]
    matches_by_point = [
        [
            box_id
            for box_id, (west, south, east, north) in enumerate(boxes)
            if west <= lon <= east and south <= lat <= north
        ]
        for lon, lat in points
    ]
    boxes_df = create_local_df(
        spark,
        [(box_id, *bounds) for box_id, bounds in enumerate(boxes)],
        "box int, west double, south double, east double, north double",
    )
    point_rows = [
        (point_id, *coords) for point_id, coords in enumerate([*points, (None, None)])
    ]
    points_df = create_local_df(spark, point_rows, "point int, lon double, lat double")
    geofence = Geofence(boxes_df, ["box"], broadcast_bytes)

    assert to_sorted_rows(geofence.hits(points_df), "point", "box") == [
        (n, box_id) for n, matches in enumerate(matches_by_point) for box_id in matches
    ]
    first_matches = [
        (n, matches[0]) for n, matches in enumerate(matches_by_point) if matches
    ]
    assert (
        to_sorted_rows(geofence.first_hits(points_df), "point", "box") == first_matches
    )


@pytest.mark.parametrize("broadcast_rows", [BROADCAST_ROWS, 0])
def test_find_roots_handles_deep_and_wide_trees(spark, broadcast_rows):
    rng = random.Random(4)
    parents = {node: node - 1 for node in range(1, 150)} | dict.fromkeys(
        range(150, 400), 70
    )
    parents |= {node: rng.randrange(400, node) for node in range(405, 600)}

    def find_root_and_depth(node: int) -> tuple[int, int]:
        depth = 0
        while node in parents:
            node, depth = parents[node], depth + 1
        return node, depth

    roots_df = graphs.find_roots(
        create_local_df(spark, parents.items(), "node bigint, parent bigint"),
        broadcast_rows,
    )
    assert to_sorted_rows(roots_df, "node", "root", "depth") == [
        (node, *find_root_and_depth(node)) for node in sorted(parents)
    ]


@pytest.mark.parametrize("edges_per_task", [0, 40, 1000])
def test_connected_components(spark, edges_per_task):
    rng = random.Random(5)
    path = rng.sample(range(60), 60)
    edges = [
        *itertools.pairwise(path),
        (7, 7),
        *[(rng.randrange(60, 200), rng.randrange(60, 200)) for _ in range(90)],
    ]
    components_df = graphs.connected_components(
        create_local_df(spark, edges, "a bigint, b bigint"), edges_per_task
    )
    assert_rows_equal(
        components_df,
        [
            (node, root)
            for node, root in find_connected_components(edges).items()
            if node != root
        ],
    )


def test_regions_merge_across_tiles_with_8_connectivity(spark):
    rng = random.Random(6)
    cells = [
        cell
        for cell in itertools.product(range(-9, 9), repeat=2)
        if rng.random() < 0.35
    ]
    adjacent_pairs = [(a, b) for a in cells for b in cells if math.dist(a, b) < 2]
    cells_by_region = collections.defaultdict(list)
    for x, y, region in to_sorted_rows(
        places.label_regions(create_local_df(spark, cells, "x int, y int"), tile_side=4)
    ):
        cells_by_region[region].append((x, y))
    assert {
        cell: min(region) for region in cells_by_region.values() for cell in region
    } == find_connected_components(adjacent_pairs)


@pytest.mark.parametrize(("count", "copies"), [(1500, 700), (4, 0), (1, 0)])
def test_nearest_neighbors_are_exact_with_duplicate_vectors(spark, count, copies):
    rng = np.random.default_rng(7)
    vectors = np.vstack([rng.random((count, 3)).round(2), np.full((copies, 3), 0.5)])
    rows = [(str(n), vector) for n, vector in enumerate(vectors)]
    users_df = create_local_df(spark, rows, "screen_name string, vector array<double>")
    actual = to_sorted_rows(neighbors.nearest_neighbors(users_df, 3, 5, cell_size=100))

    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    nearest_distances = np.sort(distances, axis=1)[:, 1:6]
    assert_rows_equal(
        [(int(name), rank, distance) for name, _, rank, distance in actual],
        [
            (int(user), int(index) + 1, float(distance))
            for (user, index), distance in np.ndenumerate(nearest_distances)
        ],
    )
    assert all(
        name != neighbor and math.isclose(distances[int(name), int(neighbor)], distance)
        for name, neighbor, _, distance in actual
    )
    assert len({row[:2] for row in actual}) == len(actual)
