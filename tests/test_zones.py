"""Tests that block-partitioned graph searches match a breadth-first search of the whole grid."""

import random

import pytest

from tests.brute_force import bfs_distances
from tests.support import create_df, collect_records, collect_sorted_tuples
from wakemap.operators import hexshapes, zones
from wakemap.operators.classify import ANCHORED, HARBOR, LANE, UNCLASSIFIED
from wakemap.operators.hexindex import with_cell

CLASSIFIED_SCHEMA = "region string, window_name string, stratum string, cell bigint, label string, pings bigint"


@pytest.fixture(scope="module")
def maze(spark):
    """Return randomly labelled cells around an H3 pentagon, with label and neighbour lookups."""
    rng = random.Random(10)
    points = [
        (64.7 + y / 100, 10.54 + x / 50) for x in range(-20, 21) for y in range(-20, 21)
    ]
    cells_df = hexshapes.distinct_cells(
        with_cell(create_df(spark, points, "latitude double, longitude double"), 7)
    )
    neighbours = {
        row["cell"]: set(row["neighbours"])
        for row in collect_records(zones.with_neighbours(cells_df))
    }
    sampled_labels = rng.choices(
        [LANE, HARBOR, ANCHORED, UNCLASSIFIED], [52, 1, 12, 35], k=len(neighbours)
    )
    labels = dict(zip(sorted(neighbours), sampled_labels))
    rows = [("r", "w", "commercial", cell, label, 2) for cell, label in labels.items()]
    ignored_rows = [("r", "w", "all", cell, LANE, 9) for cell in labels]
    return create_df(spark, rows + ignored_rows, CLASSIFIED_SCHEMA), labels, neighbours


@pytest.mark.parametrize("block_levels", [2, 6])
def test_connected_zones_match_bfs(maze, block_levels):
    classified_df, labels, neighbours = maze
    expected = []
    for cell, label in labels.items():
        if label != UNCLASSIFIED:
            zone = bfs_distances(
                cell, {other for other in labels if labels[other] == label}, neighbours
            )
            expected.append((cell, min(zone), len(zone), 2 * len(zone)))
    assert max(size for _, _, size, _ in expected) > 49
    actual_df = zones.connected_zones(classified_df, block_levels)
    assert (
        collect_sorted_tuples(actual_df, "cell", "zone_id", "zone_cells", "zone_pings")
        == expected
    )


@pytest.mark.parametrize("block_levels", [1, 6])
def test_steps_from_nearest_harbor_match_bfs(maze, block_levels):
    classified_df, labels, neighbours = maze
    lanes = {cell for cell, label in labels.items() if label == LANE}
    distances_by_harbor = {
        cell: bfs_distances(cell, lanes, neighbours)
        for cell, label in labels.items()
        if label == HARBOR
    }
    expected = [
        (
            cell,
            *min(
                (
                    (distances[cell], harbor)
                    for harbor, distances in distances_by_harbor.items()
                    if cell in distances
                ),
                default=(None, None),
            ),
        )
        for cell in sorted(lanes)
    ]
    assert {None, 1, 8} <= {steps for _, steps, _ in expected}
    assert (
        collect_sorted_tuples(
            zones.lane_steps_from_harbor(classified_df, block_levels),
            "cell",
            "steps",
            "harbor_cell",
        )
        == expected
    )


def test_lane_is_fully_traversed_across_many_blocks(spark):
    points_df = create_df(
        spark,
        [(33.0, -122 + step / 2000) for step in range(1100)],
        "latitude double, longitude double",
    )
    line_df = hexshapes.distinct_cells(with_cell(points_df, 8))
    neighbours = {
        row["cell"]: set(row["neighbours"])
        for row in collect_records(zones.with_neighbours(line_df))
    }
    harbor = min(
        cell
        for cell, adjacent_cells in neighbours.items()
        if len(adjacent_cells & neighbours.keys()) == 1
    )
    rows = [
        ("r", "w", "commercial", cell, HARBOR if cell == harbor else LANE, 1)
        for cell in neighbours
    ]
    expected = sorted(
        (steps, cell)
        for cell, steps in bfs_distances(harbor, set(neighbours), neighbours).items()
        if steps
    )
    assert expected[-1][0] > 50
    assert (
        collect_sorted_tuples(
            zones.lane_steps_from_harbor(create_df(spark, rows, CLASSIFIED_SCHEMA), 1),
            "steps",
            "cell",
        )
        == expected
    )
