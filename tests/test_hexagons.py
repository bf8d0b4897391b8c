"""Tests that cell indexing and geometry match the H3 reference grid worldwide."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.brute_force import Shape, neighbours_by_shared_corners
from tests.support import create_df, collect_records, collect_sorted_tuples
from wakemap.functions import cells
from wakemap.operators import hexshapes
from wakemap.operators.hexindex import with_cell
from wakemap.operators.zones import with_neighbours

# Examples from the H3 documentation: latitude, longitude, resolution and cell ID.
REFERENCE_CELLS = [
    (37.3615593, -122.0553238, 7, "87283472bffffff"),
    (37.3615593, -122.0553238, 5, "85283473fffffff"),
    (40.689167, -74.044444, 10, "8a2a1072b59ffff"),
    (37.7752702151959, -122.418307270836, 9, "8928308280fffff"),
    (20.0, 123.0, 2, "824b9ffffffffff"),
    (0.0, 0.0, 15, "8f754e64992d6d8"),
]
PENTAGON_BASES = [4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117]
POSITIONS_SCHEMA = "latitude double, longitude double, level int"


def cell_id(base_cell: int, digits) -> int:
    return (
        int("".join(map(str, digits)).ljust(15, "7"), 8)
        | base_cell << 45
        | len(digits) << 52
        | 1 << 59
    )


def exists(base_cell: int, digits) -> bool:
    return (
        base_cell not in PENTAGON_BASES
        or next((digit for digit in digits if digit), 0) != 1
    )


def all_cell_ids(level: int) -> list[int]:
    return [
        cell_id(base_cell, d)
        for base_cell in range(122)
        for d in np.ndindex(*[7] * level)
        if exists(base_cell, d)
    ]


def create_cell_df(spark, cell_ids):
    return create_df(spark, [(cell,) for cell in cell_ids], "cell bigint")


def unit_vector(position: dict) -> np.ndarray:
    lon = math.radians(position["lon"])
    lat = math.radians(position["lat"])
    return np.array(
        [math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)]
    )


def test_cell_ids_match_h3_reference(spark):
    indexed_df = with_cell(
        create_df(spark, REFERENCE_CELLS, f"{POSITIONS_SCHEMA}, published string"),
        "level",
    )
    assert collect_sorted_tuples(
        indexed_df, cells.hex_id("cell"), "published"
    ) == sorted((row[3], row[3]) for row in REFERENCE_CELLS)


@pytest.mark.parametrize("level", [0, 4, 5, 12, 13])
def test_literal_resolution_matches_resolution_column(spark, level):
    positions_df = create_df(
        spark,
        [(lat, lon, level) for lat, lon, _, _ in REFERENCE_CELLS],
        POSITIONS_SCHEMA,
    )
    assert collect_sorted_tuples(
        with_cell(positions_df, level)
    ) == collect_sorted_tuples(with_cell(positions_df, "level"))


def test_null_inputs_return_null_cell(spark):
    positions_df = create_df(
        spark, [(None, 1.0, 3), (1.0, None, 3), (1.0, 1.0, None)], POSITIONS_SCHEMA
    )
    assert (
        collect_sorted_tuples(with_cell(positions_df, "level"), "cell") == [(None,)] * 3
    )


def test_equivalent_pole_and_antimeridian_coordinates_map_to_same_cell(spark):
    points = [
        (90.0, 0.0),
        (90.0, 123.0),
        (-90.0, -180.0),
        (-90.0, 5.0),
        (12.0, 180.0),
        (12.0, -180.0),
    ]
    indexed_df = with_cell(
        create_df(spark, [(*point, 9) for point in points], POSITIONS_SCHEMA), "level"
    )
    assert len(set(collect_sorted_tuples(indexed_df, "latitude", "cell"))) == 3


def test_rejects_out_of_range_resolution(spark):
    with pytest.raises(ValueError, match="resolution 16"):
        with_cell(create_df(spark, [], POSITIONS_SCHEMA), 16)


def test_centroid_and_vertices_match_h3_reference(spark):
    cell_df = create_cell_df(spark, [0x85283473FFFFFFF])
    (centroid,) = collect_records(hexshapes.cell_centroids(cell_df))
    assert (centroid["cell_hex"], centroid["resolution"]) == ("85283473fffffff", 5)
    assert (centroid["lat"], centroid["lng"]) == pytest.approx(
        (37.3457933754, -121.9763759726), abs=1e-9
    )
    vertices = collect_sorted_tuples(
        hexshapes.cell_footprints(cell_df), "corner", "lon", "lat"
    )
    assert vertices[0] == pytest.approx((0, -121.9235499963, 37.4283411861), abs=1e-9)
    assert vertices[1] == pytest.approx((1, -122.0377349643, 37.4201286777), abs=1e-9)
    assert len(vertices) == 6


def test_centroid_round_trips_to_same_cell_at_every_resolution(spark):
    rng = random.Random(1)
    cell_ids = set(all_cell_ids(2))
    for level in range(16):
        for base_cell in [*range(122), *PENTAGON_BASES * 10]:
            leading_zeros = (
                rng.randrange(level + 1) if base_cell in PENTAGON_BASES else 0
            )
            digits = [0] * leading_zeros + [
                rng.randrange(7) for _ in range(level - leading_zeros)
            ]
            if exists(base_cell, digits):
                cell_ids.add(cell_id(base_cell, digits))
    centroids_df = hexshapes.with_centre(create_cell_df(spark, cell_ids))
    reindexed_df = with_cell(
        centroids_df,
        cells.resolution("cell"),
        latitude="lat",
        longitude="lon",
        name="again",
    )
    assert collect_sorted_tuples(reindexed_df, "cell", "again") == sorted(
        (cell, cell) for cell in cell_ids
    )


@pytest.mark.parametrize("level", [0, 1, 2])
def test_boundaries_tile_sphere_and_neighbours_share_edge(spark, level):
    cell_ids = all_cell_ids(level)
    assert len(cell_ids) == 2 + 120 * 7**level
    rows = collect_records(
        hexshapes.with_boundary(with_neighbours(create_cell_df(spark, cell_ids)))
    )

    total_area = 0.0
    for row in rows:
        first, *others = map(unit_vector, row["ring"])
        for b, c in zip(others, others[1:]):
            total_area += 2 * math.atan2(
                first @ np.cross(b, c), 1 + first @ b + b @ c + c @ first
            )
    assert total_area == pytest.approx(4 * math.pi, abs=1e-9)

    assert Counter(len(row["neighbours"]) for row in rows) == {
        5: 12,
        6: len(cell_ids) - 12,
    }
    assert {len(row["ring"]) for row in rows} == (
        {6, 7, 8, 10} if level % 2 else {5, 6}
    )
    rings = {row["cell"]: [(p["lon"], p["lat"]) for p in row["ring"]] for row in rows}
    assert {
        row["cell"]: set(row["neighbours"]) for row in rows
    } == neighbours_by_shared_corners(rings)


def test_cell_boundary_contains_indexed_point(spark):
    rng = random.Random(2)
    global_points = [
        (rng.uniform(-80, 80), rng.uniform(-179, 179), rng.randrange(9, 16))
        for _ in range(1500)
    ]
    pentagon_points = [
        (rng.gauss(64.7, 0.002), rng.gauss(10.5362, 0.004), rng.choice([9, 10]))
        for _ in range(500)
    ]
    for row in collect_records(
        hexshapes.with_boundary(
            with_cell(
                create_df(spark, global_points + pentagon_points, POSITIONS_SCHEMA),
                "level",
            )
        )
    ):
        assert Shape.of_ring([(p["lon"], p["lat"]) for p in row["ring"]]).holds(
            (row["longitude"], row["latitude"])
        )


def test_parent_truncates_finer_cells_and_preserves_coarser_cells(spark):
    cells_df = create_cell_df(
        spark, [0x87283472BFFFFFF, 0x85283473FFFFFFF, 0x824B9FFFFFFFFFF]
    )
    parents = collect_sorted_tuples(cells_df, cells.hex_id(cells.parent("cell", 5)))
    assert parents == [("824b9ffffffffff",), ("85283473fffffff",), ("85283473fffffff",)]


def test_outlines_are_closed_wkt_with_longitude_first(spark):
    (row,) = collect_records(
        hexshapes.cell_outlines(create_cell_df(spark, [0x87283472BFFFFFF] * 2), 5)
    )
    vertices = [
        tuple(map(float, pair.split()))
        for pair in row["wkt"].removeprefix("POLYGON ((")[:-2].split(",")
    ]
    assert row["parent_hex"] == "85283473fffffff"
    assert len(vertices) == 7 and vertices[0] == vertices[-1]
    assert Shape.of_ring(vertices[:-1]).holds((-122.0553238, 37.3615593))
