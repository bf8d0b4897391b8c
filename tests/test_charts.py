"""Tests for GeoJSON I/O, spatial joins and clipping against a brute-force reference implementation."""

import json
import math
import random
from pathlib import Path

import pytest

from tests.brute_force import Shape, chart_features
from tests.support import (
    assert_same,
    create_df,
    read_table,
    collect_records,
    collect_sorted_tuples,
)
from wakemap import Region, execution
from wakemap.operators import charts, clipping, hexshapes, spatial, validation
from wakemap.operators.hexindex import with_cell
from wakemap.queries import charts as chart_queries
from wakemap.sources import geojson, schemas
from wakemap.sources.dataset import Dataset

EXTENT_COLUMNS = ("min_lon", "min_lat", "max_lon", "max_lat")


def box(west, south, east, north) -> list:
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def geometry(geometry_type: str, coordinates) -> dict:
    return {"type": geometry_type, "coordinates": coordinates}


def chart(geometries, layer: str = "land", file_id: int = 1) -> dict:
    feature_list = [
        {"type": "Feature", "properties": None, "geometry": shape}
        for shape in geometries
    ]
    return {
        "file_id": file_id,
        "layer": layer,
        "geojson": json.dumps({"features": feature_list}),
    }


def features(spark, files):
    return geojson.features(create_df(spark, files, schemas.CHART_FILES_SCHEMA))


def expand_to_features(matches_df, features_df):
    """Join matches on deduplicated shapes back to every feature with that shape."""
    feature_keys_df = features_df.selectExpr(*charts.FEATURE_KEY, spatial.SHAPE_ID)
    return feature_keys_df.join(matches_df, "shape_id").drop("shape_id", "copies")


def match_features(
    cells_df, features_df, within: float = 0.0, size: float = spatial.TILE_SIZE
):
    return expand_to_features(
        spatial.footprint_distances(cells_df, features_df, within, size), features_df
    )


def random_concave_ring(
    rng,
    lon: float,
    lat: float,
    radii: tuple[float, float],
    step: float,
    num_vertices: int = 12,
) -> list:
    """Generate a random concave ring with vertices snapped to a grid of the given step."""
    ring = []
    for i in range(num_vertices):
        angle, radius = 2 * math.pi * i / num_vertices, rng.uniform(*radii)
        ring.append(
            [
                round((c + radius * f(angle)) / step) * step
                for c, f in ((lon, math.cos), (lat, math.sin))
            ]
        )
    return [*ring, ring[0]][:: rng.choice([1, -1])]


def random_polygons_with_holes(rng, count: int) -> list[dict]:
    """Generate concave polygons with holes near the origin; all coordinates are multiples of 1/8."""
    centres = [(rng.uniform(-3, 3), rng.uniform(-3, 3)) for _ in range(count)]
    polygons = (
        [
            random_concave_ring(rng, *centre, (1, 3), 1 / 8),
            random_concave_ring(rng, *centre, (0.4, 0.7), 1 / 8, 4),
        ]
        for centre in centres
    )
    return [geometry("Polygon", rings) for rings in polygons]


def summaries(files) -> list[dict]:
    return [
        f["id"]
        | {
            "layer": f["layer"],
            "geometry_type": f["type"],
            "n_positions": len(f["shape"].positions),
        }
        | dict(zip(EXTENT_COLUMNS, f["shape"].extent))
        | {
            "object_name": f["properties"].get("OBJNAM"),
            "shape_area": f["properties"].get("SHAPE.AREA"),
        }
        for f in chart_features(files)
    ]


def test_geojson_reader_matches_json_parser_on_edge_cases(spark):
    # Synthetic downloads, most of them intentionally malformed.
    square = geometry("Polygon", [box(0, 0, 1, 1)])
    valid = chart(
        [None, geometry("MultiPoint", []), geometry("Point", [1, 2, 30]), square]
    )
    reordered = r"""{ "features" : [ null, {"geometry": {"coordinates": [[1e-3, -2.5E1],
        [0.1234567890123456, 4]], "type": "LineString"}, "properties": {"SHAPE.AREA": 1.5e-7,
        "nested": {"OBJNAM": "no"}, "OBJNAM": " Rade d'Été \"A\" "}} ], "type": "FeatureCollection" }"""
    invalid = [
        "",
        "<html>",
        "[]",
        "null",
        '{"features": null}',
        '{"features": 3}',
        "{'features': [{}]}",
    ]
    corrupted = [
        valid["geojson"][:-1],
        valid["geojson"] + " trailing",
        f"[{valid['geojson']}]",
    ]
    files = [
        valid | {"file_id": n, "geojson": t}
        for n, t in enumerate([valid["geojson"], reordered, *invalid, *corrupted])
    ]
    assert_same(
        charts.feature_summary(features(spark, files)), summaries(files), tolerance=0
    )
    assert len(summaries(files)) == 6


@pytest.mark.parametrize(
    ("size", "broadcast_rows"), [(0.25, 10**6), (0.3, 0), (1.0, 200), (50.0, 10**6)]
)
def test_points_in_polygons_handles_vertices_and_tile_edges(
    spark, monkeypatch, size, broadcast_rows
):
    monkeypatch.setattr(execution, "BROADCAST_ROWS", broadcast_rows)
    other_geometries = [
        geometry("MultiPolygon", [[box(-4, -4, -3, 4)], [box(1, 1, 2, 2)]]),
        geometry("LineString", box(0, 0, 4, 4)),
    ]
    files = [
        chart(
            [
                *random_polygons_with_holes(random.Random(4), 5),
                *other_geometries * 2,
                None,
            ]
        )
    ]
    points = [(x / 8, y / 8) for x in range(-36, 37) for y in range(-36, 37)]
    expected = [
        (1, f["id"]["feature_index"], *p)
        for f in chart_features(files)
        for p in points
        if f["shape"].holds(p)
    ]
    points_df = create_df(spark, [*points, (None, 0.0)], "x double, y double")
    features_df = features(spark, files)
    assert collect_sorted_tuples(
        expand_to_features(
            spatial.points_in_polygons(points_df, features_df, "x", "y", size),
            features_df,
        )
    ) == sorted(expected)


@pytest.mark.parametrize(("within", "size"), [(0.0, 0.5), (0.2, 0.11), (0.2, 7.0)])
def test_footprint_distances_match_reference_across_geometry_types(spark, within, size):
    rng = random.Random(5)
    other_geometries = [
        geometry("Point", [0.1, 0.2]),
        geometry("MultiPoint", [[-3, -3], [3, 3]]),
        geometry("LineString", [[-4, 3.9], [4, -3.3]]),
        geometry("MultiLineString", [box(-2, -2, 2, 2), [[3, 0], [3, 0.01]]]),
        geometry("Polygon", [box(1.01, 1.01, 1.02, 1.02)]),
    ]
    files = [chart([*random_polygons_with_holes(rng, 3), *other_geometries * 2, None])]
    positions = [(rng.uniform(-4, 4), rng.uniform(-4, 4)) for _ in range(1500)]
    cells_df = hexshapes.distinct_cells(
        with_cell(create_df(spark, positions, "latitude double, longitude double"), 4)
    )

    expected = []
    for row in collect_records(hexshapes.with_boundary(cells_df)):
        footprint = Shape.of_ring([(p["lon"], p["lat"]) for p in row["ring"]])
        for feature in chart_features(files):
            if (distance := footprint.distance(feature["shape"], within)) is not None:
                expected.append(
                    {"cell": row["cell"], "layer": "land", "distance": distance}
                    | feature["id"]
                )
    assert_same(
        match_features(cells_df, features(spark, files), within, size), expected
    )


def test_footprint_matches_on_shared_vertex_but_not_inside_hole(spark):
    cell_df = create_df(spark, [(0x882902C853FFFFF,)], "cell bigint")
    (_, lon, lat), *_ = collect_sorted_tuples(
        hexshapes.cell_footprints(cell_df), "corner", "lon", "lat"
    )
    touching_ring = [[lon, lat], [lon + 1, lat + 1], [lon - 1, lat + 1], [lon, lat]]
    enclosing_rings = [
        box(lon - size, lat - size, lon + size, lat + size) for size in (1, 0.5)
    ]
    files = [
        chart(
            [
                geometry("Polygon", rings)
                for rings in ([touching_ring], enclosing_rings, enclosing_rings[:1])
            ]
        )
    ]
    assert collect_sorted_tuples(
        match_features(cell_df, features(spark, files)), "feature_index"
    ) == [(0,), (2,)]


def test_antimeridian_footprint_matches_both_sides_but_not_prime_meridian(spark):
    cell_df = with_cell(
        create_df(spark, [(-17.0, 180.0)], "latitude double, longitude double"), 5
    )
    files = [
        chart([geometry("Point", [lon, -17.0]) for lon in (179.9999, 0.0, -179.9999)])
    ]
    assert collect_sorted_tuples(
        match_features(cell_df, features(spark, files)), "feature_index"
    ) == [(0,), (2,)]


def test_residual_signatures_classify_uncharted_cells(spark):
    # Longitude, pings, median speed, anchored pings, moored pings, expected signature.
    cases = [
        (0.0, 900, 0.0, 0, 800, "terminal berths"),
        (1.0, 900, 0.0, 50, 800, "offshore mooring"),
        (2.0, 900, 0.2, 800, 50, "holding area"),
        (3.0, 900, 0.7, 0, 0, "drift smear"),
        (4.0, 110, 0.1, 5, 0, "drift smear"),
        (5.0, 900, 0.2, 800, 0, "charted"),
    ]
    schema = "longitude double, pings bigint, median_sog double, anchor_pings bigint, moored_pings bigint"
    cells_df = create_df(spark, cases, schema).selectExpr(
        *(
            "*",
            "40D AS latitude",
            "'r' AS region",
            "'w' AS window_name",
            "'commercial' AS stratum",
        ),
        *("'anchored/moored' AS label", "100D AS pings_gate"),
    )
    files = [
        chart([geometry("Polygon", [box(-1, 39, 0, 41)])]),
        chart(
            [geometry("Polygon", [box(4.9, 39, 6, 41)])],
            "anchorage_approach",
            file_id=2,
        ),
    ]
    signatures_df = validation.residual_signatures(
        with_cell(cells_df, 8), features(spark, files)
    )
    assert [
        signature
        for _, signature in collect_sorted_tuples(signatures_df, "lng", "signature")
    ] == [row[-1] for row in cases[:-1]]


def assert_clipped(rows: list[dict], files: list[dict], regions) -> None:
    expected = [
        {"region": region.name, "area_deg2": float(f["shape"].area_in(region.box))}
        | f["id"]
        for region in regions
        for f in chart_features(files, "land")
        if f["shape"].polygons
        and Shape.of_ring(box(*region.box)[:-1]).distance(f["shape"], 0) == 0
    ]
    boxes = {region.name: region.box for region in regions}
    originals = {
        tuple(feature["id"].values()): feature["shape"]
        for feature in chart_features(files)
    }
    for row in rows:
        shape, (west, south, east, north) = (
            Shape(json.loads(row.pop("geometry"))),
            boxes[row["region"]],
        )
        assert shape.positions and all(
            west <= x <= east and south <= y <= north for x, y in shape.positions
        )
        assert shape.area_in(boxes[row["region"]]) == pytest.approx(
            row["area_deg2"], abs=1e-11
        )
        for ring in (ring for polygon in shape.polygons for ring in polygon):
            assert (
                ring[0] == ring[-1] and 3 <= len(set(map(tuple, ring))) == len(ring) - 1
            )
        if shape.polygons:
            # A spurious edge joining two parts would follow the bounding box outside the original polygon.
            original = originals[row["file_id"], row["feature_index"]]
            midpoints = [((a[0] + b[0]) / 2, (a[1] + b[1]) / 2) for a, b in shape.edges]
            assert all(
                original.holds((x, y))
                for x, y in midpoints
                if x in (west, east) or y in (south, north)
            )
    assert_same(rows, expected)


def test_clipping_preserves_area_inside_bbox(spark):
    regions = [
        Region("wide", -2, -1.5, 2, 1.5),
        Region("small", 0.125, 0.25, 0.5, 0.5),
        Region("all", -9, -9, 9, 9),
    ]
    files = [chart(random_polygons_with_holes(random.Random(6), 150))]
    assert_clipped(
        collect_records(clipping.clip_polygons(features(spark, files), regions)),
        files,
        regions,
    )


def test_clipping_splits_polygon_when_concavity_or_hole_spans_bbox(spark):
    horseshoe = [
        [0, -1],
        [4, -1],
        [4, 3],
        [3, 3],
        [3, -0.5],
        [1, -0.5],
        [1, 3],
        [0, 3],
        [0, -1],
    ]
    diamond = [[2, 0], [3, 1], [2, 2], [1, 1], [2, 0]]
    polygons = [[horseshoe, box(0.25, 1, 0.75, 1.5)], [box(-1, -1, 5, 5), diamond]]
    files = [chart([geometry("Polygon", rings) for rings in polygons])]
    regions = [Region("strip", 0, 0, 4, 2)]
    rows = collect_records(clipping.clip_polygons(features(spark, files), regions))
    ring_counts = {
        row["feature_index"]: sorted(
            map(len, json.loads(row["geometry"])["coordinates"])
        )
        for row in rows
    }
    assert ring_counts == {0: [1, 2], 1: [1, 1]}
    assert_clipped(rows, files, regions)


def test_clipping_distinguishes_touching_from_disjoint_polygons(spark):
    shapes = {
        "side": [box(1, 0.25, 2, 3)],
        "corner": [[[0, 2], [2, 0], [2, 2], [0, 2]]],
        "tip": [[[0.5, 1], [1, 2], [0, 2], [0.5, 1]]],
        "covering": [box(-1, -1, 2, 2)],
        "snug hole": [box(-1, -1, 2, 2), box(0, 0, 1, 1)],
        "wide hole": [box(-2, -2, 3, 3), box(-1, -1, 2, 2)],
        "hook": [[[-1, 2], [2, 2], [2, -1], [3, -1], [3, 3], [-1, 3], [-1, 2]]],
    }
    files = [chart([geometry("Polygon", rings) for rings in shapes.values()])]
    regions = [Region("unit", 0, 0, 1, 1)]
    rows = collect_records(clipping.clip_polygons(features(spark, files), regions))
    clipped = {
        list(shapes)[row["feature_index"]]: Shape(json.loads(row["geometry"]))
        for row in rows
    }
    assert set(clipped) == {"side", "corner", "tip", "covering", "snug hole"}
    assert (clipped["corner"].positions, clipped["tip"].positions) == (
        [[1, 1]],
        [[0.5, 1]],
    )
    assert sorted(clipped["side"].positions) == [[1, 0.25], [1, 1]]
    assert_clipped(rows, files, regions)


@pytest.fixture
def points(spark):
    rows = [
        ("07", n, None, json.dumps(geometry("Point", [n / 7, 1e-7]))) for n in range(60)
    ]
    rows.append(("lone", 0, 'a "b"\n', rows[0][3]))
    return create_df(spark, rows, "region string, n int, note string, geometry string")


def test_writes_one_feature_collection_per_region_regardless_of_size(
    spark, tmp_path, points
):
    output_dir = str(tmp_path / "maps")
    padded_df = points.selectExpr(
        "* EXCEPT (note)", "nvl(note, repeat('x', 300000)) AS note"
    )
    geojson.write_collections(padded_df.repartition(4), output_dir, ["n", "note"])

    (large_file,), (small_file,) = (
        Path(output_dir, f"region={name}").glob("part-*") for name in ("07", "lone")
    )
    assert (
        large_file.stat().st_size > 16 << 20
        and len(json.loads(large_file.read_text())["features"]) == 60
    )
    expected = {
        "type": "Feature",
        "properties": {"n": 0, "note": 'a "b"\n'},
        "geometry": geometry("Point", [0, 1e-7]),
    }
    assert json.loads(small_file.read_text()) == {
        "type": "FeatureCollection",
        "features": [expected],
    }
    assert (
        geojson.read_layers(
            spark,
            [("port", f"{output_dir}/region=07"), ("land", f"{output_dir}/absent")],
        ).count()
        == 60
    )


@pytest.mark.parametrize("write", [geojson.write_collections, geojson.write_features])
def test_exported_features_round_trip(spark, tmp_path, points, write):
    write(points, str(tmp_path / "maps"), ["n", "note"])
    actual_df = geojson.read_exported_features(spark, str(tmp_path / "maps"))
    assert collect_sorted_tuples(
        actual_df, "region", "int(properties.n)", "parts[0][0][0].lon"
    ) == collect_sorted_tuples(points, "region", "n", "n / 7")


def test_chart_queries_match_reference_on_sample_data(spark, sample_folder):
    files = read_table(sample_folder, "chart_files")
    regions = Dataset(spark, sample_folder).study.regions
    assert_same(
        chart_queries.geojson_scan(spark, sample_folder), summaries(files), tolerance=0
    )

    vertices = [
        f["id"]
        | {
            "polygon_index": polygon_idx,
            "vertex_index": vertex_idx,
            "layer": f["layer"],
            "lon": lon,
            "lat": lat,
        }
        for f in chart_features(
            files, "land", "anchorage_harbour", "anchorage_approach"
        )
        for polygon_idx, polygon in enumerate(f["shape"].polygons)
        for vertex_idx, (lon, lat) in enumerate(polygon[0])
    ]
    assert_same(
        chart_queries.exterior_rings(spark, sample_folder), vertices, tolerance=0
    )

    ports = [
        {
            "region": region.name,
            "lon": f["shape"].extent[0],
            "lat": f["shape"].extent[1],
        }
        | {
            key.lower(): f["properties"].get(key)
            for key in ("FID", "INDEX_NO", "REGION_NO", "PORT_NAME", "COUNTRY")
        }
        | f["id"]
        for f in chart_features(files, "port")
        for region in regions
        if f["type"] == "Point" and f["shape"].near(region.box)
    ]
    assert_same(chart_queries.ports_in_bbox(spark, sample_folder), ports, tolerance=0)
    assert_clipped(
        collect_records(chart_queries.land_clip_export(spark, sample_folder)),
        files,
        regions,
    )
