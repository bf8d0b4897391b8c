"""Brute-force reference implementations for logic SQL cannot express: file parsing, geometry and graph search."""

import csv
import json
import math
import re
from collections import deque
from datetime import date, datetime
from fractions import Fraction
from itertools import pairwise

import zstandard

from wakemap.sources.schemas import LEGACY_COLUMNS, PING_COLUMNS, PING_FIELDS


def read_file_lines(content: bytes) -> list[str] | None:
    """Decompress a daily file and return its lines, or None if it is corrupt or empty."""
    decompressed = b""
    try:
        while content:
            decompressor = zstandard.ZstdDecompressor().decompressobj()
            decompressed += decompressor.decompress(content)
            if not decompressor.eof:
                return None
            content = decompressor.unused_data
    except zstandard.ZstdError:
        return None
    return re.split(r"\r?\n", decompressed.decode()) if decompressed else None


def detect_file_format(content: bytes) -> str:
    lines = read_file_lines(content)
    if lines is None:
        return "unreadable"
    columns = set(lines[0].split(","))
    return (
        "canonical"
        if columns >= set(PING_COLUMNS)
        else "legacy" if columns >= set(LEGACY_COLUMNS) else "unknown"
    )


def read_file_records(content: bytes) -> list[dict]:
    header, *lines = read_file_lines(content)
    return [
        dict(zip(header.split(","), fields))
        for fields in csv.reader(line for line in lines if line)
    ]


def typed(value: str | None, dtype: str):
    try:
        if not value or dtype == "string":
            return value or None
        if dtype == "timestamp_ntz":
            return (
                datetime.strptime(value.replace("T", " "), "%Y-%m-%d %H:%M:%S")
                if len(value) == 19
                else None
            )
        number = Fraction(value) if "/" not in value else Fraction("")
    except ValueError:
        return None
    return (
        float(number)
        if dtype == "double"
        else int(number) if number.denominator == 1 else None
    )


def parse_reports(files: list[dict]) -> list[dict]:
    rows = []
    for file in files:
        if (file_format := detect_file_format(file["content"])) in (
            "canonical",
            "legacy",
        ):
            metadata = {
                "path": file["path"],
                "date": date.fromisoformat(file["path"][-18:-8]),
            }
            for record in read_file_records(file["content"]):
                values = {
                    name: typed(
                        record.get(legacy_name if file_format == "legacy" else name),
                        dtype,
                    )
                    for name, legacy_name, dtype in PING_FIELDS
                }
                rows.append(metadata | values)
    return rows


class Shape:
    """A GeoJSON geometry represented as paths and polygons."""

    def __init__(self, geometry: dict | None):
        geom_type, coords = (
            (geometry["type"], geometry["coordinates"])
            if geometry
            else ("MultiPolygon", [])
        )
        self.polygons = {"Polygon": [coords], "MultiPolygon": coords}.get(geom_type, [])
        if geom_type.endswith("Point"):
            self.paths = [
                [point] for point in (coords if geom_type == "MultiPoint" else [coords])
            ]
        else:
            rings = [ring for polygon in self.polygons for ring in polygon]
            self.paths = {"LineString": [coords], "MultiLineString": coords}.get(
                geom_type, rings
            )
        self.positions = [position for path in self.paths for position in path]
        self.edges = [
            edge
            for path in self.paths
            for edge in pairwise(path * 2 if len(path) == 1 else path)
        ]
        self.extent = extent(self.positions) if self.positions else (None,) * 4

    @classmethod
    def of_ring(cls, vertices) -> "Shape":
        return cls({"type": "Polygon", "coordinates": [[*vertices, vertices[0]]]})

    def near(self, bbox, margin: float = 0.0) -> bool:
        if not self.positions:
            return False
        west, south, east, north = self.extent
        return (
            west - margin <= bbox[2]
            and east + margin >= bbox[0]
            and south - margin <= bbox[3]
            and north + margin >= bbox[1]
        )

    def holds(self, point) -> bool:
        if not self.polygons or not self.near((*point, *point)):
            return False
        if any(
            _point_in_ring(exterior, point)
            and not any(_point_in_ring(hole, point) for hole in holes)
            for exterior, *holes in self.polygons
        ):
            return True
        return any(
            _cross_product(a, b, point) == 0 and _in_segment_bbox(a, b, point)
            for a, b in self.edges
        )

    def distance(self, other: "Shape", max_distance: float) -> float | None:
        """Return the distance to another shape, or None if it exceeds ``max_distance``."""
        if not other.near(self.extent, max_distance):
            return None
        if other.holds(self.positions[0]) or any(
            self.holds(path[0]) for path in other.paths
        ):
            return 0.0
        candidate_edges = [
            edge for edge in other.edges if self.near(extent(edge), max_distance)
        ]
        min_distance = min(
            (
                _edge_distance(*edge, *other_edge)
                for edge in self.edges
                for other_edge in candidate_edges
            ),
            default=math.inf,
        )
        return min_distance if min_distance <= max_distance else None

    def area_in(self, bbox) -> float:
        """Compute the area inside ``bbox`` by integrating along the boundary with latitudes clamped to the box."""
        signed_rings = (
            (ring, -1 if ring_index else 1)
            for polygon in self.polygons
            for ring_index, ring in enumerate(polygon)
        )
        return sum(
            sign
            * abs(sum(_clipped_area_under_edge(a, b, bbox) for a, b in pairwise(ring)))
            for ring, sign in signed_rings
        )


def extent(positions) -> tuple:
    lons = [p[0] for p in positions]
    lats = [p[1] for p in positions]
    return float(min(lons)), float(min(lats)), float(max(lons)), float(max(lats))


def _cross_product(a, b, p) -> float:
    return (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])


def _in_segment_bbox(a, b, p) -> bool:
    return all(min(a[k], b[k]) <= p[k] <= max(a[k], b[k]) for k in (0, 1))


def _point_in_ring(ring, p) -> bool:
    upward_crossings = sum(
        a[1] <= p[1] < b[1] and _cross_product(a, b, p) > 0 for a, b in pairwise(ring)
    )
    return upward_crossings != sum(
        b[1] <= p[1] < a[1] and _cross_product(a, b, p) < 0 for a, b in pairwise(ring)
    )


def _point_to_edge_distance(a, b, p) -> float:
    a, b, p = complex(*a), complex(*b), complex(*p)
    projection = min(max(((p - a) / (b - a)).real, 0), 1) if a != b else 0
    return abs(a + projection * (b - a) - p)


def _edge_distance(a, b, c, d) -> float:
    endpoint_cases = ((a, b, c), (a, b, d), (c, d, a), (c, d, b))
    crosses = (
        _cross_product(a, b, c) * _cross_product(a, b, d) < 0
        and _cross_product(c, d, a) * _cross_product(c, d, b) < 0
    )
    if crosses or any(
        _cross_product(*case) == 0 and _in_segment_bbox(*case)
        for case in endpoint_cases
    ):
        return 0.0
    return min(_point_to_edge_distance(*case) for case in endpoint_cases)


def _clipped_area_under_edge(a, b, bbox) -> float:
    west, south, east, north = bbox
    breakpoints = {0.0, 1.0}
    for axis, bound in ((0, west), (1, south), (0, east), (1, north)):
        if (a[axis] - bound) * (b[axis] - bound) < 0:
            breakpoints.add((bound - a[axis]) / (b[axis] - a[axis]))
    points = [
        (
            min(max(a[0] + t * (b[0] - a[0]), west), east),
            min(max(a[1] + t * (b[1] - a[1]), south), north) - south,
        )
        for t in sorted(breakpoints)
    ]
    return sum((q[0] - p[0]) * (p[1] + q[1]) / 2 for p, q in pairwise(points))


def chart_features(files: list[dict], *layers: str) -> list[dict]:
    features = []
    for file in files:
        try:
            raw_features = json.loads(file["geojson"])["features"]
        except (ValueError, KeyError, TypeError):
            continue
        if isinstance(raw_features, list) and (not layers or file["layer"] in layers):
            for index, feature in enumerate(raw_features):
                geometry, properties = (
                    (feature or {}).get(key) for key in ("geometry", "properties")
                )
                feature_id = {"file_id": file["file_id"], "feature_index": index}
                features.append(
                    {
                        "id": feature_id,
                        "layer": file["layer"],
                        "type": geometry and geometry["type"],
                    }
                    | {"shape": Shape(geometry), "properties": properties or {}}
                )
    return features


def neighbours_by_shared_corners(rings: dict) -> dict:
    """Build an adjacency map in which cells are neighbours if they share at least two vertices."""
    cells_by_vertex = {}
    for cell, ring in rings.items():
        for lon, lat in ring:
            cells_by_vertex.setdefault((round(lon, 7), round(lat, 7)), []).append(cell)
    candidates_by_cell = {cell: [] for cell in rings}
    for cells in cells_by_vertex.values():
        for cell in cells:
            candidates_by_cell[cell] += cells
    return {
        cell: {
            other
            for other in candidates
            if other != cell and candidates.count(other) >= 2
        }
        for cell, candidates in candidates_by_cell.items()
    }


def bfs_distances(start: int, allowed: set, neighbours: dict) -> dict:
    distances, queue = {start: 0}, deque([start])
    while queue:
        cell = queue.popleft()
        for neighbour in (neighbours[cell] & allowed) - distances.keys():
            distances[neighbour] = distances[cell] + 1
            queue.append(neighbour)
    return distances
