"""Repair polygons whose rings were clipped individually to a bounding box. Runs on the executors.

Clipping leaves the parts of a concave ring connected by degenerate edges along the box boundary, and
clipped holes overlapping the exterior ring. In both cases the same boundary segment is traversed
once in each direction, so the opposing edges cancel out.
"""

import cmath
import sys
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Ring = list[tuple[float, float]]


def mend(features: pa.Array, boxes: pa.Array) -> pa.Array:
    """Repair each feature's clipped polygons using its bounding box and return them as GeoJSON coordinates."""
    repaired = [
        [polygon for rings in polygons for polygon in _build_polygons(rings, box)]
        for polygons, box in zip(features.to_pylist(), boxes.to_pylist())
    ]
    return pa.array(repaired, pa.list_(pa.list_(pa.list_(pa.list_(pa.float64())))))


def _build_polygons(rings: list[Ring], box: list[float]) -> list[list[Ring]]:
    closed_rings = [[*map(tuple, ring + ring[:1])] for ring in rings]
    # Orient the exterior counter-clockwise and holes clockwise so the interior is always on the left.
    oriented_rings = [
        ring if (_twice_signed_area(ring) > 0) == (index == 0) else ring[::-1]
        for index, ring in enumerate(closed_rings)
    ]
    simple_rings = list(_trace_simple_rings(_build_edge_adjacency(oriented_rings, box)))
    holes = [ring for ring in simple_rings if _twice_signed_area(ring) < 0]
    return [
        [ring, *(hole for hole in holes if _contains_hole(ring, hole))]
        for ring in simple_rings
        if _twice_signed_area(ring) > 0
    ]


def _build_edge_adjacency(
    rings: list[Ring], box: list[float]
) -> dict[tuple, list[tuple]]:
    """Build a directed adjacency list, splitting box-boundary edges at each vertex and cancelling opposing edges."""
    vertices = sorted({vertex for ring in rings for vertex in ring})
    sides = [
        (axis, bound, [v for v in vertices if v[axis] == bound])
        for axis, bound in zip((0, 1, 0, 1), box)
    ]
    adjacency = defaultdict(list)
    for start, end in (
        edge for ring in rings for edge in pairwise(ring) if edge[0] != edge[1]
    ):
        edge_vertices = [start, end]
        for axis, bound, side_vertices in sides:
            if start[axis] == end[axis] == bound:
                first, last = sorted(
                    bisect_left(side_vertices, vertex) for vertex in (start, end)
                )
                edge_vertices = sorted(
                    side_vertices[first : last + 1], reverse=start > end
                )
        for a, b in pairwise(edge_vertices):
            if a in adjacency[b]:
                adjacency[b].remove(a)
            else:
                adjacency[a].append(b)
    return adjacency


def _trace_simple_rings(adjacency: dict[tuple, list[tuple]]) -> Iterator[Ring]:
    """Trace the edges into simple (non-self-touching) rings, taking the leftmost turn at each junction."""
    for start in list(adjacency):
        path, index_by_vertex, heading = [start], {start: 0}, 1 + 0j
        while successors := adjacency[path[-1]]:
            current = complex(*path[-1])
            next_vertex = max(
                successors,
                key=lambda vertex: cmath.phase((complex(*vertex) - current) / heading),
            )
            successors.remove(next_vertex)
            heading = complex(*next_vertex) - current
            path.append(next_vertex)
            if (
                cycle_start := index_by_vertex.setdefault(next_vertex, len(path) - 1)
            ) < len(path) - 1:
                yield path[cycle_start:]
                path = path[: cycle_start + 1]
                index_by_vertex = {vertex: index for index, vertex in enumerate(path)}


def _twice_signed_area(ring: Ring) -> float:
    """Return twice the signed area, positive for a counter-clockwise ring."""
    return sum(
        (a[0] - b[0]) * (a[1] + b[1] - 2 * ring[0][1]) for a, b in pairwise(ring)
    )


def _contains_hole(ring: Ring, hole: Ring) -> bool:
    x, y = ((a + b) / 2 for a, b in zip(hole[0], hole[1]))
    crossing_edges = (
        edge for edge in pairwise(ring) if (edge[0][1] <= y) != (edge[1][1] <= y)
    )
    return (
        sum(
            x < a[0] + (y - a[1]) * (b[0] - a[0]) / (b[1] - a[1])
            for a, b in crossing_edges
        )
        % 2
        == 1
    )
