"""SQL expressions for planar geometry in longitude/latitude coordinates.

A path is an ``array<struct<lon, lat>>``, an edge is a ``struct<x1, y1, x2, y2>``, and a point is a
zero-length edge.
"""

from wakemap.functions.literals import double, number

Box = tuple[float, float, float, float]


def in_box(x: str, y: str, box: Box) -> str:
    """Test whether a point lies in the bounding box, including its boundary."""
    return extent_intersects_box(x, y, x, y, box)


def extent_intersects_box(
    west: str, south: str, east: str, north: str, box: Box
) -> str:
    """Test whether an extent overlaps or touches the bounding box."""
    min_x, min_y, max_x, max_y = map(number, box)
    return f"({east} >= {min_x} AND {west} <= {max_x} AND {north} >= {min_y} AND {south} <= {max_y})"


def extent(path: str) -> list[str]:
    """Return a path's bounding box as the columns ``min_lon``, ``min_lat``, ``max_lon`` and ``max_lat``."""
    return [
        f"array_{bound}({path}.{axis}) AS {bound}_{axis}"
        for bound in ("min", "max")
        for axis in ("lon", "lat")
    ]


def close_ring(ring: str) -> str:
    """Close an open ring by appending its first vertex."""
    return f"concat({ring}, slice({ring}, 1, 1))"


def spans_antimeridian(ring: str) -> str:
    """Test whether a ring crosses the antimeridian. Only valid for small rings."""
    return f"array_max({ring}.lon) - array_min({ring}.lon) > 180"


def unwrap_longitudes(ring: str, side: str) -> str:
    """Make a ring contiguous across the antimeridian by extending ``east`` or ``west`` longitudes past 180 degrees."""
    unwrapped_lon = {
        "east": "if(p.lon < 0, p.lon + 360, p.lon)",
        "west": "if(p.lon > 0, p.lon - 360, p.lon)",
    }[side]
    return f"transform({ring}, p -> struct({unwrapped_lon} AS lon, p.lat AS lat))"


def edges_between(starts: str, ends: str) -> str:
    """Return the edges connecting corresponding vertices of two paths."""
    # Coordinates are never null. Making them non-nullable halves the generated code of every expression over edges.
    edge = "struct(nvl(a.lon, 0D) AS x1, nvl(a.lat, 0D) AS y1, nvl(b.lon, 0D) AS x2, nvl(b.lat, 0D) AS y2)"
    return f"zip_with({starts}, {ends}, (a, b) -> {edge})"


def path_edges(path: str) -> str:
    """Return the edges between consecutive vertices."""
    num_edges = f"greatest(size({path}) - 1, 0)"
    return edges_between(
        f"slice({path}, 1, {num_edges})", f"slice({path}, 2, {num_edges})"
    )


def ring_edges(ring: str) -> str:
    """Return the edges of an open ring, including the closing edge."""
    return edges_between(
        ring, f"concat(slice({ring}, 2, size({ring})), slice({ring}, 1, 1))"
    )


def signed_area(ring: str) -> str:
    """Return the signed area of a closed ring of GeoJSON positions, negative for clockwise winding.

    Latitudes are measured relative to the first vertex to preserve precision for small shapes.
    """
    trapezoid = (
        f"(p[0] - {ring}[k + 1][0]) * (p[1] + {ring}[k + 1][1] - 2 * {ring}[0][1])"
    )
    return f"aggregate(transform(slice({ring}, 1, size({ring}) - 1), (p, k) -> {trapezoid}), 0D, (a, b) -> a + b) / 2"


def _cross_product(edge: str, x: str, y: str) -> str:
    """Return the cross product: positive if the point is left of the edge, negative if right, 0 if collinear."""
    return f"(({edge}.x2 - {edge}.x1) * ({y} - {edge}.y1) - ({edge}.y2 - {edge}.y1) * ({x} - {edge}.x1))"


def edge_intersects_extent(
    edge: str, west: str, south: str, east: str, north: str
) -> str:
    """Test whether the edge's bounding box overlaps or touches the given extent."""
    return (
        f"(greatest({edge}.x1, {edge}.x2) >= {west} AND least({edge}.x1, {edge}.x2) <= {east}"
        f" AND greatest({edge}.y1, {edge}.y2) >= {south} AND least({edge}.y1, {edge}.y2) <= {north})"
    )


def on_edge(edge: str, x: str, y: str) -> str:
    """Test whether the point lies on the edge."""
    return f"({_cross_product(edge, x, y)} = 0 AND {edge_intersects_extent(edge, x, y, x, y)})"


def crosses_eastward_ray(edge: str, x: str, y: str) -> str:
    """Test whether the edge crosses a ray cast due east from the point. An odd crossing count means inside."""
    spans_y = f"({edge}.y1 <= {y}) != ({edge}.y2 <= {y})"
    return (
        f"({spans_y} AND ({_cross_product(edge, x, y)} > 0) = ({edge}.y2 > {edge}.y1))"
    )


def edges_intersect(a: str, b: str) -> str:
    """Test whether two edges share at least one point."""

    def straddles(line: str, edge: str) -> str:
        return (
            " * ".join(
                f"sign({_cross_product(line, f'{edge}.x{end}', f'{edge}.y{end}')})"
                for end in "12"
            )
            + " <= 0"
        )

    bounds = (
        f"{func}({b}.{axis}1, {b}.{axis}2)"
        for func in ("least", "greatest")
        for axis in "xy"
    )
    return f"({edge_intersects_extent(a, *bounds)} AND {straddles(a, b)} AND {straddles(b, a)})"


def _distance_to_point(edge: str, x: str, y: str) -> str:
    dx = f"({edge}.x2 - {edge}.x1)"
    dy = f"({edge}.y2 - {edge}.y1)"
    px = f"({x} - {edge}.x1)"
    py = f"({y} - {edge}.y1)"
    return f"""CASE
        WHEN {px} * {dx} + {py} * {dy} <= 0 THEN hypot({px}, {py})
        WHEN ({x} - {edge}.x2) * {dx} + ({y} - {edge}.y2) * {dy} >= 0 THEN hypot({x} - {edge}.x2, {y} - {edge}.y2)
        ELSE abs({_cross_product(edge, x, y)}) / hypot({dx}, {dy}) END"""


def edge_distance(a: str, b: str) -> str:
    """Return the shortest distance between two edges."""
    distances = (
        _distance_to_point(p, f"{q}.x{end}", f"{q}.y{end}")
        for p, q in ((a, b), (b, a))
        for end in "12"
    )
    return f"if({edges_intersect(a, b)}, 0D, least({', '.join(distances)}))"


def clip_ring(ring: str, axis: str, operator: str, limit: str) -> str:
    """Clip an open ring to one side of a meridian or parallel (one Sutherland-Hodgman pass).

    ``axis`` is ``x`` or ``y``. A vertex is retained if its coordinate satisfies ``operator`` against ``limit``.
    """
    other_axis = "y" if axis == "x" else "x"
    slope = f"(e.{other_axis}2 - e.{other_axis}1) / (e.{axis}2 - e.{axis}1)"
    interpolated = f"if(e.{axis}2 = {limit}, e.{other_axis}2, e.{other_axis}1 + ({limit} - e.{axis}1) * {slope})"
    intersection = {axis: limit, other_axis: interpolated}
    start_inside, end_inside = (f"(e.{axis}{end} {operator} {limit})" for end in "12")
    return f"""array_compact(flatten(transform({ring_edges(ring)}, e -> array(
        if({start_inside}, struct(e.x1 AS lon, e.y1 AS lat), NULL),
        if({start_inside} != {end_inside}, struct({intersection["x"]} AS lon, {intersection["y"]} AS lat), NULL)))))"""


def tile(coordinate: str, tile_size: float) -> str:
    """Return the index of the tile containing a coordinate."""
    return f"floor(({coordinate}) / {double(tile_size)})"
