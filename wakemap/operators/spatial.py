"""Exact spatial joins implemented as equi-joins on square tiles.

Features are tiled so that each tile stores only the edges that intersect it, plus the ray-casting
parity needed for point-in-polygon tests. Each probe is then tested against a few edges instead of a
whole coastline, interior tiles need no geometry, and neither side of the join has to fit in memory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wakemap.execution import join_lookup, materialize, sql
from wakemap.functions import planar
from wakemap.functions.literals import any_of, double
from wakemap.operators.charts import IS_POLYGON
from wakemap.operators.hexshapes import with_boundary
from wakemap.operators.scope import covering_boxes

# In degrees. Affects performance only; about 5 km works well for both coastlines and hexagons.
TILE_SIZE = 0.05
SHAPE_ID = "unhex(sha2(concat(layer, geometry), 256)) AS shape_id"
WORLD_DEGREES = 360

_TILE_KEY = ["tile_x", "tile_y"]
_SHAPE_COLUMNS = ("shape_id", "layer", "copies")
# Edges are padded by this tolerance so floating-point error cannot drop one from a tile it touches.
_PAD = double(1e-9)


def filter_intersecting_boxes(
    features: DataFrame, boxes: Sequence[planar.Box]
) -> DataFrame:
    """Keep features whose extent intersects any box. Charts are global, while a study covers a small area."""
    extent = f"explode(array(struct({', '.join(planar.extent('flatten(flatten(parts))'))}))) AS extent"
    bounds = [
        f"extent.{bound}" for bound in ("min_lon", "min_lat", "max_lon", "max_lat")
    ]
    intersects_any_box = any_of(
        planar.extent_intersects_box(*bounds, box) for box in boxes
    )
    return features.selectExpr("*", extent).filter(intersects_any_box).drop("extent")


def _deduplicate_shapes(features: DataFrame) -> DataFrame:
    """Deduplicate features repeated across overlapping chart files to avoid join fan-out."""
    return features.groupBy(*sql(SHAPE_ID, "layer", "geometry_type")).agg(
        *sql("count(*) AS copies", "first(parts) AS parts")
    )


def tile_features(features: DataFrame, size: float = TILE_SIZE) -> DataFrame:
    """Return one row per layer, distinct shape and intersecting tile, with the shape's count in ``copies``.

    ``edges`` holds the shape's edges within the tile. ``odd_east`` is true if an odd number of the
    polygon's edges cross the tile's southern parallel to its east. ``flips`` holds the latitudes
    within the tile at which that parity changes, which can only be at an endpoint of one of ``edges``.
    """
    path_edges = f"if(geometry_type LIKE '%Point', {planar.edges_between('path', 'path')}, {planar.path_edges('path')})"
    min_tile_y, max_tile_y = (
        planar.tile(f"{func}(edge.y1, edge.y2)", size) for func in ("least", "greatest")
    )

    def longitude_at(latitude: str, horizontal_fallback: str) -> str:
        fraction = (
            f"least(greatest(({latitude} - edge.y1) / (edge.y2 - edge.y1), 0D), 1D)"
        )
        return f"if(edge.y1 = edge.y2, {horizontal_fallback}, edge.x1 + {fraction} * (edge.x2 - edge.x1))"

    lon_at_south = longitude_at(f"tile_y * {double(size)} - {_PAD}", "edge.x1")
    lon_at_north = longitude_at(f"(tile_y + 1) * {double(size)} + {_PAD}", "edge.x2")
    # Each collected list holds edges from a single feature, so it is bounded by that feature's row size.
    boundary_tiles = (
        _deduplicate_shapes(features)
        .selectExpr(
            *_SHAPE_COLUMNS,
            f"{IS_POLYGON} AS filled",
            "geometry_type",
            "explode(flatten(parts)) AS path",
        )
        .selectExpr(*_SHAPE_COLUMNS, "filled", f"explode({path_edges}) AS edge")
        .selectExpr("*", f"explode(sequence({min_tile_y}, {max_tile_y})) AS tile_y")
        .selectExpr(
            "*",
            f"{planar.tile(f'least({lon_at_south}, {lon_at_north}) - {_PAD}', size)} AS first_x",
            f"{planar.tile(f'greatest({lon_at_south}, {lon_at_north}) + {_PAD}', size)} AS last_x",
        )
        .selectExpr("*", "explode(sequence(first_x, last_x)) AS tile_x")
        .repartition("shape_id", "tile_y")
        .groupBy(*_SHAPE_COLUMNS, "filled", *_TILE_KEY)
        .agg(
            *sql(
                "collect_list(edge) AS edges",
                f"count_if(tile_x = first_x AND {min_tile_y} < tile_y) AS from_south",
            )
        )
    )

    westward_window = "PARTITION BY shape_id, tile_y ORDER BY tile_x DESC"
    east_crossings = f"sum(from_south) OVER ({westward_window} ROWS UNBOUNDED PRECEDING) - from_south"

    def parity_flips_expr(x: str, y: str) -> str:
        tile_x = planar.tile(f"e.{x}", size)
        tile_y = planar.tile(f"e.{y}", size)
        return f"filter(edges, e -> {tile_x} > tile_x AND {tile_y} = tile_y).{y}"

    return (
        boundary_tiles.selectExpr(
            "*",
            f"filled AND ({east_crossings}) % 2 = 1 AS odd_east",
            f"lag(tile_x) OVER ({westward_window}) AS next_x",
        )
        .selectExpr(
            "*",
            "explode(sequence(0L, if(odd_east, next_x - tile_x - 1, 0L))) AS inland",
        )
        .selectExpr(
            *(
                *_SHAPE_COLUMNS,
                "filled",
                "odd_east",
                "tile_x + inland AS tile_x",
                "tile_y",
            ),
            "if(inland = 0, edges, array()) AS edges",
            f"if(inland = 0, concat({parity_flips_expr('x1', 'y1')}, {parity_flips_expr('x2', 'y2')}), array()) AS flips",
        )
    )


def _covers_point_expr(x: str, y: str) -> str:
    """Build a predicate for whether a :func:`tile_features` polygon covers a point in its tile, boundary included."""
    crossings = f"size(filter(edges, e -> {planar.crosses_eastward_ray('e', x, y)}))"
    is_inside = f"odd_east != (({crossings} + size(filter(flips, flip -> flip <= {y}))) % 2 = 1)"
    return f"(filled AND (size(edges) = 0 OR {is_inside} OR exists(edges, e -> {planar.on_edge('e', x, y)})))"


def points_in_polygons(
    points: DataFrame, features: DataFrame, lon: str, lat: str, size: float = TILE_SIZE
) -> DataFrame:
    """Return one row per point and distinct polygon covering it, with the polygon's :data:`SHAPE_ID`.

    Points on a boundary match; points in a hole do not. The points are not shuffled as long as the
    tiles are small enough to broadcast.
    """
    probes = points.selectExpr(
        "*",
        f"{planar.tile(lon, size)} AS tile_x",
        f"{planar.tile(lat, size)} AS tile_y",
    )
    tiles = tile_features(features.filter(IS_POLYGON), size)
    candidates = join_lookup(probes, tiles, _TILE_KEY, weight="2 + size(edges) / 2")
    return candidates.filter(_covers_point_expr(lon, lat)).select(
        "shape_id", *points.columns
    )


def footprint_distances(
    cells: DataFrame, features: DataFrame, max_distance: float, size: float = TILE_SIZE
) -> DataFrame:
    """Compute the planar ``distance`` from each cell's hexagon to every distinct shape within ``max_distance`` degrees.

    The distance is 0 if they intersect: their edges touch, the hexagon contains an edge of the shape,
    or the shape contains the hexagon. Rows include ``cell``, ``shape_id``, ``layer`` and ``copies``.
    """
    # A hexagon that spans the antimeridian is tested twice, unwrapped once to each side.
    unwrapped = f"array({planar.unwrap_longitudes('ring', 'east')}, {planar.unwrap_longitudes('ring', 'west')})"
    rings = f"if({planar.spans_antimeridian('ring')}, {unwrapped}, array(ring))"
    buffer = f"({double(max_distance)} + {_PAD})"
    search_bounds = (
        f"min_lon - {buffer}",
        f"min_lat - {buffer}",
        f"max_lon + {buffer}",
        f"max_lat + {buffer}",
    )
    west, south, east, north = (planar.tile(bound, size) for bound in search_bounds)
    hexagons = materialize(
        with_boundary(cells.select("cell"))
        .selectExpr("cell", f"explode({rings}) AS ring")
        .selectExpr(
            "cell",
            "ring[0] AS corner",
            f"{planar.ring_edges('ring')} AS sides",
            *planar.extent("ring"),
        )
    )
    features = filter_intersecting_boxes(
        features, covering_boxes(hexagons, *search_bounds, WORLD_DEGREES)
    )
    tile_columns = hexagons.selectExpr(
        "*", f"explode(sequence({west}, {east})) AS tile_x"
    )
    footprints = tile_columns.selectExpr(
        "*", f"explode(sequence({south}, {north})) AS tile_y"
    )

    corner_in_tile = f"{planar.tile('corner.lon', size)} = tile_x AND {planar.tile('corner.lat', size)} = tile_y"
    in_hexagon = f"size(filter(sides, s -> {planar.crosses_eastward_ray('s', 'e.x1', 'e.y1')})) % 2 = 1"
    # If one shape contains the other, substitute a hexagon side for the feature's edges to get distance 0.
    hexagon_side = "slice(sides, 1, 1)"
    return (
        footprints.join(tile_features(features, size), _TILE_KEY)
        .selectExpr(
            *("cell", *_SHAPE_COLUMNS, "sides"),
            f"{corner_in_tile} AND {_covers_point_expr('corner.lon', 'corner.lat')} AS covered",
            f"filter(edges, e -> {planar.edge_intersects_extent('e', *search_bounds)}) AS nearby",
        )
        .selectExpr(
            "*",
            f"explode(if(covered OR exists(nearby, e -> {in_hexagon}), {hexagon_side}, nearby)) AS edge",
        )
        .selectExpr("*", "explode(sides) AS side")
        .selectExpr(
            "cell",
            *_SHAPE_COLUMNS,
            f"{planar.edge_distance('side', 'edge')} AS distance",
        )
        .groupBy("cell", *_SHAPE_COLUMNS)
        .agg(*sql("min(distance) AS distance"))
        .filter(f"distance <= {double(max_distance)}")
    )
