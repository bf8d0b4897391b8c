"""Clip polygons to region bounding boxes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, broadcast, expr

from wakemap.execution import create_local_df
from wakemap.functions import planar
from wakemap.operators import ring_mending
from wakemap.operators.charts import FEATURE_KEY, IS_POLYGON
from wakemap.operators.scope import assign_intersecting_regions
from wakemap.settings import Region
from wakemap.sources import geojson

_BOX_COLUMNS = ("west", "south", "east", "north")
_OUTSIDE_BOX_CONDITIONS = ("lon < west", "lat < south", "lon > east", "lat > north")


def clip_polygons(features_df: DataFrame, regions: Sequence[Region]) -> DataFrame:
    """Intersect polygon features with each ``region``'s bounding box, returning ``area_deg2`` and GeoJSON ``geometry``.

    If a feature only touches the box, the geometry is the points or lines of contact. Only polygons that cross
    the box boundary are clipped and repaired; those fully inside are just reoriented to GeoJSON winding order.
    """
    df = _with_region_boxes(features_df.filter(IS_POLYGON), regions)
    is_inside = "forall(get(rings, 0), p -> p.lon BETWEEN west AND east AND p.lat BETWEEN south AND north)"
    is_outside = " OR ".join(
        f"forall(get(rings, 0), p -> p.{condition})"
        for condition in _OUTSIDE_BOX_CONDITIONS
    )
    crossing_expr = f"filter(parts, rings -> NOT ({is_inside} OR {is_outside}))"
    df = df.selectExpr(
        "*", _transform_rings_expr(crossing_expr, "slice(ring, 2, size(ring))")
    )
    for axis, comparison_op, bound_col in zip(
        "xyxy", (">=", ">=", "<=", "<="), _BOX_COLUMNS
    ):
        df = df.selectExpr(
            "* EXCEPT (cut)",
            _transform_rings_expr(
                "cut", planar.clip_ring("ring", axis, comparison_op, bound_col)
            ),
        )
    positions_expr = _transform_rings_expr(
        "cut", f"transform(ring, p -> array({_clamp_to_box_expr('p.lon', 'p.lat')}))"
    )
    repair_udf = arrow_udf(ring_mending.mend, "array<array<array<array<double>>>>")
    contained_expr = f"transform(filter(parts, rings -> {is_inside}), rings -> transform(rings, r -> {geojson.coordinates('r')}))"
    orient_ring_lambda = f"(ring, place) -> if(({planar.signed_area('ring')} > 0) = (place = 0), ring, reverse(ring))"
    df = df.withColumn("mended", repair_udf(expr(positions_expr), array(*_BOX_COLUMNS)))
    polygons_expr = f"transform({contained_expr}, rings -> transform(rings, {orient_ring_lambda})) || mended"
    df = df.selectExpr("*", f"explode(array({polygons_expr})) AS polygons")

    lines_expr = "filter(contacts, ends -> size(ends) = 2)"
    geometry_expr = f"""CASE
        WHEN size(polygons) = 1 THEN {geojson.geometry_json_expr("Polygon", "polygons[0]")}
        WHEN size(polygons) > 1 THEN {geojson.geometry_json_expr("MultiPolygon", "polygons")}
        WHEN size({lines_expr}) > 0 THEN {geojson.geometry_json_expr("MultiLineString", lines_expr)}
        WHEN size(contacts) > 0 THEN {geojson.geometry_json_expr("MultiPoint", "array_distinct(flatten(contacts))")} END"""
    area_expr = f"aggregate(flatten(polygons), 0D, (total, ring) -> total + {planar.signed_area('ring')})"
    return (
        df.selectExpr(
            "*",
            f"if(size(polygons) = 0, {_boundary_contacts_expr()}, array()) AS contacts",
        )
        .selectExpr(
            "region",
            *FEATURE_KEY,
            f"{area_expr} AS area_deg2",
            f"explode(array({geometry_expr})) AS geometry",
        )
        .filter("geometry IS NOT NULL")
    )


def _with_region_boxes(features_df: DataFrame, regions: Sequence[Region]) -> DataFrame:
    """Pair each feature with every region whose bounding box intersects its extent, and add the box bounds."""
    schema = "region string, " + ", ".join(
        f"{bound_col} double" for bound_col in _BOX_COLUMNS
    )
    boxes_df = create_local_df(
        features_df.sparkSession,
        [(region.name, *region.box) for region in regions],
        schema,
    )
    extent_expr = f"inline(array(struct({', '.join(planar.extent('positions'))})))"
    flattened_df = features_df.selectExpr("*", "flatten(flatten(parts)) AS positions")
    return assign_intersecting_regions(
        flattened_df.selectExpr(*FEATURE_KEY, "parts", extent_expr), regions
    ).join(broadcast(boxes_df), "region")


def _transform_rings_expr(polygons_expr: str, ring_expr: str) -> str:
    return f"transform({polygons_expr}, rings -> transform(rings, ring -> {ring_expr})) AS cut"


def _clamp_to_box_expr(lon: str, lat: str) -> str:
    return f"least(greatest({lon}, west), east), least(greatest({lat}, south), north)"


def _boundary_contacts_expr() -> str:
    """Build an expression for the contact points of each edge that touches the box without entering it.

    An edge yields one point, or two if it runs along a side. Each is an edge endpoint or a box corner.
    """
    edges_expr = (
        f"flatten(transform(flatten(parts), ring -> {planar.path_edges('ring')}))"
    )
    endpoints = [("e.x1", "e.y1"), ("e.x2", "e.y2")]
    corners = [(x, y) for x in ("west", "east") for y in ("south", "north")]
    candidates = ", ".join(
        f"array({_clamp_to_box_expr(x, y)})" for x, y in (*endpoints, *corners)
    )
    contacts_expr = f"array_distinct(filter(array({candidates}), p -> {planar.on_edge('e', 'p[0]', 'p[1]')}))"
    return f"filter(transform({edges_expr}, e -> {contacts_expr}), found -> size(found) > 0)"
