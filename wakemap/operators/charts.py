"""Chart layer predicates and feature transformations that do not require traffic data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wakemap.functions import planar
from wakemap.functions.literals import is_in
from wakemap.operators.scope import assign_regions
from wakemap.settings import Region

FEATURE_KEY = ("file_id", "feature_index")

IS_ANCHORAGE = is_in("layer", ("anchorage_harbour", "anchorage_approach"))
IS_HARBOR = is_in("layer", ("wharf", "dredged"))
IS_LAND = "layer = 'land'"
IS_PORT = "layer = 'port'"
IS_POLYGON = is_in("geometry_type", ("Polygon", "MultiPolygon"))


def feature_summary(features: DataFrame) -> DataFrame:
    """Return the geometry type, vertex count, extent, name and nominal area of each feature."""
    return features.selectExpr("*", "flatten(flatten(parts)) AS positions").selectExpr(
        *(*FEATURE_KEY, "layer", "geometry_type"),
        "bigint(nvl(array_size(positions), 0)) AS n_positions",
        *planar.extent("positions"),
        "properties['OBJNAM'] AS object_name",
        "try_cast(properties['SHAPE.AREA'] AS double) AS shape_area",
    )


def outer_rings(features: DataFrame) -> DataFrame:
    """Extract the closed outer ``ring`` of each anchorage and land polygon."""
    return (
        features.filter(f"({IS_ANCHORAGE} OR {IS_LAND}) AND {IS_POLYGON}")
        .selectExpr(
            *FEATURE_KEY, "layer", "posexplode(parts) AS (polygon_index, rings)"
        )
        .selectExpr("* EXCEPT (rings)", "get(rings, 0) AS ring")
    )


def exterior_rings(features: DataFrame) -> DataFrame:
    """Explode the outer rings of anchorage and land polygons into one row per vertex."""
    return (
        outer_rings(features)
        .selectExpr("*", "posexplode(ring) AS (vertex_index, position)")
        .selectExpr(
            *FEATURE_KEY,
            "polygon_index",
            "vertex_index",
            "layer",
            "position.lon",
            "position.lat",
        )
    )


def ports_in_regions(features: DataFrame, regions: Sequence[Region]) -> DataFrame:
    """Return the port points within each region's bounding box."""
    id_exprs = (
        f"try_cast(try_cast(properties['{key}'] AS decimal(38, 0)) AS bigint) AS {key.lower()}"
        for key in ("FID", "INDEX_NO", "REGION_NO")
    )
    ports = features.filter(f"{IS_PORT} AND geometry_type = 'Point'").selectExpr(
        *FEATURE_KEY,
        *id_exprs,
        "properties['PORT_NAME'] AS port_name",
        "properties['COUNTRY'] AS country",
        "inline(flatten(flatten(parts)))",
    )
    return assign_regions(ports, regions, "lon", "lat")
