"""Cell centres and boundaries, computed once per cell after aggregation."""

from pyspark.sql import DataFrame

from wakemap.functions import cells, planar
from wakemap.operators.grid import CELL_HEX


def distinct_cells(df: DataFrame) -> DataFrame:
    """Return the distinct values of ``cell``."""
    return df.select("cell").distinct()


def with_centre(df: DataFrame, cell_col: str = "cell") -> DataFrame:
    """Add the ``lon`` and ``lat`` of each cell's centre."""
    # Use a generator so the expression is evaluated once, regardless of downstream references.
    return df.selectExpr("*", f"inline(array({cells.centre(cell_col)}))")


def with_boundary(df: DataFrame, cell_col: str = "cell") -> DataFrame:
    """Add each cell's boundary vertices as an unclosed ``ring``."""
    return df.selectExpr("*", f"explode(array({cells.boundary(cell_col)})) AS ring")


def cell_centroids(df: DataFrame) -> DataFrame:
    """Return the hex id, resolution and centre of each distinct cell."""
    return with_centre(distinct_cells(df)).selectExpr(
        "cell",
        CELL_HEX,
        f"{cells.resolution('cell')} AS resolution",
        "lat",
        "lon AS lng",
    )


def cell_footprints(df: DataFrame) -> DataFrame:
    """Return the vertices of each distinct cell, numbered counter-clockwise from the northernmost."""
    northernmost_index = "array_min(transform(ring, (p, place) -> struct(-p.lat AS depth, p.lon AS lon, place))).place"
    return (
        with_boundary(distinct_cells(df))
        .selectExpr(
            "cell", "ring", "size(ring) AS corners", f"{northernmost_index} AS first"
        )
        .selectExpr("cell", "corners", "first", "posexplode(ring) AS (place, position)")
        .selectExpr(
            "cell",
            "pmod(place - first, corners) AS corner",
            "position.lon",
            "position.lat",
        )
    )


def cell_outlines(df: DataFrame, parent_resolution: int) -> DataFrame:
    """Return each distinct cell as a WKT polygon with its parent's hex id, for loading into a GIS.

    Cells crossing the antimeridian are unwrapped past 180 degrees east so they do not render around the globe.
    """
    ring = f"if({planar.spans_antimeridian('ring')}, {planar.unwrap_longitudes('ring', 'east')}, ring)"
    wkt_coords = f"array_join(transform({planar.close_ring(ring)}, p -> concat(p.lon, ' ', p.lat)), ', ')"
    return with_boundary(distinct_cells(df)).selectExpr(
        "cell",
        CELL_HEX,
        f"{cells.hex_id(cells.parent('cell', parent_resolution))} AS parent_hex",
        f"concat('POLYGON ((', {wkt_coords}, '))') AS wkt",
    )
