"""Tables for map rendering: coloured cell layers and overview map geometries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from wakemap.execution import sql, union
from wakemap.functions import colors, planar
from wakemap.functions.literals import text
from wakemap.functions.numeric import round_half_up
from wakemap.operators import charts
from wakemap.operators.classify import ANCHORED, HARBOR, IS_ACTIVE, IS_COMMERCIAL, LANE
from wakemap.operators.hexshapes import with_boundary
from wakemap.operators.scope import REGION_WINDOW, assign_intersecting_regions
from wakemap.settings import Region
from wakemap.sources import geojson

LAYERS = ("classification", "commercial_density", "all_traffic_density", "median_speed")
# RGB colour for each class.
CLASS_COLORS = {LANE: (86, 180, 233), ANCHORED: (213, 94, 0), HARBOR: (240, 228, 66)}
# Upper bound of the speed colour ramp, in knots.
TOP_SPEED = 15


def map_layers(cells_df: DataFrame, classified_df: DataFrame) -> DataFrame:
    """Build the four map layers for each region and window, with one coloured row per layer and cell.

    Density is log-scaled so that a single high-traffic cell does not dominate the colour scale.
    """
    shared_cols = (*REGION_WINDOW, "cell_hex", "vessels", "pings", "median_sog")
    commercial_df = classified_df.filter(f"{IS_COMMERCIAL} AND {IS_ACTIVE}").selectExpr(
        *shared_cols,
        "stack(2, 'classification', label, false, 'commercial_density', NULL, true) AS (layer, label, dense)",
    )
    all_traffic_df = cells_df.selectExpr(
        *shared_cols,
        "stack(2, 'all_traffic_density', true, 'median_speed', false) AS (layer, dense)",
    )
    layers_df = union(commercial_df, all_traffic_df)
    # Safe to broadcast: only two rows per configured region and window.
    legends_df = (
        layers_df.filter("dense")
        .groupBy(*REGION_WINDOW, "layer")
        .agg(*sql("max(vessels) AS legend_max"))
    )

    ramp_position = f"""CASE WHEN dense THEN ln(1 + vessels) / ln(1 + legend_max)
        WHEN label IS NULL THEN least(median_sog, {TOP_SPEED}) / {TOP_SPEED} END"""
    channel_exprs = []
    for index, (channel, ramp_expr) in enumerate(
        zip("rgb", colors.interpolate_color("t"))
    ):
        when_clauses = " ".join(
            f"WHEN {text(label)} THEN {color[index]}"
            for label, color in CLASS_COLORS.items()
        )
        channel_exprs.append(
            f"CASE label {when_clauses} ELSE {ramp_expr} END AS {channel}"
        )
    return (
        layers_df.join(broadcast(legends_df), [*REGION_WINDOW, "layer"], "left")
        .selectExpr(
            *(*REGION_WINDOW, "layer", "cell_hex", "label", "vessels", "pings"),
            f"{round_half_up('median_sog', 1)} AS med_sog",
            "legend_max",
            f"{ramp_position} AS t",
        )
        .selectExpr("*", *channel_exprs)
    )


def overview_shapes(
    classified_df: DataFrame, features_df: DataFrame, regions: Sequence[Region]
) -> DataFrame:
    """Return one window's classified commercial hexagons with the surrounding land and anchorage outlines.

    The output columns are ``region``, ``kind``, ``shape_id``, ``label`` and the GeoJSON ``geometry``.
    """
    hexagons_df = with_boundary(
        classified_df.filter(f"{IS_COMMERCIAL} AND {IS_ACTIVE}")
    ).selectExpr(
        "region",
        "'cell' AS kind",
        "cell_hex AS shape_id",
        "label",
        f"{planar.close_ring('ring')} AS ring",
    )
    rings_df = charts.outer_rings(features_df).selectExpr("*", *planar.extent("ring"))
    outlines_df = assign_intersecting_regions(rings_df, regions).selectExpr(
        "region",
        f"if({charts.IS_LAND}, 'land', 'anchorage') AS kind",
        "concat_ws('/', file_id, feature_index, polygon_index) AS shape_id",
        "ring",
    )
    geometry_expr = geojson.geometry_json_expr(
        "Polygon", f"array({geojson.coordinates('ring')})"
    )
    return union(hexagons_df, outlines_df).selectExpr(
        "* EXCEPT (ring)", f"{geometry_expr} AS geometry"
    )
