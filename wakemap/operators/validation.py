"""Validate cell labels against nautical charts and categorize anchored cells with no chart match."""

from pyspark.sql import DataFrame

from wakemap.execution import materialize, sql
from wakemap.functions import cells as cell_ids
from wakemap.functions.literals import double
from wakemap.functions.numeric import round_half_up, rounded_mean
from wakemap.functions.reports import STATIONARY_SOG
from wakemap.operators import raster, spatial
from wakemap.operators.charts import FEATURE_KEY, IS_ANCHORAGE, IS_HARBOR, IS_LAND
from wakemap.operators.classify import ANCHORED, filter_commercial_by_label
from wakemap.operators.grid import CELL_KEY, OVERVIEW_RESOLUTION
from wakemap.operators.hexshapes import distinct_cells, with_centre
from wakemap.operators.scope import REGION_WINDOW, covering_boxes

# Distances in planar degrees (0.01 is about 1 km).
HARBOR_BUFFER = 0.008
QUAY_MAX_DISTANCE = 0.01
ANCHORAGE_MAX_DISTANCE = 0.03
# Median speed threshold in knots: vessels swinging at anchor stay below it; drifting vessels do not.
DRIFT_SOG = 0.4
# A cluster is transient below this multiple of the ping threshold, and undeclared below this anchored or moored share.
TRANSIENT_PERSISTENCE = 2
UNDECLARED_SHARE = 0.25

_IS_UNCHARTED = "NOT in_anch AND NOT in_harbor"
# Anchorages are a few kilometres wide, so at this tile size most reports need no geometry test.
_ANCHORAGE_TILE_SIZE = 0.005


def with_chart_matches(
    cells: DataFrame, features: DataFrame, reach: float = HARBOR_BUFFER
) -> DataFrame:
    """Add chart intersection and distance columns; cells that appear in several windows are tested once.

    The whole hexagon is tested, not its centre, because anchorages can be narrower than a cell.
    ``anchorages`` counts intersecting anchorages. ``anchorage_deg``, ``harbor_deg`` and ``land_deg`` are
    the distances to the nearest feature of each type, or null beyond ``reach``.
    """
    layer_filters = {
        "anchorage_deg": IS_ANCHORAGE,
        "harbor_deg": IS_HARBOR,
        "land_deg": IS_LAND,
    }
    matches = (
        spatial.footprint_distances(distinct_cells(cells), features, reach)
        .groupBy("cell")
        .agg(
            *sql(f"sum(if({IS_ANCHORAGE} AND distance = 0, copies, 0)) AS met"),
            *sql(
                *(
                    f"min(if({condition}, distance, NULL)) AS {name}"
                    for name, condition in layer_filters.items()
                )
            ),
        )
    )
    return cells.join(matches, "cell", "left").selectExpr(
        "* EXCEPT (met)",
        "nvl(met, 0) AS anchorages",
        "nvl(met > 0, false) AS in_anch",
        f"nvl(harbor_deg <= {double(HARBOR_BUFFER)}, false) AS in_harbor",
    )


def cells_in_anchorage(classified: DataFrame, features: DataFrame) -> DataFrame:
    """Count the charted anchorages that intersect each anchored commercial cell."""
    matched = with_chart_matches(
        filter_commercial_by_label(classified, ANCHORED),
        features.filter(IS_ANCHORAGE),
        reach=0,
    )
    return matched.select(*CELL_KEY, "anchorages", "in_anch")


def cells_near_harbor(classified: DataFrame, features: DataFrame) -> DataFrame:
    """Flag anchored commercial cells within the buffer of a wharf or dredged area, and return the distance."""
    matched = with_chart_matches(
        filter_commercial_by_label(classified, ANCHORED), features.filter(IS_HARBOR)
    )
    return matched.selectExpr(*CELL_KEY, "in_harbor", "harbor_deg AS distance_deg")


def _anchored_matches(classified: DataFrame, features: DataFrame) -> DataFrame:
    return with_chart_matches(
        filter_commercial_by_label(classified, ANCHORED),
        features.filter(f"{IS_ANCHORAGE} OR {IS_HARBOR}"),
    )


def uncharted_cells(classified: DataFrame, features: DataFrame) -> DataFrame:
    """Return the anchored commercial cells that match neither a charted anchorage nor a harbor."""
    uncharted = _anchored_matches(classified, features).filter(_IS_UNCHARTED)
    return uncharted.select(*CELL_KEY, "cell_hex", "vessels", "pings", "median_sog")


def chart_agreement(classified: DataFrame, features: DataFrame) -> DataFrame:
    """Count anchored commercial cells by chart match; an anchorage takes precedence over a harbor."""
    return (
        _anchored_matches(classified, features)
        .groupBy(*REGION_WINDOW)
        .agg(
            *sql(
                "count(*) AS anchored",
                "count_if(in_anch) AS charted_anchorage",
                "count_if(in_harbor AND NOT in_anch) AS berth_harbor",
                f"count_if({_IS_UNCHARTED}) AS neither",
            )
        )
    )


def residual_clusters(uncharted: DataFrame, *extra_aggs: str) -> DataFrame:
    """Aggregate uncharted cells by their coarse ancestor cell, adding its centre and any ``extra_aggs``."""
    ancestor = f"{cell_ids.parent('cell', OVERVIEW_RESOLUTION)} AS ancestor"
    aggregations = sql(
        "count(*) AS cells", f"{rounded_mean('pings')} AS avg_pings", *extra_aggs
    )
    clusters = uncharted.groupBy(*sql(*REGION_WINDOW, ancestor)).agg(*aggregations)
    return with_centre(clusters, "ancestor").selectExpr(
        *(*REGION_WINDOW, f"{cell_ids.hex_id('ancestor')} AS parent"),
        "* EXCEPT (region, window_name, ancestor, lat, lon)",
        *("round(lat, 3) AS lat", "round(lon, 3) AS lng"),
    )


def residual_signatures(classified: DataFrame, features: DataFrame) -> DataFrame:
    """Label each cluster of uncharted cells with its likely cause and the supporting metrics.

    ``classified`` holds classified cells with ``anchor_pings`` and ``moored_pings``.

    * ``terminal berths``: most pings are near the shore or a harbor, and anchored pings do not outnumber moored ones.
    * ``drift smear``: vessels move slowly instead of staying stationary, or stop briefly, far from any
      anchorage, without reporting an anchored or moored status.
    * ``offshore mooring``: vessels report a moored status in open water.
    * ``holding area``: all other clusters, where vessels wait at anchor outside the charted limits.
    """
    chart_features = features.filter(f"{IS_ANCHORAGE} OR {IS_HARBOR} OR {IS_LAND}")
    uncharted = with_chart_matches(
        filter_commercial_by_label(classified, ANCHORED),
        chart_features,
        ANCHORAGE_MAX_DISTANCE,
    ).filter(_IS_UNCHARTED)
    cluster_metrics = residual_clusters(
        uncharted,
        "avg(pings / pings_gate) AS persistence",
        "sum(median_sog * pings) / sum(pings) AS typical_sog",
        "sum(anchor_pings) / sum(pings) AS anchor_share",
        "sum(moored_pings) / sum(pings) AS moored_share",
        f"sum(if(least(land_deg, harbor_deg) <= {double(QUAY_MAX_DISTANCE)}, pings, 0)) / sum(pings) AS quayside_share",
        "min(anchorage_deg) AS anchorage_deg",
    )
    signature = f"""CASE
        WHEN typical_sog >= {double(DRIFT_SOG)} THEN 'drift smear'
        WHEN quayside_share >= 0.5 AND moored_share >= anchor_share THEN 'terminal berths'
        WHEN persistence < {TRANSIENT_PERSISTENCE} AND anchorage_deg IS NULL
            AND anchor_share + moored_share < {double(UNDECLARED_SHARE)} THEN 'drift smear'
        WHEN moored_share > anchor_share THEN 'offshore mooring'
        ELSE 'holding area' END"""
    return cluster_metrics.selectExpr("*", f"{signature} AS signature")


def cells_on_land(cells: DataFrame, features: DataFrame) -> DataFrame:
    """Return occupied cells whose centre is on land, ranked by vessel count among all cells in the region and window.

    Ranks are derived from a histogram of vessel counts to avoid sorting a whole grid in one task.
    """
    num_denser_cells = (
        "sum(n) OVER (PARTITION BY region, window_name ORDER BY vessels DESC) - n"
    )
    ranks = (
        cells.groupBy(*REGION_WINDOW, "vessels")
        .agg(*sql("count(*) AS n"))
        .selectExpr(
            *REGION_WINDOW, "vessels", f"1 + {num_denser_cells} AS density_rank"
        )
    )
    centres = materialize(with_centre(distinct_cells(cells)))
    boxes = covering_boxes(centres, "lon", "lat", "lon", "lat", spatial.WORLD_DEGREES)
    on_land = spatial.points_in_polygons(
        centres,
        spatial.filter_intersecting_boxes(features.filter(IS_LAND), boxes),
        "lon",
        "lat",
    )
    return (
        cells.join(on_land.select("cell", "lat", "lon").distinct(), "cell")
        .join(ranks, [*REGION_WINDOW, "vessels"])
        .selectExpr(*CELL_KEY, "vessels", "pings", "lat", "lon AS lng", "density_rank")
    )


def anchorage_occupancy(reports: DataFrame, features: DataFrame) -> DataFrame:
    """Count pings, vessels and stationary vessels per charted anchorage and day, from the valid reports inside it."""
    positions = reports.select("date", "mmsi", "sog", "longitude", "latitude")
    anchorages = features.filter(IS_ANCHORAGE)
    return (
        spatial.points_in_polygons(
            positions, anchorages, "longitude", "latitude", _ANCHORAGE_TILE_SIZE
        )
        .groupBy("shape_id", "date", "mmsi")
        .agg(*sql("count(*) AS n", f"min(sog) < {STATIONARY_SOG} AS rested"))
        .groupBy("shape_id", "date")
        .agg(
            *sql(
                "sum(n) AS pings",
                "count(*) AS vessels",
                "count_if(rested) AS resting_vessels",
            )
        )
        .join(anchorages.selectExpr(*FEATURE_KEY, spatial.SHAPE_ID), "shape_id")
        .selectExpr(
            *FEATURE_KEY, "date AS file_date", "pings", "vessels", "resting_vessels"
        )
    )


def label_validation_report(
    cells: DataFrame, features: DataFrame, pixels: DataFrame
) -> DataFrame:
    """Validate each commercial class against charted anchorages, the transit raster and reported status.

    ``cells`` holds classified commercial cells with their ``anchor_share``.
    """
    return (
        with_chart_matches(
            materialize(raster.sample(cells, pixels)),
            features.filter(IS_ANCHORAGE),
            reach=0,
        )
        .groupBy(*REGION_WINDOW, "label")
        .agg(
            *sql(
                "count(*) AS cells",
                "count_if(in_anch) AS charted_cells",
                "count_if(in_anch) / count(*) AS charted_share",
                raster.MEDIAN_TRANSIT,
                f"{round_half_up('avg(anchor_share)', 3)} AS mean_anchor_share",
            )
        )
    )
