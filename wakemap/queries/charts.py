"""Queries over the GeoJSON charts and the map exports derived from them."""

from pyspark.sql import DataFrame, SparkSession

from wakemap.execution import new_scratch_path
from wakemap.functions import planar
from wakemap.operators import charts
from wakemap.plans import maps
from wakemap.queries.traffic import TrafficDataset
from wakemap.sources import geojson


def geojson_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read all chart files into one table of features, skipping failed downloads."""
    return charts.feature_summary(TrafficDataset(spark, folder).features)


def exterior_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exterior rings of anchorage and land polygons for rendering, excluding holes."""
    return charts.exterior_rings(TrafficDataset(spark, folder).features)


def ports_in_bbox(spark: SparkSession, folder: str) -> DataFrame:
    """List the ports inside each region, to confirm that its bounding box covers a real harbour."""
    dataset = TrafficDataset(spark, folder)
    return charts.ports_in_regions(dataset.features, dataset.regions)


def land_clip_export(spark: SparkSession, folder: str) -> DataFrame:
    """Clip land to each region's bounding box, export it as a GeoJSON mask, and read it back."""
    dataset = TrafficDataset(spark, folder)
    output_path = new_scratch_path(spark, "land-masks")
    maps.export_land_masks(dataset.features, dataset.regions, output_path)
    return geojson.read_exported_features(spark, output_path).selectExpr(
        "region",
        "bigint(properties['file_id']) AS file_id",
        "int(properties['feature_index']) AS feature_index",
        "double(properties['area_deg2']) AS area_deg2",
        "geometry",
    )


def overview_map_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the primary window's commercial classes, overlaid on land and anchorages, as GeoJSON and read it back."""
    dataset = TrafficDataset(spark, folder, windows=1)
    output_path = new_scratch_path(spark, "overviews")
    maps.export_overviews(
        dataset.commercial, dataset.features, dataset.study.regions, output_path
    )
    return geojson.read_exported_features(spark, output_path).selectExpr(
        "region",
        *(f"properties['{name}'] AS {name}" for name in ("kind", "shape_id", "label")),
        "bigint(size(parts[0][0])) AS n_positions",
        *planar.extent("parts[0][0]"),
        "geometry",
    )
