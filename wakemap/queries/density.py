"""Queries over the hexagonal grid: density and speed per cell, totals, geometry and busiest cells."""

from pyspark.sql import DataFrame, SparkSession

from wakemap.operators import grid, hexshapes, rankings
from wakemap.plans import gridding, ingest
from wakemap.plans.warehouse import Warehouse
from wakemap.queries.traffic import TrafficDataset


def index_pings(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each clean ping with its grid cell, hour of day and ship category for grid analysis."""
    return TrafficDataset(spark, folder).indexed_pings.selectExpr(
        "region",
        "date",
        "mmsi",
        "base_date_time",
        "longitude",
        "latitude",
        "resolution",
        "cell",
        "hour",
        "category",
    )


def grid_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the reports, build the three grid tables from the stored pings, and read back the ``cells`` table."""
    dataset = TrafficDataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    ingest.ingest_reports(warehouse, dataset.reports, dataset.study)
    gridding.build_grids(warehouse, dataset.study)
    return warehouse.cells.read()


def grid_cells_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate density and speed per cell and ship category."""
    dataset = TrafficDataset(spark, folder)
    return grid.grids(
        dataset.indexed_pings,
        dataset.study,
        [["category"]],
        pings=dataset.pings.count(),
    )[0]


def grid_cells_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate density and speed per cell and hour of day."""
    dataset = TrafficDataset(spark, folder, typed=False)
    return grid.grids(
        dataset.indexed_pings, dataset.study, [["hour"]], pings=dataset.pings.count()
    )[0]


def vessel_bucket_density(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate traffic per cell and vessel bucket, so that fishing boats and tugs get separate layers."""
    dataset = TrafficDataset(spark, folder, typed=False)
    return grid.bucket_density(dataset.cell_pings, dataset.study)


def grid_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occupied cells, vessel-cell visits and pings in each grid."""
    dataset = TrafficDataset(spark, folder, typed=False)
    return grid.grid_totals(grid.cell_counts(dataset.cell_pings, dataset.study))


def category_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the area, pings and typical speed of each ship category."""
    return grid.category_totals(grid_cells_by_type(spark, folder))


def diurnal_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count pings and active cells by hour of day, to show when traffic peaks."""
    dataset = TrafficDataset(spark, folder, typed=False)
    return grid.diurnal_profile(
        grid.cell_counts(dataset.cell_pings, dataset.study, "hour")
    )


def diurnal_peak_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Return the busiest and quietest hours of each region and window, and the ratio between them."""
    return grid.diurnal_peak_ratio(
        TrafficDataset(spark, folder, typed=False).window_pings
    )


def cell_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """List the string ID, resolution and centroid of every occupied cell."""
    return hexshapes.cell_centroids(
        TrafficDataset(spark, folder, typed=False).indexed_pings
    )


def cell_footprints(spark: SparkSession, folder: str) -> DataFrame:
    """List the vertices of every occupied cell, for spatial joins and rendering."""
    return hexshapes.cell_footprints(
        TrafficDataset(spark, folder, typed=False).indexed_pings
    )


def cell_outlines(spark: SparkSession, folder: str) -> DataFrame:
    """Return every occupied cell as a WKT polygon with its coarse parent cell, for loading into a GIS."""
    return hexshapes.cell_outlines(
        TrafficDataset(spark, folder, typed=False).indexed_pings,
        grid.OVERVIEW_RESOLUTION,
    )


def parent_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up each grid to coarse parent cells for zoomed-out maps, with exact vessel counts and medians."""
    dataset = TrafficDataset(spark, folder, typed=False)
    return grid.parent_rollup(dataset.cell_pings, dataset.study)


def top_cells(spark: SparkSession, folder: str) -> DataFrame:
    """List the ten cells with the most vessels in each region and window."""
    dataset = TrafficDataset(spark, folder, typed=False)
    return rankings.top_cells(grid.grid(dataset.cell_pings, dataset.study))


def top_cells_located(spark: SparkSession, folder: str) -> DataFrame:
    """List the twenty busiest cells with their coordinates, to validate hotspots against known geography."""
    dataset = TrafficDataset(spark, folder, typed=False)
    return rankings.top_cells_located(grid.grid(dataset.cell_pings, dataset.study))


def top_commercial_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """List the twenty busiest cargo or tanker rows of each category grid."""
    dataset = TrafficDataset(spark, folder)
    return rankings.top_commercial_by_category(
        grid.grid(dataset.commercial_cell_pings, dataset.study, "category")
    )


def top_commercial_combined(spark: SparkSession, folder: str) -> DataFrame:
    """List the top twenty cells by combined cargo ship and tanker count."""
    dataset = TrafficDataset(spark, folder)
    return rankings.top_commercial_combined(
        grid.cell_counts(dataset.commercial_cell_pings, dataset.study, "category")
    )


def top_commercial_located(spark: SparkSession, folder: str) -> DataFrame:
    """List the first twenty commercial rows ordered by category and density, with their coordinates."""
    dataset = TrafficDataset(spark, folder)
    return rankings.top_commercial_located(
        grid.grid(dataset.commercial_cell_pings, dataset.study, "category")
    )
