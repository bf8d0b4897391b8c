"""Queries that validate cell labels against nautical charts and reported navigation status."""

from pyspark.sql import DataFrame, SparkSession

from wakemap.execution import materialize
from wakemap.operators import behaviour, grid, validation
from wakemap.operators.scope import REGION_WINDOW
from wakemap.queries.traffic import TrafficDataset


def cells_in_anchorage(spark: SparkSession, folder: str) -> DataFrame:
    """Flag anchored commercial cells whose hexagon intersects a charted anchorage."""
    data = TrafficDataset(spark, folder)
    return validation.cells_in_anchorage(data.commercial, data.features)


def cells_near_harbor(spark: SparkSession, folder: str) -> DataFrame:
    """Flag anchored commercial cells within a buffer around a wharf or dredged area."""
    data = TrafficDataset(spark, folder)
    return validation.cells_near_harbor(data.commercial, data.features)


def uncharted_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return anchored commercial cells that match no charted anchorage or harbor."""
    data = TrafficDataset(spark, folder)
    return validation.uncharted_cells(data.commercial, data.features)


def chart_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize anchored commercial cells by chart match: anchorage, berth or harbor, or neither."""
    data = TrafficDataset(spark, folder)
    return validation.chart_agreement(data.commercial, data.features)


def residual_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group uncharted cells by coarse H3 parent cell, to locate moorings, private berths and drift areas."""
    return validation.residual_clusters(uncharted_cells(spark, folder))


def residual_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Explain each cluster of uncharted cells as terminal berths, a mooring, a holding area or a drift smear."""
    data = TrafficDataset(spark, folder)
    status_counts = behaviour.with_declared_status_counts(data.cell_pings, data.study)
    return validation.residual_signatures(status_counts, data.features)


def cells_on_land(spark: SparkSession, folder: str) -> DataFrame:
    """Find occupied cells whose centre is on land, which suggests bad positions or a gridding error."""
    data = TrafficDataset(spark, folder, typed=False)
    return validation.cells_on_land(
        materialize(grid.cell_counts(data.cell_pings, data.study)), data.features
    )


def anchorage_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily occupancy of each charted anchorage from the reports inside it."""
    data = TrafficDataset(spark, folder)
    return validation.anchorage_occupancy(data.valid_reports, data.features)


def cell_anchor_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of pings with an anchored or moored status in each commercial cell."""
    data = TrafficDataset(spark, folder)
    anchor_shares = behaviour.with_anchor_share(data.cell_pings, data.study)
    return anchor_shares.select(
        *REGION_WINDOW, "cell_hex", "label", "vessels", "median_sog", "anchor_share"
    )


def status_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure agreement between cell labels and reported navigation status for each class."""
    return behaviour.status_agreement(cell_anchor_share(spark, folder))


def label_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each commercial class against charted anchorages, the transit raster and navigation status."""
    data = TrafficDataset(spark, folder)
    anchor_shares = behaviour.with_anchor_share(data.cell_pings, data.study)
    return validation.label_validation_report(
        anchor_shares, data.features, data.transit_pixels
    )
