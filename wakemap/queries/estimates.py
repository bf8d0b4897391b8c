"""Approximate queries based on sketches, and queries based on ML models."""

from pyspark.sql import DataFrame, SparkSession

from wakemap.operators import learning, sketches
from wakemap.plans import gridding
from wakemap.plans.warehouse import Warehouse
from wakemap.queries.traffic import TrafficDataset


def approx_grid_from_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Store a compact summary per cell and day, then build each window's grid from the summaries alone."""
    data = TrafficDataset(spark, folder, typed=False)
    warehouse = Warehouse.scratch(spark)
    gridding.build_summaries(
        warehouse, data.study, source=gridding.OnDemandPings(data.reports, data.study)
    )
    return sketches.grid_from_summaries(warehouse.summaries.read(), data.study.windows)


def approx_rolling_fleet(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the whole feed's fleet size per day and over a rolling seven-day window."""
    return sketches.rolling_fleet(TrafficDataset(spark, folder).valid_reports)


def approx_transit_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of the whole transit raster, for colour scales and lift checks."""
    return sketches.transit_quantiles(TrafficDataset(spark, folder).transit_pixels)


def learned_at_rest(spark: SparkSession, folder: str) -> DataFrame:
    """Train an at-rest classifier on navigation status and score reports, including those without a status."""
    return learning.score_at_rest(TrafficDataset(spark, folder).valid_reports)


def learned_commercial_type(spark: SparkSession, folder: str) -> DataFrame:
    """Predict which vessels are commercial from size and behaviour, including those without a type code."""
    return learning.score_commercial(TrafficDataset(spark, folder).valid_reports)


def learned_cell_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group commercial cells into four clusters, as an unsupervised cross-check of the rule-based labels."""
    return learning.cluster_cells(TrafficDataset(spark, folder).commercial)
