"""Queries that run the streaming jobs over all currently available reports."""

from pyspark.sql import DataFrame, SparkSession

from wakemap.execution import new_scratch_path
from wakemap.queries.traffic import TrafficDataset
from wakemap.streaming import jobs


def streaming_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Clean incoming reports and write them partitioned by region and date."""
    data = TrafficDataset(spark, folder, typed=False)
    return jobs.ingest(
        data.report_stream(), data.study, new_scratch_path(spark, "live-pings")
    ).catch_up()


def streaming_ingest_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain running counts of raw, in-bounds and clean reports per region and day."""
    data = TrafficDataset(spark, folder, typed=False)
    return jobs.funnel(
        data.report_stream(), data.study, new_scratch_path(spark, "live-funnel")
    ).catch_up()


def streaming_grid_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the exact density grid, including updates from late-arriving reports."""
    data = TrafficDataset(spark, folder, typed=False)
    return jobs.grid_cells(
        data.report_stream(), data.study, new_scratch_path(spark, "live-grid")
    ).catch_up()


def streaming_hourly_fleet(spark: SparkSession, folder: str) -> DataFrame:
    """Count vessels and pings per region and clock hour, assigning late reports by event time."""
    data = TrafficDataset(spark, folder, typed=False)
    return jobs.hourly_fleet(
        data.report_stream(), data.study, new_scratch_path(spark, "live-hours")
    ).catch_up()


def streaming_label_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Join incoming commercial pings to the primary window's cell labels, to detect ships stopped in lanes."""
    data = TrafficDataset(spark, folder)
    labelled_cells = TrafficDataset(spark, folder, windows=1).commercial
    output_path = new_scratch_path(spark, "live-labels")
    return jobs.label_traffic(
        data.report_stream(), data.study, labelled_cells, output_path
    ).catch_up()
