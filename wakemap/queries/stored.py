"""Queries that write a study to a warehouse, then report on or export the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from wakemap.execution import new_scratch_path
from wakemap.plans import analyses, gridding, ingest, labelling, snapshot
from wakemap.plans.warehouse import Warehouse
from wakemap.queries.traffic import TrafficDataset


def stored_study_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report a study's volumes, hot spots, classes and cross-checks from its stored output, after a forced rerun."""
    data = TrafficDataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    for force in (False, True):
        ingest.ingest_reports(warehouse, data.reports, data.study, force=force)
    gridding.build_grids(warehouse, data.study)
    labelling.classify_grids(warehouse, data.study)
    return analyses.study_report(
        analyses.StoredStudy(warehouse, data.study, data.features, data.transit_pixels)
    )


def snapshot_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export a study as plain Parquet, rebuild and re-export it to the same path, and count the output via a glob."""
    data = TrafficDataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    export_path = new_scratch_path(spark, "snapshot")
    for force in (False, True):
        ingest.ingest_reports(warehouse, data.reports, data.study, force=force)
        gridding.build_grids(warehouse, data.study, force=force)
        labelling.classify_grids(warehouse, data.study, force=force)
        snapshot.export_snapshot(warehouse, export_path)
    return snapshot.describe_snapshot(spark, export_path)
