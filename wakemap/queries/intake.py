"""Ingestion and data quality queries over typed reports: input volumes, retention and drop reasons."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wakemap.operators import cleaning
from wakemap.plans import ingest
from wakemap.plans.warehouse import Warehouse
from wakemap.sources.dataset import Dataset

log = logging.getLogger(__name__)


def ingest_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid reports partitioned by region and date, without identity columns, and return the stored pings."""
    data = Dataset(spark, folder, typed=False)
    warehouse = Warehouse.scratch(spark)
    ingest.ingest_reports(warehouse, data.reports, data.study)
    return warehouse.pings.read()


def region_daily_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stored clean pings per partition. Partition keys are read back as typed columns."""
    stored_pings = ingest_reports(spark, folder)
    log.info("clean pings are stored as %s", stored_pings.schema.toDDL())
    return cleaning.region_daily_rows(stored_pings)


def raw_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 26 data quality metrics on each day's raw reports, to justify and monitor the cleaning rules."""
    return cleaning.quality_profile(Dataset(spark, folder).reports)


def ingest_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw, in-bounds and clean reports per region and day, without writing them."""
    data = Dataset(spark, folder, typed=False)
    return cleaning.ingest_funnel(data.reports, data.study)


def ingest_health(spark: SparkSession, folder: str) -> DataFrame:
    """Flag region-days with a cleaning drop rate over 5%, and report bounding box retention and clean ping extent."""
    data = Dataset(spark, folder, typed=False)
    return cleaning.ingest_health(data.reports, data.study)


def drop_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Break down dropped in-bounds reports by the cleaning rule they failed."""
    data = Dataset(spark, folder, typed=False)
    return cleaning.drop_reasons(data.reports, data.study)


def window_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report file availability and per-region ping counts for each day of each study window."""
    data = Dataset(spark, folder, typed=False)
    return cleaning.window_coverage(data.reports, data.study)
