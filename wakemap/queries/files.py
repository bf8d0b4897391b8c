"""Queries over raw daily files: checksum verification, schema checks, ingestion and the end-to-end pipeline."""

from pyspark.sql import DataFrame, SparkSession

from wakemap.execution import new_scratch_path, materialize_as_parquet
from wakemap.plans import end_to_end, ingest, verify
from wakemap.plans.progress import report_files
from wakemap.plans.warehouse import Warehouse
from wakemap.settings import Study
from wakemap.sources import daily_files, registry
from wakemap.sources.dataset import Dataset
from wakemap.sources.schemas import PING_COLUMNS


def _prepare_landing_folder(data: Dataset) -> str:
    """Unpack the raw files table into a scratch folder and return its path, since the stages read from a folder."""
    return daily_files.unpack(data.raw_files, new_scratch_path(data.spark, "landing"))


def verify_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Verify the daily files against the hash registry, record new hashes and list the files to download again."""
    data = Dataset(spark, folder)
    files = daily_files.list_daily_files(spark, _prepare_landing_folder(data))
    days = Study((), data.windows).days
    return verify.verify_files(
        Warehouse.scratch(spark), files, days, registry.entries(data.registry_lines)
    )


def schema_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each file's schema as canonical, legacy, unknown or unreadable before loading any data."""
    return daily_files.audit_file_schemas(Dataset(spark, folder).raw_files)


def column_type_probe(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each file's column types from all of its values, to detect schema drift."""
    return daily_files.infer_column_types(
        daily_files.read_line_blocks(Dataset(spark, folder).raw_files)
    )


def raw_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse canonical and legacy files into one typed schema, and report rejected files."""
    files = daily_files.list_daily_files(
        spark, _prepare_landing_folder(Dataset(spark, folder))
    )
    parsed = materialize_as_parquet(
        daily_files.parse_reports_with_stats(daily_files.read_line_blocks(files))
    )
    rejected_files = parsed.filter(
        f"opens_file AND NOT {daily_files.ACCEPTED_SCHEMA_FILTER}"
    )
    report_files(
        Warehouse.scratch(spark), rejected_files.selectExpr("path", "kind AS problem")
    )
    return parsed.filter("is_line").select("path", "date", *PING_COLUMNS)


def ingest_daily_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the daily files as clean pings partitioned by region and date, and return the stored pings."""
    data = Dataset(spark, folder, typed=False)
    warehouse = Warehouse.scratch(spark)
    ingest.ingest_files(
        warehouse,
        daily_files.list_daily_files(spark, _prepare_landing_folder(data)),
        data.study,
    )
    return warehouse.pings.read()


def raw_files_to_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline from daily files to map layers, and return the stored classified cells."""
    data = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    study = data.study
    registry_entries = registry.entries(data.registry_lines)
    end_to_end.run_all(
        warehouse, _prepare_landing_folder(data), study, delivered=registry_entries
    )
    return warehouse.classified.read()
