"""Readers for input tables and study configuration, using explicit schemas."""

import csv
import json
import tomllib
from functools import cached_property, partial
from operator import attrgetter
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wakemap.execution import run_concurrently
from wakemap.settings import Region, Study, StudyWindow, VesselType
from wakemap.sources import schemas


class Dataset:
    """A folder that holds each input table as ``NAME.parquet``, either a single file or a folder of files.

    Tables are loaded lazily. If ``typed`` is False, the study omits the ship-type lookup.
    """

    def __init__(self, spark: SparkSession, folder: str, typed: bool = True) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.typed = typed

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    @cached_property
    def reports(self) -> DataFrame:
        """Raw position reports, with the source file's date as ``date``."""
        return read_reports(self.spark, f"{self.folder}/position_reports.parquet")

    def report_stream(self, **options: object) -> DataFrame:
        """Read the position reports as a streaming DataFrame."""
        # The streaming file source accepts a single file only when its path is a glob pattern.
        return read_report_stream(
            self.spark, f"{self.folder}/{{position_reports.parquet}}", **options
        )

    @cached_property
    def raw_files(self) -> DataFrame:
        """Raw daily files, with their ``path`` and compressed ``content``."""
        return self._table("raw_files", schemas.RAW_FILES_SCHEMA)

    @cached_property
    def registry_lines(self) -> DataFrame:
        """The lines of the hash registry delivered with the daily files."""
        return self._table("hash_registry", schemas.HASH_REGISTRY_SCHEMA)

    @cached_property
    def chart_files(self) -> DataFrame:
        """GeoJSON documents with their ``file_id`` and ``layer``."""
        return self._table("chart_files", schemas.CHART_FILES_SCHEMA)

    @cached_property
    def transit_pixels(self) -> DataFrame:
        """The independent annual transit raster, one row per pixel."""
        return self._table("transit_pixels", schemas.TRANSIT_PIXELS_SCHEMA)

    @cached_property
    def regions(self) -> tuple[Region, ...]:
        """The validated regions, sorted by name."""
        rows = sorted(
            self._table("study_regions", schemas.STUDY_REGIONS_SCHEMA).collect(),
            key=attrgetter("region"),
        )
        return tuple(
            Region(*row[:-1]) if row.resolution is None else Region(*row)
            for row in rows
        )

    @cached_property
    def windows(self) -> tuple[StudyWindow, ...]:
        """The validated study windows, sorted by ``seq``."""
        rows = sorted(
            self._table("study_windows", schemas.STUDY_WINDOWS_SCHEMA).collect(),
            key=attrgetter("seq"),
        )
        return tuple(
            StudyWindow(row.window_name, row.start_date, row.end_date) for row in rows
        )

    @cached_property
    def vessel_types(self) -> tuple[VesselType, ...]:
        """The ship-type lookup, sorted by code."""
        return tuple(
            VesselType(*row)
            for row in sorted(
                self._table("vessel_types", schemas.VESSEL_TYPES_SCHEMA).collect()
            )
        )

    @cached_property
    def study(self) -> Study:
        """The validated study configuration, with default thresholds."""
        tables = (
            ("regions", "windows", "vessel_types")
            if self.typed
            else ("regions", "windows")
        )
        return Study(
            *run_concurrently(
                self.spark, *(partial(getattr, self, table) for table in tables)
            )
        )


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read typed position reports from Parquet, renaming ``file_date`` to ``date``."""
    return (
        spark.read.schema(schemas.POSITION_REPORTS_SCHEMA)
        .parquet(path)
        .withColumnRenamed("file_date", "date")
    )


def read_report_stream(spark: SparkSession, path: str, **options: object) -> DataFrame:
    """Stream position reports from the Parquet files at ``path``, renaming ``file_date`` to ``date``.

    Unless ``options`` sets another limit, a backlog is processed in micro-batches of 64 GB, which
    bounds the amount reprocessed after a failure.
    """
    if "maxFilesPerTrigger" not in options:
        options.setdefault("maxBytesPerTrigger", 64 << 30)
    stream = (
        spark.readStream.schema(schemas.POSITION_REPORTS_SCHEMA)
        .options(**options)
        .parquet(path)
    )
    return stream.withColumnRenamed("file_date", "date")


def read_vessel_types(path: str) -> tuple[VesselType, ...]:
    """Read the ship-type lookup from a local CSV file with the columns ``code``, ``label`` and ``category``."""
    with open(path, encoding="utf-8", newline="") as file:
        return tuple(
            VesselType(int(row["code"]), row["label"], row["category"])
            for row in csv.DictReader(file)
        )


def read_study(path: str) -> Study:
    """Read the study configuration from a local TOML, JSON or YAML file. YAML requires PyYAML."""
    content = Path(path).read_text(encoding="utf-8")
    suffix = Path(path).suffix
    if suffix == ".toml":
        return Study.from_mapping(tomllib.loads(content))
    if suffix == ".json":
        return Study.from_mapping(json.loads(content))
    try:
        import yaml
    except ImportError as error:
        raise ValueError(
            f"{path}: install PyYAML, or write the settings as TOML or JSON"
        ) from error
    return Study.from_mapping(yaml.safe_load(content))
