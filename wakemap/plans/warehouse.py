"""Storage layout for all pipeline stages, under a single root path."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import SparkSession

from wakemap.execution import new_scratch_path
from wakemap.operators.scope import REGION_WINDOW
from wakemap.operators.sketches import SUMMARY_SCHEMA
from wakemap.settings import Study
from wakemap.sources.registry import ChecksumRegistry
from wakemap.sources.schemas import CLEAN_PINGS_SCHEMA
from wakemap.sources.store import Ledger, PartitionedTable, PartitionValues

_REGION_WINDOW_SCHEMA = "region string, window_name string"
_CELL_SCHEMA = "cell bigint, cell_hex string"
_METRICS_SCHEMA = "vessels bigint, pings bigint, median_sog double, avg_sog double"


class Warehouse:
    """The tables, ledgers and checksum registry of one study. Stages exchange data only through the warehouse."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

        self.pings = self._table("pings", CLEAN_PINGS_SCHEMA, ("region", "date"))
        self.summaries = self._table(
            "daily_summaries", SUMMARY_SCHEMA, ("region", "date")
        )
        self.cells = self._grid("cells")
        self.cells_by_type = self._grid("cells_by_type", "category string")
        self.cells_by_hour = self._grid("cells_by_hour", "hour bigint")
        self.classified = self._table(
            "cells_classified",
            f"{_REGION_WINDOW_SCHEMA}, stratum string, {_CELL_SCHEMA}, {_METRICS_SCHEMA}, label string",
        )
        self.layers = self._table(
            "map_layers",
            f"{_REGION_WINDOW_SCHEMA}, layer string, cell_hex string, label string, vessels bigint, pings bigint,"
            " med_sog double, legend_max bigint, t double, r int, g int, b int",
            (*REGION_WINDOW, "layer"),
        )
        self.differences = self._table(
            "differences",
            f"region string, {_CELL_SCHEMA}, window_a string, window_b string, va bigint, vb bigint, diff bigint,"
            " vmax double, t double",
            ("region", "window_a", "window_b"),
        )
        self.raster_clips = self._table(
            "raster_clips",
            "region string, px bigint, py bigint, clip_px bigint, clip_py bigint, origin_x double,"
            " origin_y double, transits double, pixel_size double",
            ("region",),
        )

        self.run_ledger = self._ledger(
            "run_ledger",
            "region string, date date, rows_raw bigint, rows_bbox bigint, rows_clean bigint, output string",
            self.pings,
        )
        self.class_ledger = self._ledger(
            "class_ledger",
            f"{_REGION_WINDOW_SCHEMA}, stratum string, label string, cells bigint, vessels_gate double, pings_gate double",
            self.classified,
        )
        self.file_receipts = self._ledger(
            "file_receipts",
            "date date, path string, length bigint, sha256 string, first_taken boolean",
            self.pings,
        )
        self.file_ledger = self._ledger("file_ledger", "path string, problem string")
        self.registry = ChecksumRegistry(spark, f"{self.root}/registry")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def _table(
        self, name: str, schema: str, partition_cols: tuple[str, ...] = REGION_WINDOW
    ) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.root}/{name}", schema, partition_cols
        )

    def _grid(self, name: str, *dimension_fields: str) -> PartitionedTable:
        schema = ", ".join(
            (_REGION_WINDOW_SCHEMA, _CELL_SCHEMA, *dimension_fields, _METRICS_SCHEMA)
        )
        commit_log_path = f"{self.root}/_finished_grids"
        return PartitionedTable(
            self.spark, f"{self.root}/{name}", schema, REGION_WINDOW, commit_log_path
        )

    def _ledger(
        self, name: str, schema: str, table: PartitionedTable | None = None
    ) -> Ledger:
        return Ledger(self.spark, f"{self.root}/{name}", schema, table)


def region_days(study: Study) -> list[PartitionValues]:
    """Return the study's (region, date) partitions for the daily tables."""
    days = [day.isoformat() for day in study.days]
    return [(region.name, day) for region in study.regions for day in days]


def get_distinct_dates(partitions: Iterable[PartitionValues]) -> list[date]:
    """Return the sorted distinct dates of the given (region, date) partitions."""
    return sorted({date.fromisoformat(day) for _, day in partitions})


def get_region_window_partitions(study: Study) -> list[PartitionValues]:
    """Return the study's (region, window) partitions for the grid tables."""
    return [
        (region.name, window.name)
        for region in study.regions
        for window in study.windows
    ]
