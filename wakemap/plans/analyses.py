"""Totals, rankings and cross-checks for a completed study, computed from its stored tables without rebuilding them."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from wakemap.execution import run_concurrently, create_local_df, sql, union
from wakemap.functions.literals import text
from wakemap.operators import (
    behaviour,
    classify,
    grid,
    rankings,
    raster,
    validation,
    zones,
)
from wakemap.operators.classify import ANCHORED, HARBOR, IS_COMMERCIAL, LANE
from wakemap.operators.scope import REGION_WINDOW, assign_windows
from wakemap.plans.progress import filter_ready_units
from wakemap.plans.warehouse import Warehouse, region_days, get_region_window_partitions
from wakemap.settings import Study
from wakemap.sources import geojson, schemas
from wakemap.sources.store import PartitionedTable


class StoredStudy:
    """A study's warehouse tables, with optional chart ``features`` and raster ``pixels`` for validation.

    Region-window partitions missing from a table are skipped with a warning.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        study: Study,
        features: DataFrame | None = None,
        pixels: DataFrame | None = None,
    ) -> None:
        self.warehouse = warehouse
        self.study = study
        self.features = (
            geojson.read_layers(warehouse.spark, []) if features is None else features
        )
        self.pixels = (
            create_local_df(warehouse.spark, [], schemas.TRANSIT_PIXELS_SCHEMA)
            if pixels is None
            else pixels
        )

    def _read(self, table: PartitionedTable) -> DataFrame:
        return table.read(
            filter_ready_units(get_region_window_partitions(self.study), table)
        )

    @property
    def cells(self) -> DataFrame:
        return self._read(self.warehouse.cells)

    @property
    def cells_by_type(self) -> DataFrame:
        return self._read(self.warehouse.cells_by_type)

    @property
    def cells_by_hour(self) -> DataFrame:
        return self._read(self.warehouse.cells_by_hour)

    @property
    def classified(self) -> DataFrame:
        return self._read(self.warehouse.classified)

    @property
    def commercial(self) -> DataFrame:
        return self.classified.filter(IS_COMMERCIAL)

    def volumes(self) -> DataFrame:
        """Count ingested days and raw, in-bounding-box and clean reports per region and window."""
        entries = assign_windows(
            self.warehouse.run_ledger.current(region_days(self.study)),
            self.study.windows,
        )
        sums = (
            f"sum({name}) AS {name}" for name in ("rows_raw", "rows_bbox", "rows_clean")
        )
        return entries.groupBy(*REGION_WINDOW).agg(*sql("count(*) AS days", *sums))

    def class_sizes(self) -> DataFrame:
        """Count cells per class in both strata."""
        return self.classified.groupBy(*classify.STRATUM_KEY, "label").agg(
            *sql("count(*) AS cells")
        )

    def anchor_shares(self) -> DataFrame:
        """Return commercial cells with the share of their stored pings that report an anchored or moored status."""
        pings = grid.cell_pings(
            self.warehouse.pings.read(region_days(self.study)), self.study
        )
        return behaviour.add_anchor_share(self.commercial, pings)


def study_report(stored: StoredStudy) -> DataFrame:
    """Summarize volumes, class sizes, hot spots, and chart, raster and status checks per region and window."""
    labels = {
        "lane_cells": LANE,
        "anchored_cells": ANCHORED,
        "maneuvering_cells": HARBOR,
    }
    count_specs = [
        ("volumes", "true", "days", "rows_raw", "rows_bbox", "rows_clean"),
        ("grid_totals", "true", "cells"),
        (
            "class_sizes",
            IS_COMMERCIAL,
            *(
                f"if(label = {text(label)}, cells, 0) AS {name}"
                for name, label in labels.items()
            ),
        ),
        ("chart_agreement", "true", "charted_anchorage", "berth_harbor", "neither"),
    ]
    metric_specs = [
        ("top_cells", "rank = 1", "cell_hex AS top_cell"),
        ("top_commercial_combined", "rank = 1", "cell_hex AS top_commercial_cell"),
        ("diurnal_peak_ratio", "true", "peak_hour"),
        ("transit_by_label", f"label = {text(LANE)}", "median_transit AS lane_transit"),
        (
            "status_agreement",
            f"label = {text(ANCHORED)}",
            "mean_anchor_share AS anchor_share",
        ),
    ]

    def query_analysis(analysis: str, condition: str, *columns: str) -> DataFrame:
        return (
            ANALYSES[analysis](stored)
            .filter(condition)
            .selectExpr(*REGION_WINDOW, *columns)
        )

    spark = stored.warehouse.spark
    results = run_concurrently(
        spark, *(partial(query_analysis, *spec) for spec in count_specs + metric_specs)
    )
    aggregations = [
        (
            f"nvl(max({name}), 0) AS {name}"
            if index < len(count_specs)
            else f"max({name}) AS {name}"
        )
        for index, result in enumerate(results)
        for name in result.drop(*REGION_WINDOW).columns
    ]
    all_keys = create_local_df(
        spark,
        get_region_window_partitions(stored.study),
        "region string, window_name string",
    )
    return union(all_keys, *results).groupBy(*REGION_WINDOW).agg(*sql(*aggregations))


def _transit_by_label(stored: StoredStudy) -> DataFrame:
    return raster.transit_by_label(raster.sample(stored.commercial, stored.pixels))


# Registry of analyses for a stored study. Each returns the same rows as the predefined query of the same name, if any.
ANALYSES: dict[str, Callable[[StoredStudy], DataFrame]] = {
    "report": study_report,
    "volumes": StoredStudy.volumes,
    "grid_totals": lambda stored: grid.grid_totals(stored.cells),
    "category_totals": lambda stored: grid.category_totals(stored.cells_by_type),
    "diurnal_profile": lambda stored: grid.diurnal_profile(stored.cells_by_hour),
    "diurnal_peak_ratio": lambda stored: grid.peak_hours(stored.cells_by_hour),
    "top_cells": lambda stored: rankings.top_cells(stored.cells),
    "top_cells_located": lambda stored: rankings.top_cells_located(stored.cells),
    "top_commercial_by_category": lambda stored: rankings.top_commercial_by_category(
        stored.cells_by_type
    ),
    "top_commercial_combined": lambda stored: rankings.top_commercial_combined(
        stored.cells_by_type
    ),
    "top_commercial_located": lambda stored: rankings.top_commercial_located(
        stored.cells_by_type
    ),
    "class_sizes": StoredStudy.class_sizes,
    "gate_boundary_check": lambda stored: classify.gate_boundary_check(
        stored.commercial, stored.study.thresholds
    ),
    "connected_zones": lambda stored: zones.connected_zones(stored.commercial),
    "cells_in_anchorage": lambda stored: validation.cells_in_anchorage(
        stored.commercial, stored.features
    ),
    "cells_near_harbor": lambda stored: validation.cells_near_harbor(
        stored.commercial, stored.features
    ),
    "uncharted_cells": lambda stored: validation.uncharted_cells(
        stored.commercial, stored.features
    ),
    "residual_clusters": lambda stored: validation.residual_clusters(
        ANALYSES["uncharted_cells"](stored)
    ),
    "chart_agreement": lambda stored: validation.chart_agreement(
        stored.commercial, stored.features
    ),
    "cells_on_land": lambda stored: validation.cells_on_land(
        stored.cells, stored.features
    ),
    "transit_by_label": _transit_by_label,
    "transit_background_lift": lambda stored: raster.background_lift(
        _transit_by_label(stored), stored.pixels, stored.study.regions
    ),
    "corridor_coverage": lambda stored: raster.corridor_coverage(
        stored.commercial, stored.pixels, stored.study.regions
    ),
    "status_agreement": lambda stored: behaviour.status_agreement(
        stored.anchor_shares()
    ),
}
