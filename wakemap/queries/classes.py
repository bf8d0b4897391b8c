"""Queries for lane, anchorage and harbor classification: labels, threshold sensitivity and connectivity."""

from pyspark.sql import DataFrame, SparkSession

from wakemap.execution import create_local_df, materialize
from wakemap.operators import behaviour, classify, compare, zones
from wakemap.plans import gridding, labelling, maps
from wakemap.plans.warehouse import Warehouse
from wakemap.queries.traffic import TrafficDataset
from wakemap.sources.store import generate_run_id


def _build_grid_warehouse(data: TrafficDataset, *tables: str) -> Warehouse:
    """Create a scratch warehouse with the given grid tables, built directly from the reports."""
    warehouse = Warehouse.scratch(data.spark)
    source = gridding.OnDemandPings(data.reports, data.study)
    gridding.build_grids(warehouse, data.study, tables=tables, source=source)
    return warehouse


def _build_classified_warehouse(data: TrafficDataset) -> Warehouse:
    warehouse = _build_grid_warehouse(data, "cells", "cells_by_type")
    labelling.classify_grids(warehouse, data.study)
    return warehouse


def classify_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Label every cell as lane, anchorage, harbor or unclassified, for all traffic and for commercial ships."""
    return _build_classified_warehouse(TrafficDataset(spark, folder)).classified.read()


def map_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Write the four coloured map layers for each region and window, and read them back."""
    dataset = TrafficDataset(spark, folder)
    warehouse = _build_classified_warehouse(dataset)
    maps.build_layers(warehouse, dataset.study)
    return warehouse.layers.read()


def temporal_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Compare vessel density per cell between the first two windows, scaled for a diverging colour map."""
    dataset = TrafficDataset(spark, folder, windows=2, typed=False)
    warehouse = _build_grid_warehouse(dataset, "cells")
    maps.build_difference(warehouse, dataset.study)
    return warehouse.differences.read()


def seasonal_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compare fleet, visit and class counts in the first two windows, to separate seasonal leisure from commercial traffic."""
    dataset = TrafficDataset(spark, folder, windows=2)
    if len(dataset.study.windows) < 2:
        return create_local_df(spark, [], compare.SEASONAL_SCHEMA)
    window_a, window_b = dataset.study.windows
    return compare.seasonal_summary(
        dataset.window_pings,
        dataset.classified,
        dataset.study.regions,
        window_a.name,
        window_b.name,
    )


def activity_gates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the vessel and ping thresholds per stratum, to assess a new region before classification."""
    dataset = TrafficDataset(spark, folder)
    return classify.compute_activity_thresholds(
        classify.aggregate_strata(dataset.cell_pings, dataset.study),
        dataset.study.thresholds,
    )


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the cells per class, and record the counts and their activity thresholds in a class ledger."""
    counts = materialize(
        classify.class_counts(TrafficDataset(spark, folder).classified)
    )
    labelling.record_classes(
        Warehouse.scratch(spark), generate_run_id(), counts.collect()
    )
    return counts


def class_sanity_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag classes that are too small or too large, including empty ones that a grouped count would omit."""
    return classify.class_sanity_flags(TrafficDataset(spark, folder).classified)


def gate_boundary_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check that stationary commercial cells split cleanly at the ping threshold."""
    dataset = TrafficDataset(spark, folder)
    return classify.gate_boundary_check(dataset.commercial, dataset.study.thresholds)


def label_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the cell overlap between windows for each commercial class."""
    dataset = TrafficDataset(spark, folder)
    return compare.label_stability(dataset.commercial, dataset.study.windows)


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the sensitivity of the commercial classes to the activity and speed thresholds, to tune a region."""
    return classify.threshold_sweep(TrafficDataset(spark, folder).commercial)


def commercial_blend_error(spark: SparkSession, folder: str) -> DataFrame:
    """Show where blended medians and double-counted vessels change a commercial label."""
    dataset = TrafficDataset(spark, folder)
    return classify.commercial_blend_error(dataset.cell_pings, dataset.study)


def stratum_contrast(spark: SparkSession, folder: str) -> DataFrame:
    """Compare all-traffic and commercial labels, to identify marinas that dominate an unfiltered density map."""
    return classify.stratum_contrast(TrafficDataset(spark, folder).classified)


def lane_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Find the dominant course in each lane cell, and whether its traffic is one-way or two-way."""
    dataset = TrafficDataset(spark, folder)
    return behaviour.lane_direction(dataset.cell_pings, dataset.study)


def label_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return separate hourly activity profiles for lanes, anchorages and harbor areas."""
    dataset = TrafficDataset(spark, folder)
    return behaviour.label_hour_profile(
        dataset.cell_pings, dataset.commercial, dataset.study
    )


def berth_anchorage_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the anchored class into berths and anchorages by reported navigational status."""
    dataset = TrafficDataset(spark, folder)
    return behaviour.berth_anchorage_split(dataset.cell_pings, dataset.study)


def connected_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Group adjacent same-class cells into connected components (corridors and anchorage areas), revealing lane gaps."""
    return zones.connected_zones(TrafficDataset(spark, folder).commercial)


def lane_steps_from_harbor(spark: SparkSession, folder: str) -> DataFrame:
    """Traverse the lanes outward from the harbor cells, to measure how far each extends without a gap."""
    return zones.lane_steps_from_harbor(TrafficDataset(spark, folder).commercial)
