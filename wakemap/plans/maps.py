"""Stage 5: write the data used to render maps: layers, period differences, raster clips and GeoJSON."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from wakemap.operators import charts, clipping, compare, layers, raster
from wakemap.plans.progress import filter_ready_units
from wakemap.plans.warehouse import Warehouse, get_region_window_partitions
from wakemap.settings import Region, Study
from wakemap.sources import geojson
from wakemap.sources.store import PartitionValues, count_rows_by_partition

log = logging.getLogger(__name__)


def build_layers(
    warehouse: Warehouse,
    study: Study,
    *,
    region: str | None = None,
    force: bool = False,
) -> list[PartitionValues]:
    """Build the pending layers for each region and window, or all if forced; return the partitions written."""
    expected = [
        (*grid_partition, layer)
        for grid_partition in get_region_window_partitions(study.for_region(region))
        for layer in layers.LAYERS
    ]
    pending = warehouse.layers.pending(expected, force)
    grid_partitions = set(
        filter_ready_units(
            sorted({partition[:2] for partition in pending}),
            warehouse.cells,
            warehouse.classified,
        )
    )
    partitions = [
        partition for partition in pending if partition[:2] in grid_partitions
    ]
    if partitions:
        layers_df = layers.map_layers(
            warehouse.cells.read(grid_partitions),
            warehouse.classified.read(grid_partitions),
        )
        warehouse.layers.replace(
            layers_df,
            partitions,
            count_rows_by_partition(layers_df, warehouse.layers.keys),
        )
    return partitions


def build_difference(
    warehouse: Warehouse,
    study: Study,
    *,
    windows: Sequence[str] | None = None,
    region: str | None = None,
    force: bool = False,
) -> list[PartitionValues]:
    """Build each region's difference layer between two ``windows``, by default the study's first two.

    Layers that are newer than both source grids are skipped unless ``force`` is set.
    """
    window_pair = tuple(windows or (window.name for window in study.windows[:2]))
    if len(set(window_pair)) != 2:
        log.warning("no difference layer is built: it takes two windows")
        return []
    study = study.for_region(region).for_windows(window_pair)
    grid_runs = warehouse.cells.finished()
    diff_runs = {} if force else warehouse.differences.finished()
    latest_grid_runs = {
        (r.name, *window_pair): max(
            grid_runs.get((r.name, window), "") for window in window_pair
        )
        for r in study.regions
    }
    pending = [
        partition
        for partition, run_id in latest_grid_runs.items()
        if diff_runs.get(partition, "") <= run_id
    ]
    grid_partitions = set(
        filter_ready_units(
            [(partition[0], window) for partition in pending for window in window_pair],
            warehouse.cells,
        )
    )
    partitions = [
        partition
        for partition in pending
        if all((partition[0], window) in grid_partitions for window in window_pair)
    ]
    if partitions:
        warehouse.differences.replace(
            compare.temporal_diff(warehouse.cells.read(grid_partitions), *window_pair),
            partitions,
        )
    return partitions


def clip_raster(
    warehouse: Warehouse,
    pixels: DataFrame,
    regions: Sequence[Region],
    *,
    force: bool = False,
) -> list[PartitionValues]:
    """Clip the raster to each pending region and write the pixels with their origin and pixel size."""
    partitions = warehouse.raster_clips.pending(
        [(region.name,) for region in regions], force
    )
    if partitions:
        warehouse.raster_clips.replace(raster.clip(pixels, regions), partitions)
    return partitions


def export_land_masks(
    features: DataFrame, regions: Sequence[Region], folder: str
) -> None:
    """Clip land polygons to each region's bounding box and write them to a new folder as GeoJSON."""
    land = clipping.clip_polygons(features.filter(charts.IS_LAND), regions)
    geojson.write_collections(land, folder, [*charts.FEATURE_KEY, "area_deg2"])


def export_overviews(
    classified: DataFrame, features: DataFrame, regions: Sequence[Region], folder: str
) -> None:
    """Write each region's overview map of one window's classified cells to a new folder as newline-delimited GeoJSON."""
    shapes = layers.overview_shapes(classified, features, regions)
    geojson.write_features(shapes, folder, ["kind", "shape_id", "label"])


def export_maps(
    warehouse: Warehouse, features: DataFrame, study: Study, folder: str
) -> None:
    """Export the stored primary window's ``overviews`` and the ``land`` masks to a new folder."""
    primary_partitions = filter_ready_units(
        get_region_window_partitions(study.leading(1)), warehouse.classified
    )
    export_overviews(
        warehouse.classified.read(primary_partitions),
        features,
        study.regions,
        f"{folder}/overviews",
    )
    export_land_masks(features, study.regions, f"{folder}/land")
