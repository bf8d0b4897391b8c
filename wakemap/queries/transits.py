"""Queries that process the independent annual transit raster and compare it with the cell labels."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wakemap.execution import materialize, materialize_as_parquet
from wakemap.operators import raster, tracks
from wakemap.operators.grid import CELL_KEY
from wakemap.plans import maps
from wakemap.plans.warehouse import Warehouse
from wakemap.queries.traffic import TrafficDataset

log = logging.getLogger(__name__)


def raster_clip(spark: SparkSession, folder: str) -> DataFrame:
    """Clip the raster to each region's bounding box, store each clip with its own origin, and return the clips."""
    data = TrafficDataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    maps.clip_raster(warehouse, data.transit_pixels, data.regions)
    return warehouse.raster_clips.read().drop("pixel_size")


def raster_regrid(spark: SparkSession, folder: str) -> DataFrame:
    """Resample the raster to log-scaled averages on a longitude/latitude grid, for comparison with the cell map."""
    regridded = materialize(raster.regrid(TrafficDataset(spark, folder).transit_pixels))
    log.info(
        "west, south, east and north of the regridded raster: %s",
        raster.extent(regridded),
    )
    return regridded


def raster_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sample the transit count at the centre of each commercial cell."""
    data = TrafficDataset(spark, folder)
    return raster.sample(
        data.commercial.select(*CELL_KEY, "label"), data.transit_pixels
    )


def transit_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the median transit count per class, to validate the labels against the raster."""
    return raster.transit_by_label(raster_sample(spark, folder))


def transit_background_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each class's lift over the raster's background level, to validate the detected lanes."""
    data = TrafficDataset(spark, folder)
    label_stats = raster.transit_by_label(
        raster.sample(data.commercial, data.transit_pixels)
    )
    return raster.background_lift(label_stats, data.transit_pixels, data.study.regions)


def corridor_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much of the raster's high-traffic area each class covers, and how much is missed."""
    data = TrafficDataset(spark, folder)
    return raster.corridor_coverage(
        data.commercial, data.transit_pixels, data.study.regions
    )


def track_transit_raster(spark: SparkSession, folder: str) -> DataFrame:
    """Write a raster of track counts, independent of speed and reporting rate, and join the reference counts."""
    data = TrafficDataset(spark, folder)
    track_raster = materialize_as_parquet(
        raster.with_georeference(
            raster.track_transits(tracks.track_steps(data.valid_reports))
        )
    )
    joined = track_raster.join(data.transit_pixels, ["px", "py"], "left")
    return joined.selectExpr(
        "px", "py", "tracks", "vessels", "transits AS known_transits"
    )
