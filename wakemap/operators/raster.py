"""Clip, regrid and sample the transit raster, represented as a table of pixels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from wakemap.execution import (
    broadcast_if_small,
    create_local_df,
    materialize,
    sql,
    union,
)
from wakemap.functions import planar
from wakemap.functions.earth import PixelGrid
from wakemap.functions.literals import any_of, double, text
from wakemap.functions.numeric import TOLERANCE
from wakemap.operators.grid import with_region_cell
from wakemap.operators.hexshapes import distinct_cells, with_centre
from wakemap.operators.scope import REGION_WINDOW, covering_boxes, assign_boxes
from wakemap.settings import Region

TRANSIT_GRID = PixelGrid()
# Side length, in degrees, of each square in a regridded raster.
SQUARE_SIZE = 0.001
# A pixel is busy if its transit count exceeds this quantile of its region's nonzero pixels.
BUSY_QUANTILE = 0.9
UNVISITED = "unvisited"
MEDIAN_TRANSIT = "bigint(median(transits)) AS median_transit"

_MIN_OVERLAP = double(1e-9)


def _assign_pixel_regions(
    pixels_df: DataFrame, regions: Sequence[Region], grid: PixelGrid
) -> DataFrame:
    return assign_boxes(
        pixels_df,
        {region.name: grid.pixels_centred_in(region.box) for region in regions},
        "px",
        "py",
    )


def clip(
    pixels_df: DataFrame, regions: Sequence[Region], grid: PixelGrid = TRANSIT_GRID
) -> DataFrame:
    """Return the pixels centred in each region's bounding box, adding indices relative to the box's origin."""
    origin_rows = [
        (region.name, *grid.pixels_centred_in(region.box)[:2]) for region in regions
    ]
    origins_df = create_local_df(
        pixels_df.sparkSession, origin_rows, "region string, px0 bigint, py0 bigint"
    )
    pixel_size = double(grid.pixel_size)
    return (
        _assign_pixel_regions(pixels_df, regions, grid)
        .join(broadcast(origins_df), "region")
        .selectExpr(
            *("region", "px", "py", "px - px0 AS clip_px", "py - py0 AS clip_py"),
            f"{double(grid.origin_x)} + {pixel_size} * px0 AS origin_x",
            f"{double(grid.origin_y)} - {pixel_size} * py0 AS origin_y",
            "transits",
            f"{pixel_size} AS pixel_size",
        )
    )


def regrid(
    pixels_df: DataFrame,
    square_size: float = SQUARE_SIZE,
    grid: PixelGrid = TRANSIT_GRID,
) -> DataFrame:
    """Resample pixels to a longitude/latitude grid by area-weighted mean, keeping only squares with traffic."""

    def overlap_expr(index: str, low: str, high: str) -> str:
        return f"least({high}, ({index} + 1) * {double(square_size)}) - greatest({low}, {index} * {double(square_size)})"

    pixel_bounds = (
        f"{grid.west_of('px')} AS west, {grid.west_of('px + 1')} AS east,"
        f" {grid.north_of('py + 1')} AS south, {grid.north_of('py')} AS north"
    )
    return (
        pixels_df.filter("transits IS NOT NULL")
        .selectExpr("transits", f"inline(array(struct({pixel_bounds})))")
        .selectExpr(
            "*",
            f"explode(sequence({planar.tile('west', square_size)}, {planar.tile('east', square_size)})) AS ix",
        )
        .selectExpr(
            "*",
            f"explode(sequence({planar.tile('south', square_size)}, {planar.tile('north', square_size)})) AS iy",
        )
        .selectExpr(
            "*",
            f"{overlap_expr('ix', 'west', 'east')} AS width",
            f"{overlap_expr('iy', 'south', 'north')} AS height",
        )
        .filter(f"width >= {_MIN_OVERLAP} AND height >= {_MIN_OVERLAP}")
        .groupBy("ix", "iy")
        .agg(
            *sql(
                "sum(transits * width * height) / sum(width * height) AS mean_transits"
            )
        )
        .filter("mean_transits > 0")
        .selectExpr("*", "log1p(mean_transits) AS log_transits")
    )


def extent(
    squares_df: DataFrame, square_size: float = SQUARE_SIZE
) -> planar.Box | None:
    """Return the (west, south, east, north) bounds of a regridded raster in degrees, or None if it is empty."""
    bounds = squares_df.selectExpr(
        "min(ix)", "min(iy)", "max(ix) + 1", "max(iy) + 1"
    ).first()
    return None if bounds[0] is None else tuple(index * square_size for index in bounds)


def sample(
    cells_df: DataFrame, pixels_df: DataFrame, grid: PixelGrid = TRANSIT_GRID
) -> DataFrame:
    """Sample the raster at each cell's centre, adding ``px``, ``py`` and ``transits`` (null if there is no data).

    There are far fewer cells than pixels, so a broadcast join usually avoids shuffling the raster.
    The raster scan is pruned to bounding boxes around the cells.
    """
    pixel_exprs = (f"{grid.column_of('lon')} AS px", f"{grid.row_of('lat')} AS py")
    cell_pixels_df = broadcast_if_small(
        with_centre(distinct_cells(cells_df)).selectExpr("cell", *pixel_exprs)
    )
    boxes = covering_boxes(cell_pixels_df, "px", "py", "px", "py", grid.world_pixels)
    matched_df = pixels_df.filter(
        any_of(planar.in_box("px", "py", box) for box in boxes)
    ).join(cell_pixels_df, ["px", "py"])
    samples_df = (
        union(cell_pixels_df, matched_df)
        .groupBy("cell", "px", "py")
        .agg(*sql("max(transits) AS transits"))
    )
    return cells_df.join(samples_df, "cell").select(
        *cells_df.columns, "px", "py", "transits"
    )


def transit_by_label(sampled_df: DataFrame) -> DataFrame:
    """Compute the median transit count per region, window and class label."""
    return sampled_df.groupBy(*REGION_WINDOW, "label").agg(
        *sql("count(*) AS n", "count(transits) AS sampled", MEDIAN_TRANSIT)
    )


def background_lift(
    label_stats_df: DataFrame,
    pixels_df: DataFrame,
    regions: Sequence[Region],
    grid: PixelGrid = TRANSIT_GRID,
) -> DataFrame:
    """Compare each class's median transit count with the median and 90th percentile of its region's nonzero pixels.

    Exact percentiles are affordable because transits are counts, with a few thousand distinct values per region.
    """
    baselines_df = (
        _assign_pixel_regions(pixels_df.filter("transits > 0"), regions, grid)
        .groupBy("region")
        .agg(*sql("percentile(transits, array(0.5D, 0.9D)) AS levels"))
    )
    return label_stats_df.join(broadcast(baselines_df), "region", "left").selectExpr(
        *(
            *REGION_WINDOW,
            "label",
            "median_transit",
            "levels[0] AS p50",
            "levels[1] AS p90",
        ),
        "median_transit / levels[0] AS lift",
        "median_transit > levels[1] AS above_p90",
    )


def corridor_coverage(
    commercial_df: DataFrame,
    pixels_df: DataFrame,
    regions: Sequence[Region],
    grid: PixelGrid = TRANSIT_GRID,
) -> DataFrame:
    """Compute each commercial class's coverage of nonzero and busy pixels, plus the unvisited remainder.

    Pixels are counted per cell once. A window's unvisited count is the region total minus its covered pixels.
    """
    nonzero_df = _assign_pixel_regions(pixels_df.filter("transits > 0"), regions, grid)
    thresholds_df = nonzero_df.groupBy("region").agg(
        *sql(f"percentile(transits, {double(BUSY_QUANTILE)}) AS level")
    )
    centres_df = nonzero_df.join(broadcast(thresholds_df), "region").selectExpr(
        "region",
        f"{grid.west_of('px + 0.5D')} AS longitude",
        f"{grid.north_of('py + 0.5D')} AS latitude",
        f"transits - level > {double(TOLERANCE)} AS busy",
    )
    pixels_by_cell = with_region_cell(centres_df, regions).groupBy("region", "cell")
    pixels_by_cell = materialize(
        pixels_by_cell.agg(*sql("count(*) AS pixels", "count_if(busy) AS busy_pixels"))
    )
    region_totals_df = pixels_by_cell.groupBy("region").agg(
        *sql("sum(pixels) AS all_pixels", "sum(busy_pixels) AS all_busy")
    )
    unvisited_expr = (
        f"struct({text(UNVISITED)} AS label, all_pixels - sum(pixels) AS pixels,"
        " all_busy - sum(busy_pixels) AS busy_pixels)"
    )
    return (
        commercial_df.join(pixels_by_cell, ["region", "cell"], "left")
        .groupBy(*REGION_WINDOW, "label")
        .agg(
            *sql(
                "nvl(sum(pixels), 0) AS pixels",
                "nvl(sum(busy_pixels), 0) AS busy_pixels",
            )
        )
        .join(broadcast(region_totals_df), "region")
        .groupBy(*REGION_WINDOW, "all_pixels", "all_busy")
        .agg(
            *sql(
                f"collect_list(struct(label, pixels, busy_pixels)) || array({unvisited_expr}) AS labels"
            )
        )
        .selectExpr(*REGION_WINDOW, "inline(labels)", "all_busy")
        .filter("pixels > 0")
        .selectExpr(
            "*",
            "busy_pixels / pixels AS busy_share",
            "try_divide(busy_pixels, all_busy) AS coverage",
        )
        .drop("all_busy")
    )


def track_transits(segments_df: DataFrame, grid: PixelGrid = TRANSIT_GRID) -> DataFrame:
    """Rasterise straight track segments and count the distinct tracks and vessels crossing each pixel.

    Each segment is split by pixel column and covers the rows between its entry and exit points in that column.
    Visited pixels are shuffled as one 64-bit mask per 8x8 tile, for each track and for each vessel overall.
    """
    endpoints = (
        f"struct({grid.across(f'{prefix}longitude')} AS x, {grid.down(f'{prefix}latitude')} AS y)"
        for prefix in ("last_", "")
    )

    def interpolate_y(x: str) -> str:
        return f"west.y + ({x} - west.x) / (east.x - west.x) * (east.y - west.y)"

    entry_row = f"floor(if(px = floor(west.x), west.y, {interpolate_y('px')}))"
    # A column's east edge is exclusive, so a row first reached at that edge is not counted in this column.
    exit_row = f"""CASE WHEN px = floor(east.x) THEN floor(east.y)
        WHEN east.y > west.y THEN ceil({interpolate_y("px + 1")}) - 1 ELSE floor({interpolate_y("px + 1")}) END"""
    return (
        segments_df.selectExpr(
            "mmsi",
            "track",
            f"inline(array(struct({', '.join(endpoints)}))) AS (start, end)",
        )
        .selectExpr(
            "mmsi", "track", "least(start, end) AS west", "greatest(start, end) AS east"
        )
        .selectExpr("*", "explode(sequence(floor(west.x), floor(east.x))) AS px")
        .selectExpr(
            "mmsi", "track", "px", f"explode(sequence({entry_row}, {exit_row})) AS py"
        )
        .selectExpr("mmsi", "px", "py", "explode(array(track, NULL)) AS track")
        .groupBy(
            *sql(
                "shiftright(px, 3) AS tile_x",
                "shiftright(py, 3) AS tile_y",
                "mmsi",
                "track",
            )
        )
        .agg(*sql("bit_or(shiftleft(1L, int((px & 7) * 8 + (py & 7)))) AS visited"))
        .selectExpr("*", "explode(sequence(0, 63)) AS place")
        .filter("bit_get(visited, place) = 1")
        .groupBy(*sql("tile_x * 8 + place DIV 8 AS px", "tile_y * 8 + place % 8 AS py"))
        .agg(*sql("count(track) AS tracks", "count_if(track IS NULL) AS vessels"))
    )


def with_georeference(
    pixels_df: DataFrame, grid: PixelGrid = TRANSIT_GRID
) -> DataFrame:
    """Add the origin and pixel size columns needed to georeference a stored raster."""
    return pixels_df.withColumns(
        {
            name: lit(getattr(grid, name))
            for name in ("origin_x", "origin_y", "pixel_size")
        }
    )
