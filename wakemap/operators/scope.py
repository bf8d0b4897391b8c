"""Assign rows to regions and study windows, emitting one row per match when they overlap.

A small number of regions or windows is matched with inline predicates. Larger sets use an equi-join
with a broadcast lookup table built from the settings, so the cost per row does not grow with the
size of the study. Neither approach requires a shuffle.
"""

import math
import statistics
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from wakemap.execution import create_local_df, sql
from wakemap.functions import planar
from wakemap.functions.literals import any_of, in_date_ranges, text
from wakemap.settings import Region, StudyWindow

REGION_WINDOW = ("region", "window_name")

# Sentinel value that cannot collide with a configured region name.
GLOBAL_REGION = ""

INLINE_LIMIT = 12
_SQUARES_PER_WORLD = 64
# Maximum tiles per side of a bounding box, which limits the size of the broadcast table.
_TILES_PER_SIDE = 16


def fan_out(df: DataFrame, output_col: str, conditions: Mapping[str, str]) -> DataFrame:
    """Emit one copy of each row per matching condition, with the condition's key in ``output_col``."""
    match_exprs = ", ".join(
        f"if({condition}, {text(key)}, NULL)" for key, condition in conditions.items()
    )
    matched_df = df.filter(any_of(conditions.values()))
    return matched_df.selectExpr(
        f"explode(array({match_exprs or 'string(NULL)'})) AS {output_col}", "*"
    ).filter(f"{output_col} IS NOT NULL")


def assign_boxes(
    df: DataFrame,
    boxes: Mapping[str, planar.Box],
    x: str,
    y: str,
    everywhere: bool = False,
) -> DataFrame:
    """Emit one copy of each row per bounding box containing its point, with the box's name in ``region``.

    Bounds are inclusive. If ``everywhere`` is set, every row is also assigned to :data:`GLOBAL_REGION`.
    """
    if len(boxes) <= INLINE_LIMIT:
        conditions = {name: planar.in_box(x, y, box) for name, box in boxes.items()}
        return fan_out(
            df, "region", conditions | ({GLOBAL_REGION: "true"} if everywhere else {})
        )

    box_sizes = [
        max(east - west, north - south) for west, south, east, north in boxes.values()
    ]
    tile_size = max(
        statistics.median(box_sizes), max(box_sizes) / _TILES_PER_SIDE, 1e-6
    )
    tiles = [
        (name, tile_x, tile_y, west, south, east, north)
        for name, (west, south, east, north) in boxes.items()
        for tile_x in range(
            math.floor(west / tile_size), math.floor(east / tile_size) + 1
        )
        for tile_y in range(
            math.floor(south / tile_size), math.floor(north / tile_size) + 1
        )
    ]
    schema = "region string, _column bigint, _row bigint, _west double, _south double, _east double, _north double"
    wests, souths, easts, norths = zip(*boxes.values())
    join_condition = (
        f"{planar.tile(x, tile_size)} = _column AND {planar.tile(y, tile_size)} = _row"
        f" AND {x} BETWEEN _west AND _east AND {y} BETWEEN _south AND _north"
    )
    lookup_df = broadcast(create_local_df(df.sparkSession, tiles, schema))
    if everywhere:
        duplicated_df = df.selectExpr("*", "explode(array(true, false)) AS _placed")
        joined_df = duplicated_df.join(
            lookup_df, expr(f"_placed AND {join_condition}"), "left"
        )
        joined_df = joined_df.filter("region IS NOT NULL OR NOT _placed")
        return joined_df.selectExpr(
            f"nvl(region, {text(GLOBAL_REGION)}) AS region", *df.columns
        )
    candidates_df = df.filter(
        planar.in_box(x, y, (min(wests), min(souths), max(easts), max(norths)))
    )
    return candidates_df.join(lookup_df, expr(join_condition)).select(
        "region", *df.columns
    )


def assign_regions(
    df: DataFrame,
    regions: Sequence[Region],
    lon: str = "longitude",
    lat: str = "latitude",
    everywhere: bool = False,
) -> DataFrame:
    """Emit one copy of each row per ``region`` whose bounding box contains its position."""
    return assign_boxes(
        df, {region.name: region.box for region in regions}, lon, lat, everywhere
    )


def covering_boxes(
    df: DataFrame, west: str, south: str, east: str, north: str, world_width: float
) -> list[planar.Box]:
    """Return a few bounding boxes covering all row extents, for pruning the other side of a spatial join.

    Extents are first merged on a grid of 64 tiles across ``world_width``, which limits the data collected
    to the driver. The grid is then coarsened until few enough boxes remain for inline predicates.
    """
    tile_exprs = (
        planar.tile(bound, world_width / _SQUARES_PER_WORLD) for bound in (west, south)
    )
    bounds_aggs = sql(f"min({west})", f"min({south})", f"max({east})", f"max({north})")
    tile_extents = (
        df.filter(f"{west} IS NOT NULL AND {south} IS NOT NULL")
        .groupBy(*sql(*tile_exprs))
        .agg(*bounds_aggs)
        .collect()
    )
    boxes = {row[:2]: row[2:] for row in tile_extents}
    while len(boxes) > INLINE_LIMIT:
        merged = {}
        for (tile_x, tile_y), box in boxes.items():
            existing = merged.get((tile_x // 2, tile_y // 2), box)
            merged[tile_x // 2, tile_y // 2] = (
                *map(min, box[:2], existing[:2]),
                *map(max, box[2:], existing[2:]),
            )
        boxes = merged
    return sorted(boxes.values())


def assign_intersecting_regions(
    shapes_df: DataFrame, regions: Sequence[Region]
) -> DataFrame:
    """Emit one copy of each shape per ``region`` whose box intersects its extent (``min_lon`` to ``max_lat``)."""
    extent_cols = ("min_lon", "min_lat", "max_lon", "max_lat")
    return fan_out(
        shapes_df,
        "region",
        {r.name: planar.extent_intersects_box(*extent_cols, r.box) for r in regions},
    )


def date_in_windows_expr(windows: Sequence[StudyWindow]) -> str:
    """Return a SQL predicate that checks whether ``date`` falls in any of the windows."""
    return in_date_ranges("date", ((window.start, window.end) for window in windows))


def assign_windows(df: DataFrame, windows: Sequence[StudyWindow]) -> DataFrame:
    """Emit one copy of each row per window containing its ``date``, with the window's name in ``window_name``."""
    if len(windows) <= INLINE_LIMIT:
        return fan_out(
            df,
            "window_name",
            {window.name: date_in_windows_expr([window]) for window in windows},
        )

    window_dates = [(window.name, day) for window in windows for day in window.days]
    calendar_df = create_local_df(
        df.sparkSession, window_dates, "window_name string, date date"
    )
    return (
        df.filter(date_in_windows_expr(windows))
        .join(broadcast(calendar_df), "date")
        .select("window_name", *df.columns)
    )
