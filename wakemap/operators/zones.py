"""Graph algorithms on the hexagon grid: connected components per class and shortest paths along lanes.

Both are traversals of unbounded depth that would need hundreds of shuffles at one per hop. Instead,
the grid is partitioned into blocks by ancestor cell, each with a halo of neighbouring cells. A task
solves a whole block locally, and later iterations revisit only blocks whose halo has been updated.
The iteration count grows with the number of blocks a path crosses, not with its length.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wakemap.execution import IterationStateStore, sql
from wakemap.functions import cells as cell_ids
from wakemap.functions.literals import is_in, text
from wakemap.operators.block_search import relax_shortest_paths
from wakemap.operators.classify import HARBOR, IS_ACTIVE, IS_COMMERCIAL, LANE
from wakemap.operators.grid import CELL_KEY
from wakemap.operators.hexindex import with_cell
from wakemap.operators.scope import REGION_WINDOW

# A block is the ancestor cell this many levels up, so it holds at most 7**6 = 117,649 cells plus its halo.
BLOCK_LEVELS = 6


def with_neighbours(cells: DataFrame) -> DataFrame:
    """Add ``neighbours``, the ids of the cells adjacent to each row's ``cell``. Input rows must be distinct."""
    centres = cells.selectExpr("*", f"inline({cell_ids.neighbour_centres('cell')})")
    indexed = with_cell(
        centres,
        cell_ids.resolution("cell"),
        latitude="lat",
        longitude="lon",
        name="neighbour",
    )
    return indexed.groupBy(*cells.columns).agg(
        *sql("collect_list(neighbour) AS neighbours")
    )


def spread(
    cells: DataFrame,
    keys: Sequence[str],
    origin_condition: str,
    step_cost: int,
    block_levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """Add each cell's nearest ``origin`` and shortest-path distance in ``steps``, breaking ties by lowest origin id.

    Paths start at cells matching ``origin_condition`` and traverse adjacent cells with the same
    ``keys``. Both columns are null for unreachable cells.
    """
    block_id = f"shiftright(c, {cell_ids.BASE_SHIFT} - 3 * greatest({cell_ids.resolution('c')} - {block_levels}, 0))"
    state_store = IterationStateStore(cells.sparkSession)
    state = state_store.write(
        with_neighbours(cells).selectExpr(
            "*",
            f"array_distinct(transform(array_append(neighbours, cell), c -> {block_id})) AS blocks",
            f"if({origin_condition}, struct(0 AS steps, cell AS origin), NULL) AS best",
        )
    )
    static_cols = state.columns[:-1]
    result_schema = state.selectExpr(*keys, "cell", "best.*").schema.toNullable()
    active_blocks = None
    while True:
        block_cells = state.selectExpr(
            *keys, "cell", "neighbours", "best.*", "explode(blocks) AS block"
        )
        if active_blocks is not None:
            block_cells = block_cells.join(active_blocks, [*keys, "block"], "left_semi")
        paths = (
            block_cells.groupBy(*keys, "block")
            .applyInArrow(
                lambda table: relax_shortest_paths(table, step_cost), result_schema
            )
            .filter("origin IS NOT NULL")
            .groupBy(*keys, "cell")
            .agg(
                *sql(
                    "min(struct(steps, origin)) AS low",
                    "max(struct(steps, origin)) AS high",
                    "count(*) AS views",
                )
            )
        )
        # Propagate an improved path unless every block containing the cell has already found it.
        should_propagate = "(best IS NULL OR low < best) AND (low < high OR views < size(blocks)) AS news"
        updated = state.join(paths, [*keys, "cell"], "left").selectExpr(
            *static_cols, "nvl(low, best) AS best", should_propagate
        )
        state = state_store.write(updated)
        active_blocks = state.filter("news").selectExpr(
            *keys, "explode(blocks) AS block"
        )
        if active_blocks.isEmpty():
            return state.selectExpr(*cells.columns, "best.*")


def connected_zones(
    classified: DataFrame, block_levels: int = BLOCK_LEVELS
) -> DataFrame:
    """Group adjacent commercial cells of the same class into zones, each identified by its lowest cell id."""
    keys = [*REGION_WINDOW, "label"]
    active = classified.filter(f"{IS_COMMERCIAL} AND {IS_ACTIVE}").select(
        *keys, "cell", "pings"
    )
    zoned = spread(
        active, keys, "true", step_cost=0, block_levels=block_levels
    ).withColumnRenamed("origin", "zone_id")
    sizes = zoned.groupBy(*keys, "zone_id").agg(
        *sql("count(*) AS zone_cells", "sum(pings) AS zone_pings")
    )
    return zoned.join(sizes, [*keys, "zone_id"]).select(
        *CELL_KEY, "label", "zone_id", "zone_cells", "zone_pings"
    )


def lane_steps_from_harbor(
    classified: DataFrame, block_levels: int = BLOCK_LEVELS
) -> DataFrame:
    """Find each commercial lane cell's nearest harbor cell and the hop count to it along the lane."""
    nodes = classified.filter(
        f"{IS_COMMERCIAL} AND {is_in('label', (LANE, HARBOR))}"
    ).select(*CELL_KEY, "label")
    distances = spread(
        nodes,
        REGION_WINDOW,
        f"label = {text(HARBOR)}",
        step_cost=1,
        block_levels=block_levels,
    )
    return distances.filter(f"label = {text(LANE)}").selectExpr(
        *CELL_KEY, "steps", "origin AS harbor_cell"
    )
