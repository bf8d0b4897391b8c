"""Rank the busiest cells in each region and window. Ties are broken by ascending cell id.

Spark limits each partition to its local top N before the shuffle, so no task sorts a whole grid.
"""

from pyspark.sql import DataFrame

from wakemap.execution import sql
from wakemap.functions.numeric import round_half_up
from wakemap.functions.ship_types import COMMERCIAL_CATEGORY
from wakemap.operators.grid import CELL_HEX, CELL_KEY, METRICS
from wakemap.operators.hexshapes import with_centre
from wakemap.operators.scope import REGION_WINDOW

_SHORT_METRICS = (
    "vessels",
    "pings",
    f"{round_half_up('median_sog', 1)} AS med_sog",
    f"{round_half_up('avg_sog', 1)} AS avg_sog",
)
_POSITION = ("round(lat, 5) AS lat", "round(lon, 5) AS lng")


def top_n_per_region_window(df: DataFrame, order_by: str, n: int) -> DataFrame:
    """Return the top ``n`` rows per region and window, with their row number in ``rank``."""
    rank_expr = f"row_number() OVER (PARTITION BY region, window_name ORDER BY {order_by}) AS rank"
    return df.selectExpr("*", rank_expr).filter(f"rank <= {n}")


def top_cells(cells_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` cells by distinct vessel count."""
    return top_n_per_region_window(cells_df, "vessels DESC, cell", n).selectExpr(
        *REGION_WINDOW, "rank", CELL_HEX, *_SHORT_METRICS
    )


def top_cells_located(cells_df: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` cells by distinct vessel count, with their centre coordinates."""
    ranked_df = with_centre(top_n_per_region_window(cells_df, "vessels DESC, cell", n))
    return ranked_df.selectExpr(*REGION_WINDOW, "rank", CELL_HEX, *METRICS, *_POSITION)


def top_commercial_by_category(cells_by_type_df: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` cargo or tanker rows by vessel count; a cell can appear once per category."""
    ranked_df = top_n_per_region_window(
        cells_by_type_df.filter(COMMERCIAL_CATEGORY), "vessels DESC, cell, category", n
    )
    return ranked_df.selectExpr(
        *REGION_WINDOW, "rank", "category", CELL_HEX, *_SHORT_METRICS
    )


def top_commercial_combined(cells_by_type_df: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` cells by combined cargo and tanker vessel count."""
    sum_aggs = sql("sum(vessels) AS cargo_tanker_vessels", "sum(pings) AS pings")
    combined_df = (
        cells_by_type_df.filter(COMMERCIAL_CATEGORY).groupBy(*CELL_KEY).agg(*sum_aggs)
    )
    ranked_df = top_n_per_region_window(
        combined_df, "cargo_tanker_vessels DESC, cell", n
    )
    return ranked_df.selectExpr(
        *REGION_WINDOW, "rank", CELL_HEX, "cargo_tanker_vessels", "pings"
    )


def top_commercial_located(cells_by_type_df: DataFrame, n: int = 20) -> DataFrame:
    """Return the first ``n`` commercial rows by category, then descending vessel count, with cell centres."""
    ranked_df = top_n_per_region_window(
        cells_by_type_df.filter(COMMERCIAL_CATEGORY), "category, vessels DESC, cell", n
    )
    return with_centre(ranked_df).selectExpr(
        *REGION_WINDOW, "rank", "category", CELL_HEX, *METRICS, *_POSITION
    )
