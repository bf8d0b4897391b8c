"""Compare study windows by per-cell density, totals and label stability."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from wakemap.execution import create_local_df, sql, union
from wakemap.functions.literals import is_in, double, text, texts
from wakemap.operators.classify import (
    ALL_TRAFFIC,
    ANCHORED,
    HARBOR,
    IS_ACTIVE,
    IS_COMMERCIAL,
    LANE,
)
from wakemap.operators.grid import CELL_HEX
from wakemap.operators.scope import REGION_WINDOW
from wakemap.settings import Region, StudyWindow

# Cap the diverging colour scale at this quantile of the absolute differences so outliers do not dominate it.
SCALE_QUANTILE = 0.98
SEASONAL_SCHEMA = (
    "region string, measure string, value_a bigint, value_b bigint, ratio double"
)
_CLASS_MEASURES = {
    "lane_cells": LANE,
    "anchored_cells": ANCHORED,
    "maneuvering_cells": HARBOR,
}


def _sum_in_window_expr(window_name: str, value_col: str) -> str:
    return f"sum(if(window_name = {text(window_name)}, {value_col}, 0))"


def temporal_diff(cells: DataFrame, window_a: str, window_b: str) -> DataFrame:
    """Compute each cell's vessel count difference (A minus B), normalized to ``t`` in [0, 1] for a diverging map."""
    diff_df = (
        cells.filter(is_in("window_name", (window_a, window_b)))
        .groupBy("region", "cell")
        .agg(
            *sql(
                f"{_sum_in_window_expr(window_a, 'vessels')} AS va",
                f"{_sum_in_window_expr(window_b, 'vessels')} AS vb",
            )
        )
        .selectExpr("*", "va - vb AS diff")
    )
    vmax_expr = (
        f"nvl(nullif(percentile(abs(diff), {double(SCALE_QUANTILE)}), 0D), 1D) AS vmax"
    )
    return diff_df.join(
        broadcast(diff_df.groupBy("region").agg(*sql(vmax_expr))), "region"
    ).selectExpr(
        *(
            "region",
            "cell",
            CELL_HEX,
            f"{text(window_a)} AS window_a",
            f"{text(window_b)} AS window_b",
        ),
        *(
            "va",
            "vb",
            "diff",
            "vmax",
            "least(greatest(0.5D + diff / (2 * vmax), 0D), 1D) AS t",
        ),
    )


def seasonal_summary(
    window_pings: DataFrame,
    classified_df: DataFrame,
    regions: Sequence[Region],
    window_a: str,
    window_b: str,
) -> DataFrame:
    """Compute fleet size, vessel-cell visits and commercial class sizes for two windows, with their ratios."""
    fleet_sizes_df = window_pings.groupBy(*REGION_WINDOW).agg(
        *sql("'vessels' AS measure", "count(DISTINCT mmsi) AS value")
    )
    when_clauses = " ".join(
        f"WHEN label = {text(label)} THEN {text(name)}"
        for name, label in _CLASS_MEASURES.items()
    )
    cell_measures_df = classified_df.filter(
        f"NOT {IS_COMMERCIAL} OR {IS_ACTIVE}"
    ).selectExpr(
        *REGION_WINDOW,
        f"CASE WHEN stratum = {text(ALL_TRAFFIC)} THEN 'vessel_cell_visits' {when_clauses} END AS measure",
        f"if({IS_COMMERCIAL}, 1, vessels) AS value",
    )
    measures = ("vessels", "vessel_cell_visits", *_CLASS_MEASURES)
    zero_fill_df = create_local_df(
        classified_df.sparkSession,
        [
            (region.name, window_a, measure, 0)
            for region in regions
            for measure in measures
        ],
        "region string, window_name string, measure string, value bigint",
    )
    return (
        union(fleet_sizes_df, cell_measures_df, zero_fill_df)
        .groupBy("region", "measure")
        .agg(
            *sql(
                f"{_sum_in_window_expr(window_a, 'value')} AS value_a",
                f"{_sum_in_window_expr(window_b, 'value')} AS value_b",
            )
        )
        .selectExpr("*", "try_divide(value_a, value_b) AS ratio")
    )


def label_stability(
    classified_df: DataFrame, windows: Sequence[StudyWindow]
) -> DataFrame:
    """Compute the Jaccard similarity of each commercial class's cells for every pair of windows.

    Cells are pre-aggregated by the set of windows in which they have the label, so window pairs
    are joined to a few distinct sets instead of to every cell.
    """
    commercial_df = classified_df.filter(IS_COMMERCIAL)
    ordered_windows_expr = f"array_intersect({texts(window.name for window in windows)}, collect_set(window_name))"
    window_pairs_df = (
        commercial_df.groupBy("region")
        .agg(*sql(f"{ordered_windows_expr} AS present"))
        .selectExpr("*", "posexplode(present) AS (place, window_a)")
        .selectExpr(
            "region",
            "window_a",
            "explode(slice(present, place + 2, size(present))) AS window_b",
        )
    )
    in_a = "array_contains(held, window_a)"
    in_b = "array_contains(held, window_b)"
    return (
        commercial_df.filter(IS_ACTIVE)
        .groupBy("region", "label", "cell")
        .agg(*sql(f"{ordered_windows_expr} AS held"))
        .groupBy("region", "label", "held")
        .agg(*sql("count(*) AS n"))
        .join(window_pairs_df, "region")
        .filter(f"{in_a} OR {in_b}")
        .groupBy("region", "window_a", "window_b", "label")
        .agg(
            *sql(
                f"sum(if({in_a}, n, 0)) AS cells_a",
                f"sum(if({in_b}, n, 0)) AS cells_b",
                f"sum(if({in_a} AND {in_b}, n, 0)) AS shared",
                "sum(n) AS either",
            )
        )
        .selectExpr("*", "shared / either AS jaccard")
    )
