"""Approximate aggregates from mergeable sketches, for when rescanning the pings is too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wakemap.execution import sql
from wakemap.functions.literals import double
from wakemap.operators.grid import CELL_KEY
from wakemap.operators.scope import REGION_WINDOW, assign_windows
from wakemap.settings import StudyWindow

# 2**14 HyperLogLog registers give a standard error of 0.8%. Low-cardinality sketches take only a few bytes.
SKETCH_BITS = 14
SUMMARY_SCHEMA = (
    "region string, date date, cell bigint, pings bigint, knots double, fleet binary,"
    " speeds array<struct<tenths:int,n:bigint>>"
)

_FLEET_SKETCH_AGG = f"hll_sketch_agg(mmsi, {SKETCH_BITS}) AS fleet"


def daily_summaries(indexed_df: DataFrame) -> DataFrame:
    """Compute the ping count, speed sum, vessel HLL sketch and speed histogram per region, day and cell.

    Valid speeds fall into 401 bins of 0.1 knots, so each summary is at most about 13 KB.
    """
    # Sketch aggregation makes Spark sort by these keys, which is much faster with the highest-cardinality key first.
    group_keys = ("cell", "date", "region")
    binned_df = indexed_df.selectExpr(
        *group_keys, "mmsi", "sog", "int(rint(sog * 10)) AS tenths"
    )
    return (
        binned_df.groupingSets(
            [[*group_keys, "mmsi"], [*group_keys, "tenths"]],
            *group_keys,
            "mmsi",
            "tenths",
        )
        .agg(*sql("count(*) AS n", "sum(sog) AS knots"))
        .groupBy(*group_keys)
        .agg(
            *sql(
                "sum(if(tenths IS NULL, 0, n)) AS pings",
                "sum(if(tenths IS NULL, 0, knots)) AS knots",
                _FLEET_SKETCH_AGG,
                "collect_list(if(tenths IS NULL, NULL, struct(tenths, n))) AS speeds",
            )
        )
    )


def grid_from_summaries(
    summaries_df: DataFrame, windows: Sequence[StudyWindow]
) -> DataFrame:
    """Roll up the daily summaries into a grid for each window. Ping counts and mean speed remain exact."""
    return (
        assign_windows(summaries_df, windows)
        .selectExpr("*", "posexplode(speeds) AS (place, bar)")
        .groupBy("cell", *REGION_WINDOW)
        .agg(
            *sql(
                "sum(bar.n) AS pings",
                "sum(if(place = 0, knots, 0)) / sum(bar.n) AS avg_sog",
                "hll_sketch_estimate(hll_union_agg(if(place = 0, fleet, NULL))) AS approx_vessels",
                "percentile(bar.tenths, 0.5D, bar.n) / 10 AS approx_median_sog",
            )
        )
        .select(*CELL_KEY, "pings", "avg_sog", "approx_vessels", "approx_median_sog")
    )


def rolling_fleet(reports_df: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct vessels for each day and for the trailing ``window_days`` calendar days ending on it."""
    return (
        reports_df.groupBy("date")
        .agg(*sql("count(*) AS pings", _FLEET_SKETCH_AGG))
        .selectExpr(
            "*",
            f"explode(sequence(date, date_add(date, {window_days - 1}))) AS file_date",
        )
        .groupBy("file_date")
        .agg(
            *sql(
                "max(if(date = file_date, pings, NULL)) AS pings",
                "max(if(date = file_date, hll_sketch_estimate(fleet), NULL)) AS approx_vessels",
                f"hll_sketch_estimate(hll_union_agg(fleet)) AS approx_vessels_{window_days}d",
            )
        )
        .filter("pings IS NOT NULL")
    )


def transit_quantiles(
    pixels_df: DataFrame, probabilities: Sequence[float] = (0.5, 0.9, 0.98)
) -> DataFrame:
    """Compute approximate transit quantiles over nonzero pixels, with a relative rank error of at most 1e-4."""
    probabilities_expr = f"array({', '.join(map(double, probabilities))})"
    return (
        pixels_df.filter("transits > 0")
        .selectExpr(
            "count(*) AS pixels",
            f"percentile_approx(transits, {probabilities_expr}, 10000) AS quantiles",
        )
        .selectExpr("*", f"posexplode({probabilities_expr}) AS (place, quantile_level)")
        .selectExpr("quantile_level", "pixels", "quantiles[place] AS approx_transits")
    )
