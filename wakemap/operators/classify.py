"""Classify grid cells using two percentile thresholds computed from each grid's own distribution.

Anchorages have few vessels but many pings, so they use a ping count threshold; lanes and harbors use
a distinct vessel threshold. Marinas dominate an all-traffic density map, so cargo ships and tankers
are also classified separately, as the commercial stratum, with their own thresholds.
"""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from wakemap.execution import materialize, sql
from wakemap.functions.literals import double, text
from wakemap.functions.numeric import TOLERANCE, rounded_mean
from wakemap.functions.ship_types import COMMERCIAL_CATEGORY, is_commercial
from wakemap.operators.grid import CELL_HEX, CELL_KEY, METRICS, compute_metrics
from wakemap.operators.scope import REGION_WINDOW
from wakemap.settings import Study, Thresholds

ANCHORED = "anchored/moored"
LANE = "shipping lane"
HARBOR = "maneuvering/harbor"
UNCLASSIFIED = "unclassified"
ACTIVE_LABELS = (ANCHORED, LANE, HARBOR)

ALL_TRAFFIC = "all"
COMMERCIAL = "commercial"
STRATUM_KEY = (*REGION_WINDOW, "stratum")

IS_COMMERCIAL = f"stratum = {text(COMMERCIAL)}"
IS_ACTIVE = f"label != {text(UNCLASSIFIED)}"
# A class size outside this range suggests that the thresholds do not suit the region.
HEALTHY_CLASS_CELLS = (5, 500)

_IS_MISTUNED = (
    f"cells NOT BETWEEN {HEALTHY_CLASS_CELLS[0]} AND {HEALTHY_CLASS_CELLS[1]}"
)
_TOLERANCE_SQL = double(TOLERANCE)


def filter_commercial_by_label(classified_df: DataFrame, label: str) -> DataFrame:
    """Return the commercial cells with the given label."""
    return classified_df.filter(f"{IS_COMMERCIAL} AND label = {text(label)}")


def build_label_expr(
    anchor_sog_max: str,
    lane_sog_min: str,
    vessel_threshold="vessels_gate",
    ping_threshold="pings_gate",
) -> str:
    """Build the SQL expression that labels a cell using the first matching rule."""
    meets_vessel_threshold = f"vessels >= {vessel_threshold} - {_TOLERANCE_SQL}"
    return f"""CASE
        WHEN median_sog < {anchor_sog_max} - {_TOLERANCE_SQL} AND pings >= {ping_threshold} - {_TOLERANCE_SQL} THEN {text(ANCHORED)}
        WHEN median_sog >= {lane_sog_min} - {_TOLERANCE_SQL} AND {meets_vessel_threshold} THEN {text(LANE)}
        WHEN {meets_vessel_threshold} THEN {text(HARBOR)}
        ELSE {text(UNCLASSIFIED)} END"""


def _blend_aggregates(condition: str = "true") -> list[str]:
    """Build aggregates over category rows matching ``condition``: summed counts and ping-weighted speeds."""
    filter_clause = f"FILTER (WHERE {condition})"
    speed_exprs = (
        f"if(count(*) {filter_clause} = 1, max({speed_col}) {filter_clause}, sum({speed_col} * pings) {filter_clause} / sum(pings) {filter_clause}) AS {speed_col}"
        for speed_col in ("median_sog", "avg_sog")
    )
    return [
        f"sum(vessels) {filter_clause} AS vessels",
        f"sum(pings) {filter_clause} AS pings",
        *speed_exprs,
    ]


def commercial_stratum(
    cells_by_type: DataFrame, counts: Sequence[str] = ()
) -> DataFrame:
    """Merge each cell's cargo and tanker rows into one. A vessel reporting both categories is counted twice.

    The columns named in ``counts`` are summed over all of the cell's categories.
    """
    sum_exprs = (f"sum({name}) AS {name}" for name in counts)
    input_df = cells_by_type if counts else cells_by_type.filter(COMMERCIAL_CATEGORY)
    blended_df = (
        input_df.groupBy(*CELL_KEY)
        .agg(*sql(*_blend_aggregates(COMMERCIAL_CATEGORY), *sum_exprs))
        .filter("pings > 0")
    )
    return blended_df.selectExpr(
        *REGION_WINDOW,
        f"{text(COMMERCIAL)} AS stratum",
        "cell",
        CELL_HEX,
        *METRICS,
        *counts,
    )


def strata(cells: DataFrame, cells_by_type: DataFrame) -> DataFrame:
    """Build the all-traffic and commercial strata from the two grid tables."""
    all_traffic_df = cells.selectExpr(
        *REGION_WINDOW, f"{text(ALL_TRAFFIC)} AS stratum", "cell", "cell_hex", *METRICS
    )
    return all_traffic_df.unionByName(commercial_stratum(cells_by_type))


def aggregate_strata(pings: DataFrame, study: Study) -> DataFrame:
    """Aggregate cell-indexed pings into both strata in a single pass."""
    category_expr = f"explode(if({COMMERCIAL_CATEGORY}, array(NULL, category), array(NULL))) AS category"
    metrics_df = compute_metrics(
        pings.selectExpr(*CELL_KEY, "mmsi", "sog", category_expr), study, ["category"]
    )
    stratum_expr = (
        f"if(category IS NULL, {text(ALL_TRAFFIC)}, {text(COMMERCIAL)}) AS stratum"
    )
    blended_df = metrics_df.groupBy(*sql(*CELL_KEY, stratum_expr)).agg(
        *sql(*_blend_aggregates())
    )
    return blended_df.selectExpr(*STRATUM_KEY, "cell", CELL_HEX, *METRICS)


def compute_activity_thresholds(cells: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Compute each stratum's vessel and ping thresholds as exact, interpolated percentiles.

    ``percentile`` keeps one counter per distinct value. Integer counts that sum to n pings have
    fewer than sqrt(2n) distinct values, so a trillion pings need under 1.5 million counters.
    """
    return cells.groupBy(*STRATUM_KEY).agg(
        *sql(
            f"percentile(vessels, {double(thresholds.activity_quantile)}) AS vessels_gate",
            f"percentile(pings, {double(thresholds.anchor_ping_quantile)}) AS pings_gate",
            "count(*) AS n_cells",
        )
    )


def classify(cells: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add activity thresholds and a ``label`` to the cells of one or more strata."""
    materialized_df = materialize(cells)
    return label(
        materialized_df,
        compute_activity_thresholds(materialized_df, thresholds),
        thresholds,
    )


def label(
    cells: DataFrame, activity_thresholds_df: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Label cells using the output of :func:`compute_activity_thresholds` (two rows per region and window)."""
    label_expr = build_label_expr(
        double(thresholds.anchor_sog_max), double(thresholds.lane_sog_min)
    )
    return cells.join(broadcast(activity_thresholds_df), list(STRATUM_KEY)).selectExpr(
        "*", f"{label_expr} AS label"
    )


def classify_commercial(
    pings: DataFrame,
    study: Study,
    counts: Mapping[str, str] | None = None,
    also_counted: str = "false",
) -> DataFrame:
    """Build and classify the commercial stratum from cell-indexed pings.

    ``counts`` maps output columns to conditions; each column counts the cell's matching commercial
    pings. Pings matching ``also_counted`` are included in those counts too, but not in the metrics.
    """
    filtered_df = pings.filter(f"{is_commercial(study.vessel_types)} OR {also_counted}")
    metrics_df = compute_metrics(filtered_df, study, ["category"], counts=counts)
    return classify(
        commercial_stratum(metrics_df, list(counts or ())), study.thresholds
    )


def class_counts(classified_df: DataFrame) -> DataFrame:
    """Count cells per :func:`classify` label, with the thresholds used, and flag sizes that suggest mistuning."""
    threshold_cols = ("vessels_gate", "pings_gate", "n_cells")
    return (
        classified_df.groupBy(*STRATUM_KEY, "label", *threshold_cols)
        .agg(*sql("count(*) AS cells"))
        .selectExpr(
            *STRATUM_KEY,
            "label",
            "cells",
            *threshold_cols,
            f"sum(if({IS_ACTIVE}, cells, 0)) OVER (PARTITION BY region, window_name, stratum) AS active_cells",
            f"{IS_ACTIVE} AND {_IS_MISTUNED} AS mistuned",
        )
    )


def class_sanity_flags(classified_df: DataFrame) -> DataFrame:
    """Return active classes whose cell count is outside the expected range, including empty classes."""
    size_structs = ", ".join(
        f"struct({text(name)} AS label, count_if(label = {text(name)}) AS cells)"
        for name in ACTIVE_LABELS
    )
    finding_expr = f"CASE WHEN cells = 0 THEN 'empty' WHEN cells < {HEALTHY_CLASS_CELLS[0]} THEN 'small' ELSE 'large' END"
    return (
        classified_df.groupBy(*STRATUM_KEY)
        .agg(*sql(f"array({size_structs}) AS sizes"))
        .selectExpr(*STRATUM_KEY, "inline(sizes)")
        .filter(_IS_MISTUNED)
        .selectExpr("*", f"{finding_expr} AS finding")
    )


def gate_boundary_check(classified_df: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Summarize pings per label for stationary commercial cells. The ping threshold should separate the ranges."""
    return (
        classified_df.filter(
            f"{IS_COMMERCIAL} AND median_sog < {double(thresholds.anchor_sog_max)} - {_TOLERANCE_SQL}"
        )
        .groupBy(*REGION_WINDOW, "label")
        .agg(
            *sql(
                "count(*) AS cells",
                "min(pings) AS min_pings",
                "max(pings) AS max_pings",
                f"{rounded_mean('pings')} AS avg_pings",
            )
        )
    )


def threshold_sweep(
    classified_df: DataFrame,
    quantiles: Sequence[float] = (0.8, 0.9, 0.95),
    anchor_speeds: Sequence[float] = (0.5, 1.0, 2.0),
    lane_speeds: Sequence[float] = (4.0, 6.0, 8.0),
) -> DataFrame:
    """Compute commercial class sizes and the number of relabeled cells for every threshold combination."""
    param_structs = []
    for (quantile_idx, quantile), anchor_speed, lane_speed in product(
        enumerate(quantiles), anchor_speeds, lane_speeds
    ):
        validated = Thresholds(quantile, quantile, anchor_speed, lane_speed)
        literals = map(
            double,
            (
                validated.activity_quantile,
                validated.anchor_sog_max,
                validated.lane_sog_min,
            ),
        )
        param_structs.append(f"struct({quantile_idx}, {', '.join(literals)})")
    param_cols = ("gate_level", "anchor_sog_max", "lane_sog_min")

    cells = classified_df.filter(IS_COMMERCIAL)
    quantiles_expr = f"array({', '.join(map(double, quantiles))})"
    activity_thresholds_df = cells.groupBy(*REGION_WINDOW).agg(
        *sql(
            f"percentile(vessels, {quantiles_expr}) AS vessel_gates",
            f"percentile(pings, {quantiles_expr}) AS ping_gates",
        )
    )
    label_expr = build_label_expr(
        "anchor_sog_max", "lane_sog_min", "vessel_gates[place]", "ping_gates[place]"
    )
    return (
        cells.join(broadcast(activity_thresholds_df), list(REGION_WINDOW))
        .selectExpr(
            "*",
            f"inline(array({', '.join(param_structs)})) AS (place, {', '.join(param_cols)})",
        )
        .selectExpr(
            *REGION_WINDOW, *param_cols, "label AS usual", f"{label_expr} AS label"
        )
        .groupBy(*REGION_WINDOW, *param_cols, "label")
        .agg(*sql("count(*) AS cells", "count_if(label != usual) AS changed"))
    )


def _pivot_strata(classified_df: DataFrame, *columns: str) -> DataFrame:
    """Pivot to one row per cell, with ``all_`` and ``commercial_`` versions of each column."""
    pivot_exprs = (
        f"max(if(stratum = {text(stratum)}, {column}, NULL)) AS {stratum}_{column}"
        for stratum in (ALL_TRAFFIC, COMMERCIAL)
        for column in columns
    )
    return classified_df.groupBy(*CELL_KEY).agg(*sql(*pivot_exprs))


def stratum_contrast(classified_df: DataFrame) -> DataFrame:
    """Cross-tabulate all-traffic and commercial labels to identify marinas and leisure routes."""
    return (
        _pivot_strata(classified_df, "label", "pings")
        .groupBy(
            *sql(
                *REGION_WINDOW,
                "all_label",
                "nvl(commercial_label, 'absent') AS commercial_label",
            )
        )
        .agg(
            *sql(
                "count(*) AS cells",
                "sum(all_pings) AS pings",
                "nvl(sum(commercial_pings), 0) AS commercial_pings",
            )
        )
        .selectExpr("*", "commercial_pings / pings AS commercial_share")
    )


def commercial_blend_error(pings: DataFrame, study: Study) -> DataFrame:
    """Return each commercial cell's blended metrics and label alongside the exact ones computed from its pings.

    The input is filtered to commercial pings, so the all-traffic stratum holds the exact commercial values.
    """
    classified_df = classify(
        aggregate_strata(pings.filter(is_commercial(study.vessel_types)), study),
        study.thresholds,
    )
    columns = ("vessels", "median_sog", "label")
    return _pivot_strata(classified_df, *columns).selectExpr(
        *CELL_KEY,
        *(f"commercial_{c} AS {c}" for c in columns),
        *(f"all_{c} AS true_{c}" for c in columns),
    )
