"""Movement and declared status metrics for commercial vessels in each cell class.

These operators take cell pings. Where possible, counts are computed in the same aggregation that
classifies the cells, so the pings are read and shuffled only once.
"""

from pyspark.sql import DataFrame

from wakemap.execution import broadcast_if_small, sql
from wakemap.functions.literals import double
from wakemap.functions.numeric import round_half_up
from wakemap.functions.reports import (
    COMMERCIAL_CODE,
    DECLARED_AT_REST,
    STATUS_AT_ANCHOR,
    STATUS_MOORED,
)
from wakemap.functions.ship_types import is_commercial
from wakemap.operators.classify import (
    ANCHORED,
    IS_COMMERCIAL,
    LANE,
    classify_commercial,
    filter_commercial_by_label,
)
from wakemap.operators.grid import CELL_KEY
from wakemap.operators.scope import REGION_WINDOW
from wakemap.settings import Study

SECTORS = 8


def with_anchor_share(pings: DataFrame, study: Study) -> DataFrame:
    """Classify commercial cells and add the share of pings with an anchored or moored status.

    The share selects vessels by type code, so it is independent of the lookup used for the labels.
    A ping with a null status counts as not at rest.
    """
    counts = {
        "coded_pings": COMMERCIAL_CODE,
        "resting_pings": f"{COMMERCIAL_CODE} AND {DECLARED_AT_REST}",
    }
    cells = classify_commercial(pings, study, counts, also_counted=COMMERCIAL_CODE)
    return cells.selectExpr(
        "*", "try_divide(resting_pings, coded_pings) AS anchor_share"
    )


def add_anchor_share(commercial_cells: DataFrame, pings: DataFrame) -> DataFrame:
    """Add ``anchor_share`` to already classified commercial cells; see :func:`with_anchor_share`."""
    share_expr = f"count_if({DECLARED_AT_REST}) / count(*) AS anchor_share"
    return commercial_cells.join(
        pings.filter(COMMERCIAL_CODE).groupBy(*CELL_KEY).agg(*sql(share_expr)),
        list(CELL_KEY),
        "left",
    )


def status_agreement(shares: DataFrame) -> DataFrame:
    """Compute the unweighted mean and median of :func:`with_anchor_share` per class, rounded to 3 decimals.

    To avoid holding all of a class's shares in one task for the median, shares are bucketed by their
    rounded value and each bucket is represented by its min and max. This preserves the rounded middle
    values, and their exact values when they fall in different buckets.
    """
    return (
        shares.groupBy(*sql(*REGION_WINDOW, "label", round_half_up("anchor_share", 3)))
        .agg(
            *sql(
                "count(*) AS cells",
                "count(anchor_share) AS n",
                "sum(anchor_share) AS total",
            ),
            *sql("min(anchor_share) AS low", "max(anchor_share) AS high"),
        )
        .selectExpr(
            *(*REGION_WINDOW, "label"),
            "stack(2, low, n - n DIV 2, cells, total, high, n DIV 2, 0L, 0D) AS (share, n, cells, total)",
        )
        .groupBy(*REGION_WINDOW, "label")
        .agg(
            *sql(
                "sum(cells) AS cells",
                f"{round_half_up('try_divide(sum(total), sum(n))', 3)} AS mean_anchor_share",
                f"{round_half_up('percentile(share, 0.5D, n)', 3)} AS median_anchor_share",
            )
        )
    )


def with_declared_status_counts(pings: DataFrame, study: Study) -> DataFrame:
    """Classify commercial cells and add their ``anchor_pings`` and ``moored_pings`` counts."""
    counts = {
        "anchor_pings": f"status = {STATUS_AT_ANCHOR}",
        "moored_pings": f"status = {STATUS_MOORED}",
    }
    return classify_commercial(pings, study, counts)


def berth_anchorage_split(pings: DataFrame, study: Study) -> DataFrame:
    """Label anchored cells as berths or anchorages by whether moored or at-anchor pings are more frequent."""
    kind_expr = """CASE WHEN moored_pings > anchor_pings THEN 'berth'
        WHEN anchor_pings > moored_pings THEN 'anchorage' ELSE 'undecided' END"""
    anchored_cells = filter_commercial_by_label(
        with_declared_status_counts(pings, study), ANCHORED
    )
    return anchored_cells.selectExpr(
        *CELL_KEY, "anchor_pings", "moored_pings", f"{kind_expr} AS kind"
    )


def lane_direction(pings: DataFrame, study: Study) -> DataFrame:
    """Find the dominant compass sector of moving pings in each lane cell, and the share in the opposite sector."""
    sector_width = 360 // SECTORS
    is_moving = (
        f"sog >= {double(study.thresholds.lane_sog_min)} AND cog >= 0 AND cog < 360"
    )
    when_clauses = " ".join(
        f"WHEN cog < {double(sector_width * (k + 0.5))} THEN {k}"
        for k in range(SECTORS)
    )
    pings_with_sector = pings.selectExpr(
        "*", f"if({is_moving}, CASE {when_clauses} ELSE 0 END, NULL) AS sector"
    )
    counts = {f"sector_{k}": f"sector = {k}" for k in range(SECTORS)}
    return (
        filter_commercial_by_label(
            classify_commercial(pings_with_sector, study, counts), LANE
        )
        .selectExpr(
            *CELL_KEY,
            f"array({', '.join(counts)}) AS sectors",
            f"{' + '.join(counts)} AS moving_pings",
        )
        .selectExpr(
            "*",
            "if(moving_pings > 0, int(array_position(sectors, array_max(sectors))) - 1, NULL) AS main",
        )
        .selectExpr(
            *(*CELL_KEY, "moving_pings", f"main * {sector_width} AS main_course"),
            "try_divide(sectors[main], moving_pings) AS main_share",
            f"try_divide(sectors[(main + {SECTORS // 2}) % {SECTORS}], moving_pings) AS opposite_share",
        )
    )


def label_hour_profile(
    pings: DataFrame, classified_cells: DataFrame, study: Study
) -> DataFrame:
    """Count commercial pings and vessels per class and hour of day, with each hour's share of the class's pings."""
    labels = broadcast_if_small(
        classified_cells.filter(IS_COMMERCIAL).select(*CELL_KEY, "label")
    )
    return (
        pings.filter(f"{is_commercial(study.vessel_types)} AND hour IS NOT NULL")
        .join(labels, list(CELL_KEY))
        .groupBy(*REGION_WINDOW, "label", "hour")
        .agg(*sql("count(*) AS pings", "count(DISTINCT mmsi) AS vessels"))
        .selectExpr(
            "*",
            "pings / sum(pings) OVER (PARTITION BY region, window_name, label) AS ping_share",
        )
    )
