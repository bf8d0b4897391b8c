"""Aggregate pings onto the hexagonal grid, with exact vessel counts and median speeds per cell.

Distinct counts and medians are not additive, but both can be derived from additive counts (tallies): pings
per cell and vessel, and pings per cell and speed. Tallies are pre-aggregated within each input partition and
then shuffled by vessel and by speed. This avoids skew: even a berth with a third of all pings is never
processed by a single task.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from wakemap.execution import materialize, partition_by_size, sql
from wakemap.functions import cells as cell_ids
from wakemap.functions import ship_types
from wakemap.functions.codebook import Codebook
from wakemap.functions.literals import is_in, table
from wakemap.functions.numeric import round_half_up
from wakemap.functions.reports import WORKING_BUCKET
from wakemap.operators.hexindex import with_cell
from wakemap.operators.scope import REGION_WINDOW, assign_windows
from wakemap.operators.type_names import with_type_names
from wakemap.settings import Region, Study

CELL_KEY = (*REGION_WINDOW, "cell")
METRICS = ("vessels", "pings", "median_sog", "avg_sog")
CELL_HEX = f"{cell_ids.hex_id('cell')} AS cell_hex"
HOUR = "bigint(hour(base_date_time)) AS hour"
# Cells of about 36 square kilometres, used for zoomed-out maps and clusters.
OVERVIEW_RESOLUTION = 6
MAX_SPLITS = 8
# Approximate maximum number of tallies per task, counting each once per window and split.
TALLIES_PER_TASK = 3_000_000
# Approximate maximum number of pings per task. Each ping can produce two tally rows.
PINGS_PER_TASK = 500_000

_SPEED, _VESSEL = 0, 1
_TALLY_ROWS_EXPR = f"inline(array(struct({_SPEED}, sog), struct({_VESSEL}, double(mmsi) AS sog))) AS (_kind, _value)"
# Number of salt buckets: a cell's vessels are counted in up to this many tasks.
_VESSEL_BUCKETS = 16


def index_pings(pings: DataFrame, study: Study) -> DataFrame:
    """Add each ping's ``hour``, ``category``, region ``resolution`` and ``cell`` at that resolution."""
    enriched_df = with_type_names(pings.selectExpr("*", HOUR), study.vessel_types).drop(
        "type_label"
    )
    return with_region_cell(enriched_df, study.regions)


def with_region_cell(points_df: DataFrame, regions: Sequence[Region]) -> DataFrame:
    """Add the ``resolution`` of each point's ``region`` and the ``cell`` containing the point at that resolution."""
    regions_by_resolution = defaultdict(list)
    for region in regions:
        regions_by_resolution[region.resolution].append(region.name)
    when_clauses = " ".join(
        f"WHEN {is_in('region', names)} THEN {resolution}"
        for resolution, names in regions_by_resolution.items()
    )
    with_resolution_df = points_df.selectExpr(
        "*", f"CASE {when_clauses or 'WHEN false THEN 0'} END AS resolution"
    )
    return with_cell(
        with_resolution_df, "resolution", finest=max(regions_by_resolution, default=0)
    )


def cell_pings(pings: DataFrame, study: Study) -> DataFrame:
    """Index pings and return each one once per study window that contains its date."""
    return assign_windows(index_pings(pings, study), study.windows)


def _period_boundaries(study: Study) -> list[date]:
    """Return sorted window start and exclusive end dates. Window membership is constant between consecutive dates."""
    return sorted(
        {
            day
            for window in study.windows
            for day in (window.start, window.end + timedelta(days=1))
        }
    )


def _build_codebook(keys: Sequence[str], study: Study) -> Codebook:
    known_values = {
        "region": [region.name for region in study.regions],
        "window_name": [window.name for window in study.windows],
        "category": ship_types.category_names(study.vessel_types),
        "hour": range(24),
        "_split": range(MAX_SPLITS),
        "_period": range(len(_period_boundaries(study))),
    }
    return Codebook(keys, known_values)


def compute_metrics(
    pings: DataFrame,
    study: Study,
    group_cols: Sequence[str] = (),
    *,
    counts: Mapping[str, str] | None = None,
    distinct: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute the four grid metrics from :func:`cell_pings` per region, window, cell and ``group_cols``.

    Extra columns are computed in the same pass: ``counts`` maps names to conditions for counting pings,
    and ``distinct`` maps names to integer expressions (up to 53 bits) whose distinct values are counted.
    """
    counts, distinct = counts or {}, {"vessels": "mmsi", **(distinct or {})}
    codebook = _build_codebook([*CELL_KEY, *group_cols], study)
    keys = [*codebook.others, "_code"]
    tally_structs = ", ".join(
        f"struct({kind}, double({value}))"
        for kind, value in enumerate(["sog", *distinct.values()])
    )

    # Each key reduces to one row per speed (at most 401 at 0.1-knot precision) plus one for the distinct counts.
    histograms_df = (
        pings.selectExpr("*", f"{codebook.pack()} AS _code")
        .selectExpr("*", f"inline(array({tally_structs})) AS (_kind, _value)")
        .groupBy(*keys, "_kind", "_value")
        .agg(
            *sql(
                "count(*) AS pings",
                *(
                    f"count_if({condition}) AS {name}"
                    for name, condition in counts.items()
                ),
            )
        )
        .groupBy(*sql(*keys, "if(_kind = 0, _value, NULL) AS sog"))
        .agg(
            *sql(
                *(
                    f"sum(if(_kind = 0, {name}, 0)) AS {name}"
                    for name in ("pings", *counts)
                )
            ),
            *sql(
                *(
                    f"count_if(_kind = {kind}) AS {name}"
                    for kind, name in enumerate(distinct, 1)
                )
            ),
        )
    )
    return _metrics_from_histograms(histograms_df, codebook, [*distinct, *counts])


def _metrics_from_histograms(
    histograms_df: DataFrame, codebook: Codebook, sum_cols: Sequence[str], size: int = 0
) -> DataFrame:
    """Compute metrics from each key's speed histogram (``pings`` per ``sog``), and sum ``sum_cols``.

    ``size`` is an upper bound on the number of tallies used to build the histograms, if known.
    """
    keys = [*codebook.others, "_code"]
    window_spec_prefix = f"PARTITION BY {', '.join(keys)} ORDER BY sog ROWS BETWEEN UNBOUNDED PRECEDING AND"
    # Partition by cell only, so the result can be regrouped within each cell without another shuffle.
    return (
        partition_by_size(histograms_df, ["cell"], size, TALLIES_PER_TASK)
        .selectExpr(
            "*",
            f"2 * sum(pings) OVER ({window_spec_prefix} CURRENT ROW)"
            f" - sum(pings) OVER ({window_spec_prefix} UNBOUNDED FOLLOWING) AS _past_middle",
        )
        .groupBy(*keys)
        .agg(
            *sql(
                *(f"sum({name}) AS {name}" for name in ("pings", *sum_cols)),
                "(min(if(_past_middle >= 0, sog, NULL)) + min(if(_past_middle > 0, sog, NULL))) / 2 AS median_sog",
                "sum(sog * pings) / sum(pings) AS avg_sog",
            )
        )
        .selectExpr(*codebook.unpack("_code"), "* EXCEPT (_code)")
    )


def grid(pings: DataFrame, study: Study, *group_cols: str) -> DataFrame:
    """Build the grid table from :func:`cell_pings`, additionally grouped by ``group_cols``."""
    return compute_metrics(pings, study, group_cols).selectExpr(
        *CELL_KEY, CELL_HEX, *group_cols, *METRICS
    )


def compute_tallies(
    indexed_df: DataFrame, study: Study, group_cols: Sequence[str] = (), pings: int = 0
) -> DataFrame:
    """Count the pings from :func:`index_pings` per speed and per vessel, grouped by region, cell and ``group_cols``.

    Days in the same windows are aggregated together, with the period's first day as ``date``. The ``pings``
    column is additive across tally tables.

    If the row count ``pings`` exceeds ``PINGS_PER_TASK``, it determines the number of tasks instead of the session's
    shuffle partitions. Rows are then also keyed by input partition, which spreads a hot cell across tasks.
    """
    boundaries = _period_boundaries(study) or [date.min]
    day_offsets = range((boundaries[-1] - boundaries[0]).days)
    period_lookup = table(
        [
            bisect_right(boundaries, boundaries[0] + timedelta(days=offset)) - 1
            for offset in day_offsets
        ],
        "bigint",
    )
    codebook = _build_codebook(["region", "_period", "cell", *group_cols], study)
    keys = [*codebook.others, "_code"]
    encoded_df = indexed_df.selectExpr(
        "*", f"get({period_lookup}, datediff(date, DATE'{boundaries[0]}')) AS _period"
    )
    encoded_df = encoded_df.selectExpr(
        *codebook.others, f"{codebook.pack()} AS _code", "sog", "mmsi"
    )
    if pings > PINGS_PER_TASK:
        keys.append("_origin")
        encoded_df = partition_by_size(
            encoded_df.selectExpr("*", "spark_partition_id() AS _origin"),
            keys,
            pings,
            PINGS_PER_TASK,
        )
    return (
        encoded_df.selectExpr(*keys, _TALLY_ROWS_EXPR)
        .groupBy(*keys, "_kind", "_value")
        .agg(*sql("count(*) AS pings"))
        .selectExpr(
            *codebook.unpack("_code"), *codebook.others, "_kind", "_value", "pings"
        )
        .selectExpr(
            f"get({table([*map(str, boundaries)], 'date')}, int(_period)) AS date",
            "* EXCEPT (_period)",
        )
    )


def grids_from_tallies(
    counted: DataFrame,
    study: Study,
    splits: Sequence[Sequence[str]],
    wanted: str = "true",
    max_rows: int | None = None,
) -> list[DataFrame]:
    """Build one :func:`grid` table per split (grouping set) from the output of :func:`compute_tallies`.

    ``wanted`` is a SQL predicate on regions and windows. Tallies are replicated per window and split only after
    the shuffle, then re-aggregated in the same task. ``max_rows`` is an upper bound on the rows in ``counted``
    and determines the number of tasks; if it is omitted, the rows are counted.
    """
    if len(splits) > MAX_SPLITS:
        raise ValueError(f"one pass builds at most {MAX_SPLITS} grids")
    group_cols = sorted({column for split in splits for column in split})
    split_structs = []
    for split_idx, split in enumerate(splits):
        field_exprs = (
            column if column in split else f"NULL AS {column}" for column in group_cols
        )
        split_structs.append(
            f"struct({', '.join((f'{split_idx} AS _split', *field_exprs))})"
        )
    codebook = _build_codebook([*CELL_KEY, "_split", *group_cols], study)
    keys = [*codebook.others, "_code", "_share"]
    max_overlap = max(
        (
            sum(window.start <= day <= window.end for window in study.windows)
            for day in _period_boundaries(study)
        ),
        default=0,
    )
    max_expanded_rows = (
        (counted.count() if max_rows is None else max_rows) * max_overlap * len(splits)
    )
    # Emit the date from a generator (explode) to prevent pushdown of the window filter to individual pings.
    salted_df = counted.selectExpr(
        "* EXCEPT (date)",
        "explode(array(date)) AS date",
        f"if(_kind = {_SPEED}, -1, pmod(hash(_value), {_VESSEL_BUCKETS})) AS _share",
    )
    histograms_df = (
        assign_windows(
            partition_by_size(
                salted_df, ["cell", "_share"], max_expanded_rows, TALLIES_PER_TASK
            ),
            study.windows,
        )
        .filter(wanted)
        .selectExpr(
            *CELL_KEY,
            "_share",
            "_kind",
            "_value",
            "pings",
            f"inline(array({', '.join(split_structs)}))",
        )
        .selectExpr("*", f"{codebook.pack()} AS _code")
        .groupBy(*keys, "_value")
        .agg(*sql("sum(pings) AS pings"))
        .groupBy(*sql(*keys, "if(_share < 0, _value, NULL) AS sog"))
        .agg(
            *sql(
                "sum(if(_share < 0, pings, 0)) AS pings",
                "count_if(_share >= 0) AS vessels",
            )
        )
    )
    metrics_df = _metrics_from_histograms(
        histograms_df, codebook, ["vessels"], max_expanded_rows
    )
    metrics_df = materialize(metrics_df) if len(splits) > 1 else metrics_df
    return [
        metrics_df.filter(f"_split = {split_idx}").selectExpr(
            *CELL_KEY, CELL_HEX, *split, *METRICS
        )
        for split_idx, split in enumerate(splits)
    ]


def grids(
    indexed_df: DataFrame,
    study: Study,
    splits: Sequence[Sequence[str]],
    wanted: str = "true",
    pings: int | None = None,
) -> list[DataFrame]:
    """Build several :func:`grid` tables in one pass over :func:`index_pings`, without replicating pings per table.

    The row count ``pings`` is only used to size tasks. It is computed if omitted, but counting before indexing is cheaper.
    """
    group_cols = sorted({column for split in splits for column in split})
    pings = indexed_df.count() if pings is None else pings
    return grids_from_tallies(
        compute_tallies(indexed_df, study, group_cols, pings),
        study,
        splits,
        wanted,
        2 * pings,
    )


def cell_counts(pings: DataFrame, study: Study, *group_cols: str) -> DataFrame:
    """Count ``vessels`` and ``pings`` per cell. Cheaper than the full grid when speed metrics are not needed."""
    codebook = _build_codebook([*CELL_KEY, *group_cols], study)
    return (
        pings.groupBy(*sql(*codebook.others, f"{codebook.pack()} AS _code"))
        .agg(*sql("count(DISTINCT mmsi) AS vessels", "count(*) AS pings"))
        .selectExpr(*codebook.unpack("_code"), "* EXCEPT (_code)")
    )


def bucket_density(pings: DataFrame, study: Study) -> DataFrame:
    """Build the grid grouped by working bucket, so fishing boats and tugs get separate layers."""
    return grid(
        pings.selectExpr("*", f"{WORKING_BUCKET} AS bucket"), study, "bucket"
    ).drop("cell_hex")


def parent_rollup(
    pings: DataFrame, study: Study, resolution: int = OVERVIEW_RESOLUTION
) -> DataFrame:
    """Roll pings up to coarser ancestor cells, with exact vessel counts and medians."""
    parent_pings_df = pings.selectExpr(
        "* EXCEPT (cell)",
        f"{cell_ids.parent('cell', resolution)} AS cell",
        f"{cell_ids.digits('cell')} AS child",
    )
    return compute_metrics(
        parent_pings_df, study, distinct={"cells": "child"}
    ).selectExpr(
        *REGION_WINDOW,
        "cell AS parent",
        f"{cell_ids.hex_id('cell')} AS parent_hex",
        "cells",
        *METRICS,
    )


def grid_totals(cells: DataFrame) -> DataFrame:
    """Count occupied cells, vessel-cell visits and pings for each grid."""
    return cells.groupBy(*REGION_WINDOW).agg(
        *sql(
            "count(*) AS cells",
            "sum(vessels) AS vessel_cell_pairs",
            "sum(pings) AS total_pings",
        )
    )


def category_totals(cells_by_type: DataFrame) -> DataFrame:
    """Compute the cell count, ping count and unweighted mean of cell median speeds per category."""
    return cells_by_type.groupBy(*REGION_WINDOW, "category").agg(
        *sql(
            "count(*) AS cells",
            "sum(pings) AS pings",
            f"{round_half_up('avg(median_sog)', 1)} AS med_sog",
        )
    )


def diurnal_profile(cells_by_hour: DataFrame) -> DataFrame:
    """Count pings and active cells per hour of the day."""
    return cells_by_hour.groupBy(*REGION_WINDOW, "hour").agg(
        *sql("sum(pings) AS pings", "count(*) AS active_cells")
    )


def diurnal_peak_ratio(window_pings: DataFrame) -> DataFrame:
    """Find the peak and trough hours and their ping ratio. Hours without pings are ignored; ties go to the earlier hour."""
    return peak_hours(window_pings.selectExpr(*REGION_WINDOW, HOUR, "1L AS pings"))


def peak_hours(hourly_df: DataFrame) -> DataFrame:
    """Compute :func:`diurnal_peak_ratio` from ``pings`` per ``hour`` at any grain, such as a stored grid."""
    return (
        hourly_df.filter("hour IS NOT NULL")
        .groupBy(*REGION_WINDOW, "hour")
        .agg(*sql("sum(pings) AS pings"))
        .groupBy(*REGION_WINDOW)
        .agg(
            *sql(
                "min(struct(-pings, hour)).hour AS peak_hour",
                "max(pings) AS peak_pings",
                "min(struct(pings, hour)).hour AS trough_hour",
                "min(pings) AS trough_pings",
                "max(pings) / min(pings) AS ratio",
            )
        )
    )
