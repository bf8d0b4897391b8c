"""Exact incremental aggregates over a stream of reports.

Reports can arrive days late and must still be counted, so state cannot be evicted during a study and would exceed
executor memory. Distinct counts and medians can be derived from additive partial aggregates, so each micro-batch is
reduced to partial aggregates that are stored in a table, and the affected results are recomputed from that table.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from wakemap.execution import broadcast_if_small, sql
from wakemap.functions import clock
from wakemap.functions.reports import STATIONARY_SOG
from wakemap.functions.ship_types import is_commercial
from wakemap.operators import cleaning, grid
from wakemap.operators.classify import IS_COMMERCIAL
from wakemap.settings import Study


class IncrementalAggregate(NamedTuple):
    """A two-phase aggregation that can be updated one micro-batch at a time.

    ``tally`` reduces reports to partial aggregates with additive ``counts`` columns, and ``finish`` computes the
    final results from them. Each result depends only on partial aggregates with the same ``scope`` column values.
    """

    tally: Callable[[DataFrame], DataFrame]
    counts: tuple[str, ...]
    scope: tuple[str, ...]
    finish: Callable[[DataFrame], DataFrame]


def build_funnel_aggregate(study: Study) -> IncrementalAggregate:
    """Build the aggregate of raw, in-bounds and clean row counts per region and day."""
    return IncrementalAggregate(
        tally=lambda reports_df: cleaning.ingest_funnel(reports_df, study),
        counts=cleaning.FUNNEL_COUNTS,
        scope=("region", "date"),
        finish=lambda partials_df: partials_df,
    )


def grid_cells(study: Study) -> IncrementalAggregate:
    """Build the density grid aggregate, derived from ping counts per (cell, speed) and (cell, vessel)."""

    def compute_partials(reports_df: DataFrame) -> DataFrame:
        return grid.compute_tallies(
            grid.index_pings(cleaning.clean_pings(reports_df, study), study), study
        )

    def finalize(partials_df: DataFrame) -> DataFrame:
        return grid.grids_from_tallies(partials_df, study, [()])[0].drop("cell_hex")

    return IncrementalAggregate(
        compute_partials, ("pings",), ("region", "cell"), finalize
    )


def hourly_fleet(study: Study) -> IncrementalAggregate:
    """Build the aggregate of pings, distinct fixes and vessels per region and event-time hour, from pings per fix."""
    keys = ("region", "hour_start")

    def compute_partials(reports_df: DataFrame) -> DataFrame:
        timestamped_df = cleaning.clean_pings(reports_df, study).filter(
            "base_date_time IS NOT NULL"
        )
        fix_key_exprs = (
            "region",
            f"{clock.hour_start('base_date_time')} AS hour_start",
            "mmsi",
            "base_date_time",
        )
        return timestamped_df.groupBy(*sql(*fix_key_exprs)).agg(
            *sql("count(*) AS pings")
        )

    def finalize(partials_df: DataFrame) -> DataFrame:
        agg_exprs = sql(
            "sum(pings) AS pings",
            "count(*) AS fixes",
            "count(DISTINCT mmsi) AS vessels",
        )
        return partials_df.groupBy(*keys).agg(*agg_exprs)

    return IncrementalAggregate(compute_partials, ("pings",), keys, finalize)


def label_traffic(study: Study, class_map_df: DataFrame) -> IncrementalAggregate:
    """Build the aggregate of commercial pings, stopped pings and vessels per region, day and class.

    ``class_map_df`` is the class map of a single window.
    """
    keys = ("region", "label", "date")
    count_columns = ("pings", "stopped_pings")
    labels_df = broadcast_if_small(
        class_map_df.filter(IS_COMMERCIAL).select("region", "cell", "label")
    )

    def compute_partials(reports_df: DataFrame) -> DataFrame:
        commercial_df = cleaning.clean_pings(reports_df, study).filter(
            is_commercial(study.vessel_types)
        )
        return (
            grid.index_pings(commercial_df, study)
            .join(labels_df, ["region", "cell"], "left")
            .groupBy(*sql("region", "date", "nvl(label, 'unmapped') AS label", "mmsi"))
            .agg(
                *sql(
                    "count(*) AS pings",
                    f"count_if(sog < {STATIONARY_SOG}) AS stopped_pings",
                )
            )
        )

    def finalize(partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy(*keys).agg(
            *sql(
                *(f"sum({column}) AS {column}" for column in count_columns),
                "count(*) AS vessels",
            )
        )

    return IncrementalAggregate(compute_partials, count_columns, keys, finalize)
