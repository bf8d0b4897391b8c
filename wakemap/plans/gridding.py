"""Stage 3: aggregate clean pings into the warehouse's grid tables and daily summaries."""

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from wakemap.execution import materialize
from wakemap.operators import cleaning, grid, sketches
from wakemap.operators.scope import REGION_WINDOW
from wakemap.plans.progress import warn_skipped
from wakemap.plans.warehouse import Warehouse, region_days, get_region_window_partitions
from wakemap.settings import Study
from wakemap.sources.store import (
    ROWS_PER_WRITE,
    PartitionValues,
    overwrite_partitions_atomically,
    build_partition_filter,
)

log = logging.getLogger(__name__)

# Maps each grid table to the columns it groups by in addition to the cell.
GRID_TABLES = {"cells": (), "cells_by_type": ("category",), "cells_by_hour": ("hour",)}


class OnDemandPings:
    """A substitute for the stored pings table that cleans typed reports on read.

    Useful for one-off studies, where a persisted clean copy would only be read once.
    """

    def __init__(self, reports: DataFrame, study: Study) -> None:
        self._reports = reports
        self._study = study

    def finished(self) -> Collection[PartitionValues]:
        """Return the (region, date) partitions for the study dates that have reports."""
        date_rows = (
            cleaning.filter_study_days(self._reports, self._study)
            .select("date")
            .distinct()
            .collect()
        )
        return {
            (region.name, day.isoformat())
            for region in self._study.regions
            for (day,) in date_rows
        }

    def read(self, partitions: Collection[PartitionValues]) -> DataFrame:
        """Return the clean pings for the given (region, date) partitions."""
        return cleaning.clean_pings(self._reports, self._study).filter(
            build_partition_filter(("region", "date"), partitions)
        )


def build_grids(
    warehouse: Warehouse,
    study: Study,
    *,
    region: str | None = None,
    force: bool = False,
    tables: Sequence[str] = tuple(GRID_TABLES),
    source: OnDemandPings | None = None,
) -> list[PartitionValues]:
    """Build the (region, window) partitions missing from any of ``tables``, or all if forced; return those written.

    Only pings for the required dates are read, once for all windows and tables. The tables are committed atomically.
    """
    study = study.for_region(region)
    pings_source = source or warehouse.pings
    target_tables = [getattr(warehouse, name) for name in tables]
    pending = {
        partition
        for table in target_tables
        for partition in table.pending(get_region_window_partitions(study), force)
    }
    ingested = pings_source.finished()
    dates_by_window = {
        window.name: [day.isoformat() for day in window.days]
        for window in study.windows
    }

    partitions, source_partitions = [], set()
    for region_name, window_name in sorted(pending):
        if available := [
            (region_name, day)
            for day in dates_by_window[window_name]
            if (region_name, day) in ingested
        ]:
            partitions.append((region_name, window_name))
            source_partitions.update(available)
    warn_skipped(pending.difference(partitions), "none of their days is ingested")
    if not partitions:
        return []

    pings = pings_source.read(source_partitions)
    groupings = [GRID_TABLES[name] for name in tables]
    ping_count = pings.count()
    grids = grid.grids(
        grid.index_pings(pings, study),
        study,
        groupings,
        build_partition_filter(REGION_WINDOW, partitions),
        ping_count,
    )
    is_large = ping_count * len(study.windows) > ROWS_PER_WRITE
    # Multiple grids already share a checkpoint. Materialize a single grid so that counting it does not recompute it.
    if is_large and len(grids) == 1:
        grids = [materialize(grids[0])]
    overwrite_partitions_atomically(target_tables, grids, partitions, counted=is_large)
    log.info("gridded %d region-windows", len(partitions))
    return partitions


def build_summaries(
    warehouse: Warehouse,
    study: Study,
    *,
    region: str | None = None,
    force: bool = False,
    source: OnDemandPings | None = None,
) -> list[PartitionValues]:
    """Build missing or stale daily summaries of ingested data, or all if forced; return the partitions written."""
    study = study.for_region(region)
    pings_source = source or warehouse.pings
    ingested = pings_source.finished()
    ping_runs = warehouse.pings.finished()
    summary_runs = {} if force else warehouse.summaries.finished()
    partitions = [
        partition for partition in region_days(study) if partition in ingested
    ]
    partitions = [
        partition
        for partition in partitions
        if summary_runs.get(partition, "") <= ping_runs.get(partition, "")
    ]
    if partitions:
        indexed_pings = grid.index_pings(pings_source.read(partitions), study)
        warehouse.summaries.replace(sketches.daily_summaries(indexed_pings), partitions)
    return partitions
