"""Stage 4: classify the stored grids, and record class counts and activity thresholds in the class ledger."""

import logging
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Row

from wakemap.execution import run_concurrently, create_local_df, partition_by_size
from wakemap.operators import classify
from wakemap.operators.grid import CELL_KEY
from wakemap.plans.progress import filter_ready_units
from wakemap.plans.warehouse import Warehouse, get_region_window_partitions
from wakemap.settings import Study
from wakemap.sources.store import PartitionValues

log = logging.getLogger(__name__)

# Approximate maximum number of category rows that one task aggregates into commercial cells.
ROWS_PER_MERGE = 500_000


def classify_grids(
    warehouse: Warehouse,
    study: Study,
    *,
    region: str | None = None,
    force: bool = False,
) -> list[PartitionValues]:
    """Classify pending (region, window) partitions, or all if forced, using the study's thresholds; return those written."""
    pending = warehouse.classified.pending(
        get_region_window_partitions(study.for_region(region)), force
    )
    partitions = filter_ready_units(pending, warehouse.cells, warehouse.cells_by_type)
    if not partitions:
        return []

    cells_by_type = warehouse.cells_by_type.read(partitions)
    cells_by_type = partition_by_size(
        cells_by_type, CELL_KEY, cells_by_type.count(), ROWS_PER_MERGE
    )
    strata = classify.strata(warehouse.cells.read(partitions), cells_by_type)
    # Safe to collect: two threshold rows and at most eight count rows per region and window.
    activity_thresholds = classify.compute_activity_thresholds(strata, study.thresholds)
    threshold_rows = activity_thresholds.collect()
    row_counts = Counter()
    for row in threshold_rows:
        row_counts[row.region, row.window_name] += row.n_cells
    activity_thresholds = create_local_df(
        warehouse.spark, threshold_rows, activity_thresholds.schema.toDDL()
    )
    classified = classify.label(strata, activity_thresholds, study.thresholds)
    run_id, class_counts = run_concurrently(
        warehouse.spark,
        lambda: warehouse.classified.write(classified, partitions, sizes=row_counts),
        lambda: classify.class_counts(classified).collect(),
    )
    record_classes(warehouse, run_id, class_counts)
    warehouse.classified.publish(run_id, partitions)
    return partitions


def record_classes(warehouse: Warehouse, run_id: str, counts: Iterable[Row]) -> None:
    """Append class counts and activity thresholds to the ledger, and warn if the counts suggest poor tuning.

    The thresholds are derived from the data, so the ledger is needed to explain label changes between runs.
    """
    rows = sorted(counts)
    ledger = warehouse.class_ledger
    ledger.append_rows(run_id, ([row[name] for name in ledger.columns] for row in rows))
    for key, row in {row[:3]: row for row in rows}.items():
        threshold_summary = (
            f"{row.vessels_gate:.1f} vessels and {row.pings_gate:.1f} pings"
        )
        log.info(
            "%s: %d of %d cells pass the gates of %s",
            "/".join(key),
            row.active_cells,
            row.n_cells,
            threshold_summary,
        )
    for row in rows:
        if row.mistuned:
            log.warning(
                "%s has %d cells of %s; thresholds may need tuning",
                "/".join(row[:3]),
                row.cells,
                row.label,
            )
