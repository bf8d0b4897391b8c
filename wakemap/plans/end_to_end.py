"""End-to-end pipeline orchestration and incremental refresh for late-arriving data."""

from pyspark.sql import DataFrame

from wakemap.execution import run_concurrently, materialize
from wakemap.plans.gridding import build_grids, build_summaries
from wakemap.plans.ingest import ingest_files
from wakemap.plans.labelling import classify_grids
from wakemap.plans.maps import build_difference, build_layers
from wakemap.plans.verify import verify_files
from wakemap.plans.warehouse import Warehouse
from wakemap.settings import Region, Study, StudyWindow
from wakemap.sources import daily_files
from wakemap.sources.store import PartitionedTable


def run_all(
    warehouse: Warehouse,
    landing: str,
    study: Study,
    *,
    delivered: DataFrame | None = None,
    force: bool = False,
) -> DataFrame:
    """Run the pipeline from the daily files in ``landing`` to map layers, and return each file's checksum ``status``.

    Every run hashes the files for all study days and excludes those that do not match the ``delivered`` or recorded
    checksum. Later stages process only partitions that are incomplete, or stale because of late or re-fetched files.
    """
    files = daily_files.list_daily_files(warehouse.spark, landing)
    checksum_results = verify_files(warehouse, files, study.days, delivered)
    valid_files = checksum_results.filter("status IN ('ok', 'new')").selectExpr(
        "path", "actual_sha256 AS sha256"
    )
    ingest_files(
        warehouse, materialize(files.join(valid_files, "path")), study, force=force
    )
    build_grids(warehouse, study, force=force)
    refresh(warehouse, study)
    return checksum_results


def _narrow_to_stale_windows(
    warehouse: Warehouse,
    study: Study,
    table: PartitionedTable,
    *inputs: PartitionedTable,
) -> Study:
    """Restrict the study to windows where ``table`` is missing or older than the pings or its upstream ``inputs``.

    Staleness is derived from persisted state only, so an interrupted refresh resumes on the next run.
    """
    ingested = warehouse.pings.finished()
    target_runs, *upstream_runs = (
        {key[:2]: run for key, run in tbl.finished().items()}
        for tbl in (table, *inputs)
    )

    def is_stale(region: Region, window: StudyWindow) -> bool:
        ingest_runs = [
            ingested.get((region.name, day.isoformat()), "") for day in window.days
        ]
        key = region.name, window.name
        return target_runs.get(key, "") < max(
            ingest_runs + [runs.get(key, "") for runs in upstream_runs]
        )

    return study.for_windows(
        w.name
        for w in study.windows
        if any(is_stale(region, w) for region in study.regions)
    )


def refresh_classes(warehouse: Warehouse, study: Study) -> list[str]:
    """Rebuild the grids and classes of windows made stale by late-arriving data, and return the window names.

    Distinct counts, medians and thresholds cannot be updated incrementally, so each stale window is
    fully recomputed.
    """
    build_grids(
        warehouse,
        _narrow_to_stale_windows(warehouse, study, warehouse.cells),
        force=True,
    )
    stale_study = _narrow_to_stale_windows(
        warehouse, study, warehouse.classified, warehouse.cells
    )
    classify_grids(warehouse, stale_study, force=True)
    return [window.name for window in stale_study.windows]


def refresh(warehouse: Warehouse, study: Study) -> None:
    """Refresh the classes, then the map layers, the difference map and any existing daily summaries."""
    refresh_classes(warehouse, study)
    stale_study = _narrow_to_stale_windows(
        warehouse, study, warehouse.layers, warehouse.classified
    )
    jobs = [
        lambda: build_layers(warehouse, stale_study, force=True),
        lambda: build_difference(warehouse, study),
    ]
    if warehouse.summaries.finished():
        jobs.append(lambda: build_summaries(warehouse, study))
    run_concurrently(warehouse.spark, *jobs)
