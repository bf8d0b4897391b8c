"""Stage 2: write clean pings partitioned by region and date, and record daily funnel counts in the run ledger.

Dates are committed in batches, several running concurrently, so an interrupted run loses only its in-flight batches.
"""

import logging
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame

from wakemap.execution import (
    IterationStateStore,
    run_concurrently,
    materialize,
    sql,
    union,
)
from wakemap.functions.literals import in_dates
from wakemap.operators import cleaning
from wakemap.plans.progress import warn_skipped, report_files
from wakemap.plans.warehouse import Warehouse, get_distinct_dates, region_days
from wakemap.settings import Study
from wakemap.sources import daily_files
from wakemap.sources.store import PartitionValues, build_partition_filter

log = logging.getLogger(__name__)

BATCH_DAYS = 8
_MAX_CONCURRENT_BATCHES = 4

Batching = Callable[[Sequence[date]], Iterable[Sequence[date]]]


def in_date_order(days: Sequence[date]) -> Iterable[Sequence[date]]:
    """Split sorted dates into batches of :data:`BATCH_DAYS`, oldest first. This is the default batching strategy."""
    return batched(days, BATCH_DAYS)


def ingest_reports(
    warehouse: Warehouse,
    reports: DataFrame,
    study: Study,
    *,
    force: bool = False,
    batches: Batching = in_date_order,
) -> list[PartitionValues]:
    """Ingest typed reports for the pending (region, date) partitions, or all if forced; return those written."""

    def ingest_batch(units: list[PartitionValues]) -> list[PartitionValues]:
        batch_reports = reports.filter(in_dates("date", get_distinct_dates(units)))
        return _write_and_commit(
            warehouse,
            units,
            cleaning.clean_pings(batch_reports, study),
            cleaning.compute_funnel(batch_reports, study.regions),
        )

    pending = warehouse.pings.pending(region_days(study), force)
    return _log_ingest_summary(
        pending, _run_in_batches(warehouse, ingest_batch, pending, batches)
    )


def ingest_files(
    warehouse: Warehouse,
    files: DataFrame,
    study: Study,
    *,
    force: bool = False,
    batches: Batching = in_date_order,
) -> list[PartitionValues]:
    """Ingest daily files like :func:`ingest_reports`, reporting and skipping any that are corrupt or have an unknown header.

    Each committed date stores a receipt per source file. A file with no receipt (late-arriving or re-downloaded) is
    appended to that date's existing data without reading its other files. If a file no longer matches its receipt,
    by ``sha256`` when ``files`` has that column and by ``length`` otherwise, the whole date is reprocessed.
    """
    source_files = daily_files.with_version_columns(files)
    committed = {} if force else warehouse.pings.finished()
    partitions_by_date_and_run = defaultdict(list)
    for partition in region_days(study):
        partitions_by_date_and_run[partition[1], committed.get(partition)].append(
            partition
        )
    # Regions that were always ingested together share the same source files, so there is usually one group.
    partitions_by_regions = defaultdict(list)
    for partitions in partitions_by_date_and_run.values():
        partitions_by_regions[tuple(region for region, _ in partitions)] += partitions

    ingested = []
    for partitions in partitions_by_regions.values():
        run_dates = {
            (committed[partition], partition[1])
            for partition in partitions
            if partition in committed
        }
        plan = source_files.filter(
            in_dates(
                "date",
                get_distinct_dates(
                    partition for partition in partitions if partition not in committed
                ),
            )
        )
        plan, affected_dates = (
            plan.selectExpr("*", "true AS to_read", "true AS first_taken"),
            set(),
        )
        if run_dates:
            incremental_plan, affected_dates = _detect_file_changes(
                warehouse, source_files, run_dates
            )
            plan = union(plan, incremental_plan)
        pending = [
            partition
            for partition in partitions
            if partition not in committed or partition[1] in affected_dates
        ]
        ingested += _run_in_batches(
            warehouse,
            partial(_ingest_planned, warehouse, plan, study, affected_dates),
            pending,
            batches,
        )
    return _log_ingest_summary(
        [partition for partition in region_days(study) if partition not in committed],
        ingested,
    )


def _detect_file_changes(
    warehouse: Warehouse,
    source_files: DataFrame,
    run_dates: Collection[PartitionValues],
) -> tuple[DataFrame, set[str]]:
    """Find committed dates with new or changed files; return all their files, with a ``to_read`` flag, and the dates.

    ``run_dates`` holds the committed (run ID, date) pairs. Dates with no receipts did not come from files and are ignored.
    """
    receipts = warehouse.file_receipts.read(run_id for run_id, _ in run_dates).filter(
        build_partition_filter(("run", "date"), run_dates)
    )
    receipts = receipts.selectExpr(
        "date", "path", "length AS held_length", "sha256 AS held_sha256"
    )
    state_expr = """CASE WHEN held_length IS NULL THEN 'new' WHEN length IS NULL THEN 'gone'
        WHEN nvl(sha256 = held_sha256, length = held_length) THEN 'held' ELSE 'changed' END AS state"""
    file_diff = source_files.filter(
        in_dates("date", get_distinct_dates(run_dates))
    ).join(receipts, ["date", "path"], "full")
    file_diff = materialize(file_diff.selectExpr("*", state_expr))
    states_by_date = {
        day: set(states)
        for day, states in file_diff.groupBy("date")
        .agg(*sql("collect_set(state)"))
        .collect()
    }

    reprocess_dates = [
        day
        for day, states in states_by_date.items()
        if "changed" in states and "gone" not in states
    ]
    blocked_dates = [
        (day.isoformat(),)
        for day, states in states_by_date.items()
        if {"changed", "gone"} <= states
    ]
    warn_skipped(
        blocked_dates,
        "a file has changed, but another is not there to be read again; force it to go without",
    )
    affected_dates = {
        *reprocess_dates,
        *(day for day, states in states_by_date.items() if states > {"new"}),
    }
    to_read_expr = f"state = 'new' OR {in_dates('date', reprocess_dates)} AS to_read"
    plan = file_diff.filter(in_dates("date", affected_dates)).selectExpr(
        "*", to_read_expr
    )
    version_exprs = (
        f"if(to_read, {name}, held_{name}) AS {name}" for name in ("length", "sha256")
    )
    plan = plan.selectExpr(
        "* EXCEPT (length, sha256)",
        *version_exprs,
        "to_read AND state != 'held' AS first_taken",
    )
    return plan, {day.isoformat() for day in affected_dates}


def _ingest_planned(
    warehouse: Warehouse,
    plan: DataFrame,
    study: Study,
    touched: Collection[str],
    units: list[PartitionValues],
) -> list[PartitionValues]:
    """Ingest a batch's files in one scan for all regions, prefiltering to lines that may fall within a region."""
    plan = plan.filter(in_dates("date", get_distinct_dates(units)))
    blocks = daily_files.read_line_blocks(
        plan.filter("to_read"), boxes=[region.box for region in study.regions]
    )
    state_store = IterationStateStore(warehouse.spark)
    parsed_reports = state_store.write(daily_files.parse_reports_with_stats(blocks))
    accepted_reports = parsed_reports.filter(daily_files.ACCEPTED_SCHEMA_FILTER)
    scanned_files = parsed_reports.filter("opens_file").select("path", "kind")
    pings = cleaning.clean_pings(accepted_reports, study)
    funnel = cleaning.compute_funnel(accepted_reports, study.regions, "rows_raw")
    receipts = plan.join(
        scanned_files.filter(daily_files.ACCEPTED_SCHEMA_FILTER), "path", "left_semi"
    )

    if any(day in touched for _, day in units):
        retained_files = plan.filter("NOT to_read")
        append_dates = {
            day.isoformat()
            for (day,) in retained_files.select("date").distinct().collect()
        }
        append_partitions = [
            partition for partition in units if partition[1] in append_dates
        ]
        pings = union(pings, warehouse.pings.read(append_partitions))
        receipts = union(receipts, retained_files)
        agg_exprs = sql(
            *(f"sum({name}) AS {name}" for name in cleaning.FUNNEL_COUNTS),
            "count_if(run IS NULL) AS news",
        )
        funnel = (
            union(funnel, warehouse.run_ledger.current(append_partitions))
            .groupBy("region", "date")
            .agg(*agg_exprs)
        )
        funnel = funnel.filter("news > 0")

    rejected_files = scanned_files.filter(
        f"NOT {daily_files.ACCEPTED_SCHEMA_FILTER}"
    ).selectExpr("path", "kind AS problem")
    write_batch = partial(_write_and_commit, warehouse, units, pings, funnel, receipts)
    ingested, _ = run_concurrently(
        warehouse.spark, write_batch, partial(report_files, warehouse, rejected_files)
    )
    state_store.release()
    return ingested


def _run_in_batches(
    warehouse: Warehouse,
    ingest_batch: Callable[[list[PartitionValues]], list[PartitionValues]],
    units: Sequence[PartitionValues],
    batches: Batching,
) -> list[PartitionValues]:
    partitions_by_date = defaultdict(list)
    for partition in units:
        partitions_by_date[partition[1]].append(partition)
    partition_batches = (
        [partition for day in days for partition in partitions_by_date[day.isoformat()]]
        for days in batches(get_distinct_dates(units))
    )
    jobs = [partial(ingest_batch, batch) for batch in partition_batches]
    return [
        partition
        for ingested in run_concurrently(
            warehouse.spark, *jobs, at_once=_MAX_CONCURRENT_BATCHES
        )
        for partition in ingested
    ]


def _write_and_commit(
    warehouse: Warehouse,
    units: list[PartitionValues],
    pings: DataFrame,
    funnel: DataFrame,
    receipts: DataFrame | None = None,
) -> list[PartitionValues]:
    """Write pings, receipts and ledger entries for partitions that have reports, committing only after all writes succeed."""
    table = warehouse.pings
    # Safe to collect: one row per region and date in the batch.
    funnel_rows = sorted(
        funnel.filter(build_partition_filter(table.keys, units))
        .select(*cleaning.FUNNEL_COLUMNS)
        .collect()
    )
    partitions = [(row.region, row.date.isoformat()) for row in funnel_rows]
    if not partitions:
        return []

    run_id = table.next_run()
    row_counts = {
        partition: row.rows_clean for partition, row in zip(partitions, funnel_rows)
    }
    receipt_writes = (
        []
        if receipts is None
        else [partial(warehouse.file_receipts.append, run_id, receipts)]
    )
    run_concurrently(
        warehouse.spark,
        partial(table.write, pings, partitions, run_id, row_counts),
        *receipt_writes,
    )
    ledger_entries = [
        (*row, f"{table.run_folder(run_id)}/region={row.region}/date={row.date}")
        for row in funnel_rows
    ]
    warehouse.run_ledger.append_rows(run_id, ledger_entries)
    table.publish(run_id, partitions)
    log.info(
        "ingested %d pings in %d region-days",
        sum(row.rows_clean for row in funnel_rows),
        len(partitions),
    )
    return partitions


def _log_ingest_summary(
    pending: Iterable[PartitionValues], ingested: list[PartitionValues]
) -> list[PartitionValues]:
    if missing_dates := sorted(
        {day for _, day in pending} - {day for _, day in ingested}
    ):
        log.warning("no reports have arrived for %s", ", ".join(missing_dates))
    return sorted(ingested)
