"""Helpers for reporting missing or unusable stage inputs."""

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from wakemap.execution import sql
from wakemap.plans.warehouse import Warehouse
from wakemap.sources.store import PartitionedTable, PartitionValues, generate_run_id

log = logging.getLogger(__name__)


def warn_skipped(partitions: Collection[PartitionValues], reason: str) -> None:
    """Log a single warning listing the partitions that a stage cannot process yet."""
    if partitions:
        log.warning(
            "passing over %s: %s",
            ", ".join("/".join(partition) for partition in sorted(partitions)),
            reason,
        )


def filter_ready_units(
    partitions: Sequence[PartitionValues], *tables: PartitionedTable
) -> list[PartitionValues]:
    """Return the partitions committed in all ``tables``. Warn about the rest, which are deferred to a later run."""
    ready = list(partitions)
    for table in tables:
        missing = set(table.pending(ready))
        warn_skipped(missing, f"they are not in {table.root}")
        ready = [partition for partition in ready if partition not in missing]
    return ready


def report_files(warehouse: Warehouse, problems: DataFrame) -> None:
    """Log a warning with file counts per ``problem``, and append every affected ``path`` to the file ledger."""
    problem_counts = (
        problems.groupBy("problem")
        .agg(*sql("count(*) AS files", "min(path) AS example"))
        .collect()
    )
    if problem_counts:
        warehouse.file_ledger.append(generate_run_id(), problems)
        summary = ", ".join(
            f"{row.files} {row.problem} (such as {row.example})"
            for row in sorted(problem_counts)
        )
        log.warning(
            "daily files that cannot be used: %s; all are listed in %s",
            summary,
            warehouse.file_ledger.root,
        )
