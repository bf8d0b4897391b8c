"""Stage 1: verify downloaded files against their recorded checksums. This stage does not download anything."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from wakemap.execution import run_concurrently, materialize
from wakemap.functions.literals import in_dates, texts
from wakemap.plans.progress import report_files
from wakemap.plans.warehouse import Warehouse
from wakemap.sources.daily_files import compute_checksums, file_name


def check_hashes(
    files: DataFrame, known_checksums: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Return the verification ``status`` and checksums of every expected or registered path.

    Each feed's folder is expected to contain a file for each of the ``days``. Files are hashed in
    the tasks that read them, so only the digests are shuffled.
    """
    expected_paths = (
        files.selectExpr("regexp_replace(path, '[^/]*$', '') AS feed")
        .distinct()
        .selectExpr("feed", f"explode({texts(day.isoformat() for day in days)}) AS day")
        .selectExpr(f"concat(feed, {file_name('day')}) AS path", "true AS wanted")
    )
    actual_checksums = compute_checksums(
        files.filter(in_dates("date", days))
    ).withColumnRenamed("sha256", "actual_sha256")
    status_expr = """CASE WHEN wanted IS NULL THEN 'unchecked'
        WHEN actual_sha256 IS NULL THEN 'missing'
        WHEN sha256 IS NULL THEN 'new'
        WHEN sha256 = actual_sha256 THEN 'ok'
        ELSE 'mismatch' END"""
    return (
        expected_paths.join(actual_checksums, "path", "full")
        .join(known_checksums, "path", "full")
        .selectExpr(
            *(
                "path",
                f"{status_expr} AS status",
                "sha256 AS known_sha256",
                "actual_sha256",
            ),
            "nvl(sha256, actual_sha256) AS saved_sha256",
        )
    )


def verify_files(
    warehouse: Warehouse,
    files: DataFrame,
    days: Sequence[date],
    source_checksums: DataFrame | None = None,
) -> DataFrame:
    """Verify the files for ``days``, register new checksums, and report files that need to be downloaded again.

    ``source_checksums`` holds registry entries supplied with the files, which take precedence over the
    warehouse's own. A computed checksum never overwrites a recorded one, so mismatches persist across runs.
    """
    known_checksums = warehouse.registry.read()
    if source_checksums is not None:
        known_checksums = source_checksums.unionByName(
            known_checksums.join(source_checksums, "path", "left_anti")
        )
    results = materialize(check_hashes(files, known_checksums, days))
    registry_entries = results.filter("saved_sha256 IS NOT NULL").selectExpr(
        "path", "saved_sha256 AS sha256"
    )
    problems = results.filter("status IN ('missing', 'mismatch')").selectExpr(
        "path", "status AS problem"
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.registry.update(registry_entries),
        lambda: report_files(warehouse, problems),
    )
    return results
