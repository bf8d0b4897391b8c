"""Tests for querying a completed study's stored tables and exporting them as plain Parquet."""

from functools import partial

import duckdb
import pytest

from tests.support import (
    MONDAY,
    STUDY,
    collect_records,
    report,
    reports,
    run_sql,
    collect_sorted_tuples,
)
from tests.test_stages import NEXT_MONDAY, ROWS, SimulatedCrash, snapshot_files, stop
from wakemap.cli import named_queries
from wakemap.execution import run_concurrently
from wakemap.plans import analyses, end_to_end, ingest, snapshot
from wakemap.plans.warehouse import Warehouse
from wakemap.queries import sql
from wakemap.queries.traffic import TrafficDataset
from wakemap.sources.store import PartitionedTable

ANALYSES_WITH_QUERIES = [name for name in analyses.ANALYSES if name in named_queries()]


@pytest.fixture(scope="module")
def answers(spark, tiny_folder):
    dataset = TrafficDataset(spark, tiny_folder)
    warehouse = Warehouse.scratch(spark)
    for force in (False, True):
        ingest.ingest_reports(warehouse, dataset.reports, dataset.study, force=force)
    end_to_end.refresh_classes(warehouse, dataset.study)
    stored_study = analyses.StoredStudy(
        warehouse, dataset.study, dataset.features, dataset.transit_pixels
    )

    def run_analysis(name: str) -> list[dict]:
        result_df = analyses.ANALYSES[name](stored_study)
        assert not any("position_reports" in file for file in result_df.inputFiles())
        return collect_records(result_df)

    def run_reference_query(name: str) -> list[dict]:
        if name in sql.definitions():
            return run_sql(tiny_folder, sql.statement(name))
        return collect_records(named_queries()[name](spark, tiny_folder))

    jobs = {("ask", name): partial(run_analysis, name) for name in analyses.ANALYSES}
    jobs |= {
        ("expect", name): partial(run_reference_query, name)
        for name in ANALYSES_WITH_QUERIES
    }
    return dict(zip(jobs, run_concurrently(spark, *jobs.values(), at_once=6)))


def test_export_contains_only_current_rows_after_forced_and_interrupted_runs(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    export_dir = str(tmp_path / "plain")
    ingest.ingest_reports(warehouse, reports(spark, ROWS), STUDY)
    snapshot.export_snapshot(warehouse, export_dir)
    ingest.ingest_reports(
        warehouse, reports(spark, [report(mmsi=200000009)] * 2), STUDY, force=True
    )
    end_to_end.refresh_classes(warehouse, STUDY)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(PartitionedTable, "publish", stop)
        ingest.ingest_reports(warehouse, reports(spark, ROWS), STUDY, force=True)
    files_before = snapshot_files(warehouse.root)
    snapshot.export_snapshot(warehouse, export_dir)

    exported_rows = duckdb.sql(
        f"SELECT region, date, mmsi FROM '{export_dir}/pings/*/*/*.parquet' ORDER BY ALL"
    ).fetchall()
    assert exported_rows == [("bay", MONDAY, 200000009)] * 2 + [
        ("bay", NEXT_MONDAY, 200000001)
    ]
    summary_df = snapshot.describe_snapshot(spark, export_dir).filter(
        "table_name IN ('pings', 'cells', 'cells_classified')"
    )
    assert collect_sorted_tuples(summary_df.drop("region")) == [
        ("cells", "0310", 1, 1, 1),
        ("cells", "week", 1, 2, 1),
        ("cells_classified", "0310", 2, 2, 2),
        ("cells_classified", "week", 2, 4, 2),
        ("pings", "2025-03-03", 2, 2, 1),
        ("pings", "2025-03-10", 1, 1, 1),
    ]
    assert snapshot_files(warehouse.root) == files_before


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "plain" / "cells").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        snapshot.export_snapshot(
            Warehouse(spark, tmp_path / "warehouse"), str(tmp_path / "plain")
        )
