"""Tests for recovery from late-arriving files, redelivered files and interrupted runs."""

import hashlib
from datetime import date
from pathlib import Path

import pytest

from tests.support import (
    MONDAY,
    STUDY,
    create_df,
    report,
    reports,
    collect_sorted_tuples,
)
from tests.test_daily_files import CANONICAL_HEADER, LINE, compress_lines
from tests.test_stages import NEXT_MONDAY, ROWS, SimulatedCrash, snapshot_files, stop
from wakemap.plans import end_to_end, gridding, ingest, labelling
from wakemap.plans.warehouse import Warehouse
from wakemap.sources import daily_files
from wakemap.sources.store import PartitionedTable

BAY_ONLY = STUDY.for_region("bay")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def land(tmp_path):
    """Return a function that writes a feed's daily file to the landing directory, with one report per vessel ID."""

    def write_daily_file(
        feed: str, day: date, *vessel_ids: int, corrupt_suffix: bytes = b""
    ) -> tuple[str, str]:
        path = f"{feed}/ais-{day}.csv.zst"
        lines = (LINE.replace("200000001", str(200000000 + n)) for n in vessel_ids)
        content = compress_lines(CANONICAL_HEADER, *lines)
        (tmp_path / "landing" / feed).mkdir(parents=True, exist_ok=True)
        (tmp_path / "landing" / path).write_bytes(content + corrupt_suffix)
        return path, hashlib.sha256(content).hexdigest()

    return write_daily_file


def read_bay_vessels(warehouse: Warehouse) -> list[int]:
    return [
        n
        for (n,) in collect_sorted_tuples(
            warehouse.pings.read().filter("region = 'bay'"), "mmsi % 100"
        )
    ]


def test_backfills_restored_and_late_files_and_retains_data_after_corruption(
    spark, warehouse, land, tmp_path
):
    # The file corruption is synthetic.
    manifest = [
        land("a", MONDAY, 1),
        land("b", MONDAY, 2, corrupt_suffix=b"x"),
        land("a", NEXT_MONDAY, 9),
    ]

    def run_pipeline() -> list[tuple]:
        manifest_df = create_df(spark, manifest, "path string, sha256 string")
        verification_df = end_to_end.run_all(
            warehouse, str(tmp_path / "landing"), BAY_ONLY, delivered=manifest_df
        )
        return collect_sorted_tuples(
            verification_df.filter("status = 'mismatch'"), "left(path, 1)"
        )

    assert (run_pipeline(), read_bay_vessels(warehouse)) == ([("b",)], [1, 9])
    original_runs = (
        warehouse.pings.finished()["bay", "2025-03-10"],
        warehouse.classified.finished()["bay", "0310"],
    )

    land("a", MONDAY, 1, corrupt_suffix=b"x")
    land("b", MONDAY, 2)
    land("deep/down/c", MONDAY, 3)
    assert (run_pipeline(), read_bay_vessels(warehouse)) == ([("a",)], [1, 2, 3, 9])
    assert set(
        collect_sorted_tuples(warehouse.layers.read(), "window_name", "vessels")
    ) == {("0310", 1), ("week", 3)}
    assert collect_sorted_tuples(warehouse.differences.read(), "va", "vb") == [(3, 1)]
    ledger_df = warehouse.run_ledger.current()
    assert collect_sorted_tuples(ledger_df, "date", "rows_raw", "rows_clean") == [
        (MONDAY, 3, 3),
        (NEXT_MONDAY, 1, 1),
    ]
    assert original_runs[0] == warehouse.pings.finished()["bay", "2025-03-10"]
    assert original_runs[1] == warehouse.classified.finished()["bay", "0310"]

    files_before = snapshot_files(warehouse.root)
    assert run_pipeline() == [("a",)]
    new_paths = snapshot_files(warehouse.root).keys() - files_before.keys()
    assert all(Path(warehouse.file_ledger.root) in path.parents for path in new_paths)


def test_changed_file_triggers_day_reingest_unless_another_file_is_missing(
    spark, warehouse, land, tmp_path, caplog
):
    def run_ingest(study=STUDY, file_filter: str = "true") -> list[str]:
        files_df = daily_files.list_daily_files(
            spark, str(tmp_path / "landing")
        ).filter(file_filter)
        return [
            region
            for region, _ in ingest.ingest_files(warehouse, files_df, study.leading(1))
        ]

    land("a", MONDAY, 1)
    land("b", MONDAY, 2)
    assert (run_ingest(BAY_ONLY), run_ingest(), read_bay_vessels(warehouse)) == (
        ["bay"],
        ["docks"],
        [1, 2],
    )
    land("b", MONDAY, 3, 4, 5)
    assert (run_ingest(file_filter="path LIKE 'b%'"), read_bay_vessels(warehouse)) == (
        [],
        [1, 2],
    )
    assert "a file has changed, but another is not there" in caplog.text
    assert (run_ingest(), read_bay_vessels(warehouse)) == (
        ["bay", "docks"],
        [1, 3, 4, 5],
    )


def test_interrupted_ingest_keeps_committed_days_and_logs_each_partition_once(
    spark, warehouse, monkeypatch
):
    reports_df = reports(spark, [*ROWS, report(file_date=date(2025, 3, 16))])
    original_publish = PartitionedTable.publish

    def crash_on_last_day(table, run_id, partitions):
        (stop if ("bay", "2025-03-16") in partitions else original_publish)(
            table, run_id, partitions
        )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(PartitionedTable, "publish", crash_on_last_day)
        ingest.ingest_reports(warehouse, reports_df, BAY_ONLY)
    committed_partitions = [("bay", "2025-03-03"), ("bay", "2025-03-10")]
    assert sorted(warehouse.pings.finished()) == committed_partitions
    assert (
        collect_sorted_tuples(warehouse.run_ledger.read(), "region", "string(date)")
        == committed_partitions
    )
    assert ingest.ingest_reports(warehouse, reports_df, BAY_ONLY) == [
        ("bay", "2025-03-16")
    ]
    assert collect_sorted_tuples(
        warehouse.run_ledger.read(), "region", "string(date)"
    ) == sorted(warehouse.pings.finished())


def test_grid_tables_commit_together_and_refresh_propagates_forced_ingest(
    spark, warehouse, monkeypatch
):
    def get_ping_totals(*table_names: str) -> set:
        return {
            collect_sorted_tuples(getattr(warehouse, name).read(), "sum(pings)")[0][0]
            for name in table_names
        }

    ingest.ingest_reports(warehouse, reports(spark, [report()]), BAY_ONLY)
    gridding.build_grids(warehouse, BAY_ONLY)
    gridding.build_summaries(warehouse, BAY_ONLY)
    ingest.ingest_reports(
        warehouse, reports(spark, [report()] * 5), BAY_ONLY, force=True
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(warehouse.cells_by_type, "write", stop)
        gridding.build_grids(warehouse, BAY_ONLY, force=True)
    assert get_ping_totals(*gridding.GRID_TABLES) == {1}
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(PartitionedTable, "publish", stop)
        labelling.classify_grids(warehouse, BAY_ONLY)
    assert warehouse.class_ledger.read().isEmpty()

    end_to_end.refresh(warehouse, BAY_ONLY)
    assert get_ping_totals(*gridding.GRID_TABLES, "summaries") == {5}
