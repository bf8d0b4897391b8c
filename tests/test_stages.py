"""Tests for persisted pipeline stages: incremental runs, reprocessing, ledger entries and crash recovery."""

import hashlib
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tests import brute_force
from tests.support import (
    BAY,
    MONDAY,
    STUDY,
    assert_same,
    create_df,
    read_table,
    report,
    reports,
    run_sql,
    collect_sorted_tuples,
    write_dataset,
)
from wakemap import Thresholds
from wakemap.operators import classify, cleaning, grid
from wakemap.plans import end_to_end, gridding, ingest, labelling, maps, verify
from wakemap.plans.warehouse import Warehouse
from wakemap.queries import files, sql
from wakemap.sources import daily_files, registry, schemas
from wakemap.sources.store import PartitionedTable

TUESDAY = date(2025, 3, 4)
NEXT_MONDAY = date(2025, 3, 10)
ROWS = [
    report(),
    report(longitude=10.5, latitude=50.5, mmsi=200000002, vessel_type=80, sog=0.0),
    report(sog=None),
    report(longitude=0.0),
    report(file_date=NEXT_MONDAY, base_date_time=None),
    report(file_date=date(2024, 1, 1)),
]


class SimulatedCrash(Exception):
    """Raised to simulate a run being killed."""


def stop(*_args, **_options):
    raise SimulatedCrash


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "ware house")


def snapshot_files(folder) -> dict:
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def test_ingest_writes_partitions_and_records_funnel_counts(spark, warehouse, caplog):
    written_partitions = ingest.ingest_reports(warehouse, reports(spark, ROWS), STUDY)

    assert written_partitions == [
        (region, day)
        for region in ("bay", "docks")
        for day in ("2025-03-03", "2025-03-10")
    ]
    ledger_df = warehouse.run_ledger.read()
    assert collect_sorted_tuples(ledger_df, *cleaning.FUNNEL_COLUMNS) == [
        ("bay", MONDAY, 4, 3, 2),
        ("bay", NEXT_MONDAY, 1, 1, 1),
        ("docks", MONDAY, 4, 1, 1),
        ("docks", NEXT_MONDAY, 1, 0, 0),
    ]
    assert set(
        collect_sorted_tuples(
            ledger_df,
            "unix_micros(ran_at) % 1000000",
            "now() - ran_at < INTERVAL 5 MINUTES",
        )
    ) == {(0, True)}
    for output_path, rows_clean in collect_sorted_tuples(
        ledger_df.filter("rows_clean > 0"), "output", "rows_clean"
    ):
        assert spark.read.parquet(output_path).count() == rows_clean
    assert warehouse.pings.read([("bay", "2025-03-03")]).count() == 2
    assert "no reports have arrived for 2025-03-04" in caplog.text


def test_ingest_rerun_is_noop_and_forced_ingest_can_empty_partition(spark, warehouse):
    ingest.ingest_reports(warehouse, reports(spark, ROWS), STUDY)
    files_before = snapshot_files(warehouse.root)
    corrected_df = reports(spark, [report(mmsi=200000009)])

    assert (
        ingest.ingest_reports(Warehouse(spark, warehouse.root), corrected_df, STUDY)
        == []
    )
    assert snapshot_files(warehouse.root) == files_before

    ingest.ingest_reports(warehouse, corrected_df, STUDY, force=True)
    stored_rows = collect_sorted_tuples(
        warehouse.pings.read(), "region", "date", "mmsi"
    )
    assert stored_rows == [("bay", MONDAY, 200000009), ("bay", NEXT_MONDAY, 200000001)]
    assert warehouse.run_ledger.read().count() == 6
    assert files_before.items() <= snapshot_files(warehouse.root).items()


def test_uncommitted_rows_are_invisible_and_rewritten_on_retry(
    spark, warehouse, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(PartitionedTable, "publish", stop)
        ingest.ingest_reports(warehouse, reports(spark, ROWS), STUDY)
    assert any(
        path.suffix == ".parquet" for path in snapshot_files(warehouse.pings.root)
    )
    assert warehouse.pings.read().isEmpty()

    assert len(ingest.ingest_reports(warehouse, reports(spark, ROWS), STUDY)) == 4
    assert_same(
        warehouse.pings.read(), cleaning.clean_pings(reports(spark, ROWS), STUDY)
    )


def test_run_is_superseded_only_when_all_its_partitions_are_replaced(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "name string, n int", ["name"])
    table.replace(
        create_df(spark, [("007", 1), ("a=b%", 1)], table.schema), [("007",), ("a=b%",)]
    )
    (first_run,) = set(table.finished().values())
    table.replace(create_df(spark, [("007", 2), ("a=b%", 2)], table.schema), [("007",)])
    assert (collect_sorted_tuples(table.read()), table.superseded()) == (
        [("007", 2), ("a=b%", 1)],
        [],
    )
    table.replace(create_df(spark, [], table.schema), [("a=b%",)])
    assert (collect_sorted_tuples(table.read()), table.superseded()) == (
        [("007", 2)],
        [table.run_folder(first_run)],
    )
    assert collect_sorted_tuples(table.read([("a=b%",)])) == []


def test_downstream_stages_warn_and_skip_when_input_is_missing(warehouse, caplog):
    assert gridding.build_grids(warehouse, STUDY) == []
    assert labelling.classify_grids(warehouse, STUDY) == []
    assert maps.build_layers(warehouse, STUDY) == []
    assert maps.build_difference(warehouse, STUDY) == []
    assert maps.build_difference(warehouse, STUDY.for_windows(["week"])) == []
    assert (
        caplog.text.count("passing over bay/0310, bay/week, docks/0310, docks/week")
        == 4
    )


def test_grid_is_complete_only_when_all_three_tables_are_written(spark, warehouse):
    ingest.ingest_reports(warehouse, reports(spark, ROWS), STUDY)
    bay_partitions = [("bay", "0310"), ("bay", "week")]
    assert (
        gridding.build_grids(warehouse, STUDY, region="bay", tables=["cells"])
        == bay_partitions
    )
    assert gridding.build_grids(warehouse, STUDY, region="bay") == bay_partitions
    assert gridding.build_grids(warehouse, STUDY) == [
        ("docks", "0310"),
        ("docks", "week"),
    ]
    assert gridding.build_grids(warehouse, STUDY) == []

    pings_df = grid.cell_pings(warehouse.pings.read(), STUDY)
    for table_name, group_cols in gridding.GRID_TABLES.items():
        assert_same(
            getattr(warehouse, table_name).read(),
            grid.grid(pings_df, STUDY, *group_cols),
        )


def test_new_thresholds_take_effect_when_forced(spark, warehouse, caplog):
    gridding.build_grids(
        warehouse,
        STUDY,
        source=gridding.OnDemandPings(reports(spark, [report()]), STUDY),
    )
    labelling.classify_grids(warehouse, STUDY)
    assert "has 1 cells of shipping lane" in caplog.text

    stricter_study = replace(STUDY, thresholds=Thresholds(lane_sog_min=12))
    assert labelling.classify_grids(warehouse, stricter_study) == []
    assert labelling.classify_grids(
        warehouse, stricter_study, region="bay", force=True
    ) == [("bay", "week")]
    assert set(collect_sorted_tuples(warehouse.classified.read(), "label")) == {
        (classify.HARBOR,)
    }
    ledger_df = warehouse.class_ledger.read().filter(classify.IS_COMMERCIAL)
    assert collect_sorted_tuples(ledger_df, "label", "cells", "vessels_gate") == [
        (classify.HARBOR, 1, 1.0),
        (classify.LANE, 1, 1.0),
    ]


def test_late_data_rebuilds_only_affected_windows_even_after_crash(
    spark, warehouse, monkeypatch
):
    ingest.ingest_reports(warehouse, reports(spark, ROWS), STUDY)
    assert end_to_end.refresh_classes(warehouse, STUDY) == ["week", "0310"]
    original_run = warehouse.classified.finished()[("bay", "0310")]

    all_reports_df = reports(spark, [*ROWS, *[report(file_date=TUESDAY, sog=0.0)] * 3])
    assert ingest.ingest_reports(warehouse, all_reports_df, STUDY) == [
        ("bay", "2025-03-04"),
        ("docks", "2025-03-04"),
    ]
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(end_to_end, "classify_grids", stop)
        end_to_end.refresh_classes(warehouse, STUDY)
    assert end_to_end.refresh_classes(warehouse, STUDY) == ["week"]
    assert end_to_end.refresh_classes(warehouse, STUDY) == []

    assert warehouse.classified.finished()[("bay", "0310")] == original_run
    pings_df = grid.cell_pings(cleaning.clean_pings(all_reports_df, STUDY), STUDY)
    expected_df = classify.classify(
        classify.aggregate_strata(pings_df, STUDY), STUDY.thresholds
    )
    assert_same(
        warehouse.classified.read(), expected_df.select(warehouse.classified.columns)
    )


def test_registry_records_new_checksums_once_and_detects_mismatch(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for day in (4, 3):
        (landing_dir / f"ais-2025-03-0{day}.csv.zst").write_bytes(b"day %d" % day)

    def run_verification() -> list[tuple]:
        verification_df = verify.verify_files(
            warehouse, daily_files.list_daily_files(spark, str(landing_dir)), STUDY.days
        )
        return collect_sorted_tuples(verification_df.groupBy("status").count())

    def read_registry_lines() -> list[str]:
        latest_version_dir = Path(
            warehouse.registry.root, warehouse.registry.editions()[-1]
        )
        return "".join(
            part.read_text() for part in sorted(latest_version_dir.glob("part-*"))
        ).splitlines()

    expected_lines = [
        f"ais-2025-03-0{day}.csv.zst {hashlib.sha256(b'day %d' % day).hexdigest()}"
        for day in (3, 4)
    ]
    assert (run_verification(), read_registry_lines()) == (
        [("missing", 12), ("new", 2)],
        expected_lines,
    )
    assert (run_verification(), read_registry_lines()) == (
        [("missing", 12), ("ok", 2)],
        expected_lines,
    )
    (landing_dir / "ais-2025-03-04.csv.zst").write_bytes(b"")
    assert (run_verification(), read_registry_lines()) == (
        [("mismatch", 1), ("missing", 12), ("ok", 1)],
        expected_lines,
    )
    assert len(warehouse.registry.editions()) == 1
    assert collect_sorted_tuples(
        warehouse.file_ledger.read().filter("problem = 'mismatch'"), "path"
    ) == [("ais-2025-03-04.csv.zst",)]


def test_registry_reader_keeps_last_entry_per_path(spark, tmp_path):
    (tmp_path / "registry.txt").write_text("# a b\n\n a\t1 \nb 2\nc\nd 4 5\na 3\n")
    assert collect_sorted_tuples(
        registry.read_entries(spark, str(tmp_path / "registry.txt"))
    ) == [("a", "3"), ("b", "2")]
    assert registry.read_entries(spark, str(tmp_path / "absent.txt")).isEmpty()


def write_parsed_dataset(folder: str, raw_files: list[dict], output_dir: Path) -> str:
    """Write a dataset with reports parsed from the given daily files by the brute-force reference parser."""
    parsed_reports = [
        row | {"file_date": row["date"]} for row in brute_force.parse_reports(raw_files)
    ]
    settings_tables = {
        name: read_table(folder, name)
        for name in ("study_regions", "study_windows", "vessel_types")
    }
    return write_dataset(output_dir, position_reports=parsed_reports, **settings_tables)


def test_sample_files_produce_same_pings_as_typed_reports(
    spark, sample_folder, tmp_path
):
    parsed_dir = write_parsed_dataset(
        sample_folder, read_table(sample_folder, "raw_files"), tmp_path
    )
    assert_same(
        files.ingest_daily_files(spark, sample_folder),
        run_sql(parsed_dir, sql.statement("clean_pings")),
    )


def write_verified_dataset(folder: str, output_dir: Path) -> str:
    verification_rows = run_sql(folder, sql.statement("verify_raw_files"))
    mismatched_paths = {
        row["path"] for row in verification_rows if row["status"] == "mismatch"
    }
    assert mismatched_paths
    return write_parsed_dataset(
        folder,
        [
            f
            for f in read_table(folder, "raw_files")
            if f["path"] not in mismatched_paths
        ],
        output_dir,
    )


def test_clip_raster_preserves_pixel_size(spark, warehouse):
    pixels_df = create_df(
        spark, [(211500, 15000, 3.0), (0, 0, 1.0)], schemas.TRANSIT_PIXELS_SCHEMA
    )
    assert maps.clip_raster(warehouse, pixels_df, [BAY]) == [("bay",)]
    assert maps.clip_raster(warehouse, pixels_df, [BAY]) == []
    georeferenced_exprs = (
        "origin_x + clip_px * pixel_size",
        "origin_y - clip_py * pixel_size",
        "transits",
    )
    assert collect_sorted_tuples(
        warehouse.raster_clips.read(), *georeferenced_exprs
    ) == [(1_150_000.0, 6_500_000.0, 3.0)]
