"""Tests with hand-computed results for boundary values, ties, empty windows and missing baselines."""

from datetime import timedelta

import pytest

from tests.support import (
    BAY,
    MONDAY,
    NEXT_WEEK,
    WEEK,
    create_df,
    report,
    collect_sorted_tuples,
    write_dataset,
)
from wakemap import StudyWindow
from wakemap.operators import classify, compare, hexindex, hexshapes
from wakemap.operators.classify import ANCHORED, HARBOR, LANE, UNCLASSIFIED
from wakemap.queries import classes, vessels

CLASSIFIED_SCHEMA = (
    "region string, window_name string, stratum string, cell bigint, label string, vessels bigint, pings bigint,"
    " median_sog double"
)


@pytest.fixture
def dataset(tmp_path):
    def write(rows: list[dict], **tables) -> str:
        windows = [
            (window.name, seq, window.start, window.end)
            for seq, window in enumerate((WEEK, NEXT_WEEK))
        ]
        study_tables = {
            "study_regions": [("bay", *BAY.box, None)],
            "study_windows": windows,
        }
        return write_dataset(tmp_path, position_reports=rows, **study_tables, **tables)

    return write


def cell(
    cell_id: int,
    label: str,
    window="week",
    stratum="commercial",
    vessel_count=1,
    pings=1,
    speed=0.0,
) -> tuple:
    return "bay", window, stratum, cell_id, label, vessel_count, pings, speed


def test_lane_direction_rounds_boundary_courses_up_and_breaks_ties_by_lowest_sector(
    spark, dataset
):
    courses = [337.5, 22.4, 22.5, 67.4, 157.5, 202.5, 360.0, None]
    rows = [
        *(report(cog=course, sog=6.0) for course in courses),
        report(cog=45.0, sog=5.9),
    ]
    folder = dataset([*rows, report(cog=None, file_date=NEXT_WEEK.start)])
    actual = collect_sorted_tuples(
        classes.lane_direction(spark, folder).drop("region", "cell")
    )
    assert actual == [("0310", 0, None, None, None), ("week", 6, 0, 2 / 6, 1 / 6)]


def test_threshold_sweep_relabels_cells_at_boundary_values(spark):
    cells = [
        cell(1, HARBOR, speed=1.0),
        cell(2, LANE, speed=6.0),
        cell(3, ANCHORED, speed=0.5),
    ]
    actual = collect_sorted_tuples(
        classify.threshold_sweep(create_df(spark, cells, CLASSIFIED_SCHEMA)).drop(
            "region", "window_name"
        )
    )
    assert [row[3:] for row in actual if row[:3] == (0.9, 1, 6)] == [
        (ANCHORED, 1, 0),
        (HARBOR, 1, 0),
        (LANE, 1, 0),
    ]
    assert [row[3:] for row in actual if row[:3] == (0.8, 0.5, 8)] == [(HARBOR, 3, 2)]
    assert [row[3:] for row in actual if row[:3] == (0.95, 2, 4)] == [
        (ANCHORED, 2, 1),
        (LANE, 1, 0),
    ]


def test_label_stability_skips_empty_window_and_counts_label_missing_from_next_window(
    spark,
):
    cells = [cell(1, LANE), cell(2, LANE), cell(3, ANCHORED), cell(4, UNCLASSIFIED)]
    cells += [
        cell(2, LANE, "0310"),
        cell(3, LANE, "0310"),
        cell(4, UNCLASSIFIED, "0310"),
    ]
    windows = (WEEK, StudyWindow("empty", MONDAY, MONDAY), NEXT_WEEK)
    assert collect_sorted_tuples(
        compare.label_stability(
            create_df(spark, cells, CLASSIFIED_SCHEMA), windows
        ).drop("region")
    ) == [
        ("week", "0310", ANCHORED, 1, 0, 0, 1, 0.0),
        ("week", "0310", LANE, 2, 2, 1, 3, 1 / 3),
    ]


def test_seasonal_ratio_is_null_when_comparison_season_is_empty(spark, dataset):
    folder = dataset(
        [report(), report(mmsi=200000002), report(longitude=10.8, vessel_type=37)]
    )
    assert collect_sorted_tuples(
        classes.seasonal_summary(spark, folder).drop("region")
    ) == [
        ("anchored_cells", 0, 0, None),
        ("lane_cells", 1, 0, None),
        ("maneuvering_cells", 0, 0, None),
        ("vessel_cell_visits", 3, 0, None),
        ("vessels", 2, 0, None),
    ]


def test_fleet_baseline_skips_days_without_reports_and_can_be_null(spark, dataset):
    fleets = {0: [1], 2: [1, 1, 2], 5: [1, 3, 4], 10: [1]}
    rows = [
        report(mmsi=200000000 + n, file_date=MONDAY + timedelta(days=day))
        for day in fleets
        for n in fleets[day]
    ]
    assert collect_sorted_tuples(
        vessels.daily_fleet_size(spark, dataset(rows)).drop("region", "window_name")
    ) == [
        (MONDAY, 1, 1, 1, 1.5, 1 / 1.5),
        (MONDAY + timedelta(days=2), 2, 3, 1, 1.5, 2 / 1.5),
        (MONDAY + timedelta(days=5), 3, 3, 2, 1.5, 2.0),
        (MONDAY + timedelta(days=10), 1, 1, 1, None, None),
    ]


def test_stratum_contrast_marks_cells_without_commercial_traffic_as_absent(spark):
    cells = [
        cell(1, ANCHORED, stratum="all", pings=90),
        cell(2, LANE, stratum="all", pings=6),
    ]
    cells += [
        cell(3, LANE, stratum="all", pings=2),
        cell(2, LANE, pings=1),
        cell(3, LANE, pings=2),
    ]
    actual = collect_sorted_tuples(
        classify.stratum_contrast(create_df(spark, cells, CLASSIFIED_SCHEMA)).drop(
            "region", "window_name"
        )
    )
    assert actual == [(ANCHORED, "absent", 1, 90, 0, 0.0), (LANE, LANE, 2, 8, 3, 3 / 8)]


def test_vessel_type_conflicts_handles_ties_and_large_lookup_table(spark, dataset):
    lookup = [
        (0, "none", "Not available"),
        *((code, str(code), f"kind {code}") for code in range(100, 1125)),
    ]
    codes = {1: [80, 70, None, 0], 2: [70, 71, 0], 3: [1124, 1124, 70]}
    rows = [
        report(mmsi=200000000 + n, vessel_type=code) for n in codes for code in codes[n]
    ]
    folder = dataset(rows, vessel_types=lookup)
    assert collect_sorted_tuples(vessels.vessel_type_conflicts(spark, folder)) == [
        (200000001, 2, 2, "Cargo", 0.5, True),
        (200000003, 2, 3, "kind 1124", 2 / 3, False),
    ]
    actual = collect_sorted_tuples(
        classes.classify_cells(spark, folder), "stratum", "vessels", "pings"
    )
    assert actual == [("all", 3, 10), ("commercial", 4, 5)]


@pytest.mark.parametrize("longitude", [179.9999, -179.9999])
def test_cell_outline_does_not_wrap_at_antimeridian(spark, longitude):
    indexed = hexindex.with_cell(
        create_df(spark, [(-17.0, longitude)], "latitude double, longitude double"), "8"
    )
    ((wkt,),) = collect_sorted_tuples(hexshapes.cell_outlines(indexed, 6), "wkt")
    longitudes = [
        float(position.split()[0])
        for position in wkt.removeprefix("POLYGON ((").split(", ")
    ]
    assert 179.98 < min(longitudes) < 180 < max(longitudes) < 180.02
