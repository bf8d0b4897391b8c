"""Tests for settings validation and loading, and for assigning rows to any number of regions and windows."""

import random
from datetime import date, timedelta

import pytest

from tests.support import BAY, MONDAY, STUDY, WEEK, create_df, collect_sorted_tuples
from wakemap import Region, Study, StudyWindow, Thresholds, VesselType
from wakemap.operators import scope
from wakemap.sources import dataset

SETTINGS = """
[windows]
july = { start = 2024-07-01, end = 2024-07-31 }
january = { start = 2024-01-01, end = 2024-01-31 }

[h3]
resolution = 7

[classify]
lane_sog_min = 8.0

[regions]
bay = { bbox = [10, 50, 11, 51] }
channel = { bbox = [-5.5, 29.2, -4.4, 29.9], h3 = { resolution = 0 } }
"""


@pytest.mark.parametrize(
    "make",
    [
        lambda: Region("flat", 10, 50, 10, 51),
        lambda: Region("across the antimeridian", 179, 50, -179, 51),
        lambda: Region("off the globe", 10, 50, 11, 91),
        lambda: Region("not a number", float("nan"), 50, 11, 51),
        lambda: Region("too fine", 10, 50, 11, 51, 16),
        lambda: Region("a/b", 10, 50, 11, 51),
        lambda: StudyWindow("backwards", date(2025, 3, 2), date(2025, 3, 1)),
        lambda: StudyWindow("", MONDAY, MONDAY),
        lambda: Thresholds(activity_quantile=1),
        lambda: Thresholds(anchor_ping_quantile=0),
        lambda: Study((BAY, BAY), (WEEK,)),
        lambda: Study(
            (BAY,),
            (WEEK,),
            (VesselType(70, "a", "Cargo"), VesselType(70, "b", "Other")),
        ),
        lambda: STUDY.for_region("elsewhere"),
    ],
)
def test_rejects_invalid_settings(make):
    with pytest.raises(ValueError):
        make()


def test_toml_settings_preserve_order_and_allow_region_resolution_override(tmp_path):
    (tmp_path / "study.toml").write_text(SETTINGS)
    study = dataset.read_study(str(tmp_path / "study.toml"))
    assert [(region.name, region.resolution) for region in study.regions] == [
        ("bay", 7),
        ("channel", 0),
    ]
    assert [window.name for window in study.windows] == ["july", "january"]
    assert (len(study.days), study.thresholds) == (62, Thresholds(lane_sog_min=8))


def test_yaml_settings_use_same_schema_as_toml(tmp_path):
    pytest.importorskip("yaml")
    lines = [
        "windows:",
        "  week: {start: 2025-03-03, end: 2025-03-09}",
        "regions:",
        "  bay: {bbox: [10, 50, 11, 51]}",
    ]
    (tmp_path / "study.yaml").write_text("\n".join(lines))
    assert dataset.read_study(str(tmp_path / "study.yaml")) == Study((BAY,), (WEEK,))


def test_reads_vessel_type_csv_by_column_name(tmp_path):
    (tmp_path / "types.csv").write_text(
        'category,code,label\nCargo,70,"Cargo, general"\n'
    )
    assert dataset.read_vessel_types(str(tmp_path / "types.csv")) == (
        VesselType(70, "Cargo, general", "Cargo"),
    )


@pytest.mark.parametrize("count", [0, 1, scope.INLINE_LIMIT, 200])
def test_assigns_points_to_all_matching_regions(spark, count):
    rng = random.Random(8)
    corners = [
        (rng.randrange(-20, 20) / 2, rng.randrange(-20, 20) / 2) for _ in range(count)
    ]
    regions = [
        Region(f"r{n}", x, y, x + rng.choice([0.5, 3, 40]), y + 2.5)
        for n, (x, y) in enumerate(corners)
    ]
    points = [(x / 2, y / 2) for x in range(-24, 24) for y in range(-24, 24)]
    expected = [
        (region.name, x, y)
        for region in regions
        for x, y in points
        if region.min_lon <= x <= region.max_lon
        and region.min_lat <= y <= region.max_lat
    ]
    points_df = create_df(
        spark, [*points, (None, 0.0)], "longitude double, latitude double"
    )
    assert collect_sorted_tuples(scope.assign_regions(points_df, regions)) == sorted(
        expected
    )


@pytest.mark.parametrize("count", [0, 2, 40])
def test_assigns_dates_to_all_matching_windows(spark, count):
    days = [MONDAY + timedelta(days=n) for n in range(100)]
    windows = [
        StudyWindow(f"{n:03}", days[2 * n + 1], days[2 * n + 1 + n % 5])
        for n in range(count)
    ]
    assigned_df = scope.assign_windows(
        create_df(spark, [(day,) for day in days], "date date"), windows
    )
    assert collect_sorted_tuples(assigned_df) == [
        (window.name, day) for window in windows for day in window.days
    ]
