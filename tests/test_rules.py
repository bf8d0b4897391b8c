"""Tests for the cleaning, gridding, labelling and colouring rules against hand-computed results."""

import random
import statistics
from dataclasses import replace
from itertools import product

import pytest

from tests.support import (
    STUDY,
    create_df,
    collect_records,
    report,
    reports,
    collect_sorted_tuples,
)
from wakemap import Thresholds, VesselType
from wakemap.functions import colors, ship_types
from wakemap.functions.numeric import round_half_up
from wakemap.operators import behaviour, classify, cleaning, compare, grid, raster
from wakemap.operators.classify import ANCHORED, HARBOR, LANE, UNCLASSIFIED
from wakemap.sources import schemas

CELLS_SCHEMA = "region string, window_name string, stratum string, cell bigint, vessels bigint, pings bigint"


def cell_pings(spark, rows, study=STUDY):
    return grid.cell_pings(cleaning.clean_pings(reports(spark, rows), study), study)


def test_cleaning_uses_inclusive_bounds_and_validates_only_four_columns(spark):
    valid_rows = [
        *(report(sog=sog) for sog in (0.0, 40.0)),
        *(report(mmsi=mmsi) for mmsi in (100000000, 999999999)),
        report(longitude=11.0, latitude=50.0),
        *[report(base_date_time=None, vessel_type=None, status=None, cog=999.0)] * 2,
    ]
    invalid_rows = [
        *(report(sog=sog) for sog in (-0.1, 40.1, None)),
        *(report(mmsi=mmsi) for mmsi in (99999999, 1000000000, None)),
        report(longitude=11.000001),
        report(latitude=None),
    ]
    assert cleaning.clean_pings(reports(spark, valid_rows), STUDY).count() == len(
        valid_rows
    )
    assert cleaning.clean_pings(reports(spark, invalid_rows), STUDY).isEmpty()


@pytest.mark.parametrize(("good", "flagged"), [(19, False), (18, True)])
def test_drop_rate_is_flagged_only_above_five_percent(spark, good, flagged):
    health_df = cleaning.ingest_health(
        reports(spark, [report(sog=None), *[report()] * good]), STUDY
    )
    expected = [("bay", flagged, 1 / (good + 1)), ("docks", False, None)]
    assert (
        collect_sorted_tuples(health_df, "region", "over_5_percent", "drop_share")
        == expected
    )


def test_vessel_type_lookup_overrides_code_ranges(spark):
    expected = [
        (None, "Not available"),
        (0, "Unknown"),
        (8, "Reserved"),
        (39, "Special craft"),
        (70, "Barge"),
    ]
    expected += [(77, "Cargo"), (89, "Tanker"), (255, "Unknown")]
    codes_df = create_df(spark, [(code,) for code, _ in expected], "vessel_type bigint")
    assert (
        collect_sorted_tuples(
            codes_df,
            "vessel_type",
            ship_types.category([VesselType(70, "Lighter", "Barge")]),
        )
        == expected
    )


def test_vessel_type_lookup_supports_arbitrary_codes_and_special_characters(spark):
    vessel_types = [
        VesselType(code, f'"{code}" isn\'t ${{x}} \\ å', "Other")
        for code in (-1, 0, 255, 256, 10**12)
    ]
    codes_df = create_df(
        spark,
        [(None,), (7,), *((entry.code,) for entry in vessel_types)],
        "vessel_type bigint",
    )
    actual = dict(
        collect_sorted_tuples(codes_df, "vessel_type", ship_types.label(vessel_types))
    )
    assert actual == {None: None, 7: None} | {
        entry.code: entry.label for entry in vessel_types
    }


@pytest.mark.parametrize(
    ("speeds", "median"),
    [([0, 1, 2, 9], 1.5), ([3], 3), ([0, 0, 0, 7, 7], 0), ([1, 1, 4, 4], 2.5)],
)
def test_median_speed_is_exact(spark, speeds, median):
    rows = [
        report(sog=float(sog), mmsi=200000001 + index % 2)
        for index, sog in enumerate(speeds)
    ]
    expected = (min(len(speeds), 2), len(speeds), median, sum(speeds) / len(speeds))
    assert collect_sorted_tuples(
        grid.grid(cell_pings(spark, rows), STUDY), *grid.METRICS
    ) == [expected]


def test_commercial_stratum_sums_counts_and_weights_speeds_by_pings(spark):
    rows = [
        ("Cargo", 2, 30, 10.0, 9.0),
        ("TANKER", 1, 10, 2.0, 3.0),
        ("Passenger", 9, 900, 20.0, 20.0),
    ]
    by_type_df = create_df(
        spark,
        rows,
        "category string, vessels bigint, pings bigint, median_sog double, avg_sog double",
    )
    cells_df = by_type_df.selectExpr(
        "'r' AS region", "'w' AS window_name", "1L AS cell", "*"
    )
    assert collect_sorted_tuples(
        classify.commercial_stratum(cells_df), *grid.METRICS
    ) == [(3, 40, 8.0, 7.5)]


def test_activity_thresholds_are_interpolated_per_stratum(spark):
    rows = [
        *(("r", "w", "all", n, n, 10 * n) for n in range(1, 11)),
        ("r", "w", "commercial", 1, 7, 7),
    ]
    thresholds_df = classify.compute_activity_thresholds(
        create_df(spark, rows, CELLS_SCHEMA), Thresholds(anchor_ping_quantile=0.5)
    )
    actual = collect_sorted_tuples(
        thresholds_df, "stratum", "vessels_gate", "pings_gate", "n_cells"
    )
    assert actual == [
        ("all", pytest.approx(9.1), 55.0, 10),
        ("commercial", 7.0, 7.0, 1),
    ]


def test_first_matching_rule_determines_label(spark):
    cases = [
        (0.9, 1, 100, ANCHORED),
        (0.9, 10, 100, ANCHORED),
        (0.9, 10, 99, HARBOR),
        (0.9, 9, 99, UNCLASSIFIED),
        (1 - 1e-12, 9, 500, UNCLASSIFIED),
        (5.9, 10, 10, HARBOR),
        (6 - 1e-12, 10, 10, LANE),
        (6.0, 9, 500, UNCLASSIFIED),
    ]
    cells_df = create_df(
        spark, cases, "median_sog double, vessels bigint, pings bigint"
    )
    label_expr = classify.build_label_expr("1D", "6D", "10.000000000000002D", "100D")
    assert collect_sorted_tuples(cells_df, "*", label_expr) == sorted(cases)


def test_flags_classes_outside_5_to_500_cells(spark):
    rows = [
        ("r", f"{size:03}", "all", cell, 1, 1)
        for size in (4, 5, 500, 501)
        for cell in range(size)
    ]
    classified_df = classify.classify(
        create_df(spark, rows, CELLS_SCHEMA).selectExpr("*", "9D AS median_sog"),
        Thresholds(),
    )
    counts_df = classify.class_counts(classified_df)
    assert collect_sorted_tuples(counts_df, "cells", "mistuned") == [
        (4, True),
        (5, False),
        (500, False),
        (501, True),
    ]
    flags_df = classify.class_sanity_flags(classified_df)
    assert collect_sorted_tuples(flags_df.groupBy("cells", "finding").count()) == [
        (0, "empty", 8),
        (4, "small", 1),
        (501, "large", 1),
    ]


def test_anchor_share_filters_by_type_code_and_includes_null_status_in_denominator(
    spark,
):
    rows = [
        report(status=status, vessel_type=code)
        for status, code in ((1, 70), (5, 75), (0, 70), (None, 70))
    ]
    rows.append(report(longitude=10.9, vessel_type=140, status=1))
    study = replace(
        STUDY,
        vessel_types=(
            VesselType(75, "Barge", "Other"),
            VesselType(140, "Coaster", "Cargo"),
        ),
    )
    shares_df = behaviour.with_anchor_share(cell_pings(spark, rows, study), study)
    assert collect_sorted_tuples(shares_df, "pings", "anchor_share") == [
        (1, None),
        (3, 0.5),
    ]


def test_median_share_is_exact_to_three_decimals_for_clustered_values(spark):
    rng = random.Random(12)
    shares_by_label = {
        f"{n:03}": [rng.uniform(0.3, 0.304) for _ in range(1 + n % 14)]
        for n in range(200)
    }
    rows = [
        ("r", "w", label, share)
        for label, values in shares_by_label.items()
        for share in (*values, None)
    ]
    cells_df = create_df(
        spark,
        rows,
        "region string, window_name string, label string, anchor_share double",
    )
    assert collect_sorted_tuples(
        behaviour.status_agreement(cells_df).drop("region", "window_name")
    ) == [
        (
            label,
            len(values) + 1,
            round(statistics.mean(values), 3),
            round(statistics.median(values), 3),
        )
        for label, values in shares_by_label.items()
    ]


def test_differences_are_scaled_symmetrically(spark):
    vessel_counts = (("a", 1, 5), ("a", 2, 3), ("b", 2, 4), ("b", 3, 2))
    rows = [("r", window, "all", cell, n, n) for window, cell, n in vessel_counts]
    cells_df = create_df(
        spark,
        [*rows, ("same", "a", "all", 9, 1, 1), ("same", "b", "all", 9, 1, 1)],
        CELLS_SCHEMA,
    )
    forward_diff = collect_sorted_tuples(
        compare.temporal_diff(cells_df, "a", "b"), "cell", "diff", "vmax", "t"
    )
    expected = [
        (1, 5, 4.88, 1.0),
        (2, -1, 4.88, 0.5 - 1 / 9.76),
        (3, -2, 4.88, 0.5 - 2 / 9.76),
        (9, 0, 1.0, 0.5),
    ]
    assert forward_diff == [pytest.approx(row) for row in expected]
    reverse_diff = collect_sorted_tuples(
        compare.temporal_diff(cells_df, "b", "a"), "cell", "-diff", "vmax", "1 - t"
    )
    assert reverse_diff == [pytest.approx(row) for row in expected]


def test_interpolate_color_clamps_input_and_rounds_half_to_even(spark):
    actual = collect_sorted_tuples(
        create_df(spark, [(-1.0,), (0.25,), (0.75,), (2.0,)], "t double"),
        "t",
        *colors.interpolate_color("t"),
    )
    assert [row[1:] for row in actual] == [
        (13, 8, 135),
        (108, 40, 128),
        (222, 160, 76),
        (240, 249, 33),
    ]


def test_round_half_up_tolerates_floating_point_error(spark):
    values_df = create_df(
        spark, [(0.15,), ((0.3 + 0.6) / 2,), (0.449999,), (2.5,)], "x double"
    )
    assert collect_sorted_tuples(values_df, round_half_up("x", 1)) == [
        (0.2,),
        (0.4,),
        (0.5,),
        (2.5,),
    ]


def test_regrid_preserves_constant_raster_and_ignores_nodata_pixels(spark):
    coords_near_origin = product(range(199990, 200010), range(79990, 80010))
    pixels = [
        (px, py, None if (px + py) % 7 == 0 else 5.0) for px, py in coords_near_origin
    ]
    regridded_df = raster.regrid(
        create_df(spark, [*pixels, (0, 0, 0.0)], schemas.TRANSIT_PIXELS_SCHEMA)
    )
    assert [
        row["mean_transits"] for row in collect_records(regridded_df)
    ] == pytest.approx([5.0] * 18 * 18)
    assert raster.extent(regridded_df) == pytest.approx((-0.009, -0.009, 0.009, 0.009))
    assert raster.extent(regridded_df.limit(0)) is None


def test_median_transit_is_truncated_to_integer(spark):
    rows = [
        ("r", "w", LANE, 2.0),
        ("r", "w", LANE, 5.0),
        ("r", "w", LANE, None),
        ("r", "w", HARBOR, None),
    ]
    sampled_df = create_df(
        spark, rows, "region string, window_name string, label string, transits double"
    )
    assert collect_sorted_tuples(
        raster.transit_by_label(sampled_df), "n", "sampled", "median_transit"
    ) == [(1, 0, None), (3, 2, 3)]
