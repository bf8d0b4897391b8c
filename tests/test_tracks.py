"""Tests that vessel track results are independent of time bucketing."""

import random
from datetime import datetime, timedelta

import pytest

from tests.support import MONDAY, assert_same, report, reports, collect_sorted_tuples
from wakemap.operators import tracks

MIDNIGHT = datetime(2025, 3, 4)


def at(seconds: int, **overrides) -> dict:
    return report(base_date_time=MIDNIGHT + timedelta(seconds=seconds), **overrides)


def test_reporting_gaps_do_not_cross_day_boundaries(spark):
    rows = [
        *(at(second) for second in (-1, 0, 0, 60, 1860, 3661, 3662)),
        report(base_date_time=None),
    ]
    assert collect_sorted_tuples(
        tracks.reporting_gaps(reports(spark, rows)).drop("mmsi")
    ) == [
        (MONDAY, 1, None, None, 0),
        (MIDNIGHT.date(), 5, 930.0, 1801, 1),
    ]


def test_jump_threshold_accounts_for_speed_and_position_error(spark):
    moves = {
        200000001: (0, 0.008),
        200000002: (0, 0.01),
        200000003: (3600, 0.67),
        200000004: (3600, 0.68),
    }
    rows = [at(0, mmsi=mmsi, latitude=0.0) for mmsi in moves]
    rows += [
        at(seconds, mmsi=mmsi, latitude=degrees)
        for mmsi, (seconds, degrees) in moves.items()
    ]
    assert collect_sorted_tuples(tracks.position_jumps(reports(spark, rows * 2))) == [
        (200000002, 2, 1, pytest.approx(1.111949)),
        (200000004, 2, 1, pytest.approx(75.61255)),
    ]


@pytest.mark.parametrize("slice_seconds", [1, 7, 600])
def test_position_jumps_are_independent_of_bucket_size(spark, slice_seconds):
    rng = random.Random(9)
    rows = [
        at(
            rng.randrange(-900, 900),
            mmsi=200000000 + n % 3,
            latitude=rng.gauss(50, 0.01),
        )
        for n in range(2000)
    ]
    reports_df = reports(spark, rows)
    assert_same(
        tracks.position_jumps(reports_df, slice_seconds),
        tracks.position_jumps(reports_df, 10**10),
    )


def test_stays_span_days_and_end_on_movement_or_reporting_gap(spark):
    day = 86_400
    stationary_offsets = [
        *range(-day, day + 1, 1800),
        day + 1801,
        2 * day - 20,
        2 * day + 10,
        3 * day - 1,
        3 * day,
        3 * day + 9,
    ]
    rows = [at(second, sog=0.9) for second in stationary_offsets] + [
        at(second, sog=1.0) for second in (2 * day - 10, 3 * day + 9)
    ]
    stays_df = tracks.stationary_stays(
        reports(spark, rows * 2).selectExpr("'bay' AS region", "*")
    )
    expected = [(-day, 2 * day, 97), (day + 1801, 0, 1), (2 * day - 20, 0, 1)]
    expected += [(2 * day + 10, 0, 1), (3 * day - 1, 1, 2)]
    assert collect_sorted_tuples(stays_df, "started", "duration_s", "instants") == [
        (MIDNIGHT + timedelta(seconds=start), duration, instants)
        for start, duration, instants in expected
    ]
