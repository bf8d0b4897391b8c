"""Tests for track rasterization against a brute-force reference, including time slicing and shuffle keys."""

import math
import random
import re
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from tests.support import reports, collect_sorted_tuples
from tests.test_tracks import at
from wakemap.operators import grid, raster, tracks
from wakemap.queries import sql

RADIUS = 6378137


def to_pixel_coords(lat: float, lon: float) -> tuple[float, float]:
    y = RADIUS * math.log(math.tan(math.pi / 4 + math.radians(lat) / 2))
    return (RADIUS * math.radians(lon) + 20_000_000) / 100, (8_000_000 - y) / 100


def rasterize_segment(start: tuple, end: tuple) -> set[tuple]:
    """Return the pixels containing the segment's endpoints and the midpoints between consecutive grid-line crossings."""
    grid_lines = (
        (a, b, line)
        for a, b in zip(start, end)
        for line in range(math.ceil(min(a, b)), math.ceil(max(a, b)))
    )
    crossings = sorted([0, 1, *((line - a) / (b - a) for a, b, line in grid_lines)])
    sample_fractions = [0, 1, *((low + high) / 2 for low, high in pairwise(crossings))]
    return {
        tuple(math.floor(a + fraction * (b - a)) for a, b in zip(start, end))
        for fraction in sample_fractions
    }


def is_valid_segment(start: tuple, end: tuple) -> bool:
    lat1, lon1, lat2, lon2 = map(math.radians, start[1:] + end[1:])
    elapsed_seconds = end[0] - start[0]
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    within_max_distance = (
        2 * 6371 * math.asin(math.sqrt(haversine)) <= 1 + 74.08 * elapsed_seconds / 3600
    )
    within_projection_bounds = (
        max(abs(start[1]), abs(end[1])) <= 85 and abs(start[2] - end[2]) <= 180
    )
    return within_max_distance and elapsed_seconds <= 1800 and within_projection_bounds


@pytest.mark.parametrize("slice_seconds", [1, 400])
def test_track_transits_match_brute_force_for_any_slice_duration(spark, slice_seconds):
    rng = random.Random(12)
    positions_by_vessel = {
        n: {
            (rng.randrange(0, duration, 20), rng.gauss(50, 0.005), rng.gauss(10, 0.005))
            for _ in range(count)
        }
        for n, (duration, count) in enumerate(
            [(9000, 900), (200_000, 150), (20_000, 30)]
        )
    }
    positions_by_vessel[3] = {
        (0, 1.0, 179.999),
        *((second, 1.0, -179.999) for second in (60, 120, 3721)),
        (1920, 1.002, -179.999),
    }
    positions_by_vessel[4] = {(0, 84.999, 0.0), (60, 85.0, 0.001), (120, 85.001, 0.0)}
    tracks_by_pixel = defaultdict(set)
    for vessel_id, positions in positions_by_vessel.items():
        track_id = 0
        for start, end in pairwise(sorted(positions)):
            track_id += not is_valid_segment(start, end)
            for pixel in (
                rasterize_segment(
                    to_pixel_coords(*start[1:]), to_pixel_coords(*end[1:])
                )
                if is_valid_segment(start, end)
                else ()
            ):
                tracks_by_pixel[pixel].add((vessel_id, track_id))

    rows = [
        at(second, mmsi=200000000 + n, latitude=lat, longitude=lon)
        for n in positions_by_vessel
        for second, lat, lon in positions_by_vessel[n]
    ]
    transits_df = raster.track_transits(
        tracks.track_steps(reports(spark, rows * 2), slice_seconds)
    )
    assert collect_sorted_tuples(transits_df) == sorted(
        (*pixel, len(track_keys), len(dict(track_keys)))
        for pixel, track_keys in tracks_by_pixel.items()
    )


@pytest.mark.parametrize(("slice_seconds", "per_task"), [(1, 20), (400, 20), (15, 500)])
def test_time_sliced_tracks_match_unsliced_tracks(spark, slice_seconds, per_task):
    rng = random.Random(13)
    rows = [
        at(
            rng.randrange(0, duration, 20),
            mmsi=200000000 + n,
            latitude=rng.gauss(50, 0.005),
            longitude=rng.gauss(9, 0.005),
        )
        for n, (duration, count) in enumerate(
            [(9000, 400), (200_000, 150), (20_000, 30)]
        )
        for _ in range(count)
    ]
    duplicated_df = reports(spark, rows * 2)
    expected = collect_sorted_tuples(tracks.track_steps(duplicated_df))
    assert (
        expected
        and collect_sorted_tuples(
            tracks.track_steps(duplicated_df, slice_seconds, per_task)
        )
        == expected
    )


def test_non_skewed_vessels_are_shuffled_only_by_vessel_and_pixel(spark, capsys):
    raster.track_transits(tracks.track_steps(reports(spark, [at(0), at(60)]))).explain()
    assert re.findall(r"Exchange hashpartitioning\((\w+)", capsys.readouterr().out)[
        1:
    ] == ["mmsi"]
