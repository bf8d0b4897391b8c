"""Tests for sketch accuracy against exact results and model performance on held-out vessels."""

import math
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from tests.support import (
    MONDAY,
    WEEK,
    assert_same,
    create_df,
    read_table,
    collect_records,
    report,
    reports,
    run_sql,
    collect_sorted_tuples,
)
from wakemap.operators import learning, sketches
from wakemap.queries import estimates, sql
from wakemap.sources import schemas


def is_count_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_grid_from_daily_summaries_approximates_exact_grid(spark, sample_folder):
    exact = {
        (r["region"], r["window_name"], r["cell"]): r
        for r in run_sql(sample_folder, sql.statement("grid_cells"))
    }
    rows = collect_records(estimates.approx_grid_from_daily(spark, sample_folder))
    assert len(rows) == len(exact)
    for row in rows:
        expected = exact[row["region"], row["window_name"], row["cell"]]
        assert row["pings"] == expected["pings"] and row["avg_sog"] == pytest.approx(
            expected["avg_sog"]
        )
        assert row["approx_vessels"] >= 1 and is_count_within_tolerance(
            row["approx_vessels"], expected["vessels"]
        )
        assert row["approx_median_sog"] == pytest.approx(
            expected["median_sog"], abs=0.05
        )


def test_summary_size_is_bounded_for_high_cardinality_vessels_and_speeds(spark):
    pings_df = spark.range(300_000).selectExpr(
        "'bay' AS region",
        f"DATE'{MONDAY}' + int(id % 3) AS date",
        "1L AS cell",
        "id % 100000 AS mmsi",
        "id / 7500 AS sog",
    )
    summaries_df = sketches.daily_summaries(pings_df)
    assert collect_sorted_tuples(
        summaries_df, "max(length(fleet)) < 17000", "max(size(speeds))"
    ) == [(True, 401)]
    (row,) = collect_records(sketches.grid_from_summaries(summaries_df, [WEEK]))
    assert is_count_within_tolerance(row["approx_vessels"], 100_000) and row[
        "approx_median_sog"
    ] == pytest.approx(20, abs=0.05)


def test_rolling_vessel_count_uses_calendar_day_window(spark, sample_folder):
    mmsis_by_date = defaultdict(list)
    for row in run_sql(sample_folder, sql.statement("valid_reports")):
        mmsis_by_date[row["file_date"]].append(row["mmsi"])
    rows = collect_sorted_tuples(estimates.approx_rolling_fleet(spark, sample_folder))
    assert [row[:2] for row in rows] == sorted(
        (day, len(mmsis)) for day, mmsis in mmsis_by_date.items()
    )
    for day, _, vessels, week_vessels in rows:
        assert is_count_within_tolerance(vessels, len(set(mmsis_by_date[day])))
        assert is_count_within_tolerance(
            week_vessels,
            len(
                {
                    mmsi
                    for lag in range(7)
                    for mmsi in mmsis_by_date[day - timedelta(lag)]
                }
            ),
        )


def test_raster_quantiles_are_within_rank_error_bound(spark, sample_folder):
    values = sorted(
        row["transits"]
        for row in read_table(sample_folder, "transit_pixels")
        if row["transits"]
    )
    rows = collect_sorted_tuples(
        estimates.approx_transit_quantiles(spark, sample_folder)
    )
    assert [row[:2] for row in rows] == [
        (quantile, len(values)) for quantile in (0.5, 0.9, 0.98)
    ]
    for quantile, n, estimate in rows:
        assert (
            values[math.floor((quantile - 0.001) * n) - 1]
            <= estimate
            <= values[math.ceil((quantile + 0.001) * n)]
        )
    no_transits_df = create_df(
        spark, [(0, 0, 0.0), (0, 1, None)], schemas.TRANSIT_PIXELS_SCHEMA
    )
    assert collect_sorted_tuples(sketches.transit_quantiles(no_transits_df, [0.5])) == [
        (0.5, 0, None)
    ]


def test_at_rest_model_is_comparable_to_speed_baseline_on_held_out_vessels(
    spark, sample_folder
):
    rows = collect_records(estimates.learned_at_rest(spark, sample_folder))
    assert len(rows) == len(run_sql(sample_folder, sql.statement("valid_reports")))
    assert all(0 <= row["p_rest"] <= 1 for row in rows)
    held_out_rows = [
        row for row in rows if row["held_out"] and row["declared_rest"] is not None
    ]
    model_accuracy = np.mean(
        [(row["p_rest"] >= 0.5) == row["declared_rest"] for row in held_out_rows]
    )
    baseline_accuracy = np.mean(
        [(row["sog"] < 1) == row["declared_rest"] for row in held_out_rows]
    )
    assert len(held_out_rows) > 1000 and model_accuracy >= baseline_accuracy - 0.05


def test_commercial_classifier_is_accurate_on_held_out_vessels(spark, sample_folder):
    rows = collect_records(estimates.learned_commercial_type(spark, sample_folder))
    assert all(0 <= row["p_commercial"] <= 1 for row in rows)
    held_out_rows = [
        row
        for row in rows
        if row["held_out"] and row["declared_commercial"] is not None
    ]
    assert len(held_out_rows) >= 30
    assert (
        np.mean(
            [
                (row["p_commercial"] >= 0.5) == row["declared_commercial"]
                for row in held_out_rows
            ]
        )
        >= 0.85
    )


def test_held_out_labels_do_not_leak_into_scores(spark):
    null_fields = dict.fromkeys(
        ("base_date_time", "heading", "length", "width", "draft", "transceiver")
    )
    training_rows = [
        report(mmsi=200000001),
        report(mmsi=200000002, sog=0.0, status=5, vessel_type=37, length=12),
    ] * 5

    def score_with_labels(score_fn, **labels):
        return score_fn(
            reports(
                spark,
                [
                    *training_rows,
                    *[report(mmsi=200000005, **null_fields | labels)] * 50,
                ],
            )
        )

    rest_dfs = [
        score_with_labels(learning.score_at_rest, status=status).select(
            "mmsi", "p_rest"
        )
        for status in (0, 1)
    ]
    assert_same(*rest_dfs, tolerance=1e-6)
    commercial_dfs = [
        score_with_labels(learning.score_commercial, vessel_type=code).select(
            "mmsi", "p_commercial"
        )
        for code in (70, 37)
    ]
    assert_same(*commercial_dfs, tolerance=1e-6)
    assert (
        rest_dfs[0].where("p_rest IS NULL").isEmpty()
        and commercial_dfs[0].where("p_commercial IS NULL").isEmpty()
    )


def test_commercial_label_requires_majority_of_reports_with_known_type(spark):
    codes_by_mmsi = {
        200000001: [70, 37, 0, None],
        200000002: [70, 89, 37, 0, 0, 0],
        200000003: [0, None],
    }
    rows = [
        report(mmsi=mmsi, vessel_type=code)
        for mmsi, codes in codes_by_mmsi.items()
        for code in codes
    ]
    actual = collect_sorted_tuples(
        learning.score_commercial(reports(spark, rows)),
        "mmsi",
        "pings",
        "declared_commercial",
    )
    assert actual == [(200000001, 4, False), (200000002, 6, True), (200000003, 2, None)]


def test_score_falls_back_to_smoothed_prior_with_fewer_than_two_classes(spark):
    assert collect_sorted_tuples(
        learning.score_at_rest(reports(spark, [report(status=None)])), "p_rest"
    ) == [(0.5,)]
    assert (
        collect_sorted_tuples(
            learning.score_at_rest(reports(spark, [report(status=1)] * 2)), "p_rest"
        )
        == [(0.75,)] * 2
    )


def test_cell_clusters_are_compact_and_converged(spark, sample_folder):
    cells_pdf = (
        estimates.learned_cell_clusters(spark, sample_folder).toArrow().to_pandas()
    )
    feature_columns = ["z_vessels", "z_pings", "z_sog"]
    by_grid = cells_pdf.groupby(["region", "window_name"])[feature_columns]
    assert np.allclose(by_grid.mean(), 0) and set(
        by_grid.std(ddof=0).round(9).to_numpy().flat
    ) <= {0, 1}

    points = cells_pdf[feature_columns].to_numpy()
    centroids = cells_pdf.groupby("cluster_id")[feature_columns].mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    squared_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == cells_pdf.cluster_id).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(cells_pdf)), cells_pdf.cluster_id].sum()
        <= 0.45 * ((points - points.mean(axis=0)) ** 2).sum()
    )
