"""Tests that every query handles empty input."""

import pytest

from tests.support import MONDAY, report, write_dataset
from wakemap.cli import named_queries

# Expected row counts when a study has regions and windows but no data. These rows derive from the settings alone.
EMPTY_INPUT_ROW_COUNTS = {
    "window_coverage": 2,
    "stored_study_report": 2,
    "seasonal_summary": 5,
    "approx_transit_quantiles": 3,
}
SETTINGS_DEPENDENT_QUERIES = (
    "raw_files_to_labels",
    "window_coverage",
    "grid_cells",
    "temporal_diff",
    "seasonal_summary",
    "label_stability",
    "overview_map_export",
    "land_clip_export",
    "raster_clip",
    "stored_study_report",
    "corridor_coverage",
    "streaming_ingest",
    "streaming_grid_cells",
)


@pytest.fixture(scope="module")
def without_data(spark, tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("no-data"),
        study_regions=[("bay", 10.0, 50.0, 11.0, 51.0, None)],
        study_windows=[("first", 1, MONDAY, MONDAY), ("second", 2, MONDAY, MONDAY)],
    )


@pytest.fixture(scope="module")
def without_settings(spark, tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("no-settings"), position_reports=[report()]
    )


@pytest.mark.parametrize("folder_name", ["without_data"])
@pytest.mark.parametrize("query", named_queries().values())
def test_query_handles_empty_input(answer, request, query, folder_name):
    assert len(
        answer(query, request.getfixturevalue(folder_name))
    ) == EMPTY_INPUT_ROW_COUNTS.get(query.__name__, 0)


@pytest.mark.parametrize("folder_name", ["without_settings"])
@pytest.mark.parametrize(
    "query", [named_queries()[name] for name in SETTINGS_DEPENDENT_QUERIES]
)
def test_query_returns_no_rows_without_regions_or_windows(
    answer, request, query, folder_name
):
    assert answer(query, request.getfixturevalue(folder_name)) == []
