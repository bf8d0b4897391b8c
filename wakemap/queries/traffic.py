"""Transformations from reports to labelled cells, shared by most queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wakemap.functions.ship_types import is_commercial
from wakemap.operators import classify, cleaning, grid
from wakemap.operators.scope import assign_windows
from wakemap.settings import Study
from wakemap.sources import geojson
from wakemap.sources.dataset import Dataset


class TrafficDataset(Dataset):
    """A dataset with its derived tables. ``windows=N`` limits the study to its first N windows."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        windows: int | None = None,
        typed: bool = True,
    ) -> None:
        super().__init__(spark, folder, typed)
        self._window_count = windows

    @cached_property
    def study(self) -> Study:
        """The validated study configuration, with the window limit applied."""
        return super().study.leading(self._window_count)

    @cached_property
    def valid_reports(self) -> DataFrame:
        """All valid reports, not filtered by region or window."""
        return cleaning.valid_reports(self.reports)

    @cached_property
    def pings(self) -> DataFrame:
        """Clean pings, one row per ping and matching region."""
        return cleaning.clean_pings(self.reports, self.study)

    @cached_property
    def window_pings(self) -> DataFrame:
        """Clean pings, one row per ping and matching region and window."""
        return assign_windows(self.pings, self.study.windows)

    @cached_property
    def indexed_pings(self) -> DataFrame:
        """Clean pings with their H3 cell, one row per ping and matching region."""
        return grid.index_pings(self.pings, self.study)

    @cached_property
    def cell_pings(self) -> DataFrame:
        """Clean pings with their H3 cell, one row per ping and matching region and window."""
        return grid.cell_pings(self.pings, self.study)

    @cached_property
    def commercial_cell_pings(self) -> DataFrame:
        """``cell_pings`` filtered to cargo ships and tankers."""
        return self.cell_pings.filter(is_commercial(self.study.vessel_types))

    @cached_property
    def classified(self) -> DataFrame:
        """The labelled cells of both strata."""
        return classify.classify(
            classify.aggregate_strata(self.cell_pings, self.study),
            self.study.thresholds,
        )

    @cached_property
    def commercial(self) -> DataFrame:
        """The labelled cells of the commercial stratum."""
        return classify.classify_commercial(self.cell_pings, self.study)

    @cached_property
    def features(self) -> DataFrame:
        """GeoJSON features from all charts. Filters on ``layer`` are pushed down ahead of parsing."""
        return geojson.features(self.chart_files)
