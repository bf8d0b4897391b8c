"""Study configuration: regions, date windows, ship types and thresholds, validated on construction."""

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import date, timedelta

from wakemap.functions.cells import MAX_RESOLUTION

DEFAULT_RESOLUTION = 8


def _validate_folder_name(name: str) -> None:
    if (
        not isinstance(name, str)
        or name in ("", ".", "..")
        or "/" in name
        or "\0" in name
    ):
        raise ValueError(f"{name!r} cannot be the name of a folder")


@dataclass(frozen=True)
class Region:
    """An inclusive bounding box in degrees, with the H3 resolution of its grid."""

    name: str
    min_lon: float
    min_lat: float
    max_lon: float
    max_lat: float
    resolution: int = DEFAULT_RESOLUTION

    def __post_init__(self) -> None:
        _validate_folder_name(self.name)
        if not (
            -180 <= self.min_lon < self.max_lon <= 180
            and -90 <= self.min_lat < self.max_lat <= 90
        ):
            raise ValueError(
                f"region {self.name}: box {self.box} needs min < max within 180 and 90 degrees"
            )
        if self.resolution not in range(MAX_RESOLUTION + 1):
            raise ValueError(
                f"region {self.name}: resolution {self.resolution} is outside 0..{MAX_RESOLUTION}"
            )

    @property
    def box(self) -> tuple[float, float, float, float]:
        """The bounding box as (west, south, east, north)."""
        return self.min_lon, self.min_lat, self.max_lon, self.max_lat


@dataclass(frozen=True)
class StudyWindow:
    """A named date range with inclusive start and end dates."""

    name: str
    start: date
    end: date

    def __post_init__(self) -> None:
        _validate_folder_name(self.name)
        if self.end < self.start:
            raise ValueError(
                f"window {self.name}: ends on {self.end}, before it starts on {self.start}"
            )

    @property
    def days(self) -> list[date]:
        """All dates in the window, in ascending order."""
        return [
            self.start + timedelta(days=offset)
            for offset in range((self.end - self.start).days + 1)
        ]


@dataclass(frozen=True)
class VesselType:
    """A lookup entry that maps a ship-type code to its label and broad category."""

    code: int
    label: str
    category: str


@dataclass(frozen=True)
class Thresholds:
    """Classification thresholds: two activity quantiles and two speed cutoffs in knots."""

    activity_quantile: float = 0.9
    anchor_ping_quantile: float = 0.9
    anchor_sog_max: float = 1.0
    lane_sog_min: float = 6.0

    def __post_init__(self) -> None:
        for quantile in (self.activity_quantile, self.anchor_ping_quantile):
            if not 0 < quantile < 1:
                raise ValueError(
                    f"quantile level {quantile} is not strictly between 0 and 1"
                )
        for speed in (self.anchor_sog_max, self.lane_sog_min):
            if not math.isfinite(speed):
                raise ValueError(f"speed threshold {speed} is not a finite number")


@dataclass(frozen=True)
class Study:
    """A study's configuration. Every window applies to every region, and the first is the primary window.

    Ship-type codes missing from ``vessel_types`` fall back to the category of their ten-code range (e.g. 70-79).
    """

    regions: tuple[Region, ...]
    windows: tuple[StudyWindow, ...]
    vessel_types: tuple[VesselType, ...] = ()
    thresholds: Thresholds = Thresholds()

    def __post_init__(self) -> None:
        keys_by_kind = {
            "region names": (region.name for region in self.regions),
            "window names": (window.name for window in self.windows),
            "ship-type codes": (
                str(vessel_type.code) for vessel_type in self.vessel_types
            ),
        }
        for kind, keys in keys_by_kind.items():
            if duplicates := [key for key, count in Counter(keys).items() if count > 1]:
                raise ValueError(f"{kind} are used twice: {', '.join(duplicates)}")

    @property
    def days(self) -> list[date]:
        """The distinct dates across all windows, in ascending order."""
        return sorted({day for window in self.windows for day in window.days})

    def for_region(self, name: str | None) -> "Study":
        """Return the study filtered to one region, or unchanged if ``name`` is None."""
        return (
            self
            if name is None
            else replace(self, regions=_select_by_name(self.regions, [name]))
        )

    def for_windows(self, names: Iterable[str]) -> "Study":
        """Return the study filtered to the named windows."""
        return replace(self, windows=_select_by_name(self.windows, names))

    def leading(self, count: int | None) -> "Study":
        """Return the study limited to its first ``count`` windows, or unchanged if ``count`` is None."""
        return replace(self, windows=self.windows[:count])

    @classmethod
    def from_mapping(cls, settings: Mapping) -> "Study":
        """Build a study from parsed settings in the format described in the README."""

        def get_resolution(section: Mapping, default: int) -> int:
            return (section.get("h3") or {}).get("resolution", default)

        default_resolution = get_resolution(settings, DEFAULT_RESOLUTION)
        regions = []
        for name, region in settings["regions"].items():
            if len(region["bbox"]) != 4:
                raise ValueError(f"region {name}: bbox needs four numbers")
            regions.append(
                Region(
                    str(name),
                    *region["bbox"],
                    get_resolution(region, default_resolution),
                )
            )
        windows = [
            StudyWindow(
                str(name),
                date.fromisoformat(str(window["start"])),
                date.fromisoformat(str(window["end"])),
            )
            for name, window in settings["windows"].items()
        ]
        return cls(
            tuple(regions),
            tuple(windows),
            thresholds=Thresholds(**settings.get("classify", {})),
        )


def _select_by_name(items: tuple, names: Iterable[str]) -> tuple:
    requested_names = set(names)
    if unknown_names := requested_names - {item.name for item in items}:
        raise ValueError(f"not in the study: {', '.join(sorted(unknown_names))}")
    return tuple(item for item in items if item.name in requested_names)
