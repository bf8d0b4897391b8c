"""Great-circle distances and Web Mercator (EPSG:3857) coordinate conversions for rasters."""

import math
from dataclasses import dataclass

from wakemap.functions.literals import double

MEAN_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(MEAN_RADIUS_KM)
MERCATOR_RADIUS_M = 6378137.0
# The poles project to infinity, so bounding box latitudes are clamped to this limit.
_MAX_LATITUDE = 89.999999


def great_circle_km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return the haversine distance in kilometres between two positions given in degrees."""
    haversine = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    return f"{double(2 * MEAN_RADIUS_KM)} * asin(sqrt(least({haversine}, 1D)))"


@dataclass(frozen=True)
class PixelGrid:
    """A Web Mercator grid of square pixels, indexed east and south from a north-west origin."""

    origin_x: float = -20_000_000.0
    origin_y: float = 8_000_000.0
    pixel_size: float = 100.0

    @property
    def world_pixels(self) -> float:
        """The length of the equator in pixels."""
        return math.tau * MERCATOR_RADIUS_M / self.pixel_size

    def across(self, lon: str) -> str:
        """Convert a longitude to a fractional pixel offset east of the origin."""
        x = f"{double(MERCATOR_RADIUS_M)} * radians({lon})"
        return f"({x} - {double(self.origin_x)}) / {double(self.pixel_size)}"

    def down(self, lat: str) -> str:
        """Convert a latitude to a fractional pixel offset south of the origin."""
        y = f"{double(MERCATOR_RADIUS_M)} * ln(tan(pi() / 4 + radians({lat}) / 2))"
        return f"({double(self.origin_y)} - {y}) / {double(self.pixel_size)}"

    def column_of(self, lon: str) -> str:
        """Return the pixel column containing a longitude."""
        return f"floor({self.across(lon)})"

    def row_of(self, lat: str) -> str:
        """Return the pixel row containing a latitude."""
        return f"floor({self.down(lat)})"

    def west_of(self, column: str) -> str:
        """Return the longitude of a pixel column's western edge."""
        x = f"({double(self.origin_x)} + {double(self.pixel_size)} * ({column}))"
        return f"degrees({x} / {double(MERCATOR_RADIUS_M)})"

    def north_of(self, row: str) -> str:
        """Return the latitude of a pixel row's northern edge."""
        y = f"({double(self.origin_y)} - {double(self.pixel_size)} * ({row}))"
        return f"degrees(2 * atan(exp({y} / {double(MERCATOR_RADIUS_M)})) - pi() / 2)"

    def pixels_centred_in(
        self, bbox: tuple[float, float, float, float]
    ) -> tuple[int, int, int, int]:
        """Return inclusive ``(min_col, min_row, max_col, max_row)`` bounds of the pixels centred in ``bbox``."""

        def lon_to_column(lon: float) -> float:
            return (
                MERCATOR_RADIUS_M * math.radians(lon) - self.origin_x
            ) / self.pixel_size - 0.5

        def lat_to_row(lat: float) -> float:
            lat_rad = math.radians(max(-_MAX_LATITUDE, min(lat, _MAX_LATITUDE)))
            y = MERCATOR_RADIUS_M * math.log(math.tan(math.pi / 4 + lat_rad / 2))
            return (self.origin_y - y) / self.pixel_size - 0.5

        west, south, east, north = bbox
        return (
            math.ceil(lon_to_column(west)),
            math.ceil(lat_to_row(north)),
            math.floor(lon_to_column(east)),
            math.floor(lat_to_row(south)),
        )
