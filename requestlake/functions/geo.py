"""Geospatial helpers for `latitude` and `longitude` columns in decimal degrees."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, cos, floor, radians, sin, sqrt, when

EARTH_RADIUS_M = 6_371_000


class BoundingBox(NamedTuple):
    """A latitude/longitude bounding box with inclusive bounds."""

    latitudes: tuple[float, float]
    longitudes: tuple[float, float]

    def holds(self, lat_col: str = "latitude", lon_col: str = "longitude") -> Column:
        """Return whether the row's point is within the box; never true if a coordinate is null."""
        return col(lat_col).between(*self.latitudes) & col(lon_col).between(
            *self.longitudes
        )


def has_valid_coordinates() -> Column:
    """Return whether both coordinates are present and in range."""
    return (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)


def grid_index(column: str, cells_per_degree: int) -> Column:
    """Return the index of the grid row or column containing a coordinate."""
    return floor(col(column) * cells_per_degree).cast("int")


def haversine_distance_m(point_col: str) -> Column:
    """Return the great-circle distance in metres from the row's point to the struct `point_col`.

    The haversine formula is accurate even at a few metres and gives exactly 0 for identical points.
    """
    lat1 = col("latitude")
    lat2 = col(f"{point_col}.latitude")
    lat_term = sin(radians(lat2 - lat1) / 2)
    lon_term = sin(radians(col(f"{point_col}.longitude") - col("longitude")) / 2)
    haversine = lat_term**2 + cos(radians(lat1)) * cos(radians(lat2)) * lon_term**2
    clamped = when(haversine > 1, 1.0).otherwise(haversine)
    return asin(sqrt(clamped)) * (2 * EARTH_RADIUS_M)
