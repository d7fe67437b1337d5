"""Geospatial helpers. Coordinates are (longitude, latitude) column names, with values in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, cos, floor, hypot, radians

Coordinates = tuple[str, str]

PICKUP: Coordinates = ("pickup_longitude", "pickup_latitude")
DROPOFF: Coordinates = ("dropoff_longitude", "dropoff_latitude")

_MILES_PER_DEGREE = 69.09


def is_valid_position(coordinates: Coordinates) -> Column:
    """Check that coordinates are in range and not (0, 0), which a meter reports when it has no GPS fix."""
    longitude, latitude = map(F.abs, coordinates)
    return (longitude <= 180) & (latitude <= 90) & (longitude + latitude > 0)


def miles_between(start: Coordinates, end: Coordinates) -> Column:
    """Return the distance in miles using an equirectangular approximation, which is accurate enough within a city."""
    delta_lon, delta_lat = (
        col(end_col) - col(start_col) for start_col, end_col in zip(start, end)
    )
    return hypot(delta_lon * cos(radians(start[1])), delta_lat) * _MILES_PER_DEGREE


def grid_cell(coordinates: Coordinates, cell_degrees: float) -> list[Column]:
    """Return a position's x and y cell indices in a grid of square cells ``cell_degrees`` wide."""
    return [floor(col(name) / cell_degrees) for name in coordinates]
