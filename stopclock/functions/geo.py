"""Coordinates and distances on a spherical Earth model, in miles."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt, struct

from stopclock.functions.arithmetic import ColumnOrName, as_column

EARTH_RADIUS_MILES = 3958.8
AXES = ("x", "y", "z")


def point(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Convert coordinates to a 3D Cartesian point, avoiding special cases at the poles and the antimeridian."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    unit_vector = (
        cos(lat_rad) * cos(lon_rad),
        cos(lat_rad) * sin(lon_rad),
        sin(lat_rad),
    )
    return struct(
        *(
            (coord * EARTH_RADIUS_MILES).alias(axis)
            for axis, coord in zip(AXES, unit_vector, strict=True)
        )
    )


def chord_length(arc_miles: float) -> float:
    """Return the straight-line distance between two points that are `arc_miles` apart on the surface."""
    return 2 * EARTH_RADIUS_MILES * math.sin(arc_miles / (2 * EARTH_RADIUS_MILES))


def length(components: list[Column]) -> Column:
    """Return the Euclidean norm of a 3D vector."""
    x, y, z = components
    return sqrt(x * x + y * y + z * z)


def great_circle_miles(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the great-circle distance between two Cartesian points."""
    chord_miles = length([as_column(a)[axis] - as_column(b)[axis] for axis in AXES])
    return (
        2
        * EARTH_RADIUS_MILES
        * asin(least(chord_miles / (2 * EARTH_RADIUS_MILES), lit(1.0)))
    )
