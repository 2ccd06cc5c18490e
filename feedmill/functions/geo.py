"""Geospatial helpers. Cartesian coordinates avoid discontinuities at the poles and antimeridian."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, cos, lit, radians, sin, struct

EARTH_RADIUS_METRES = 6_371_000.0


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check that latitude and longitude are non-null and in range. Never returns null."""
    return coalesce(
        latitude.between(-90, 90) & longitude.between(-180, 180), lit(False)
    )


def to_cartesian(latitude: Column, longitude: Column) -> Column:
    """Convert latitude and longitude to an Earth-centred ``struct<x, y, z>`` in metres."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return struct(
        (EARTH_RADIUS_METRES * cos(lat_rad) * cos(lon_rad)).alias("x"),
        (EARTH_RADIUS_METRES * cos(lat_rad) * sin(lon_rad)).alias("y"),
        (EARTH_RADIUS_METRES * sin(lat_rad)).alias("z"),
    )


def chord_length_metres(arc_length_metres: float) -> float:
    """Convert a great-circle distance to the straight-line chord length."""
    return (
        2
        * EARTH_RADIUS_METRES
        * math.sin(arc_length_metres / (2 * EARTH_RADIUS_METRES))
    )
