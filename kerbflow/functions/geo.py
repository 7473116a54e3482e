"""Coordinate and distance functions for a spherical Earth model."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0088


def has_valid_position() -> Column:
    """Check that the `latitude` and `longitude` columns are within their valid ranges."""
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def distance_km(
    latitude_a: str, longitude_a: str, latitude_b: str, longitude_b: str
) -> Column:
    """Return the great-circle (haversine) distance between two positions given in degrees."""
    lat_a, lon_a, lat_b, lon_b = map(
        _radians, (latitude_a, longitude_a, latitude_b, longitude_b)
    )
    lat_term = F.pow(sin((lat_b - lat_a) / 2), 2)
    lon_term = cos(lat_a) * cos(lat_b) * F.pow(sin((lon_b - lon_a) / 2), 2)
    haversine = lat_term + lon_term
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def unit_vector(latitude: str, longitude: str) -> tuple[Column, Column, Column]:
    """Convert a position to (x, y, z) on the unit sphere, avoiding special cases at the poles and the date line."""
    lat, lon = _radians(latitude), _radians(longitude)
    return cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)


def chord_length(kilometres: float) -> float:
    """Convert a great-circle distance to the equivalent chord length on the unit sphere."""
    return 2 * math.sin(min(kilometres / EARTH_RADIUS_KM, math.pi) / 2)


def _radians(degrees: str) -> Column:
    return radians(col(degrees).cast("double"))
