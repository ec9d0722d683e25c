"""Distances and averages on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def distance_km(
    latitude: Column, longitude: Column, to_latitude: Column, to_longitude: Column
) -> Column:
    """Compute the great-circle distance with the haversine formula, which is accurate even at a few metres."""
    latitude_term = F.pow(F.sin(F.radians(to_latitude - latitude) / 2), 2)
    longitude_term = F.pow(F.sin(F.radians(to_longitude - longitude) / 2), 2)
    haversine = (
        latitude_term
        + F.cos(F.radians(latitude)) * F.cos(F.radians(to_latitude)) * longitude_term
    )
    return (
        2 * EARTH_RADIUS_KM * F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine)))
    )


def unit_vector(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert a point to an ``x``, ``y``, ``z`` unit vector. These average correctly across the antimeridian."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return {
        "x": F.cos(lat_rad) * F.cos(lon_rad),
        "y": F.cos(lat_rad) * F.sin(lon_rad),
        "z": F.sin(lat_rad),
    }


def vector_to_coordinates(x: Column, y: Column, z: Column) -> dict[str, Column]:
    """Convert a vector of any magnitude to ``latitude`` and ``longitude``."""
    return {
        "latitude": F.degrees(F.atan2(z, F.hypot(x, y))),
        "longitude": F.degrees(F.atan2(y, x)),
    }
