"""Geospatial distance expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column
) -> Column:
    """Return the haversine distance in km between two points given in degrees, or null if either is null."""
    sin_dlat = F.sin(F.radians(lat_b - lat_a) / 2)
    sin_dlng = F.sin(F.radians(lng_b - lng_a) / 2)
    haversine = (
        sin_dlat * sin_dlat
        + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * sin_dlng * sin_dlng
    )
    # Clamp to 1: floating-point error can push the haversine of antipodal points just above it.
    return F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine))) * (
        2 * EARTH_RADIUS_KM
    )
