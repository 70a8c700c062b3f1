"""Positions and distances on a spherical Earth. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, col, cos, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


def is_on_globe(lat: str, lng: str) -> Column:
    """Check that latitude and longitude are within their valid ranges. NaN is invalid."""
    return col(lat).between(-90, 90) & col(lng).between(-180, 180)


def great_circle_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Return the haversine distance: exactly 0 for equal points, null if a coordinate is null."""
    sin_half_dlat = sin(radians(col(lat_b) - col(lat_a)) / 2)
    sin_half_dlng = sin(radians(col(lng_b) - col(lng_a)) / 2)
    cos_lat_product = cos(radians(lat_a)) * cos(radians(lat_b))
    haversine = F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlng, 2)
    return 2 * EARTH_RADIUS_KM * atan2(sqrt(haversine), sqrt(F.abs(1 - haversine)))


def unit_vector(lat: str, lng: str) -> dict[str, Column]:
    """Convert to x, y and z on the unit sphere, avoiding pole and date line discontinuities."""
    cos_lat = cos(radians(lat))
    return {
        "x": cos_lat * cos(radians(lng)),
        "y": cos_lat * sin(radians(lng)),
        "z": sin(radians(lat)),
    }
