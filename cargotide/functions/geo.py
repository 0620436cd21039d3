"""Geospatial expressions for coordinates in degrees, assuming a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cargotide.functions.columns import as_column

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> Column:
    """Check that latitude is in [-90, 90] and longitude in [-180, 180]. NaN is invalid; missing values yield null."""
    return as_column(latitude).between(-90, 90) & as_column(longitude).between(
        -180, 180
    )


def distance_km(
    lat_a: Column | str, lon_a: Column | str, lat_b: Column | str, lon_b: Column | str
) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    lat_a, lon_a, lat_b, lon_b = (
        F.radians(degrees) for degrees in (lat_a, lon_a, lat_b, lon_b)
    )
    haversine = (
        F.sin((lat_b - lat_a) / 2) ** 2
        + F.cos(lat_a) * F.cos(lat_b) * F.sin((lon_b - lon_a) / 2) ** 2
    )
    return (
        2 * EARTH_RADIUS_KM * F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine)))
    )


def to_cartesian_km(latitude: Column | str, longitude: Column | str) -> list[Column]:
    """Convert to Earth-centred x, y and z, which have no discontinuity at the antimeridian or the poles."""
    latitude = F.radians(latitude)
    longitude = F.radians(longitude)
    return [
        EARTH_RADIUS_KM * F.cos(latitude) * F.cos(longitude),
        EARTH_RADIUS_KM * F.cos(latitude) * F.sin(longitude),
        EARTH_RADIUS_KM * F.sin(latitude),
    ]
