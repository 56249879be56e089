"""Geographic distance calculations."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def great_circle_km(from_lat: str, from_lng: str, to_lat: str, to_lng: str) -> Column:
    """Return the haversine distance between points given in degrees, or null if any input is null."""
    lat_term = sin(radians(col(to_lat) - col(from_lat)) / 2)
    lng_term = sin(radians(col(to_lng) - col(from_lng)) / 2)
    haversine = (
        lat_term**2 + cos(radians(from_lat)) * cos(radians(to_lat)) * lng_term**2
    )
    # For antipodal points, rounding error can push the value above 1, where asin is undefined.
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )
