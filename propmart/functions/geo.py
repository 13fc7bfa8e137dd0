"""Geospatial expressions for a spherical Earth, with longitude and latitude in degrees."""

EARTH_RADIUS_M = 6_371_000

# True when both coordinates are non-null and within their valid ranges.
HAS_VALID_COORDINATES = "abs(longitude) <= 180 AND abs(latitude) <= 90"


def distance_m(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> str:
    """Compute the great-circle distance in meters using the haversine formula."""
    lat_term = f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
    lon_term = f"pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    haversine = (
        f"{lat_term} + cos(radians({lat_a})) * cos(radians({lat_b})) * {lon_term}"
    )
    return f"(2 * {EARTH_RADIUS_M} * asin(sqrt(least({haversine}, 1))))"
