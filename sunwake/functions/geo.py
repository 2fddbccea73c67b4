"""Geospatial expressions for GPS coordinates."""

EARTH_RADIUS_M = 6_371_000

# A GPS receiver without a fix reports (0, 0). NaN fails the range checks.
HAS_FIX = "abs(lat) <= 90 AND abs(lon) <= 180 AND (lat != 0 OR lon != 0)"


def great_circle_metres(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Return the haversine distance in metres between two points given in degrees. Accurate at short distances."""
    lat_a, lon_a, lat_b, lon_b = (
        f"double({value})" for value in (lat_a, lon_a, lat_b, lon_b)
    )
    haversine = (
        f"power(sin(radians({lat_b} - {lat_a}) / 2), 2) + "
        f"cos(radians({lat_a})) * cos(radians({lat_b})) * power(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    )
    return f"(2 * {EARTH_RADIUS_M} * asin(sqrt(if({haversine} > 1, 1, {haversine}))))"


def grid_cell(degrees: str, cells_per_degree: int) -> str:
    return f"int(floor(double({degrees}) * {cells_per_degree}))"
