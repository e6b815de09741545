"""Geospatial distance functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemarts.functions import ColumnOrName, as_column
from lakemarts.functions.arithmetic import clamp

# The Earth's radius in miles, and conversion factors from miles to each supported unit.
EARTH_RADIUS_MILES = 3961
UNITS_PER_MILE = {"mi": 1.0, "km": 1.60934}


def haversine_distance(
    lat1: ColumnOrName,
    lon1: ColumnOrName,
    lat2: ColumnOrName,
    lon2: ColumnOrName,
    unit: str = "mi",
) -> Column:
    """Return the great-circle distance between coordinates in degrees; null if any is missing."""
    if unit not in UNITS_PER_MILE:
        raise ValueError(f"unit must be one of {sorted(UNITS_PER_MILE)}, got {unit!r}")
    lat1, lon1, lat2, lon2 = map(as_column, (lat1, lon1, lat2, lon2))
    cos_product = F.cos(F.radians(lat1)) * F.cos(F.radians(lat2))
    haversine = F.nanvl(
        _haversine(lat2 - lat1) + cos_product * _haversine(lon2 - lon1), F.lit(None)
    )
    # For antipodal points, floating-point error can push the haversine slightly above 1.
    central_angle = 2 * F.asin(F.sqrt(clamp(haversine, 0.0, 1.0)))
    return central_angle * EARTH_RADIUS_MILES * UNITS_PER_MILE[unit]


def _haversine(degrees: Column) -> Column:
    return F.pow(F.sin(F.radians(degrees) / 2), 2)
