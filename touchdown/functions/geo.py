"""Great-circle distances on degree coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Radius used for every distance, in kilometres.
EARTH_RADIUS_KM = 6373.0


def _col(c: Column | str | float) -> Column:
    if isinstance(c, str):
        return F.col(c)
    if isinstance(c, (int, float)):
        return F.lit(float(c))
    return c


def haversine_km(
    lat1: Column | str,
    lon1: Column | str,
    lat2: Column | str,
    lon2: Column | str,
    radius_km: float = EARTH_RADIUS_KM,
) -> Column:
    """Haversine distance in km; null if any coordinate is null.

    The haversine term is clamped to [0, 1] so rounding never yields NaN for
    antipodal or identical points.
    """
    la1, lo1, la2, lo2 = (F.radians(_col(c)) for c in (lat1, lon1, lat2, lon2))
    a = F.pow(F.sin((la2 - la1) / 2), 2) + F.cos(la1) * F.cos(la2) * F.pow(
        F.sin((lo2 - lo1) / 2), 2
    )
    a = F.when(a > 1.0, F.lit(1.0)).when(a < 0.0, F.lit(0.0)).otherwise(a)
    return F.lit(radius_km) * 2 * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def equator_distance_km(lat: Column | str, lon: Column | str) -> Column:
    """Distance from a point to the equator along its meridian."""
    return haversine_km(lat, lon, F.lit(0.0), lon)


def distance_label(km: Column | str) -> Column:
    """Distance rounded to two decimals, right-aligned in ten characters, then `` KM``."""
    return F.format_string("%10.2f KM", _col(km))
