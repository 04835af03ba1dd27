"""Column expressions. Every function takes and returns ``Column`` objects."""

from touchdown.functions.columns import (
    bool_text,
    first_element,
    instant_from_iso,
    marker_color,
    nan_to_null,
    outcome_label,
    strip_text,
    utc_date,
)
from touchdown.functions.geo import (
    EARTH_RADIUS_KM,
    distance_label,
    equator_distance_km,
    haversine_km,
)

__all__ = [
    "EARTH_RADIUS_KM",
    "bool_text",
    "distance_label",
    "equator_distance_km",
    "first_element",
    "haversine_km",
    "instant_from_iso",
    "marker_color",
    "nan_to_null",
    "outcome_label",
    "strip_text",
    "utc_date",
]
