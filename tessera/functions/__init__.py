"""Scalar column functions; all are native Spark expressions."""

from tessera.functions.flags import flag_is_yes, flag_not_false
from tessera.functions.geo import GEO_EPS, GEO_RADIUS_KM, GRID_EPS, GRID_RADIUS_KM, haversine_km
from tessera.functions.hashing import keyed_hash, keyed_hash_py
from tessera.functions.logit import apply_threshold, residual, sigmoid, softplus
from tessera.functions.timeparts import (
    PICKUP_PATTERNS,
    day_of_week,
    hour_of_day,
    matched_pattern,
    parse_pickup_time,
    strip_ws,
    with_pickup_time,
)

__all__ = [
    "GEO_EPS",
    "GEO_RADIUS_KM",
    "GRID_EPS",
    "GRID_RADIUS_KM",
    "PICKUP_PATTERNS",
    "apply_threshold",
    "day_of_week",
    "flag_is_yes",
    "flag_not_false",
    "haversine_km",
    "hour_of_day",
    "keyed_hash",
    "keyed_hash_py",
    "matched_pattern",
    "parse_pickup_time",
    "residual",
    "sigmoid",
    "softplus",
    "strip_ws",
    "with_pickup_time",
]
