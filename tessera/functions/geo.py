"""Great-circle distance as a native column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius in km and the additive epsilon under the square root used by
# the two trip recipes: the structured job uses a plain 6371 km sphere, the
# equal-width tree job the mean radius 6371.0088 km with a 1e-15 guard.
GEO_RADIUS_KM, GEO_EPS = 6371.0, 0.0
GRID_RADIUS_KM, GRID_EPS = 6371.0088, 1e-15


def haversine_km(
    lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = GEO_RADIUS_KM, eps: float = GEO_EPS
) -> Column:
    """``2R asin(sqrt(a + eps))`` with ``a`` the haversine of the central angle.

    Arguments are in degrees.  NULL in any coordinate gives NULL; NaN and
    infinities propagate to a non-finite result (kept apart from NULL), and so
    does an ``asin`` argument pushed above 1 by ``eps``: callers that need a
    finite distance reject such rows.  Swapping the two points gives exactly
    the same value.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    l1, l2 = F.radians(lon1), F.radians(lon2)
    a = F.pow(F.sin((p2 - p1) / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin((l2 - l1) / 2), 2)
    root = F.sqrt(a + F.lit(eps)) if eps else F.sqrt(a)
    return F.lit(2.0 * radius) * F.asin(root)
