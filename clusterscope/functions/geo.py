"""Great-circle distance between (longitude, latitude) points.

Haversine on a sphere of radius 6,378,100 m (the equatorial radius, not the
6,371 km mean), with points given as (longitude, latitude) in degrees:
``a = sin^2(dlat/2) + sin^2(dlon/2) cos(lat1) cos(lat2)`` and the distance is
``2R atan2(sqrt(a), sqrt(max(1 - a, 0)))``.  The ``max`` keeps exact
antipodes, where rounding can push ``a`` just above 1, from giving NaN; it is
written so that a null coordinate still gives a null distance.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_378_100.0


def _c(x):
    return F.col(x) if isinstance(x, str) else x


def haversine_m(lon1, lat1, lon2, lat2, radius: float = EARTH_RADIUS_M) -> Column:
    """Metres between (lon1, lat1) and (lon2, lat2); null when any coordinate is null."""
    lon1, lat1, lon2, lat2 = map(_c, (lon1, lat1, lon2, lat2))
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    s_lat = F.sin(dlat / 2)
    s_lon = F.sin(dlon / 2)
    a = s_lat * s_lat + s_lon * s_lon * F.cos(F.radians(lat1)) * F.cos(F.radians(lat2))
    one_minus = F.lit(1.0) - a
    rest = F.when(one_minus < F.lit(0.0), F.lit(0.0)).otherwise(one_minus)
    return F.lit(2.0 * radius) * F.atan2(F.sqrt(a), F.sqrt(rest))
