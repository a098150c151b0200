"""Great-circle distance between town centroids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius in kilometres used for supplier distances.
EARTH_RADIUS_KM = 6371.0088


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in km; NULL when any coordinate is NULL.

    ``least(1, ...)`` guards ``asin`` against rounding just above 1.  Callers
    must not rely on ``least`` with a NULL argument, which Spark skips, so the
    NULL check is explicit.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    d = 2 * F.lit(EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
    known = lat1.isNotNull() & lon1.isNotNull() & lat2.isNotNull() & lon2.isNotNull()
    return F.when(known, d)
