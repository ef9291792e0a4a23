"""Great-circle geometry as native column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius used for great-circle distances, in metres.
EARTH_RADIUS_M = 6_367_000.0


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def haversine_m(lat1, lon1, lat2, lon2, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Haversine distance in metres between two points given in degrees.

    The argument of ``asin`` is clamped to 1 with ``when`` (``least`` would turn a NULL
    into the bound)."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dlat = p2 - p1
    dlon = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    root = F.sqrt(a)
    root = F.when(root > 1.0, F.lit(1.0)).otherwise(root)
    return F.lit(2.0 * radius_m) * F.asin(root)


def unit_vector(lat, lon) -> tuple[Column, Column, Column]:
    """3-D unit vector of a point on the sphere (no pole or date-line special cases)."""
    phi, lam = F.radians(_c(lat)), F.radians(_c(lon))
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)


def chord_to_metres(chord: float, radius_m: float = EARTH_RADIUS_M) -> float:
    """Great-circle distance of a chord of the unit sphere."""
    return 2.0 * radius_m * math.asin(min(1.0, chord / 2.0))
