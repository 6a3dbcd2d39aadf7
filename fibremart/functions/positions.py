"""Positions on the globe: distances, and grid cells in space that have no seams at the poles or the date line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def is_located(latitude: Column | str = "latitude", longitude: Column | str = "longitude") -> Column:
    """Whether a position is known; (0, 0) stands for an unknown one."""
    lat, lon = (F.col(c) if isinstance(c, str) else c for c in (latitude, longitude))
    return F.coalesce((lat != 0) | (lon != 0), F.lit(False)) & lat.isNotNull() & lon.isNotNull()


def great_circle_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Metres between two positions along the surface."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    a = F.sin((p2 - p1) / 2) ** 2 + F.cos(p1) * F.cos(p2) * F.sin(F.radians(lon2 - lon1) / 2) ** 2
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def in_space(latitude: str = "latitude", longitude: str = "longitude") -> list[Column]:
    """Metres from the Earth's centre along three axes, as columns ``x``, ``y`` and ``z``.

    The straight line between two positions is never longer than the way along the surface, and both grow together.
    """
    lat, lon = F.radians(latitude), F.radians(longitude)
    return [(F.cos(lat) * F.cos(lon) * EARTH_RADIUS_M).alias("x"), (F.cos(lat) * F.sin(lon) * EARTH_RADIUS_M).alias("y"),
            (F.sin(lat) * EARTH_RADIUS_M).alias("z")]
