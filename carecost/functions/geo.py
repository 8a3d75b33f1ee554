"""Great-circle distance and a spatial grid for radius joins, as column expressions.

A radius join is an equi-join on grid cells followed by an exact distance filter: points are
mapped to 3-D unit vectors, the cube around the sphere is cut into cells whose side is the
chord length of the radius, and a probe point is matched against its own and the 26
neighbouring cells. This never forms a cross product, and every cell holds only nearby points.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * radius_km * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def unit_vector(lat, lon) -> list[Column]:
    """x, y, z of the point on the unit sphere."""
    phi, lmb = F.radians(_c(lat)), F.radians(_c(lon))
    return [F.cos(phi) * F.cos(lmb), F.cos(phi) * F.sin(lmb), F.sin(phi)]


def cell_side(radius_km: float) -> float:
    """Cell side (in unit-sphere chord length) that keeps a radius within one cell step."""
    angle = min(radius_km / EARTH_RADIUS_KM, math.pi)
    return max(2.0 * math.sin(angle / 2.0), 1e-9) * 1.000001


def cell_of(lat, lon, radius_km: float) -> Column:
    """The grid cell (struct of three ints) holding a point."""
    side = cell_side(radius_km)
    x, y, z = unit_vector(lat, lon)
    return F.struct(
        F.floor(x / side).cast("long").alias("cx"),
        F.floor(y / side).cast("long").alias("cy"),
        F.floor(z / side).cast("long").alias("cz"),
    )


def neighbour_cells(lat, lon, radius_km: float) -> Column:
    """The 27 cells around a point's cell, as an array to explode on the probe side."""
    side = cell_side(radius_km)
    x, y, z = unit_vector(lat, lon)
    bx, by, bz = (F.floor(v / side).cast("long") for v in (x, y, z))
    offsets = [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]
    return F.array(*[
        F.struct((bx + i).alias("cx"), (by + j).alias("cy"), (bz + k).alias("cz"))
        for i, j, k in offsets
    ])
