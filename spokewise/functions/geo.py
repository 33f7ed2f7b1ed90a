"""Distances and hexagonal grid cells as native Spark expressions.

Cells: a fixed hexagonal grid over an equirectangular projection centred on
the city. Resolutions 7, 8 and 9 use hexagon edges of 1,200 m, 461 m and
174 m. A cell id is `<resolution>:<q>:<r>` (axial coordinates), so ids never
contain '_' and ids of different resolutions never collide. Ids depend only on
(lat, lon) and the resolution. The grid is city-scale; it is not H3, and its
ids are not H3 ids. Callers that have real H3 ids can pass them as columns.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
DEG_TO_RAD = math.pi / 180.0

# Hexagon edge length in metres for each grid resolution.
CELL_EDGE_M = {7: 1200.0, 8: 461.0, 9: 174.0}

# Projection origin of the grid, a round point in the service area.
GRID_ORIGIN = (40.7, -74.0)


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _rad(c) -> Column:
    return _c(c) * F.lit(DEG_TO_RAD)


def haversine_m(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in metres (haversine, radius 6,371,000 m)."""
    dlat = _rad(_c(lat2) - _c(lat1))
    dlon = _rad(_c(lon2) - _c(lon1))
    a = (F.pow(F.sin(dlat / 2), 2)
         + F.cos(_rad(lat1)) * F.cos(_rad(lat2)) * F.pow(F.sin(dlon / 2), 2))
    a = F.least(a, F.lit(1.0))
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(a))


def manhattan_m(lat1, lon1, lat2, lon2) -> Column:
    """North-south leg plus east-west leg, the latter at the start latitude."""
    return (haversine_m(lat1, lon1, lat2, lon1)
            + haversine_m(lat1, lon1, lat1, lon2))


def dist_ratio(euclid, manhattan) -> Column:
    """Great-circle over grid distance, 1.0 when the grid distance is 0."""
    m = _c(manhattan)
    return F.when(m > 0, _c(euclid) / m).otherwise(F.lit(1.0))


def hex_cell(lat, lon, resolution: int, origin=GRID_ORIGIN) -> Column:
    """Id of the pointy-top hexagon containing (lat, lon) at a resolution."""
    edge = CELL_EDGE_M[resolution]
    lat0, lon0 = origin
    x = F.lit(EARTH_RADIUS_M * math.cos(lat0 * DEG_TO_RAD)) * _rad(_c(lon) - F.lit(lon0))
    y = F.lit(EARTH_RADIUS_M) * _rad(_c(lat) - F.lit(lat0))
    q = (F.lit(math.sqrt(3.0) / 3.0) * x - y / F.lit(3.0)) / F.lit(edge)
    r = (F.lit(2.0 / 3.0) * y) / F.lit(edge)
    s = -q - r
    rq, rr, rs = F.floor(q + 0.5), F.floor(r + 0.5), F.floor(s + 0.5)
    dq, dr, ds = F.abs(rq - q), F.abs(rr - r), F.abs(rs - s)
    # Cube rounding: the coordinate that moved most is rebuilt from the others.
    fq = F.when((dq > dr) & (dq > ds), -rr - rs).otherwise(rq)
    fr = F.when((dq > dr) & (dq > ds), rr).when(dr > ds, -rq - rs).otherwise(rr)
    return F.concat(F.lit(f"{resolution}:"), fq.cast("bigint").cast("string"),
                    F.lit(":"), fr.cast("bigint").cast("string"))


def hex_cells(df, lat: str = "lat", lon: str = "lon", prefix: str = "h3_r",
              resolutions=(7, 8, 9)):
    """Add one cell column per resolution, named `<prefix><resolution>`."""
    return df.withColumns({f"{prefix}{res}": hex_cell(lat, lon, res) for res in resolutions})
