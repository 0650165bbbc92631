"""Grid and geometry expressions.

Tiles are square in degrees: one step ``s`` for both axes, the length of
``tile_m`` metres along a great circle of the WGS84 equatorial radius. The
x index comes from latitude and the y index from longitude, counted from an
origin (normally the minimum latitude and longitude of the table being
tiled), so tiles narrow away from the equator and do not wrap at 180 degrees.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6378.137
METRES_PER_DEGREE = 111000.0


def tile_step_degrees(tile_m: float) -> float:
    """Degrees spanned by one tile of ``tile_m`` metres (8.983e-06 for 1 m)."""
    if tile_m <= 0:
        raise ValueError("tile size must be positive")
    return (tile_m / ((2 * math.pi / 360) * EARTH_RADIUS_KM)) / 1000


def tile_index(coord: Column, origin: Column, step: float) -> Column:
    """``floor((coord - origin) / step)`` as int; null for null, NaN and infinite input."""
    return F.floor((finite(coord) - origin) / F.lit(step)).cast("int")


def finite(coord: Column) -> Column:
    """The value, or null where it is NaN or infinite."""
    return F.when(~F.isnan(coord) & (F.abs(coord) != F.lit(float("inf"))), coord)


def disc_point(
    lat0: Column, lon0: Column, radius_m: Column, u: Column, v: Column
) -> tuple[Column, Column]:
    """A point uniform over a disc of ``radius_m`` metres around (lat0, lon0).

    ``u`` and ``v`` are independent uniform draws: the distance is
    ``radius * sqrt(u)`` and the angle ``2 pi v``; the east-west offset is
    stretched by ``1 / cos(lat0)`` so the disc is round on the ground.
    """
    d = (radius_m / F.lit(METRES_PER_DEGREE)) * F.sqrt(u)
    theta = F.lit(2 * math.pi) * v
    lat = lat0 + d * F.cos(theta)
    lon = lon0 + d * F.sin(theta) / F.cos(F.radians(lat0))
    return lat, lon


def ground_metres(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Flat-earth distance in metres, with longitude scaled at the start latitude."""
    dn = (lat2 - lat1) * F.lit(METRES_PER_DEGREE)
    de = (lon2 - lon1) * F.lit(METRES_PER_DEGREE) * F.cos(F.radians(lat1))
    return F.sqrt(dn * dn + de * de)
