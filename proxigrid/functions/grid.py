"""Grid placement of fixes.

A fix at (latitude, longitude) gets grid coordinates gx = (lat - lat_origin) / W
and gy = (lon - lon_origin) / W.  Its cover is the set of distinct grid corners
of the square holding it: x in {floor(gx), ceil(gx)}, y likewise.  Two fixes are
near when their covers share a corner, which is the same as

    floor(a.gx) <= ceil(b.gx) and floor(b.gx) <= ceil(a.gx)   (and for y).

No distance is computed and longitude does not wrap at +-180 degrees.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from proxigrid.config import DEFAULTS, ProximityConfig

_TWO_64 = 18446744073709551616
_TWO_32 = 4294967296


def valid_position(lat: str | Column = "latitude", lon: str | Column = "longitude") -> Column:
    """True for finite coordinates with |lat| <= 90 and |lon| <= 180.

    Spark orders NaN above every number, so the bounds also reject NaN and
    infinities; null coordinates give null, which a filter drops.
    """
    lat_c = F.col(lat) if isinstance(lat, str) else lat
    lon_c = F.col(lon) if isinstance(lon, str) else lon
    return (F.abs(lat_c) <= F.lit(90.0)) & (F.abs(lon_c) <= F.lit(180.0))


def grid_x(lat: str | Column = "latitude", cfg: ProximityConfig = DEFAULTS) -> Column:
    """Grid coordinate along latitude, in double arithmetic and in this order."""
    c = F.col(lat) if isinstance(lat, str) else lat
    return (c - F.lit(cfg.lat_origin)) / F.lit(cfg.grid_width)


def grid_y(lon: str | Column = "longitude", cfg: ProximityConfig = DEFAULTS) -> Column:
    """Grid coordinate along longitude."""
    c = F.col(lon) if isinstance(lon, str) else lon
    return (c - F.lit(cfg.lon_origin)) / F.lit(cfg.grid_width)


def cover_axis(g: str | Column) -> Column:
    """Distinct corner indices of one axis: [floor(g), ceil(g)], or one value on a grid line."""
    c = F.col(g) if isinstance(g, str) else g
    return F.array_distinct(F.array(F.floor(c), F.ceil(c)))


def _hash_term(v: Column, mult: int) -> Column:
    """((v * mult) mod 2^64) >>> 32, exact.

    With mult = m1 * 2^32 + m0, the bits 32..63 of the wrapped product are
    pmod(floor(v * m0 / 2^32) + v * m1, 2^32).  For |v| < 2^31 (every grid
    index of a valid position) all of it fits in longs; larger values take
    exact decimal arithmetic.
    """
    m0, m1 = mult & 0xFFFFFFFF, mult >> 32
    fast = F.pmod(F.shiftright(v * F.lit(m0), 32) + v * F.lit(m1), F.lit(_TWO_32))
    prod = v.cast("decimal(20,0)") * F.lit(Decimal(mult))
    slow = F.floor(F.pmod(prod, F.lit(Decimal(_TWO_64))) / F.lit(Decimal(_TWO_32))).cast("long")
    return F.when((v > F.lit(-(2 ** 31))) & (v < F.lit(2 ** 31)), fast).otherwise(slow)


def vertex_hash(vx: str | Column, vy: str | Column, cfg: ProximityConfig = DEFAULTS) -> Column:
    """64-bit vertex hash (x*A >>> 32) + (y*B >>> 32) + C with two's-complement wrapping."""
    x = F.col(vx) if isinstance(vx, str) else vx
    y = F.col(vy) if isinstance(vy, str) else vy
    total = _hash_term(x, cfg.hash_a) + _hash_term(y, cfg.hash_b) + F.lit(cfg.hash_c)
    # Both terms are below 2^32, so the sum fits a long without wrapping.
    return total.cast("long")


def min_shared(a: str | Column, b: str | Column) -> Column:
    """Smallest element common to two arrays (null when they share none)."""
    ac = F.col(a) if isinstance(a, str) else a
    bc = F.col(b) if isinstance(b, str) else b
    return F.array_min(F.array_intersect(ac, bc))
