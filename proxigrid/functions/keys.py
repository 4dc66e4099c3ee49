"""Packed keys: device pairs in one long, device ids as record keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pair_key(a: str | Column, b: str | Column) -> Column:
    """(least(a, b) << 32) + greatest(a, b) in 64-bit integers."""
    lo = F.least(_c(a), _c(b)).cast("long")
    hi = F.greatest(_c(a), _c(b)).cast("long")
    return F.shiftleft(lo, 32) + hi


def pair_high(key: str | Column) -> Column:
    """The smaller id of a packed pair: the key shifted right by 32 without sign."""
    return F.shiftrightunsigned(_c(key).cast("long"), 32)


def pair_low(key: str | Column) -> Column:
    """The larger id of a packed pair: the low 32 bits."""
    return _c(key).cast("long").bitwiseAND(F.lit(0xFFFFFFFF))


def record_key(device_id: str | Column) -> Column:
    """Device id as 8 big-endian bytes (two's complement for negative ids)."""
    c = _c(device_id).cast("long")
    # hex() of a negative long prints its 16 two's-complement digits already.
    return F.unhex(F.lpad(F.hex(c), 16, "0"))
