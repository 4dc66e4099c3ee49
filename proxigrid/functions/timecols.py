"""Time conversions and window arithmetic, independent of the session time zone.

Inside the library times travel as epoch microseconds (long), which is exact
for Spark timestamps and keeps window and gap arithmetic integral.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from proxigrid.config import DEFAULTS, ProximityConfig

US_PER_MS = 1_000
US_PER_SECOND = 1_000_000
US_PER_DAY = 86_400 * US_PER_SECOND


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts: str | Column) -> Column:
    """Timestamp to epoch microseconds."""
    return F.unix_micros(_c(ts))


def from_micros(us: str | Column) -> Column:
    return F.timestamp_micros(_c(us))


def from_millis(ms: str | Column) -> Column:
    return F.timestamp_millis(_c(ms))


def to_millis(ts: str | Column) -> Column:
    return F.unix_millis(_c(ts))


def floor_to(us: str | Column, unit_us: int) -> Column:
    """Round epoch microseconds down to a multiple of unit_us (toward minus infinity)."""
    c = _c(us)
    return c - F.pmod(c, F.lit(unit_us))


def floor_div(us: str | Column, unit_us: int) -> Column:
    """Integer division rounding toward minus infinity."""
    return (floor_to(us, unit_us) / F.lit(unit_us)).cast("long")


def truncate_ts(ts: str | Column, unit_us: int) -> Column:
    """Timestamp truncated down to a unit, in UTC."""
    return from_micros(floor_to(micros(ts), unit_us))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(floor_div(micros(ts), US_PER_DAY).cast("int"))


def slot_of(event_us: str | Column, cfg: ProximityConfig = DEFAULTS) -> Column:
    """Index of the epoch-aligned slide interval holding an event."""
    return floor_div(event_us, cfg.slide_us)


def window_ends(slot: str | Column, cfg: ProximityConfig = DEFAULTS) -> Column:
    """Array of the indices of the windows holding a slot.

    Window j spans [(j - k) * slide, j * slide) where k = window / slide, so a
    slot s lies in windows s + 1 .. s + k.
    """
    s = _c(slot)
    return F.array(*[s + F.lit(i) for i in range(1, cfg.windows_per_fix + 1)])


def window_end_us(w: str | Column, cfg: ProximityConfig = DEFAULTS) -> Column:
    return _c(w) * F.lit(cfg.slide_us)


def window_label(w: str | Column, cfg: ProximityConfig = DEFAULTS) -> Column:
    """The window's last millisecond as a timestamp (end - 1 ms)."""
    return from_micros(window_end_us(w, cfg) - F.lit(US_PER_MS))


def window_struct_label(w: str | Column) -> Column:
    """Label of a Spark window struct: end - 1 ms (window_time would subtract 1 us)."""
    return from_micros(micros(_c(w).getField("end")) - F.lit(US_PER_MS))


def lag_ms(as_of: Column, ts: str | Column) -> Column:
    """Milliseconds from ts to as_of (negative when ts is later)."""
    return to_millis(as_of) - to_millis(ts)


def utc_literal(text: str) -> Column:
    """A UTC timestamp literal such as '2024-03-01 00:00:00'."""
    return F.to_timestamp(F.lit(text + "+0000"), "yyyy-MM-dd HH:mm:ssZ")
