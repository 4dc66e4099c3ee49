"""Constants of the proximity model, gathered in one frozen dataclass.

All times are held in microseconds inside the library (Spark's timestamp
resolution); the public parameters are in seconds.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ProximityConfig:
    # Grid width in degrees and the grid origin (latitude, longitude).  The
    # origin values are two draws of java.util.Random(42), so grids line up
    # with contacts produced elsewhere.
    grid_width: float = 0.0002
    lat_origin: float = 0.00014551273600657362
    lon_origin: float = 0.0001366446943519691
    # Multipliers and offset of the 64-bit vertex hash h(x, y) =
    # (x*A >>> 32) + (y*B >>> 32) + C, with wrapping products (also Random(42)).
    hash_a: int = 5694868678511409995
    hash_b: int = 5111195811822994797
    hash_c: int = -1436456258
    # Sliding windows: 300 s long, a new one every 150 s, epoch aligned.
    window_seconds: int = 300
    slide_seconds: int = 150
    # Watermark delay plus allowed lateness: late fixes are joined for 15 min.
    lateness_seconds: int = 900
    # Live queries set fixes aside that are dated more than this after their clock.
    clock_error_seconds: int = 300
    # A track segment ends after an event gap of more than this many seconds.
    track_gap_seconds: float = 301.0
    # A contact labelled t shows the neighbour's fixes with t - 150 s < event <= t.
    lease_lookback_seconds: int = 150
    # Replay of the archive caps idle gaps at 15 minutes.
    replay_gap_cap_seconds: int = 900
    # Topic retention.
    retention_seconds: int = 1800
    # Registry schema ids of the two topic record types.
    fix_schema_id: int = 7
    contact_schema_id: int = 2
    # Time bucket used to split a device's history into independent pieces
    # for ordered scans (row numbers, gaps, running sums).  A hot device is
    # then spread over many tasks instead of one.
    scan_bucket_seconds: int = 3600

    @property
    def slide_us(self) -> int:
        return self.slide_seconds * 1_000_000

    @property
    def window_us(self) -> int:
        return self.window_seconds * 1_000_000

    @property
    def windows_per_fix(self) -> int:
        if self.window_seconds % self.slide_seconds:
            raise ValueError("window length must be a multiple of the slide")
        return self.window_seconds // self.slide_seconds

    @property
    def track_gap_us(self) -> int:
        return int(round(self.track_gap_seconds * 1_000_000))

    @property
    def lease_lookback_us(self) -> int:
        return self.lease_lookback_seconds * 1_000_000

    @property
    def scan_bucket_us(self) -> int:
        return self.scan_bucket_seconds * 1_000_000


DEFAULTS = ProximityConfig()
